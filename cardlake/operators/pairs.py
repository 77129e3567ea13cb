"""Pairs of rows on one key whose timestamps lie within a window (a band join).

Spark has no range join, so rows are put into epoch-aligned time buckets one
window wide; each row is probed against its own and the following bucket with an
equi-join on (keys, bucket).  Only rows that can be within the window meet, and
every qualifying pair is produced exactly once, earlier row first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pairs_within(df: DataFrame, keys: Sequence[str], ts: str, tie: str, window_seconds: int,
                 carry: Sequence[str] = (), differ: str | None = None) -> DataFrame:
    """Ordered pairs (first, second) of distinct rows with equal ``keys`` at most a window apart.

    ``first`` is the earlier row, ties broken by the smaller ``tie``.  Output columns:
    ``keys``, ``first_<c>``/``second_<c>`` for ``tie``, ``ts``, ``carry`` and
    ``differ``, and ``seconds_apart``.

    With ``differ``, only pairs whose ``differ`` values are both non-NULL and differ
    are produced, and only those are ever formed: each row is first matched with
    the few distinct other values present in its neighbouring buckets, then joined
    on (keys, bucket, value).  A key with many rows of one value therefore adds no
    quadratic intermediate.
    """
    extra = [differ] if differ and differ not in carry else []
    cols = [tie, ts, *carry, *extra]
    width = int(window_seconds) * 1_000_000
    base = df.select(*keys, *cols).withColumn("__b", F.floor(F.unix_micros(F.col(ts)) / F.lit(width)).cast("bigint"))
    if differ:
        base = base.where(F.col(differ).isNotNull())
    first = base.select(*[F.col(k).alias(f"__k_{k}") for k in keys],
                        *[F.col(c).alias(f"first_{c}") for c in cols],
                        F.explode(F.array(F.col("__b"), F.col("__b") + 1)).alias("__pb"))
    second = base.select(*keys, *[F.col(c).alias(f"second_{c}") for c in cols], F.col("__b").alias("__sb"))
    cond = [F.col(f"__k_{k}") == F.col(k) for k in keys] + [F.col("__pb") == F.col("__sb")]
    if differ:
        values = base.select(*[F.col(k).alias(f"__v_{k}") for k in keys], F.col("__b").alias("__vb"),
                             F.col(differ).alias("__other")).distinct()
        vcond = ([F.col(f"__k_{k}") == F.col(f"__v_{k}") for k in keys]
                 + [F.col("__pb") == F.col("__vb"), F.col(f"first_{differ}") != F.col("__other")])
        first = first.join(values, vcond).drop(*[f"__v_{k}" for k in keys], "__vb")
        cond.append(F.col("__other") == F.col(f"second_{differ}"))
    j = first.join(second, cond)
    t1 = F.unix_micros(F.col(f"first_{ts}"))
    t2 = F.unix_micros(F.col(f"second_{ts}"))
    earlier = (t1 < t2) | ((t1 == t2) & (F.col(f"first_{tie}") < F.col(f"second_{tie}")))
    within = (t2 - t1) <= F.lit(width)
    out = j.where(earlier & within)
    seconds = (F.unix_seconds(F.col(f"second_{ts}")) - F.unix_seconds(F.col(f"first_{ts}"))).cast("bigint")
    return out.select(*keys, *[F.col(f"first_{c}") for c in cols], *[F.col(f"second_{c}") for c in cols],
                      seconds.alias("seconds_apart"))
