"""Ordered per-key sequence operators that stay parallel when one key is hot.

A plain ``Window.partitionBy(key)`` puts every row of a key into one task; if one
card holds a third of all rows, that task does a third of the work.  These
operators split each key's timeline into time buckets, run the window inside
(key, bucket) groups, and carry a one-row-per-bucket summary across buckets with
a second, much smaller window.  Results are exact.  There may be nearly as many
buckets as rows, so summaries are joined by sorting and never sent whole to every task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def sort_key(cols: Sequence[str]) -> Column:
    """A struct that orders rows by ``cols`` ascending with NULLs last in each column."""
    fields = []
    for i, c in enumerate(cols):
        fields += [F.col(f"`{c}`").isNull().alias(f"n{i}"), F.col(f"`{c}`").alias(f"v{i}")]
    return F.struct(*fields)


def time_bucket(ts: Column, width_micros: int) -> Column:
    """Epoch-aligned bucket number of an instant for buckets ``width_micros`` wide."""
    return F.floor(F.unix_micros(ts) / F.lit(width_micros)).cast("bigint")


def previous_in_sequence(df: DataFrame, key: str, order: Sequence[str], bucket: Column,
                         values: Sequence[str], prefix: str = "previous_",
                         descending: bool = False) -> DataFrame:
    """Adds ``prefix + v`` for each of ``values``: the value of the row before, in key order.

    Rows are ordered by ``order`` (ascending, NULLs last) within ``key``; ``bucket``
    must never decrease along that order (a time bucket of the first order column).
    The first row of a key gets NULLs.  With ``descending`` the order is reversed
    exactly, so the columns hold the values of the next row instead.
    """
    k = sort_key(order)
    payload = F.struct(k.alias("k"), *[F.col(f"`{v}`").alias(v) for v in values])
    d = df.withColumns({"__b": bucket, "__k": k, "__p": payload})
    inner = Window.partitionBy(key, "__b").orderBy(F.col("__k").desc() if descending else F.col("__k"))
    d = d.withColumn("__prev", F.lag("__p").over(inner))
    edge = F.min("__p") if descending else F.max("__p")
    last = d.groupBy(key, "__b").agg(edge.alias("__last"))
    across = Window.partitionBy(key).orderBy(F.col("__b").desc() if descending else F.col("__b"))
    carry = last.withColumn("__carry", F.lag("__last").over(across)) \
        .select(F.col(key).alias("__ck"), F.col("__b").alias("__cb"), "__carry")
    j = d.join(carry.hint("merge"), (F.col(key) == F.col("__ck")) & (F.col("__b") == F.col("__cb")), "left")
    prev = F.coalesce(F.col("__prev"), F.col("__carry"))
    out = j.withColumns({f"{prefix}{v}": prev.getField(v) for v in values})
    return out.drop("__b", "__k", "__p", "__prev", "__ck", "__cb", "__carry")


def running_max_in_sequence(df: DataFrame, key: str, order: Sequence[str], bucket: Column,
                            value: Column, name: str) -> DataFrame:
    """Adds ``name``: the maximum of ``value`` over the key's rows up to and including this one."""
    k = sort_key(order)
    d = df.withColumns({"__b": bucket, "__k": k, "__v": value})
    inner = Window.partitionBy(key, "__b").orderBy("__k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("__run", F.max("__v").over(inner))
    per_bucket = d.groupBy(key, "__b").agg(F.max("__v").alias("__bm"))
    before = Window.partitionBy(key).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.withColumn("__carry", F.max("__bm").over(before)) \
        .select(F.col(key).alias("__ck"), F.col("__b").alias("__cb"), "__carry")
    j = d.join(carry.hint("merge"), (F.col(key) == F.col("__ck")) & (F.col("__b") == F.col("__cb")), "left")
    return j.withColumn(name, F.greatest("__run", "__carry")).drop(
        "__b", "__k", "__v", "__run", "__ck", "__cb", "__carry")


def running_sums_in_sequence(df: DataFrame, key: str, order: Sequence[str], bucket: Column, values: dict[str, Column]) -> DataFrame:
    """Adds for each of ``values`` its sum over the key's rows up to and including this one; NULLs count as 0."""
    d = df.withColumns({"__b": bucket, "__k": sort_key(order), **{name: F.coalesce(value, F.lit(0)).cast("bigint") for name, value in values.items()}})
    totals = d.groupBy(key, "__b").agg(*(F.sum(name).alias(name) for name in values))
    before = Window.partitionBy(key).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(F.col(key).alias("__ck"), F.col("__b").alias("__cb"), *(F.sum(name).over(before).alias(f"__before_{name}") for name in values))
    inner = Window.partitionBy(key, "__b").orderBy("__k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumns({name: F.sum(name).over(inner) for name in values})
    j = d.join(carry.hint("merge"), (F.col(key) == F.col("__ck")) & (F.col("__b") == F.col("__cb")), "left")
    return j.withColumns({name: F.col(name) + F.coalesce(f"__before_{name}", F.lit(0)) for name in values}).drop(
        "__b", "__k", "__ck", "__cb", *(f"__before_{name}" for name in values))


def trailing_window_sums(df: DataFrame, key: str, ts: str, window_micros: int,
                         measures: dict[str, Column], exclusive_lower: bool = True,
                         include_current: bool = True, bucket_windows: int = 2) -> DataFrame:
    """Adds trailing-window aggregates per key over ``(t - window, t]`` of column ``ts``.

    ``measures`` maps an output name to an aggregate expression (``count``/``sum``).
    Each key's timeline is cut into buckets ``bucket_windows`` windows wide; rows in
    the last window of a bucket are copied into the next bucket as context, so every
    frame lies inside one (key, bucket) group.  The copy costs ``1/bucket_windows``
    extra rows.  With ``include_current=False`` the frame ends strictly before ``t``.
    """
    width = window_micros * bucket_windows
    us = F.unix_micros(F.col(ts))
    d = df.withColumns({"__us": us, "__b": F.floor(us / F.lit(width)).cast("bigint")})
    native = d.withColumn("__native", F.lit(True))
    tail = (d.where(F.col("__us") - F.col("__b") * F.lit(width) >= F.lit(width - window_micros))
            .withColumn("__b", F.col("__b") + 1).withColumn("__native", F.lit(False)))
    both = native.unionByName(tail)
    lower = -(window_micros - 1) if exclusive_lower else -window_micros
    upper = 0 if include_current else -1
    w = Window.partitionBy(key, "__b").orderBy("__us").rangeBetween(lower, upper)
    out = both.withColumns({name: expr.over(w) for name, expr in measures.items()})
    return out.where("__native").drop("__us", "__b", "__native")


def session_starts(df: DataFrame, key: str, ts: str, tie: str, gap_micros: int, bucket_micros: int,
                   name: str = "session_start") -> DataFrame:
    """Adds ``name``: the start of the row's session, sessions being runs of a key's rows
    ordered by (``ts``, ``tie``) with no quiet gap longer than ``gap_micros``.

    Rows are grouped by (key, time bucket).  Inside a bucket, starts after the first
    row are found with a lag and carried forward with a running maximum.  One
    bucket-level pass then decides whether each bucket's first row starts a session
    (its gap to the previous bucket's last row) and which start is in effect on
    entry, so a busy key is split by bucket and only one small row per bucket
    crosses between them.
    """
    us = F.unix_micros(F.col(ts))
    d = df.withColumns({"__b": F.floor(us / F.lit(bucket_micros)).cast("bigint"), "__us": us})
    inner = Window.partitionBy(key, "__b").orderBy("__us", tie)
    prev = F.lag("__us").over(inner)
    d = d.withColumn("__start_in", F.when(prev.isNotNull() & (F.col("__us") - prev > F.lit(gap_micros)), F.col(ts)))
    upto = inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("__run", F.max("__start_in").over(upto))
    buckets = d.groupBy(key, "__b").agg(
        F.min("__us").alias("__first_us"), F.min(F.col(ts)).alias("__first_ts"),
        F.max("__us").alias("__last_us"), F.max("__start_in").alias("__last_start_in"))
    across = Window.partitionBy(key).orderBy("__b")
    prev_last = F.lag("__last_us").over(across)
    first_starts = prev_last.isNull() | (F.col("__first_us") - prev_last > F.lit(gap_micros))
    buckets = buckets.withColumn("__first_starts", first_starts)
    latest = F.coalesce(F.col("__last_start_in"), F.when(F.col("__first_starts"), F.col("__first_ts")))
    carried = F.last(latest, ignorenulls=True).over(across.rowsBetween(Window.unboundedPreceding, -1))
    entry = F.when(F.col("__first_starts"), F.col("__first_ts")).otherwise(carried)
    buckets = buckets.select(F.col(key).alias("__ck"), F.col("__b").alias("__cb"), entry.alias("__entry"))
    j = d.join(buckets.hint("merge"), (F.col(key) == F.col("__ck")) & (F.col("__b") == F.col("__cb")), "left")
    return j.withColumn(name, F.coalesce(F.col("__run"), F.col("__entry"))).drop(
        "__b", "__us", "__start_in", "__run", "__ck", "__cb", "__entry")
