"""Record versioning: keep the latest delivery per key, and full change history (SCD type 2)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.operators.quality import first_per_key
from cardlake.operators.sequences import MICROS_PER_DAY, previous_in_sequence, time_bucket


def latest_per_key(df: DataFrame, key: str, landed: str, columns: Sequence[str]) -> DataFrame:
    """One row per non-NULL key: the latest ``landed`` wins; ties go to the first by
    ``columns`` ascending with NULLs last.

    The rule is a total order on deliveries, so merging batches in any split, or
    merging a batch twice, gives the same table.
    """
    order = [F.col(landed).desc()] + [F.col(f"`{c}`").asc_nulls_last() for c in columns]
    return first_per_key(df.where(F.col(key).isNotNull()), [key], order)


def merge_latest(stored: DataFrame | None, batch: DataFrame, key: str, landed: str,
                 columns: Sequence[str]) -> DataFrame:
    """The current-state table after merging one batch of deliveries into ``stored``."""
    both = batch if stored is None else stored.unionByName(batch)
    return latest_per_key(both, key, landed, columns)


def history_scd2(df: DataFrame, key: str, landed: str, columns: Sequence[str]) -> DataFrame:
    """One row per version of each key with ``valid_from``, ``valid_to`` and ``is_current``.

    Deliveries are ordered by ``landed`` then ``columns`` (ascending, NULLs last); a
    delivery starts a version when any of ``columns`` differs from the delivery
    before it, NULL equal to NULL.  ``landed`` must never be NULL.  Neighbours are
    found per (key, landing day) with a carry across days, so a key with very many
    deliveries does not become one task.
    """
    d = df.where(F.col(key).isNotNull()).select(key, *columns, landed)
    order = [landed, *columns]
    prev = previous_in_sequence(d, key, order, time_bucket(F.col(landed), MICROS_PER_DAY), order, prefix="__prev_")
    changed = F.lit(False)
    for c in columns:
        changed = changed | ~F.col(f"`{c}`").eqNullSafe(F.col(f"`__prev_{c}`"))
    starts = prev.where(F.col(f"__prev_{landed}").isNull() | changed).select(
        key, *columns, F.col(landed).alias("valid_from"))
    vorder = ["valid_from", *columns]
    nxt = previous_in_sequence(starts, key, vorder, time_bucket(F.col("valid_from"), MICROS_PER_DAY),
                               ["valid_from"], prefix="__next_", descending=True)
    return nxt.select(key, *columns, "valid_from", F.col("__next_valid_from").alias("valid_to"),
                      F.col("__next_valid_from").isNull().alias("is_current"))
