"""Reshaping and lineage operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.session import RunIdentity

LINEAGE = ("pipeline_run_id", "ingestion_timestamp")


def explode_map(df: DataFrame, col: str | Column, key: str = "key", value: str = "value",
                keep: Sequence[str] = ()) -> DataFrame:
    """One row per map entry; a NULL or empty map yields no row."""
    c = F.col(col) if isinstance(col, str) else col
    return df.select(*keep, F.explode(c).alias(key, value))


def unpivot_columns(df: DataFrame, key: str = "key", value: str = "value", ids: Sequence[str] = ()) -> DataFrame:
    """Turns every column but ``ids`` into (name, value) rows, as text."""
    names = [c for c in df.columns if c not in ids]
    cast = df.select(*ids, *[F.col(f"`{c}`").cast("string").alias(c) for c in names])
    return cast.unpivot(list(ids), names, key, value)


def filter_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.dropna(subset=list(cols))


def stamp_lineage(df: DataFrame, run: RunIdentity) -> DataFrame:
    """Appends the run id and ingestion instant, equal on every row of a run."""
    return df.withColumns({
        "pipeline_run_id": F.lit(run.run_id),
        "ingestion_timestamp": F.lit(run.ingested_at).cast("timestamp"),
    })


def drop_lineage(df: DataFrame) -> DataFrame:
    return df.drop(*LINEAGE)
