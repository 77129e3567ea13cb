"""Parquet sinks that replace what they write, so that reruns are idempotent."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from cardlake.session import join_path


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replaces ``path`` with Snappy Parquet, optionally partitioned.

    A partitioned write is rebalanced on its partition columns first: adaptive
    execution then splits large partitions into advisory-sized tasks, so each task
    writes few files and no single task writes a whole busy month.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_partition(df: DataFrame, table_path: str, values: Mapping[str, object]) -> str:
    """Replaces exactly one partition directory of a partitioned table.

    ``df`` holds the partition's rows; its partition columns are dropped because the
    directory names carry them.  Other partitions keep their files.  Writing no rows
    leaves an empty partition behind.
    """
    sub = "/".join(f"{k}={v}" for k, v in values.items())
    target = join_path(table_path, sub)
    df.drop(*values.keys()).write.mode("overwrite").option("compression", "snappy").parquet(target)
    return target


def append_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode("append").option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
