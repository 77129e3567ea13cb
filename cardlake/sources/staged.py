"""Replacing rows of a stored table so that a stop at any point neither loses nor repeats any.

A batch's new rows first go whole to a staging folder.  A log beside the table then records
the batch as staged, the rows are copied into the table, and the log records it as applied.  A
run that finds a staged batch without the second record copies it again before it does
anything else, so it never reads a table that is half replaced.  The log also says up to which
landing time the feed has been merged, from where the next run goes on.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.session import join_path
from cardlake.sources.keyed_store import _fs
from cardlake.sources.sinks import write_parquet, write_partition

STAGED, APPLIED = "staged", "applied"


def _log(table: str) -> str:
    return table.rstrip("/") + ".log"


def _records(spark: SparkSession, table: str) -> dict[str, str]:
    """Log file names with their paths; none before the first batch."""
    fs, p = _fs(spark, _log(table))
    if not fs.exists(p):
        return {}
    return {s.getPath().getName(): s.getPath().toString() for s in fs.listStatus(p) if s.getPath().getName().endswith(".json")}


def _record(spark: SparkSession, table: str, batch: int, state: str, content: Mapping[str, object]) -> None:
    """Writes a record under another name first, so that one with its final name is whole."""
    fs, p = _fs(spark, join_path(_log(table), f"{uuid.uuid4().hex}.tmp"))
    out = fs.create(p, True)
    out.write(bytearray(json.dumps(content).encode()))
    out.close()
    fs.rename(p, _fs(spark, join_path(_log(table), f"{batch:09d}.{state}.json"))[1])


def _last_staged(spark: SparkSession, table: str) -> tuple[int, dict | None, bool]:
    """Number and content of the last staged batch (0 and None without one), and whether it was applied."""
    records = _records(spark, table)
    staged = sorted(n for n in records if n.endswith(f".{STAGED}.json"))
    if not staged:
        return 0, None, True
    batch = int(staged[-1].split(".")[0])
    text = spark.read.text(records[staged[-1]], wholetext=True).first()["value"]
    return batch, json.loads(text), f"{batch:09d}.{APPLIED}.json" in records


def _apply(spark: SparkSession, table: str, batch: int, content: Mapping) -> None:
    rows = spark.read.parquet(content["rows"])
    columns = content["partition_by"]
    if columns:
        (rows.hint("rebalance", *columns).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .option("compression", "snappy").partitionBy(*columns).parquet(table))
        for values in content["emptied"]:
            write_partition(rows.where(F.lit(False)), table, values)
    else:
        write_parquet(rows, table)
    _record(spark, table, batch, APPLIED, {})


def resume(spark: SparkSession, table: str) -> tuple[int, int | None]:
    """Finishes a batch that was staged but not applied.

    Returns the number of the next batch and the landing time, in microseconds since 1970, up
    to which the table holds the feed (None before the first batch).
    """
    batch, content, applied = _last_staged(spark, table)
    if content is None:
        return 1, None
    if not applied:
        _apply(spark, table, batch, content)
    return batch + 1, content["until"]


def replace_rows(spark: SparkSession, table: str, batch: int, until: int | None, rows: DataFrame,
                 partition_by: Sequence[str] = (), emptied: Sequence[Mapping[str, object]] = ()) -> None:
    """Makes ``rows`` the content of the table, or of the partitions they lie in, and of no row that of ``emptied``.

    Partitions in ``emptied`` for which there are rows hold these.
    """
    staging = join_path(_log(table), f"rows-{uuid.uuid4().hex}")
    write_parquet(rows, staging)
    if emptied:
        filled = {tuple(r) for r in spark.read.schema(rows.schema).parquet(staging).select(*partition_by).distinct().collect()}
        emptied = [e for e in emptied if tuple(e[c] for c in partition_by) not in filled]
    content = {"until": until, "rows": staging, "partition_by": list(partition_by), "emptied": [dict(e) for e in emptied]}
    _record(spark, table, batch, STAGED, content)
    _apply(spark, table, batch, content)
    fs, p = _fs(spark, staging)
    fs.delete(p, True)  # written above, and applied
