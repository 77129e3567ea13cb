"""Exact de-duplication by sorting content.

Sampled splitters range-partition the texts, an external sort puts equal texts next to
each other, and a full comparison of neighbours finds the runs of copies.  The sort key starts
with a short head and a 64-bit hash of the text, so the sampled splitters stay small
however long the texts are.

Copies that are too many for one task are counted beforehand and sorted in several pieces.
Each piece gives one row of a few bytes, and these rows meet by the SHA-256 digest of their text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.tables import only_rows, store

HEAD_CHARS = 16
PIECE_BYTES = 64 << 20


def unchanged(text: Column) -> Column:
    return text


def _groups(rows: DataFrame, keep: str, piece_bytes: int) -> DataFrame:
    """``text_sha256, keep_id, group_size`` for each different text of ``rows`` (``doc_id``, ``text``)."""
    chosen = {"min": F.min, "max": F.max}[keep]
    hashed = rows.withColumn("hash", F.xxhash64("text"))
    # At most one row of 16 bytes for each piece_bytes of text, so a few megabytes for 100 TB.
    crowded = (hashed.groupBy("hash").agg(F.sum(F.octet_length("text") + F.lit(64)).alias("bytes")).where(F.col("bytes") > piece_bytes)
               .select("hash", F.ceil(F.col("bytes") / piece_bytes).alias("pieces")))
    place = ["head", "hash", "piece"]
    piece = F.coalesce(F.pmod(F.xxhash64("doc_id", F.monotonically_increasing_id()), "pieces"), F.lit(0))
    sorted_rows = (hashed.join(F.broadcast(crowded), "hash", "left").select("doc_id", "text", "hash", F.substring("text", 1, HEAD_CHARS).alias("head"), piece.alias("piece"))
                   .repartitionByRange(*place).sortWithinPartitions(*place, "text"))
    neighbours = Window.partitionBy(*place).orderBy("text")
    runs = (sorted_rows
            .withColumn("starts", F.coalesce(F.col("text") != F.lag("text").over(neighbours), F.lit(True)))
            .withColumn("run", F.sum(F.col("starts").cast("long")).over(
                neighbours.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .groupBy(*place, "run")
            .agg(F.first("text").alias("text"), chosen("doc_id").alias("keep_id"), F.count("*").alias("size")))
    groups = (runs.select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "size")
              .groupBy("text_sha256").agg(chosen("keep_id").alias("keep_id"), F.sum("size").alias("group_size")))
    return store(groups, "text-groups")  # joined as a plain table, whose skewed partitions Spark can split


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "min",
                     normalise: Callable[[Column], Column] = unchanged, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Rows are copies when their normalised texts are identical; a NULL text counts as
    empty, and empty texts are copies of each other.  ``keep`` ("min" or "max") says which
    identifier of a group stays.  Repeated rows count separately in ``group_size`` and
    share one decision.  A row without an identifier stays only if no copy has one.
    An empty table gives an empty result; further columns are ignored.  Copies with more than ``piece_bytes``
    of text are sorted in pieces.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), normalise(F.coalesce(F.col(text_col), F.lit(""))).alias("text"))
    return (rows.select("doc_id", F.sha2("text", 256).alias("text_sha256")).join(_groups(rows, keep, piece_bytes), "text_sha256")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "min", piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Exactly one row of ``docs`` for each different text, with all columns.

    Identifiers may be NULL, repeated, or shared by different texts; of rows that agree in identifier and text one stays.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return only_rows(docs, _groups(rows, keep, piece_bytes).select(F.col("keep_id").alias("doc_id"), "text_sha256"), id_col, text_col)
