"""Reading the bronze landing zone.

A landing location holds one Parquet table per raw feed.  Identifier columns are
64-bit integers; every other business field is the delivered text.  Raw CSV and
JSON files can be brought into the same shape with the scans below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardlake.session import join_path

# Raw feeds of the landing zone, by the name of their Parquet table.
TRANSACTIONS = "card_txns"
CARDS = "card_accounts"
USERS = "cardholders"
MCC_DOCS = "mcc_docs"
LABEL_DOCS = "fraud_docs"
FEEDS = (TRANSACTIONS, CARDS, USERS, MCC_DOCS, LABEL_DOCS)


def feed_path(landing: str, feed: str) -> str:
    return join_path(landing, f"{feed}.parquet")


def read_feed(spark: SparkSession, landing: str, feed: str) -> DataFrame:
    """One raw feed of a landing location as a DataFrame."""
    return spark.read.parquet(feed_path(landing, feed))


def scan_parquet_table(spark: SparkSession, name_or_path: str) -> DataFrame:
    """A catalog table by name, or a (partitioned) Parquet location by path.

    Partition columns are restored from the directory names either way.
    """
    if "/" not in name_or_path and spark.catalog.tableExists(name_or_path):
        return spark.table(name_or_path)
    return spark.read.parquet(name_or_path)


def scan_csv_strings(spark: SparkSession, path: str | list[str], keep: dict[str, str] | None = None) -> DataFrame:
    """Headed CSV with every column as text.

    Columns bind by header name, never by position; files in one directory whose
    headers differ are refused instead of being silently mislabelled.  Quotes inside a
    quoted field are doubled, and backslashes are ordinary characters.  Empty fields, quoted
    or not, are NULL, short rows are padded and extra fields dropped.  ``keep`` names further columns
    for properties of the file, such as ``{"src_file": "file_path"}``.
    """
    rows = (spark.read.option("header", True).option("inferSchema", False).option("escape", '"')
            .option("enforceSchema", False).option("mode", "PERMISSIVE").csv(path))
    return rows.select(*(F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in rows.columns), *(F.col(f"_metadata.{c}").alias(name) for name, c in (keep or {}).items()))


def scan_json_multiline(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Pretty-printed JSON files, one row per document."""
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_text_whole(spark: SparkSession, path: str, one_document_per_line: bool = False) -> DataFrame:
    """Text files as ``file_name, body`` rows: one row per file, or per line.

    A whole file is one document by default; files holding one JSON document per
    line must say so, because a whole-file parse of them keeps only the first.
    """
    df = spark.read.text(path, wholetext=not one_document_per_line)
    return df.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("body"))


def documents_from_files(spark: SparkSession, path: str, one_document_per_line: bool = False) -> DataFrame:
    """Label or code files as landed documents: doc_id, file_name, landed_at, body."""
    df = spark.read.text(path, wholetext=not one_document_per_line)
    return df.select(
        F.xxhash64(F.col("_metadata.file_path"), F.monotonically_increasing_id()).alias("doc_id")
        if one_document_per_line else F.xxhash64(F.col("_metadata.file_path")).alias("doc_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("body"),
    )
