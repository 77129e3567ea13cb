"""Landing of delivered CSV and JSON files as the raw feeds that the silver jobs read."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.operators.quality import require_columns
from cardlake.plans.audits import REQUIRED_COLUMNS
from cardlake.plans.conform import TRANSACTION_COLUMNS
from cardlake.sources.landing import CARDS, LABEL_DOCS, MCC_DOCS, TRANSACTIONS, USERS, documents_from_files, feed_path, scan_csv_strings

IDENTIFIERS = ("id", "client_id", "card_id", "merchant_id")
#: The column of each feed that names the file a row came in.
FILE_COLUMNS = {TRANSACTIONS: "src_file", CARDS: "src_file", USERS: "src_file", MCC_DOCS: "file_name", LABEL_DOCS: "file_name"}


def delivered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the headed CSV files at ``path`` with ``src_file`` and ``landed_at``.

    Fields stay the delivered text, but for identifiers, which become 64-bit integers.  Files may order their columns
    as they like: those with the same header are read together, for which the first line of each is read beforehand.
    """
    headers: dict[tuple[str, ...], list[str]] = {}
    for file in spark.read.text(path).inputFiles():
        headers.setdefault(tuple(spark.read.option("header", True).csv(file).columns), []).append(file)
    keep = {"src_file": "file_path", "landed_at": "file_modification_time"}
    lines = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), (scan_csv_strings(spark, files, keep) for files in headers.values()))
    return lines.withColumns({c: F.col(c).try_cast("bigint") for c in IDENTIFIERS if c in lines.columns})


def land_raw_files(spark: SparkSession, files: Mapping[str, str], landing: str) -> DataFrame:
    """Stores the files at one input path per feed as raw feeds in ``landing``; returns the landed transaction lines.

    Transactions, cards and card holders are CSV; labels and merchant codes are JSON, one document per file.  A missing
    required column raises ``ValueError`` before anything is stored.  Each file is a partition of its own: landing it again
    replaces its lines, and files landed earlier stay.
    """
    feeds = {feed: documents_from_files(spark, path) if feed in (MCC_DOCS, LABEL_DOCS) else delivered_lines(spark, path)
             for feed, path in files.items()}
    for feed, rows in feeds.items():
        require_columns(rows, REQUIRED_COLUMNS[feed], feed)
    for feed, rows in feeds.items():
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "snappy")
         .partitionBy(FILE_COLUMNS[feed]).parquet(feed_path(landing, feed)))
    landed = spark.read.schema(feeds[TRANSACTIONS].schema).parquet(feed_path(landing, TRANSACTIONS))
    return landed.select(*TRANSACTION_COLUMNS, "src_file", "landed_at")
