"""Declared schemas and streaming reads of landing feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlake.session import join_path

# Landing schema of the transaction feed, declared so a stream never infers it.
TRANSACTION_FEED_SCHEMA = (
    "id bigint, date string, client_id bigint, card_id bigint, amount string, use_chip string, "
    "merchant_id bigint, merchant_city string, merchant_state string, zip string, mcc string, "
    "errors string, src_file string, landed_at timestamp")
# Landing schema of document feeds (label and code files).
DOCUMENT_FEED_SCHEMA = "doc_id bigint, file_name string, landed_at timestamp, body string"


def feed_glob(landing: str, feed: str) -> str:
    """A glob matching exactly ``<landing>/<feed>.parquet``, whether it is one file or a folder.

    File streams need a directory or a glob; the one-character class turns the
    table path into a glob without matching anything else.
    """
    return join_path(landing, f"{feed}.parq[u]et")


def stream_feed(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet feed read as a stream of landed files, oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
