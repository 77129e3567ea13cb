"""Silver tables: conformed, validated and de-duplicated raw feeds.

Each table has a DataFrame-level builder (raw DataFrame in, silver DataFrame out)
and a ``*_job`` entry point that reads the feed from a landing location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.operators.quality import (
    first_per_key,
    rejected_rows,
    rejection_reason,
    require_non_empty,
    valid_rows,
)
from cardlake.operators.reshape import stamp_lineage
from cardlake.plans.conform import (
    TRANSACTION_OUTPUT,
    conform_cards,
    conform_transactions,
    conform_users,
    label_entries,
    mcc_entries,
    transaction_rules,
)
from cardlake.session import RunIdentity
from cardlake.sources.landing import CARDS, LABEL_DOCS, MCC_DOCS, TRANSACTIONS, USERS, read_feed

TRANSACTION_PARTITIONS = ("transaction_year", "transaction_month")


def validated_transactions(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every raw line, conformed, with the reason of the first rule it fails or NULL."""
    return rejection_reason(conform_transactions(raw, keep), transaction_rules())


def valid_transactions(raw: DataFrame) -> DataFrame:
    """Conformed lines that pass validation, repeats kept."""
    return valid_rows(validated_transactions(raw))


def dedup_transactions(valid: DataFrame) -> DataFrame:
    """One row per transaction id: the first by the other 16 columns, ascending, NULLs last."""
    return first_per_key(valid.select(*TRANSACTION_OUTPUT), ["transaction_id"])


def silver_transactions(raw: DataFrame, run: RunIdentity) -> DataFrame:
    """Valid transaction lines, one per transaction id, stamped with the run."""
    return stamp_lineage(dedup_transactions(valid_transactions(raw)), run)


def transaction_quarantine(raw: DataFrame, run: RunIdentity) -> DataFrame:
    """Every rejected line, conformed, with its rejection reason; repeats kept."""
    return stamp_lineage(rejected_rows(validated_transactions(raw)), run)


def silver_cards(raw: DataFrame, run: RunIdentity) -> DataFrame:
    """One masked, typed row per card id (NULL ids collapse into one row)."""
    return stamp_lineage(first_per_key(conform_cards(raw), ["card_id"]), run)


def silver_users(raw: DataFrame, run: RunIdentity) -> DataFrame:
    """One masked, typed row per client id with ratio and risk bands."""
    return stamp_lineage(first_per_key(conform_users(raw), ["client_id"]), run)


def silver_mcc(docs: DataFrame, run: RunIdentity) -> DataFrame:
    """One row per merchant category code with the smallest description in byte order.

    Raises ``ValueError`` when the code documents hold no entry at all.
    """
    entries = mcc_entries(docs)
    require_non_empty(entries, "merchant category code files")
    codes = entries.groupBy("mcc").agg(F.min("mcc_description").alias("mcc_description"))
    return stamp_lineage(codes, run)


def silver_fraud_labels(docs: DataFrame, run: RunIdentity) -> DataFrame:
    """One row per labelled transaction id; false beats true, which beats NULL.

    A small document holds very many labels, so joins must not take the size of the files for that of the
    labels and send them whole to every task.
    """
    labels = label_entries(docs).groupBy("transaction_id").agg(F.min("is_fraud").alias("is_fraud"))
    return stamp_lineage(labels.hint("merge"), run)


def _run(landing: str, run: RunIdentity | None) -> RunIdentity:
    return run if run is not None else RunIdentity.replay()


def silver_transactions_job(spark: SparkSession, landing: str, run: RunIdentity | None = None) -> DataFrame:
    return silver_transactions(read_feed(spark, landing, TRANSACTIONS), _run(landing, run))


def transaction_quarantine_job(spark: SparkSession, landing: str, run: RunIdentity | None = None) -> DataFrame:
    return transaction_quarantine(read_feed(spark, landing, TRANSACTIONS), _run(landing, run))


def silver_cards_job(spark: SparkSession, landing: str, run: RunIdentity | None = None) -> DataFrame:
    return silver_cards(read_feed(spark, landing, CARDS), _run(landing, run))


def silver_users_job(spark: SparkSession, landing: str, run: RunIdentity | None = None) -> DataFrame:
    return silver_users(read_feed(spark, landing, USERS), _run(landing, run))


def silver_mcc_job(spark: SparkSession, landing: str, run: RunIdentity | None = None) -> DataFrame:
    return silver_mcc(read_feed(spark, landing, MCC_DOCS), _run(landing, run))


def silver_fraud_labels_job(spark: SparkSession, landing: str, run: RunIdentity | None = None) -> DataFrame:
    return silver_fraud_labels(read_feed(spark, landing, LABEL_DOCS), _run(landing, run))


__all__ = [
    "TRANSACTION_OUTPUT", "TRANSACTION_PARTITIONS", "rejected_rows", "valid_rows",
    "validated_transactions", "valid_transactions", "dedup_transactions", "silver_transactions",
    "transaction_quarantine", "silver_cards", "silver_users", "silver_mcc", "silver_fraud_labels",
    "silver_transactions_job", "transaction_quarantine_job", "silver_cards_job", "silver_users_job",
    "silver_mcc_job", "silver_fraud_labels_job",
]
