"""The gold fraud-analytics table: each silver transaction with its label,
merchant-category description, card attributes and holder risk bands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlake.operators.enrich import left_enrich
from cardlake.operators.reshape import drop_lineage, stamp_lineage
from cardlake.plans.conform import TRANSACTION_OUTPUT
from cardlake.plans.silver import (
    silver_cards,
    silver_fraud_labels,
    silver_mcc,
    silver_transactions,
    silver_users,
)
from cardlake.session import RunIdentity
from cardlake.sources.landing import CARDS, LABEL_DOCS, MCC_DOCS, TRANSACTIONS, USERS, read_feed

CARD_ATTRIBUTES = ("card_brand", "card_type", "card_number_hash", "card_last_four", "expiry_date",
                   "has_chip", "num_cards_issued", "credit_limit", "account_open_date",
                   "year_pin_last_changed", "card_on_dark_web")
HOLDER_ATTRIBUTES = ("age_group", "credit_score_band", "debt_to_income_ratio")
GOLD_COLUMNS = TRANSACTION_OUTPUT + ("is_fraud", "mcc_description") + CARD_ATTRIBUTES + HOLDER_ATTRIBUTES


def enrich_fraud(tx: DataFrame, labels: DataFrame) -> DataFrame:
    """Adds ``is_fraud`` by transaction id; NULL when unlabelled.  Labels grow with the
    facts, so this is a shuffled join that reuses the transaction-id partitioning."""
    return left_enrich(tx, drop_lineage(labels).hint("merge"), "transaction_id", ["is_fraud"])


def enrich_merchant(tx: DataFrame, mcc: DataFrame) -> DataFrame:
    """Adds ``mcc_description`` by code."""
    return left_enrich(tx, drop_lineage(mcc), "mcc", ["mcc_description"])


def enrich_card(tx: DataFrame, cards: DataFrame) -> DataFrame:
    """Adds the card attributes by card id."""
    return left_enrich(tx, drop_lineage(cards), "card_id", list(CARD_ATTRIBUTES))


def enrich_user(tx: DataFrame, users: DataFrame) -> DataFrame:
    """Adds the holder's age group, credit band and debt-to-income ratio by client id."""
    return left_enrich(tx, drop_lineage(users), "client_id", list(HOLDER_ATTRIBUTES))


def gold_fraud_analytics(transactions: DataFrame, labels: DataFrame, mcc: DataFrame, cards: DataFrame,
                         users: DataFrame, run: RunIdentity) -> DataFrame:
    """Left-joins the silver dimensions onto silver transactions; one row per transaction.

    The labels join reuses the transaction-id partitioning left by de-duplication,
    and the other dimensions take joins that adaptive execution may turn into
    broadcasts by measured size, or split when a card or client is hot.
    """
    tx = drop_lineage(transactions).select(*TRANSACTION_OUTPUT)
    out = enrich_user(enrich_card(enrich_merchant(enrich_fraud(tx, labels), mcc), cards), users)
    return stamp_lineage(out.select(*GOLD_COLUMNS), run)


def build_gold(spark: SparkSession, landing: str, run: RunIdentity | None = None) -> DataFrame:
    """The gold table built from the raw feeds of a landing location."""
    run = run if run is not None else RunIdentity.replay()
    return gold_fraud_analytics(
        silver_transactions(read_feed(spark, landing, TRANSACTIONS), run),
        silver_fraud_labels(read_feed(spark, landing, LABEL_DOCS), run),
        silver_mcc(read_feed(spark, landing, MCC_DOCS), run),
        silver_cards(read_feed(spark, landing, CARDS), run),
        silver_users(read_feed(spark, landing, USERS), run),
        run,
    )


def gold_with(spark: SparkSession, landing: str, *feeds: str, run: RunIdentity | None = None) -> DataFrame:
    """The gold columns that come from transactions and the named feeds; no other feed is read."""
    run = run if run is not None else RunIdentity.replay()
    joins = {LABEL_DOCS: (enrich_fraud, silver_fraud_labels), MCC_DOCS: (enrich_merchant, silver_mcc),
             CARDS: (enrich_card, silver_cards), USERS: (enrich_user, silver_users)}
    out = drop_lineage(silver_transactions(read_feed(spark, landing, TRANSACTIONS), run)).select(*TRANSACTION_OUTPUT)
    for feed in feeds:
        enrich, silver = joins[feed]
        out = enrich(out, silver(read_feed(spark, landing, feed), run))
    return out


def gold_fraud_analytics_job(spark: SparkSession, landing: str, run: RunIdentity | None = None) -> DataFrame:
    return build_gold(spark, landing, run)
