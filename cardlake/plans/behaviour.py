"""Card behaviour analytics: velocity features, sessions, impossible travel,
double charges, compromise points, identity clusters and review samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.functions.aggregates import TOTAL
from cardlake.operators.components import connected_components
from cardlake.operators.pairs import pairs_within
from cardlake.operators.sequences import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    previous_in_sequence,
    session_starts,
    time_bucket,
    trailing_window_sums,
)
from cardlake.plans.gold import gold_with
from cardlake.plans.silver import silver_cards, silver_transactions, silver_users
from cardlake.session import RunIdentity
from cardlake.sources.landing import CARDS, LABEL_DOCS, TRANSACTIONS, USERS, read_feed

THIRTY_DAYS = 30 * MICROS_PER_DAY


def rolling_30day_card_spend(tx: DataFrame, days: int = 30) -> DataFrame:
    """For every transaction, the card's count and spend over ``(t - days, t]``."""
    out = trailing_window_sums(
        tx.select("transaction_id", "card_id", "transaction_timestamp", "amount"),
        "card_id", "transaction_timestamp", days * MICROS_PER_DAY,
        {"count_30d": F.count(F.lit(1)), "spend_30d": F.sum("amount")})
    return out.select("transaction_id", "card_id", "transaction_timestamp", "count_30d",
                      F.col("spend_30d").cast(TOTAL).alias("spend_30d"))


def time_since_previous_transaction(tx: DataFrame) -> DataFrame:
    """Seconds since the card's previous transaction (ordered by time, then id)."""
    d = tx.select("transaction_id", "card_id", "transaction_timestamp")
    out = previous_in_sequence(d, "card_id", ["transaction_timestamp", "transaction_id"],
                               time_bucket(F.col("transaction_timestamp"), MICROS_PER_DAY),
                               ["transaction_id", "transaction_timestamp"])
    seconds = F.floor((F.unix_micros("transaction_timestamp") - F.unix_micros("previous_transaction_timestamp"))
                      / F.lit(MICROS_PER_SECOND)).cast("bigint")
    return out.select("transaction_id", "card_id", "previous_transaction_id", seconds.alias("seconds_since_previous"))


def card_sessions(tx: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each card's transactions separated by more than ``gap_minutes`` of quiet."""
    d = tx.select("transaction_id", "card_id", "transaction_timestamp", "amount", "merchant_id")
    d = session_starts(d, "card_id", "transaction_timestamp", "transaction_id",
                       gap_minutes * 60 * MICROS_PER_SECOND, MICROS_PER_DAY)
    return d.groupBy("card_id", "session_start").agg(
        F.max("transaction_timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").cast(TOTAL).alias("total_amount"),
        F.count_distinct("merchant_id").alias("merchants"))


def impossible_travel(tx: DataFrame, window_minutes: int = 60) -> DataFrame:
    """Card-present transactions on one card in different states at most a window apart."""
    present = tx.where((F.col("is_card_present") == F.lit(True)) & F.col("merchant_state").isNotNull())
    p = pairs_within(present, ["card_id"], "transaction_timestamp", "transaction_id", window_minutes * 60,
                     differ="merchant_state")
    return (p.select("card_id", "first_transaction_id", "second_transaction_id",
                    F.col("first_merchant_state").alias("first_state"),
                    F.col("second_merchant_state").alias("second_state"), "seconds_apart"))


def duplicate_charge_detection(tx: DataFrame, window_minutes: int = 10) -> DataFrame:
    """Pairs on one card, merchant and positive amount at most a window apart."""
    candidates = tx.where(F.col("merchant_id").isNotNull() & (F.col("amount") > 0))
    p = pairs_within(candidates, ["card_id", "merchant_id", "amount"], "transaction_timestamp",
                     "transaction_id", window_minutes * 60)
    return p.select("card_id", "merchant_id", "amount", "first_transaction_id", "second_transaction_id",
                    "seconds_apart")


def compromise_point_candidates(gold: DataFrame, days: int = 30) -> DataFrame:
    """Merchants visited by later-defrauded cards in the ``days`` before their first fraud."""
    g = gold.select("card_id", "merchant_id", "transaction_timestamp", "is_fraud")
    first_fraud = (g.where(F.col("is_fraud") == F.lit(True)).groupBy("card_id")
                   .agg(F.min("transaction_timestamp").alias("first_fraud")))
    visits = (g.where(F.col("merchant_id").isNotNull() & ~F.coalesce(F.col("is_fraud"), F.lit(False)))
              .join(first_fraud, "card_id")
              .where((F.unix_micros("transaction_timestamp") < F.unix_micros("first_fraud"))
                     & (F.unix_micros("transaction_timestamp")
                        >= F.unix_micros("first_fraud") - F.lit(days * MICROS_PER_DAY))))
    compromised = visits.groupBy("merchant_id").agg(F.count_distinct("card_id").alias("compromised_cards"))
    visiting = (g.where(F.col("merchant_id").isNotNull()).groupBy("merchant_id")
                .agg(F.count_distinct("card_id").alias("visiting_cards")))
    return (compromised.join(visiting, "merchant_id")
            .select("merchant_id", "compromised_cards", "visiting_cards",
                    (F.col("compromised_cards").cast("double") / F.col("visiting_cards").cast("double"))
                    .alias("compromise_rate")))


def identity_clusters(users: DataFrame, cards: DataFrame) -> DataFrame:
    """Clients linked by a shared address or card number, as connected components.

    Each shared value links its holders to the smallest of them (a star), so a value
    held by many clients adds one edge per client rather than one per pair.
    """
    holders = users.where(F.col("client_id").isNotNull()).select("client_id", "address_hash")
    by_address = holders.where(F.col("address_hash").isNotNull()).select(
        F.col("address_hash").alias("shared"), "client_id")
    by_number = (cards.where(F.col("card_id").isNotNull() & F.col("card_number_hash").isNotNull()
                             & F.col("client_id").isNotNull())
                 .join(holders.select("client_id"), "client_id", "left_semi")
                 .select(F.concat(F.lit("card:"), F.col("card_number_hash")).alias("shared"), "client_id"))
    members = by_address.withColumn("shared", F.concat(F.lit("addr:"), F.col("shared"))).unionByName(by_number)
    hub = members.groupBy("shared").agg(F.min("client_id").alias("hub"))
    edges = members.join(hub, "shared").where(F.col("client_id") != F.col("hub")) \
        .select(F.col("client_id").alias("u"), F.col("hub").alias("v"))
    comps = connected_components(edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (comps.join(sizes, "component").where(F.col("cluster_size") >= 2)
            .select(F.col("node").alias("client_id"), F.col("component").alias("cluster_id"), "cluster_size"))


def stratified_fraud_sample(gold: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Every fraud transaction plus each other transaction with probability ``fraction``.

    The draw is a hash of the seed and transaction id, so it does not depend on
    partitioning or row order and the same seed always gives the same sample.
    """
    u = (F.pmod(F.xxhash64(F.lit(seed), F.col("transaction_id")), F.lit(1 << 53)).cast("double")
         / F.lit(float(1 << 53)))
    keep = (F.col("is_fraud") == F.lit(True)) | (u < F.lit(fraction))
    return gold.where(F.coalesce(keep, F.lit(False))).select(
        "transaction_id", "is_fraud", "transaction_timestamp", "amount", "card_brand", "mcc")


def _tx(spark: SparkSession, landing: str) -> DataFrame:
    return silver_transactions(read_feed(spark, landing, TRANSACTIONS), RunIdentity.replay())


def rolling_30day_card_spend_job(spark: SparkSession, landing: str) -> DataFrame:
    return rolling_30day_card_spend(_tx(spark, landing))


def time_since_previous_transaction_job(spark: SparkSession, landing: str) -> DataFrame:
    return time_since_previous_transaction(_tx(spark, landing))


def card_sessions_job(spark: SparkSession, landing: str, gap_minutes: int = 30) -> DataFrame:
    return card_sessions(_tx(spark, landing), gap_minutes)


def impossible_travel_job(spark: SparkSession, landing: str, window_minutes: int = 60) -> DataFrame:
    return impossible_travel(_tx(spark, landing), window_minutes)


def duplicate_charge_detection_job(spark: SparkSession, landing: str, window_minutes: int = 10) -> DataFrame:
    return duplicate_charge_detection(_tx(spark, landing), window_minutes)


def compromise_point_candidates_job(spark: SparkSession, landing: str) -> DataFrame:
    return compromise_point_candidates(gold_with(spark, landing, LABEL_DOCS))


def identity_clusters_job(spark: SparkSession, landing: str) -> DataFrame:
    run = RunIdentity.replay()
    return identity_clusters(silver_users(read_feed(spark, landing, USERS), run),
                             silver_cards(read_feed(spark, landing, CARDS), run))


def stratified_fraud_sample_job(spark: SparkSession, landing: str, fraction: float = 0.01,
                                seed: int = 17) -> DataFrame:
    return stratified_fraud_sample(gold_with(spark, landing, LABEL_DOCS, CARDS), fraction, seed)
