"""Spending analytics over silver transactions: statements, refunds, pivots,
rollups, rankings, per-card summaries, quantiles and distinct-count estimates."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.functions import ONLINE_METHOD, conditional_count, sum_where
from cardlake.functions.aggregates import TOTAL
from cardlake.plans.silver import silver_transactions
from cardlake.session import RunIdentity
from cardlake.sources.landing import TRANSACTIONS, read_feed

# Relative standard deviation asked of the HyperLogLog++ distinct-count sketches.
SKETCH_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def _zero_sum(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(TOTAL)


def client_monthly_statement(tx: DataFrame) -> DataFrame:
    """Per client and month: purchases, refunds, net amount, cards and merchants used."""
    amount = F.col("amount")
    return tx.groupBy("client_id", "transaction_year", "transaction_month").agg(
        conditional_count(amount > 0).alias("purchases"),
        sum_where(amount > 0, amount).alias("purchase_total"),
        conditional_count(amount < 0).alias("refunds"),
        sum_where(amount < 0, F.abs(amount)).alias("refund_total"),
        _zero_sum(amount).alias("net_amount"),
        F.count_distinct("card_id").alias("cards"),
        F.count_distinct("merchant_id").alias("merchants"),
    )


def credit_limit_breach(tx: DataFrame, cards: DataFrame) -> DataFrame:
    """Card-months whose positive spend exceeds the card's positive credit limit.

    Spend is aggregated per card and month before the join, so the join moves one
    row per card-month instead of every transaction.
    """
    spend = (tx.where(F.col("amount") > 0)
             .groupBy("card_id", "transaction_year", "transaction_month")
             .agg(F.sum("amount").cast(TOTAL).alias("spend")))
    limits = cards.where(F.col("card_id").isNotNull() & (F.col("credit_limit") > 0)).select("card_id", "credit_limit")
    return (spend.join(limits, "card_id")
            .where(F.col("spend") > F.col("credit_limit"))
            .select("card_id", "transaction_year", "transaction_month", "spend", "credit_limit",
                    (F.col("spend").cast("double") / F.col("credit_limit").cast("double")).alias("utilisation")))


def refund_summary_by_merchant(tx: DataFrame) -> DataFrame:
    """Refund count, refund and purchase totals and their ratio per merchant."""
    amount = F.col("amount")
    agg = tx.groupBy("merchant_id").agg(
        conditional_count(amount < 0).alias("refund_count"),
        sum_where(amount < 0, F.abs(amount)).alias("refund_total"),
        sum_where(amount > 0, amount).alias("purchase_total"))
    return agg.withColumn("refund_ratio", F.when(F.col("purchase_total") != 0,
                                                 F.col("refund_total").cast("double") / F.col("purchase_total").cast("double")))


# Transaction methods pivoted into columns, with the output column of each.
PIVOT_METHODS = (("Swipe Transaction", "swipe_amount"), ("Chip Transaction", "chip_amount"),
                 (ONLINE_METHOD, "online_amount"))


def method_spend_pivot(tx: DataFrame) -> DataFrame:
    """One row per client with the amount spent by each transaction method.

    The pivot is written as conditional sums in one aggregate, so the total comes
    from the same pass instead of a second aggregation and a join.
    """
    method = F.col("transaction_method")
    cols = [sum_where(method == F.lit(m), F.col("amount")).alias(name) for m, name in PIVOT_METHODS]
    return tx.groupBy("client_id").agg(*cols, _zero_sum(F.col("amount")).alias("total_amount"))


def spend_rollup_state_city(tx: DataFrame) -> DataFrame:
    """Spend per state and city, per state, and in total (levels 0, 1 and 2)."""
    rolled = tx.rollup("merchant_state", "merchant_city").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("transactions"),
        _zero_sum(F.col("amount")).alias("total_amount"))
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2)
    return rolled.select("merchant_state", "merchant_city", level.cast("int").alias("level"),
                         "transactions", "total_amount")


def top_merchants_by_spend(tx: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` merchants with the largest net spend, ties by smaller merchant id.

    The sort-and-limit plans as a per-partition top-k merged on one task, which
    holds at most ``k`` rows per input partition.
    """
    per_merchant = (tx.where(F.col("merchant_id").isNotNull())
                    .groupBy("merchant_id")
                    .agg(_zero_sum(F.col("amount")).alias("total_amount"), F.count(F.lit(1)).alias("transactions")))
    top = per_merchant.orderBy(F.col("total_amount").desc(), F.col("merchant_id").asc()).limit(k)
    w = Window.orderBy(F.col("total_amount").desc(), F.col("merchant_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "merchant_id", "total_amount", "transactions")


def top_clients_per_state(tx: DataFrame, k: int = 10) -> DataFrame:
    """Within each merchant state, the ``k`` clients with the largest positive spend."""
    spend = (tx.where(F.col("merchant_state").isNotNull() & (F.col("amount") > 0))
             .groupBy("merchant_state", "client_id").agg(F.sum("amount").cast(TOTAL).alias("spend")))
    w = Window.partitionBy("merchant_state").orderBy(F.col("spend").desc(), F.col("client_id").asc())
    ranked = spend.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("merchant_state", "rank", "client_id", "spend")


def latest_transaction_per_card(tx: DataFrame) -> DataFrame:
    """Each card's latest transaction, ties broken by the larger transaction id.

    A max over a struct led by (timestamp, id) is an aggregate with partial
    aggregation, so a very busy card is reduced before the shuffle.
    """
    latest = tx.groupBy("card_id").agg(F.max(F.struct(
        "transaction_timestamp", "transaction_id", "amount", "merchant_id", "transaction_method")).alias("t"))
    return latest.select("card_id", "t.transaction_id", "t.transaction_timestamp", "t.amount", "t.merchant_id",
                         "t.transaction_method")


def card_activity_span(tx: DataFrame) -> DataFrame:
    """Each card's first and last use, transaction count, active days and span in days."""
    agg = tx.groupBy("card_id").agg(
        F.min("transaction_timestamp").alias("first_at"),
        F.max("transaction_timestamp").alias("last_at"),
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("transaction_date").alias("active_days"),
        F.min("transaction_date").alias("d0"), F.max("transaction_date").alias("d1"))
    return agg.select("card_id", "first_at", "last_at", "transactions", "active_days",
                      F.datediff("d1", "d0").cast("int").alias("span_days"))


def exact_amount_median_by_mcc(tx: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of amounts per code, linearly interpolated.

    The exact percentile aggregate keeps a count per distinct amount and merges
    those maps across partitions, so its memory follows distinct amounts, not rows.
    """
    agg = tx.groupBy("mcc").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.percentile(F.col("amount").cast("double"), [0.5, 0.9]).alias("p"))
    return agg.select("mcc", "transactions", F.col("p")[0].alias("median_amount"), F.col("p")[1].alias("p90_amount"))


def approx_amount_quantiles_by_mcc(tx: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile per code from a mergeable quantile sketch.

    Each value is an amount of the group; the rank error is at most 1/accuracy.
    """
    agg = tx.groupBy("mcc").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("p"))
    return agg.select("mcc", "transactions", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"),
                      F.col("p")[2].alias("p99"))


def approx_distinct_cards_per_merchant(tx: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Exact transactions and a HyperLogLog estimate of distinct cards per merchant.

    There are very many merchants, most with few cards, so each has a sketch that grows with its cards.
    """
    log_size = min(max(math.ceil(2 * math.log2(1.04 / rsd)), 4), 21)
    return (tx.where(F.col("merchant_id").isNotNull())
            .groupBy("merchant_id")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("card_id", log_size)).alias("approx_cards")))


def approx_distinct_clients_per_month(tx: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Exact transactions and estimated distinct clients and cards per month."""
    return tx.groupBy("transaction_year", "transaction_month").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.approx_count_distinct("client_id", rsd).alias("approx_clients"),
        F.approx_count_distinct("card_id", rsd).alias("approx_cards"))


def amount_outliers_per_client(tx: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Transactions more than ``threshold`` population deviations from the client's mean.

    Client statistics are one aggregate (partial before the shuffle) joined back on
    client id; adaptive execution splits the join for a very busy client.
    """
    amount = F.col("amount").cast("double")
    stats = tx.groupBy("client_id").agg(
        (F.sum("amount").cast("double") / F.count(F.lit(1))).alias("client_mean"),
        # Rounding may leave equal amounts a deviation, which is exactly zero.
        F.when(F.min("amount") < F.max("amount"), F.stddev_pop(amount)).otherwise(0.0).alias("client_std"))
    joined = tx.select("transaction_id", "client_id", "amount").join(stats, "client_id")
    dev = F.col("amount").cast("double") - F.col("client_mean")
    return (joined.where((F.col("client_std") > 0) & (F.abs(dev) > F.lit(threshold) * F.col("client_std")))
            .select("transaction_id", "client_id", "amount", "client_mean", "client_std",
                    (dev / F.col("client_std")).alias("z")))


def merchant_category_spend_trend(tx: DataFrame) -> DataFrame:
    """Monthly transactions and net spend per merchant category with the change from
    the category's previous active month, to watch the category mix drift.

    The window runs over one row per (category, month), so a busy category is a
    few dozen rows, not its transactions.
    """
    monthly = tx.groupBy("mcc", "transaction_year", "transaction_month").agg(
        F.count(F.lit(1)).alias("transactions"), _zero_sum(F.col("amount")).alias("net_amount"))
    w = Window.partitionBy("mcc").orderBy("transaction_year", "transaction_month")
    prev = F.lag("net_amount").over(w)
    return monthly.select(
        "mcc", "transaction_year", "transaction_month", "transactions", "net_amount",
        prev.alias("previous_net_amount"),
        (F.col("net_amount") - prev).cast(TOTAL).alias("change"),
        F.when(prev != 0, (F.col("net_amount") - prev).cast("double") / F.abs(prev).cast("double"))
        .alias("relative_change"))


def card_first_use_after_open(tx: DataFrame, cards: DataFrame) -> DataFrame:
    """Days between each card's account-opening month and its first silver transaction.

    First use is aggregated per card before the join with the card table.
    """
    first = tx.groupBy("card_id").agg(F.min("transaction_date").alias("first_use_date"))
    opened = cards.where(F.col("card_id").isNotNull()).select("card_id", "account_open_date")
    return first.join(opened, "card_id").select(
        "card_id", "account_open_date", "first_use_date",
        F.datediff("first_use_date", "account_open_date").alias("days_to_first_use"))


def _silver(spark: SparkSession, landing: str, run: RunIdentity | None = None) -> DataFrame:
    run = run if run is not None else RunIdentity.replay()
    return silver_transactions(read_feed(spark, landing, TRANSACTIONS), run)


def client_monthly_statement_job(spark: SparkSession, landing: str) -> DataFrame:
    return client_monthly_statement(_silver(spark, landing))


def credit_limit_breach_job(spark: SparkSession, landing: str) -> DataFrame:
    from cardlake.plans.silver import silver_cards_job
    return credit_limit_breach(_silver(spark, landing), silver_cards_job(spark, landing))


def refund_summary_by_merchant_job(spark: SparkSession, landing: str) -> DataFrame:
    return refund_summary_by_merchant(_silver(spark, landing))


def method_spend_pivot_job(spark: SparkSession, landing: str) -> DataFrame:
    return method_spend_pivot(_silver(spark, landing))


def spend_rollup_state_city_job(spark: SparkSession, landing: str) -> DataFrame:
    return spend_rollup_state_city(_silver(spark, landing))


def top_merchants_by_spend_job(spark: SparkSession, landing: str, k: int = 100) -> DataFrame:
    return top_merchants_by_spend(_silver(spark, landing), k)


def top_clients_per_state_job(spark: SparkSession, landing: str, k: int = 10) -> DataFrame:
    return top_clients_per_state(_silver(spark, landing), k)


def latest_transaction_per_card_job(spark: SparkSession, landing: str) -> DataFrame:
    return latest_transaction_per_card(_silver(spark, landing))


def card_activity_span_job(spark: SparkSession, landing: str) -> DataFrame:
    return card_activity_span(_silver(spark, landing))


def exact_amount_median_by_mcc_job(spark: SparkSession, landing: str) -> DataFrame:
    return exact_amount_median_by_mcc(_silver(spark, landing))


def approx_amount_quantiles_by_mcc_job(spark: SparkSession, landing: str) -> DataFrame:
    return approx_amount_quantiles_by_mcc(_silver(spark, landing))


def approx_distinct_cards_per_merchant_job(spark: SparkSession, landing: str) -> DataFrame:
    return approx_distinct_cards_per_merchant(_silver(spark, landing))


def approx_distinct_clients_per_month_job(spark: SparkSession, landing: str) -> DataFrame:
    return approx_distinct_clients_per_month(_silver(spark, landing))


def amount_outliers_per_client_job(spark: SparkSession, landing: str) -> DataFrame:
    return amount_outliers_per_client(_silver(spark, landing))


def merchant_category_spend_trend_job(spark: SparkSession, landing: str) -> DataFrame:
    return merchant_category_spend_trend(_silver(spark, landing))


def card_first_use_after_open_job(spark: SparkSession, landing: str) -> DataFrame:
    from cardlake.plans.silver import silver_cards_job
    return card_first_use_after_open(_silver(spark, landing), silver_cards_job(spark, landing))
