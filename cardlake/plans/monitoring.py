"""Watching deliveries and fraud checks: value drift, a backtest of the checks, and stored activity summaries."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.functions import lenient_long, parse_json_field_map, parse_yes_no, utc_date
from cardlake.plans.audits import client_card_mismatch
from cardlake.plans.behaviour import duplicate_charge_detection, impossible_travel
from cardlake.plans.conform import CARD_OUTPUT, LABEL_FIELD, conform_cards, conform_transactions, conform_users
from cardlake.plans.gold import gold_with
from cardlake.plans.jobs import store_and_read
from cardlake.plans.reports import expired_card_use, use_before_account_open
from cardlake.plans.silver import TRANSACTION_PARTITIONS, silver_cards, silver_transactions, validated_transactions
from cardlake.plans.spending import amount_outliers_per_client
from cardlake.session import RunIdentity, work_dir
from cardlake.sources.landing import CARDS, LABEL_DOCS, TRANSACTIONS, USERS, read_feed

WATCHED = ("transaction_method", "merchant_state", "mcc", "transaction_errors")
#: Distinct amounts depend on the number of lines, so chance is judged as for this many values.
AMOUNT_VALUES = 4
SKETCH_BITS = 14
# Delivered fields that are more than text, with the typed columns that hold them.
TYPED_TRANSACTION_FIELDS = {"id": "transaction_id", "date": "transaction_timestamp", "client_id": "client_id", "card_id": "card_id",
                            "amount": "amount", "merchant_id": "merchant_id", "mcc": "mcc"}
TYPED_CARD_FIELDS = {"id": "card_id", "client_id": "client_id", "expires": "expiry_date", "acct_open_date": "account_open_date",
                     **{c: c for c in ("has_chip", "num_cards_issued", "credit_limit", "year_pin_last_changed", "card_on_dark_web")}}
TYPED_USER_FIELDS = {"id": "client_id", **{c: c for c in ("current_age", "retirement_age", "birth_year", "birth_month", "latitude", "longitude", "per_capita_income",
                                                         "yearly_income", "total_debt", "credit_score", "num_credit_cards")}}


def delivery_drift(raw: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """How far the values of each month's delivered lines lie from those of the delivery before.

    ``distance`` is the share of lines that would have to change their value to make both deliveries alike; for amounts it is
    the largest difference between the shares of lines up to an amount.  ``chance`` is what equal sources would show by
    chance, and ``drifted`` marks distances that exceed it by more than ``tolerance``.

    Lines are counted by value before anything else, so the comparison handles values, not lines.
    """
    lines = conform_transactions(raw, keep=("landed_at",)).withColumn("landed_month", F.trunc(utc_date(F.col("landed_at")), "month").cast("date"))
    values = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in (*WATCHED, "amount")))
    counts = lines.select("landed_month", F.inline(values)).groupBy("landed_month", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))

    order = Window.orderBy("landed_month")  # over one row per month
    months = (counts.where(F.col("column_name") == "amount").groupBy("landed_month").agg(F.sum("n").alias("lines"))
              .withColumns({"previous_lines": F.lag("lines").over(order), "next_month": F.lead("landed_month").over(order), "next_lines": F.lead("lines").over(order)}))
    placed = counts.join(F.broadcast(months), "landed_month")
    own = placed.where("previous_lines IS NOT NULL").select("landed_month", "column_name", "value", "lines", "previous_lines", (F.col("n") / F.col("lines")).alias("share"))
    before = placed.where("next_month IS NOT NULL").select(F.col("next_month").alias("landed_month"), "column_name", "value", F.col("next_lines").alias("lines"),
                                                           F.col("lines").alias("previous_lines"), (-F.col("n") / F.col("lines")).alias("share"))
    delivery = ["landed_month", "column_name", "lines", "previous_lines"]
    moved = own.unionByName(before).groupBy(*delivery, "value").agg(F.sum("share").alias("share"))
    by_value = moved.where(F.col("column_name") != "amount").groupBy(*delivery).agg((F.sum(F.abs("share")) / 2).alias("distance"), F.count(F.lit(1)).alias("values"))
    up_to = Window.partitionBy("landed_month").orderBy(F.col("value").cast("decimal(18,2)").asc_nulls_first())
    by_amount = (moved.where(F.col("column_name") == "amount").withColumn("up_to", F.abs(F.sum("share").over(up_to)))
                 .groupBy(*delivery).agg(F.max("up_to").alias("distance"), F.lit(AMOUNT_VALUES).cast("long").alias("values")))
    chance = F.sqrt(F.col("values") * (1 / F.col("lines") + 1 / F.col("previous_lines"))) / 2
    return by_value.unionByName(by_amount).select(*delivery, "distance", chance.alias("chance"), (F.col("distance") - chance > tolerance).alias("drifted"))


def data_quality_dashboard(lines: DataFrame, cards: DataFrame, users: DataFrame, labels: DataFrame) -> DataFrame:
    """For each raw feed and month of arrival, how many delivered rows fail each quality check.

    Rows of transactions, cards and holders are checked for mandatory fields, for text that its column's type can't hold, and for
    repeated ids: an id counts once, in the month it first arrived.  Label files are checked for their form and for entries
    without a usable id or label.  Checks that nothing fails are listed too.
    """
    def typed(raw: DataFrame, conform: Callable[..., DataFrame], columns: dict[str, str]) -> DataFrame:
        """Rows with ``lost``: whether some delivered text has no value in its typed column."""
        delivered = F.struct(*(F.col(c).cast("string").alias(c) for c in columns)).alias("delivered")
        rows = conform(raw.select("*", delivered), keep=("landed_at", "delivered"))
        lost = reduce(Column.__or__, ((F.trim(f"delivered.{c}") != "") & F.col(to).isNull() for c, to in columns.items()))
        return rows.withColumn("lost", F.coalesce(lost, F.lit(False)))

    tx = typed(lines, validated_transactions, TYPED_TRANSACTION_FIELDS)
    feeds = [_failures(tx, TRANSACTIONS, "transaction_id", F.col("rejection_reason").isNotNull()),
             _failures(typed(cards, conform_cards, TYPED_CARD_FIELDS), CARDS, "card_id", F.col("card_id").isNull()),
             _failures(typed(users, conform_users, TYPED_USER_FIELDS), USERS, "client_id", F.col("client_id").isNull())]
    entries = labels.select(_landed_month(), F.map_entries(parse_json_field_map("body", LABEL_FIELD)).alias("entries"))
    unusable = F.exists("entries", lambda e: lenient_long(e["key"]).isNull() | parse_yes_no(e["value"]).isNull())
    files = entries.groupBy("landed_month").agg(F.count(F.lit(1)).alias("rows_checked"), F.count_if(F.col("entries").isNull()).alias("file_schema"), F.count_if(unusable).alias("fraud_labels"))
    return reduce(DataFrame.unionAll, [*feeds, _by_check(files, LABEL_DOCS, ("file_schema", "fraud_labels"))])


def _landed_month() -> Column:
    return F.trunc(utc_date(F.col("landed_at")), "month").cast("date").alias("landed_month")


def _failures(rows: DataFrame, feed: str, key: str, incomplete: Column) -> DataFrame:
    # Counted by id and month first, so an id repeated on many rows costs no more than another.
    by_id = rows.select(key, _landed_month(), incomplete.alias("incomplete"), "lost").groupBy(key, "landed_month").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("incomplete").alias("mandatory_fields"), F.count_if("lost").alias("data_types"))
    first = F.row_number().over(Window.partitionBy(key).orderBy("landed_month")) == 1
    repeats = F.when(F.col(key).isNotNull(), F.col("n") - F.col("first").cast("int")).otherwise(0)
    months = by_id.withColumn("first", first).groupBy("landed_month").agg(F.sum("n").alias("rows_checked"), *(F.sum(c).alias(c) for c in ("mandatory_fields", "data_types")), F.sum(repeats).alias("duplicates"))
    return _by_check(months, feed, ("mandatory_fields", "data_types", "duplicates"))


def _by_check(months: DataFrame, feed: str, checks: Sequence[str]) -> DataFrame:
    failed = F.inline(F.array(*(F.struct(F.lit(c).alias("check_name"), F.col(c).alias("rows_failed")) for c in checks)))
    return months.select("landed_month", "rows_checked", failed).select(F.lit(feed).alias("feed"), "landed_month", "check_name", "rows_checked", "rows_failed")


def fraud_check_backtest(gold: DataFrame, cards: DataFrame) -> DataFrame:
    """What each fraud check flags, how much of that is fraud, and what share of all fraud it finds.

    ``gold`` needs labels and card attributes.  A row 'any' counts what at least one check flags.
    """
    checks = {
        "impossible_travel": impossible_travel(gold).select(F.col("second_transaction_id").alias("transaction_id")),
        "duplicate_charge_detection": duplicate_charge_detection(gold).select(F.col("second_transaction_id").alias("transaction_id")),
        "amount_outliers_per_client": amount_outliers_per_client(gold),
        "client_card_mismatch": client_card_mismatch(gold, cards),
        "expired_card_use": expired_card_use(gold),
        "use_before_account_open": use_before_account_open(gold),
        "streaming_dark_web_alerts": gold.where("card_on_dark_web"),
    }
    flags = reduce(DataFrame.unionAll, (rows.select("transaction_id", F.lit(name).alias("check_name")) for name, rows in checks.items()))
    # One row per flagged transaction, with the checks that flag it.
    flagged = flags.groupBy("transaction_id").agg(F.collect_set("check_name").alias("checks"))
    marked = gold.select("transaction_id", "is_fraud").join(flagged, "transaction_id", "left")
    names = [*checks, "any"]
    totals = marked.agg(F.count_if("is_fraud").alias("all_fraud"), *(
        F.struct(F.count_if(hit).alias("flagged"), F.count_if(hit & F.col("is_fraud").isNotNull()).alias("labelled"), F.count_if(hit & F.col("is_fraud")).alias("fraud")).alias(name)
        for name in names for hit in [F.col("checks").isNotNull() if name == "any" else F.coalesce(F.array_contains("checks", name), F.lit(False))]))
    rows = totals.select("all_fraud", F.inline(F.array(*(F.struct(F.lit(name).alias("check_name"), F.col(name).alias("found")) for name in names))))
    return rows.select("check_name", "found.*", F.try_divide("found.fraud", "found.labelled").alias("precision"), F.try_divide("found.fraud", "all_fraud").alias("recall"))


def store_monthly_sketches(tx: DataFrame, path: str) -> DataFrame:
    """Stores a summary of the clients and cards of each month of ``tx``, a few kilobytes each.

    Only months in ``tx`` are replaced, so one month can be rebuilt by itself.
    """
    sketches = tx.groupBy(*TRANSACTION_PARTITIONS).agg(*(F.hll_sketch_agg(c, SKETCH_BITS).alias(c) for c in ("client_id", "card_id")))
    sketches.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*TRANSACTION_PARTITIONS).parquet(path)
    schema = "client_id binary, card_id binary, transaction_year int, transaction_month int"
    return tx.sparkSession.read.schema(schema).parquet(path)


def active_by_period(sketches: DataFrame) -> DataFrame:
    """Estimated distinct clients and cards of every span of months, from their stored summaries alone."""
    months = sketches.select(F.make_date("transaction_year", "transaction_month", F.lit(1)).alias("to_month"), "client_id", "card_id")
    known = F.broadcast(months.agg(F.sort_array(F.collect_list("to_month")).alias("months")))  # one row
    begun = months.join(known, F.lit(True)).select(F.explode(F.filter("months", lambda m: m <= F.col("to_month"))).alias("from_month"), "to_month", "client_id", "card_id")
    so_far = Window.partitionBy("from_month").orderBy("to_month")
    return begun.select("from_month", "to_month", *(F.hll_sketch_estimate(F.hll_union_agg(c).over(so_far)).alias(name)
                                                    for c, name in (("client_id", "approx_clients"), ("card_id", "approx_cards"))))


def delivery_drift_job(spark: SparkSession, landing: str) -> DataFrame:
    return delivery_drift(read_feed(spark, landing, TRANSACTIONS))


def data_quality_dashboard_job(spark: SparkSession, landing: str) -> DataFrame:
    return data_quality_dashboard(*(read_feed(spark, landing, feed) for feed in (TRANSACTIONS, CARDS, USERS, LABEL_DOCS)))


def fraud_check_backtest_job(spark: SparkSession, landing: str) -> DataFrame:
    """Stores gold once, as each check reads it."""
    gold = store_and_read(spark, gold_with(spark, landing, LABEL_DOCS, CARDS), work_dir(spark, "backtest"))
    return fraud_check_backtest(gold, silver_cards(read_feed(spark, landing, CARDS), RunIdentity.replay()).select(*CARD_OUTPUT))


def stored_distinct_sketches_job(spark: SparkSession, landing: str, path: str | None = None) -> DataFrame:
    tx = silver_transactions(read_feed(spark, landing, TRANSACTIONS), RunIdentity.replay())
    return active_by_period(store_monthly_sketches(tx, path if path is not None else work_dir(spark, "activity-sketches")))
