"""Data-quality and referential audits of the raw feeds and silver tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampType

from cardlake.functions import conditional_count, utc_date
from cardlake.operators.quality import missing_columns
from cardlake.plans.conform import (
    CARD_COLUMNS,
    DOCUMENT_COLUMNS,
    TRANSACTION_COLUMNS,
    USER_COLUMNS,
    conform_transactions,
    label_entries,
    mcc_entries,
)
from cardlake.plans.silver import (
    silver_cards,
    silver_fraud_labels,
    silver_transactions,
    silver_users,
    transaction_quarantine,
    validated_transactions,
)
from cardlake.session import RunIdentity
from cardlake.sources.landing import CARDS, LABEL_DOCS, MCC_DOCS, TRANSACTIONS, USERS, read_feed

# Raw columns conforming reads from each feed.
REQUIRED_COLUMNS = {
    TRANSACTIONS: TRANSACTION_COLUMNS,
    CARDS: CARD_COLUMNS,
    USERS: USER_COLUMNS,
    MCC_DOCS: DOCUMENT_COLUMNS,
    LABEL_DOCS: DOCUMENT_COLUMNS,
}
# The eleven delivered transaction fields compared when telling re-sends from new versions.
DELIVERED_FIELDS = ("date", "client_id", "card_id", "amount", "use_chip", "merchant_id", "merchant_city",
                    "merchant_state", "zip", "mcc", "errors")


def quarantine_reason_summary(quarantine: DataFrame) -> DataFrame:
    """Rejected lines and distinct ids per reason and transaction month."""
    return quarantine.groupBy("rejection_reason", "transaction_year", "transaction_month").agg(
        F.count(F.lit(1)).alias("rejected_rows"), F.count_distinct("transaction_id").alias("distinct_ids"))


def load_reconciliation(raw: DataFrame) -> DataFrame:
    """Accounts for every raw line: rejected, valid, kept in silver or removed as a repeat.

    One pass: silver keeps exactly one row per id among valid lines, so its size is
    the distinct count of valid ids.
    """
    v = validated_transactions(raw)
    valid = F.col("rejection_reason").isNull()
    agg = v.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        conditional_count(~valid).alias("rejected_rows"),
        conditional_count(valid).alias("valid_rows"),
        F.count_distinct(F.when(valid, F.col("transaction_id"))).alias("silver_rows"),
        F.count_distinct("transaction_id").alias("distinct_raw_ids"))
    return agg.select("raw_rows", "rejected_rows", "valid_rows", "silver_rows",
                      (F.col("valid_rows") - F.col("silver_rows")).alias("duplicates_removed"),
                      "distinct_raw_ids")


def late_arrival_report(raw: DataFrame) -> DataFrame:
    """How late lines land after their transaction time, per transaction month.

    Every line with a parsable time counts, repeats included.  ``next_month_arrivals``
    are lines landing in a later UTC calendar month than their transaction, which
    forces a rewrite of an already written month partition.
    """
    lines = conform_transactions(raw, keep=("landed_at",)).where(F.col("transaction_timestamp").isNotNull())
    lateness = F.unix_micros("landed_at") - F.unix_micros("transaction_timestamp")
    landed = utc_date(F.col("landed_at"))
    later_month = (F.year(landed) * 12 + F.month(landed)) > (F.col("transaction_year") * 12 + F.col("transaction_month"))
    return lines.groupBy("transaction_year", "transaction_month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(lateness > F.lit(24 * 3600 * 1_000_000)).alias("late_lines"),
        F.count_if(lateness > F.lit(7 * 24 * 3600 * 1_000_000)).alias("very_late_lines"),
        F.count_if(later_month).alias("next_month_arrivals"),
        (F.max(lateness) / F.lit(3600 * 1_000_000.0)).alias("max_lateness_hours"))


def raw_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULL, blank and exact distinct counts for every column of the raw tables.

    Counts come from one aggregate per table.  Distinct values are counted after
    unpivoting the table to (column, value) pairs, where partial aggregation
    collapses repeated values before the shuffle.
    """
    parts = []
    for name, df in tables.items():
        cols = df.columns
        text = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
        # Two instants may have one local text, in the hour that a clock change repeats.
        instants = {f.name for f in df.schema.fields if isinstance(f.dataType, TimestampType)}
        counts = df.agg(F.count(F.lit(1)).alias("total_rows"), *[
            F.struct(F.count_if(F.col(f"`{c}`").isNull()).alias("n"),
                     (F.count_if(F.trim(F.col(f"`{c}`")) == F.lit("")) if c in text else F.lit(0).cast("bigint")).alias("b")
                     ).alias(f"c{i}") for i, c in enumerate(cols)])
        stacked = counts.select("total_rows", F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}.n").alias("null_count"),
                     F.col(f"c{i}.b").alias("blank_count")) for i, c in enumerate(cols)])).alias("s"))
        stats = stacked.select(F.lit(name).alias("table_name"), "s.column_name", "total_rows",
                               "s.null_count", "s.blank_count")
        values = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), (F.unix_micros(F.col(f"`{c}`")) if c in instants else F.col(f"`{c}`")).cast("string").alias("v")) for c in cols])).alias("p"))
        distinct = (values.where(F.col("p.v").isNotNull()).select("p.column_name", "p.v").distinct()
                    .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count")))
        parts.append(stats.join(distinct, "column_name", "left")
                     .select("table_name", "column_name", "total_rows", "null_count", "blank_count",
                             F.coalesce("distinct_count", F.lit(0)).alias("distinct_count")))
    return reduce(DataFrame.unionByName, parts)


def masking_audit(raw_cards: DataFrame, raw_users: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Counts string cells of each table equal to a delivered card number or address.

    Each table is unpivoted to its string values and counted per distinct value
    before the join with the sensitive values, so the join moves distinct values only.
    It is an inner join because Spark runs a semi join before the counting, on every cell.
    """
    sensitive = (raw_cards.select(F.col("card_number").cast("string").alias("v"))
                 .unionByName(raw_users.select(F.col("address").cast("string").alias("v")))
                 .where(F.col("v").isNotNull()))
    sensitive = sensitive.select(F.explode(F.array_distinct(F.array("v", F.trim("v")))).alias("v")).distinct()
    parts = []
    for name, df in tables.items():
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
        if not cols:
            counts = df.sparkSession.createDataFrame([(name, 0)], "table_name string, leaked_cells bigint")
        else:
            values = (df.select(F.explode(F.array(*[F.col(f"`{c}`") for c in cols])).alias("v"))
                      .where(F.col("v").isNotNull()).groupBy("v").agg(F.count(F.lit(1)).alias("n")))
            hits = values.join(sensitive, "v")
            counts = hits.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("leaked_cells")) \
                .select(F.lit(name).alias("table_name"), "leaked_cells")
        parts.append(counts)
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("passed", F.col("leaked_cells") == 0)


def duplicate_transaction_report(raw: DataFrame) -> DataFrame:
    """Ids delivered on two or more lines, with distinct versions, files and landing span."""
    version = F.struct(*[F.col(c) for c in DELIVERED_FIELDS])
    lines = raw.where(F.col("id").isNotNull()).withColumn("transaction_id", F.col("id").cast("bigint"))
    # Distinct counts copy and sort whole lines, so ids on a single line are dropped before.
    repeated = lines.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("n")).where("n >= 2").select("transaction_id")
    agg = (lines.join(repeated, "transaction_id", "left_semi").groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct(version).alias("distinct_versions"),
        F.count_distinct("src_file").alias("files"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at")))
    return agg.select("transaction_id", "line_count", "distinct_versions", "files",
                      (F.col("distinct_versions") > 1).alias("conflicting"), "first_landed_at", "last_landed_at")


def mcc_description_conflicts(docs: DataFrame) -> DataFrame:
    """Codes whose files give two or more distinct descriptions, and the one kept."""
    entries = mcc_entries(docs).where(F.col("mcc").isNotNull() & F.col("mcc_description").isNotNull())
    agg = entries.groupBy("mcc").agg(F.array_sort(F.collect_set("mcc_description")).alias("descriptions"))
    return (agg.where(F.size("descriptions") >= 2)
            .select("mcc", F.size("descriptions").alias("description_count"), "descriptions",
                    F.col("descriptions")[0].alias("kept_description")))


def label_conflicts(docs: DataFrame) -> DataFrame:
    """Transactions labelled more than once, with label counts and the documents involved."""
    entries = label_entries(docs, keep=("doc_id",))
    f = F.col("is_fraud")
    agg = entries.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("entry_count"),
        F.count_if(f == F.lit(True)).alias("true_count"),
        F.count_if(f == F.lit(False)).alias("false_count"),
        F.count_if(f.isNull()).alias("null_count"),
        F.array_sort(F.collect_set("doc_id")).alias("doc_ids"))
    positive = [(F.col(c) > 0).cast("int") for c in ("true_count", "false_count", "null_count")]
    return (agg.where(F.col("entry_count") >= 2)
            .select("transaction_id", "entry_count", "true_count", "false_count", "null_count",
                    ((positive[0] + positive[1] + positive[2]) >= 2).alias("conflicting"), "doc_ids"))


def orphan_transactions(tx: DataFrame, cards: DataFrame, users: DataFrame) -> DataFrame:
    """Silver transactions whose card or holder is missing from the silver dimensions."""
    card_ids = cards.where(F.col("card_id").isNotNull()).select(F.col("card_id").alias("__c"), F.lit(True).alias("has_card"))
    client_ids = users.where(F.col("client_id").isNotNull()).select(F.col("client_id").alias("__u"), F.lit(True).alias("has_client"))
    j = (tx.select("transaction_id", "card_id", "client_id")
         .join(card_ids, F.col("card_id") == F.col("__c"), "left")
         .join(client_ids, F.col("client_id") == F.col("__u"), "left"))
    missing_card = F.col("has_card").isNull()
    missing_client = F.col("has_client").isNull()
    return (j.where(missing_card | missing_client)
            .select("transaction_id", "card_id", "client_id", missing_card.alias("missing_card"),
                    missing_client.alias("missing_client")))


def client_card_mismatch(tx: DataFrame, cards: DataFrame) -> DataFrame:
    """Transactions on a known card whose owner differs from the transaction's client."""
    owners = cards.where(F.col("card_id").isNotNull()).select(F.col("card_id").alias("__c"),
                                                              F.col("client_id").alias("card_client_id"))
    j = tx.select("transaction_id", "card_id", F.col("client_id").alias("transaction_client_id")) \
        .join(owners, F.col("card_id") == F.col("__c"))
    differs = F.coalesce(F.col("transaction_client_id") != F.col("card_client_id"), F.lit(True))
    return j.where(differs).select("transaction_id", "card_id", "transaction_client_id", "card_client_id")


def label_coverage(tx: DataFrame, labels: DataFrame) -> DataFrame:
    """Per month: silver transactions, those with a label, a usable label and a fraud label."""
    lab = labels.select(F.col("transaction_id").alias("__t"), F.lit(True).alias("has_label"), "is_fraud")
    j = tx.select("transaction_id", "transaction_year", "transaction_month") \
        .join(lab, F.col("transaction_id") == F.col("__t"), "left")
    agg = j.groupBy("transaction_year", "transaction_month").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count("has_label").alias("labelled"),
        F.count("is_fraud").alias("usable_labels"),
        conditional_count(F.col("is_fraud") == F.lit(True)).alias("fraud"))
    return agg.withColumn("coverage", F.col("labelled").cast("double") / F.col("transactions").cast("double"))


def orphan_labels(labels: DataFrame, raw: DataFrame, tx: DataFrame) -> DataFrame:
    """Labels of ids absent from silver: never delivered, or delivered only on rejected lines."""
    not_silver = labels.select("transaction_id", "is_fraud").join(tx.select("transaction_id"), "transaction_id", "left_anti")
    raw_ids = raw.where(F.col("id").isNotNull()).select(F.col("id").cast("bigint").alias("transaction_id")).distinct() \
        .withColumn("delivered", F.lit(True))
    j = not_silver.join(raw_ids, "transaction_id", "left")
    status = F.when(F.col("delivered").isNull(), F.lit("UNKNOWN_ID")).otherwise(F.lit("REJECTED_ONLY"))
    return j.select("transaction_id", "is_fraud", status.alias("status"))


def dormant_cards(cards: DataFrame, tx: DataFrame) -> DataFrame:
    """Cards with an id that no silver transaction used."""
    return (cards.where(F.col("card_id").isNotNull())
            .join(tx.select("card_id").distinct(), "card_id", "left_anti")
            .select("card_id", "client_id", "card_brand", "card_type", "account_open_date", "card_on_dark_web"))


def cards_without_holder(cards: DataFrame, users: DataFrame) -> DataFrame:
    """Cards whose owner is NULL or missing from the silver holder table."""
    holders = users.where(F.col("client_id").isNotNull()).select("client_id")
    return (cards.where(F.col("card_id").isNotNull()).select("card_id", "client_id")
            .join(holders, "client_id", "left_anti").select("card_id", "client_id"))


def shared_card_numbers(cards: DataFrame) -> DataFrame:
    """Card-number hashes held by two or more card ids, without exposing the numbers."""
    agg = (cards.where(F.col("card_id").isNotNull() & F.col("card_number_hash").isNotNull())
           .groupBy("card_number_hash").agg(
               F.count_distinct("card_id").alias("card_count"),
               F.count_distinct("client_id").alias("client_count"),
               F.array_sort(F.collect_set("card_id")).alias("card_ids"),
               F.min("card_last_four").alias("card_last_four")))
    return agg.where(F.col("card_count") >= 2).select("card_number_hash", "card_count", "client_count",
                                                      "card_ids", "card_last_four")


def validate_raw_schemas(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per raw feed: required column count, missing names and whether it passes.

    The code files must also yield at least one code entry.
    """
    spark = next(iter(feeds.values())).sparkSession
    rows = []
    for name, required in REQUIRED_COLUMNS.items():
        df = feeds.get(name)
        missing = list(required) if df is None else missing_columns(df, required)
        passed = not missing
        if passed and name == MCC_DOCS:
            passed = not mcc_entries(df).isEmpty()
        rows.append((name, len(required), missing, passed))
    return spark.createDataFrame(rows, "table_name string, required_columns int, missing_columns array<string>, passed boolean")


def require_valid_raw_schemas(feeds: dict[str, DataFrame], names: tuple[str, ...]) -> None:
    """Raises ``ValueError`` when a named feed misses columns or the code files hold no code."""
    report = validate_raw_schemas(feeds).where(F.col("table_name").isin(*names)).collect()
    failed = [(r.table_name, r.missing_columns) for r in report if not r.passed]
    if failed:
        raise ValueError(f"raw feeds failed validation: {failed}")


def _run(landing: str) -> RunIdentity:
    return RunIdentity.replay()


def _feeds(spark: SparkSession, landing: str) -> dict[str, DataFrame]:
    return {n: read_feed(spark, landing, n) for n in REQUIRED_COLUMNS}


def quarantine_reason_summary_job(spark: SparkSession, landing: str) -> DataFrame:
    return quarantine_reason_summary(transaction_quarantine(read_feed(spark, landing, TRANSACTIONS), _run(landing)))


def load_reconciliation_job(spark: SparkSession, landing: str) -> DataFrame:
    return load_reconciliation(read_feed(spark, landing, TRANSACTIONS))


def late_arrival_report_job(spark: SparkSession, landing: str) -> DataFrame:
    return late_arrival_report(read_feed(spark, landing, TRANSACTIONS))


def raw_null_profile_job(spark: SparkSession, landing: str) -> DataFrame:
    return raw_null_profile({n: read_feed(spark, landing, n) for n in (TRANSACTIONS, CARDS, USERS)})


def masking_audit_job(spark: SparkSession, landing: str) -> DataFrame:
    from cardlake.plans.gold import build_gold
    run = _run(landing)
    raw_cards = read_feed(spark, landing, CARDS)
    raw_users = read_feed(spark, landing, USERS)
    return masking_audit(raw_cards, raw_users, {
        "silver_cards": silver_cards(raw_cards, run),
        "silver_users": silver_users(raw_users, run),
        "gold_fraud_analytics": build_gold(spark, landing, run),
    })


def duplicate_transaction_report_job(spark: SparkSession, landing: str) -> DataFrame:
    return duplicate_transaction_report(read_feed(spark, landing, TRANSACTIONS))


def mcc_description_conflicts_job(spark: SparkSession, landing: str) -> DataFrame:
    return mcc_description_conflicts(read_feed(spark, landing, MCC_DOCS))


def label_conflicts_job(spark: SparkSession, landing: str) -> DataFrame:
    return label_conflicts(read_feed(spark, landing, LABEL_DOCS))


def _tx(spark: SparkSession, landing: str) -> DataFrame:
    return silver_transactions(read_feed(spark, landing, TRANSACTIONS), _run(landing))


def _cards(spark: SparkSession, landing: str) -> DataFrame:
    return silver_cards(read_feed(spark, landing, CARDS), _run(landing))


def _users(spark: SparkSession, landing: str) -> DataFrame:
    return silver_users(read_feed(spark, landing, USERS), _run(landing))


def orphan_transactions_job(spark: SparkSession, landing: str) -> DataFrame:
    return orphan_transactions(_tx(spark, landing), _cards(spark, landing), _users(spark, landing))


def client_card_mismatch_job(spark: SparkSession, landing: str) -> DataFrame:
    return client_card_mismatch(_tx(spark, landing), _cards(spark, landing))


def label_coverage_job(spark: SparkSession, landing: str) -> DataFrame:
    return label_coverage(_tx(spark, landing), silver_fraud_labels(read_feed(spark, landing, LABEL_DOCS), _run(landing)))


def orphan_labels_job(spark: SparkSession, landing: str) -> DataFrame:
    raw = read_feed(spark, landing, TRANSACTIONS)
    return orphan_labels(silver_fraud_labels(read_feed(spark, landing, LABEL_DOCS), _run(landing)), raw,
                         silver_transactions(raw, _run(landing)))


def dormant_cards_job(spark: SparkSession, landing: str) -> DataFrame:
    return dormant_cards(_cards(spark, landing), _tx(spark, landing))


def cards_without_holder_job(spark: SparkSession, landing: str) -> DataFrame:
    return cards_without_holder(_cards(spark, landing), _users(spark, landing))


def shared_card_numbers_job(spark: SparkSession, landing: str) -> DataFrame:
    return shared_card_numbers(_cards(spark, landing))


def validate_raw_schemas_job(spark: SparkSession, landing: str) -> DataFrame:
    return validate_raw_schemas(_feeds(spark, landing))

