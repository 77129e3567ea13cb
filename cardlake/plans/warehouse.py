"""What leaves the lake for others: a star schema for the warehouse and an extract without identifiable people."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.functions.aggregates import conditional_count
from cardlake.operators.as_of import known_as_of
from cardlake.operators.enrich import left_enrich
from cardlake.operators.reshape import drop_lineage
from cardlake.plans.conform import CARD_OUTPUT
from cardlake.plans.features import merchant_dimension
from cardlake.plans.gold import enrich_fraud, gold_with
from cardlake.plans.incremental import card_history_scd2
from cardlake.plans.jobs import store_and_read
from cardlake.plans.silver import silver_fraud_labels, silver_mcc, silver_transactions, silver_users
from cardlake.session import RunIdentity, join_path, work_dir
from cardlake.sources.keyed_store import table_exists
from cardlake.sources.landing import CARDS, LABEL_DOCS, MCC_DOCS, TRANSACTIONS, USERS, read_feed
from cardlake.sources.sinks import append_parquet

UNKNOWN = 0

#: The traits by which people are grouped, level by level, from the most to the least telling.
LEVELS = (("birth_year", "gender", "area_lat", "area_lon"), ("age_group", "gender", "area_lat", "area_lon"), ("age_group", "gender"), ("age_group",))
TRAITS = ("birth_year", "age_group", "gender", "area_lat", "area_lon")


def with_surrogate_keys(members: DataFrame, natural: list[str], name: str, path: str) -> DataFrame:
    """Adds the column ``name``: a number of its own for each combination of the non-NULL columns ``natural``, from 1 on.

    Numbers are kept at ``path``, and only new combinations are added there, so a member keeps its number for good.  New
    numbers have gaps, because each task counts by itself.  ``members`` must hold each combination once.
    """
    spark = members.sparkSession
    new, start = members.select(*natural), 1
    if table_exists(spark, path):
        known = spark.read.parquet(path)
        new = new.join(known.hint("merge"), natural, "left_anti")
        start = known.agg(F.coalesce(F.max(name) + 1, F.lit(1))).first()[0]
    append_parquet(new.withColumn(name, F.lit(start) + F.monotonically_increasing_id()), path)
    return members.join(spark.read.parquet(path).hint("merge"), natural)


def warehouse_star_schema(spark: SparkSession, tx: DataFrame, labels: DataFrame, mcc: DataFrame, users: DataFrame, raw_cards: DataFrame, root: str) -> DataFrame:
    """Stores transaction facts and their card, client, merchant and date dimensions below ``root``, and counts their rows.

    A fact points at the version of its card that was valid at the time.  Each dimension has a row with key 0 for facts
    without a match, so joining the facts to all dimensions keeps every one of them once.  Keys survive reruns; a client that disappears from
    the feeds and returns has its old key.
    """
    def store(df: DataFrame, name: str) -> DataFrame:
        return store_and_read(spark, df, join_path(root, name))

    def dimension(members: DataFrame, natural: list[str], name: str) -> DataFrame:
        key = f"{name}_key"
        rows = with_surrogate_keys(members, natural, key, join_path(root, "keys", name))
        unknown = spark.range(1).select(F.lit(UNKNOWN).cast("bigint").alias(key))
        return store(rows.select(key, *members.columns).unionByName(unknown, allowMissingColumns=True), f"dim_{name}")

    # Versions of one card that began at the same instant differ in some attribute.
    versions = card_history_scd2(raw_cards).withColumn("version", F.sha2(F.to_json(F.struct(*CARD_OUTPUT[1:])), 256))
    cards = dimension(versions, ["card_id", "valid_from", "version"], "card")
    clients = dimension(drop_lineage(users).where("client_id IS NOT NULL"), ["client_id"], "client")
    merchants = dimension(merchant_dimension(tx, mcc), ["merchant_id"], "merchant")
    days = tx.agg(F.min("transaction_date").alias("first"), F.max("transaction_date").alias("last")).select(F.explode(F.sequence("first", "last")).alias("date"))
    dates = dimension(days.withColumns({"year": F.year("date"), "quarter": F.quarter("date"), "month": F.month("date"), "weekday": F.weekday("date")}), ["date"], "date")

    facts = enrich_fraud(tx.select("transaction_id", "transaction_timestamp", "card_id", "client_id", "merchant_id", F.col("transaction_date").alias("date"), "amount"), labels)
    facts = known_as_of(facts, "transaction_timestamp", "card_id", cards, "valid_from", [*CARD_OUTPUT[1:], "card_key"], "card").withColumn("card_key", F.col("card.card_key"))
    for table, natural, name in ((clients, "client_id", "client"), (merchants, "merchant_id", "merchant"), (dates, "date", "date")):
        facts = left_enrich(facts, table, natural, [f"{name}_key"])
    names = ("card", "client", "merchant", "date")
    facts = store(facts.select("transaction_id", *(F.coalesce(f"{n}_key", F.lit(UNKNOWN)).cast("bigint").alias(f"{n}_key") for n in names), "amount", "is_fraud"), "fact_transaction")

    pointing = facts.agg(F.count(F.lit(1)).alias("rows"), *(F.count_if(F.col(f"{n}_key") == UNKNOWN).alias(n) for n in names))
    counts = reduce(DataFrame.unionAll, (table.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("name"), "row_count")
                                         for n, table in zip(names, (cards, clients, merchants, dates))))
    unknown = pointing.select(F.inline(F.array(*(F.struct(F.lit(n).alias("name"), F.col(n).alias("unknown_facts")) for n in names))))
    return counts.join(unknown, "name").select(F.concat(F.lit("dim_"), "name").alias("table_name"), "row_count", "unknown_facts").unionAll(
        pointing.select(F.lit("fact_transaction"), "rows", F.lit(0).cast("bigint")))


def anonymous_holder_extract(users: DataFrame, gold: DataFrame, k: int = 10) -> DataFrame:
    """Card holders' behaviour without identifiers, such that at least ``k`` people share each combination of traits.

    People are grouped by birth year, gender and area first.  Those in groups below ``k`` are grouped again by fewer and
    coarser traits, and those left after the last level are withheld.  ``users`` needs the silver columns, ``gold`` client and label.

    Combinations of traits are counted once, and all levels are decided on these counts.
    """
    def area(name: str, most: int):
        return F.when(F.abs(name) <= most, F.floor(name)).cast("int")

    people = users.where("client_id IS NOT NULL").select("client_id", "birth_year", "age_group", F.lower("gender").alias("gender"),
                                                         area("latitude", 90).alias("area_lat"), area("longitude", 180).alias("area_lon"), "credit_score_band")
    groups = people.groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("n")).withColumn("level", F.lit(None).cast("int"))
    for level, traits in enumerate(LEVELS, 1):
        left = F.sum(F.when(F.col("level").isNull(), F.col("n"))).over(Window.partitionBy(*traits))
        groups = groups.withColumn("level", F.coalesce("level", F.when(left >= k, F.lit(level))))
    same = reduce(lambda a, b: a & b, (F.col(f"p.{t}").eqNullSafe(F.col(f"g.{t}")) for t in TRAITS))
    released = people.alias("p").join(groups.where("level IS NOT NULL").alias("g"), same).select("p.*", "g.level")
    activity = gold.groupBy("client_id").agg(F.count(F.lit(1)).alias("transactions"), conditional_count(F.col("is_fraud")).alias("fraud_transactions"))
    shown = (F.when(F.col("level").isin([i for i, traits in enumerate(LEVELS, 1) if t in traits]), F.col(t)).alias(t) for t in TRAITS)
    return left_enrich(released, activity, "client_id", ["transactions", "fraud_transactions"]).select(
        "level", *shown, "credit_score_band", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("transactions", "fraud_transactions")))


def warehouse_star_schema_job(spark: SparkSession, landing: str, root: str | None = None) -> DataFrame:
    run = RunIdentity.replay()
    root = root if root is not None else work_dir(spark, "warehouse")
    tx = store_and_read(spark, drop_lineage(silver_transactions(read_feed(spark, landing, TRANSACTIONS), run)), join_path(root, "staged-transactions"))
    return warehouse_star_schema(spark, tx, silver_fraud_labels(read_feed(spark, landing, LABEL_DOCS), run), silver_mcc(read_feed(spark, landing, MCC_DOCS), run),
                                 silver_users(read_feed(spark, landing, USERS), run), read_feed(spark, landing, CARDS), root)


def anonymous_holder_extract_job(spark: SparkSession, landing: str, path: str | None = None, k: int = 10) -> DataFrame:
    """Replaces the extract at ``path``, which should lie apart from the lake, in an order that tells nothing about people."""
    found = anonymous_holder_extract(silver_users(read_feed(spark, landing, USERS), RunIdentity.replay()), gold_with(spark, landing, LABEL_DOCS), k)
    return store_and_read(spark, found.sort(*found.columns), path if path is not None else work_dir(spark, "anonymous-holders"))
