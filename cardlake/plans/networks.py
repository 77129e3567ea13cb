"""Fraud seen through who paid where: risk spread over cards and merchants, and orders of purchases before a first fraud."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from cardlake.functions.aggregates import conditional_count
from cardlake.operators.sequences import MICROS_PER_DAY, previous_in_sequence, time_bucket
from cardlake.plans.gold import gold_with
from cardlake.plans.jobs import store_and_read
from cardlake.session import work_dir
from cardlake.sources.landing import LABEL_DOCS

MOMENT = ("transaction_timestamp", "transaction_id")


def fraud_risk_propagation(gold: DataFrame, keep: float = 0.85, accuracy: float = 1e-10) -> DataFrame:
    """Scores cards and merchants by their closeness to known fraud in the network of who paid where.

    Each fraud row gives its card an equal share of a total score of 1.  Every node keeps ``1 - keep`` of what was
    given to it and passes the rest on along its rows, until nothing changes.  ``relative_risk`` compares a node's score with
    that of a node equally busy in a network where fraud is spread evenly, so it is above 1 for nodes closer to fraud
    than their volume explains.  Nodes that no chain of rows links to fraud score 0.

    A node's relative risk is the mean of its neighbours', weighted by shared rows, times ``keep``, plus its own part.  The
    rounds work on one row per pair of card and merchant and solve for the cards alone.  They take conjugate gradient steps,
    which need few rounds where most cards meet many others at their merchants, and end when no card's relative risk is off
    by more than about ``accuracy``.  Each round is stored, so a lost executor repeats one round at most.  The pairs stay on
    the executors' disks in order of card and in order of merchant, so that rounds move only sums.
    """
    spark = gold.sparkSession
    pairs = store_and_read(spark, gold.where("merchant_id IS NOT NULL").groupBy("card_id", "merchant_id").agg(
        F.count(F.lit(1)).alias("rows"), conditional_count(F.col("is_fraud")).alias("fraud")), work_dir(spark, "risk-pairs"))
    total = pairs.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), F.coalesce(F.sum("fraud"), F.lit(0)).alias("fraud")).first()
    own = F.col("fraud") / F.lit(max(total["fraud"], 1)) * F.lit((1 - keep) * 2 * total["rows"]) / F.col("volume")
    cards = pairs.groupBy("card_id").agg(F.sum("rows").alias("volume"), F.sum("fraud").alias("fraud")).select("card_id", "volume", own.alias("missing"))

    def in_order_of(node: str) -> DataFrame:
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        kept = pairs.select("card_id", "merchant_id", "rows").repartition(parts, node).sortWithinPartitions(node).persist(StorageLevel.DISK_ONLY)
        kept.count()  # later plans know the order only of pairs already kept
        return kept

    def still_missing(state: DataFrame) -> tuple[float, float]:
        found = state.agg(F.max(F.abs("missing")), F.sum(F.col("volume") * F.col("missing") ** 2)).first()
        return found[0] or 0.0, found[1] or 0.0

    state = store_and_read(spark, cards.select("*", F.lit(0.0).alias("risk"), F.col("missing").alias("step")), work_dir(spark, "risk-round"))
    largest, squares = still_missing(state)
    by_card, by_merchant = in_order_of("card_id"), in_order_of("merchant_id")
    while largest > accuracy * (1 - keep ** 2):
        merchants = _mean_of_neighbours(by_card, state, "card_id", "merchant_id", "step", keep)
        back = _mean_of_neighbours(by_merchant, merchants, "merchant_id", "card_id", "step", keep).withColumnRenamed("step", "passed")
        found = Observation()
        state = store_and_read(spark, state.join(back, "card_id").withColumn("change", F.col("step") - F.col("passed")).drop("passed")
                               .observe(found, F.sum(F.col("volume") * F.col("step") * F.col("change")).alias("slope")), work_dir(spark, "risk-round"))
        length = squares / found.get["slope"]
        state = state.select("card_id", "volume", (F.col("risk") + length * F.col("step")).alias("risk"),
                             (F.col("missing") - length * F.col("change")).alias("missing"), "step")
        before = squares
        largest, squares = still_missing(state)
        state = state.withColumn("step", F.col("missing") + squares / before * F.col("step"))
    by_card.unpersist()
    by_merchant.unpersist()
    score = F.greatest("risk", F.lit(0.0))
    nodes = state.select(F.lit("card").alias("node_type"), F.col("card_id").alias("node_id"), "volume", score.alias("risk")).unionByName(
        _mean_of_neighbours(pairs, state, "card_id", "merchant_id", "risk", keep).join(pairs.groupBy("merchant_id").agg(F.sum("rows").alias("volume")), "merchant_id")
        .select(F.lit("merchant").alias("node_type"), F.col("merchant_id").alias("node_id"), "volume", score.alias("risk")))
    return nodes.select("node_type", "node_id", (F.col("risk") * F.col("volume") / F.lit(2.0 * max(total["rows"], 1))).alias("risk_score"),
                        F.col("risk").alias("relative_risk"))


def _mean_of_neighbours(pairs: DataFrame, nodes: DataFrame, here: str, there: str, value: str, keep: float) -> DataFrame:
    """For each node on the other side, ``keep`` times the mean of ``value`` over its rows."""
    return pairs.join(nodes.select(here, value), here).groupBy(there).agg(
        (F.lit(keep) * F.sum(F.col("rows") * F.col(value)) / F.sum("rows")).alias(value))


def merchant_sequences_before_fraud(gold: DataFrame, days: int = 30, least_cards: int = 5, least_share: float = 0.01) -> DataFrame:
    """Orders of merchant categories that cards pass through in the ``days`` before their first fraud.

    A pattern is a list of two or more codes that a card used in this order, others between them allowed.  It is reported
    if at least ``least_cards`` cards and ``least_share`` of all cards with purchases before their first fraud hold it, with
    the same count for cards without fraud, looked at before their latest transaction.

    Patterns grow by one code a round (PrefixSpan).  A round keeps where each card's earliest match of each pattern ends and joins
    the next purchase of every code after it; only patterns frequent among fraud cards grow on.  Rows are joined by card
    and never gathered, so a busy card is split like any skewed key.
    """
    spark = gold.sparkSession
    rows = gold.select("card_id", *MOMENT, "mcc", "is_fraud")
    first_fraud = F.min(F.when(F.col("is_fraud"), F.col("transaction_timestamp")))
    ends = rows.groupBy("card_id").agg(first_fraud.isNotNull().alias("defrauded"), F.coalesce(first_fraud, F.max("transaction_timestamp")).alias("end"))
    before = (rows.join(ends, "card_id").where((F.col("transaction_timestamp") < F.col("end")) & (F.col("transaction_timestamp") >= F.col("end") - F.make_dt_interval(hours=F.lit(24 * days))))
              .select(F.struct("card_id", "mcc").alias("use"), "defrauded", *MOMENT))
    # A purchase continues a match that ends between the card's previous purchase of the same code and itself.
    uses = previous_in_sequence(before, "use", MOMENT, time_bucket(F.col("transaction_timestamp"), MICROS_PER_DAY), MOMENT)
    uses = store_and_read(spark, uses.select("use.*", "defrauded", F.struct(*MOMENT).alias("at"), F.when(
        F.col("previous_transaction_id").isNotNull(), F.struct(*(F.col(f"previous_{c}").alias(c) for c in MOMENT))).alias("previous")), work_dir(spark, "purchases"))
    cards = uses.groupBy("defrauded").agg(F.count_distinct("card_id").alias("n"))
    sizes = {r["defrauded"]: r["n"] for r in cards.collect()}  # two rows
    frequent = (F.col("fraud_cards") >= least_cards) & (F.col("fraud_cards") / F.lit(max(sizes.get(True, 0), 1)) >= F.lit(least_share))

    def supported(matches: DataFrame) -> DataFrame:
        return store_and_read(spark, matches.groupBy("pattern").agg(F.count_if("defrauded").alias("fraud_cards"), F.count_if(~F.col("defrauded")).alias("other_cards"))
                              .where(frequent), work_dir(spark, "patterns"))

    matches = uses.where("previous IS NULL").select("card_id", "defrauded", F.array("mcc").alias("pattern"), F.col("at").alias("until"))
    patterns = supported(matches)
    uses = uses.join(patterns.select(F.col("pattern")[0].alias("mcc")), "mcc", "left_semi").drop("defrauded")
    found = patterns.limit(0)
    while not patterns.isEmpty():
        growing = matches.join(patterns.select("pattern"), "pattern", "left_semi")
        follows = (F.col("at") > F.col("until")) & (F.col("previous").isNull() | (F.col("previous") <= F.col("until")))
        matches = store_and_read(spark, growing.join(uses, "card_id").where(follows).select(
            "card_id", "defrauded", F.array_append("pattern", F.col("mcc")).alias("pattern"), F.col("at").alias("until")), work_dir(spark, "matches"))
        patterns = supported(matches)
        found = found.unionByName(patterns)
    share = {name: F.try_divide(F.col(f"{name}_cards").cast("double"), F.lit(float(sizes.get(kind, 0)))).alias(f"{name}_share") for name, kind in (("fraud", True), ("other", False))}
    return found.select("pattern", "fraud_cards", "other_cards", share["fraud"], share["other"])


def fraud_risk_propagation_job(spark: SparkSession, landing: str) -> DataFrame:
    return fraud_risk_propagation(gold_with(spark, landing, LABEL_DOCS))


def merchant_sequences_before_fraud_job(spark: SparkSession, landing: str) -> DataFrame:
    gold = gold_with(spark, landing, LABEL_DOCS).select("card_id", *MOMENT, "mcc", "is_fraud")
    return merchant_sequences_before_fraud(store_and_read(spark, gold, work_dir(spark, "labelled-purchases")))
