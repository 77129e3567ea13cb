"""Streaming jobs.  Each keeps its state in a checkpoint folder, so a stopped job
restarted on the same folders resumes where it stopped, losing and repeating
nothing.  A job's stores belong to its checkpoint: start both anew or neither.

De-duplication keeps, per transaction id, the first valid line by the silver order
and the earliest landing time.  For tables of lines it is a streaming aggregation in
Spark's state store: in update mode every micro-batch hands the changed ids to
``foreachBatch``, which adds them to a keyed store under the batch's number (see
:mod:`cardlake.sources.keyed_store`).  Aggregates that depend on the surviving line
compare each batch with the lines stored by earlier ones instead, so nothing has to
fit in memory.  They are kept exact by storing, per batch, the new lines'
contribution less that of the lines they replaced.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardlake.functions import ONLINE_METHOD
from cardlake.functions.aggregates import TOTAL
from cardlake.operators.sequences import sort_key
from cardlake.plans.conform import TRANSACTION_OUTPUT, label_entries
from cardlake.plans.silver import rejected_rows, silver_cards, validated_transactions, valid_rows
from cardlake.session import RunIdentity, join_path, shared_dir, work_dir
from cardlake.sources.keyed_store import DEFAULT_BUCKETS, KeyedStore
from cardlake.sources.landing import CARDS, LABEL_DOCS, TRANSACTIONS, read_feed
from cardlake.streaming.feeds import DOCUMENT_FEED_SCHEMA, TRANSACTION_FEED_SCHEMA, feed_glob, stream_feed


def valid_lines(lines: DataFrame) -> DataFrame:
    """The 17 silver columns of every valid line, and its landing time as ``first_landed_at``."""
    return valid_rows(validated_transactions(lines, keep=("landed_at",))).withColumnRenamed("landed_at", "first_landed_at")


def surviving_lines(valid: DataFrame) -> DataFrame:
    """Per transaction id, the first of the :func:`valid_lines` and the earliest landing, in the same columns."""
    others = TRANSACTION_OUTPUT[1:]
    # The sort key holds every column, so the state needs no other copy of them.
    agg = valid.groupBy("transaction_id").agg(F.min(sort_key(others)).alias("best"), F.min("first_landed_at").alias("first_landed_at"))
    return agg.select("transaction_id", *[F.col(f"best.v{i}").alias(c) for i, c in enumerate(others)], "first_landed_at")


def _run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _start(df: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None]):
    """Starts a query that processes everything landed so far and then stops.

    Scheduling it periodically (or switching the trigger to a processing interval)
    gives a continuously maintained sink; the checkpoint makes each start resume.
    """
    return (df.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(handler).trigger(availableNow=True).start())


def streaming_silver_transactions(spark: SparkSession, source: str, sink: str, quarantine: str,
                                  checkpoint: str, max_files_per_trigger: int | None = None,
                                  buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Streams landed transaction lines into a silver store and a quarantine.

    The silver store holds, per transaction id, the first valid line by the silver
    order among all lines seen so far; the quarantine (a file sink, exactly-once
    through its own log) holds every rejected line.
    """
    shared_dir(spark)
    lines = stream_feed(spark, source, TRANSACTION_FEED_SCHEMA, max_files_per_trigger)

    silver = KeyedStore(sink, ("transaction_id",), _silver_schema(spark), buckets=buckets)
    silver_q = _start(surviving_lines(valid_lines(lines)), join_path(checkpoint, "silver"), lambda batch, number: silver.add(spark, number, batch))
    rejected = rejected_rows(validated_transactions(lines))
    quarantine_q = (rejected.writeStream.format("parquet").option("path", quarantine)
                    .option("checkpointLocation", join_path(checkpoint, "quarantine")).outputMode("append")
                    .trigger(availableNow=True).start())
    _run_to_end(silver_q)
    _run_to_end(quarantine_q)
    return silver.rows(spark)


def streaming_fraud_labels(spark: SparkSession, source: str, sink: str, checkpoint: str,
                           max_files_per_trigger: int | None = None, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Streams landed label files into a store of one label per transaction id.

    The state keeps the smallest label seen per id, so false beats true and both
    beat NULL whatever the arrival order; malformed bodies yield no entries.
    """
    shared_dir(spark)
    docs = stream_feed(spark, source, DOCUMENT_FEED_SCHEMA, max_files_per_trigger)
    labels = label_entries(docs).groupBy("transaction_id").agg(F.min("is_fraud").alias("is_fraud"))
    store = KeyedStore(sink, ("transaction_id",), StructType.fromDDL("transaction_id bigint, is_fraud boolean"), buckets=buckets)
    _run_to_end(_start(labels, checkpoint, lambda batch, number: store.add(spark, number, batch)))
    return store.rows(spark)


def _delta_job(spark: SparkSession, source: str, store: str, aggregate: KeyedStore, checkpoint: str,
               contribution: Callable[[DataFrame], DataFrame], max_files_per_trigger: int | None) -> DataFrame:
    """Keeps ``aggregate`` equal to the sum of ``contribution`` over surviving lines, and returns it.

    Per micro-batch, the survivors among its lines and the earlier survivors of the same ids go to
    ``store``.  The earlier ones are read as they were before the batch, so a batch that runs again after
    a stop finds the same difference.
    """
    shared_dir(spark)
    lines = stream_feed(spark, source, TRANSACTION_FEED_SCHEMA, max_files_per_trigger)
    survivors = KeyedStore(store, ("transaction_id",), StructType(_silver_schema(spark).fields).add("first_landed_at", "timestamp"),
                           buckets=aggregate.buckets)

    def apply(batch: DataFrame, number: int) -> None:
        if not survivors.begun(spark, number):
            changes = contribution(survivors.add(spark, number, surviving_lines(batch))).withColumn("__sign", F.lit(1))
            aggregate.add(spark, number, summed(changes))
            return
        # Both are read more than once below.
        batch = batch.persist(StorageLevel.DISK_ONLY)
        old = survivors.rows(spark, before=number, like=batch).persist(StorageLevel.DISK_ONLY)
        new = survivors.add(spark, number, surviving_lines(batch.unionByName(old)))
        aggregate.add(spark, number, summed(contribution(new).withColumn("__sign", F.lit(1)).unionByName(
            contribution(old).withColumn("__sign", F.lit(-1)))))
        old.unpersist()
        batch.unpersist()

    def summed(changes: DataFrame) -> DataFrame:
        return changes.groupBy(*aggregate.keys).agg(*[F.sum(F.col(m) * F.col("__sign")).alias(m) for m in aggregate.sums])

    _run_to_end(_start(valid_lines(lines), checkpoint, apply))
    return aggregate.rows(spark)


def streaming_hourly_mcc_spend(spark: SparkSession, source: str, store: str, aggregate: str, checkpoint: str,
                               max_files_per_trigger: int | None = None, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Hourly transactions, amount and refunds per merchant category over surviving lines.

    No line is dropped for lateness: a line landing months late still updates its hour.
    """
    def contribution(rows: DataFrame) -> DataFrame:
        w = F.window("transaction_timestamp", "1 hour")
        return rows.select(w.start.alias("window_start"), "mcc", F.lit(1).cast("bigint").alias("transactions"),
                           F.col("amount").cast(TOTAL).alias("total_amount"),
                           (F.col("amount") < 0).cast("bigint").alias("refund_count"))

    sums = KeyedStore(aggregate, ("window_start", "mcc"), StructType.fromDDL(
        f"window_start timestamp, mcc int, transactions bigint, total_amount {TOTAL.simpleString()}, refund_count bigint"),
        ("transactions", "total_amount", "refund_count"), buckets)
    return _delta_job(spark, source, store, sums, checkpoint, contribution, max_files_per_trigger).where("transactions != 0")


def streaming_card_velocity_alerts(spark: SparkSession, source: str, store: str, aggregate: str, checkpoint: str,
                                   window_minutes: int = 60, threshold: int = 4, lateness_hours: int = 24,
                                   max_files_per_trigger: int | None = None, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Cards used at least ``threshold`` times in a tumbling window of ``window_minutes``.

    A surviving line counts only when its transaction's earliest landing is at most
    ``lateness_hours`` after the transaction time; later lines are dropped.
    """
    def contribution(rows: DataFrame) -> DataFrame:
        on_time = (F.unix_micros("first_landed_at")
                   <= F.unix_micros("transaction_timestamp") + F.lit(lateness_hours * 3_600_000_000))
        w = F.window("transaction_timestamp", f"{window_minutes} minutes")
        return rows.where(on_time).select(
            "card_id", w.start.alias("window_start"), F.lit(1).cast("bigint").alias("transaction_count"),
            F.col("amount").cast(TOTAL).alias("total_amount"),
            (F.col("transaction_method") == F.lit(ONLINE_METHOD)).cast("bigint").alias("online_count"))

    sums = KeyedStore(aggregate, ("card_id", "window_start"), StructType.fromDDL(
        f"card_id bigint, window_start timestamp, transaction_count bigint, total_amount {TOTAL.simpleString()}, online_count bigint"),
        ("transaction_count", "total_amount", "online_count"), buckets)
    return _delta_job(spark, source, store, sums, checkpoint, contribution, max_files_per_trigger).where(
        F.col("transaction_count") >= threshold)


def streaming_dark_web_alerts(spark: SparkSession, source: str, cards: DataFrame, sink: str, checkpoint: str,
                              max_files_per_trigger: int | None = None, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Surviving transactions on cards flagged as seen on the dark web.

    The card table is built once before the stream starts and joined to every
    micro-batch.  When a transaction's surviving line changes card, its alert
    follows: a row with ``alert`` false takes a stored alert back.
    """
    shared_dir(spark)
    flagged = cards.where(F.col("card_on_dark_web") == F.lit(True)).select("card_id").distinct().checkpoint()
    lines = stream_feed(spark, source, TRANSACTION_FEED_SCHEMA, max_files_per_trigger)
    cols = ["transaction_id", "card_id", "client_id", "transaction_timestamp", "amount", "transaction_method",
            "merchant_id"]

    alerts = KeyedStore(sink, ("transaction_id",), StructType(_silver_schema(spark, cols).fields).add("alert", "boolean"), buckets=buckets)

    def update(batch: DataFrame, number: int) -> None:
        new = batch.select(*cols).checkpoint()
        raised = new.join(flagged, "card_id", "left_semi").select(*cols, F.lit(True).alias("alert"))
        cleared = new.join(flagged, "card_id", "left_anti")
        withdrawn = alerts.rows(spark, before=number, like=cleared).where("alert").withColumn("alert", F.lit(False))
        alerts.add(spark, number, raised.unionByName(withdrawn))

    _run_to_end(_start(surviving_lines(valid_lines(lines)), checkpoint, update))
    return alerts.rows(spark).where("alert").select(*cols)


def _silver_schema(spark: SparkSession, cols: list[str] | tuple[str, ...] = TRANSACTION_OUTPUT) -> StructType:
    empty = spark.createDataFrame([], TRANSACTION_FEED_SCHEMA)
    return valid_rows(validated_transactions(empty)).select(*cols).schema


def _dirs(spark: SparkSession, name: str) -> dict[str, str]:
    base = work_dir(spark, name)
    return {k: join_path(base, k) for k in ("sink", "store", "aggregate", "quarantine", "checkpoint")}


def streaming_silver_transactions_job(spark: SparkSession, landing: str) -> DataFrame:
    d = _dirs(spark, "stream-silver")
    return streaming_silver_transactions(spark, feed_glob(landing, TRANSACTIONS), d["sink"], d["quarantine"],
                                         d["checkpoint"])


def streaming_fraud_labels_job(spark: SparkSession, landing: str) -> DataFrame:
    d = _dirs(spark, "stream-labels")
    return streaming_fraud_labels(spark, feed_glob(landing, LABEL_DOCS), d["sink"], d["checkpoint"])


def streaming_hourly_mcc_spend_job(spark: SparkSession, landing: str) -> DataFrame:
    d = _dirs(spark, "stream-hourly")
    return streaming_hourly_mcc_spend(spark, feed_glob(landing, TRANSACTIONS), d["store"], d["aggregate"],
                                      d["checkpoint"])


def streaming_card_velocity_alerts_job(spark: SparkSession, landing: str) -> DataFrame:
    d = _dirs(spark, "stream-velocity")
    return streaming_card_velocity_alerts(spark, feed_glob(landing, TRANSACTIONS), d["store"], d["aggregate"],
                                          d["checkpoint"])


def streaming_dark_web_alerts_job(spark: SparkSession, landing: str) -> DataFrame:
    d = _dirs(spark, "stream-darkweb")
    cards = silver_cards(read_feed(spark, landing, CARDS), RunIdentity.replay())
    return streaming_dark_web_alerts(spark, feed_glob(landing, TRANSACTIONS), cards, d["sink"], d["checkpoint"])


