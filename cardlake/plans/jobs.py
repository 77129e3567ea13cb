"""Jobs that write the lake: raw to silver, labels to silver, gold, the stored
flagship report, catalog registration, the end-to-end refresh and single-month
reprocessing.

Every output is replaced in full (or, for reprocessing, one partition is), so a
rerun with the same inputs and run identity after a stop at any point leaves the
same stored rows.  Jobs count what they write with ``DataFrame.observe`` during
the write itself instead of a second pass.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cardlake.operators.quality import rejected_rows, require_non_empty, valid_rows
from cardlake.operators.reshape import stamp_lineage
from cardlake.plans.audits import REQUIRED_COLUMNS, require_valid_raw_schemas
from cardlake.plans.conform import CARD_OUTPUT, TRANSACTION_OUTPUT, USER_OUTPUT, label_entries
from cardlake.plans.erasure import add_erased_clients, erased_clients, forgotten_transactions, without_clients
from cardlake.plans.gold import GOLD_COLUMNS, gold_fraud_analytics
from cardlake.plans.reports import customer_card_analysis
from cardlake.plans.silver import (
    TRANSACTION_PARTITIONS,
    dedup_transactions,
    silver_cards,
    silver_fraud_labels,
    silver_mcc,
    silver_transactions,
    silver_users,
    transaction_quarantine,
    valid_transactions,
    validated_transactions,
)
from cardlake.session import RunIdentity, join_path, work_dir
from cardlake.sources.catalog import TableLocation, catalog_register, ensure_database
from cardlake.sources.keyed_store import remove_folder, table_exists
from cardlake.sources.landing import CARDS, LABEL_DOCS, MCC_DOCS, TRANSACTIONS, USERS, feed_path, read_feed
from cardlake.sources.sinks import write_parquet, write_partition

LINEAGE_COLUMNS = ("pipeline_run_id", "ingestion_timestamp")
DEFAULT_DATABASE = "cardlake"


@dataclass(frozen=True)
class Lake:
    """Locations of every table below one lake root."""

    root: str

    @property
    def silver_transactions(self) -> str:
        return join_path(self.root, "silver/transactions")

    @property
    def quarantine_transactions(self) -> str:
        return join_path(self.root, "quarantine/transactions")

    @property
    def silver_cards(self) -> str:
        return join_path(self.root, "silver/cards")

    @property
    def silver_users(self) -> str:
        return join_path(self.root, "silver/users")

    @property
    def silver_mcc(self) -> str:
        return join_path(self.root, "silver/mcc")

    @property
    def silver_fraud_labels(self) -> str:
        return join_path(self.root, "silver/fraud-labels")

    @property
    def gold_fraud_analytics(self) -> str:
        return join_path(self.root, "gold/fraud_analytics")

    def tables(self) -> dict[str, str]:
        """Every stored table by the name that a refresh reports it under."""
        return {name: getattr(self, name) for name in ("silver_transactions", "quarantine_transactions", "silver_cards", "silver_users",
                                                       "silver_mcc", "silver_fraud_labels", "gold_fraud_analytics")}

    def report(self, name: str) -> str:
        return join_path(self.root, "reports", name)


def _lake(spark: SparkSession, lake: str | None) -> Lake:
    return Lake(lake if lake is not None else work_dir(spark, "lake"))


def _run(run: RunIdentity | None) -> RunIdentity:
    return run if run is not None else RunIdentity.replay()


def _write_counted(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> int:
    obs = Observation()
    write_parquet(df.observe(obs, F.count(F.lit(1)).alias("rows")), path, partition_by)
    return int(obs.get["rows"])


def _counts(spark: SparkSession, rows: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def read_silver_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Stored silver transactions with columns back in output order."""
    df = spark.read.parquet(path)
    return df.select(*TRANSACTION_OUTPUT, *[c for c in LINEAGE_COLUMNS if c in df.columns])


def raw_to_silver(spark: SparkSession, feeds: dict[str, DataFrame], lake: Lake, run: RunIdentity) -> DataFrame:
    """Validates raw schemas, then writes silver transactions (partitioned by year and
    month), the quarantine (always replaced, also when empty), cards, users and codes.

    Returns ``table_name, row_count`` for every output written.
    """
    require_valid_raw_schemas(feeds, (TRANSACTIONS, CARDS, USERS, MCC_DOCS))
    # Lines are parsed and validated once; both tables are written from the result.
    staging = join_path(lake.root, f"staging/transactions-{uuid.uuid4().hex}")
    lines = store_and_read(spark, validated_transactions(feeds[TRANSACTIONS]), staging)
    rows = [
        ("silver_transactions", _write_counted(stamp_lineage(dedup_transactions(valid_rows(lines)), run),
                                               lake.silver_transactions, TRANSACTION_PARTITIONS)),
        ("quarantine_transactions", _write_counted(stamp_lineage(rejected_rows(lines), run), lake.quarantine_transactions)),
        ("silver_cards", _write_counted(silver_cards(feeds[CARDS], run), lake.silver_cards)),
        ("silver_users", _write_counted(silver_users(feeds[USERS], run), lake.silver_users)),
        ("silver_mcc", _write_counted(silver_mcc(feeds[MCC_DOCS], run), lake.silver_mcc)),
    ]
    remove_folder(spark, staging)  # written above
    return _counts(spark, rows)


def fraud_labels_to_silver(spark: SparkSession, docs: DataFrame, path: str, run: RunIdentity,
                           without: DataFrame | None = None) -> DataFrame:
    """Writes the silver label table, refusing to replace it with nothing.

    The emptiness test runs on the flattened entries before any write, so a run
    whose files are all malformed fails and leaves the previous table untouched.
    Labels of the ``transaction_id`` values in ``without`` are left out.
    """
    require_non_empty(label_entries(docs), "fraud label files")
    labels = silver_fraud_labels(docs, run)
    n = _write_counted(labels if without is None else labels.join(without, "transaction_id", "left_anti"), path)
    return _counts(spark, [("silver_fraud_labels", n)])


def build_gold_from_lake(spark: SparkSession, lake: Lake, run: RunIdentity) -> DataFrame:
    """Gold built from the stored silver tables of a lake."""
    return gold_fraud_analytics(
        read_silver_transactions(spark, lake.silver_transactions),
        spark.read.parquet(lake.silver_fraud_labels),
        spark.read.parquet(lake.silver_mcc),
        spark.read.parquet(lake.silver_cards).select(*CARD_OUTPUT),
        spark.read.parquet(lake.silver_users).select(*USER_OUTPUT),
        run,
    )


def write_gold(spark: SparkSession, gold: DataFrame, lake: Lake) -> int:
    return _write_counted(gold, lake.gold_fraud_analytics, TRANSACTION_PARTITIONS)


def read_gold(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*GOLD_COLUMNS, *LINEAGE_COLUMNS)


def lake_tables(landing: str, lake: Lake) -> list[TableLocation]:
    """Bronze feeds and every silver and gold table, as catalog locations."""
    return [
        TableLocation("bronze_transactions", "bronze", feed_path(landing, TRANSACTIONS)),
        TableLocation("bronze_cards", "bronze", feed_path(landing, CARDS)),
        TableLocation("bronze_users", "bronze", feed_path(landing, USERS)),
        TableLocation("silver_transactions", "silver", lake.silver_transactions, partitioned=True),
        TableLocation("silver_cards", "silver", lake.silver_cards),
        TableLocation("silver_users", "silver", lake.silver_users),
        TableLocation("silver_mcc", "silver", lake.silver_mcc),
        TableLocation("silver_fraud_labels", "silver", lake.silver_fraud_labels),
        TableLocation("gold_fraud_analytics", "gold", lake.gold_fraud_analytics, partitioned=True),
    ]


def end_to_end_refresh(spark: SparkSession, landing: str, lake: Lake, database: str,
                       run: RunIdentity) -> tuple[DataFrame, DataFrame]:
    """Raw to silver, labels to silver, gold, then catalog registration, in order.

    Each stage starts only after the previous one succeeded; an exception stops the
    rest.  Deliveries of clients erased from the lake are left out.  Returns the row counts
    written and the catalog registration report.
    """
    feeds = {n: read_feed(spark, landing, n) for n in REQUIRED_COLUMNS}
    require_valid_raw_schemas(feeds, tuple(feeds))
    erased, forgotten = erased_clients(spark, lake.root), None
    if erased is not None:
        forgotten = forgotten_transactions(feeds[TRANSACTIONS], erased)
        feeds = without_clients(feeds, erased)
    counts = raw_to_silver(spark, feeds, lake, run).collect()
    counts += fraud_labels_to_silver(spark, feeds[LABEL_DOCS], lake.silver_fraud_labels, run, forgotten).collect()
    gold_rows = write_gold(spark, build_gold_from_lake(spark, lake, run), lake)
    counts.append(("gold_fraud_analytics", gold_rows))
    registered = catalog_register(spark, database, lake_tables(landing, lake))
    return _counts(spark, [(r[0], r[1]) for r in counts]), registered


def erase_clients(spark: SparkSession, landing: str, lake: Lake, clients: DataFrame, database: str, run: RunIdentity) -> DataFrame:
    """Erases the client ids in ``clients`` from every table of a lake and keeps them out of later refreshes.

    Afterwards each table holds what a refresh would store had these clients never been delivered.  Returns
    ``table_name, rows_before, rows_after``.
    """
    before = {name: spark.read.parquet(path).count() for name, path in lake.tables().items()}
    add_erased_clients(spark, lake.root, clients)
    counts, _ = end_to_end_refresh(spark, landing, lake, database, run)
    return spark.createDataFrame([(r["table_name"], before[r["table_name"]], r["row_count"]) for r in counts.collect()],
                                 "table_name string, rows_before bigint, rows_after bigint")


def store_report(spark: SparkSession, df: DataFrame, table: str, location: str) -> DataFrame:
    """Stores a result as a named Snappy Parquet table at ``location`` and returns it as stored."""
    db, _, name = table.rpartition(".")
    if db:
        ensure_database(spark, db)
    df.write.mode("overwrite").format("parquet").option("compression", "snappy") \
        .option("path", location).saveAsTable(table)
    return spark.table(table)


def reprocess_month(spark: SparkSession, raw: DataFrame, table_path: str, year: int, month: int,
                    run: RunIdentity) -> DataFrame:
    """Rebuilds one year-month partition of stored silver transactions from raw lines.

    De-duplication still sees lines of every month, but only ids with a valid line
    in the chosen month take part, so the shuffle carries about one month of rows.
    Only that partition directory is replaced; a month with no rows is left empty.
    """
    valid = valid_transactions(raw)
    in_month = (F.col("transaction_year") == year) & (F.col("transaction_month") == month)
    ids = valid.where(in_month).select("transaction_id").distinct()
    winners = dedup_transactions(valid.join(ids, "transaction_id", "left_semi"))
    rows = stamp_lineage(winners, run).where(in_month)
    write_partition(rows, table_path, {"transaction_year": year, "transaction_month": month})
    stored = read_silver_transactions(spark, table_path)
    return stored.where(in_month).select(*TRANSACTION_OUTPUT)


def store_and_read(spark: SparkSession, df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Replaces ``path`` with ``df`` and returns the stored rows in ``df``'s column order.

    Reading back with the written schema keeps an empty partitioned table readable.
    """
    write_parquet(df, path, partition_by)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


# Entry points taking a landing location.

def write_silver_transactions_job(spark: SparkSession, landing: str, lake: str | None = None,
                                  run: RunIdentity | None = None) -> DataFrame:
    """Writes silver transactions partitioned by year and month and returns them as stored."""
    df = silver_transactions(read_feed(spark, landing, TRANSACTIONS), _run(run))
    return store_and_read(spark, df, _lake(spark, lake).silver_transactions, TRANSACTION_PARTITIONS)


def write_transaction_quarantine_job(spark: SparkSession, landing: str, lake: str | None = None,
                                     run: RunIdentity | None = None) -> DataFrame:
    """Replaces the quarantine with this run's rejected lines (also when there are none)."""
    df = transaction_quarantine(read_feed(spark, landing, TRANSACTIONS), _run(run))
    return store_and_read(spark, df, _lake(spark, lake).quarantine_transactions)


def write_silver_cards_job(spark: SparkSession, landing: str, lake: str | None = None,
                           run: RunIdentity | None = None) -> DataFrame:
    df = silver_cards(read_feed(spark, landing, CARDS), _run(run))
    return store_and_read(spark, df, _lake(spark, lake).silver_cards)


def write_silver_users_job(spark: SparkSession, landing: str, lake: str | None = None,
                           run: RunIdentity | None = None) -> DataFrame:
    df = silver_users(read_feed(spark, landing, USERS), _run(run))
    return store_and_read(spark, df, _lake(spark, lake).silver_users)


def write_silver_mcc_job(spark: SparkSession, landing: str, lake: str | None = None,
                         run: RunIdentity | None = None) -> DataFrame:
    """Writes the code table; fails before writing when the code files hold no code."""
    df = silver_mcc(read_feed(spark, landing, MCC_DOCS), _run(run))
    return store_and_read(spark, df, _lake(spark, lake).silver_mcc)


def write_silver_fraud_labels_job(spark: SparkSession, landing: str, lake: str | None = None,
                                  run: RunIdentity | None = None) -> DataFrame:
    """Writes the label table; fails before writing when no label entry comes out."""
    docs = read_feed(spark, landing, LABEL_DOCS)
    require_non_empty(label_entries(docs), "fraud label files")
    return store_and_read(spark, silver_fraud_labels(docs, _run(run)), _lake(spark, lake).silver_fraud_labels)


def raw_to_silver_job(spark: SparkSession, landing: str, lake: str | None = None,
                      run: RunIdentity | None = None) -> DataFrame:
    feeds = {n: read_feed(spark, landing, n) for n in REQUIRED_COLUMNS}
    return raw_to_silver(spark, feeds, _lake(spark, lake), _run(run))


def fraud_labels_to_silver_job(spark: SparkSession, landing: str, output: str | None = None,
                               run: RunIdentity | None = None) -> DataFrame:
    path = output if output is not None else _lake(spark, None).silver_fraud_labels
    return fraud_labels_to_silver(spark, read_feed(spark, landing, LABEL_DOCS), path, _run(run))


def gold_fraud_analytics_job(spark: SparkSession, landing: str, lake: str | None = None,
                             run: RunIdentity | None = None) -> DataFrame:
    """Builds silver tables and gold into a lake and returns gold as stored."""
    lk, rn = _lake(spark, lake), _run(run)
    feeds = {n: read_feed(spark, landing, n) for n in REQUIRED_COLUMNS}
    raw_to_silver(spark, feeds, lk, rn)
    fraud_labels_to_silver(spark, feeds[LABEL_DOCS], lk.silver_fraud_labels, rn)
    write_gold(spark, build_gold_from_lake(spark, lk, rn), lk)
    return read_gold(spark, lk.gold_fraud_analytics)


def end_to_end_refresh_job(spark: SparkSession, landing: str, lake: str | None = None,
                           database: str = DEFAULT_DATABASE, run: RunIdentity | None = None) -> DataFrame:
    counts, _ = end_to_end_refresh(spark, landing, _lake(spark, lake), database, _run(run))
    return counts


def catalog_register_job(spark: SparkSession, landing: str, lake: str | None = None,
                         database: str = DEFAULT_DATABASE, run: RunIdentity | None = None) -> DataFrame:
    """Refreshes a lake end to end and returns what its catalog registration reports."""
    _, registered = end_to_end_refresh(spark, landing, _lake(spark, lake), database, _run(run))
    return registered


def catalog_schema_refresh_job(spark: SparkSession, landing: str, lake: str | None = None,
                               database: str = DEFAULT_DATABASE) -> DataFrame:
    from cardlake.sources.catalog import catalog_schema_refresh
    end_to_end_refresh(spark, landing, _lake(spark, lake), database, RunIdentity.replay())
    return catalog_schema_refresh(spark, database)


def customer_card_analysis_job(spark: SparkSession, landing: str, table: str = f"{DEFAULT_DATABASE}.customer_card_analysis",
                               location: str | None = None, run: RunIdentity | None = None) -> DataFrame:
    """The flagship report over gold, stored as a named Parquet table and returned as stored."""
    from cardlake.plans.gold import gold_with
    loc = location if location is not None else _lake(spark, None).report("customer_card_analysis")
    return store_report(spark, customer_card_analysis(gold_with(spark, landing, LABEL_DOCS, CARDS, run=_run(run))), table, loc)


def reprocess_month_job(spark: SparkSession, landing: str, year: int | None = None, month: int | None = None,
                        lake: str | None = None, run: RunIdentity | None = None) -> DataFrame:
    """Rebuilds one month of a lake's silver transactions, the latest by default; a lake without them gets all first."""
    lk, rn = _lake(spark, lake), _run(run)
    raw = read_feed(spark, landing, TRANSACTIONS)
    path = lk.silver_transactions
    if (year is None) != (month is None):
        raise ValueError("give both a year and a month, or neither")
    if not table_exists(spark, path):
        write_parquet(silver_transactions(raw, rn), path, TRANSACTION_PARTITIONS)
    if year is None:
        latest = read_silver_transactions(spark, path).agg(
            F.max(F.struct("transaction_year", "transaction_month")).alias("m")).first()["m"]
        year, month = latest["transaction_year"], latest["transaction_month"]
    return reprocess_month(spark, raw, path, int(year), int(month), rn)

