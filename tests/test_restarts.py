"""Reruns, stops part-way and restarts of the lake-writing, incremental and streaming jobs."""

import datetime as dt
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cardlake.plans import jobs, silver
from cardlake.plans.conform import TRANSACTION_OUTPUT
from cardlake.session import RunIdentity
from cardlake.sources.landing import TRANSACTIONS, read_feed
from cardlake.streaming import jobs as streaming

RUN = RunIdentity.of("test-run", "2024-01-01T00:00:00Z")
QUARTERS = [dt.datetime(y, m, 1) for y in range(2016, 2021) for m in (1, 4, 7, 10)]


def rows(df, cols=None):
    return sorted(df.select(*(cols or df.columns)).collect(), key=repr)


def _made_up_landing(spark, path, bad_line: bool):
    # Made-up raw feeds: two transaction lines (one with an unparsable amount when asked),
    # one card, one holder and one code file.
    tx = [(1, "2020-01-05 10:00:00", 7, 70, "$5.00", "Chip Transaction", 3, "X ", "NY", "10001", "5411", None,
           "f1", dt.datetime(2020, 1, 5, 12)),
          (2, "2020-02-05 10:00:00", 7, 70, "N/A" if bad_line else "$6.00", "Swipe Transaction", 3, "X", "NY",
           "10001", "5411", None, "f1", dt.datetime(2020, 2, 5, 12))]
    spark.createDataFrame(tx, "id long, date string, client_id long, card_id long, amount string, use_chip string, "
                              "merchant_id long, merchant_city string, merchant_state string, zip string, "
                              "mcc string, errors string, src_file string, landed_at timestamp") \
        .write.mode("overwrite").parquet(f"{path}/card_txns.parquet")
    spark.createDataFrame([(70, 7, "Visa", "Debit", "4000000000000042", "02/2024", "123", "YES", "1", "$100",
                            "01/2010", "2015", "No", dt.datetime(2019, 1, 1))],
                          "id long, client_id long, card_brand string, card_type string, card_number string, "
                          "expires string, cvv string, has_chip string, num_cards_issued string, "
                          "credit_limit string, acct_open_date string, year_pin_last_changed string, "
                          "card_on_dark_web string, landed_at timestamp") \
        .write.mode("overwrite").parquet(f"{path}/card_accounts.parquet")
    spark.createDataFrame([(7, "40", "65", "1980", "1", "Male", "1 Main St", "40.0", "-70.0", "$1,000", "$50,000",
                            "$10,000", "700", "2", dt.datetime(2019, 1, 1))],
                          "id long, current_age string, retirement_age string, birth_year string, "
                          "birth_month string, gender string, address string, latitude string, longitude string, "
                          "per_capita_income string, yearly_income string, total_debt string, "
                          "credit_score string, num_credit_cards string, landed_at timestamp") \
        .write.mode("overwrite").parquet(f"{path}/cardholders.parquet")
    docs = "doc_id long, file_name string, landed_at timestamp, body string"
    spark.createDataFrame([(1, "codes.json", dt.datetime(2019, 1, 1), '{"5411": "Grocery"}')], docs) \
        .write.mode("overwrite").parquet(f"{path}/mcc_docs.parquet")
    spark.createDataFrame([(1, "labels.json", dt.datetime(2020, 3, 1), '{"target": {"1": "No", "2": "Yes"}}')], docs) \
        .write.mode("overwrite").parquet(f"{path}/fraud_docs.parquet")


def test_clean_rerun_empties_the_quarantine(spark, tmp_path):
    landing, lake = str(tmp_path / "landing"), str(tmp_path / "lake")
    _made_up_landing(spark, landing, bad_line=True)
    first = {r.table_name: r.row_count for r in jobs.raw_to_silver_job(spark, landing, lake, RUN).collect()}
    assert first["quarantine_transactions"] == 1 and first["silver_transactions"] == 1
    _made_up_landing(spark, landing, bad_line=False)
    second = {r.table_name: r.row_count for r in jobs.raw_to_silver_job(spark, landing, lake, RUN).collect()}
    assert second["quarantine_transactions"] == 0 and second["silver_transactions"] == 2
    assert spark.read.parquet(jobs.Lake(lake).quarantine_transactions).count() == 0
    again = {r.table_name: r.row_count for r in jobs.raw_to_silver_job(spark, landing, lake, RUN).collect()}
    assert again == second


def test_label_job_refuses_an_empty_result(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "labels")
    _made_up_landing(spark, landing, bad_line=False)
    assert jobs.fraud_labels_to_silver_job(spark, landing, out, RUN).first().row_count == 2
    # Made-up malformed label files: truncated JSON and another root key.
    spark.createDataFrame([(2, "x.json", dt.datetime(2020, 3, 2), '{"target": {"1": "No"'),
                           (3, "y.json", dt.datetime(2020, 3, 2), '{"labels": {"1": "No"}}')],
                          "doc_id long, file_name string, landed_at timestamp, body string") \
        .write.mode("overwrite").parquet(f"{landing}/fraud_docs.parquet")
    with pytest.raises(ValueError):
        jobs.fraud_labels_to_silver_job(spark, landing, out, RUN)
    assert spark.read.parquet(out).count() == 2


def test_reprocess_touches_one_partition(spark, small, tmp_path):
    lake = str(tmp_path / "lake")
    out = rows(jobs.reprocess_month_job(spark, small, 2017, 3, lake, RUN))
    table = jobs.Lake(lake).silver_transactions

    def listing():
        found = {}
        for d, _, files in os.walk(table):
            for f in files:
                if f.endswith(".parquet"):
                    p = os.path.join(d, f)
                    found[p] = os.stat(p).st_mtime_ns
        return found

    before = listing()
    again = jobs.reprocess_month(spark, read_feed(spark, small, TRANSACTIONS), table, 2017, 3, RUN)
    after = listing()
    month = os.sep + "transaction_year=2017" + os.sep + "transaction_month=3" + os.sep
    assert {p: t for p, t in before.items() if month not in p} == {p: t for p, t in after.items() if month not in p}
    want = silver.silver_transactions_job(spark, small, RUN).where("transaction_year = 2017 AND transaction_month = 3")
    assert out == rows(again) == rows(want, list(TRANSACTION_OUTPUT))


def _split_feed(src: str, dest: str, months: list[str]) -> None:
    table = pq.read_table(src)
    key = pc.strftime(table["landed_at"], format="%Y%m")
    for m in months:
        part = table.filter(pc.equal(key, m))
        if part.num_rows:
            pq.write_table(part, os.path.join(dest, f"landed-{m}.parquet"))


def test_stream_restart_loses_and_repeats_nothing(spark, small, tmp_path):
    src = os.path.join(small, "card_txns.parquet")
    months = sorted(set(pc.strftime(pq.read_table(src)["landed_at"], format="%Y%m").to_pylist()))
    landing = tmp_path / "feed"
    landing.mkdir()
    half = len(months) // 2
    _split_feed(src, str(landing), months[:half])
    d = {k: str(tmp_path / k) for k in ("sink", "quarantine", "checkpoint")}
    first = streaming.streaming_silver_transactions(spark, str(landing), d["sink"], d["quarantine"],
                                                    d["checkpoint"], max_files_per_trigger=3)
    assert first.count() > 0
    _split_feed(src, str(landing), months[half:])
    out = streaming.streaming_silver_transactions(spark, str(landing), d["sink"], d["quarantine"],
                                                  d["checkpoint"], max_files_per_trigger=4)
    raw = spark.read.parquet(src)
    assert rows(out) == rows(silver.silver_transactions(raw, RUN), list(TRANSACTION_OUTPUT))
    cols = [*TRANSACTION_OUTPUT, "rejection_reason"]
    assert rows(spark.read.parquet(d["quarantine"]), cols) == rows(silver.transaction_quarantine(raw, RUN), cols)


def test_streamed_aggregates_follow_replaced_lines(spark, small, tmp_path):
    src = os.path.join(small, "card_txns.parquet")
    months = sorted(set(pc.strftime(pq.read_table(src)["landed_at"], format="%Y%m").to_pylist()))
    landing = tmp_path / "feed"
    landing.mkdir()
    _split_feed(src, str(landing), months)
    d = {k: str(tmp_path / k) for k in ("store", "aggregate", "checkpoint")}
    out = streaming.streaming_hourly_mcc_spend(spark, str(landing), d["store"], d["aggregate"], d["checkpoint"],
                                               max_files_per_trigger=5)
    tx = silver.silver_transactions(spark.read.parquet(src), RUN)
    want = tx.groupBy(F.window("transaction_timestamp", "1 hour").start.alias("window_start"), "mcc").agg(
        F.count("*").alias("transactions"), F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
        F.count_if(F.col("amount") < 0).alias("refund_count"))
    assert rows(out) == rows(want)


def test_jobs_run_twice_in_one_session(spark, small):
    first = rows(jobs.customer_card_analysis_job(spark, small))
    assert rows(jobs.customer_card_analysis_job(spark, small)) == first
    labels = rows(streaming.streaming_fraud_labels_job(spark, small))
    assert rows(streaming.streaming_fraud_labels_job(spark, small)) == labels
    registered = rows(jobs.catalog_register_job(spark, small))
    assert rows(jobs.catalog_register_job(spark, small)) == registered


def test_streamed_sums_need_no_state_store(spark, tmp_path):
    """Earlier lines are compared from storage, so they need not fit in memory."""
    landing = str(tmp_path / "landing")
    _made_up_landing(spark, landing, bad_line=False)
    d = {k: str(tmp_path / k) for k in ("store", "aggregate", "checkpoint")}
    out = streaming.streaming_card_velocity_alerts(spark, f"{landing}/card_txns.parquet", **d, threshold=1)
    assert [r.transaction_count for r in out.collect()] == [1, 1]
    assert os.path.exists(d["checkpoint"]) and not os.path.exists(os.path.join(d["checkpoint"], "state"))
