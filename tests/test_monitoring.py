"""Drift and the backtest against SQL statements; stored summaries against exact counts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardlake.plans import monitoring, monitoring_sql
from cardlake.plans.silver import silver_transactions_job
from cardlake.sources.landing import read_feed
from conftest import assert_same_rows


@pytest.mark.parametrize("job,sql", [(monitoring.delivery_drift_job, monitoring_sql.DELIVERY_DRIFT),
                                     (monitoring.data_quality_dashboard_job, monitoring_sql.DATA_QUALITY_DASHBOARD),
                                     (monitoring.fraud_check_backtest_job, monitoring_sql.FRAUD_CHECK_BACKTEST)], ids=["drift", "dashboard", "backtest"])
@pytest.mark.parametrize("where", ["small", "odd"])
def test_matches_sql(spark, request, job, sql, where):
    landing = request.getfixturevalue(where)
    assert_same_rows(job(spark, landing), sql, landing)


def test_each_check_counts_its_failures(spark, small):
    # Made-up faults in copies of delivered rows: a code that is no number, an id delivered again a month later, broken label files.
    line, card, user, doc = (read_feed(spark, small, feed).where(usable).limit(1) for feed, usable in (
        ("card_txns", "mcc IS NOT NULL"), ("card_accounts", "id IS NOT NULL"), ("cardholders", "id IS NOT NULL"), ("fraud_docs", "true")))
    landed = [F.lit(dt.datetime(2020, m, 5)) for m in (1, 2)]
    lines = line.withColumn("landed_at", landed[0]).unionByName(line.withColumns({"landed_at": landed[1], "mcc": F.lit("food")}))
    bodies = ['{"target": {"1": "Yes", "2": "No"}}', '{"target": {"1": "Yes", "x": "No"}}', '{"target": {"1": "perhaps"}}', '{"target": ', '{"labels": {}}', None]
    docs = spark.createDataFrame([(dt.datetime(2020, 1, 5), b) for b in bodies], "landed_at timestamp, body string")
    found = {(r.feed, r.landed_month.month, r.check_name): (r.rows_checked, r.rows_failed)
             for r in monitoring.data_quality_dashboard(lines, card.withColumn("landed_at", landed[0]), user.withColumn("landed_at", landed[0]), docs).collect()}
    assert found["card_txns", 1, "duplicates"] == found["card_txns", 1, "data_types"] == (1, 0)
    assert found["card_txns", 2, "duplicates"] == found["card_txns", 2, "data_types"] == found["card_txns", 2, "mandatory_fields"] == (1, 1)
    assert (found["fraud_docs", 1, "file_schema"], found["fraud_docs", 1, "fraud_labels"]) == ((6, 3), (6, 2))
    assert len(found) == 6 + 3 + 3 + 2


def test_a_shifted_delivery_is_flagged_and_an_equal_one_is_not(spark, small):
    lines = read_feed(spark, small, "card_txns")
    first, same, shifted = (lines.withColumn("landed_at", F.lit(dt.datetime(2020, m, 5))) for m in (1, 2, 4))
    # A made-up fault: half of the codes are lost and all amounts are in cents.
    shifted = shifted.withColumns({"mcc": F.when(F.col("id") % 2 == 0, F.col("mcc")), "amount": F.regexp_replace("amount", r"\.", "")})
    found = monitoring.delivery_drift(first.unionByName(same).unionByName(shifted)).collect()
    assert {(r.landed_month.month, r.column_name) for r in found if r.drifted} == {(4, "mcc"), (4, "amount")}
    assert len(found) == 10 and all(r.distance == pytest.approx(0) for r in found if r.landed_month.month == 2)


def test_periods_are_estimated_from_monthly_summaries(spark, medium, tmp_path):
    tx = silver_transactions_job(spark, medium).cache()
    sketches = monitoring.store_monthly_sketches(tx, str(tmp_path / "s"))
    found = monitoring.active_by_period(sketches).collect()
    months = {}
    for r in tx.select(F.trunc("transaction_date", "month").alias("m"), "client_id", "card_id").distinct().collect():
        months.setdefault(r.m, (set(), set()))
        months[r.m][0].add(r.client_id), months[r.m][1].add(r.card_id)
    assert len(found) == len(months) * (len(months) + 1) // 2
    close = 0
    for r in found:
        clients, cards = (len(set().union(*(own[i] for m, own in months.items() if r.from_month <= m <= r.to_month))) for i in (0, 1))
        close += abs(r.approx_clients - clients) <= 0.05 * clients and abs(r.approx_cards - cards) <= 0.05 * cards
    assert close >= 0.99 * len(found)
    # Rebuilding one month leaves the summaries of others alone.
    sketches = monitoring.store_monthly_sketches(tx.where("transaction_year = 2017 AND transaction_month = 3"), str(tmp_path / "s"))
    assert sorted(monitoring.active_by_period(sketches).collect()) == sorted(found)
