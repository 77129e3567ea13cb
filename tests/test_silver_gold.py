"""Silver and gold tables against SQL statements of their rules."""

import pytest

from cardlake.plans import gold, jobs, silver
from cardlake.plans import silver_sql
from conftest import assert_same_rows

CASES = [
    (silver.silver_transactions_job, silver_sql.SILVER_TRANSACTIONS),
    (silver.transaction_quarantine_job, silver_sql.TRANSACTION_QUARANTINE),
    (silver.silver_cards_job, silver_sql.SILVER_CARDS),
    (silver.silver_users_job, silver_sql.SILVER_USERS),
    (silver.silver_mcc_job, silver_sql.SILVER_MCC),
    (silver.silver_fraud_labels_job, silver_sql.SILVER_FRAUD_LABELS),
    (gold.gold_fraud_analytics_job, silver_sql.GOLD_FRAUD_ANALYTICS),
    (jobs.write_silver_transactions_job, silver_sql.SILVER_TRANSACTIONS),
    (jobs.write_transaction_quarantine_job, silver_sql.TRANSACTION_QUARANTINE),
    (jobs.write_silver_cards_job, silver_sql.SILVER_CARDS),
    (jobs.write_silver_users_job, silver_sql.SILVER_USERS),
    (jobs.write_silver_mcc_job, silver_sql.SILVER_MCC),
    (jobs.write_silver_fraud_labels_job, silver_sql.SILVER_FRAUD_LABELS),
    (jobs.gold_fraud_analytics_job, silver_sql.GOLD_FRAUD_ANALYTICS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["small", "odd"])
def test_matches_sql(spark, request, job, sql, where):
    landing = request.getfixturevalue(where)
    assert_same_rows(job(spark, landing), sql, landing)


def test_gold_keeps_every_silver_row(spark, odd):
    tx = silver.silver_transactions_job(spark, odd)
    g = gold.gold_fraud_analytics_job(spark, odd)
    assert g.count() == tx.count()
    assert g.select("transaction_id").distinct().count() == g.count()
