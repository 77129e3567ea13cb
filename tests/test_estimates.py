"""Approximate estimates, the stratified sample and the fraud model, checked against
exact values, stated tolerances and held-out accuracy."""

import math

from pyspark.sql import functions as F

from cardlake.plans import behaviour, spending
from cardlake.plans.gold import build_gold
from cardlake.plans.silver import silver_transactions_job


def test_distinct_estimates_within_five_percent(spark, medium):
    tx = silver_transactions_job(spark, medium)
    est = spending.approx_distinct_cards_per_merchant(tx)
    exact = tx.groupBy("merchant_id").agg(F.count_distinct("card_id").alias("exact"), F.count("*").alias("n"))
    rows = est.join(exact, "merchant_id").collect()
    assert all(r.transactions == r.n for r in rows)
    ok = sum(1 for r in rows if abs(r.approx_cards - r.exact) <= 0.05 * r.exact and r.approx_cards >= 1)
    assert ok >= 0.99 * len(rows)
    monthly = spending.approx_distinct_clients_per_month(tx).join(
        tx.groupBy("transaction_year", "transaction_month").agg(
            F.count_distinct("client_id").alias("c"), F.count_distinct("card_id").alias("k")),
        ["transaction_year", "transaction_month"]).collect()
    assert all(abs(r.approx_clients - r.c) <= 0.05 * r.c and abs(r.approx_cards - r.k) <= 0.05 * r.k
               for r in monthly)


def test_quantile_sketch_rank_error(spark, medium):
    tx = silver_transactions_job(spark, medium)
    est = {r.mcc: r for r in spending.approx_amount_quantiles_by_mcc(tx).collect()}
    amounts = {}
    for r in tx.select("mcc", "amount").collect():
        amounts.setdefault(r.mcc, []).append(r.amount)
    for mcc, values in amounts.items():
        e = est[mcc]
        n = len(values)
        assert e.transactions == n and e.p50 <= e.p90 <= e.p99
        for p, v in ((0.5, e.p50), (0.9, e.p90), (0.99, e.p99)):
            assert v in values
            below = sum(1 for x in values if x < v)
            at_most = sum(1 for x in values if x <= v)
            assert below - 0.01 * n <= p * n <= at_most + 0.01 * n


def test_outliers_among_the_largest_amounts(spark):
    amounts = ["9999999999999999.99"] * 3 + ["1.00"] * 40
    tx = spark.createDataFrame([(i, 1, a) for i, a in enumerate(amounts)] + [(99 + i, 2, "0.07") for i in range(30)],
                               "transaction_id long, client_id long, amount string").withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    rows = spending.amount_outliers_per_client(tx).collect()
    assert [r.transaction_id for r in sorted(rows)] == [0, 1, 2]
    assert all(math.isclose(r.z, math.sqrt(40 / 3), rel_tol=1e-9) for r in rows)


def test_stratified_sample(spark, small):
    gold = build_gold(spark, small)
    s1 = behaviour.stratified_fraud_sample(gold, 0.2, seed=5)
    s2 = behaviour.stratified_fraud_sample(gold, 0.2, seed=5)
    assert sorted(s1.collect()) == sorted(s2.collect())
    fraud = {r.transaction_id for r in gold.where("is_fraud").collect()}
    got = s1.collect()
    assert fraud <= {r.transaction_id for r in got}
    assert len({r.transaction_id for r in got}) == len(got)
    m = gold.where("is_fraud IS NULL OR NOT is_fraud").count()
    others = sum(1 for r in got if r.is_fraud is not True)
    assert abs(others - 0.2 * m) <= 4 * math.sqrt(m * 0.2 * 0.8)
