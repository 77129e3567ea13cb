"""The star schema and the anonymous extract against SQL statements, and what their readers rely on."""

import pytest
from pyspark.sql import functions as F

from cardlake.plans import warehouse, warehouse_sql
from cardlake.plans.gold import enrich_fraud
from cardlake.plans.silver import silver_fraud_labels
from cardlake.session import RunIdentity
from cardlake.sources.landing import read_feed
from conftest import assert_same_rows, rows_of

DIMENSIONS = ("card", "client", "merchant", "date")


@pytest.mark.parametrize("job,sql", [(warehouse.warehouse_star_schema_job, warehouse_sql.WAREHOUSE_STAR_SCHEMA),
                                     (warehouse.anonymous_holder_extract_job, warehouse_sql.ANONYMOUS_HOLDER_EXTRACT)], ids=["star", "extract"])
@pytest.mark.parametrize("where", ["small", "medium", "odd"])
def test_matches_sql(spark, request, job, sql, where):
    landing = request.getfixturevalue(where)
    assert_same_rows(job(spark, landing), sql, landing)


def test_facts_find_their_dimensions_and_keys_stay(spark, odd, tmp_path):
    root = str(tmp_path / "warehouse")
    warehouse.warehouse_star_schema_job(spark, odd, root)
    facts = spark.read.parquet(f"{root}/fact_transaction")
    first = rows_of(facts)
    joined = facts
    for name in DIMENSIONS:
        table = spark.read.parquet(f"{root}/dim_{name}")
        assert table.count() == table.select(f"{name}_key").where(F.col(f"{name}_key").isNotNull()).distinct().count()
        joined = joined.join(table.select(f"{name}_key", *(c for c in ("valid_from", "valid_to", "date") if c in table.columns)), f"{name}_key")
    assert joined.count() == len(first)
    times = spark.read.parquet(f"{root}/staged-transactions").select("transaction_id", "transaction_timestamp", "transaction_date")
    wrong = joined.join(times, "transaction_id").where(
        "transaction_date != date OR (card_key != 0 AND (transaction_timestamp < valid_from OR transaction_timestamp >= valid_to))")
    assert wrong.count() == 0
    warehouse.warehouse_star_schema_job(spark, odd, root)
    assert rows_of(spark.read.parquet(f"{root}/fact_transaction")) == first


def test_new_members_leave_old_keys_alone(spark, tmp_path):
    path = str(tmp_path / "keys")
    first = {r.id: r.number for r in warehouse.with_surrogate_keys(spark.range(5), ["id"], "number", path).collect()}
    second = {r.id: r.number for r in warehouse.with_surrogate_keys(spark.range(3, 90), ["id"], "number", path).collect()}
    assert {i: second[i] for i in (3, 4)} == {i: first[i] for i in (3, 4)}
    assert len({*first.values(), *second.values()}) == 90 and min(first.values()) > 0


def test_every_combination_is_shared_by_enough_people(spark, medium):
    for k in (2, 25):
        found = warehouse.anonymous_holder_extract_job(spark, medium, k=k)
        assert found.groupBy("level", *warehouse.TRAITS).count().agg(F.min("count")).first()[0] >= k
    assert found.count() <= read_feed(spark, medium, "cardholders").select("id").distinct().count()


def test_labels_are_not_sent_whole_to_every_task(spark, capsys):
    """One small document may hold millions of labels."""
    docs = spark.createDataFrame([('{"target": {"1": "Yes"}}',)], "body string")
    enrich_fraud(spark.range(3).withColumnRenamed("id", "transaction_id"), silver_fraud_labels(docs, RunIdentity.replay())).explain()
    assert "Broadcast" not in capsys.readouterr().out
