"""Erased clients leave every table, and stay out of it."""

import json

import pytest

from cardlake.plans import jobs
from cardlake.session import RunIdentity
from cardlake.sources.landing import FEEDS, feed_path, read_feed

RUN = RunIdentity.of("erasure-run", "2024-01-01T00:00:00Z")


@pytest.mark.parametrize("where", ["odd"])
def test_tables_equal_a_lake_that_never_saw_the_clients(spark, request, tmp_path, where):
    landing = request.getfixturevalue(where)
    lake, other = (jobs.Lake(str(tmp_path / name)) for name in ("lake", "other"))
    jobs.end_to_end_refresh(spark, landing, lake, "erasure_test", RUN)
    gone = {r.id for r in read_feed(spark, landing, "cardholders").where("id % 10 = 0").collect()}
    clients = spark.createDataFrame([(i,) for i in [*gone, None, -5]], "client long")
    first = jobs.erase_clients(spark, landing, lake, clients, "erasure_test", RUN).collect()
    again = jobs.erase_clients(spark, landing, lake, clients, "erasure_test", RUN).collect()

    # The same deliveries without these clients, filtered row by row.
    left = {feed: read_feed(spark, landing, feed) for feed in FEEDS}
    lines = left["card_txns"].select("id", "client_id").collect()
    others = {r.id for r in lines if r.client_id not in gone}
    forgotten = {r.id for r in lines if r.client_id in gone} - others

    def kept(body):
        try:
            labels = json.loads(body)
            return json.dumps({"target": {k: v for k, v in labels["target"].items() if not (k.lstrip("0").isdigit() and int(k) in forgotten)}})
        except (ValueError, KeyError, TypeError):
            return body

    docs = left["fraud_docs"].collect()
    left["fraud_docs"] = spark.createDataFrame([(*r[:-1], kept(r.body)) for r in docs], left["fraud_docs"].schema)
    ids = list(gone)
    for feed, owner in (("card_txns", "client_id"), ("card_accounts", "client_id"), ("cardholders", "id")):
        left[feed] = left[feed].where(f"{owner} IS NULL OR NOT {owner} IN ({','.join(map(str, ids))})")
    for feed, rows in left.items():
        rows.write.parquet(feed_path(str(tmp_path / "landing"), feed))
    jobs.end_to_end_refresh(spark, str(tmp_path / "landing"), other, "erasure_test", RUN)

    for name, path in lake.tables().items():
        a, b = spark.read.parquet(path), spark.read.parquet(other.tables()[name])
        assert a.exceptAll(b).count() == b.exceptAll(a).count() == 0, name
    assert any(r.rows_after < r.rows_before for r in first)
    assert {r.table_name: r.rows_after for r in first} == {r.table_name: r.rows_after for r in again} == {r.table_name: r.rows_before for r in again}
