"""The keyed store of streaming jobs: untouched earlier batches, stops part-way, and compaction."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardlake.plans import silver
from cardlake.session import RunIdentity
from cardlake.sources.keyed_store import KeyedStore
from cardlake.streaming import jobs as streaming
from conftest import rows_of

PAIRS = StructType().add("id", "long").add("value", "long")


def made_up(spark, pairs):
    return spark.createDataFrame(pairs, PAIRS)


def files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path) for f in names}


def test_a_small_batch_leaves_earlier_files_alone(spark, tmp_path):
    store = KeyedStore(str(tmp_path / "s"), ("id",), PAIRS, buckets=4)
    assert store.rows(spark).count() == 0
    store.add(spark, 0, made_up(spark, [(i, 0) for i in range(50)]))
    before = files(store.path)
    store.add(spark, 1, made_up(spark, [(7, 1), (60, 1)]))
    store.add(spark, 1, made_up(spark, [(7, 1), (60, 1)]))  # a batch that runs again counts once
    after = files(store.path)
    assert before.items() <= after.items()
    want = sorted([(i, 0) for i in range(50) if i != 7] + [(7, 1), (60, 1)])
    assert sorted(map(tuple, store.rows(spark).collect())) == want
    assert sorted(map(tuple, store.rows(spark, before=1, like=made_up(spark, [(7, 0), (60, 0)])).collect())) == [(7, 0)]


@pytest.mark.parametrize("sums", [(), ("value",)])
def test_compaction_keeps_the_rows(spark, tmp_path, sums):
    store = KeyedStore(str(tmp_path / "s"), ("id",), PAIRS, sums, buckets=2)
    for batch in range(3):
        store.add(spark, batch, made_up(spark, [(batch, 5), (9, batch)]))
    want = sorted(map(tuple, store.rows(spark).collect()))
    assert want == [(0, 5), (1, 5), (2, 5), (9, 3 if sums else 2)]
    store.compact(spark)
    assert sorted(map(tuple, store.rows(spark).collect())) == want
    store.add(spark, 3, made_up(spark, [(9, 4)]))
    assert (9, 7 if sums else 4) in set(map(tuple, store.rows(spark).collect()))
    assert (9, 1) in set(map(tuple, store.rows(spark, before=2).collect()))


@pytest.mark.parametrize("after_write", [False, True])
def test_totals_survive_a_stop_around_their_write(spark, small, tmp_path, monkeypatch, after_write):
    landing = str(tmp_path / "feed")
    raw = spark.read.parquet(os.path.join(small, "card_txns.parquet"))
    raw.repartition(3, "landed_at").write.parquet(landing)
    d = {k: str(tmp_path / k) for k in ("store", "aggregate", "checkpoint")}
    real, stopped = KeyedStore.add, []

    def stops_once(self, session, batch, changes):
        stop = self.path == d["aggregate"] and batch == 1 and not stopped
        if stop:
            stopped.append(batch)
        if not stop or after_write:
            out = real(self, session, batch, changes)
        if stop:
            raise RuntimeError("stopped")
        return out

    monkeypatch.setattr(KeyedStore, "add", stops_once)
    with pytest.raises(Exception):
        streaming.streaming_hourly_mcc_spend(spark, landing, **d, max_files_per_trigger=1, buckets=2)
    assert stopped
    out = streaming.streaming_hourly_mcc_spend(spark, landing, **d, max_files_per_trigger=1, buckets=2)
    tx = silver.silver_transactions(raw, RunIdentity.replay())
    want = tx.groupBy(F.window("transaction_timestamp", "1 hour").start.alias("window_start"), "mcc").agg(
        F.count("*").alias("transactions"), F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
        F.count_if(F.col("amount") < 0).alias("refund_count"))
    assert rows_of(out) == rows_of(want)
