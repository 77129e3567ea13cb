"""Merges that go on where the last run ended, and survive a stop at any point."""

import datetime as dt
import glob

import pytest

from cardlake.functions import parse_json_map, parse_timestamp
from cardlake.functions.parse import lenient_int
from cardlake.sources import staged

HALF = dt.datetime(2018, 7, 1)


@pytest.mark.parametrize("step", ["write_parquet", "_apply", "_record"])
def test_a_stopped_replacement_is_made_good(spark, tmp_path, monkeypatch, step):
    table = str(tmp_path / "table")
    staged.replace_rows(spark, table, 1, 10, spark.range(5))
    real = getattr(staged, step)

    def stops(*args, **kwargs):
        if step == "_record" and args[3] == staged.STAGED:
            return real(*args, **kwargs)
        raise RuntimeError("stopped")

    monkeypatch.setattr(staged, step, stops)
    with pytest.raises(RuntimeError):
        staged.replace_rows(spark, table, 2, 20, spark.range(7))
    monkeypatch.setattr(staged, step, real)
    number, until = staged.resume(spark, table)
    done = step != "write_parquet"  # nothing was staged before that
    assert (number, until, spark.read.parquet(table).count()) == ((3, 20, 7) if done else (2, 10, 5))


def test_parsers_reject_what_follows_a_valid_value(spark):
    texts = ["5411\n", "2020-01-01\n", "{'a':'b'}", '{"a":"b"} x', '{"a":"b"}{"c":"d"}', '{"a":"b"},{"c":"d"}', "", '[{"a":"b"}]', None]
    table = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in table.select(lenient_int("t").alias("i"), parse_timestamp("t").alias("d"), parse_json_map("t").alias("m")).collect():
        assert (r.i, r.d, r.m) == (None, None, None)
    good = spark.createDataFrame([(' {"a": "b",\n "c": "]}"}\n',)], "t string").select(parse_json_map("t").alias("m")).first()
    assert good.m == {"a": "b", "c": "]}"}
