"""Sequence, pair and graph operators against plain windows and brute force, on
made-up rows where one card holds most of the activity across many time buckets."""

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import Window
from pyspark.sql import functions as F

from cardlake.operators.components import connected_components
from cardlake.operators.pairs import pairs_within
from cardlake.operators.sequences import (
    MICROS_PER_DAY,
    previous_in_sequence,
    running_max_in_sequence,
    session_starts,
    time_bucket,
    trailing_window_sums,
)
from cardlake.operators.versions import history_scd2, latest_per_key

T0 = dt.datetime(2020, 1, 1)


def made_up_events(n=600, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        card = 1 if rnd.random() < 0.6 else rnd.randint(2, 6)
        ts = T0 + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 90))
        if i % 50 == 0 and rows:
            ts = rows[-1][2]
        rows.append((i, card, ts, rnd.randint(-50, 500), rnd.choice(["NY", "CA", None])))
    return rows


def events(spark):
    return spark.createDataFrame(made_up_events(), "id long, card long, ts timestamp, amount long, state string")


def test_previous_matches_lag(spark):
    df = events(spark)
    got = previous_in_sequence(df, "card", ["ts", "id"], time_bucket(F.col("ts"), MICROS_PER_DAY), ["id", "ts"])
    w = Window.partitionBy("card").orderBy("ts", "id")
    want = df.select("id", F.lag("id").over(w).alias("p"), F.lag("ts").over(w).alias("pt"))
    assert sorted(got.select("id", "previous_id", "previous_ts").collect()) == sorted(want.collect())
    nxt = previous_in_sequence(df, "card", ["ts", "id"], time_bucket(F.col("ts"), MICROS_PER_DAY), ["id"],
                               prefix="next_", descending=True)
    want_next = df.select("id", F.lead("id").over(w).alias("n"))
    assert sorted(nxt.select("id", "next_id").collect()) == sorted(want_next.collect())


def test_running_max_matches_window(spark):
    df = events(spark).withColumn("v", F.when(F.col("amount") > 400, F.col("ts")))
    got = running_max_in_sequence(df, "card", ["ts", "id"], time_bucket(F.col("ts"), MICROS_PER_DAY),
                                  F.col("v"), "m")
    w = Window.partitionBy("card").orderBy("ts", "id").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("id", F.max("v").over(w).alias("m"))
    assert sorted(got.select("id", "m").collect()) == sorted(want.collect())


def test_session_starts_match_brute_force(spark):
    rows = made_up_events()
    df = spark.createDataFrame(rows, "id long, card long, ts timestamp, amount long, state string")
    gap = 6 * 3600
    got = {r.id: r.s for r in session_starts(df, "card", "ts", "id", gap * 1_000_000, MICROS_PER_DAY, "s").collect()}
    want = {}
    by_card = {}
    for r in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        by_card.setdefault(r[1], []).append(r)
    for seq in by_card.values():
        start, last = None, None
        for i, c, t, a, st in seq:
            if last is None or (t - last).total_seconds() > gap:
                start = t
            want[i] = start
            last = t
    assert got == want


def test_trailing_sums_match_brute_force(spark):
    rows = made_up_events()
    df = spark.createDataFrame(rows, "id long, card long, ts timestamp, amount long, state string")
    week = 7 * MICROS_PER_DAY
    got = trailing_window_sums(df, "card", "ts", week, {"n": F.count(F.lit(1)), "s": F.sum("amount")})
    before = trailing_window_sums(df, "card", "ts", week, {"n": F.count(F.lit(1))}, include_current=False,
                                  bucket_windows=3)
    expect, expect_before = {}, {}
    for i, c, t, a, _ in rows:
        inside = [(j, b) for j, c2, t2, b, _ in rows if c2 == c and t - dt.timedelta(days=7) < t2 <= t]
        expect[i] = (len(inside), sum(b for _, b in inside))
        expect_before[i] = sum(1 for j, c2, t2, b, _ in rows if c2 == c and t - dt.timedelta(days=7) < t2 < t)
    assert {r.id: (r.n, r.s) for r in got.collect()} == expect
    assert {r.id: r.n for r in before.collect()} == expect_before


def test_pairs_match_brute_force(spark):
    rows = made_up_events()
    df = spark.createDataFrame(rows, "id long, card long, ts timestamp, amount long, state string")
    got = pairs_within(df, ["card"], "ts", "id", 3600, carry=["state"]).collect()
    want = set()
    for a in rows:
        for b in rows:
            if a[1] == b[1] and a[0] != b[0] and (a[2], a[0]) < (b[2], b[0]) and (b[2] - a[2]).total_seconds() <= 3600:
                want.add((a[0], b[0], int((b[2] - a[2]).total_seconds())))
    assert {(r.first_id, r.second_id, r.seconds_apart) for r in got} == want
    assert len(got) == len(want)


def test_pairs_with_differing_values(spark):
    rows = made_up_events()
    df = spark.createDataFrame(rows, "id long, card long, ts timestamp, amount long, state string")
    got = pairs_within(df, ["card"], "ts", "id", 3600, differ="state").collect()
    want = set()
    for a in rows:
        for b in rows:
            if (a[1] == b[1] and a[0] != b[0] and (a[2], a[0]) < (b[2], b[0])
                    and (b[2] - a[2]).total_seconds() <= 3600 and a[4] and b[4] and a[4] != b[4]):
                want.add((a[0], b[0], a[4], b[4]))
    assert {(r.first_id, r.second_id, r.first_state, r.second_state) for r in got} == want
    assert len(got) == len(want)


def test_components_on_chains_and_stars(spark):
    # A long chain needs several rounds; stars and isolated pairs need one.
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, j) for j in range(101, 120)] + [(200, 201), (202, 201)]
    got = connected_components(spark.createDataFrame(edges, "u long, v long")).collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for u, v in edges:
        parent[find(u)] = find(v)
    groups = defaultdict(set)
    for x in list(parent):
        groups[find(x)].add(x)
    want = {x: min(g) for g in groups.values() for x in g}
    assert {r.node: r.component for r in got} == want


def test_latest_and_history(spark):
    # Made-up deliveries of two cards: re-sends, a change, and a change back.
    t = [T0 + dt.timedelta(days=d) for d in range(6)]
    rows = [(1, "a", t[0]), (1, "a", t[1]), (1, "b", t[2]), (1, "a", t[3]), (2, None, t[0]), (2, None, t[4]),
            (None, "z", t[5])]
    df = spark.createDataFrame(rows, "k long, v string, landed timestamp")
    latest = {r.k: (r.v, r.landed) for r in latest_per_key(df, "k", "landed", ["v"]).collect()}
    assert latest == {1: ("a", t[3]), 2: (None, t[4])}
    hist = sorted(history_scd2(df, "k", "landed", ["v"]).collect(), key=lambda r: (r.k, r.valid_from))
    assert [(r.k, r.v, r.valid_from, r.valid_to, r.is_current) for r in hist] == [
        (1, "a", t[0], t[2], False), (1, "b", t[2], t[3], False), (1, "a", t[3], None, True),
        (2, None, t[0], None, True)]
