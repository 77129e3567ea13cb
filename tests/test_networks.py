"""Risk in the network of cards and merchants against a dense solution, and purchase orders against brute force."""

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from cardlake.plans import networks

GOLD = "transaction_id long, card_id long, merchant_id long, transaction_timestamp timestamp, mcc int, is_fraud boolean"
START = dt.datetime(2020, 1, 1)


def dense_risk(rows):
    """Scores by solving all equations at once."""
    rows = [r for r in rows if r[2] is not None]
    nodes = sorted({("card", r[1]) for r in rows} | {("merchant", r[2]) for r in rows})
    place = {n: i for i, n in enumerate(nodes)}
    w, seed = np.zeros((len(nodes), len(nodes))), np.zeros(len(nodes))
    for r in rows:
        c, m = place["card", r[1]], place["merchant", r[2]]
        w[c, m] += 1
        w[m, c] += 1
        seed[c] += r[5] is True
    volume = w.sum(0)
    seed /= max(seed.sum(), 1)
    score = np.linalg.solve(np.eye(len(nodes)) - 0.85 * w / volume, 0.15 * seed)
    return {n: (s, s / (v / (2 * len(rows)))) for n, s, v in zip(nodes, score, volume)}


def test_risk_solves_the_equations(spark):
    random.seed(3)
    rows = [(i, random.choice([1] * 9 + list(range(12))), random.choice([5] * 6 + [None, *range(20)]), START, 1, random.choice([None, False, False, True]))
            for i in range(300)]
    rows += [(1000 + i, 100 + i % 2, 200 + i % 3, START, 1, False) for i in range(9)]  # linked to no fraud
    found = {(r.node_type, r.node_id): (r.risk_score, r.relative_risk) for r in networks.fraud_risk_propagation(spark.createDataFrame(rows, GOLD)).collect()}
    want = dense_risk(rows)
    assert found.keys() == want.keys()
    for node, values in want.items():
        assert found[node] == pytest.approx(values, rel=1e-7, abs=1e-11)
    assert sum(s for s, _ in found.values()) == pytest.approx(1)
    assert found["card", 100] == found["merchant", 201] == (0, 0)


def test_well_linked_networks_need_few_rounds(spark, monkeypatch):
    stored, store = [], networks.store_and_read
    monkeypatch.setattr(networks, "store_and_read", lambda session, df, path: stored.append(path) or store(session, df, path))
    random.seed(5)
    rows = [(i, random.randrange(60), random.randrange(40), START, 1, random.random() < 0.05) for i in range(3000)]
    found = {(r.node_type, r.node_id): r.relative_risk for r in networks.fraud_risk_propagation(spark.createDataFrame(rows, GOLD)).collect()}
    assert found == pytest.approx({node: risk for node, (_, risk) in dense_risk(rows).items()}, rel=1e-8)
    assert sum("risk-round" in path for path in stored) <= 12


def test_without_fraud_or_rows_nothing_is_at_risk(spark):
    rows = spark.createDataFrame([(1, 1, 2, START, 1, None), (2, 1, 3, START, 1, False)], GOLD)
    assert [r.risk_score for r in networks.fraud_risk_propagation(rows).collect()] == [0, 0, 0]
    assert networks.fraud_risk_propagation(rows.limit(0)).count() == 0


def brute_force_patterns(rows, least_cards, least_share):
    found, sizes = {}, {True: 0, False: 0}
    for card in {r[1] for r in rows}:
        own = sorted((r[3], r[0], r[4], r[5]) for r in rows if r[1] == card)
        frauds = [t for t, _, _, fraud in own if fraud]
        end = min(frauds) if frauds else own[-1][0]
        codes = [mcc for t, _, mcc, _ in own if end - dt.timedelta(days=30) <= t < end]
        sizes[bool(frauds)] += bool(codes)
        for pattern in {p for n in range(2, len(codes) + 1) for p in itertools.combinations(codes, n)}:
            found.setdefault(pattern, {True: 0, False: 0})[bool(frauds)] += 1
    return {p: (n[True], n[False], n[True] / sizes[True], n[False] / sizes[False]) for p, n in found.items()
            if n[True] >= least_cards and n[True] / sizes[True] >= least_share}


def test_patterns_equal_brute_force(spark):
    random.seed(8)
    rows = [(i, random.randrange(60), 1, START + dt.timedelta(days=random.randrange(60), hours=random.choice([0, 12])), random.choice([1, 1, 2, 3, 4]),
             random.choice([True] + [False] * 9 + [None] * 9)) for i in range(900)]
    # A planted order of codes before fraud.
    for card in range(100, 107):
        rows += [(10_000 + 10 * card + i, card, 1, START + dt.timedelta(days=i), mcc, mcc == 9) for i, mcc in enumerate([7, 5, 7, 6, 7, 9])]
    found = networks.merchant_sequences_before_fraud(spark.createDataFrame(rows, GOLD), least_share=0.1)
    got = {tuple(r.pattern): tuple(r)[1:] for r in found.collect()}
    assert got == brute_force_patterns(rows, 5, 0.1)
    assert got[7, 5, 7, 6, 7][:2] == (7, 0)
    assert networks.merchant_sequences_before_fraud(spark.createDataFrame(rows[:0], GOLD)).count() == 0
