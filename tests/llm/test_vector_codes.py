"""Vector codes against a plain calculation with Python's integers."""

import hashlib
import math

import numpy as np
import pytest

from cardlake.llm import queries, vector_codes


def plain_codes(points, parts=8, rounds=6):
    """Codes, errors and codebooks of integer vectors, the first 16 of which start the codebooks."""
    cut = [[tuple(int(x) for x in part) for part in np.array_split(np.array(p), parts)] for p in points]
    books = [[own[part] for own in cut[:16]] for part in range(parts)]

    def nearest(part, point):
        return min((sum((a - b) ** 2 for a, b in zip(point, entry)), i) for i, entry in enumerate(books[part]))

    for _ in range(rounds):
        for part in range(parts):
            given = [nearest(part, own[part])[1] for own in cut]
            books[part] = [tuple(sum(x) // given.count(i) for x in zip(*(own[part] for own, g in zip(cut, given) if g == i))) if i in given else entry
                           for i, entry in enumerate(books[part])]
    found = [[nearest(part, own[part]) for part in range(parts)] for own in cut]
    return ["".join(f"{i:02x}" for _, i in f) for f in found], [sum(d for d, _ in f) for f in found], books


def test_codes_equal_the_plain_calculation(spark, tmp_path):
    rng = np.random.default_rng(1)
    vectors = np.round(rng.normal(size=(12, 16))[rng.integers(0, 12, 700)] + 0.2 * rng.normal(size=(700, 16)), 2).tolist()
    vectors[5] = vectors[4]
    rows = [(i, v, i % 3 or None, "x") for i, v in enumerate(vectors)]
    odd = [None, [], [None] * 16, [math.nan] * 16, [math.inf] * 16]
    table = spark.createDataFrame(rows + [(-i, v, 1, "x") for i, v in enumerate(odd, 1)], "vec_id long, embedding array<double>, label int, code string")
    table.repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    codes, errors, books = plain_codes([[math.floor(4096 * x) for x in v] for v in vectors])
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    by_label = {label: sum(e for e, r in zip(errors, rows) if r[2] == label) for label in (None, 1, 2)}
    found = queries.compressed_embeddings(spark, str(tmp_path)).orderBy("vec_id").collect()
    assert [tuple(r) for r in found] == [(r[0], c, e, by_label[r[2]], digest) for r, c, e in zip(rows, codes, errors)]


def test_odd_tables(spark, tmp_path):
    table = spark.createDataFrame([(1, [1.0, 2.0], None), (1, [1.0, 2.0], None), (None, [3.0], 1), (2, [1e30, -1e30], 1)], "vec_id long, embedding array<double>, label int")
    found, books = vector_codes.compressed_vectors(table)
    assert found.count() == 4 and sorted(books) == [1, 2]
    assert {r.error for r in found.collect()} == {0}
    table.limit(0).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.compressed_embeddings(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("axes,bits", [(2, 4), (3, 3), (8, 1)])
def test_neighbours_on_the_curve_touch(axes, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes), -1).reshape(-1, axes)
    rank = vector_codes.hilbert_rank(cells, bits)
    assert sorted(rank) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(rank)], axis=0)).sum(1) == 1).all()


def test_the_shortlist_holds_every_nearest_entry():
    rng = np.random.default_rng(2)
    for _ in range(200):
        points, book = rng.integers(-9, 9, (20, 3)) // rng.integers(1, 5), rng.integers(-9, 9, (16, 3))
        nearest = ((points[:, None] - book[None]) ** 2).sum(2).argmin(1)
        assert set(nearest) <= set(vector_codes.shortlist(points.min(0), points.max(0), book))
