"""Duplicate operators against brute force on small made-up rows."""

import numpy as np
import xxhash

from cardlake.llm import exact_dedup, simhash, vector_dedup


def components(linked):
    """Smallest position that each position reaches over a matrix of links."""
    found = np.arange(len(linked))
    while True:
        nearest = np.array([min(found[i], *found[np.flatnonzero(linked[i])], found[i]) for i in range(len(linked))])
        if (nearest == found).all():
            return found
        found = nearest


def test_equal_texts_form_groups_and_one_row_stays(spark):
    texts = ["a", "b", "a", None, "", "a" * 50_000, "a" * 49_999 + "b", "a" * 50_000, "a", "c "] + ["hot"] * 300
    table = spark.createDataFrame([(t, i, "x") for i, t in enumerate(texts)], "text string, doc_id long, run string")
    for keep, best in (("min", min), ("max", max)):
        for r in exact_dedup.exact_duplicates(table, keep=keep, piece_bytes=3000).collect():
            same = [i for i, t in enumerate(texts) if (t or "") == (texts[r.doc_id] or "")]
            assert (r.keep_id, r.group_size, r.kept) == (best(same), len(same), r.doc_id == best(same))
    assert sorted(r.doc_id for r in exact_dedup.without_copies(table).collect()) == [0, 1, 3, 5, 6, 9, 10]
    assert exact_dedup.exact_duplicates(table.limit(0)).count() == 0


def test_rows_are_told_apart_by_identifier_and_text(spark):
    rows = [(1, "same"), (2, "same"), (1, "unique"), (3, "again"), (3, "again"), (None, "same"), (None, "nameless"), (None, "nameless"), (4, None), (None, "")]
    table = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, hash string")
    for drop in (exact_dedup.without_copies, simhash.without_near_copies):
        assert sorted((r.doc_id or 0, r.text or "") for r in drop(table).collect()) == [(0, "nameless"), (1, "same"), (1, "unique"), (3, "again"), (4, "")]
        assert drop(table).columns == table.columns and drop(table.limit(0)).count() == 0


def test_fingerprint_is_the_majority_of_shingle_bits():
    for text in (None, "", " \t", "One", "one  TWO\nthree four\x0bfive", "É é\xa0x a b"):
        words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").translate({i: " " for i in range(9, 14)}).split(" ")
        words = [w for w in words if w]
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        assert simhash.simhash(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_every_pair_in_reach_shares_a_block():
    rng = np.random.default_rng(0)
    masks = [m % 2 ** 64 for m in simhash.block_masks(3)]
    for _ in range(2000):
        change = sum(1 << int(b) for b in rng.choice(64, 3, replace=False))
        assert any(change & m == 0 for m in masks)


def test_linked_fingerprints_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 2 ** 63, 12, dtype=np.uint64)
    codes = set()
    for centre in centres:  # clouds of codes, some dense and some loose
        for _ in range(120):
            bits = rng.choice(9 if centre % 2 else 64, rng.integers(0, 4), replace=False)
            codes.add(int(centre) ^ sum(1 << int(b) for b in bits))
    codes = np.array(sorted(codes | {0, 7, 2 ** 64 - 1}), dtype=np.uint64)
    table = spark.createDataFrame([(i, int(c)) for i, c in enumerate(codes.view(np.int64))], "node long, code long")
    found = {r.node: r.component for r in simhash.fingerprint_groups(table).collect()}
    want = components(np.bitwise_count(codes[:, None] ^ codes[None]) <= 3)
    assert [found.get(i, i) for i in range(len(codes))] == want.tolist()


def test_near_copies_leave_one_row_and_all_columns(spark):
    words = [f"w{i}" for i in range(4000)]
    texts = [" ".join(words), " ".join(words[:-1]), None, "", "something else entirely here", " ".join(words).upper()]
    table = spark.createDataFrame([(t, i, "x") for i, t in enumerate(texts)], "text string, doc_id long, code string")
    kept = simhash.without_near_copies(table)
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 4]
    assert simhash.simhash_groups(table.limit(0)).count() == 0


def test_vector_links_recall_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(700, 32))
    near = base[rng.integers(0, 60, 500)] + rng.normal(size=(500, 32)) * rng.choice([0.05, 0.2, 0.35], 500)[:, None]
    vectors = [*np.concatenate([base, near]).tolist(), *[base[3].tolist()] * 40]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [float("inf")] * 32, [1.0], [None] * 32]
    table = spark.createDataFrame([(v, i, "x") for i, v in enumerate([*vectors, *odd])], "embedding array<double>, vec_id long, list string")
    rows = sorted(vector_dedup.vector_links(table).collect(), key=lambda r: r.vec_id)
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    links = np.array([r.n_links for r in rows[:len(vectors)]])
    assert (links <= linked.sum(1)).all() and links.sum() >= 0.98 * linked.sum()
    whole = components(linked)
    assert np.mean([r.component_id == c for r, c in zip(rows, whole)]) > 0.98
    assert all((r.n_links, r.component_id, r.kept) == (0, r.vec_id, True) for r in rows[len(vectors):])
    assert vector_dedup.vector_links(table.limit(0)).count() == 0


def test_vectors_of_few_directions_lose_no_links(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(4500, 8)) @ rng.normal(size=(8, 64)) + 0.01 * rng.normal(size=(4500, 64))
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>")
    links = {r.vec_id: r.n_links for r in vector_dedup.vector_links(table).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    assert [links[i] for i in range(len(vectors))] == ((unit @ unit.T >= 0.9).sum(1) - 1).tolist()


def test_vectors_link_within_each_length(spark):
    vectors = [[1.0, 0.0], [1.0, 0.1], [0.0, 1.0], [1.0, 0.0, 0.0], [1.0, 0.1, 0.0], [1.0, 0.0, 0.0], [5.0], [1.0, 0.0]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    rows = sorted(vector_dedup.vector_links(table).collect(), key=lambda r: r.vec_id)
    assert [(r.n_links, r.component_id) for r in rows] == [(2, 0), (2, 0), (0, 2), (2, 3), (2, 3), (2, 3), (0, 6), (2, 0)]
