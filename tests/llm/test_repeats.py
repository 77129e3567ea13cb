"""Removal of repeated passages against a plain search for strings.  The texts are random letters."""

import hashlib
import random

import pytest

from cardlake.llm import queries, repeats


def plain(texts, length):
    """Removed bytes of each text, in the given order."""
    seen, found = set(), []
    for text in texts:
        cover = bytearray(len(text))
        for i in range(len(text) - length + 1):
            string = text[i:i + length]
            if string in seen:
                cover[i:i + length] = b"\1" * length
            seen.add(string)
        found.append(cover)
    return found


def texts_with_copies(seed):
    rng = random.Random(seed)

    def letters(n):
        return "".join(rng.choices("abcdefgh é\n", k=n))

    shared = [letters(n) for n in (99, 100, 101, 130, 400, 3000)]
    texts = ["", "x" * 99, "x" * 100, "x" * 700, "ab" * 300, "abc" * 200 + "q", shared[5], shared[5], letters(200_000)]
    for _ in range(250):
        parts = [rng.choice(shared) if rng.random() < 0.5 else letters(rng.randrange(150)) for _ in range(rng.randrange(5))]
        text = "".join(parts)
        if text and rng.random() < 0.4:  # a copy with an edit
            at = rng.randrange(len(text))
            text = text[:at] + rng.choice(["", "Z", "YY"]) + text[at + rng.randrange(3):]
        texts += [text] * rng.choice([1, 1, 1, 2])
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("together,crowd", [(64, 50_000), (8192, 20)])
def test_removed_bytes_equal_a_plain_search(spark, tmp_path, monkeypatch, together, crowd):
    monkeypatch.setattr(repeats, "SURROUNDINGS_AT_ONCE", together)
    monkeypatch.setattr(repeats, "GROUP_SURROUNDINGS", crowd)
    texts = texts_with_copies(together)
    table = spark.createDataFrame([(i, t or None, "x", 0) for i, t in enumerate(texts)], "doc_id long, text string, mark string, place int")
    table.repartition(7).write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.documents_without_repeats(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    for row, text, cover in zip(rows, texts, plain([t.encode() for t in texts], repeats.LENGTH)):
        data = text.encode()
        kept = bytes(b for b, c in zip(data, cover) if not c)
        runs = sum(1 for i, c in enumerate(cover) if c and not (i and cover[i - 1]))
        assert tuple(row) == (row.doc_id, len(data), sum(cover), runs, hashlib.sha256(kept).hexdigest())


def test_each_stretch_equals_its_source(spark):
    texts = texts_with_copies(5)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    data = [t.encode() for t in texts]
    found = repeats.repeated_passages(table).collect()
    assert found
    for r in found:
        assert r["size"] >= 100 and (r.first_doc_id, r.first_start) < (r.doc_id, r.start)
        assert data[r.doc_id][r.start:r.start + r["size"]] == data[r.first_doc_id][r.first_start:r.first_start + r["size"]]


def test_odd_rows(spark):
    a, b = "a b c d e " * 3 + "".join(map(chr, range(48, 122))) + "!", "".join(map(chr, range(200, 300)))
    table = spark.createDataFrame([(None, a), (1, a), (1, a), (2, b), (2, b + a), (3, None)], "doc_id long, text string")
    rows = sorted(((r.doc_id or 0, r.n_bytes, [tuple(s) for s in r.removed]) for r in repeats.without_repeats(table).collect()), key=str)
    n, m = len(a), len(b.encode())
    assert rows[:3] == [(0, n, []), (1, n, [(0, n)]), (1, n, [(0, n)])]
    # Of two texts with one identifier, either may count as the first.
    assert rows[3:] in [[(2, m + n, [(0, m + n)]), (2, m, []), (3, 0, [])], [(2, m + n, [(m, m + n)]), (2, m, [(0, m)]), (3, 0, [])],
                        [(2, m, []), (2, m + n, [(0, m + n)]), (3, 0, [])], [(2, m, [(0, m)]), (2, m + n, [(m, m + n)]), (3, 0, [])]]
    assert repeats.without_repeats(table.limit(0)).count() == 0
    assert repeats.repeated_passages(table.where("doc_id = 3")).count() == 0
