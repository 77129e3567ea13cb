"""Mixing, token ids and web archives: shares, round trips and equality with the reference tokeniser."""

import hashlib

import numpy as np
import pytest
import sentencepiece

from cardlake.llm import mixing, piece_bpe, web_archive
from cardlake.session import work_dir


def test_mix_reaches_target_weights_and_repeats(spark):
    rows = [(i, "big" if i % 10 else "small", "x") for i in range(20_000)] + [(None, None, "x")] * 2
    table = spark.createDataFrame(rows, "doc_id long, source string, copy string")
    mixed = mixing.mix_sources(table, {"small": 0.5, "absent": 0.1})
    sizes = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert sizes["small"] == pytest.approx(10_000, rel=0.05) and sizes["big"] == pytest.approx(8_000, rel=0.05)
    assert sorted(map(tuple, mixed.collect()), key=str) == sorted(map(tuple, mixing.mix_sources(table, {"small": 0.5, "absent": 0.1}).collect()), key=str)
    counts = [r["count"] for r in mixed.where("source = 'small'").groupBy("doc_id").count().collect()]
    assert np.var(counts + [0] * (2000 - len(counts))) == pytest.approx(5, rel=0.15)  # a Poisson variance equals its mean
    assert mixing.mix_sources(table.limit(0), {"small": 1.0}).count() == 0
    with pytest.raises(ValueError):
        mixing.mix_sources(table, {"a": 0.7, "b": 0.7})


def test_poisson_steps_end_at_one():
    for mean in (0.0, 0.3, 8.0):
        steps = mixing.poisson_steps(mean)
        assert steps == sorted(steps) and steps[-1] == pytest.approx(1)


def test_ids_and_texts_equal_the_library(spark):
    path = piece_bpe.default_model_path()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = np.random.default_rng(4)
    texts = ["".join(rng.choice(list("▁  abcdeinorst\n\t.,;0123é日🤷"), rng.integers(1, 80))) for _ in range(400)]
    texts += [None, "", " ", "▁", "<s> </s> <0x0A>", " " * 70, "x" * 5000, "the" * 3000, "a\x00b", "Ḁ ḁ"]
    model = piece_bpe.read_model(path)
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    coded = table.select("doc_id", piece_bpe.encode(spark, table.text, model).alias("ids"))
    for r in coded.select("*", piece_bpe.decode(spark, coded.ids, model).alias("back")).collect():
        ids = library.encode(texts[r.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.back == library.decode(ids)


def test_archived_pages_come_back_and_equal_ones_are_stored_once(spark):
    long = "<p>\r\n\r\nWARC/1.1 é</p>" * 20
    html = [long, "short", "short", None, long, "x" * 700_000, long + " "]
    pages = spark.createDataFrame([(h, i, None if i == 2 else f"http://a/{i}\n") for i, h in enumerate(html)], "html string, page_id long, url string")
    raw, ready = work_dir(spark, "raw"), work_dir(spark, "ready")
    web_archive.write_archives(pages.repartition(2), raw)
    assert sum(r.records for r in web_archive.normalise_archives(spark, raw, ready).collect()) == len(html)
    rows = {r.page_id: r for r in web_archive.read_archives(spark, ready).collect()}
    for i, text in enumerate(html):
        payload = (text or "").encode()
        assert (rows[i].payload_bytes, rows[i].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (rows[i].record_type, rows[i].refers_to) == (("revisit", 0) if i == 4 else ("response", None))
