"""License notices, personal data, addresses and toxicity on small made-up rows."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardlake.llm import license_scan, personal_data, toxicity, url_filter

DOCS = "text string, doc_id long, row string, copy string"


def docs(spark, texts):
    """Texts as documents with columns whose names the operators also use."""
    return spark.createDataFrame([(t, i, "x", "y") for i, t in enumerate(texts)], DOCS)


def test_license_notices_are_found_anywhere_and_told_apart(spark):
    filler = "lorem ipsum dolor sit amet " * 40
    texts = [f"{filler} Licensed under CC BY-NC 4.0. {filler}", filler, None, "", "Released under the MIT License.",
             "This work is licensed under the GNU General Public License, version 3.",
             "licensed under the mit", "Licensed under CC BY 4.0"]
    found = {r.doc_id: r.license for r in license_scan.license_matches(docs(spark, texts)).collect()}
    assert found == {0: "CC-BY-NC-4.0", 4: "MIT", 5: "GPL-3.0", 7: "CC-BY-4.0"}
    assert license_scan.license_matches(docs(spark, [])).count() == 0


def test_short_notices_and_usual_headers_are_found(spark):
    header = ("This {} is free software; you can redistribute it and/or modify\n it under the terms of the GNU {} as published by\n"
              "the Free Software Foundation; either version {} of the License, or\n(at your option) any later version.")
    texts = ["Copyright Example Ltd. All rights reserved.", "all rights", header.format("program", "General Public License", 2),
             header.format("program", "General Public License", 3), header.format("library", "Lesser General Public License", 2.1),
             header.format("program", "Affero General Public License", 3), "Released under the ISC License", "Licensed under CC0 1.0"]
    found = sorted((r.doc_id, r.license) for r in license_scan.license_matches(docs(spark, texts)).collect())
    assert found == [(0, "LicenseRef-All-Rights-Reserved"), (2, "GPL-2.0"), (3, "GPL-3.0"), (4, "LGPL-2.1"), (5, "AGPL-3.0"),
                     (6, "ISC"), (7, "CC0-1.0")]
    own = license_scan.license_matches(docs(spark, ["see copying", "a copying b"]), {"Own": ["COPYING"], "None": [""]})
    assert sorted(r.doc_id for r in own.collect()) == [0, 1]


def test_notices_side_by_side_are_all_found(spark):
    texts = ["Released under the MIT License. Licensed under CC BY-NC 4.0.",
             "Licensed under the GNU General Public License, version 2. Licensed under the GNU General Public License, version 3.",
             "a b c d e f This work is licensed under the GNU General Public License, version 3. All rights reserved."]
    found = sorted((r.doc_id, r.license) for r in license_scan.license_matches(docs(spark, texts)).collect())
    assert found == [(0, "CC-BY-NC-4.0"), (0, "MIT"), (1, "GPL-2.0"), (1, "GPL-3.0"), (2, "GPL-3.0"), (2, "LicenseRef-All-Rights-Reserved")]


def test_a_notice_repeated_very_often_is_found_as_often(spark):
    found = license_scan.license_matches(docs(spark, ["All rights reserved. " * 100_000])).collect()
    assert sorted((r.first_word, r.last_word) for r in found) == [(3 * i, 3 * i + 2) for i in range(100_000)]


def test_windows_agree_on_a_band_as_often_as_stated(spark):
    rng = np.random.default_rng(8)
    pairs = []
    for _ in range(4000):  # windows of 8 shingles that share 6, a similarity of 0.6
        own = rng.integers(0, 2 ** 62, 10).tolist()
        pairs.append((own[:8], own[2:]))
    table = spark.createDataFrame(pairs, "a array<long>, b array<long>")
    agree = table.where(F.arrays_overlap(license_scan.window_bands(F.col("a"), 1), license_scan.window_bands(F.col("b"), 1))).count()
    assert agree / 4000 == pytest.approx(1 - (1 - 0.6 ** license_scan.ROWS) ** license_scan.BANDS, abs=0.03)


def test_edited_notices_are_found_by_the_share_of_their_shingles(spark):
    rng = np.random.default_rng(9)
    notice = [f"w{i}" for i in range(60)]
    texts, shares = [], []
    for _ in range(150):
        own = notice.copy()
        for at in rng.choice(60, rng.integers(0, 4), replace=False):
            own[at] = "other"
        texts.append(" ".join(["x y z"] * rng.integers(0, 9) + own + ["z y"] * rng.integers(0, 9)))
        shares.append(sum(own[i:i + 5] == notice[i:i + 5] for i in range(56)) / 56)
    found = {r.doc_id: r.containment for r in license_scan.license_matches(docs(spark, texts), {"Own": [" ".join(notice)]}).collect()}
    assert found == {i: share for i, share in enumerate(shares) if share >= 0.8}


def test_texts_without_or_with_one_identifier_stay_apart(spark):
    table = spark.createDataFrame([(None, "Released under the"), (None, "MIT License"), (1, "Licensed under CC0 1.0"), (1, "Licensed under CC0 1.0")], "doc_id long, text string")
    assert [tuple(r) for r in license_scan.license_matches(table).collect()] == [(1, "CC0-1.0", 0, 4, 1.0)] * 2


def by_hand(text):
    """Base spans by plain regular expressions."""
    spans = []
    for rank, (kind, pattern) in enumerate({
            "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}.items()):
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c in "0123456789"]
            luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else True,
                    "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]:
                spans.append((m.start(), rank, m.end(), kind))
    return [(kind, start, end) for start, _, end, kind in sorted(spans)]


def test_personal_data_equals_plain_patterns_on_odd_texts(spark):
    # Made-up numbers and addresses.
    rng = np.random.default_rng(3)
    pieces = ["a@b.c", "%x@d.e.f", "é", "1.2.3.4", ".5.6", "256.1.1.1", "4111 1111 1111 1111", "-", " ", "+1 (555) 010-2030", "😀",
              "0", "+", "@", ".", "378282246310005", "x"]
    texts = ["".join(rng.choice(pieces, 12)) for _ in range(150)] + [None, "", "9" * 30_000, "a." * 20_000 + "@"]
    rows = personal_data.personal_data(docs(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert [(s.kind, s.start, s.end) for s in r.base] == by_hand(texts[r.doc_id] or "")


def test_contexts_of_known_numbers_reveal_others(spark):
    # Made-up numbers.
    known = [f"please call me at +1 555 010 20{i:02} today" for i in range(10, 16)]
    rows = {r.doc_id: r.found for r in personal_data.personal_data(
        docs(spark, [*known, "please call me at 555 010 9999 today", "sum of 555 010 9999 2 parts"])).collect()}
    assert [(s.kind, s.start, s.end) for s in rows[6]] == [("phone", 18, 30)]
    assert all(not rows[i] for i in range(6))


def test_contexts_reveal_identifiers_of_any_form(spark):
    # Made-up addresses.
    known = [f"please write to me at user{i}@example.com today" for i in range(12)] + [f"the host answers from 10.0.0.{i} again" for i in range(12)]
    new = {"please write to me at {} today": ["jane(at)firma.com", "user@intranet"], "the host answers from {} again": ["2001:db8::8a2e:370:7334"]}
    texts = [(text.format(value), value) for text, values in new.items() for value in values]
    plain = ["please write to me at lunchtime today", "an odd jane(at)home.com elsewhere", "a-" * 20_000, "a'" * 20_000, "a(" * 20_000]
    rows = {r.doc_id: r.found for r in personal_data.personal_data(docs(spark, [*known, *(t for t, _ in texts), *plain])).collect()}
    assert [[(s.kind, s.value) for s in rows[len(known) + i]] for i in range(3)] == [
        [("email", texts[0][1])], [("email", texts[1][1])], [("ip", texts[2][1])]]
    assert all(not rows[i] for i in rows if not len(known) <= i < len(known) + 3)


def test_addresses_follow_site_rules_and_then_mined_ones(spark):
    urls = ["http://A.Example.NET/en/1", "https://x.net/a", "http://example.com/de/1?x=/", "http://b.org/fr/2", "http://netty/x",
            None, "no address", "http://x.net", "ftp://b.example.com://net/"]
    urls += [f"http://s{i}.net/shop/{i}" for i in range(30)] + ["http://other.io/shop/1"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, tokens string")
    found = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    assert len(found) == len(urls)
    assert [found[i].rule for i in range(9)] == ["example.net/en/", "net/", "example.com/de/", "org/fr/", None, None, None, None, None]
    assert (found[5].host, found[5].path, found[5].verdict) == ("", "", "allow")
    assert (found[0].host, found[0].path) == ("a.example.net", "/en/1")
    assert found[len(urls) - 1].verdict == "block" and found[len(urls) - 1].mined == ["path:shop"]


def test_rules_may_use_any_token_and_any_number_of_them(spark):
    # Blocked addresses share all four path words; allowed ones lack one of them each.
    words = ["2024-archive-of-very-long-section-names", "\u00e9t\u00e9", "b7", "c"]
    urls = [f"http://s{i}.net/{'/'.join(words)}/{i}x" for i in range(12)]
    urls += [f"http://t{i}.example.net/en/{'/'.join(w for w in words if w != words[i % 4])}/{i}y" for i in range(48)]
    urls += [f"http://other.io/{'/'.join(words)}", f"http://other.io/{'/'.join(words[1:])}"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    assert (found[60].verdict, found[60].mined) == ("block", sorted(f"path:{w}" for w in words))
    assert found[61].verdict == "allow"
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_token_probabilities_equal_those_of_every_labelling():
    rng = np.random.default_rng(1)
    potential, transition = np.exp(rng.normal(size=9)), rng.normal(size=(2, 2))
    opens = np.isin(np.arange(9), [0, 4, 5])
    want = np.zeros(9)
    total = 0.0
    for labels in np.ndindex(*[2] * 9):
        weight = np.prod([potential[i] ** y * (1 if opens[i] else np.exp(transition[labels[i - 1], y])) for i, y in enumerate(labels)])
        want += weight * np.array(labels)
        total += weight
    assert toxicity.marginals(potential, opens, transition)[0] == pytest.approx(want / total)


def test_toxic_words_are_learned_and_located(spark):
    # Made-up sentences; "grumpf" stands for an insult.
    texts = [f"a quiet day number {'one two three four'.split()[i % 4]} " + ("you GRUMPF, you" if i % 3 == 0 else "you in town, you") for i in range(90)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(60)] + [(5000, None)], "doc_id long, toxic int")
    table = docs(spark, [*texts, None, "", "12 34"])
    model = toxicity.fit(table, labels)
    rows = {r.doc_id: r.t for r in table.select("doc_id", toxicity.toxicity(table.text, model).alias("t")).collect()}
    assert all((rows[i].score >= 0.5) == (i % 3 == 0) for i in range(90))
    assert [texts[60][s.start:s.end] for s in rows[60].spans] == ["GRUMPF"]
    assert max(rows[i].score for i in (90, 91, 92)) < 0.5
    # Letters that grow when lower-cased leave the places of later words alone.
    odd = docs(spark, ["\u0130 said: you GRUMPF, you"]).select(toxicity.toxicity(F.col("text"), model).alias("t")).first().t
    assert [(s.start, s.end) for s in odd.spans] == [(12, 18)]
    assert toxicity.without_toxic(table, model).columns == table.columns
    assert toxicity.fit(table, labels.where("toxic = 0")).weights == {}
