"""Scan of texts for known license notices.

Long notices are retrieved by MinHash.  Texts are cut into windows of WINDOW shingles that overlap by half, and
notices into all their windows.  Each window has BANDS bands of ROWS minimal hashes; two windows that share a part s of
their shingles agree on a band with a probability of 1 - (1 - s ** ROWS) ** BANDS.  An unchanged notice holds
a whole window of the text, so it is retrieved for sure.  Notices with fewer than LONG shingles are too short for that
and are looked up by each shingle; those shorter than a shingle are one shingle of their own length.

Where a notice may stand, the text's shingles are compared with all of its own.  They must come in order and
without a long gap, so a notice that stands there many times is found as often.  The exact share of the shingles found
decides.  Of similar notices that match the same words, as two versions of one license do, the best stays; notices
side by side all do.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.llm.tables import let, store

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
#: Shingles of a window, its bands, and the minimal hashes of a band.
WINDOW, BANDS, ROWS = 8, 3, 2
#: Shingles from which on a notice is retrieved by its bands.
LONG = 16
#: Words of the blocks in which overlapping matches meet.
BLOCK_WORDS = 64

_GNU_HEADER = ("This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
               "the Free Software Foundation, either version {} of the License, or (at your option) any later version")

#: Wording of common license notices, by SPDX identifier.  A license may have several.
NOTICES: dict[str, list[str]] = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
            "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted",
            "Licensed under the ISC License", "Released under the ISC License"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2",
                "Licensed under the GNU General Public License, version 2",
                _GNU_HEADER.format("program", "General Public License", "2"),
                "under the terms of the GNU General Public License version 2 as published by the Free Software Foundation"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3",
                "Licensed under the GNU General Public License, version 3",
                _GNU_HEADER.format("program", "General Public License", "3")],
    "LGPL-2.1": ["Licensed under the GNU Lesser General Public License, version 2.1",
                 _GNU_HEADER.format("library", "Lesser General Public License", "2.1")],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3",
                 _GNU_HEADER.format("program", "Lesser General Public License", "3")],
    "AGPL-3.0": ["Licensed under the GNU Affero General Public License, version 3",
                 _GNU_HEADER.format("program", "Affero General Public License", "3")],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "CC0-1.0": ["Licensed under CC0 1.0", "Creative Commons CC0 1.0 Universal",
                "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this "
                "software to the public domain worldwide",
                "has waived all copyright and related or neighboring rights to this work"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0",
                     "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0",
                     "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0",
                     "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved"],
}


def _words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))


def _shingles(words: Column, length: int) -> Column:
    """Hashes of the shingles of ``length`` words in order."""
    return F.transform(F.slice(words, 1, F.greatest(F.size(words) - (length - 1), F.lit(0))),
                       lambda word, i: F.xxhash64(word, *(F.get(words, i + k) for k in range(1, length))))


def window_bands(shingles: Column, step: int) -> Column:
    """The bands of all windows that begin ``step`` shingles apart, in one array; none for fewer shingles than a window has."""

    def sketched(hashes: list[Column]) -> Column:
        starts = F.sequence(F.lit(1), F.size(shingles) - (WINDOW - 1), F.lit(step))
        return F.flatten(F.transform(starts, lambda i: F.array(*(
            F.xxhash64(F.lit(band), *(F.array_min(F.slice(h, i, WINDOW)) for h in hashes[band * ROWS:(band + 1) * ROWS])) for band in range(BANDS)))))

    def hashed(seed: int) -> Column:
        return F.transform(shingles, lambda s: F.xxhash64(s, F.lit(seed)))

    every = F.array(*map(hashed, range(BANDS * ROWS)))
    return F.when(F.size(shingles) >= WINDOW, let(every, lambda e: sketched([e[i] for i in range(BANDS * ROWS)]))).otherwise(
        F.array().cast("array<long>"))


def _templates(spark: SparkSession, notices: Mapping[str, list[str]]) -> DataFrame:
    """``license, wording, length, size, place, shingle``: the notices' shingles of ``length`` words, ``size`` in each."""
    listed = [(name, i, text) for name, texts in sorted(notices.items()) for i, text in enumerate(texts)]
    words = spark.createDataFrame(listed, "license string, wording int, notice string").withColumn("words", _words(F.col("notice")))
    length = F.least(F.size("words"), F.lit(SHINGLE_WORDS))
    cut = F.coalesce(*(F.when(length == n, _shingles(F.col("words"), n)) for n in range(1, SHINGLE_WORDS + 1)))
    # Shingles that a notice repeats don't tell where one stands in it.
    once = F.filter("all", lambda s: F.size(F.filter("all", lambda t: t == s)) == 1)
    return (words.where("size(words) > 0").select("license", "wording", length.alias("length"), cut.alias("all"))
            .withColumn("own", F.when(F.size(once) > 0, once).otherwise(F.slice("all", 1, 1)))
            .select("license", "wording", "length", "all", F.size("own").alias("size"), F.posexplode("own").alias("place", "shingle")))


def license_matches(docs: DataFrame, notices: Mapping[str, list[str]] = NOTICES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, license, first_word, last_word, containment`` for each notice found in a text.

    Words are counted from 0.  ``notices`` is a short list given by the caller; those without a word are ignored.  NULL and
    empty texts, and an empty table, give no rows.  Each row is a text of its own, also without an identifier or with one
    that others have.
    """
    templates = _templates(docs.sparkSession, notices)
    rows = templates.collect()
    if not rows:
        return docs.where("false").select(F.col(id_col).alias("doc_id"), *(F.lit(None).cast(t).alias(n) for n, t in (
            ("license", "string"), ("first_word", "int"), ("last_word", "int"), ("containment", "double"))))
    long_ones = templates.where(F.col("size") >= LONG)
    bands = {b for r in long_ones.where("place = 0").select(window_bands(F.col("all"), 1).alias("bands")).collect() for b in r["bands"]}

    def hits(words: Column, length: int) -> Column:
        """Where the text has shingles of the notices; those of long ones count only in texts with a common band."""

        def among(shingles: Column, known: set[int]) -> Column:
            return F.filter(F.transform(shingles, lambda s, i: F.struct(F.lit(length).alias("words"), i.alias("at"), s.alias("found"))),
                            lambda hit: hit["found"].isin(*known))

        short = {r["shingle"] for r in rows if r["length"] == length and r["size"] < LONG}
        every = short | {r["shingle"] for r in rows if r["length"] == length}
        if every == short:
            return let(_shingles(words, length), lambda s: among(s, short))
        return let(_shingles(words, length), lambda s: F.when(
            F.exists(window_bands(s, WINDOW // 2), lambda band: band.isin(*bands)), among(s, every)).otherwise(among(s, short)))

    lengths = sorted({r["length"] for r in rows})
    texts = docs.select(F.monotonically_increasing_id().alias("text"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("body"))
    found = texts.select("text", "doc_id", F.inline(let(_words(F.col("body")), lambda w: F.concat(*(hits(w, n) for n in lengths)))))
    found = store(found, "license-shingles")

    known = F.broadcast(templates.drop("all"))  # as long as the caller's list
    placed = found.join(known, (found["found"] == known["shingle"]) & (found["words"] == known["length"]))
    along = Window.partitionBy("text", "license", "wording").orderBy("at")
    begins = (F.col("place") <= F.lag("place").over(along)) | (F.col("at") - F.lag("at").over(along) > F.col("size"))
    matches = (placed.withColumn("begins", F.coalesce(begins, F.lit(True)).cast("int"))
               .withColumn("match", F.sum("begins").over(along))
               .groupBy("text", "doc_id", "license", "wording", "match", "size")
               .agg(F.min("at").alias("first_word"), F.max(F.col("at") + F.col("length") - 1).alias("last_word"), F.count("*").alias("shared"))
               .withColumn("containment", F.col("shared") / F.col("size")).where(F.col("containment") >= CONTAINMENT)
               .select("text", "doc_id", "license", "first_word", "last_word", "containment",
                       F.struct(-F.col("containment"), -F.col("size"), "license", "wording").alias("rank")))
    matches = store(matches, "license-matches")
    # A match that covers another one also covers the block of words in which that begins.
    block = F.floor(F.col("first_word") / BLOCK_WORDS)
    better = matches.select(F.col("text").alias("same"), F.col("rank").alias("better"), F.col("first_word").alias("from"), F.col("last_word").alias("to"),
                            F.explode(F.sequence(block, F.floor(F.col("last_word") / BLOCK_WORDS))).alias("block"))
    covered = ((F.col("text") == F.col("same")) & (block == F.col("block")) & (F.col("better") < F.col("rank"))
               & (F.col("from") <= F.col("first_word")) & (F.col("to") >= F.col("last_word")))
    return matches.join(better, covered, "left_anti").select("doc_id", "license", "first_word", "last_word", "containment")
