"""SimHash near-de-duplication.

Each text gets a 64-bit fingerprint of its word shingles.  Distinct fingerprints are dealt
out by bit blocks: two fingerprints that differ in at most ``max_bits`` bits agree on one of
``max_bits + 1`` blocks, and of the remaining bits again on one of as many sub-blocks.
Every pair within reach therefore meets in at least one task, where an index in Gray order
finds the links (:mod:`cardlake.llm.gray_index`).  Tasks return one link per fingerprint to the
first of its linked set, never all pairs, and the sets are joined as connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm.gray_index import GrayIndex
from cardlake.llm.tables import only_rows, store
from cardlake.operators.components import connected_components

BITS = 64
SEED = 42
HASHES_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """Fingerprint of the shingles of a text as an unsigned 64-bit integer; 0 for a text without words.

    Letters A-Z are lower-cased, words are separated by ASCII white space, and a text with
    fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else iter([b" ".join(words)])
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    ones = np.zeros(BITS, np.int64)
    for begin in range(0, count, HASHES_AT_ONCE):
        block = np.fromiter(hashes, "<u8", min(HASHES_AT_ONCE, count - begin))
        ones += np.unpackbits(block.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """:func:`simhash` as a column of signed 64-bit integers."""

    @F.pandas_udf("long")
    def column(texts: pd.Series) -> pd.Series:
        return pd.Series(np.fromiter((simhash(t, shingle_words) for t in texts), np.uint64, len(texts)).view(np.int64))

    return column(text)


def gray_rank(code: Column) -> Column:
    """Position of a code in the reflected Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


def block_masks(max_bits: int) -> list[int]:
    """Bit masks, as signed integers, such that two codes within ``max_bits`` agree under at least one."""

    def blocks(bits: list[int]) -> list[list[int]]:
        cuts = [len(bits) * i // (max_bits + 1) for i in range(max_bits + 2)]
        return [bits[a:b] for a, b in zip(cuts, cuts[1:])]

    masks = []
    for block in blocks(list(range(BITS))):
        for part in blocks([b for b in range(BITS) if b not in block]):
            mask = sum(1 << b for b in block + part)
            masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    return masks


def _links(max_bits: int):
    def search(block: pd.DataFrame) -> pd.DataFrame:
        group = np.cumsum(np.r_[True, (block["mask"].values[1:] != block["mask"].values[:-1])
                                | (block["shared"].values[1:] != block["shared"].values[:-1])])
        crowd = np.bincount(group)[group] > 1
        if not crowd.any():
            return pd.DataFrame({"u": [], "v": []}, dtype="int64")
        ids = block["node"].values[crowd]
        first = GrayIndex(block["code"].values[crowd].view(np.uint64), group[crowd]).linked(max_bits)
        linked = first != np.arange(len(first))
        return pd.DataFrame({"u": ids[linked], "v": ids[first[linked]]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []
        for batch in batches:
            if len(batch) == 0:
                continue
            # A group may go on in the next batch, so its rows wait.
            last = batch.iloc[-1]
            own = ((batch["mask"] == last["mask"]) & (batch["shared"] == last["shared"])).values
            begin = len(own) - int(own.sum())
            if begin == 0 and waiting and not _same_group(waiting[-1], batch):
                yield search(pd.concat(waiting))
                waiting = []
            elif begin:
                yield search(pd.concat([*waiting, batch.iloc[:begin]]))
                waiting = []
            waiting.append(batch.iloc[begin:])
        if waiting:
            yield search(pd.concat(waiting))

    return run


def _same_group(a: pd.DataFrame, b: pd.DataFrame) -> bool:
    return bool(a["mask"].iloc[-1] == b["mask"].iloc[0] and a["shared"].iloc[-1] == b["shared"].iloc[0])


def fingerprint_groups(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """``node, component`` for each linked fingerprint of ``prints`` (``node``, ``code``, codes distinct)."""
    keys = F.array(*(F.struct(F.lit(i).alias("mask"), F.col("code").bitwiseAND(F.lit(m)).alias("shared"))
                     for i, m in enumerate(block_masks(max_bits))))
    dealt = (prints.select("node", "code", gray_rank(F.col("code")).alias("rank"), F.inline(keys))
             .repartition("mask", "shared").sortWithinPartitions("mask", "shared", "rank")
             .select("mask", "shared", "node", "code"))
    edges = dealt.mapInPandas(_links(max_bits), "u long, v long")
    return connected_components(store(edges.distinct(), "simhash-links"))


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                   max_bits: int = 3) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, fingerprint, component_id``.

    ``fingerprint`` has 16 lower-case hexadecimal digits.  Texts link when their fingerprints
    differ in at most ``max_bits`` bits, and ``component_id`` is the smallest identifier that a
    chain of links reaches.  NULL and empty texts have the fingerprint zero and link like others.
    Rows without an identifier link like others, and a group without any has a NULL ``component_id``.
    An empty table gives an empty result; further columns are ignored.
    """
    found = _with_components(docs.select(F.col(id_col).cast("long").alias("doc_id"), fingerprint(F.col(text_col), shingle_words).alias("code")), max_bits)
    return found.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def _with_components(rows: DataFrame, max_bits: int) -> DataFrame:
    """``rows`` (``doc_id``, ``code`` and others) with the ``component`` of their code and its smallest identifier, ``component_id``."""
    rows = store(rows, "simhash-fingerprints")
    prints = rows.groupBy("code").agg(F.min("doc_id").alias("first"))
    components = fingerprint_groups(prints.select(F.col("code").alias("node"), "code"), max_bits)
    placed = prints.join(components.withColumnRenamed("node", "code"), "code", "left").select("code", "first", F.coalesce("component", "code").alias("component"))
    groups = placed.join(placed.groupBy("component").agg(F.min("first").alias("component_id")), "component").drop("first")
    groups = store(groups, "simhash-groups")  # joined as a plain table, whose skewed partitions Spark can split
    return rows.join(groups, "code")


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                        max_bits: int = 3) -> DataFrame:
    """Exactly one row of each group of near copies, one with the smallest identifier, with all columns.

    Identifiers may be repeated or shared by different texts.  A group without any identifier keeps one row too.
    """
    rows = _with_components(docs.select(F.col(id_col).cast("long").alias("doc_id"), fingerprint(F.col(text_col), shingle_words).alias("code"),
                                        F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("text_sha256")), max_bits)
    chosen = (rows.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("component", "doc_id")
              .agg(F.min("text_sha256").alias("text_sha256")).select("doc_id", "text_sha256"))
    return only_rows(docs.withColumn(id_col, F.col(id_col).cast("long")), chosen, id_col, text_col)
