"""Passages that repeat within or across documents, to the byte.

A passage of ``LENGTH`` bytes holds windows of ``GRAM`` bytes, of which the one with the least hash is its
anchor.  Copies of a passage have the same anchor, so only the texts around equal anchors need to be compared.
Around an anchor, its surroundings reach as far as a passage that holds it can.

* Surroundings that occur again as a whole are copies.  This settles long passages, but for their ends.
* Different surroundings of one anchor share a part of their text.  Their suffixes are sorted into an enhanced suffix
  array, and a scan with a stack builds the tree of its common-prefix intervals.  An interval whose suffixes follow
  different bytes is a maximal repeat.  Each suffix is reported in its longest repeat that has an earlier occurrence.

Only first occurrences of surroundings are compared, so copies cost no more than a row each, and anchors in
very many surroundings are settled string by string with grouped minima.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.tables import store

LENGTH = 100
GRAM = 32
#: Surroundings of one anchor that a task compares at most; further ones go string by string.
GROUP_SURROUNDINGS = 50_000
SURROUNDINGS_AT_ONCE = 8192
#: Anchors in this share of the sampled documents are dealt out by their surroundings.
FREQUENT, SAMPLE_DOCS = 0.01, 20_000

BLOCK_BYTES = 1 << 17
PLACE_BITS = 31
NO_ID = -(1 << 63)
ALL_BITS = (1 << 64) - 1
BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)
BYTES = np.random.default_rng(42).integers(1, ALL_BITS, 256, dtype=np.uint64, endpoint=True)


@cache
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2 ** 64."""
    return tuple(np.multiply.accumulate(np.r_[np.uint64(1), np.full(count - 1, b, np.uint64)]) for b in (BASE, pow(BASE, -1, 1 << 64)))


def _mixed(value: np.ndarray) -> np.ndarray:
    value = (value ^ value >> np.uint64(32)) * MIX
    return value ^ value >> np.uint64(29)


def _sliding(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """``choose`` (minimum or maximum) of each ``width`` consecutive values."""
    reach = 1
    while 2 * reach <= width:
        values = choose(values[:-reach], values[reach:])
        reach *= 2
    return choose(values[:len(values) - width + reach], values[width - reach:]) if reach < width else values


def _anchors(text: np.ndarray, ends: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Anchors of texts that lie end to end: hash, hash of the surroundings, and where these begin and end."""
    spread, found = length - gram, []
    up, down = _powers(BLOCK_BYTES + 2 * length)
    for begin in range(0, len(text), BLOCK_BYTES):
        low, high = max(0, begin - spread), min(len(text), begin + BLOCK_BYTES + length)
        if high - low < length:
            break
        block = text[low:high]
        sums = np.r_[np.uint64(0), np.cumsum(BYTES[block] * up[:len(block)])]
        grams = _mixed((sums[gram:] - sums[:-gram]) * down[:len(sums) - gram])
        least = _sliding(grams, spread + 1, np.minimum)
        first, last = np.searchsorted(ends, [low, high - 1], "right")
        borders = np.minimum(ends[first:last + 1], high) - low
        end = np.repeat(borders, np.diff(np.r_[0, borders]))
        least[np.arange(len(least)) + length > end[:len(least)]] = 0  # no passage begins so near to the end
        none = np.zeros(spread, np.uint64)
        at = np.flatnonzero(grams == _sliding(np.r_[none, least, none], spread + 1, np.maximum))
        at = at[(at + low >= begin) & (at + low < begin + BLOCK_BYTES)]
        start = np.r_[0, borders][np.searchsorted(borders, at, "right")]
        left, right = np.maximum(at - spread, start), np.minimum(at + length, end[at])
        shape = (right - left).astype(np.uint64) << np.uint64(32) | (at - left).astype(np.uint64)
        around = _mixed((sums[right] - sums[left]) * down[left] + shape * MIX)
        found.append((grams[at], around, left + low, right + low))
    return tuple(np.concatenate(column) for column in zip(*found)) if found else (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2


def _scan(length: int, gram: int):
    """Anchors of documents ``doc, mark, text``.  Surroundings seen before in the same batch come as stretches with ``known``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            if texts.nbytes == 0 or not any(pc.binary_length(texts).to_numpy()):
                continue
            _, offsets, data = texts.buffers()
            bounds = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
            text, bounds = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]
            filled = np.flatnonzero(np.diff(bounds))
            anchor, around, low, high = _anchors(text, bounds[filled + 1], length, gram)
            row = filled[np.searchsorted(bounds[filled + 1], low, "right")]
            doc = batch.column("doc").to_numpy()[row]
            place = (batch.column("mark").to_numpy()[row] << PLACE_BITS) + low - bounds[row]
            order = np.lexsort((place, doc, around, anchor))
            anchor, around, doc, place, size = anchor[order], around[order], doc[order], place[order], (high - low)[order]

            new = np.r_[True, (anchor[1:] != anchor[:-1]) | (around[1:] != around[:-1])][:len(order)]
            first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
            again = np.flatnonzero(~new & ((doc != doc[first]) | (place != place[first])))
            # Neighbouring copies that come from neighbouring places join to one stretch.
            again = again[np.lexsort((place[again], doc[again]))]
            source, begin = first[again], place[again]
            shift, end = begin - place[source], begin + size[again]
            opens = np.r_[True, (doc[again][1:] != doc[again][:-1]) | (doc[source][1:] != doc[source][:-1])
                          | (shift[1:] != shift[:-1]) | (begin[1:] > end[:-1])][:len(again)]
            lead = np.flatnonzero(opens)
            last = np.r_[lead[1:], len(again)][:len(lead)] - 1

            def column(fresh, copied):
                return np.concatenate([fresh, copied])

            stretch = (begin[lead] * 31 + doc[again][lead]).astype(np.uint64)
            yield pa.RecordBatch.from_pydict({
                "anchor": column(anchor[new], _mixed(stretch)).view(np.int64), "around": column(around[new], stretch).view(np.int64),
                "doc": column(doc[new], doc[again][lead]), "place": column(place[new], begin[lead]),
                "size": column(size[new], end[last] - begin[lead]).astype(np.int32), "known": column(np.zeros(new.sum(), bool), np.ones(len(lead), bool)),
                "first_doc": column(doc[new], doc[source][lead]), "first_place": column(place[new], place[source][lead])})

    return run


STRETCH = ("doc", "place", "size", "first_doc", "first_place")
ANCHORS = "anchor long, around long, doc long, place long, size int, known boolean, first_doc long, first_place long"


def interval_tree(prefix: list[int], before: list[int], age: list[int], least: int) -> tuple[list[tuple[int, int]], list[tuple[int, int, bool]]]:
    """Common-prefix intervals of a suffix array, by one scan with a stack.

    ``prefix[i]`` is the length that suffixes i - 1 and i share, ``before`` the byte that each follows (negative where
    that is unknown), and ``age`` orders their occurrences.  Returns pairs of a suffix and the longest interval in which an
    earlier one exists, and for each interval its length, earliest suffix and whether its suffixes follow different bytes.
    """
    later, intervals, stack = [], [], []

    def join(interval: list[int], suffix: int, byte: int) -> None:
        if byte != interval[3]:
            interval[3] = -1
        if age[suffix] < age[interval[2]]:
            later.append((interval[2], interval[0]))
            interval[2] = suffix
        elif age[suffix] > age[interval[2]]:
            later.append((suffix, interval[0]))

    for i in range(1, len(age) + 1):
        shared = prefix[i] if i < len(age) else 0
        suffix, byte = i - 1, before[i - 1]
        while stack and stack[-1][1] > shared:
            closed = stack.pop()
            join(closed, suffix, byte)
            suffix, byte = closed[2], closed[3]
            intervals[closed[0]] = closed[1], suffix, byte < 0
        if shared >= least:
            if stack and stack[-1][1] == shared:
                join(stack[-1], suffix, byte)
            else:
                stack.append([len(intervals), shared, suffix, byte])
                intervals.append((0, 0, False))
    return later, intervals


def _repeats_around(rows: pd.DataFrame, length: int, gram: int) -> pd.DataFrame:
    """Later occurrences of the maximal repeats in the surroundings ``anchor, doc, place, text`` of whole anchors."""
    rows = rows.drop_duplicates(["anchor", "doc", "place"])
    spread = length - gram
    width = length + spread
    sizes = rows["text"].str.len().values
    table = np.frombuffer(b"".join(t.ljust(width, b"\0") for t in rows["text"]), np.uint8).reshape(-1, width)
    group = np.unique(rows["anchor"].values, return_inverse=True)[1]
    up, down = _powers(width)
    sums = np.cumsum(BYTES[table] * up, axis=1)
    sums = np.concatenate([np.zeros((len(table), 1), np.uint64), sums], axis=1)
    strings = _mixed((sums[:, length:] - sums[:, :-length]) * down[:spread + 1] + group[:, None].astype(np.uint64) * MIX)
    row, offset = np.nonzero(np.arange(spread + 1) + length <= sizes[:, None])
    strings = strings[row, offset]

    # Only strings that occur twice and don't always follow the same byte can begin a maximal repeat.
    order = np.argsort(strings)
    row, offset, strings = row[order], offset[order], strings[order]
    byte = np.where(offset > 0, table[row, offset - 1].astype(np.int64), -1)
    heads = np.flatnonzero(np.r_[True, strings[1:] != strings[:-1]])
    low, high = np.minimum.reduceat(byte, heads), np.maximum.reduceat(byte, heads)
    count = np.diff(np.r_[heads, len(strings)])
    keep = np.repeat((count > 1) & ((low < 0) | (low != high)), count)
    row, offset, byte = row[keep], offset[keep], byte[keep]
    if len(row) == 0:
        return pd.DataFrame({c: np.zeros(0, np.int64) for c in ("doc", "place", "size", "first_doc", "first_place")})

    # The suffix array, with the group before each suffix so that groups stay apart.
    wide = np.concatenate([table, np.zeros_like(table)], axis=1)
    suffixes = np.concatenate([group[row].astype(">u4")[:, None].view(np.uint8), sliding_window_view(wide, width, axis=1)[row, offset]], axis=1)
    order = np.argsort(suffixes.view(f"S{width + 4}").ravel(), kind="stable")
    row, offset, byte, suffixes = row[order], offset[order], byte[order], suffixes[order]
    left = sizes[row] - offset
    differ = np.concatenate([suffixes[1:] != suffixes[:-1], np.ones((len(row) - 1, 1), bool)], axis=1).argmax(1) - 4
    prefix = np.r_[0, np.minimum(differ, np.minimum(left[1:], left[:-1]))]
    doc, place = rows["doc"].values[row], rows["place"].values[row] + offset
    by_age = np.lexsort((place, doc))
    age = np.empty(len(row), np.int64)
    age[by_age] = np.cumsum(np.r_[False, (np.diff(doc[by_age]) != 0) | (np.diff(place[by_age]) != 0)])

    later, intervals = interval_tree(prefix.tolist(), byte.tolist(), age.tolist(), length)
    later, intervals = np.array(later, np.int64).reshape(-1, 2), np.array(intervals, np.int64).reshape(-1, 3)
    later = later[intervals[later[:, 1], 2] > 0]
    suffix, (size, first, _) = later[:, 0], intervals[later[:, 1]].T
    return pd.DataFrame({"doc": doc[suffix], "place": place[suffix], "size": size, "first_doc": doc[first], "first_place": place[first]})


def _compare(length: int, gram: int, at_once: int):
    """Runs :func:`_repeats_around` over rows sorted by anchor, some whole anchors at a time."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, count = [], 0
        for batch in batches:
            for begin in range(0, len(batch), at_once):
                waiting.append(batch.iloc[begin:begin + at_once])
                count += len(waiting[-1])
                if count < at_once:
                    continue
                rows = pd.concat(waiting)
                whole = (rows["anchor"] != rows["anchor"].iloc[-1]).values  # the last anchor may go on
                if whole.any():
                    yield _repeats_around(rows[whole], length, gram)
                    rows = rows[~whole]
                waiting, count = [rows], len(rows)
        if count:
            yield _repeats_around(pd.concat(waiting), length, gram)

    return run


def _identified(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc, mark, text``: rows with one identifier are told apart by a hash of their text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc"),
                       F.xxhash64(text).bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).alias("mark"), text.cast("binary").alias("text"))


def _frequent_anchors(texts: DataFrame, length: int, gram: int) -> DataFrame:
    """Anchors in many of the sampled documents.  They are fewer than the anchors of a hundred documents, so a small table."""
    number = max(1, texts.count())
    sample = texts.where(F.pmod(F.xxhash64("doc", "mark"), F.lit(1_000_000)) < SAMPLE_DOCS / number * 1_000_000)
    often = max(100.0, FREQUENT * min(number, SAMPLE_DOCS))
    counts = sample.mapInArrow(_scan(length, gram), ANCHORS).where("not known").groupBy("anchor").count()
    return store(counts.where(F.col("count") >= often).select("anchor", F.lit(True).alias("frequent")), "frequent-anchors")


def _surroundings(texts: DataFrame, length: int, gram: int) -> tuple[DataFrame, DataFrame]:
    """Stretches that are copies as a whole, and first occurrences of surroundings whose anchor has several."""
    anchors = texts.mapInArrow(_scan(length, gram), ANCHORS).join(F.broadcast(_frequent_anchors(texts, length, gram)), "anchor", "left")
    dealt = F.when(F.col("frequent"), F.xxhash64("anchor", "around")).otherwise(F.col("anchor"))
    same = Window.partitionBy("dealt", "around").orderBy("doc", "place")
    copied = (F.col("doc") != F.col("one_doc")) | (F.col("place") != F.col("one_place"))
    found = (anchors.withColumn("dealt", dealt).repartition("dealt")  # one shuffle for both windows
             .withColumns({"new": F.row_number().over(same) == 1, "one_doc": F.first("doc").over(same), "one_place": F.first("place").over(same)})
             .withColumn("surroundings", F.count_if(F.col("new")).over(Window.partitionBy("dealt")))
             .select("anchor", "doc", "place", "size", "surroundings", "frequent", (F.col("known") | copied).alias("copied"),
                     *(F.when(F.col("known"), F.col(f"first_{c}")).otherwise(F.col(f"one_{c}")).alias(f"first_{c}") for c in ("doc", "place")))
             .where(F.col("copied") | F.col("frequent") | (F.col("surroundings") > 1)))
    found = store(found, "surroundings")
    several = found.where(~F.col("copied"))
    often = several.where("frequent").groupBy("anchor").agg(F.count("*").alias("all"))
    several = (several.join(F.broadcast(often), "anchor", "left").withColumn("surroundings", F.coalesce("all", "surroundings"))
               .where("surroundings > 1").select("anchor", "doc", "place", "size", "surroundings"))
    return found.where("copied").select(*STRETCH), several


def _string_by_string(rows: DataFrame, length: int) -> DataFrame:
    """Later occurrences of each string of ``length`` bytes in the surroundings ``doc, place, text``."""
    starts = rows.select("doc", "place", "text", F.explode(F.sequence(F.lit(0), F.octet_length("text") - length)).alias("offset"))
    string = F.substring(F.col("text"), F.col("offset") + 1, F.lit(length))
    strings = starts.select(F.struct("doc", (F.col("place") + F.col("offset")).alias("place")).alias("at"),
                            F.xxhash64(string).alias("a"), F.xxhash64(F.lit(1), string).alias("b"))
    first = strings.groupBy("a", "b").agg(F.min("at").alias("first"), F.max("at").alias("last")).where("first < last")
    return (strings.join(first, ["a", "b"]).where("at > first")
            .select("at.doc", "at.place", F.lit(length).alias("size"), F.col("first.doc").alias("first_doc"), F.col("first.place").alias("first_place")))


def _later_occurrences(texts: DataFrame, length: int, gram: int) -> DataFrame:
    """Stretches that occurred before; together they cover every passage of ``length`` bytes that did."""
    copies, several = _surroundings(texts, length, gram)
    begin = F.col("place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).cast("int")
    around = (several.withColumn("mark", F.shiftright("place", PLACE_BITS)).join(texts, ["doc", "mark"])
              .select("anchor", "doc", "place", F.substring(F.col("text"), begin + 1, F.col("size")).alias("text"), "surroundings"))
    compared = (around.where(F.col("surroundings") <= GROUP_SURROUNDINGS).select("anchor", "doc", "place", "text")
                .repartition("anchor").sortWithinPartitions("anchor")
                .mapInPandas(_compare(length, gram, SURROUNDINGS_AT_ONCE), "doc long, place long, size int, first_doc long, first_place long"))
    found = copies.unionByName(compared)
    crowded = F.col("surroundings") > GROUP_SURROUNDINGS
    if not several.where(crowded).isEmpty():
        found = found.unionByName(_string_by_string(around.where(crowded), length))
    return store(found, "repeats")


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """``doc_id, start, size, first_doc_id, first_start``: stretches of texts that occurred before, and where.

    Texts count as UTF-8 bytes, and starts from 0.  A passage of at least ``length`` bytes occurred before if it also starts
    in a document with a smaller identifier (NULLs first), or earlier in the same one.  Long passages may come in
    overlapping stretches.  NULL and empty texts, and an empty table, give no rows.  Rows with the same identifier
    and text count as one document; with other texts, as several.
    """
    found = _later_occurrences(_identified(docs, id_col, text_col), length, gram)

    def document(name: str):
        return F.when(F.col(name) != NO_ID, F.col(name))

    def start(name: str):
        return F.col(name).bitwiseAND(F.lit((1 << PLACE_BITS) - 1))

    return found.select(document("doc").alias("doc_id"), start("place").alias("start"), "size",
                        document("first_doc").alias("first_doc_id"), start("first_place").alias("first_start"))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_bytes, removed, kept``.

    ``removed`` lists the stretches ``start, end`` of the text's bytes covered by a passage of ``length`` bytes that occurred
    before, as :func:`repeated_passages` defines it, and ``kept`` holds the bytes that are left.  A NULL text counts as empty.
    """
    texts = _identified(docs, id_col, text_col)
    found = _later_occurrences(texts, length, gram).select(
        "doc", F.shiftright("place", PLACE_BITS).alias("mark"), F.col("place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).cast("int").alias("start"), "size")
    document = Window.partitionBy("doc", "mark").orderBy("start")
    reached = F.max(F.col("start") + F.col("size")).over(document.rowsBetween(Window.unboundedPreceding, -1))
    joined = (found.withColumn("opens", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
              .withColumn("stretch", F.sum("opens").over(document.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .groupBy("doc", "mark", "stretch").agg(F.min("start").alias("start"), F.max(F.col("start") + F.col("size")).alias("end"))
              .groupBy("doc", "mark").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed")))
    size = F.octet_length("text")
    # What lies between the end of one stretch and the start of the next; bytes join as strings do.
    borders = F.zip_with(F.concat(F.array(F.lit(0)), F.col("removed.end")), F.concat(F.col("removed.start"), F.array(size)),
                         lambda end, start: F.substring(F.col("text"), end + 1, start - end).cast("string"))
    return (texts.join(joined, ["doc", "mark"], "left")
            .select(F.when(F.col("doc") != NO_ID, F.col("doc")).alias("doc_id"), size.cast("long").alias("n_bytes"),
                    F.coalesce("removed", F.array().cast("array<struct<start:int,end:int>>")).alias("removed"),
                    F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(borders, "").cast("binary")).alias("kept")))
