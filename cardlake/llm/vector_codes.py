"""Compression of vectors to a few bytes by product codes with exact integer codebooks.

Vectors are cut into parts, and each part is replaced by the nearest entry of its codebook.  All
arithmetic is on integers, so the result is the same on any number of machines.

The parts are sorted along a Hilbert curve and cut into flat blocks of neighbours, each with its
bounding box and sum.  In each round the distances between a block's box and the entries leave
a shortlist of those that can be nearest to anything inside.  With one entry left, the
block's sum counts for it as a whole; otherwise a small kernel compares its rows with the shortlist.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.tables import store

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
BLOCK_ROWS = 256
CURVE_BITS = 7
#: Larger integers are cut to this size, so that squared distances and sums fit 64 bits.
LARGEST = 1 << 27

BLOCKS = "part int, ids binary, points binary, low array<long>, high array<long>, total array<long>"


def hilbert_rank(points: np.ndarray, bits: int) -> np.ndarray:
    """Position along a Hilbert curve of points with coordinates of ``bits`` bits, by Skilling's transform."""
    axes = [axis.copy() for axis in points.T.astype(np.uint64)]
    steps = [np.uint64(1 << b) for b in range(bits - 1, 0, -1)]
    for step in steps:
        lower = step - np.uint64(1)
        for axis in axes:
            flip = axis & step != 0
            swap = np.where(flip, 0, (axes[0] ^ axis) & lower).astype(np.uint64)
            axes[0] ^= np.where(flip, lower, swap)
            axis ^= swap
    for before, axis in zip(axes, axes[1:]):
        axis ^= before
    turn = np.zeros(len(points), np.uint64)
    for step in steps:
        turn ^= np.where(axes[-1] & step != 0, step - np.uint64(1), 0).astype(np.uint64)
    rank = np.zeros(len(points), np.uint64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            rank = rank << np.uint64(1) | (axis ^ turn) >> np.uint64(bit) & np.uint64(1)
    return rank


def _curve(low: int, high: int, parts: int):
    """Rows of ``part, rank, id, point`` for the parts of each vector, with components between ``low`` and ``high``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch) == 0:
                continue
            vectors = np.array(batch["point"].tolist(), np.int64)
            for part, points in enumerate(np.array_split(vectors, parts, axis=1)):
                bits = min(CURVE_BITS, 63 // max(1, points.shape[1]))
                rank = np.zeros(len(points), np.uint64)
                if bits and points.shape[1]:
                    rank = hilbert_rank((points - low) * ((1 << bits) - 1) // max(1, high - low), bits)
                yield pd.DataFrame({"part": part, "rank": rank.astype(np.int64), "id": batch["id"].values,
                                    "point": [p.tobytes() for p in points.astype("<i4")]})

    return run


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for part, rows in batch.groupby("part"):
            for begin in range(0, len(rows), BLOCK_ROWS):
                some = rows.iloc[begin:begin + BLOCK_ROWS]
                points = b"".join(some["point"])
                table = np.frombuffer(points, "<i4").reshape(len(some), -1).astype(np.int64)
                yield pd.DataFrame({"part": [part], "ids": [some["id"].values.tobytes()], "points": [points], "low": [table.min(0)],
                                    "high": [table.max(0)], "total": [table.sum(0)]})


def shortlist(low: np.ndarray, high: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Entries of ``book`` that may be nearest to a point between ``low`` and ``high``, ascending."""
    nearest = (np.maximum(0, np.maximum(low - book, book - high)) ** 2).sum(1)
    farthest = (np.maximum(np.abs(book - low), np.abs(book - high)) ** 2).sum(1)
    return np.flatnonzero(nearest <= farthest.min())


def _assigned(points: bytes, count: int, book: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The points of a block, the nearest of ``entries`` for each (the first of equally near ones), and its squared distance."""
    table = np.frombuffer(points, "<i4").reshape(count, -1).astype(np.int64)
    distances = ((table[:, None] - book[entries][None]) ** 2).sum(2)
    best = distances.argmin(1)
    return table, entries[best], distances[np.arange(count), best]


def _sums(books: Sequence[np.ndarray]):
    """Sums and numbers of the points that each entry is nearest to, within a partition of blocks."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, counts = [np.zeros_like(book) for book in books], [np.zeros(len(book), np.int64) for book in books]
        for batch in batches:
            for block in batch.itertuples():
                book, size = books[block.part], len(block.ids) // 8
                entries = shortlist(block.low, block.high, book)
                if len(entries) == 1:
                    sums[block.part][entries[0]] += block.total
                    counts[block.part][entries[0]] += size
                else:
                    points, nearest, _ = _assigned(block.points, size, book, entries)
                    np.add.at(sums[block.part], nearest, points)
                    counts[block.part] += np.bincount(nearest, minlength=len(book))
        for part, (total, count) in enumerate(zip(sums, counts)):
            entry, place = (axis.ravel() for axis in np.indices(total.shape))
            yield pd.DataFrame({"part": part, "entry": entry, "place": place, "total": total.ravel(), "count": count[entry]})

    return run


def _codes(books: Sequence[np.ndarray]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch.itertuples():
                book, ids = books[block.part], np.frombuffer(block.ids, np.int64)
                _, nearest, error = _assigned(block.points, len(ids), book, shortlist(block.low, block.high, book))
                yield pd.DataFrame({"id": ids, "part": block.part, "entry": nearest, "error": error})

    return run


@dataclass
class Codes:
    """``vectors`` holds ``id, code, error`` of each row; ``books`` the entries by part, as integers."""

    vectors: DataFrame
    books: list[np.ndarray]


def product_codes(points: DataFrame, first: Sequence[Sequence[int]], parts: int = PARTS, rounds: int = ROUNDS) -> Codes:
    """Codes of the integer vectors ``id, point`` (``id`` unique, one length, at least one row).

    The codebooks start as the parts of the vectors ``first``.  Each round gives every part to its nearest
    entry, of equally near ones the first, and moves each entry to the mean of its parts, rounded down.
    ``code`` has two hexadecimal digits for each part, ``error`` is the sum of squared distances.
    """
    books = np.array_split(np.array(first, np.int64), parts, axis=1)
    reach = points.agg(F.min(F.array_min("point")).alias("low"), F.max(F.array_max("point")).alias("high")).first()
    curve = points.mapInPandas(_curve(reach["low"] or 0, reach["high"] or 0, parts), "part int, rank long, id long, point binary")
    blocks = store(curve.repartitionByRange("part", "rank").sortWithinPartitions("part", "rank").mapInPandas(_blocks, BLOCKS), "vector-blocks")
    for _ in range(rounds):
        # One row per component of an entry, whatever the number of vectors.
        sums = (blocks.mapInPandas(_sums(books), "part int, entry int, place int, total long, count long").groupBy("part", "entry", "place")
                .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("count").alias("count")).where("count > 0").collect())
        books = [book.copy() for book in books]
        for r in sums:
            books[r["part"]][r["entry"], r["place"]] = int(r["total"]) // r["count"]
    code = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("part", "entry"))), lambda e: F.lower(F.lpad(F.hex(e["entry"]), 2, "0"))), "")
    vectors = (blocks.mapInPandas(_codes(books), "id long, part int, entry int, error long")
               .groupBy("id").agg(code.alias("code"), F.sum("error").alias("error")))
    return Codes(vectors, books)


def compressed_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                       scale: int = SCALE) -> tuple[DataFrame, dict[int, list[np.ndarray]]]:
    """``vec_id, label, size, code, error`` of each usable row of ``vectors``, and the codebooks by vector length.

    A component x counts as the integer floor(``scale`` * x).  Rows are left out whose vector is NULL, empty, or holds a
    component that is NULL or not finite.  The codebooks start from the vectors with the smallest identifiers
    (NULLs last).  Each vector length has its own codebooks.  Repeated rows get a code each, and an empty table
    gives an empty result without codebooks.
    """
    vector = F.col(vector_col).cast("array<double>")
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN orders above infinity
    whole = F.transform(vector, lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x * scale))).cast("long"))
    rows = vectors.where(usable & (F.size(vector) > 0)).select(
        F.monotonically_increasing_id().alias("id"), F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"), whole.alias("point"))
    rows = store(rows, "vector-integers").withColumn("size", F.size("point"))
    coded, books = [], {}
    for size in sorted(r["size"] for r in rows.select("size").distinct().collect()):
        own = rows.where(F.col("size") == size)
        first = own.orderBy(F.col("vec_id").asc_nulls_last(), "point").limit(ENTRIES).collect()
        codes = product_codes(own.select("id", "point"), [r["point"] for r in first])
        coded.append(own.join(codes.vectors, "id").select("vec_id", "label", "size", "code", "error"))
        books[size] = codes.books
    if not coded:
        coded = [rows.select("vec_id", "label", "size", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"))]
    return reduce(DataFrame.unionAll, coded), books
