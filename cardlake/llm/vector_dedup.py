"""Near-de-duplication of embeddings with product quantisation.

Vectors are scaled to length one, where a least cosine is a largest distance r.  A coarse
quantiser puts each vector into an inverted list, and codes of its residual's subspaces stand in
for it there.  A neighbour lies across the border of another list's cell only if the vector is near
that border.  How near depends on how the vectors spread: the fitted sample tells the share of their
differences that points across each border, and lists within REACH standard deviations are asked.  Of two
lists only one asks the other, as links hold both ways.

In a list, table lookups give the distance to each decoded vector.  With the vector's own coding error they
tell the distance to the vector itself but for a part whose size depends on the spread too.  Vectors that are too far
even so are ruled out; cosines in double precision decide on the rest.

Equal vectors count as one with a weight, so a vector with many copies costs no more than another.
Long lists are cut into parts and each part meets the queries in blocks.  A task returns numbers of
links and one link per vector to the first of its linked set, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm.gray_index import merge_labels
from cardlake.llm.tables import store
from cardlake.operators.components import connected_components

SAMPLE_ROWS = 8192
#: Sampled vectors for each list at least.
SAMPLE_PER_LIST = 64
LIST_ROWS = 1000
#: Lists that the fitted model holds at most; on still larger tables they grow longer instead.
MOST_LISTS = 4096
#: Standard deviations of a neighbour's place across a border, and of the distance left by its coding error.
REACH, DOUBT = 3.0, 4.0
SUBSPACES = 8
CODES = 128
PART_ROWS = 8192
QUERY_BLOCK = 256
STEPS = 8
#: Added to distances, so that rounding rules out no vector at the very limit.
SLACK = 1e-5


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(1) - 2 * points @ centres.T, axis=1)


def _k_means(points: np.ndarray, count: int, rng: np.random.Generator) -> np.ndarray:
    centres = points[rng.choice(len(points), min(count, len(points)), replace=False)]
    for _ in range(STEPS):
        own = _nearest(points, centres)
        size = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centres)
    return centres


@dataclass
class Quantiser:
    """Centroids of the inverted lists and, for each subspace, those of the residuals' codes.

    ``across`` holds the share of a list's differences (as a length) that points to another list; ``doubt`` the share of
    a distance and a coding error that may point the same way.
    """

    lists: np.ndarray
    books: list[np.ndarray]
    across: np.ndarray
    doubt: float

    @staticmethod
    def fit(sample: np.ndarray, lists: int) -> Quantiser:
        rng = np.random.default_rng(42)
        coarse = _k_means(sample, lists, rng)
        own = _nearest(sample, coarse)
        rest = sample - coarse[own]
        across = np.ones((len(coarse), len(coarse)), np.float32)
        whole = np.cov(sample, rowvar=False, bias=True).reshape(sample.shape[1], -1)
        whole /= max(np.trace(whole), SLACK)
        for i in np.unique(own):
            normals = coarse - coarse[i]
            normals /= np.maximum(np.sqrt((normals ** 2).sum(1)), SLACK)[:, None]
            spread = rest[own == i]
            total = (spread ** 2).sum()
            if total > SLACK:
                # A cell is flat towards its neighbours, so the spread of the whole sample counts if it is wider.
                across[i] = np.sqrt(np.maximum(((spread @ normals.T) ** 2).sum(0) / total, ((normals @ whole) * normals).sum(1)))
        parts = np.array_split(rest, min(SUBSPACES, sample.shape[1]), axis=1)
        books = [_k_means(part, CODES, rng) for part in parts]
        error = np.concatenate([part - book[_nearest(part, book)] for part, book in zip(parts, books)], axis=1)
        shares = np.linalg.eigvalsh(error.T @ error)
        # The largest share of the errors in one direction bounds what they have in common with any difference.
        return Quantiser(coarse, books, across, min(1.0, DOUBT * math.sqrt(shares[-1] / shares.sum())) if shares.sum() > SLACK else 1.0)

    def encode(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, codes and coding error of each point."""
        own = _nearest(points, self.lists)
        parts = np.array_split(points - self.lists[own], len(self.books), axis=1)
        codes = np.column_stack([_nearest(p, b) for p, b in zip(parts, self.books)]).astype(np.uint8)
        error = sum(((p - b[c]) ** 2).sum(1) for p, b, c in zip(parts, self.books, codes.T))
        return own, codes, np.sqrt(error)

    def probes(self, points: np.ndarray, lists: np.ndarray, radius: float) -> Iterator[np.ndarray]:
        """For each point of the given lists those to ask for neighbours within ``radius``, each pair of lists from one side."""
        places = np.arange(len(self.lists))
        for point, own in zip(points, lists):
            far = ((self.lists - point) ** 2).sum(1)
            gap = np.sqrt(((self.lists - self.lists[own]) ** 2).sum(1))
            reach = radius * np.minimum(1, REACH * self.across[own])
            asks = (places == own) | ((places > own) == ((places + own) % 2 == 0))
            yield np.flatnonzero(asks & (far - far[own] <= 2 * gap * (reach + SLACK) + SLACK))

    def distances(self, queries: np.ndarray, place: int, codes: np.ndarray) -> np.ndarray:
        """Squared distance of each query to each coded vector of a list, from lookup tables."""
        total = np.zeros((len(queries), len(codes)), np.float32)
        for part, book, code in zip(np.array_split(queries - self.lists[place], len(self.books), axis=1), self.books, codes.T):
            table = ((part[:, None] - book[None]) ** 2).sum(2).astype(np.float32)
            total += table.take(code, axis=1)
        return total

    def limits(self, errors: np.ndarray, radius: float) -> np.ndarray:
        """Largest squared distance to each coded vector that leaves room for the vector itself within ``radius``."""
        return (errors ** 2 + radius ** 2 + 2 * self.doubt * errors * radius + SLACK).astype(np.float32)


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors scaled to length one, in double precision."""
    rows = np.array(vectors.tolist(), dtype=float)
    rows /= np.abs(rows).max(1)[:, None]
    return rows / np.sqrt((rows ** 2).sum(1))[:, None]


def _coded(model: Quantiser):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                own, codes, error = model.encode(_matrix(batch["vector"]))
                yield batch.assign(list=own, codes=[c.tobytes() for c in codes], error=error)

    return run


def _probing(model: Quantiser, radius: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(lists=list(model.probes(_matrix(batch["vector"]), batch["own"].values, radius)))

    return run


def _search(model: Quantiser, least_cosine: float, radius: float):
    def run(queries: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or stored.empty:
            return pd.DataFrame({"node": [], "links": [], "first": []}, dtype="int64")
        place = int(stored["list"].iloc[0])
        asked, own = _matrix(queries["vector"]), _matrix(stored["vector"])
        codes = np.frombuffer(b"".join(stored["codes"]), np.uint8).reshape(len(stored), -1)
        limits = model.limits(stored["error"].values, radius)
        nodes, places = np.unique(np.r_[queries["node"].values, stored["node"].values], return_inverse=True)
        asked_at, own_at = places[:len(queries)], places[len(queries):]
        # Vectors of this list ask each other both ways; those of other lists are not asked back.
        back = np.where(queries["own"].values == place, 0, queries["copies"].values)
        labels, counts = np.arange(len(nodes)), np.zeros(len(nodes), np.int64)
        for begin in range(0, len(queries), QUERY_BLOCK):
            block = slice(begin, begin + QUERY_BLOCK)
            near = model.distances(asked[block], place, codes) <= limits
            some = np.flatnonzero(near.any(0))
            linked = near[:, some] & (asked[block] @ own[some].T >= least_cosine)
            linked &= asked_at[block, None] != own_at[some]
            left, right = np.nonzero(linked)
            np.add.at(counts, asked_at[block][left], stored["copies"].values[some][right])
            np.add.at(counts, own_at[some][right], back[block][left])
            merge_labels(labels, asked_at[block][left], own_at[some][right])
        told = (counts > 0) | (labels != np.arange(len(nodes)))
        return pd.DataFrame({"node": nodes[told], "links": counts[told], "first": nodes[labels[told]]})

    return run


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: not NULL, all components finite and one not zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _links(points: DataFrame, count: int, least_cosine: float, sample_rows: int) -> DataFrame:
    """``node, links, first`` of the ``count`` distinct vectors of one length, with a row for each list where a vector has links."""
    lists = min(MOST_LISTS, math.ceil(count / LIST_ROWS))
    sample_rows = max(sample_rows, SAMPLE_PER_LIST * lists)
    share = min(1.0, 2 * sample_rows / count)
    sample = points.where(F.pmod(F.xxhash64("node"), F.lit(1_000_000)) < share * 1_000_000).select("vector").limit(sample_rows).toPandas()
    if sample.empty:
        sample = points.select("vector").limit(sample_rows).toPandas()
    model = Quantiser.fit(_matrix(sample["vector"]), lists)
    radius = math.sqrt(max(0.0, 2 - 2 * least_cosine))

    base = "node long, copies long, vector array<double>"
    coded = store(points.select("node", "copies", "vector").mapInPandas(_coded(model), f"{base}, list int, codes binary, error double"),
                  "vector-codes")
    queries = store(coded.select("node", "copies", "vector", F.col("list").alias("own"))
                    .mapInPandas(_probing(model, radius), f"{base}, own int, lists array<int>"), "vector-queries")
    queries = queries.select("node", "copies", "vector", "own", F.explode("lists").alias("list"))
    # At most one row per list: into how many parts its vectors and its queries are cut.
    parts = (coded.groupBy("list").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))
             .join(queries.groupBy("list").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("blocks")), "list"))
    parts = F.broadcast(parts)

    def some(n: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(n)).cast("int")

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    cell = ["list", "part", "block"]
    stored = coded.join(parts, "list").select(*coded.columns, some("parts").alias("part"), every("blocks").alias("block"))
    asking = queries.join(parts, "list").select(*queries.columns, every("parts").alias("part"), some("blocks").alias("block"))
    return store(asking.groupBy(*cell).cogroup(stored.groupBy(*cell)).applyInPandas(
        _search(model, least_cosine, radius), "node long, links long, first long"), "vector-links")


def vector_links(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least_cosine: float = 0.9,
                 sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``vec_id, n_links, component_id, kept``, one row per row of ``vectors``.

    ``n_links`` counts the other vectors with a cosine of at least ``least_cosine`` (above 0), and
    ``component_id`` is the smallest identifier that a chain of links reaches.  ``kept`` marks its row.
    Only vectors of the same length link.  NULL, empty and zero vectors, those with components that are
    NULL or not finite, and rows without an identifier link with nothing.  Repeated rows link with each
    other.  An empty table gives an empty result.  Each length has its own quantiser, fitted on
    ``sample_rows`` vectors or SAMPLE_PER_LIST for each list; the index holds them all.
    """
    vector = F.col(vector_col).cast("array<double>")
    # NaN orders above infinity, so the comparison in _usable rejects it.
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"),
                          F.when(_usable(vector) & F.col(id_col).isNotNull(), vector).alias("vector"))
    points = store(rows.where("vector IS NOT NULL").groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")),
                   "vector-points")
    sizes = points.groupBy(F.size("vector").alias("size")).count().orderBy("size").collect()
    alone = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if not sizes:
        return alone
    found = reduce(DataFrame.unionAll, [_links(points.where(F.size("vector") == r["size"]), r["count"], least_cosine, sample_rows) for r in sizes])

    components = connected_components(found.where("node != first").select(F.col("node").alias("u"), F.col("first").alias("v")).distinct())
    linked = (points.select("vector", "node", "copies")
              .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
              .join(components, "node", "left")
              .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "node").alias("component")))
    linked = store(linked, "vector-groups")  # joined as a plain table, whose skewed partitions Spark can split
    return rows.join(linked, "vector", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.coalesce("component", "vec_id")).alias("kept"))
