"""Mixing of sources to target weights by Poisson replication.

A source's mean repetition rate is the number of rows it should have over the number it has.
Each row draws its number of copies from the Poisson distribution with that mean: a hash of
its identifier gives a uniform number, and the inverse distribution function turns it into a
count.  The draw depends on nothing but the seed and the identifier, so a task that runs again
after a lost executor makes the same copies.  The copies are then shuffled over all partitions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A larger mean is drawn as a sum of parts, each with a mean of at most this much.
LARGEST_PART = 8.0


def poisson_steps(mean: float) -> list[float]:
    """P(count <= k) for k = 0, 1, ... as far as a double tells the value from 1."""
    term = total = math.exp(-mean)
    steps, k = [total], 0
    while total < 1 and term > 1e-18:
        k += 1
        term *= mean / k
        total += term
        steps.append(min(total, 1.0))
    return steps


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) made from a hash of the parts."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double") * 2.0 ** -53


def mix_sources(docs: DataFrame, weights: Mapping[str, float], source_col: str = "source", id_col: str = "doc_id",
                rows: int | None = None, seed: int = 42, copy_col: str = "copy") -> DataFrame:
    """``docs`` replicated so that sources reach their target share, in a global random order.

    ``weights`` gives the share of each named source.  All other sources, NULL among them,
    divide what is left to 1 in proportion to their size.  ``rows`` is the expected size of
    the result, by default that of ``docs``.  All columns stay, and ``copy_col`` (1, 2, ...) is
    added, replacing a column of that name.  Rows without an identifier draw by all their
    columns.  A source without rows, and an empty table, give none.
    """
    if any(w < 0 for w in weights.values()) or sum(weights.values()) > 1 + 1e-9:
        raise ValueError("weights must not be negative or add up to more than 1")
    docs = docs.drop(copy_col)
    names = sorted(weights)
    part = F.coalesce(F.array_position(F.array(*map(F.lit, names)).cast("array<string>"), F.col(source_col)), F.lit(0))
    # At most one row for each named source and one for the others.
    sizes = {r["part"]: r["n"] for r in docs.groupBy(part.cast("int").alias("part")).agg(F.count("*").alias("n")).collect()}
    shares = [max(0.0, 1 - sum(weights.values())), *(weights[n] for n in names)]
    total = sum(sizes.values()) if rows is None else rows

    table = []
    for i, share in enumerate(shares):
        mean = total * share / sizes[i] if i in sizes else 0.0
        parts = max(1, math.ceil(mean / LARGEST_PART))
        table.append(F.struct(F.lit(parts).alias("parts"), F.array(*map(F.lit, poisson_steps(mean / parts))).alias("steps")))
    plan = F.array(*table)[part.cast("int")]

    key = F.when(F.col(id_col).isNull(), F.xxhash64(F.to_json(F.struct(*docs.columns)))).otherwise(F.xxhash64(id_col))
    draws = F.transform(F.sequence(F.lit(1), plan["parts"]), lambda i: _uniform(key, i, F.lit(seed)))
    count = F.aggregate(draws, F.lit(0), lambda n, u: n + F.size(F.filter(plan["steps"], lambda step: step <= u)))
    copies = F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>"))
    order = F.xxhash64(key, F.col(copy_col), F.lit(seed + 1))
    return docs.select("*", F.explode(copies).alias(copy_col)).repartition(order).sortWithinPartitions(order)
