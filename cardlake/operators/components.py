"""Connected components of an undirected graph with the alternating large-star and
small-star rounds of Kiveris et al., "Connected Components in MapReduce and Beyond"
(SoCC 2014).  Each round is a grouped minimum and a join; the number of rounds
grows with the logarithm of the component size.  Lineage is cut after each round
with a reliable checkpoint so long runs survive executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.session import shared_dir


def _both_directions(edges: DataFrame) -> DataFrame:
    e = edges.select("u", "v").where(F.col("u") != F.col("v"))
    return e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    # Every neighbour larger than u links to the smallest of u and its neighbours.
    m = e.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = e.join(m, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _both_directions(out)


def _small_star(e: DataFrame) -> DataFrame:
    # u and its neighbours not larger than u link to the smallest of them.
    low = e.where(F.col("v") <= F.col("u"))
    m = low.groupBy("u").agg(F.min("v").alias("m"))
    linked = low.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = m.select("u", F.col("m").alias("v"))
    return _both_directions(linked.unionByName(own))


def connected_components(edges: DataFrame, checkpoint: bool = True) -> DataFrame:
    """``node, component`` for every node on an edge; a component is named by its smallest node.

    ``edges`` has columns ``u`` and ``v`` of one orderable type; self loops are ignored.
    Rounds repeat until a large-star and small-star pair changes no edge.
    """
    if checkpoint:
        shared_dir(edges.sparkSession)
    e, before = _both_directions(edges), None
    while True:
        if checkpoint:
            e = e.checkpoint()
        # Edges are distinct, so their number and the XOR of their hashes tell whether a round changed any.
        now = e.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            break
        e, before = _small_star(_large_star(e)), now
    m = e.groupBy("u").agg(F.min("v").alias("m"))
    return m.select(F.col("u").alias("node"), F.least("u", "m").alias("component"))
