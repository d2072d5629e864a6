"""Connected components of an edge list, as iterated DataFrame joins.

Every vertex hands its neighbours on to the smallest vertex it knows, first its
larger neighbours and then its smaller ones, until each component is a star
around its smallest vertex.  Long chains fold up in a number of rounds that
grows with the logarithm of their length, whatever the order of their ids.
Each round is checkpointed to the shared checkpoint folder, so lineage stays
short and a lost executor only costs the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _hand_on(links: DataFrame) -> DataFrame:
    """For links (u, v): every v, and u itself, linked to the smallest of them."""
    least = links.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("least"))
    return links.join(least, "u")


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(vertex, component)`` for every vertex of ``edges``; the component is its
    smallest vertex id.  Self-loops are allowed; null ends are ignored."""
    ends = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where(
        F.col("u").isNotNull() & F.col("v").isNotNull()).checkpoint()
    links, state = ends.where("u != v").distinct(), None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _hand_on(both).where("v > u").select(
            F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        small = _hand_on(large)
        links = (small.where("v != least").select(F.col("v").alias("u"), F.col("least").alias("v"))
                 .unionByName(small.select("u", F.col("least").alias("v")))
                 .distinct().checkpoint())
        before, state = state, links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or not state[0]:
            break
    return (links.unionByName(links.select(F.col("v").alias("u"), "v"))
            .unionByName(ends.where("u = v"))
            .groupBy(F.col("u").alias("vertex")).agg(F.min("v").alias("component")))
