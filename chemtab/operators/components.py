"""Connected components of a graph given as a table of edges.

Large-star and small-star steps alternate: every node's neighbours are hung
on the smallest node known near it, until each component is a star around its
smallest node.  A step is one aggregation with map-side combining and one
join; the minima are written before the join, so that adaptive execution can
split a node that has a large share of all edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemtab.scratch import Scratch

# Edges in one partition of the tables that the steps write.
EDGES_PER_PARTITION = 1_000_000


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
                 .first())


def connected_components(edges: DataFrame, scratch: Scratch, name: str = "stars") -> DataFrame:
    """``(node, component)`` for every node of ``edges(a long, b long)``.

    The component is named by its smallest node.  Self-loops and repeated
    edges in either direction do no harm.  Nodes without an edge have no row.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    parts = 1 + edges.count() // EDGES_PER_PARTITION

    def save(df: DataFrame, step: str) -> DataFrame:
        return scratch.save(df.coalesce(parts), step)

    now = save(edges.where("a <> b").select(low.alias("a"), high.alias("b")).distinct(),
                       f"{name}-0")
    state, turn = _state(now), 0
    while state[0]:
        turn += 1
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = save(both.groupBy("a").agg(F.min("b").alias("m"))
                            .select("a", F.least("a", "m").alias("m")), f"{name}-near-{turn}")
        large = save(both.where("b > a").join(near, "a")
                             .select(F.col("m").alias("a"), "b").distinct(), f"{name}-large-{turn}")
        least = save(large.groupBy("b").agg(F.min("a").alias("m")), f"{name}-least-{turn}")
        small = large.join(least, "b").select(F.col("m").alias("a"), F.col("a").alias("b")) \
            .where("a <> b").union(least.select(F.col("m").alias("a"), "b")).distinct()
        after = save(small, f"{name}-{turn}")
        scratch.drop(f"{name}-{turn - 1}", f"{name}-near-{turn}", f"{name}-large-{turn}",
                     f"{name}-least-{turn}")
        before, state, now = state, _state(after), after
        if state == before:
            break
    return now.select(F.col("b").alias("node"), F.col("a").alias("component")) \
        .union(now.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
