"""Chemicals that a reaction network can turn into each other and back.

These are the strongly connected components of the network.  In each pass every
chemical learns the smallest id that leads to it and the smallest one that it
leads to.  If both are the same, that is its group.  Otherwise only chemicals
with the same pair can still be in one group, and the next pass looks at each
such part on its own, until no part has more than one chemical.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemtab.operators.networks import participants
from chemtab.scratch import Scratch


def _spread(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """``nodes`` after the smallest ids have moved on by one reaction, within each part."""
    near = links.join(nodes, "chemical_id")
    made = F.col("role") == "product"
    across = near.groupBy("reaction_id", "part").agg(
        F.min(F.when(~made, F.col("source"))).alias("_source"), F.min(F.when(made, F.col("target"))).alias("_target"))
    return near.join(across, ["reaction_id", "part"]).groupBy("chemical_id", "part").agg(
        F.min(F.least("source", F.when(made, F.col("_source")))).alias("source"),
        F.min(F.least("target", F.when(~made, F.col("_target")))).alias("target"),
        F.min("source").alias("old_source"), F.min("target").alias("old_target"))


def reaction_cycles(links: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """``chemical_id, group_id, n_chemicals`` for every chemical of a reaction.

    A reaction turns each substrate into each product.  Chemicals that can be
    turned into each other, by any number of reactions, have one ``group_id``,
    the smallest id among them.  All others are groups of their own.
    """
    scratch = scratch or Scratch(links.sparkSession, "reaction_cycles")
    links = scratch.save(participants(links, "substrate").withColumn("role", F.lit("substrate")).union(
        participants(links, "product").withColumn("role", F.lit("product"))), "links")
    chemicals = links.groupBy("chemical_id").agg(F.count_distinct("role").alias("roles"))
    chemicals = scratch.save(chemicals, "chemicals")
    own = F.col("chemical_id")
    # Chemicals that nothing makes or nothing uses can't be part of a circle.
    nodes, left = scratch.save_counting(chemicals.where("roles = 2").select(
        own, F.lit(0).cast("long").alias("part"), own.alias("source"), own.alias("target")), "nodes-0", F.lit(True))
    found, steps = [], 0
    while left:
        links = scratch.save(links.join(nodes, "chemical_id", "left_semi"), f"links-{len(found)}")
        changed = 1
        while changed:
            steps += 1
            nodes, changed = scratch.save_counting(
                _spread(links, nodes.select("chemical_id", "part", "source", "target")), f"nodes-{steps}",
                (F.col("source") < F.col("old_source")) | (F.col("target") < F.col("old_target")))
            scratch.drop(f"nodes-{steps - 1}")
        same = F.col("source") == F.col("target")
        groups = scratch.save(nodes.where(same).select("chemical_id", F.col("source").alias("group_id")), f"found-{len(found)}")
        found.append(f"found-{len(found)}")
        pair = ["part", "source", "target"]
        parts = nodes.where(~same).groupBy(*pair).agg(F.min("chemical_id").alias("next"), F.count("*").alias("n")).where("n > 1")
        steps += 1
        nodes, left = scratch.save_counting(nodes.where(~same).join(scratch.save(parts, f"parts-{len(found)}"), pair).select(
            own, F.col("next").alias("part"), own.alias("source"), own.alias("target")), f"nodes-{steps}", F.lit(True))
    if not found:
        return chemicals.select(own, own.alias("group_id"), F.lit(1).cast("long").alias("n_chemicals"))
    groups = scratch.read(groups.schema, *found)
    sizes = scratch.save(groups.groupBy("group_id").agg(F.count("*").alias("n_chemicals")), "sizes")
    return chemicals.select(own).join(groups.join(sizes, "group_id"), "chemical_id", "left").select(
        own, F.coalesce("group_id", own).alias("group_id"), F.coalesce("n_chemicals", F.lit(1)).alias("n_chemicals"))
