"""Reactions with nearly the same chemicals.

Reactions with equal sets of chemicals are one set with a count, so copies are
never paired with each other.  Two sets that are alike to a share ``least``
have one of their first few chemicals in common when both are sorted from rare
to frequent, so only sets that share such a chemical are compared.  A chemical
that nearly all reactions have comes last and joins nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemtab.operators.networks import participants
from chemtab.scratch import Scratch


def similar_reactions(links: DataFrame, least: float = 0.8, scratch: Scratch | None = None) -> DataFrame:
    """``reaction_id, n_alike, best_id, similarity`` of the reactions that are alike to another.

    The similarity is the number of shared chemicals divided by the number of
    different ones of both, whichever side they are on; ``least`` and more is
    alike.  ``best_id`` is the most similar other reaction, in a tie the one
    with the smallest id.
    """
    scratch = scratch or Scratch(links.sparkSession, "similar_reactions")
    members = scratch.save(participants(links, "substrate").union(participants(links, "product")).distinct(), "members")
    common = members.groupBy("chemical_id").agg(F.count("*").alias("uses"))
    chemicals = F.transform(F.array_sort(F.collect_list(F.struct("uses", "chemical_id"))), lambda c: c["chemical_id"])
    sets = members.join(scratch.save(common, "common"), "chemical_id").groupBy("reaction_id").agg(chemicals.alias("chemicals"))
    sets = scratch.save(sets, "sets")
    # Of each set: how many reactions have it, the smallest id, and the smallest but one.
    distinct = sets.groupBy("chemicals").agg(F.count("*").alias("copies"), F.min("reaction_id").alias("first"))
    others = sets.join(distinct.where("copies > 1"), "chemicals").where("reaction_id <> first") \
        .groupBy("first").agg(F.min("reaction_id").alias("second"))
    distinct = scratch.save(distinct.join(others, "first", "left"), "distinct")

    shared_at_least = F.ceil(F.size("chemicals") * F.lit(least) - 1e-9)
    keyed = scratch.save(distinct.select("first", "copies", "chemicals", F.explode(F.slice(
        "chemicals", F.lit(1), (F.size("chemicals") - shared_at_least + 1).cast("int"))).alias("key")), "keyed")
    a, b = keyed.alias("a"), keyed.alias("b")
    size_a, size_b = F.size("a.chemicals"), F.size("b.chemicals")
    shared = F.size(F.array_intersect("a.chemicals", "b.chemicals"))
    pairs = a.join(b, F.col("a.key") == F.col("b.key")).where(
        (F.col("a.first") < F.col("b.first")) & (F.least(size_a, size_b) >= F.greatest(size_a, size_b) * least - 1e-9)) \
        .select(F.struct("a.first", "a.copies").alias("a"), F.struct("b.first", "b.copies").alias("b"),
                (shared / (size_a + size_b - shared)).alias("similarity")) \
        .where(F.col("similarity") >= least).distinct()
    pairs = scratch.save(pairs, "pairs")
    both = pairs.select("a", "b", "similarity").union(pairs.select("b", "a", "similarity"))
    near = both.groupBy(F.col("a.first").alias("first")).agg(
        F.sum("b.copies").alias("near"), F.max(F.struct("similarity", -F.col("b.first"))).alias("best"))
    known = distinct.join(near, "first", "left").where("copies > 1 or near > 0").select(
        "chemicals", "first", "second", "copies", F.coalesce("near", F.lit(0)).alias("near"), "best.*")
    known = known.toDF("chemicals", "first", "second", "copies", "near", "similarity", "best")
    copied = F.col("copies") > 1
    return sets.join(scratch.save(known, "known"), "chemicals").select(
        "reaction_id", (F.col("copies") - 1 + F.col("near")).alias("n_alike"),
        F.when(copied & (F.col("reaction_id") == F.col("first")), F.col("second")).when(copied, F.col("first"))
        .otherwise(-F.col("best")).alias("best_id"),
        F.when(copied, 1.0).otherwise(F.col("similarity")).alias("similarity"))
