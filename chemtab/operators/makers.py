"""Reactions that explain why a compound is excreted.

Compounds and the reactions' chemicals are told apart by InChIKey alone.  A
reaction is held once, with the conditions in which one of its substrates is
taken up; a compound's makers are counted before anything is repeated per
condition, so one that a tenth of all reactions make stays a few counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemtab.operators.networks import participants
from chemtab.scratch import Scratch


def excretion_explained(cells: DataFrame, compounds: DataFrame, species: DataFrame, links: DataFrame,
                        scratch: Scratch | None = None) -> DataFrame:
    """``env_org_proj_id, compound_id, n_makers, n_explained`` for every excreted compound.

    ``cells`` is the long matrix and ``compounds`` has ``id`` and
    ``inchi_key``.  ``n_makers`` are the reactions with a product of the
    compound's key, ``n_explained`` those of them with a substrate whose key
    belongs to a compound that is taken up in the same condition.  Null and
    empty keys match nothing.
    """
    scratch = scratch or Scratch(cells.sparkSession, "excretion_explained")
    keyed = compounds.select(F.col("id").alias("compound_id"), F.expr("nullif(inchi_key, '')").alias("key"))
    moved = scratch.save(cells.where(F.col("action").isin("E", "I")).join(keyed, "compound_id")
                         .select("compound_id", "env_org_proj_id", "action", "key"), "moved")
    names = species.where("inchi_key <> ''").select(F.col("id").alias("chemical_id"), F.col("inchi_key").alias("key"))

    def keys(role: str) -> DataFrame:
        return participants(links, role).join(names, "chemical_id").select("reaction_id", "key").distinct()

    def conditions(action: str, name: str) -> DataFrame:
        """Per key, the conditions in which a compound with it is moved; there are few conditions."""
        return scratch.save(moved.where((F.col("action") == action) & F.col("key").isNotNull()).groupBy("key")
                            .agg(F.collect_set("env_org_proj_id").alias(name)), name)

    fed = scratch.save(keys("substrate"), "substrates").join(conditions("I", "taken_up"), "key").groupBy("reaction_id") \
        .agg(F.array_distinct(F.flatten(F.collect_set("taken_up"))).alias("fed"))
    makers = scratch.save(keys("product").join(scratch.save(fed, "fed"), "reaction_id", "left"), "makers")
    made = makers.join(conditions("E", "excreted"), "key")
    counts = made.groupBy("key").agg(F.count("*").alias("n_makers"))
    explained = made.select("key", F.explode(F.array_intersect("excreted", "fed")).alias("env_org_proj_id")) \
        .groupBy("key", "env_org_proj_id").agg(F.count("*").alias("n_explained"))
    # Compounds without a key match nothing; keys of their own keep them from meeting in one task.
    alone = F.concat(F.lit("\t"), F.col("compound_id").cast("string"))
    return moved.where("action = 'E'").withColumn("key", F.coalesce("key", alone)).join(scratch.save(counts, "counts"), "key", "left") \
        .join(scratch.save(explained, "explained"), ["key", "env_org_proj_id"], "left").select(
            "env_org_proj_id", "compound_id", F.coalesce("n_makers", F.lit(0)).alias("n_makers"),
            F.coalesce("n_explained", F.lit(0)).alias("n_explained"))
