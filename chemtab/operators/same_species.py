"""Chemical species that are the same compound under different ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemtab.operators.components import connected_components
from chemtab.scratch import Scratch

NAMES = ("seed", "bigg", "kegg", "metacyc", "mnxm", "inchi_key")


def species_merge(species: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """``id, group_id, n_species``: species joined by shared texts in the same column.

    A text links each of its species to the smallest id among them, so one that
    a large share of all species has makes one link per species.  Groups are
    the connected components of these links, named by their smallest id.  Null
    and empty texts link nothing; texts are compared exactly.
    """
    scratch = scratch or Scratch(species.sparkSession, "species_merge")
    # Texts are compared in full; each column's number keeps its texts apart.
    named = scratch.save(species.select("id", F.posexplode(F.array(*NAMES)).alias("kind", "name"))
                         .where("name <> ''"), "named")
    least = scratch.save(named.groupBy("kind", "name").agg(F.min("id").alias("first"), F.count("*").alias("n"))
                         .where("n > 1"), "least")
    links = named.join(least, ["kind", "name"]).where("id <> first") \
        .select(F.col("id").alias("a"), F.col("first").alias("b")).distinct()
    groups = scratch.save(connected_components(scratch.save(links, "links"), scratch), "groups")
    sizes = groups.groupBy("component").agg(F.count("*").alias("n_species"))
    merged = groups.join(scratch.save(sizes, "sizes"), "component") \
        .select(F.col("node").alias("id"), F.col("component").alias("group_id"), "n_species")
    return species.select("id").join(merged, "id", "left").select(
        "id", F.coalesce("group_id", "id").alias("group_id"), F.coalesce("n_species", F.lit(1)).alias("n_species"))
