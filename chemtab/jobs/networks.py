"""Jobs over the reaction network and the species register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chemtab.operators import cycles as cy
from chemtab.operators import networks as nw
from chemtab.operators import same_species as ss
from chemtab.operators import score_profile as pr
from chemtab.operators import similar_reactions as sr
from chemtab.plans.rules_export import DEFAULT_DIAMETER
from chemtab.session import fresh_work_dir
from chemtab.sources.tables import read_table


def compound_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every chemical the network can make from what it must be fed, with its round."""
    return nw.compound_scope(read_table(spark, data_dir, "reaction_links"))


def best_retro_routes(spark: SparkSession, data_dir: str, diameter: int = DEFAULT_DIAMETER) -> DataFrame:
    """The best-scoring way to take each chemical apart into building blocks."""
    return nw.best_retro_routes(*(read_table(spark, data_dir, t) for t in ("rules", "rule_products")), diameter)


def species_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Species that are one compound under different ids, with an id per group."""
    return ss.species_merge(read_table(spark, data_dir, "chemical_species"))


def similar_reactions(spark: SparkSession, data_dir: str, least: float = 0.8) -> DataFrame:
    """Reactions whose chemicals are nearly those of others, with the most similar one."""
    return sr.similar_reactions(read_table(spark, data_dir, "reaction_links"), least)


def score_profile(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score quantiles, rules and reactions per enzyme class and diameter, and over all diameters.

    The summaries are written with one folder per diameter, to which later
    diameters can be added.
    """
    path = out_dir or fresh_work_dir(spark, "score_summaries")
    summaries = pr.score_summaries(*(read_table(spark, data_dir, t) for t in ("rules", "reaction_links")))
    summaries.write.partitionBy("diameter").parquet(path)
    return pr.score_profile(spark.read.schema(summaries.schema).parquet(path))


def reaction_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of chemicals that the network can turn into each other and back."""
    return cy.reaction_cycles(read_table(spark, data_dir, "reaction_links"))
