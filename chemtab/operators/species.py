"""Naming of chemical species.

Two naming modes exist for compounds:

* ``any``: the first id present among seed, bigg, kegg, metacyc, mnxm;
* ``seed``: the seed id only; species without one are not named at all and
  drop out of every inner join that names them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemtab.functions.ids import compound_repo_id

MODES = ("any", "seed")


def check_mode(mode: str) -> None:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")


def named_species(species: DataFrame, mode: str = "any") -> DataFrame:
    """``id, inchi_key, cpd``: each species with its id in the given mode."""
    check_mode(mode)
    if mode == "seed":
        return species.where(F.col("seed").isNotNull()) \
            .select("id", "inchi_key", F.col("seed").alias("cpd"))
    return species.select("id", "inchi_key", compound_repo_id().alias("cpd"))


def compound_repo_ids(species: DataFrame) -> DataFrame:
    """``id, inchi_key, repo_cpd_id`` for every species (any mode)."""
    return named_species(species, "any").withColumnRenamed("cpd", "repo_cpd_id")


def seed_compounds(species: DataFrame) -> DataFrame:
    """``id, inchi_key, repo_cpd_id`` for species that carry a seed id."""
    return named_species(species, "seed").withColumnRenamed("cpd", "repo_cpd_id")


def species_distinct(species: DataFrame, mode: str = "any") -> DataFrame:
    """Distinct ``chem_sp_id, inchi_key, cpd_id`` triples naming reaction participants."""
    return named_species(species, mode).select(
        F.col("id").alias("chem_sp_id"), "inchi_key", F.col("cpd").alias("cpd_id")).distinct()
