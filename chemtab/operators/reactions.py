"""Reaction-level tables: repository ids, EC numbers and participant lists.

``reaction_links`` holds three kinds of row per reaction: EC numbers
(role ``ec``), substrates and products (a chemical species each).  All five
per-reaction lists are computed in a single aggregation over the links,
grouped by reaction id, after naming the participants with one join to the
species table.  ``collect_set`` is merged map-side, so a reaction with many
links ships one partial set per task.

EC rows carry no chemical id; they are kept out of the species join (a null
join key would send every EC row of the table to one shuffle partition) and
joined back by ``union`` before the aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chemtab.functions.ids import reaction_repo_id
from chemtab.functions.lists import joined_list, sorted_distinct
from chemtab.operators.species import check_mode, named_species

ROLES = ("ec", "substrate", "product")


def reaction_repo_ids(reactions: DataFrame) -> DataFrame:
    """``id, repo_rxn_id``: first of seed, bigg, kegg, metacyc, mnxr."""
    return reactions.select("id", reaction_repo_id().alias("repo_rxn_id"))


def seed_reactions(reactions: DataFrame) -> DataFrame:
    """``id, repo_rxn_id``: reactions with a seed id, named by it."""
    return reactions.where(F.col("seed").isNotNull()) \
        .select("id", F.col("seed").alias("repo_rxn_id"))


def reactions_named(reactions: DataFrame, mode: str = "any",
                    where: Column | None = None) -> DataFrame:
    """Reactions taking part in a rule export, with their repository id.

    ``any`` mode keeps reactions with a seed id and names them by it; ``seed``
    mode keeps every reaction and names it by the fallback chain.  ``where``
    (a condition on the reactions columns) filters further before any join.
    """
    check_mode(mode)
    if where is not None:
        reactions = reactions.where(where)
    return seed_reactions(reactions) if mode == "any" else reaction_repo_ids(reactions)


def links_named(links: DataFrame, species: DataFrame, role: str,
                mode: str = "any") -> DataFrame:
    """``reaction_id, chemical_id, cpd, inchi_key`` for participant links of ``role``.

    Inner join: links whose chemical is not a (named) species are dropped;
    repeated links stay repeated.
    """
    parts = links.where((F.col("role") == role) & F.col("chemical_id").isNotNull()) \
        .select("reaction_id", "chemical_id")
    named = named_species(species, mode)
    return parts.join(named, parts.chemical_id == named.id, "inner") \
        .select("reaction_id", "chemical_id", "cpd", "inchi_key")


def _link_values(links: DataFrame, species: DataFrame, mode: str,
                 roles: Sequence[str]) -> DataFrame:
    """``reaction_id, role, cpd, inchi_key`` rows feeding the per-reaction lists.

    For EC rows ``cpd`` carries the EC number text.
    """
    pieces = []
    if "ec" in roles:
        pieces.append(links.where((F.col("role") == "ec") & F.col("ec_number").isNotNull())
                      .select("reaction_id", "role", F.col("ec_number").alias("cpd"),
                              F.lit(None).cast("string").alias("inchi_key")))
    part_roles = [r for r in roles if r != "ec"]
    if part_roles:
        parts = links.where(F.col("role").isin(*part_roles) & F.col("chemical_id").isNotNull()) \
            .select("reaction_id", "role", "chemical_id")
        named = named_species(species, mode)
        pieces.append(parts.join(named, parts.chemical_id == named.id, "inner")
                      .select("reaction_id", "role", "cpd", "inchi_key"))
    out = pieces[0]
    for piece in pieces[1:]:
        out = out.unionByName(piece)
    return out


def reaction_lists(links: DataFrame, species: DataFrame, mode: str = "any",
                   roles: Sequence[str] = ROLES) -> DataFrame:
    """Per reaction id with links of the given roles: sorted distinct arrays.

    Columns: ``reaction_id`` and, per role, ``ec`` or ``<role>_ids`` and
    ``<role>_inchis`` (arrays of distinct non-null values, sorted).
    """
    check_mode(mode)
    values = _link_values(links, species, mode, roles)
    aggs = []
    for role in roles:
        picked = F.col("role") == role
        if role == "ec":
            aggs.append(sorted_distinct(F.when(picked, F.col("cpd"))).alias("ec"))
        else:
            aggs.append(sorted_distinct(F.when(picked, F.col("cpd"))).alias(f"{role}_ids"))
            aggs.append(sorted_distinct(F.when(picked, F.col("inchi_key")))
                        .alias(f"{role}_inchis"))
    return values.groupBy("reaction_id").agg(*aggs)


def _with_lists(base: DataFrame, lists: DataFrame, out: Sequence[tuple[str, str]]) -> DataFrame:
    """Left join ``base`` (column ``id``) with ``lists`` and render the arrays as text."""
    joined = base.join(lists, base.id == lists.reaction_id, "left")
    return joined.select(*[c for c in base.columns],
                         *[joined_list(F.col(src)).alias(dst) for src, dst in out])


def reaction_ec(reactions: DataFrame, links: DataFrame, mode: str = "any") -> DataFrame:
    """``id, repo_rxn_id, ec_numbers`` per reaction (any mode: with a seed id)."""
    base = reactions_named(reactions, mode)
    lists = reaction_lists(links, None, mode, roles=("ec",))
    return _with_lists(base, lists, [("ec", "ec_numbers")])


def reaction_substrate_lists(reactions: DataFrame, links: DataFrame, species: DataFrame,
                             mode: str = "any") -> DataFrame:
    """``id, substrate_ids, substrate_inchi_keys`` per reaction."""
    base = reactions_named(reactions, mode).select("id")
    lists = reaction_lists(links, species, mode, roles=("substrate",))
    return _with_lists(base, lists, [("substrate_ids", "substrate_ids"),
                                     ("substrate_inchis", "substrate_inchi_keys")])


def reaction_product_lists(reactions: DataFrame, links: DataFrame, species: DataFrame,
                           mode: str = "any") -> DataFrame:
    """``id, product_ids, product_inchi_keys`` per reaction."""
    base = reactions_named(reactions, mode).select("id")
    lists = reaction_lists(links, species, mode, roles=("product",))
    return _with_lists(base, lists, [("product_ids", "product_ids"),
                                     ("product_inchis", "product_inchi_keys")])


REACTION_INFO_LISTS = [("ec", "ec_numbers"),
                       ("substrate_ids", "rxn_substrate_ids"),
                       ("substrate_inchis", "rxn_substrate_inchis"),
                       ("product_ids", "rxn_product_ids"),
                       ("product_inchis", "rxn_product_inchis")]


def reaction_info(reactions: DataFrame, links: DataFrame, species: DataFrame,
                  mode: str = "any", where: Column | None = None) -> DataFrame:
    """One row per reaction of the export: id, repository id and the five lists.

    Columns: ``id, repo_rxn_id, ec_numbers, rxn_substrate_ids,
    rxn_substrate_inchis, rxn_product_ids, rxn_product_inchis``.  Reactions
    without links of some role get null for those lists.
    """
    base = reactions_named(reactions, mode, where)
    lists = reaction_lists(links, species, mode)
    return _with_lists(base, lists, REACTION_INFO_LISTS)
