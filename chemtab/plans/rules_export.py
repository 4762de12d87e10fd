"""Rule-per-row export.

One row per rule of a diameter, fully described: template, substrate and
products named by repository id, stoichiometries, the reaction's EC numbers
and its substrate and product id / InChIKey lists, a product placeholder and
a readable rule name.  Two modes:

* ``any``  (default): compounds named by the first id present of five
  repositories; reactions by their seed id, and only reactions whose seed id
  starts with ``rxn`` (ASCII case ignored) are exported;
* ``seed``: compounds named by seed id only (others drop out); reactions by
  the first id present; no prefix filter, so rules without reaction info stay
  with null reaction columns.

Plan shape, chosen for large inputs: rules are filtered by diameter at the
scan, then joined in turn to the substrate names (shuffle on substrate id),
the product groups (shuffle on the four rule keys; the groups are aggregated
from the product rows first), the reaction info (shuffle on reaction id; the
five reaction lists come from one aggregation) and, last, the long template
text (shuffle on template id).  Joining the wide text last keeps it out of
every earlier shuffle; by a hash join, so that the rules of a very common
template, wide by then, needn't be sorted.  Hot reactions, templates and species are handled by
adaptive execution, which splits oversized join partitions at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemtab.functions.lists import joined_list
from chemtab.functions.text import (products_placeholder, rule_name, starts_with_rxn,
                                    unwrap_products)
from chemtab.operators.joins import HOT_KEY_ROWS, split_hot_join
from chemtab.operators.reactions import reaction_info, reactions_named
from chemtab.operators.rules import rule_product_groups, rules_of_diameter
from chemtab.operators.species import check_mode, named_species
from chemtab.plans.ordering import first_rows, numbered_rows
from chemtab.schemas import RULE_EXPORT_COLUMNS, RULE_KEY

DEFAULT_DIAMETER = 16
# Order that makes a capped export deterministic.
LIMIT_ORDER = ("reaction_id", "rule_substrate_id", "direction", "isStereo", "score",
               "SMARTS", "Name")


def _rules_core(tables: dict[str, DataFrame], diameter: int | None, mode: str) -> DataFrame:
    """Rules with substrate name, product lists and totals (no reaction info yet)."""
    species = tables["chemical_species"]
    rules = rules_of_diameter(tables["rules"], diameter) \
        .select("reaction_id", "substrate_id", "smarts_id", "diameter", "direction",
                "isStereo", "score")
    if mode == "any":
        # Rules of other reactions are never exported; they leave before anything is joined to them.
        exported = reactions_named(tables["reactions"], mode, starts_with_rxn("seed"))
        rules = rules.join(exported.select(F.col("id").alias("reaction_id")).hint("shuffle_hash"), "reaction_id", "left_semi")
    named = named_species(species, mode)
    with_cpd = rules.join(named.select("id", "cpd").hint("shuffle_hash"), rules.substrate_id == named.id, "inner") \
        .drop("id").withColumnRenamed("cpd", "rule_substrate_cpd")
    groups = rule_product_groups(tables["rule_products"], species, mode, diameter).select(
        *RULE_KEY,
        joined_list(F.transform("products", lambda p: p["repo_prod_id"])).alias("rule_prod_ids"),
        joined_list(F.transform("products", lambda p: p["stochiometry"]))
        .alias("rule_prod_stoichios"),
        "total_stoichios")
    return with_cpd.join(groups, list(RULE_KEY), "inner")


def rules_detail(tables: dict[str, DataFrame], diameter: int | None = DEFAULT_DIAMETER,
                 mode: str = "any", hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """The export's rows with every column, plus ``raw_smarts`` and ``total_stoichios``.

    ``diameter=None`` covers every diameter at once (each product row counts
    only for rules of its own diameter).  Reactions with more than
    ``hot_key_rows`` rules are spread over several tasks when the rules meet
    the reaction info (see :func:`chemtab.operators.joins.split_hot_join`):
    that join's other side is an aggregation output, which adaptive execution
    cannot split.
    """
    check_mode(mode)
    core = _rules_core(tables, diameter, mode)
    where = starts_with_rxn("seed") if mode == "any" else None
    info = reaction_info(tables["reactions"], tables["reaction_links"],
                         tables["chemical_species"], mode, where)
    how = "inner" if mode == "any" else "left"
    with_info = split_hot_join(core, info, "reaction_id", "id", how,
                               rows_per_bucket=hot_key_rows,
                               key_source=rules_of_diameter(tables["rules"], diameter)) \
        .drop("id")
    smarts = tables["smarts"].hint("shuffle_hash")
    full = with_info.join(smarts, with_info.smarts_id == smarts.id, "inner")
    return full.select(
        "reaction_id", "repo_rxn_id", "ec_numbers",
        F.col("substrate_id").alias("rule_substrate_id"), "rule_substrate_cpd",
        "direction", "diameter", "isStereo", "score",
        unwrap_products("smarts_string", "total_stoichios").alias("SMARTS"),
        F.lit("Any").alias("Reactants"), "rule_prod_ids", "rule_prod_stoichios",
        "rxn_substrate_ids", "rxn_substrate_inchis", "rxn_product_ids", "rxn_product_inchis",
        products_placeholder("total_stoichios").alias("Products"),
        rule_name("reaction_id", "repo_rxn_id", "rule_substrate_cpd", "diameter",
                  "direction", "isStereo").alias("Name"),
        F.col("smarts_string").alias("raw_smarts"), "total_stoichios",
    )


def rules_table(tables: dict[str, DataFrame], diameter: int | None = DEFAULT_DIAMETER,
                mode: str = "any", limit: int = 0,
                hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """The rule export as a DataFrame with the 19 export columns.

    ``limit > 0`` keeps the first ``limit`` rows in :data:`LIMIT_ORDER`
    (nulls first), cut from a sorted, written table (see
    :mod:`chemtab.plans.ordering`).
    """
    out = rules_detail(tables, diameter, mode, hot_key_rows).select(*RULE_EXPORT_COLUMNS)
    return first_rows(out, [F.col(c).asc_nulls_first() for c in LIMIT_ORDER], limit)


def rules_numbered(tables: dict[str, DataFrame],
                   diameter: int | None = DEFAULT_DIAMETER) -> DataFrame:
    """The any-mode export with ``row_no``, each row's place in :data:`LIMIT_ORDER`.

    Places are counted per diameter.  The rows up to place N are the export
    capped at N.
    """
    return numbered_rows(rules_table(tables, diameter), [F.col(c).asc_nulls_first() for c in LIMIT_ORDER],
                         within="diameter")


def rules_point_lookup(tables: dict[str, DataFrame], repo_rxn_id: str, substrate_cpd: str,
                       diameter: int | None = DEFAULT_DIAMETER, mode: str = "any") -> DataFrame:
    """Export rows of one reaction repository id and one substrate compound id.

    Exact text comparison.  The two names are turned into ids first, and
    rules, products and links are reduced to those ids before anything is
    joined or aggregated.
    """
    def only(table: str, **ids: DataFrame) -> DataFrame:
        rows = tables[table]
        for column, wanted in ids.items():
            rows = rows.join(wanted.select(F.col("id").alias(column)), column, "left_semi")
        return rows.select(*tables[table].columns)

    reaction = reactions_named(tables["reactions"], mode).where(F.col("repo_rxn_id") == repo_rxn_id)
    compound = named_species(tables["chemical_species"], mode).where(F.col("cpd") == substrate_cpd)
    reduced = tables | {
        "reactions": only("reactions", id=reaction), "reaction_links": only("reaction_links", reaction_id=reaction),
        "rules": only("rules", reaction_id=reaction, substrate_id=compound),
        "rule_products": only("rule_products", reaction_id=reaction, substrate_id=compound)}
    return rules_table(reduced, diameter, mode)


def rules_prefix_filter(rules: DataFrame, reactions: DataFrame,
                        diameter: int | None = DEFAULT_DIAMETER) -> DataFrame:
    """Rules of a diameter whose reaction's seed id starts with 'rxn' (any case)."""
    picked = rules_of_diameter(rules, diameter).select("reaction_id", "substrate_id",
                                                        "diameter")
    rxn = reactions_named(reactions, "any", starts_with_rxn("seed"))
    return picked.join(rxn, picked.reaction_id == rxn.id, "inner") \
        .select("reaction_id", "substrate_id", "diameter", "repo_rxn_id")


DROP_REASONS = ("no_template", "no_substrate", "no_products", "no_reaction",
                "reaction_prefix")


def rules_dropped_report(tables: dict[str, DataFrame],
                         diameter: int | None = DEFAULT_DIAMETER) -> DataFrame:
    """Rules of a diameter that the any-mode export drops, with the first reason.

    Each check is a left join of the rules to a set that is unique on its
    join key, so no rule row is multiplied; the flags give the first failing
    reason in the order of :data:`DROP_REASONS`.  Rows here plus the export's
    rows are exactly the rules of the diameter.

    The rules are read once.  The template, species and reaction checks join
    the id columns of those tables as they are: small ones are broadcast, and
    in a shuffle join adaptive execution can split a template or reaction with
    a large share of the rules.  The product check uses the distinct keys of
    the product rows, of which no rule key has many.
    """
    rules = rules_of_diameter(tables["rules"], diameter) \
        .select("reaction_id", "substrate_id", "smarts_id", "diameter", "isStereo")
    def ids(table: str, key: str, flag: str) -> DataFrame:
        return tables[table].select(F.col("id").alias(key), F.lit(True).alias(flag))

    species = tables["chemical_species"].select(F.col("id").alias("_s_id"))
    products = tables["rule_products"]
    if diameter is not None:
        products = products.where(F.col("diameter") == F.lit(diameter))
    prod_keys = products.join(species, products.product_id == species._s_id, "left_semi") \
        .select(*RULE_KEY).distinct().withColumn("_has_products", F.lit(True))
    seeds = tables["reactions"].select(F.col("id").alias("reaction_id"),
                                       F.col("seed").alias("_seed"))
    flagged = rules \
        .join(ids("smarts", "smarts_id", "_template"), "smarts_id", "left") \
        .join(ids("chemical_species", "substrate_id", "_substrate"), "substrate_id", "left") \
        .join(prod_keys, list(RULE_KEY), "left") \
        .join(seeds, "reaction_id", "left")
    reason = F.when(F.col("_template").isNull(), F.lit("no_template")) \
        .when(F.col("_substrate").isNull(), F.lit("no_substrate")) \
        .when(F.col("_has_products").isNull(), F.lit("no_products")) \
        .when(F.col("_seed").isNull(), F.lit("no_reaction")) \
        .when(~starts_with_rxn("_seed"), F.lit("reaction_prefix"))
    return flagged.select("reaction_id", "substrate_id", "smarts_id", "isStereo",
                          reason.alias("reason")).where(F.col("reason").isNotNull())
