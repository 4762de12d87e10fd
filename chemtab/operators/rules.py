"""Rule-level operators: templates, substrates and aggregated products.

A rule is identified for its products by (reaction_id, substrate_id,
diameter, isStereo); direction is not part of that key, so both directions
of a rule get the same products.  Equality joins never match null keys, so a
rule with a null stereo flag has no products.

Product groups are small (a few rows per key), but the product species are
skewed: one small ubiquitous species is the product of a large share of all
rows.  The species join is therefore a shuffled hash join on the product id: a
task holds its share of the species and lets the product rows pass by unsorted,
so the memory it takes doesn't grow with the busiest species.  It is never a
broadcast, as the species table grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chemtab.functions.lists import joined_list
from chemtab.functions.text import products_placeholder
from chemtab.operators.species import named_species
from chemtab.schemas import RULE_KEY


def rules_of_diameter(rules: DataFrame, diameter: int | None) -> DataFrame:
    """Rules of one diameter (all rules for ``None``); the filter reaches the scan."""
    if diameter is None:
        return rules.where(F.col("diameter").isNotNull())
    return rules.where(F.col("diameter") == F.lit(diameter))


def rule_smarts(rules: DataFrame, smarts: DataFrame) -> DataFrame:
    """Each rule with the text of its template (inner join on smarts_id)."""
    joined = rules.join(smarts, rules.smarts_id == smarts.id, "inner")
    return joined.select("reaction_id", "substrate_id", "smarts_id", "diameter", "direction",
                         "isStereo", "score", "smarts_string")


def rule_substrate(rules: DataFrame, species: DataFrame, mode: str = "any") -> DataFrame:
    """Each rule with the repository id of its substrate (inner join)."""
    named = named_species(species, mode)
    joined = rules.join(named, rules.substrate_id == named.id, "inner")
    return joined.select("reaction_id", "substrate_id", "diameter", "isStereo",
                         F.col("cpd").alias("rule_substrate_cpd"))


def rule_products_named(rule_products: DataFrame, species: DataFrame,
                        mode: str = "any") -> DataFrame:
    """Each product row with the repository id of its product (inner join)."""
    named = named_species(species, mode)
    joined = rule_products.join(named.hint("shuffle_hash"), rule_products.product_id == named.id, "inner")
    return joined.select(*RULE_KEY, "product_id", "stochiometry",
                         F.col("cpd").alias("repo_prod_id"))


def _diameters_together(product_rows: DataFrame) -> DataFrame:
    """Product rows partitioned by their rule key without the diameter.

    A rule tends to have the same products at every diameter.  Such rows take
    little room in a shuffle when they stay side by side.  The number of
    partitions is given, because partitions merged by their compressed size
    would leave a task with several times the rows to sort.
    """
    partitions = int(product_rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return product_rows.repartition(partitions, *[key for key in RULE_KEY if key != "diameter"])


def rule_product_groups(rule_products: DataFrame, species: DataFrame, mode: str = "any",
                        diameter: int | None = None, diameters_together: bool = False) -> DataFrame:
    """Per rule key: the sorted product array and the total stoichiometry.

    ``products`` is ``array<struct<product_id, repo_prod_id, stochiometry>>``
    sorted by product id, then stoichiometry with nulls first; one element per
    product row (repeats kept).  ``total_stoichios`` is the sum of the
    non-null stoichiometries, null when all are null.  Only product rows whose
    product is a named species take part; keys left without such a row are
    absent.

    A rule key has a few product rows, so a map-side partial aggregation of
    the lists would copy every row and then fall back to sorting them; a
    window over the rule key instead sorts the shuffled rows once and keeps
    the first row of each key.  The result is partitioned by the rule key,
    ready for the join to the rules.  With ``diameters_together`` all
    diameters of a rule share a partition instead, which shuffles less where
    no such join follows.
    """
    rows = rule_products if diameter is None else rule_products.where(
        F.col("diameter") == F.lit(diameter))
    named = rule_products_named(rows, species, mode)
    if diameters_together:
        named = _diameters_together(named)
    in_order = Window.partitionBy(*RULE_KEY) \
        .orderBy("product_id", F.col("stochiometry").asc_nulls_first())
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = named.select(
        *RULE_KEY,
        F.array_sort(F.collect_list(F.struct("product_id", "repo_prod_id", "stochiometry"))
                     .over(whole)).alias("products"),
        F.sum("stochiometry").over(whole).alias("total_stoichios"),
        F.row_number().over(in_order).alias("_first"))
    return ranked.where(F.col("_first") == 1).drop("_first")


def rule_product_lists(rule_products: DataFrame, species: DataFrame, mode: str = "any",
                       diameter: int | None = None, diameters_together: bool = False) -> DataFrame:
    """Per rule key: comma lists of product ids and stoichiometries, and their total.

    A null product id shortens the id list but not the stoichiometry list.
    ``diameters_together`` is that of :func:`rule_product_groups`.
    """
    groups = rule_product_groups(rule_products, species, mode, diameter, diameters_together)
    return groups.select(
        *RULE_KEY,
        joined_list(F.transform("products", lambda p: p["repo_prod_id"])).alias("rule_prod_ids"),
        joined_list(F.transform("products", lambda p: p["stochiometry"]))
        .alias("rule_prod_stoichios"),
        "total_stoichios")


def rule_product_pairs(rule_products: DataFrame, species: DataFrame, mode: str = "any",
                       diameter: int | None = None, diameters_together: bool = False) -> DataFrame:
    """Per rule key: aligned (product id, repository id, stoichiometry) pairs.

    ``diameters_together`` is that of :func:`rule_product_groups`.
    """
    groups = rule_product_groups(rule_products, species, mode, diameter, diameters_together)
    return groups.select(*RULE_KEY, "products",
                         F.size("products").alias("n_products"), "total_stoichios")


def product_placeholder(rule_products: DataFrame, species: DataFrame, diameter: int,
                        mode: str = "any") -> DataFrame:
    """Per rule key of a diameter: total and ``Products`` ('Any' per product unit)."""
    groups = rule_product_groups(rule_products, species, mode, diameter)
    return groups.select(*RULE_KEY, F.col("total_stoichios").alias("total"),
                         products_placeholder("total_stoichios").alias("Products"))


def rules_by_diameter(rules: DataFrame, smarts: DataFrame, species: DataFrame,
                      diameter: int | None, mode: str = "any") -> DataFrame:
    """Rules of a diameter with their template text and substrate repository id.

    The template text is long, so it is joined last.
    """
    picked = rules_of_diameter(rules, diameter)
    named = named_species(species, mode)
    with_cpd = picked.join(named, picked.substrate_id == named.id, "inner") \
        .select("reaction_id", "substrate_id", "smarts_id", "direction", "diameter",
                "isStereo", "score", F.col("cpd").alias("rule_substrate_cpd"))
    with_smarts = with_cpd.join(smarts, with_cpd.smarts_id == smarts.id, "inner")
    return with_smarts.select("reaction_id", "substrate_id", "direction", "diameter",
                              "isStereo", "score", F.col("smarts_string").alias("SMARTS"),
                              "rule_substrate_cpd")


def rule_with_products(rules: DataFrame, smarts: DataFrame, species: DataFrame,
                       rule_products: DataFrame, diameter: int | None,
                       mode: str = "any") -> DataFrame:
    """Rules of a diameter joined to their product lists on the four rule keys."""
    by_dia = rules_by_diameter(rules, smarts, species, diameter, mode)
    lists = rule_product_lists(rule_products, species, mode, diameter)
    joined = by_dia.join(lists, list(RULE_KEY), "inner")
    return joined.select("reaction_id", "substrate_id", "direction", "diameter", "isStereo",
                         "score", "SMARTS", "rule_substrate_cpd", "rule_prod_ids",
                         "rule_prod_stoichios", "total_stoichios")
