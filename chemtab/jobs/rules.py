"""Jobs of the rule domain (reactions, species, templates, rules)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chemtab.operators import ec_classes as ec
from chemtab.operators import reactions as rx
from chemtab.operators import rules as ru
from chemtab.operators import species as sp
from chemtab.plans import rules_export as rex
from chemtab.schemas import RULE_EXPORT_COLUMNS, RULE_EXPORT_SCHEMA, RULE_TABLES
from chemtab.scratch import Scratch, folders_written_unsorted
from chemtab.session import fresh_work_dir
from chemtab.sinks.delimited import publish_delimited, rules_export_name, write_delimited
from chemtab.sources.delimited import read_delimited
from chemtab.sources.tables import read_table, read_tables

D = rex.DEFAULT_DIAMETER


def _t(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    return read_tables(spark, data_dir, names)


# --- scans --------------------------------------------------------------------

def scan_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chemical species table, read with its fixed schema."""
    return read_table(spark, data_dir, "chemical_species")


# --- identifiers --------------------------------------------------------------

def compound_repo_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preferred repository id of every chemical species."""
    return sp.compound_repo_ids(read_table(spark, data_dir, "chemical_species"))


def reaction_repo_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preferred repository id of every reaction."""
    return rx.reaction_repo_ids(read_table(spark, data_dir, "reactions"))


def seed_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Species that carry a seed id, named by it."""
    return sp.seed_compounds(read_table(spark, data_dir, "chemical_species"))


def seed_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reactions that carry a seed id, named by it."""
    return rx.seed_reactions(read_table(spark, data_dir, "reactions"))


def species_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (species id, InChIKey, preferred id) triples."""
    return sp.species_distinct(read_table(spark, data_dir, "chemical_species"))


# --- reaction lists -----------------------------------------------------------

def reaction_ec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct EC numbers of each reaction with a seed id."""
    t = _t(spark, data_dir, "reactions", "reaction_links")
    return rx.reaction_ec(t["reactions"], t["reaction_links"])


def reaction_substrate_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct substrate ids and InChIKeys of each reaction with a seed id."""
    t = _t(spark, data_dir, "reactions", "reaction_links", "chemical_species")
    return rx.reaction_substrate_lists(t["reactions"], t["reaction_links"],
                                       t["chemical_species"])


def reaction_product_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct product ids and InChIKeys of each reaction with a seed id."""
    t = _t(spark, data_dir, "reactions", "reaction_links", "chemical_species")
    return rx.reaction_product_lists(t["reactions"], t["reaction_links"],
                                     t["chemical_species"])


def reaction_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reaction info of the any-mode export (reactions with a seed id)."""
    t = _t(spark, data_dir, "reactions", "reaction_links", "chemical_species")
    return rx.reaction_info(t["reactions"], t["reaction_links"], t["chemical_species"], "any")


def reaction_info_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reaction info of the seed-mode export (every reaction)."""
    t = _t(spark, data_dir, "reactions", "reaction_links", "chemical_species")
    return rx.reaction_info(t["reactions"], t["reaction_links"], t["chemical_species"], "seed")


def reaction_substrates_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Substrate links with the substrate's preferred id and InChIKey."""
    t = _t(spark, data_dir, "reaction_links", "chemical_species")
    return rx.links_named(t["reaction_links"], t["chemical_species"], "substrate") \
        .withColumnRenamed("cpd", "substrate_cpd")


def reaction_products_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product links with the product's preferred id and InChIKey."""
    t = _t(spark, data_dir, "reaction_links", "chemical_species")
    return rx.links_named(t["reaction_links"], t["chemical_species"], "product") \
        .withColumnRenamed("cpd", "product_cpd")


# --- rule pieces --------------------------------------------------------------

def rule_smarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rule with its template text."""
    t = _t(spark, data_dir, "rules", "smarts")
    return ru.rule_smarts(t["rules"], t["smarts"])


def rule_substrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rule with its substrate's preferred id."""
    t = _t(spark, data_dir, "rules", "chemical_species")
    return ru.rule_substrate(t["rules"], t["chemical_species"], "any")


def rule_substrate_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules whose substrate has a seed id, with that id."""
    t = _t(spark, data_dir, "rules", "chemical_species")
    return ru.rule_substrate(t["rules"], t["chemical_species"], "seed")


def rule_products_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product row with the product's preferred id."""
    t = _t(spark, data_dir, "rule_products", "chemical_species")
    return ru.rule_products_named(t["rule_products"], t["chemical_species"], "any")


def rule_products_seed_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product rows whose product has a seed id, with that id."""
    t = _t(spark, data_dir, "rule_products", "chemical_species")
    return ru.rule_products_named(t["rule_products"], t["chemical_species"], "seed")


def rule_product_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rule key: product id list, stoichiometry list and total."""
    t = _t(spark, data_dir, "rule_products", "chemical_species")
    return ru.rule_product_lists(t["rule_products"], t["chemical_species"], "any", diameters_together=True)


def rule_product_lists_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rule key: lists and total over products with a seed id."""
    t = _t(spark, data_dir, "rule_products", "chemical_species")
    return ru.rule_product_lists(t["rule_products"], t["chemical_species"], "seed")


def rule_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rule key: aligned (product id, repository id, stoichiometry) pairs."""
    t = _t(spark, data_dir, "rule_products", "chemical_species")
    return ru.rule_product_pairs(t["rule_products"], t["chemical_species"], "any", diameters_together=True)


def product_placeholder(spark: SparkSession, data_dir: str, diameter: int = D) -> DataFrame:
    """Per rule key of a diameter: the 'Any;Any;…' product placeholder."""
    t = _t(spark, data_dir, "rule_products", "chemical_species")
    return ru.product_placeholder(t["rule_products"], t["chemical_species"], diameter)


def rules_by_diameter(spark: SparkSession, data_dir: str, diameter: int = D) -> DataFrame:
    """Rules of a diameter with template text and substrate id."""
    t = _t(spark, data_dir, "rules", "smarts", "chemical_species")
    return ru.rules_by_diameter(t["rules"], t["smarts"], t["chemical_species"], diameter)


def rule_with_products(spark: SparkSession, data_dir: str, diameter: int = D) -> DataFrame:
    """Rules of a diameter joined to their product lists."""
    t = _t(spark, data_dir, "rules", "smarts", "chemical_species", "rule_products")
    return ru.rule_with_products(t["rules"], t["smarts"], t["chemical_species"],
                                 t["rule_products"], diameter)


def rules_prefix_filter(spark: SparkSession, data_dir: str, diameter: int = D) -> DataFrame:
    """Rules of a diameter whose reaction's seed id starts with 'rxn'."""
    t = _t(spark, data_dir, "rules", "reactions")
    return rex.rules_prefix_filter(t["rules"], t["reactions"], diameter)


# --- the export ---------------------------------------------------------------

def rules_export(spark: SparkSession, data_dir: str, diameter: int | None = D,
                 mode: str = "any", limit: int = 0) -> DataFrame:
    """The rule export of one diameter (all for ``None``) as a lazy DataFrame."""
    return rex.rules_table(_t(spark, data_dir, *RULE_TABLES), diameter, mode, limit)


def _publish_rules(spark: SparkSession, data_dir: str, diameter: int, mode: str,
                   out_dir: str | None, limit: int) -> DataFrame:
    table = rules_export(spark, data_dir, diameter, mode, limit)
    base = out_dir or fresh_work_dir(spark, f"rules_{mode}_export")
    prefix = "rules" if mode == "any" else "seed_rules"
    return publish_delimited(table, base, rules_export_name(diameter, limit, prefix),
                             RULE_EXPORT_COLUMNS)


def rules_any(spark: SparkSession, data_dir: str, diameter: int = D,
              out_dir: str | None = None, limit: int = 0) -> DataFrame:
    """The any-mode rule export of one diameter, published as TSV.

    Writes ``rules_dia<D>_<cap>.tsv`` (19-column header, ``cap`` = ``all`` or
    the row cap) and its exact Parquet copy into ``out_dir`` (a fresh folder
    under the checkpoint folder by default); returns the exported rows.
    """
    return _publish_rules(spark, data_dir, diameter, "any", out_dir, limit)


def rules_seed(spark: SparkSession, data_dir: str, diameter: int = D,
               out_dir: str | None = None, limit: int = 0) -> DataFrame:
    """The seed-mode rule export of one diameter, published as ``seed_rules_dia<D>_<cap>.tsv``."""
    return _publish_rules(spark, data_dir, diameter, "seed", out_dir, limit)


def rules_limit(spark: SparkSession, data_dir: str, diameter: int = D,
                limit: int = 0) -> DataFrame:
    """The any-mode export cut to its first ``limit`` rows (all for limit <= 0)."""
    return rex.rules_table(_t(spark, data_dir, *RULE_TABLES), diameter, "any", limit)


def rules_limit_capped(spark: SparkSession, data_dir: str, diameter: int = D) -> DataFrame:
    """The any-mode export of one diameter, numbered in the order that row caps follow."""
    return rex.rules_numbered(_t(spark, data_dir, *RULE_TABLES), diameter)


def rules_limit_large(spark: SparkSession, data_dir: str) -> DataFrame:
    """The any-mode export of every diameter, numbered per diameter in the order of row caps."""
    return rex.rules_numbered(_t(spark, data_dir, *RULE_TABLES), None)


def ec_class_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reactions, reactions with rules, and rules per class of the EC hierarchy."""
    return ec.ec_class_coverage(*(read_table(spark, data_dir, t) for t in ("reaction_links", "rules")))


# Default pair of the lookup; whether it has rows depends on the data.
LOOKUP_REACTION = "rxn00001"
LOOKUP_COMPOUND = "cpd00001"


def rules_point_lookup(spark: SparkSession, data_dir: str, repo_rxn_id: str = LOOKUP_REACTION,
                       substrate_cpd: str = LOOKUP_COMPOUND, diameter: int = D) -> DataFrame:
    """Export rows of one reaction repository id and one substrate compound id."""
    return rex.rules_point_lookup(_t(spark, data_dir, *RULE_TABLES), repo_rxn_id,
                                  substrate_cpd, diameter)


def rules_point_lookup_hot(spark: SparkSession, data_dir: str, diameter: int = D) -> DataFrame:
    """Export rows of the busiest reaction and its most frequent named substrate compound."""
    rules = rex.rules_table(_t(spark, data_dir, *RULE_TABLES), diameter, "any")
    pairs = Scratch(spark, "busiest_reaction").save(
        rules.groupBy("repo_rxn_id", "rule_substrate_cpd").agg(F.count("*").alias("n")), "pairs")
    busiest = pairs.groupBy("repo_rxn_id").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "repo_rxn_id").first()
    named = pairs.where((F.col("repo_rxn_id") == (busiest["repo_rxn_id"] if busiest else None))
                        & (F.col("rule_substrate_cpd") != ""))
    pair = named.orderBy(F.desc("n"), "rule_substrate_cpd").first()
    if pair is None:
        return rules.limit(0)
    return rules_point_lookup(spark, data_dir, pair["repo_rxn_id"], pair["rule_substrate_cpd"], diameter)


def rule_name(spark: SparkSession, data_dir: str, diameter: int = D) -> DataFrame:
    """Readable names of the export's rules."""
    return rules_export(spark, data_dir, diameter).select(
        "reaction_id", "rule_substrate_id", "direction", "isStereo", "Name")


def smarts_unwrap(spark: SparkSession, data_dir: str, diameter: int = D) -> DataFrame:
    """Raw and cleaned template of each exported rule with its product total."""
    detail = rex.rules_detail(_t(spark, data_dir, *RULE_TABLES), diameter, "any")
    return detail.select("reaction_id", "rule_substrate_id", F.col("raw_smarts").alias("raw"),
                         F.col("total_stoichios").alias("total"), "SMARTS")


def rules_dropped_report(spark: SparkSession, data_dir: str, diameter: int = D,
                         out_dir: str | None = None) -> DataFrame:
    """Rules the any-mode export drops, with reasons, written to a quarantine table."""
    report = rex.rules_dropped_report(_t(spark, data_dir, *RULE_TABLES), diameter)
    path = out_dir or fresh_work_dir(spark, "rules_quarantine")
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _all_diameters(spark: SparkSession, data_dir: str, mode: str, out_dir: str | None,
                   fmt: str) -> DataFrame:
    table = rex.rules_table(_t(spark, data_dir, *RULE_TABLES), None, mode)
    path = out_dir or fresh_work_dir(spark, f"rules_{mode}_all_diameters")
    if fmt == "tsv":
        with folders_written_unsorted(spark):
            write_delimited(table, path, partition_by=["diameter"])
        back = read_delimited(spark, path, schema=RULE_EXPORT_SCHEMA)
    else:
        with folders_written_unsorted(spark):
            table.write.mode("overwrite").partitionBy("diameter").parquet(path, compression="zstd")
        back = spark.read.schema(RULE_EXPORT_SCHEMA).parquet(path)
    return back.select(*RULE_EXPORT_COLUMNS)


def rules_all_diameters(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        fmt: str = "parquet") -> DataFrame:
    """Any-mode export of every diameter, written with one folder per diameter."""
    return _all_diameters(spark, data_dir, "any", out_dir, fmt)


def rules_seed_all_diameters(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             fmt: str = "parquet") -> DataFrame:
    """Seed-mode export of every diameter, written with one folder per diameter."""
    return _all_diameters(spark, data_dir, "seed", out_dir, fmt)


def rules_tsv_export(spark: SparkSession, data_dir: str, diameter: int = D,
                     out_dir: str | None = None, limit: int = 0) -> DataFrame:
    """Write the any-mode export as TSV with its 19-column header and read it back."""
    table = rex.rules_table(_t(spark, data_dir, *RULE_TABLES), diameter, "any", limit)
    base = out_dir or fresh_work_dir(spark, "rules_export")
    path = f"{base.rstrip('/')}/{rules_export_name(diameter, limit)}"
    write_delimited(table, path, columns=RULE_EXPORT_COLUMNS)
    return read_delimited(spark, path, schema=RULE_EXPORT_SCHEMA)
