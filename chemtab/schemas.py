"""Fixed schemas of the input tables and column orders of the outputs."""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Reaction-rule domain.
REACTIONS = _struct(("id", _L), ("seed", _S), ("bigg", _S), ("kegg", _S),
                    ("metacyc", _S), ("mnxr", _S))
CHEMICAL_SPECIES = _struct(("id", _L), ("seed", _S), ("bigg", _S), ("kegg", _S),
                           ("metacyc", _S), ("mnxm", _S), ("inchi_key", _S))
SMARTS = _struct(("id", _L), ("smarts_string", _S))
RULES = _struct(("reaction_id", _L), ("substrate_id", _L), ("smarts_id", _L),
                ("diameter", _I), ("direction", _I), ("isStereo", _I), ("score", _D))
RULE_PRODUCTS = _struct(("reaction_id", _L), ("substrate_id", _L), ("diameter", _I),
                        ("isStereo", _I), ("product_id", _L), ("stochiometry", _I))
REACTION_LINKS = _struct(("reaction_id", _L), ("role", _S), ("chemical_id", _L),
                         ("ec_number", _S))

# Observation domain.
ENVIRONMENTS = _struct(("id", _L), ("env_name", _S))
ORGANISMS = _struct(("id", _L), ("common_name", _S), ("NCBI_taxid", _L))
PROJECTS = _struct(("id", _L), ("project_name", _S), ("contributor", _S),
                   ("project_description", _S))
COMPOUNDS = _struct(("id", _L), ("compound_name", _S), ("formula", _S),
                    ("neutralmass", _D))
INCHIKEY_LINES = _struct(("line_no", _L), ("name", _S), ("formula", _S), ("inchikey", _S))
OBSERVATIONS = _struct(("id", _L), ("compound_id", _L), ("environment_id", _L),
                       ("organism_id", _L), ("project_id", _L), ("action", _S),
                       ("confidence", _D))

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "reactions": REACTIONS,
    "chemical_species": CHEMICAL_SPECIES,
    "smarts": SMARTS,
    "rules": RULES,
    "rule_products": RULE_PRODUCTS,
    "reaction_links": REACTION_LINKS,
    "environments": ENVIRONMENTS,
    "organisms": ORGANISMS,
    "projects": PROJECTS,
    "compounds": COMPOUNDS,
    "inchikey_lines": INCHIKEY_LINES,
    "observations": OBSERVATIONS,
}

RULE_TABLES = ("rules", "smarts", "chemical_species", "rule_products", "reactions",
               "reaction_links")
OBSERVATION_TABLES = ("observations", "environments", "organisms", "projects",
                      "compounds", "inchikey_lines")

# Column order of the rule export (also its TSV header).
RULE_EXPORT_COLUMNS = (
    "reaction_id", "repo_rxn_id", "ec_numbers", "rule_substrate_id", "rule_substrate_cpd",
    "direction", "diameter", "isStereo", "score", "SMARTS", "Reactants", "rule_prod_ids",
    "rule_prod_stoichios", "rxn_substrate_ids", "rxn_substrate_inchis", "rxn_product_ids",
    "rxn_product_inchis", "Products", "Name",
)
RULE_EXPORT_SCHEMA = _struct(
    ("reaction_id", _L), ("repo_rxn_id", _S), ("ec_numbers", _S), ("rule_substrate_id", _L),
    ("rule_substrate_cpd", _S), ("direction", _I), ("diameter", _I), ("isStereo", _I),
    ("score", _D), ("SMARTS", _S), ("Reactants", _S), ("rule_prod_ids", _S),
    ("rule_prod_stoichios", _S), ("rxn_substrate_ids", _S), ("rxn_substrate_inchis", _S),
    ("rxn_product_ids", _S), ("rxn_product_inchis", _S), ("Products", _S), ("Name", _S))

# Condition table (7 columns) and compound table (5 columns) of the observation export.
CONDITION_COLUMNS = ("env_org_proj_id", "environment_name", "organism_name", "project_name",
                     "NCBI_taxid", "contributor", "project_description")
CONDITION_SCHEMA = _struct(
    ("env_org_proj_id", _S), ("environment_name", _S), ("organism_name", _S),
    ("project_name", _S), ("NCBI_taxid", _L), ("contributor", _S), ("project_description", _S))
COMPOUND_COLUMNS = ("cpd_name", "formula", "cpd_id", "mass", "inchikey")
COMPOUND_EXPORT_SCHEMA = _struct(("cpd_name", _S), ("formula", _S), ("cpd_id", _L),
                                 ("mass", _D), ("inchikey", _S))

# Keys of one rule's product group.
RULE_KEY = ("reaction_id", "substrate_id", "diameter", "isStereo")
