"""Compound table of the observation export and its InChIKey lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemtab.functions.text import has_placeholder_name, quote_if_comma
from chemtab.operators.joins import HOT_KEY_ROWS, split_hot_join


def compound_attributes(compounds: DataFrame) -> DataFrame:
    """``cpd_name, formula, cpd_id, mass``: the compound table renamed for export."""
    return compounds.select(F.col("compound_name").alias("cpd_name"), "formula",
                            F.col("id").alias("cpd_id"), F.col("neutralmass").alias("mass"))


def inchikey_lookup(lines: DataFrame) -> DataFrame:
    """``name, inchikey``: per distinct non-null name, the key of its last line.

    The last line is the one with the largest ``line_no``; a null key there
    gives ''.  Names compare exactly.  ``max`` over a struct led by the line
    number is combined map-side, so a name repeated on many lines costs one
    partial row per task.
    """
    return lines.where(F.col("name").isNotNull()) \
        .groupBy("name").agg(F.max(F.struct("line_no", "inchikey")).alias("last")) \
        .select("name", F.coalesce(F.col("last.inchikey"), F.lit("")).alias("inchikey"))


def compounds_with_inchikey(compounds: DataFrame, lookup: DataFrame,
                            hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """``cpd_name, formula, cpd_id, mass, inchikey``: compounds with their looked-up key.

    ``lookup`` is a ``name, inchikey`` table with one row per name (see
    :func:`inchikey_lookup`); compounds without an exactly matching name get
    ''.  Both sides grow with the data, so this is a shuffle join on the name;
    a name shared by very many compounds is spread over several tasks.
    """
    attrs = compound_attributes(compounds)
    joined = split_hot_join(attrs, lookup, "cpd_name", "name", "left",
                            rows_per_bucket=hot_key_rows)
    return joined.select("cpd_name", "formula", "cpd_id", "mass",
                         F.coalesce(F.col("inchikey"), F.lit("")).alias("inchikey"))


def compound_filter(attributes: DataFrame) -> DataFrame:
    """Drop compounds of unknown formula (null or 'NA') or with placeholder names.

    Placeholder: the name starts with 'unk' in any ASCII case and has at least
    one more character ('Unk_1', 'unknown'); a null name is dropped too.
    """
    return attributes.where(F.col("formula").isNotNull() & (F.col("formula") != "NA")
                            & F.col("cpd_name").isNotNull()
                            & ~has_placeholder_name("cpd_name"))


def quote_names_with_comma(compounds: DataFrame) -> DataFrame:
    """``cpd_id, cpd_name_out``: the name quoted when it holds a comma."""
    return compounds.select(F.col("id").alias("cpd_id"),
                            quote_if_comma("compound_name").alias("cpd_name_out"))
