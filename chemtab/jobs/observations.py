"""Jobs of the observation domain (conditions, compounds, matrix)."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chemtab.operators import compounds as cp
from chemtab.operators import exchange as ex
from chemtab.operators import name_suggestions as ns
from chemtab.operators import observations as ob
from chemtab.operators.completion import complete_matrix
from chemtab.operators.history import matrix_periods
from chemtab.plans import observation_export as oex
from chemtab.schemas import COMPOUND_COLUMNS, COMPOUND_EXPORT_SCHEMA, CONDITION_COLUMNS
from chemtab.session import fresh_work_dir
from chemtab.sinks.cross_table import COLUMNS_PER_FILE, read_cross_table, write_cross_table
from chemtab.sinks.delimited import dated_name, publish_delimited, write_delimited
from chemtab.sources.delimited import read_delimited
from chemtab.sources.tables import read_table, read_tables


def _t(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    return read_tables(spark, data_dir, names)


_DIMS = ("observations", "environments", "organisms", "projects")


# --- conditions -----------------------------------------------------------------

def condition_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The condition key of every observation."""
    return ob.condition_keys_per_observation(read_table(spark, data_dir, "observations"))


def conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The condition table (observed triples with names and descriptions), lazily."""
    t = _t(spark, data_dir, *_DIMS)
    return ob.condition_attributes(t["observations"], t["environments"], t["organisms"],
                                   t["projects"])


def condition_attributes(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         run_date: _dt.date | None = None) -> DataFrame:
    """The condition table, published as ``conditions_<run date>.tsv`` (7-column header).

    The TSV and its exact Parquet copy go to ``out_dir`` (a fresh folder under
    the checkpoint folder by default); returns the table's rows.
    """
    base = out_dir or fresh_work_dir(spark, "conditions")
    return publish_delimited(conditions(spark, data_dir), base,
                             dated_name("conditions", run_date), CONDITION_COLUMNS)


def condition_limit(spark: SparkSession, data_dir: str, limit: int = 0) -> DataFrame:
    """The condition table cut to at most ``limit`` rows (all for limit <= 0)."""
    table = conditions(spark, data_dir)
    if limit and limit > 0:
        table = table.orderBy("env_org_proj_id").limit(limit)
    return table


def condition_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per condition key, its observations ordered by id."""
    return ob.condition_lists(read_table(spark, data_dir, "observations"))


def condition_list_pieces(spark: SparkSession, data_dir: str,
                          ids_per_piece: int = ob.IDS_PER_PIECE) -> DataFrame:
    """Per condition key, its observations in id order, in pieces of bounded size."""
    return ob.condition_list_pieces(read_table(spark, data_dir, "observations"), ids_per_piece)


# --- compounds ------------------------------------------------------------------

def compound_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The compound table renamed for export."""
    return cp.compound_attributes(read_table(spark, data_dir, "compounds"))


def compound_filter_optional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compounds of known formula without placeholder names."""
    return cp.compound_filter(compound_attributes(spark, data_dir))


def quote_if_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound names quoted when they hold a comma."""
    return cp.quote_names_with_comma(read_table(spark, data_dir, "compounds"))


def inchikey_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name -> InChIKey dictionary, last line of a name winning."""
    return cp.inchikey_lookup(read_table(spark, data_dir, "inchikey_lines"))


def compounds_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The compound table with each compound's InChIKey, lazily."""
    t = _t(spark, data_dir, "compounds", "inchikey_lines")
    return cp.compounds_with_inchikey(t["compounds"], cp.inchikey_lookup(t["inchikey_lines"]))


def compounds_with_inchikey(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            run_date: _dt.date | None = None) -> DataFrame:
    """The compound table with InChIKeys, published as ``compounds_<run date>.tsv``.

    5-column header; the TSV and its exact Parquet copy go to ``out_dir``;
    returns the table's rows.
    """
    base = out_dir or fresh_work_dir(spark, "compounds")
    return publish_delimited(compounds_table(spark, data_dir), base,
                             dated_name("compounds", run_date), COMPOUND_COLUMNS)


def inchikey_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The InChIKey of the nearest name for compounds that the exact lookup leaves without one."""
    return ns.inchikey_suggestions(*(read_table(spark, data_dir, t) for t in ("compounds", "inchikey_lines")))


def compounds_tsv_roundtrip(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Write the compound table with InChIKeys as headed TSV and read it back."""
    table = compounds_table(spark, data_dir)
    path = out_dir or fresh_work_dir(spark, "compounds_tsv")
    write_delimited(table, path)
    return read_delimited(spark, path, schema=COMPOUND_EXPORT_SCHEMA)


# --- matrix ---------------------------------------------------------------------

def matrix_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long matrix: the last valid observation of each cell, decoded."""
    t = _t(spark, data_dir, "observations", "compounds")
    return ob.matrix_cells(t["observations"], t["compounds"])


def matrix_limit(spark: SparkSession, data_dir: str,
                 max_conditions: int | None = None) -> DataFrame:
    """Matrix cells of at most ``max_conditions`` condition keys.

    Without a value the cap is the number of compounds, the height of the
    matrix.
    """
    cells, compounds = _written_cells(spark, data_dir)
    if max_conditions is None:
        max_conditions = compounds.count()
    return ob.matrix_limit(cells, max_conditions)


def _written_cells(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(cells, compounds)``: matrix cells written once as a table and read back.

    The wide and dense layouts read the cells twice (their condition keys,
    then the cells themselves); the written table spares a second pass over
    the observations and cuts the lineage.
    """
    t = _t(spark, data_dir, "observations", "compounds")
    path = fresh_work_dir(spark, "matrix_cells")
    ob.matrix_cells(t["observations"], t["compounds"]).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path), t["compounds"]


def matrix_dense_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense long matrix: every compound with every observed condition key."""
    cells, compounds = _written_cells(spark, data_dir)
    return ob.matrix_dense_cells(cells, compounds)


def matrix_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide matrix: one row per compound, one column per condition key."""
    cells, compounds = _written_cells(spark, data_dir)
    return ob.matrix_wide(cells, compounds)


def matrix_wide_tsv_export(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Write the wide matrix as TSV (compound_id and condition keys) and read it back."""
    cells, compounds = _written_cells(spark, data_dir)
    path = out_dir or fresh_work_dir(spark, "matrix_tsv")
    keys = oex.write_matrix_tsv(cells, compounds, path)
    schema = T.StructType([T.StructField("compound_id", T.LongType())]
                          + [T.StructField(k, T.DoubleType()) for k in keys])
    return read_delimited(spark, path, schema=schema)


def condition_profile_file(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           columns_per_file: int = COLUMNS_PER_FILE) -> DataFrame:
    """Write the matrix with a line per condition and a column per compound; return the filled fields read back."""
    cells, compounds = _written_cells(spark, data_dir)
    path = out_dir or fresh_work_dir(spark, "condition_profiles")
    write_cross_table(cells, cells.select("env_org_proj_id").distinct(), compounds.select(F.col("id").alias("compound_id")),
                      path, "env_org_proj_id", "compound_id", columns_per_file=columns_per_file)
    return read_cross_table(spark, path, "env_org_proj_id", "compound_id")


def matrix_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """A prediction for every cell of measured compounds and conditions that was never measured."""
    return complete_matrix(_written_cells(spark, data_dir)[0])


def matrix_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods of every matrix cell, from which the matrix at any observation can be read."""
    return matrix_periods(*(read_table(spark, data_dir, t) for t in ("observations", "compounds")))


def matrix_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed compound ids and condition keys without a matching row."""
    t = _t(spark, data_dir, *_DIMS, "compounds")
    return ob.matrix_key_check(t["observations"], t["compounds"], t["environments"],
                               t["organisms"], t["projects"])


def observation_quarantine(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Observations that cannot be placed, with reasons, written to a quarantine table."""
    t = _t(spark, data_dir, *_DIMS, "compounds")
    bad = ob.observation_quarantine(t["observations"], t["compounds"], t["environments"],
                                    t["organisms"], t["projects"])
    path = out_dir or fresh_work_dir(spark, "observation_quarantine")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def observation_export(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       run_date: _dt.date | None = None) -> DataFrame:
    """The whole observation export as dated TSV files; returns what was written."""
    tables = _t(spark, data_dir, *oex.OBSERVATION_EXPORT_TABLES)
    out = out_dir or fresh_work_dir(spark, "observation_export")
    return oex.export_observations(spark, tables, out, run_date)


def observation_export_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               run_date: _dt.date | None = None) -> DataFrame:
    """Write the condition, compound and matrix files; return their numbers of rows, columns and filled fields."""
    out = out_dir or fresh_work_dir(spark, "observation_summary")
    return oex.summarise_export(spark, _t(spark, data_dir, *oex.OBSERVATION_EXPORT_TABLES), out, run_date)


# --- generic delimited files -----------------------------------------------------

DEFAULT_FIELDS = ("project_name", "contributor", "id")


def delimited_field_export(spark: SparkSession, data_dir: str,
                           fields: Sequence[str] = DEFAULT_FIELDS, sep: str = ",",
                           out_dir: str | None = None) -> DataFrame:
    """Write chosen fields of the projects table with a chosen delimiter; read back as text."""
    projects = read_table(spark, data_dir, "projects")
    path = out_dir or fresh_work_dir(spark, "delimited_fields")
    write_delimited(projects.select(*[F.col(f).cast("string") for f in fields]), path, sep=sep)
    return read_delimited(spark, path, sep=sep, columns=fields)


def matrix_cells_stream(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Matrix cells maintained by a streaming query over the observation files.

    After the run, the cells of all finished batches are compacted into a
    snapshot, and the result is read through it.
    """
    from chemtab.sources.tables import table_path
    from chemtab.streaming.matrix_updates import compact_cells, current_cells, start_cell_stream

    base = (out_dir or fresh_work_dir(spark, "matrix_stream")).rstrip("/")
    # A stream source watches a folder or a glob; a table stored as one file
    # is named by a glob that matches exactly that file.
    source = table_path(data_dir, "observations")
    query = start_cell_stream(spark, source[:-1] + "[" + source[-1] + "]", f"{base}/cells",
                              f"{base}/_checkpoint")
    query.awaitTermination()
    progress = query.lastProgress
    if progress is not None:
        compact_cells(spark, f"{base}/cells", f"{base}/snapshots", progress["batchId"])
    return current_cells(spark, f"{base}/cells", read_table(spark, data_dir, "compounds"),
                         f"{base}/snapshots")


def metabolite_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which organisms excrete compounds that others take up in the same environment."""
    return ex.metabolite_exchange(ob.known_winners(
        *(read_table(spark, data_dir, t) for t in ("observations", "compounds"))))


def condition_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine similarity of all conditions that share measured compounds."""
    return ex.condition_similarity(ob.matrix_cells(
        *(read_table(spark, data_dir, t) for t in ("observations", "compounds"))))
