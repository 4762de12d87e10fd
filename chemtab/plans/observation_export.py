"""Observation export: condition table, compound table and matrix as dated TSV.

Steps:

1. condition table (7 columns) -> ``conditions_<date>.tsv``;
2. InChIKey dictionary from the name list, compound table with keys
   (5 columns) -> ``compounds_<date>.tsv``;
3. matrix cells (the long form of the matrix), written once as a Parquet
   table -> ``matrix_cells_<date>``; this cuts the lineage: the condition
   keys and the wide matrix both read that table instead of recomputing it
   from the observations;
4. key check (observed compounds and conditions without a matching row)
   -> ``key_check_<date>``; it runs before the matrix is written, and
   ``fail_on_problems`` stops the export when it finds any;
5. wide matrix, ``compound_id`` plus one column per condition key
   -> ``matrix_<date>.tsv``.

Steps 1 to 4 are independent and run concurrently; step 5 follows the check.

Every output is a folder of part files with a header each; none is funnelled
through a single task.  Rows are counted while they are written.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chemtab.operators import compounds as cp
from chemtab.operators import observations as ob
from chemtab.schemas import COMPOUND_COLUMNS, COMPOUND_EXPORT_SCHEMA, CONDITION_COLUMNS, CONDITION_SCHEMA
from chemtab.session import run_concurrently
from chemtab.sinks.cross_table import cross_table_rows, cross_table_width, read_cross_table, write_cross_table
from chemtab.sinks.delimited import dated_name, write_delimited
from chemtab.sources.delimited import read_delimited

OBSERVATION_EXPORT_TABLES = ("observations", "environments", "organisms", "projects",
                             "compounds", "inchikey_lines")


def write_matrix_tsv(cells: DataFrame, compounds: DataFrame, path: str,
                     keys: list[str] | None = None) -> list[str]:
    """Write the wide matrix as TSV; returns the condition keys (column order)."""
    keys = ob.condition_keys(cells) if keys is None else keys
    write_delimited(ob.matrix_wide(cells, compounds, keys), path)
    return keys


def export_observations(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str,
                        run_date: _dt.date | None = None,
                        fail_on_problems: bool = False) -> DataFrame:
    """Run the whole export into ``out_dir``; returns ``output, path, n_rows``."""
    run_date = run_date or _dt.date.today()
    base = out_dir.rstrip("/")
    paths = {
        "conditions": f"{base}/{dated_name('conditions', run_date)}",
        "compounds": f"{base}/{dated_name('compounds', run_date)}",
        "matrix_cells": f"{base}/{dated_name('matrix_cells', run_date, '')}",
        "key_check": f"{base}/{dated_name('key_check', run_date, '')}",
        "matrix": f"{base}/{dated_name('matrix', run_date)}",
    }
    obs, cpds = tables["observations"], tables["compounds"]
    dims = ob.condition_dimensions(tables["environments"], tables["organisms"],
                                   tables["projects"])

    conditions = ob.conditions_with(obs, dims)
    lookup = cp.inchikey_lookup(tables["inchikey_lines"])
    compounds = cp.compounds_with_inchikey(cpds, lookup)
    cells_path = paths["matrix_cells"]
    # The condition table, the compound table, the cells and the key check do
    # not depend on each other; their jobs run side by side.
    seen = {name: Observation(name) for name in paths}

    def counted(name: str, df: DataFrame) -> DataFrame:
        return df.observe(seen[name], F.count(F.lit(1)).alias("n_rows"))

    run_concurrently(
        lambda: write_delimited(counted("conditions", conditions), paths["conditions"], columns=CONDITION_COLUMNS),
        lambda: write_delimited(counted("compounds", compounds), paths["compounds"], columns=COMPOUND_COLUMNS),
        lambda: counted("matrix_cells", ob.matrix_cells(obs, cpds)).write.mode("overwrite").parquet(cells_path),
        lambda: counted("key_check", ob.key_check_with(obs, cpds, dims)).write.mode("overwrite")
        .parquet(paths["key_check"]))
    problems = spark.read.parquet(paths["key_check"])
    if fail_on_problems and problems.limit(1).count() > 0:
        raise ValueError(f"key check found problems; see {paths['key_check']}")

    write_delimited(counted("matrix", ob.matrix_wide(spark.read.parquet(cells_path), cpds)), paths["matrix"])
    return spark.createDataFrame([(name, path, seen[name].get["n_rows"]) for name, path in paths.items()],
                                 "output string, path string, n_rows long")


def summarise_export(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str,
                     run_date: _dt.date | None = None) -> DataFrame:
    """Write the condition, compound and matrix files and count what is in them.

    Returns ``file, n_rows, n_columns, n_filled`` for ``condition``,
    ``compound`` and ``matrix``, counted in the written files: data rows,
    columns, and fields that aren't empty.  The matrix has a line per compound
    and, in blocks, a column per condition key, so neither number has a limit.
    Raises an error if the compound and matrix files name different compounds.
    """
    base, cpds = out_dir.rstrip("/"), tables["compounds"]
    path = {name: f"{base}/{dated_name(name, run_date)}" for name in ("conditions", "compounds", "matrix")}
    cells_path = f"{base}/{dated_name('matrix_cells', run_date, '')}"
    dims = ob.condition_dimensions(tables["environments"], tables["organisms"], tables["projects"])

    def write_matrix() -> None:
        ob.matrix_cells(tables["observations"], cpds).write.parquet(cells_path)
        cells = spark.read.parquet(cells_path)
        write_cross_table(cells, cpds.select(F.col("id").alias("compound_id")), cells.select("env_org_proj_id").distinct(),
                          path["matrix"], "compound_id", "env_org_proj_id")

    run_concurrently(
        lambda: write_delimited(ob.conditions_with(tables["observations"], dims), path["conditions"], columns=CONDITION_COLUMNS),
        lambda: write_delimited(cp.compounds_with_inchikey(cpds, cp.inchikey_lookup(tables["inchikey_lines"])),
                                path["compounds"], columns=COMPOUND_COLUMNS),
        write_matrix)
    compounds = read_delimited(spark, path["compounds"], schema=COMPOUND_EXPORT_SCHEMA)
    rows = cross_table_rows(spark, path["matrix"], "compound_id").select(F.col("compound_id").cast("long").alias("cpd_id"))
    if not (compounds.join(rows, "cpd_id", "left_anti").isEmpty() and rows.join(compounds, "cpd_id", "left_anti").isEmpty()):
        raise ValueError(f"{path['compounds']} and {path['matrix']} name different compounds")

    def counted(file: str, df: DataFrame) -> tuple:
        filled = sum((F.count(F.col(c)) for c in df.columns), F.lit(0))
        n_rows, n_filled = df.agg(F.count(F.lit(1)), filled).first()
        return file, n_rows, len(df.columns), n_filled

    filled = read_cross_table(spark, path["matrix"], "compound_id", "env_org_proj_id", column_type="string").count()
    n_rows = rows.count()
    return spark.createDataFrame(
        [counted("condition", read_delimited(spark, path["conditions"], schema=CONDITION_SCHEMA)),
         counted("compound", compounds),
         ("matrix", n_rows, cross_table_width(spark, path["matrix"], "compound_id"), filled + n_rows)],
        "file string, n_rows long, n_columns long, n_filled long")
