"""Delimited sinks and sources: round trips of awkward text."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import types as T

from chemtab.jobs import observations, rules
from chemtab.schemas import COMPOUND_COLUMNS, CONDITION_COLUMNS, RULE_EXPORT_COLUMNS

SCHEMA = T.StructType([T.StructField("name", T.StringType()), T.StructField("n", T.LongType()),
                       T.StructField("x", T.DoubleType())])

# Made-up text with every character that needs quoting or could be trimmed.
AWKWARD = [("plain", 1, 1.5), ("tab\there", 2, -0.0), ('quote"inside', 3, 1e-05),
           ("line\nbreak", 4, None), ("crlf\r\nend", 5, 2.0), ("  blanks  ", 6, 3.0),
           ("comma,here", 7, 4.0), ("", 8, 5.0), (None, 9, 6.0), ("back\\slash", 10, 7.0),
           ("é ° ′ α", 11, 8.0)]


def _header_of(path: str) -> str:
    parts = sorted(glob.glob(os.path.join(path, "part-*")))
    assert parts
    with open(parts[0], encoding="utf-8") as f:
        return f.readline().rstrip("\n")


def test_exports_publish_named_files(spark, small_dir, tmp_path):
    day = dt.date(2024, 5, 1)
    out = str(tmp_path)
    exported = rules.rules_any(spark, small_dir, out_dir=out)
    assert exported.count() == rules.rules_export(spark, small_dir).count()
    assert _header_of(f"{out}/rules_dia16_all.tsv") == "\t".join(RULE_EXPORT_COLUMNS)
    rules.rules_seed(spark, small_dir, out_dir=out)
    assert _header_of(f"{out}/seed_rules_dia16_all.tsv") == "\t".join(RULE_EXPORT_COLUMNS)
    observations.condition_attributes(spark, small_dir, out_dir=out, run_date=day)
    assert _header_of(f"{out}/conditions_2024-05-01.tsv") == "\t".join(CONDITION_COLUMNS)
    observations.compounds_with_inchikey(spark, small_dir, out_dir=out, run_date=day)
    assert _header_of(f"{out}/compounds_2024-05-01.tsv") == "\t".join(COMPOUND_COLUMNS)


def test_concurrent_steps_keep_order_and_raise(spark):
    from chemtab.session import run_concurrently

    df = spark.range(100)
    got = run_concurrently(lambda: df.count(), lambda: df.where("id < 10").count(), lambda: 7)
    assert got == [100, 10, 7]

    def boom():
        raise RuntimeError("step failed")

    try:
        run_concurrently(lambda: df.count(), boom)
    except RuntimeError as exc:
        assert "step failed" in str(exc)
    else:
        raise AssertionError("the failing step was not reported")


def test_export_stops_before_the_matrix_on_problems(spark, odd_dir, tmp_path):
    from chemtab.plans.observation_export import OBSERVATION_EXPORT_TABLES, export_observations
    from chemtab.sources.tables import read_tables

    tables = read_tables(spark, odd_dir, OBSERVATION_EXPORT_TABLES)
    day = dt.date(2024, 5, 1)
    try:
        export_observations(spark, tables, str(tmp_path), day, fail_on_problems=True)
    except ValueError as exc:
        assert "key check found problems" in str(exc)
    else:
        raise AssertionError("the odd data has unknown compounds; the export must stop")
    assert os.path.isdir(tmp_path / "key_check_2024-05-01")
    assert not os.path.exists(tmp_path / "matrix_2024-05-01.tsv")


def test_export_outputs_hold_every_row(spark, small_dir, tmp_path):
    from chemtab.plans.observation_export import OBSERVATION_EXPORT_TABLES, export_observations
    from chemtab.sources.tables import read_tables

    tables = read_tables(spark, small_dir, OBSERVATION_EXPORT_TABLES)
    summary = {r.output: (r.path, r.n_rows) for r in export_observations(
        spark, tables, str(tmp_path), dt.date(2024, 5, 1)).collect()}
    assert sorted(summary) == ["compounds", "conditions", "key_check", "matrix",
                               "matrix_cells"]
    n_compounds = tables["compounds"].count()
    assert summary["conditions"][1] == observations.conditions(spark, small_dir).count()
    assert summary["compounds"][1] == n_compounds
    assert summary["matrix"][1] == n_compounds
    assert summary["matrix_cells"][1] == observations.matrix_cells(spark, small_dir).count()
    assert summary["key_check"][1] == observations.matrix_key_check(spark, small_dir).count()
    assert summary["matrix_cells"][0].endswith("/matrix_cells_2024-05-01")
    assert _header_of(summary["conditions"][0]) == "\t".join(CONDITION_COLUMNS)
    assert _header_of(summary["compounds"][0]) == "\t".join(COMPOUND_COLUMNS)
