"""Plan shape and equivalence checks."""

from __future__ import annotations

import re

import contextlib
import io
from functools import reduce

import pytest
from pyspark.sql import functions as F

from chemtab.jobs import observations, rules
from chemtab.jobs import sql as reference_sql
from chemtab.operators import observations as ob
from chemtab.plans import rules_export as rex
from chemtab.schemas import RULE_TABLES
from chemtab.sources.tables import read_tables
from tests.conftest import as_bag, assert_same_rows


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def _job(name):
    return getattr(rules, name, None) or getattr(observations, name)


@pytest.mark.parametrize("name", reference_sql.available())
def test_no_python_in_plans(spark, small_dir, name):
    text = plan_text(_job(name)(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                 "PythonUDF"):
        assert node not in text


def test_diameter_filter_reaches_both_scans(spark, small_dir):
    text = plan_text(rules.rules_export(spark, small_dir))
    assert text.count("EqualTo(diameter,16)") >= 2


def test_any_mode_has_no_outer_join_on_reaction_info(spark, small_dir):
    def info_join(df):
        lines = [ln for ln in plan_text(df, "simple").splitlines()
                 if "Join" in ln and "_fact_salt" in ln and "reaction_id" in ln]
        assert len(lines) == 1
        return lines[0]

    assert "Inner" in info_join(rules.rules_export(spark, small_dir))
    assert "LeftOuter" in info_join(rules.rules_export(spark, small_dir, mode="seed"))


def test_condition_table_reads_only_ids(spark, small_dir):
    text = plan_text(observations.conditions(spark, small_dir))
    assert "ReadSchema: struct<environment_id:bigint,organism_id:bigint,project_id:bigint>" in text


def test_cells_aggregate_before_compound_check(spark, small_dir):
    text = plan_text(observations.matrix_cells(spark, small_dir))
    assert "partial_max" in text


def test_union_of_diameters_equals_all_diameters(spark, small_dir):
    tables = read_tables(spark, small_dir, RULE_TABLES)
    whole = rex.rules_table(tables, None, "any")
    dias = [r[0] for r in tables["rules"].select("diameter").distinct().collect()
            if r[0] is not None]
    parts = reduce(lambda a, b: a.unionByName(b),
                   [rex.rules_table(tables, d, "any") for d in dias])
    assert as_bag(whole.collect()) == as_bag(parts.collect())


def test_written_all_diameters_has_a_folder_per_diameter(spark, small_dir, tmp_path):
    import os
    out = str(tmp_path / "all")
    back = rules.rules_all_diameters(spark, small_dir, out_dir=out)
    folders = sorted(p for p in os.listdir(out) if p.startswith("diameter="))
    dias = sorted(r[0] for r in back.select("diameter").distinct().collect())
    assert folders == sorted(f"diameter={d}" for d in dias)
    tsv = rules.rules_all_diameters(spark, small_dir, out_dir=str(tmp_path / "tsv"), fmt="tsv")
    assert tsv.columns == back.columns
    # Text files keep everything but the difference between '' and null.
    assert as_bag(tsv.collect()) == as_bag(
        tuple(None if v == "" else v for v in row) for row in back.collect())


def test_wide_matrix_unpivots_to_long_cells(spark, small_dir):
    t = read_tables(spark, small_dir, ["observations", "compounds"])
    cells = ob.matrix_cells(t["observations"], t["compounds"])
    keys = ob.condition_keys(cells)
    wide = ob.matrix_wide(cells, t["compounds"], keys)
    assert wide.count() == t["compounds"].count()
    long = wide.unpivot("compound_id", keys, "env_org_proj_id", "value") \
        .where(F.col("value").isNotNull())
    expected = cells.where(F.col("value").isNotNull()).select("compound_id", "env_org_proj_id",
                                                              "value")
    assert as_bag(long.collect()) == as_bag(expected.collect())
    dense = ob.matrix_dense_cells(cells, t["compounds"], keys)
    assert dense.count() == t["compounds"].count() * len(keys)
    observed = dense.where("observed").select("compound_id", "env_org_proj_id", "action", "value")
    assert as_bag(observed.collect()) == as_bag(cells.collect())


def test_limit_is_a_prefix_of_the_order(spark, small_dir):
    tables = read_tables(spark, small_dir, RULE_TABLES)
    capped = rex.rules_table(tables, 16, "any", limit=20).collect()
    everything = rex.rules_table(tables, 16, "any").orderBy(
        *[F.col(c).asc_nulls_first() for c in rex.LIMIT_ORDER]).collect()
    assert len(capped) == 20
    assert as_bag(capped) == as_bag(everything[:20])
    assert rex.rules_table(tables, 16, "any", limit=-1).count() == len(everything)


def test_matrix_limit_keeps_whole_keys(spark, small_dir):
    t = read_tables(spark, small_dir, ["observations", "compounds"])
    cells = ob.matrix_cells(t["observations"], t["compounds"])
    limited = ob.matrix_limit(cells, 5)
    keys = [r[0] for r in limited.select("env_org_proj_id").distinct().collect()]
    assert len(keys) == 5
    assert limited.count() == cells.where(F.col("env_org_proj_id").isin(keys)).count()


def test_point_lookup_and_prefix(spark, small_dir):
    everything = rules.rules_any(spark, small_dir)
    one = everything.where(F.col("repo_rxn_id").isNotNull()).select(
        "repo_rxn_id", "rule_substrate_cpd").first()
    got = rules.rules_point_lookup(spark, small_dir, one[0], one[1])
    want = everything.where((F.col("repo_rxn_id") == one[0])
                            & (F.col("rule_substrate_cpd") == one[1]))
    assert_same_rows(got.collect(), want.collect())
    assert got.count() > 0
    assert rules.rules_point_lookup_hot(spark, small_dir).count() > 0
    assert rules.rules_point_lookup(spark, small_dir, "no such", "id").count() == 0


def test_no_join_has_a_block_of_keys_as_its_only_shuffle_key(spark, small_dir):
    t = read_tables(spark, small_dir, ["observations", "compounds"])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(ob.matrix_dense_cells(ob.matrix_cells(t["observations"], t["compounds"]), t["compounds"]), "simple")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    joins = [ln for ln in text.splitlines() if "SortMergeJoin" in ln]
    assert joins and not any(re.search(r"SortMergeJoin \[_block#\d+\]", ln) for ln in joins)


def test_dropped_plus_kept_is_every_rule(spark, odd_dir):
    tables = read_tables(spark, odd_dir, RULE_TABLES)
    kept = rex.rules_table(tables, 16, "any").count()
    dropped = rex.rules_dropped_report(tables, 16).count()
    assert kept + dropped == tables["rules"].where("diameter = 16").count()


def test_observations_are_read_once_for_cells_and_quarantine(spark, small_dir):
    t = read_tables(spark, small_dir, ["observations", "compounds", "environments",
                                       "organisms", "projects"])
    dims = t["environments"], t["organisms"], t["projects"]
    for df, scans in ((ob.matrix_cells(t["observations"], t["compounds"]), 1),
                      (ob.observation_quarantine(t["observations"], t["compounds"], *dims), 1),
                      (ob.matrix_key_check(t["observations"], t["compounds"], *dims), 2)):
        lines = plan_text(df, "simple").splitlines()
        assert sum("FileScan" in ln and "observations.parquet" in ln for ln in lines) == scans


def test_condition_limit(spark, small_dir):
    everything = observations.condition_attributes(spark, small_dir).collect()
    few = observations.condition_limit(spark, small_dir, 3).collect()
    assert len(few) == 3 and set(few) <= set(everything)
