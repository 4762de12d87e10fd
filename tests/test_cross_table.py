"""Cross tables of any width come back as they were written."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from chemtab.jobs import observations as obs
from chemtab.sinks.cross_table import read_cross_table, write_cross_table
from tests.conftest import as_bag


def test_more_columns_than_the_csv_reader_allows(spark, tmp_path):
    columns = spark.range(230_001).select((F.col("id") * 3).alias("c"))
    rows = spark.createDataFrame([("a",), ("b",), ("empty",)], "r string")
    cells = columns.where("c % 5 = 0").withColumn("r", F.explode(F.array(F.lit("a"), F.lit("b")))) \
        .withColumn("value", F.when(F.col("c") % 2 == 0, F.col("c") / 7))
    path = str(tmp_path / "wide")
    write_cross_table(cells, rows, columns, path, "r", "c", columns_per_file=30_000)
    back = read_cross_table(spark, path, "r", "c")
    assert as_bag(back.select("c", "r", "value").collect()) == as_bag(
        cells.where("value is not null").select("c", "r", "value").collect())
    names = []
    for block in range(8):
        (file,) = glob.glob(f"{path}/columns={block}/rows=0/*.txt")
        with open(file) as f:
            head, *lines = f.read().splitlines()
        head = head.split("\t")
        assert head[0] == "r" and [x.split("\t")[0] for x in lines] == ["a", "b", "empty"]
        assert {len(x.split("\t")) for x in lines} == {len(head)}
        names += map(int, head[1:])
    assert names == [3 * i for i in range(230_001)]


def test_profiles_equal_the_matrix(spark, odd_dir):
    cells = obs.matrix_cells(spark, odd_dir).where("value is not null").select("env_org_proj_id", "compound_id", "value")
    for width in (7, 10_000):
        assert as_bag(obs.condition_profile_file(spark, odd_dir, columns_per_file=width).collect()) == as_bag(cells.collect())


def test_without_columns_or_rows(spark, tmp_path):
    cells = spark.createDataFrame([], "r string, c long, value double")
    one = spark.createDataFrame([("a",)], "r string")
    write_cross_table(cells, one, cells.select("c"), str(tmp_path / "narrow"), "r", "c")
    write_cross_table(cells, one.limit(0), spark.range(3).toDF("c"), str(tmp_path / "flat"), "r", "c")
    assert [read_cross_table(spark, str(tmp_path / n), "r", "c").count() for n in ("narrow", "flat")] == [0, 0]


def test_export_summary_counts_what_the_tables_hold(spark, odd_dir):
    got = {r.file: tuple(r)[1:] for r in obs.observation_export_summary(spark, odd_dir).collect()}

    def filled(df):
        rows = df.collect()
        return len(rows), len(df.columns), sum(value is not None and value != "" for row in rows for value in row)

    cells, compounds = obs.matrix_cells(spark, odd_dir), obs.compounds_table(spark, odd_dir)
    height = compounds.count()
    assert got == {"condition": filled(obs.conditions(spark, odd_dir)), "compound": filled(compounds), "matrix": (
        height, 1 + cells.select("env_org_proj_id").distinct().count(), height + cells.where("value is not null").count())}


def test_a_line_is_split_once_not_for_each_field(spark, tmp_path):
    cells = spark.createDataFrame([("a", 1, 0.5), ("a", 2, 1.5), ("b", 2, 2.5)], "r string, c long, value double")
    path = str(tmp_path / "table")
    write_cross_table(cells, cells.select("r").distinct(), cells.select("c").distinct(), path, "r", "c")
    back = read_cross_table(spark, path, "r", "c")
    assert as_bag(back.select("r", "c", "value").collect()) == as_bag(cells.collect())
    plan = back._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert [step for step in plan if "split(" in step]
    assert not [step for step in plan if "split(" in step and "Generate" not in step]


def test_empty_and_null_row_keys(spark, tmp_path):
    cells = spark.createDataFrame([("", 1, 0.5), (None, 1, 1.5), ("a", 2, 2.5), ("a", 1, None)],
                                  "r string, c long, value double")
    path = str(tmp_path / "table")
    write_cross_table(cells, cells.select("r").distinct(), cells.select("c").distinct(), path, "r", "c")
    back = read_cross_table(spark, path, "r", "c").select("r", "c", "value")
    assert as_bag(back.collect()) == as_bag([("", 1, 0.5), ("a", 2, 2.5)])
