"""Hot-key split join equals the plain join; bounded broadcast."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chemtab.operators.joins import broadcast_if_small, hot_keys, split_hot_join
from chemtab.plans import rules_export as rex
from chemtab.schemas import RULE_TABLES
from chemtab.sources.tables import read_tables
from tests.conftest import as_bag


@pytest.fixture(scope="module")
def skewed(spark):
    # One key holds a third of the rows, a few keys are warm, one is null,
    # some fact keys have no dimension row and one dimension key has two rows.
    rows = [(i, 7 if i % 3 == 0 else (i % 5 if i % 7 else None), f"v{i % 4}") for i in range(600)]
    rows += [(1000, 99, "x"), (1000, 99, "x")]
    fact = spark.createDataFrame(rows, "fid long, k long, v string")
    dim = spark.createDataFrame([(7, "seven"), (1, "one"), (2, "two"), (3, "three"),
                                 (3, "three again"), (42, "unused")], "dk long, name string")
    return fact, dim


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_split_join_equals_plain_join(skewed, how):
    fact, dim = skewed
    plain = fact.join(dim, fact.k == dim.dk, how)
    split = split_hot_join(fact, dim, "k", "dk", how, rows_per_bucket=20)
    assert split.columns == plain.columns
    assert as_bag(split.collect()) == as_bag(plain.collect())


def test_hot_keys_are_bounded(skewed):
    fact, _ = skewed
    keys = {r._hot_key: r._buckets for r in hot_keys(fact, "k", 20, max_keys=2).collect()}
    assert len(keys) == 2 and keys[7] == 10
    assert {r._hot_key for r in hot_keys(fact, "k", 1000).collect()} == set()


def test_rules_export_with_split_reactions(spark, odd_dir):
    tables = read_tables(spark, odd_dir, RULE_TABLES)
    for mode in ("any", "seed"):
        split = rex.rules_table(tables, 16, mode, hot_key_rows=3)
        plain = rex.rules_table(tables, 16, mode, hot_key_rows=10**12)
        assert as_bag(split.collect()) == as_bag(plain.collect())


def test_broadcast_if_small(spark):
    small = spark.range(10)
    assert broadcast_if_small(small, 10) is not small
    assert broadcast_if_small(small, 9) is small
    assert broadcast_if_small(small.where(F.col("id") < 3), 5).count() == 3


def test_compound_lookup_with_split_names(spark, odd_dir):
    from chemtab.operators import compounds as cp
    t = read_tables(spark, odd_dir, ["compounds", "inchikey_lines"])
    lookup = cp.inchikey_lookup(t["inchikey_lines"])
    split = cp.compounds_with_inchikey(t["compounds"], lookup, hot_key_rows=1)
    plain = cp.compounds_with_inchikey(t["compounds"], lookup, hot_key_rows=10**12)
    assert as_bag(split.collect()) == as_bag(plain.collect())


def test_hot_keys_from_a_sample(spark):
    # Made-up keys: one key with 30,000 rows, 20,000 unique keys.
    fact = spark.range(50_000).select(
        F.when(F.col("id") < 30_000, F.lit(-1)).otherwise(F.col("id")).alias("k"))
    # At 1,000 rows per bucket the count runs on a 10 % sample.
    found = {r._hot_key: r._buckets for r in hot_keys(fact, "k", 1000).collect()}
    assert set(found) == {-1}
    assert 25 <= found[-1] <= 35
    dim = spark.createDataFrame([(-1, "hot"), (40_000, "cold")], "dk long, name string")
    split = split_hot_join(fact, dim, "k", "dk", "inner", rows_per_bucket=1000)
    assert split.groupBy("name").count().orderBy("name").collect() == \
        [("cold", 1), ("hot", 30_000)]
