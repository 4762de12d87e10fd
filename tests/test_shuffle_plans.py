"""The queries as planned for large inputs: no broadcast joins, skew splitting forced.

Small test tables make Spark broadcast most joins; these settings make it
plan sort-merge joins and split "skewed" partitions at tiny sizes, so the
paths a large cluster takes are exercised on the odd data set.
"""

from __future__ import annotations

import pytest

from chemtab.jobs import observations, rules
from chemtab.jobs import sql as reference_sql
from tests.conftest import assert_same_rows, duck_rows

LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture(scope="module")
def large_plans(spark):
    saved = {k: spark.conf.get(k, None) for k in LARGE_INPUT_CONF}
    for key, value in LARGE_INPUT_CONF.items():
        spark.conf.set(key, value)
    yield spark
    for key, value in saved.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def _job(name):
    return getattr(rules, name, None) or getattr(observations, name)


@pytest.mark.parametrize("name", reference_sql.available())
def test_odd_data_with_shuffle_joins(large_plans, odd_dir, name):
    got = _job(name)(large_plans, odd_dir)
    assert_same_rows(got.collect(), duck_rows(odd_dir, reference_sql.load(name)))


def joins(df):
    """The planned joins, one line each."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    return [line for line in plan.splitlines() if "Join" in line]


def test_rows_of_a_common_product_are_not_sorted(large_plans, odd_dir):
    [join] = joins(rules.rule_products_named(large_plans, odd_dir))
    assert "ShuffledHashJoin [product_id" in join


def test_rows_of_a_common_product_with_a_seed_id_are_not_sorted(large_plans, odd_dir):
    [join] = joins(rules.rule_products_seed_named(large_plans, odd_dir))
    assert "ShuffledHashJoin [product_id" in join


def test_lists_of_products_with_a_seed_id_do_not_sort_a_common_product(large_plans, odd_dir):
    [join] = joins(rules.rule_product_lists_seed(large_plans, odd_dir))
    assert "ShuffledHashJoin [product_id" in join


def shuffles_of_rules(df):
    """The planned shuffles by reaction, one line each."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange hashpartitioning(reaction_id" in line]


def test_product_lists_keep_the_diameters_of_a_rule_together(large_plans, odd_dir):
    [shuffle] = shuffles_of_rules(rules.rule_product_lists(large_plans, odd_dir))
    assert "isStereo" in shuffle and "diameter" not in shuffle


def test_product_pairs_keep_the_diameters_of_a_rule_together(large_plans, odd_dir):
    [shuffle] = shuffles_of_rules(rules.rule_product_pairs(large_plans, odd_dir))
    assert "isStereo" in shuffle and "diameter" not in shuffle


def test_rules_of_a_common_template_are_not_sorted(large_plans, odd_dir):
    found = joins(rules.rules_export(large_plans, odd_dir, None, "seed"))
    assert any("ShuffledHashJoin [smarts_id" in join for join in found)


def test_rules_of_other_reactions_leave_first(large_plans, odd_dir):
    """The innermost join of the rules keeps those of exported reactions."""
    found = joins(rules.rules_export(large_plans, odd_dir, None))
    assert any("ShuffledHashJoin [reaction_id" in join and "LeftSemi" in join for join in found)


def test_numbered_export_sorts_no_template(large_plans, odd_dir, monkeypatch):
    """What is numbered comes from a hash join with the templates."""
    seen = []
    monkeypatch.setattr(rules.rex, "numbered_rows", lambda df, *_, **__: seen.append(df) or df)
    rules.rules_limit_large(large_plans, odd_dir)
    assert any("ShuffledHashJoin [smarts_id" in join for join in joins(seen[0]))
