"""Every query with reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from chemtab.jobs import observations, rules
from chemtab.jobs import sql as reference_sql
from tests.conftest import assert_same_rows, duck_rows


def job(name):
    for module in (rules, observations):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


NAMES = reference_sql.available()


def test_every_reference_sql_has_a_job():
    for name in NAMES:
        assert callable(job(name))


@pytest.mark.parametrize("name", NAMES)
def test_small_data(spark, small_dir, name):
    assert_same_rows(job(name)(spark, small_dir).collect(),
                     duck_rows(small_dir, reference_sql.load(name)))


@pytest.mark.parametrize("name", NAMES)
def test_odd_data(spark, odd_dir, name):
    assert_same_rows(job(name)(spark, odd_dir).collect(),
                     duck_rows(odd_dir, reference_sql.load(name)))


def test_columns_of_the_export(spark, small_dir):
    df = rules.rules_any(spark, small_dir)
    assert df.columns == ["reaction_id", "repo_rxn_id", "ec_numbers", "rule_substrate_id",
                          "rule_substrate_cpd", "direction", "diameter", "isStereo", "score",
                          "SMARTS", "Reactants", "rule_prod_ids", "rule_prod_stoichios",
                          "rxn_substrate_ids", "rxn_substrate_inchis", "rxn_product_ids",
                          "rxn_product_inchis", "Products", "Name"]
    types = dict(df.dtypes)
    assert types["reaction_id"] == "bigint" and types["diameter"] == "int"
    assert types["score"] == "double" and types["Name"] == "string"
