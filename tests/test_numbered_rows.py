"""Numbered exports agree with the plain export and its order."""

from __future__ import annotations

import math

from chemtab.jobs import rules
from chemtab.plans.rules_export import LIMIT_ORDER
from tests.conftest import as_bag


def place(row):
    """How Spark orders a row upwards: null first, NaN last."""
    values = [row[c] for c in LIMIT_ORDER]
    return [(0, 0) if v is None else (2, 0) if isinstance(v, float) and math.isnan(v) else
            (1, v.encode() if isinstance(v, str) else v) for v in values]


def check_numbers(rows):
    rows = sorted(rows, key=lambda r: r.row_no)
    assert [r.row_no for r in rows] == list(range(1, len(rows) + 1))
    places = [place(r) for r in rows]
    assert places == sorted(places)


def test_every_diameter_is_numbered_without_gaps(spark, odd_dir):
    rows = rules.rules_limit_large(spark, odd_dir).collect()
    for diameter in {r.diameter for r in rows}:
        check_numbers([r for r in rows if r.diameter == diameter])
    one = rules.rules_limit_capped(spark, odd_dir)
    assert as_bag(one.drop("row_no").collect()) == as_bag(rules.rules_limit(spark, odd_dir).collect())
