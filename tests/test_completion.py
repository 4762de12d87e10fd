"""Predicted matrix cells: which ones there are, and how good they are on cells taken away."""

from __future__ import annotations

import math

import numpy as np
import pytest

from chemtab.jobs import observations as obs
from chemtab.operators.completion import complete_matrix

CELLS = "compound_id long, env_org_proj_id string, value double"


def without_some(spark, values, share, seed=1):
    """``(cells, hidden)``: a share of the fields of an array as matrix cells, and a tenth of these apart."""
    random = np.random.default_rng(seed)
    lot = random.random(values.shape)
    known = [(int(i), f"c{j}", float(values[i, j])) for i, j in zip(*np.nonzero(lot < 0.9 * share))]
    hidden = {(int(i), f"c{j}"): values[i, j] for i, j in zip(*np.nonzero((lot >= 0.9 * share) & (lot < share)))}
    return spark.createDataFrame(known, CELLS), hidden


def error_ratio(cells, hidden):
    """The squared error over the hidden cells, and that of always guessing the mean."""
    said = {(r.compound_id, r.env_org_proj_id): r.predicted for r in complete_matrix(cells).collect()}
    mean = cells.agg({"value": "avg"}).first()[0]
    asked = [c for c in hidden if c in said]
    assert len(asked) > 0.95 * len(hidden) > 400
    return (np.mean([(said[c] - hidden[c]) ** 2 for c in asked]), np.mean([(mean - hidden[c]) ** 2 for c in asked]))


@pytest.mark.parametrize("low", (-1, 0.2))
def test_one_number_per_compound_and_condition(spark, low):
    random = np.random.default_rng(2)
    values = np.outer(random.uniform(low, 1, 400), random.uniform(low, 1, 60))
    ours, mean = error_ratio(*without_some(spark, values, 0.6))
    assert ours < 0.01 * mean


def test_noise_is_answered_with_the_mean(spark):
    ours, mean = error_ratio(*without_some(spark, np.random.default_rng(4).uniform(-1, 0.5, (900, 40)), 0.2))
    assert ours < 1.03 * mean


def test_cells_of_the_table(spark, odd_dir):
    cells = obs.matrix_cells(spark, odd_dir).collect()
    known = [c for c in cells if c.value is not None and -1 <= c.value <= 1]
    wanted = {(i, k) for i in {c.compound_id for c in known} for k in {c.env_org_proj_id for c in known}} \
        - {(c.compound_id, c.env_org_proj_id) for c in cells}
    got = obs.matrix_completion(spark, odd_dir).collect()
    assert len(got) == len(wanted) and {(r.compound_id, r.env_org_proj_id) for r in got} == wanted
    assert all(-1 <= r.predicted <= 1 for r in got)


def test_few_cells(spark):
    rows = [(1, "a", 0.5), (2, "b", 0.1), (2, "c", None), (3, "a", math.nan), (4, "b", 7.0)]
    got = complete_matrix(spark.createDataFrame(rows, CELLS)).collect()
    assert {(r.compound_id, r.env_org_proj_id) for r in got} == {(1, "b"), (2, "a")}
    assert all(-1 <= r.predicted <= 1 for r in got)
    assert complete_matrix(spark.createDataFrame(rows[2:], CELLS)).collect() == []
    assert complete_matrix(spark.createDataFrame([], CELLS)).collect() == []
