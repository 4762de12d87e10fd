"""Hard negatives against all pairs, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from chemtab.llm.hard_negatives import hard_negatives, visited_cells

VECTORS = "vec_id long, embedding array<double>, label int, cell string"


def plain(rows):
    known = {i: ([math.floor(256 * x) for x in v], label) for i, v, label, _ in rows
             if v and len(v) == 12 and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for anchor in (i for i in known if i % 10 == 0):
        scores = sorted((-sum(x * y for x, y in zip(known[anchor][0], v, strict=True)), i)
                        for i, (v, _) in known.items() if i != anchor)
        alike = [(-s, i) for s, i in scores if known[i][1] == known[anchor][1]][:5]
        for p, positive in alike:
            fits = [(-s, i) for s, i in scores if known[i][1] != known[anchor][1] and 50 * p <= -100 * s <= 95 * p][:3]
            out |= {(anchor, positive, rank, i, p, n) for rank, (n, i) in enumerate(fits, 1)}
    return out


@pytest.mark.parametrize("clustered", [False, True])
def test_hard_negatives(spark, clustered):
    random = np.random.default_rng(5)
    made = random.normal(size=(900, 12))
    if clustered:
        made = random.normal(size=(9, 12))[random.integers(0, 9, 900)] * 3 + made * 0.1
    made[300:600] = made[1]  # a vector that a third of all rows share
    rows = [(i, v.tolist(), int(random.integers(0, 4)), "x") for i, v in enumerate(made)]
    rows += [(1000, None, 1, "x"), (1010, [0.0] * 12, 1, "x"), (1020, [math.nan] * 12, 1, "x"), (1030, [1.0], 1, "x"),
             (1040, [None] * 12, 1, "x"), (1050, [], 1, "x"), (1060, [1.0] * 12, None, "x"), (1070, [1.0] * 12, 77, "x")]
    got = hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 10 == 0)
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found)) and set(found) == plain(rows)
    assert hard_negatives(spark.createDataFrame(rows[:0], VECTORS), F.lit(True)).count() == 0


def test_cells_come_by_their_bound():
    random = np.random.default_rng(1)
    first, second = random.normal(size=7), random.normal(size=5)
    sums = (first[:, None] + second).ravel()
    found = visited_cells((first, second), 0.5)
    assert set(found) == set(np.flatnonzero(sums >= 0.5).tolist())
    assert [sums[c] for c in found] == sorted((sums[c] for c in found), reverse=True)
