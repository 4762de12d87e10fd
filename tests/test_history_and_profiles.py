"""Cell periods, similar reactions, score profiles and excretion against plain versions."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from chemtab import schemas as S
from chemtab.jobs import networks
from chemtab.jobs import observations as obs
from chemtab.operators.ec_classes import ec_classes
from chemtab.operators.history import matrix_periods
from chemtab.operators.makers import excretion_explained
from chemtab.operators.observations import matrix_cells
from chemtab.operators.similar_reactions import similar_reactions
from chemtab.sources.tables import read_table
from tests.conftest import as_bag, norm


def plain_periods(observations, known):
    cells = defaultdict(list)
    for o in sorted(observations):
        ids = o.environment_id, o.organism_id, o.project_id
        if o.action in ("I", "E", "N", "D") and o.compound_id in known and None not in ids:
            value = {"I": -1, "E": 1}.get(o.action)
            value = None if value is None or o.confidence is None else value * o.confidence
            periods = cells[o.compound_id, "eop_E{}-O{}-P{}".format(*ids)]
            if not periods or norm((o.action, value)) != norm(periods[-1][1:]):
                periods.append((o.id, o.action, value))
    return [(*cell, at, (periods[i + 1:] or [(None,)])[0][0], action, value)
            for cell, periods in cells.items() for i, (at, action, value) in enumerate(periods)]


def test_periods_over_many_partitions(spark, odd_dir):
    """One cell with most of the rows lies across several sorted partitions."""
    rows = [(i, 1, 1, 1, 1, "IEND"[i // 90 % 4], (0.0, None, math.nan, 0.5)[i // 30 % 4]) for i in range(0, 3000, 2)]
    rows += [(i, i % 7, i % 3, 1, 1, ("I", "X", None)[i % 5 % 3], -0.0 if i % 4 == 1 else 0.0) for i in range(1, 900, 2)]
    made = spark.createDataFrame(rows, S.OBSERVATIONS)
    compounds = spark.createDataFrame([(i, None, None, None) for i in range(6)], S.COMPOUNDS)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "9")
    try:
        got = matrix_periods(made, compounds).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert as_bag(got) == as_bag(plain_periods(made.collect(), range(6))) and len(got) > 100
    assert matrix_periods(made.limit(0), compounds).count() == 0


def test_matrix_can_be_read_at_any_observation(spark, odd_dir):
    periods = obs.matrix_as_of(spark, odd_dir).cache()
    observations, compounds = (read_table(spark, odd_dir, t) for t in ("observations", "compounds"))
    assert as_bag(periods.collect()) == as_bag(plain_periods(observations.collect(), {r.id for r in compounds.collect()}))
    for at in (observations.approxQuantile("id", [0.5], 0.0)[0], 1 << 60):
        then = periods.where(f"from_id <= {at:.0f} and (to_id is null or to_id > {at:.0f})")
        cells = matrix_cells(observations.where(f"id <= {at:.0f}"), compounds)
        assert as_bag(then.select(cells.columns).collect()) == as_bag(cells.collect())


def check_similar(rows, links):
    sets = defaultdict(set)
    for reaction, role, chemical, _ in links:
        if role in ("substrate", "product") and chemical is not None:
            sets[reaction].add(chemical)
    expected, having = {}, defaultdict(set)
    for r, own in sets.items():
        for c in own:
            having[c].add(r)
    for r, own in sets.items():
        near = Counter(x for c in own for x in having[c] if x != r)
        alike = [(-n / (len(own) + len(sets[x]) - n), x) for x, n in near.items() if n / (len(own) + len(sets[x]) - n) >= 0.8]
        if alike:
            best = min(alike)
            expected[r] = (len(alike), best[1], -best[0])
    assert {r.reaction_id: tuple(r)[1:] for r in rows} == expected and len(rows) == len(expected)


def test_similar_reactions(spark, odd_dir):
    check_similar(networks.similar_reactions(spark, odd_dir).collect(), read_table(spark, odd_dir, "reaction_links").collect())


def test_similar_reactions_with_copies_and_a_common_chemical(spark):
    sets = {i: {0, *range(1, 6)} - {i % 6} for i in range(12)} | {i: {0} for i in range(20, 60)}
    sets |= {i: {0, *range(100 + i // 2, 111 + i // 2)} for i in range(60, 90)} | {90: set(), 91: {500}}
    rows = [(r, ("substrate", "product")[(r + c) % 2], c, None) for r, own in sets.items() for c in own]
    links = spark.createDataFrame([*rows, *rows[:40], (90, "substrate", None, None), (91, "ec", 0, "1.1")], S.REACTION_LINKS)
    check_similar(similar_reactions(links).collect(), links.collect())
    assert similar_reactions(links.limit(0)).count() == 0


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_score_profile(spark, request, data):
    data_dir = request.getfixturevalue(data)
    classes = defaultdict(list)
    for r in ec_classes(read_table(spark, data_dir, "reaction_links")).where("level = 1").collect():
        classes[r.reaction_id].append(r.ec_class)
    scores, reactions = defaultdict(list), defaultdict(set)
    for r in read_table(spark, data_dir, "rules").collect():
        if r.score is not None and not math.isnan(r.score):
            for key in ((c, d) for c in classes[r.reaction_id] for d in (r.diameter, None)):
                scores[key].append(r.score)
                reactions[key].add(r.reaction_id)
    rows = networks.score_profile(spark, data_dir).collect()
    assert {(r.ec_class, r.diameter): r.n_rules for r in rows} == {k: len(v) for k, v in scores.items()}
    for r in rows:
        own, n = scores[r.ec_class, r.diameter], len(reactions[r.ec_class, r.diameter])
        assert abs(r.n_reactions - n) <= 0.05 * n
        for share, p in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert sum(s < p for s in own) <= (share + 0.01) * len(own) and sum(s <= p for s in own) >= (share - 0.01) * len(own)


def test_excretion_explained(spark):
    """Compound 1 has two makers, one fed by what is taken up; keys decide, not ids."""
    cells = spark.createDataFrame([(1, "a", "E", 1.0), (2, "a", "I", None), (1, "b", "E", 1.0), (3, "b", "I", 1.0),
                                   (4, "b", "E", 1.0), (5, "b", "N", None), (9, "b", "E", 1.0)],
                                  "compound_id long, env_org_proj_id string, action string, value double")
    compounds = spark.createDataFrame([(1, "K1"), (2, "K2"), (3, ""), (4, None), (5, "K2"), (9, "K9")], "id long, inchi_key string")
    species = spark.createDataFrame([(i, *[None] * 5, k) for i, k in ((11, "K1"), (12, "K1"), (13, "K2"), (14, ""), (15, None))],
                                    S.CHEMICAL_SPECIES)
    links = [(1, "product", 11), (1, "product", 12), (1, "substrate", 13), (1, "substrate", 13), (2, "product", 12),
             (2, "substrate", 14), (3, "substrate", 11), (4, "product", 14), (4, "product", 15)]
    got = excretion_explained(cells, compounds, species, spark.createDataFrame([(*x, None) for x in links], S.REACTION_LINKS))
    assert {tuple(r) for r in got.collect()} == {("a", 1, 2, 1), ("b", 1, 2, 0), ("b", 4, 0, 0), ("b", 9, 0, 0)}
