"""Network expansion, retrosynthesis and species groups against plain Python versions."""

from __future__ import annotations

import math
from collections import defaultdict

from chemtab import schemas as S
from chemtab.jobs import networks as jobs
from chemtab.operators.cycles import reaction_cycles
from chemtab.operators.networks import best_retro_routes, compound_scope
from chemtab.operators.joins import counted_side
from chemtab.operators.same_species import NAMES, species_merge
from chemtab.scratch import Scratch
from chemtab.sources.tables import read_table


def plain_scope(links):
    uses, makes = defaultdict(set), defaultdict(set)
    for reaction, role, chemical, _ in links:
        if chemical is not None and role in ("substrate", "product"):
            (uses if role == "substrate" else makes)[reaction].add(chemical)
    made = set().union(*makes.values()) if makes else set()
    reached = {c: 0 for used in uses.values() for c in used if c not in made}
    n = 0
    while True:
        n += 1
        new = {c for r, used in uses.items() if used <= reached.keys() for c in makes[r]} - reached.keys()
        if not new:
            return reached
        reached.update(dict.fromkeys(new, n))


def scope(df):
    rows = compound_scope(df).collect()
    got = {r.chemical_id: r["round"] for r in rows}
    assert len(got) == len(rows)
    return got


def test_compound_scope(spark, odd_dir):
    rows = read_table(spark, odd_dir, "reaction_links").collect()
    got = {r.chemical_id: r["round"] for r in jobs.compound_scope(spark, odd_dir).collect()}
    assert got == plain_scope(rows) and len(got) > 100


def test_scope_of_a_long_chain(spark):
    """Fifty reactions in a row, each needing the first chemical too, and one that waits for ever."""
    rows = [(i, role, c, None) for i in range(50)
            for role, c in (("substrate", i), ("substrate", 0), ("product", i + 1), ("product", i + 1))]
    rows += [(90, "substrate", 50, None), (90, "substrate", 71, None), (90, "product", 70, None),
             (91, "substrate", 70, None), (91, "product", 71, None),  # 70 and 71 need each other
             (92, "product", 80, None), (93, "substrate", None, None), (93, "Product", 81, None), (93, "ec", None, "1")]
    got = scope(spark.createDataFrame(rows, S.REACTION_LINKS))
    assert got == plain_scope(rows) and got[50] == 50 and not {70, 71, 80, 81} & got.keys()
    assert scope(spark.createDataFrame([], S.REACTION_LINKS)) == {}


def test_only_counted_small_sides_are_broadcast(spark):
    """However small Spark takes a table for, its count decides whether it passes through the driver."""
    ids = spark.range(5)
    for rows, join in ((5, "BroadcastHashJoin"), (6, "SortMergeJoin")):
        joined = spark.range(9).join(counted_side(ids, rows, max_rows=5), "id", "left_semi")
        assert join in joined._jdf.queryExecution().sparkPlan().toString() and joined.count() == 5


def test_scope_broadcasts_nothing_uncounted(spark, monkeypatch):
    """With no side counted as small, no round has a broadcast join."""
    monkeypatch.setattr("chemtab.operators.networks.counted_side", lambda df, rows: df.hint("merge"), raising=False)
    plans = []

    class Watched(Scratch):
        def save_counting(self, df, name, rows):
            if not name.endswith("-0"):
                plans.append(df._jdf.queryExecution().sparkPlan().toString())
            return super().save_counting(df, name, rows)

    rows = [(i, role, c, None) for i in range(3) for role, c in (("substrate", i), ("product", i + 1))]
    links = spark.createDataFrame(rows, S.REACTION_LINKS)
    assert compound_scope(links, Watched(spark, "scope")).count() == 4
    assert plans and not any("BroadcastHashJoin" in plan for plan in plans)


def plain_routes(rules, products, diameter=16):
    """Best scores by repeated full passes, and the steps to check first steps with."""
    parts = defaultdict(set)
    for p in products:
        if p.diameter == diameter and p.isStereo is not None:
            parts[p.reaction_id, p.substrate_id, p.isStereo].add(p.product_id)
    steps = [(r.substrate_id, r.reaction_id, r.score, parts[key]) for r in rules
             if r.diameter == diameter and r.score is not None and not math.isnan(r.score)
             and (key := (r.reaction_id, r.substrate_id, r.isStereo)) in parts]
    apart, best, changed = {s[0] for s in steps}, {}, True
    while changed:
        changed = False
        for chemical, _, score, made in steps:
            value = min([score, *(best.get(p, -math.inf) for p in made if p in apart)])
            if value > best.get(chemical, -math.inf):
                best[chemical], changed = value, True
    return best, steps, apart


def check_routes(rows, rules, products):
    best, steps, apart = plain_routes(rules, products)
    assert {r.chemical_id: r.best_score for r in rows} == best and len(rows) == len(best)
    first = {r.chemical_id: r.reaction_id for r in rows}
    for chemical, reaction in first.items():
        assert any(c == chemical and r == reaction and best[c] <= score
                   and all(best.get(p, -math.inf) >= best[c] for p in made if p in apart)
                   for c, r, score, made in steps)


def test_best_retro_routes(spark, odd_dir):
    rules, products = (read_table(spark, odd_dir, t).collect() for t in ("rules", "rule_products"))
    check_routes(jobs.best_retro_routes(spark, odd_dir).collect(), rules, products)


def test_routes_leave_circles(spark):
    """Chemicals 1 and 2 only lead to each other; 3 is best reached the long way round."""
    def rule(reaction, substrate, score, stereo=0, diameter=16):
        return reaction, substrate, 1, diameter, 1, stereo, score

    def product(reaction, substrate, made, stereo=0):
        return reaction, substrate, 16, stereo, made, 1

    rules = [rule(1, 1, .9), rule(2, 2, .9), rule(3, 3, .2), rule(4, 3, .8), rule(5, 4, .7), rule(5, 4, .6),
             rule(6, 4, 1.0), rule(7, 5, None), rule(8, 6, math.nan), rule(9, 7, .5, None), rule(10, 8, .5), rule(11, 9, .5, 0, 2)]
    products = [product(1, 1, 2), product(2, 2, 1), product(3, 3, 100), product(4, 3, 4), product(4, 3, 101),
                product(5, 4, 102), product(5, 4, 102), product(6, 4, 3), product(6, 4, 1), product(7, 5, 100),
                product(8, 6, 100), product(9, 7, 100, None), product(10, 8, 5), product(11, 9, 100)]
    tables = spark.createDataFrame(rules, S.RULES), spark.createDataFrame(products, S.RULE_PRODUCTS)
    rows = best_retro_routes(*tables).collect()
    check_routes(rows, *(t.collect() for t in tables))
    assert {r.chemical_id: (r.best_score, r.reaction_id) for r in rows} == {3: (.7, 4), 4: (.7, 5), 8: (.5, 10)}
    assert best_retro_routes(tables[0].limit(0), tables[1]).count() == 0


def test_route_rounds_write_only_what_got_better(spark):
    """A chain of fifteen steps: each chemical's route is written once, not again in every round."""
    written = []

    class Watched(Scratch):
        def save_counting(self, df, name, rows):
            saved, n = super().save_counting(df, name, rows)
            written.append(saved.count())
            return saved, n

    rules = spark.createDataFrame([(i, i, 1, 16, 1, 0, 0.5) for i in range(15)], S.RULES)
    products = spark.createDataFrame([(i, i, 16, 0, i + 1, 1) for i in range(15)], S.RULE_PRODUCTS)
    assert best_retro_routes(rules, products, scratch=Watched(spark, "routes")).count() == 15
    assert sum(written) <= 2 * 15  # a route and a step to judge for each


def plain_groups(rows):
    group = {r.id: r.id for r in rows}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    seen = {}
    for r in rows:
        for name in NAMES:
            if r[name]:
                a, b = top(r.id), top(seen.setdefault((name, r[name]), r.id))
                group[max(a, b)] = min(a, b)
    return {i: top(i) for i in group}


def check_groups(df, rows):
    expected = plain_groups(rows)
    got = {r.id: (r.group_id, r.n_species) for r in df.collect()}
    sizes = defaultdict(int)
    for g in expected.values():
        sizes[g] += 1
    assert got == {i: (g, sizes[g]) for i, g in expected.items()}


def test_species_merge(spark, odd_dir):
    check_groups(jobs.species_merge(spark, odd_dir), read_table(spark, odd_dir, "chemical_species").collect())


def test_species_merge_with_a_common_text_and_a_chain(spark):
    rows = [(i, "cpd1" if i % 3 == 0 else None, None, None, None, None, "") for i in range(300)]
    # A chain in which neighbours share a text, and equal texts in different columns.
    rows += [(1000 - i, None, f"b{i // 2}", f"k{(i + 1) // 2}", None, None, None) for i in range(40)]
    rows += [(2000, "x", None, None, None, None, None), (2001, None, "x", None, None, None, None),
             (2002, "X", None, None, None, None, None), (2003, "x ", None, None, None, None, None)]
    species = spark.createDataFrame(rows, S.CHEMICAL_SPECIES)
    check_groups(species_merge(species), species.collect())
    assert species_merge(species.limit(0)).count() == 0


def check_cycles(df, links):
    """Groups by searching forwards from every chemical."""
    makes, uses, chemicals = defaultdict(set), defaultdict(set), set()
    for reaction, role, chemical, _ in links:
        if chemical is not None and role in ("substrate", "product"):
            chemicals.add(chemical)
            (uses[chemical] if role == "substrate" else makes[reaction]).add(reaction if role == "substrate" else chemical)
    reached = {}
    for start in chemicals:
        seen, todo = {start}, [start]
        while todo:
            new = {c for r in uses[todo.pop()] for c in makes[r]} - seen
            seen |= new
            todo += new
        reached[start] = seen
    expected = {}
    for c in chemicals:
        group = {x for x in reached[c] if c in reached[x]}
        expected[c] = min(group), len(group)
    rows = df.collect()
    assert {r.chemical_id: (r.group_id, r.n_chemicals) for r in rows} == expected and len(rows) == len(expected)


def test_reaction_cycles(spark, odd_dir):
    check_cycles(jobs.reaction_cycles(spark, odd_dir), read_table(spark, odd_dir, "reaction_links").collect())


def test_circles_joined_one_way(spark):
    """Two circles with a one-way bridge, a chain, a chemical that makes itself, and one that all reactions use."""
    edges = [(1, 2), (2, 3), (3, 1), (3, 7), (7, 5), (5, 7), (20, 19), (19, 18), (18, 17), (30, 30), (5, 20), (17, 40)]
    rows = [(r, role, c, None) for r, (a, b) in enumerate(edges) for role, c in (("substrate", a), ("substrate", 0), ("product", b))]
    links = spark.createDataFrame([*rows, *rows, (99, "product", None, None), (99, "ec", 1, "1")], S.REACTION_LINKS)
    check_cycles(reaction_cycles(links), links.collect())
    assert reaction_cycles(links.limit(0)).count() == 0
