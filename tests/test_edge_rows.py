"""Small hand-built tables for the edge cases of each operator."""

from __future__ import annotations


from pyspark.sql import functions as F

from chemtab.functions import text as tx
from chemtab.operators import compounds as cp
from chemtab.operators import observations as ob
from chemtab.operators import reactions as rx
from chemtab.operators import rules as ru
from chemtab.operators import species as sp
from chemtab.plans import rules_export as rex
from chemtab import schemas as S


def species_rows(spark, rows):
    return spark.createDataFrame(rows, S.CHEMICAL_SPECIES)


def test_compound_id_fallback_order(spark):
    df = species_rows(spark, [
        (1, None, None, "C1", None, None, "K1"),
        (2, None, "b2", "C2", None, None, None),
        (3, None, None, None, None, None, "K3"),
        (4, "", "b4", None, None, None, None),
        (5, None, None, None, None, "MNXM5", None),
    ])
    got = {r.id: r.repo_cpd_id for r in sp.compound_repo_ids(df).collect()}
    assert got == {1: "C1", 2: "b2", 3: None, 4: "", 5: "MNXM5"}
    seed = {r.id: r.repo_cpd_id for r in sp.seed_compounds(df).collect()}
    assert seed == {4: ""}


def test_reaction_id_fallback_ends_with_mnxr(spark):
    df = spark.createDataFrame([(1, None, None, None, None, "MNXR1"),
                                (2, " rxn2", "b", None, None, None),
                                (3, None, None, None, None, None)], S.REACTIONS)
    got = {r.id: r.repo_rxn_id for r in rx.reaction_repo_ids(df).collect()}
    assert got == {1: "MNXR1", 2: " rxn2", 3: None}


def test_direction_stereo_and_name(spark):
    df = spark.createDataFrame(
        [(1, "rxn1", "cpd1", 16, -1, 1), (2, "rxn2", "cpd2", 4, 1, 0), (3, "rxn3", "c", 2, 0, None),
         (4, "rxn4", "c", 2, None, 1), (5, None, "c", 2, 1, 1), (6, "rxn6", None, 2, 1, 1)],
        "reaction_id long, repo_rxn_id string, rule_substrate_cpd string, diameter int, "
        "direction int, isStereo int")
    got = {r.reaction_id: r.Name for r in df.select("reaction_id", tx.rule_name().alias("Name"))
           .collect()}
    assert got == {1: "<1|rxn1|cpd1|16|reverse|isStereo>", 2: "<2|rxn2|cpd2|4|forward>",
                   3: "<3|rxn3|c|2|forward>", 4: "<4|rxn4|c|2|forward|isStereo>",
                   5: None, 6: None}


def test_products_placeholder(spark):
    df = spark.createDataFrame([(-2,), (0,), (1,), (3,), (None,)], "t long")
    got = [r[0] for r in df.select(tx.products_placeholder("t")).collect()]
    assert got == ["Any", "Any", "Any", "Any;Any;Any", None]


def test_unwrap_products(spark):
    # Made-up templates exercising the parenthesis rule.
    rows = [("A>>(B.C)", 2, "A>>B.C"), ("A>>(B.C)", 1, "A>>(B.C)"), ("A>>(B)x", 2, "A>>(B)x"),
            ("A>>(B).(C)", 2, "A>>B).(C"), ("A>>(B.C)", None, "A>>(B.C)"),
            ("A>>(B\nC)", 2, "A>>(B\nC)"), ("X>>(Y\n)>>(B)", 3, "X>>(Y\n)>>B"),
            ("A>>(B\rC)", 2, "A>>B\rC"), ("A>>(B)\n", 2, "A>>(B)\n")]
    df = spark.createDataFrame([(r[0], r[1]) for r in rows], "s string, t long")
    got = [r[0] for r in df.select(tx.unwrap_products("s", "t")).collect()]
    assert got == [r[2] for r in rows]


def test_prefix_ignores_ascii_case_only(spark):
    df = spark.createDataFrame([("rxn1",), ("RXN1",), ("Rxn1",), (" rxn1",), ("R_1",), (None,),
                                ("rx",)], "s string")
    got = [r[0] for r in df.select(tx.starts_with_rxn("s")).collect()]
    assert got == [True, True, True, False, False, False, False]


def test_product_lists_null_rules(spark):
    species = species_rows(spark, [(10, "A", None, None, None, None, None),
                                   (11, None, None, None, None, None, None),
                                   (12, None, "b12", None, None, None, None)])
    products = spark.createDataFrame([
        (1, 1, 16, 0, 10, 1), (1, 1, 16, 0, 11, 2),          # id list shorter than amounts
        (2, 1, 16, 0, 11, 1),                                 # no named product at all
        (3, 1, 16, None, 10, None), (3, 1, 16, None, 10, 2),  # null stereo is its own group
        (4, 1, 16, 1, 99, 1),                                 # product is not a species
        (5, 1, 16, 1, 12, 1), (5, 1, 16, 1, 10, 1), (5, 1, 16, 1, 12, 1),  # repeats kept
    ], S.RULE_PRODUCTS)
    got = {(r.reaction_id, r.isStereo): (r.rule_prod_ids, r.rule_prod_stoichios, r.total_stoichios)
           for r in ru.rule_product_lists(products, species).collect()}
    assert got == {(1, 0): ("A", "1,2", 3), (2, 0): (None, "1", 1),
                   (3, None): ("A,A", "2", 2), (5, 1): ("A,b12,b12", "1,1,1", 3)}
    seed = {r.reaction_id: (r.rule_prod_ids, r.total_stoichios)
            for r in ru.rule_product_lists(products, species, "seed").collect()}
    assert seed == {1: ("A", 1), 3: ("A,A", 2), 5: ("A", 1)}
    pairs = {r.reaction_id: [tuple(p) for p in r.products]
             for r in ru.rule_product_pairs(products, species).collect()}
    assert pairs[3] == [(10, "A", None), (10, "A", 2)]
    assert pairs[1] == [(10, "A", 1), (11, None, 2)]


def test_products_with_diameters_together(spark):
    """Diameters that share a partition stay groups of their own, also with nulls and repeats."""
    species = species_rows(spark, [(10, "A", None, None, None, None, None),
                                   (11, None, None, None, None, None, None)])
    products = spark.createDataFrame([
        (1, 1, 2, 0, 10, 1), (1, 1, 4, 0, 10, 1), (1, 1, 4, 0, 11, 2),  # one more product at 4
        (1, 1, 4, None, 10, None), (1, 1, 6, None, 10, 3), (1, 1, 6, None, 10, 3),
        (1, 1, 8, 0, 99, 1),                                            # product is not a species
    ], S.RULE_PRODUCTS)
    got = ru.rule_product_lists(products, species, diameters_together=True).collect()
    assert sorted(map(tuple, got), key=str) == [
        (1, 1, 2, 0, "A", "1", 1), (1, 1, 4, 0, "A", "1,2", 3),
        (1, 1, 4, None, "A", None, None), (1, 1, 6, None, "A,A", "3,3", 6)]
    assert ru.rule_product_lists(products.limit(0), species, diameters_together=True).count() == 0
    pairs = {(r.diameter, r.isStereo): ([tuple(p) for p in r.products], r.n_products, r.total_stoichios)
             for r in ru.rule_product_pairs(products, species, diameters_together=True).collect()}
    assert pairs == {(2, 0): ([(10, "A", 1)], 1, 1), (4, 0): ([(10, "A", 1), (11, None, 2)], 2, 3),
                     (4, None): ([(10, "A", None)], 1, None), (6, None): ([(10, "A", 3)] * 2, 2, 6)}


def _rule_tables(spark):
    species = species_rows(spark, [(1, "cpdS", None, None, None, None, "KS"),
                                   (2, None, "bP", None, None, None, "KP"),
                                   (3, "cpdQ", None, None, None, None, None)])
    reactions = spark.createDataFrame([(100, "rxn100", None, None, None, None),
                                       (101, "RXN101", None, None, None, None),
                                       (102, "R_102", None, None, None, "MNXR102"),
                                       (103, None, "b103", None, None, None)], S.REACTIONS)
    smarts = spark.createDataFrame([(7, "[C:1]>>([C:1].[O])"), (8, "[C:1]>>[C:1]")], S.SMARTS)
    rules = spark.createDataFrame([
        (100, 1, 7, 16, -1, 0, 0.5),    # kept
        (100, 1, 7, 16, -1, 0, 0.5),    # exact repeat, kept twice
        (100, 1, 7, 16, 1, 0, 0.2),     # other direction, same products
        (101, 1, 8, 16, 1, 1, None),    # upper-case seed, kept
        (102, 1, 7, 16, 1, 0, 0.1),     # seed does not start with rxn
        (103, 3, 7, 16, 1, 0, 0.1),     # no seed id
        (104, 1, 7, 16, 1, 0, 0.1),     # no reaction row
        (100, 1, 9, 16, 1, 0, 0.1),     # no template
        (100, 9, 7, 16, 1, 0, 0.1),     # no substrate species
        (100, 3, 7, 16, 1, None, 0.1),  # null stereo: no products
        (100, 1, 7, 4, 1, 0, 0.1),      # other diameter
    ], S.RULES)
    products = spark.createDataFrame([
        (100, 1, 16, 0, 2, 2), (101, 1, 16, 1, 3, 1), (102, 1, 16, 0, 2, 1),
        (103, 3, 16, 0, 2, 1), (104, 1, 16, 0, 2, 1), (100, 9, 16, 0, 2, 1),
        (100, 3, 16, None, 2, 1), (100, 1, 4, 0, 3, 1), (104, 1, 16, 0, 3, 1),
        (103, 3, 16, 0, 3, 2)], S.RULE_PRODUCTS)
    links = spark.createDataFrame([
        (100, "ec", None, "1.1.1.1"), (100, "ec", None, " 1.1.1.1"), (100, "ec", None, "1.1.1.1"),
        (100, "ec", None, None), (100, "substrate", 1, None), (100, "substrate", 1, None),
        (100, "substrate", 9, None), (100, "product", 2, None), (100, "product", None, None),
        (102, "ec", None, "2.7.1.-"), (103, "product", 3, None)], S.REACTION_LINKS)
    return {"rules": rules, "smarts": smarts, "chemical_species": species,
            "rule_products": products, "reactions": reactions, "reaction_links": links}


def test_rules_export_any_mode(spark):
    tables = _rule_tables(spark)
    rows = rex.rules_table(tables, 16, "any").collect()
    got = sorted((r.reaction_id, r.direction, r.repo_rxn_id, r.SMARTS, r.Products, r.ec_numbers,
                  r.rxn_substrate_ids, r.rxn_product_ids, r.rxn_product_inchis, r.Name)
                 for r in rows)
    assert got == [
        (100, -1, "rxn100", "[C:1]>>[C:1].[O]", "Any;Any", " 1.1.1.1,1.1.1.1", "cpdS", "bP", "KP",
         "<100|rxn100|cpdS|16|reverse>"),
        (100, -1, "rxn100", "[C:1]>>[C:1].[O]", "Any;Any", " 1.1.1.1,1.1.1.1", "cpdS", "bP", "KP",
         "<100|rxn100|cpdS|16|reverse>"),
        (100, 1, "rxn100", "[C:1]>>[C:1].[O]", "Any;Any", " 1.1.1.1,1.1.1.1", "cpdS", "bP", "KP",
         "<100|rxn100|cpdS|16|forward>"),
        (101, 1, "RXN101", "[C:1]>>[C:1]", "Any", None, None, None, None,
         "<101|RXN101|cpdS|16|forward|isStereo>"),
    ]
    report = {(r.reaction_id, r.substrate_id, r.smarts_id, r.isStereo): r.reason
              for r in rex.rules_dropped_report(tables, 16).collect()}
    assert report == {(102, 1, 7, 0): "reaction_prefix", (103, 3, 7, 0): "no_reaction",
                      (104, 1, 7, 0): "no_reaction", (100, 1, 9, 0): "no_template",
                      (100, 9, 7, 0): "no_substrate", (100, 3, 7, None): "no_products"}


def test_rules_export_seed_mode(spark):
    tables = _rule_tables(spark)
    rows = rex.rules_table(tables, 16, "seed").collect()
    got = sorted((r.reaction_id, r.direction, r.repo_rxn_id, r.rule_prod_ids, r.Products,
                  r.rxn_product_ids, r.SMARTS, r.Name) for r in rows)
    # Only rules whose substrate and some product have a seed id remain; the
    # rule without a reaction row stays with null reaction columns.
    assert got == [
        (101, 1, "RXN101", "cpdQ", "Any", None, "[C:1]>>[C:1]",
         "<101|RXN101|cpdS|16|forward|isStereo>"),
        (103, 1, "b103", "cpdQ", "Any;Any", "cpdQ", "[C:1]>>[C:1].[O]",
         "<103|b103|cpdQ|16|forward>"),
        (104, 1, None, "cpdQ", "Any", None, "[C:1]>>([C:1].[O])", None),
    ]


def test_cell_decoding_and_last_write(spark):
    obs = spark.createDataFrame([
        (1, 1, 1, 1, 1, "E", 0.5), (2, 1, 1, 1, 1, "N", 0.9),      # N overwrites E
        (3, 2, 1, 1, 1, "E", 0.5), (4, 2, 1, 1, 1, "X", 0.9),      # X writes nothing
        (5, 3, 1, 1, 1, "I", 0.0),                                  # -0.0
        (6, 4, 1, 1, 1, "I", 0.25), (7, 4, 1, 1, 2, "D", 0.3),
        (8, 5, 1, 1, 1, "i", 0.1), (9, 5, 1, None, 1, "E", 0.1),   # invalid only
        (10, 99, 1, 1, 1, "E", 0.1),                                # unknown compound
        (11, 1, 1, 1, 1, "", 0.1), (12, 4, 1, 1, 1, "E", None),
    ], S.OBSERVATIONS)
    compounds = spark.createDataFrame([(i, f"c{i}", "C1", 1.0) for i in range(1, 7)], S.COMPOUNDS)
    cells = {(r.compound_id, r.env_org_proj_id): (r.action, r.value)
             for r in ob.matrix_cells(obs, compounds).collect()}
    assert cells == {(1, "eop_E1-O1-P1"): ("N", None), (2, "eop_E1-O1-P1"): ("E", 0.5),
                     (3, "eop_E1-O1-P1"): ("I", -0.0), (4, "eop_E1-O1-P1"): ("E", None),
                     (4, "eop_E1-O1-P2"): ("D", None)}
    wide = {r.compound_id: r.asDict() for r in ob.matrix_wide(
        ob.matrix_cells(obs, compounds), compounds).collect()}
    assert sorted(wide) == [1, 2, 3, 4, 5, 6]
    assert wide[2]["eop_E1-O1-P1"] == 0.5 and wide[6]["eop_E1-O1-P1"] is None
    dense = ob.matrix_dense_cells(ob.matrix_cells(obs, compounds), compounds).collect()
    assert len(dense) == 6 * 2
    flags = {(r.compound_id, r.env_org_proj_id): r.observed for r in dense}
    assert flags[(1, "eop_E1-O1-P1")] and not flags[(6, "eop_E1-O1-P1")]


def test_lookup_last_line_and_misses(spark):
    lines = spark.createDataFrame([
        (1, "valine", "C5", "K1"), (2, "valine", "C5", "K2"), (3, "Valine", "C5", "K3"),
        (4, "2,3-x", "C4", "K4"), (5, "gly", "C2", "K5"), (6, "gly", "C2", None), (7, None, "C", "K7"),
    ], S.INCHIKEY_LINES)
    lookup = {r.name: r.inchikey for r in cp.inchikey_lookup(lines).collect()}
    assert lookup == {"valine": "K2", "Valine": "K3", "2,3-x": "K4", "gly": ""}
    compounds = spark.createDataFrame([(1, "valine", "C5", 1.0), (2, "absent", None, None),
                                       (3, None, "C", 2.0), (4, "valine ", "C5", 1.0)],
                                      S.COMPOUNDS)
    got = {r.cpd_id: r.inchikey for r in cp.compounds_with_inchikey(compounds, cp.inchikey_lookup(
        lines)).collect()}
    assert got == {1: "K2", 2: "", 3: "", 4: ""}


def test_placeholder_filter_and_quotes(spark):
    compounds = spark.createDataFrame([
        (1, "Unk_1", "C1", 1.0), (2, "unk_x", "C1", 1.0), (3, "UNKx", "C1", 1.0),
        (4, "unknown", "C1", 1.0), (5, "Un", "C1", 1.0), (6, " Unk_1", "C1", 1.0),
        (7, "unk", "C1", 1.0), (8, "glucose", "NA", 1.0), (9, "glucose", None, 1.0),
        (10, None, "C1", 1.0), (11, "UnKx", "C1", 1.0), (12, "a,b", "C1", 1.0)],
        S.COMPOUNDS)
    kept = sorted(r.cpd_id for r in cp.compound_filter(cp.compound_attributes(compounds)).collect())
    assert kept == [5, 6, 7, 11, 12]
    quoted = {r.cpd_id: r.cpd_name_out for r in cp.quote_names_with_comma(compounds).collect()}
    assert quoted[12] == '"a,b"' and quoted[5] == "Un" and quoted[10] is None


def test_condition_key_text(spark):
    df = spark.createDataFrame([(3, 120, 7), (None, 1, 1)], "environment_id long, "
                               "organism_id long, project_id long")
    assert [r[0] for r in df.select(tx.condition_key()).collect()] == ["eop_E3-O120-P7", None]


def test_reaction_lists_distinct_and_null_free(spark):
    tables = _rule_tables(spark)
    info = {r.id: r for r in rx.reaction_info(tables["reactions"], tables["reaction_links"],
                                              tables["chemical_species"]).collect()}
    assert sorted(info) == [100, 101, 102]
    assert info[100].ec_numbers == " 1.1.1.1,1.1.1.1"
    assert info[100].rxn_substrate_ids == "cpdS" and info[100].rxn_substrate_inchis == "KS"
    assert info[102].ec_numbers == "2.7.1.-" and info[102].rxn_substrate_ids is None
    assert info[101].ec_numbers is None


def test_condition_list_pieces_rebuild_whole_lists(spark):
    # Made-up observations: one hot condition spread over many id ranges,
    # negative and boundary ids, nulls and unknown actions.
    rows = [(i, 100 + i % 3, 1, 2, 3, "I" if i % 2 else "X", 0.5) for i in range(-9, 40)]
    rows += [(40, None, 1, 2, 4, None, None), (41, 7, None, 2, 3, "E", 0.1),
             (50, 8, 1, 2, 4, "E", None), (59, 9, 1, 2, 4, "D", 0.2)]
    obs = spark.createDataFrame(rows, S.OBSERVATIONS)
    whole = {r.env_org_proj_id: [tuple(e) for e in r.entries]
             for r in ob.condition_lists(obs).collect()}
    rebuilt = {}
    for r in ob.condition_list_pieces(obs, 10).orderBy("env_org_proj_id", "piece").collect():
        entries = rebuilt.setdefault(r.env_org_proj_id, [])
        assert r.first_pos == len(entries) + 1
        assert r.n_entries == len(r.entries) <= 10
        ids = [e[0] for e in r.entries]
        assert all(i // 10 == r.piece for i in ids)
        entries.extend(tuple(e) for e in r.entries)
    assert rebuilt == whole
    assert set(whole) == {"eop_E1-O2-P3", "eop_E1-O2-P4"}


def test_explode_pieces_continue_positions(spark):
    lists = spark.createDataFrame(
        [("k", 1, "5,,7", "I,E,N", "0.5,1e-05,0.0"), ("k", 4, "9", "D", "0.25")],
        "env_org_proj_id string, first_pos long, cpd_ids string, actions string, "
        "confidences string")
    got = sorted(tuple(r) for r in ob.explode_condition_lists(lists).collect())
    assert got == [("k", 1, 5, "I", 0.5), ("k", 2, None, "E", 1e-05), ("k", 3, 7, "N", 0.0),
                   ("k", 4, 9, "D", 0.25)]
    plain = lists.drop("first_pos").where("cpd_ids = '9'")
    assert [r.pos for r in ob.explode_condition_lists(plain).collect()] == [1]


def test_wide_and_dense_match_brute_force(spark):
    import random
    rnd = random.Random(7)
    keys = [f"eop_E{e}-O1-P1" for e in range(12)]
    # Made-up sparse cells: random gaps, a key without cells (E5), cells of a
    # key outside the list (E99), and compounds without any cell.
    cells = [(c, k, rnd.choice("IEND"), rnd.choice([None, rnd.random()]))
             for c in range(1, 31) for k in keys + ["eop_E99-O1-P1"]
             if k != "eop_E5-O1-P1" and rnd.random() < 0.3]
    cells_df = spark.createDataFrame(
        cells, "compound_id bigint, env_org_proj_id string, action string, value double")
    compounds = spark.createDataFrame([(i, f"c{i}", "C1", 1.0) for i in range(1, 36)],
                                      S.COMPOUNDS)
    want = {(c, k): (a, v) for c, k, a, v in cells if k in keys}
    wide = ob.matrix_wide(cells_df, compounds, keys).collect()
    assert len(wide) == 35
    for row in wide:
        for k in keys:
            assert row[k] == want.get((row.compound_id, k), (None, None))[1]
    dense = ob.matrix_dense_cells(cells_df, compounds, keys).collect()
    assert len(dense) == 35 * len(keys)
    for r in dense:
        cell = want.get((r.compound_id, r.env_org_proj_id))
        assert r.observed == (cell is not None)
        assert (r.action, r.value) == (cell or (None, None))


def test_matrix_of_more_than_ten_thousand_conditions(spark):
    n = 10_001
    cells = spark.range(n).selectExpr(
        "1L as compound_id", "concat('k', id) as env_org_proj_id", "'E' as action",
        "cast(id as double) as value")
    compounds = spark.createDataFrame([(1, "c1", "C1", 1.0), (2, "c2", "C2", 2.0)], S.COMPOUNDS)
    dense = ob.matrix_dense_cells(cells, compounds).groupBy("compound_id").agg(
        F.count_distinct("env_org_proj_id").alias("keys"), F.sum("value").alias("total")).collect()
    assert {tuple(r) for r in dense} == {(1, n, n * (n - 1) / 2), (2, n, None)}
    wide = {r["compound_id"]: r for r in ob.matrix_wide(cells, compounds).collect()}
    assert len(wide[1]) == n + 1
    assert all(wide[1][f"k{i}"] == i and wide[2][f"k{i}"] is None for i in range(0, n, 97))
