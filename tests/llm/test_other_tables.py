"""Nearest vectors, transcripts and page languages on small made-up tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from chemtab.llm.nearest import nearest_neighbours
from chemtab.llm.page_language import page_languages, train_languages
from chemtab.llm.transcripts import canonical_turns, train_roles

VECTORS = "vec_id long, embedding array<float>, label int"


def test_nearest_neighbours(spark):
    made = np.random.default_rng(3).normal(size=(1500, 16)).astype(np.float32)
    made[200:500] = made[0]  # a vector that many rows share
    rows = [(i, v.tolist(), 0) for i, v in enumerate(made)]
    unusable = [(9001, None, 0), (9002, [0.0] * 16, 0), (9003, [float("nan")] * 16, 0), (9004, [1.0], 0),
                (9005, [None] * 16, 0), (9006, [], 0)]
    got = nearest_neighbours(spark.createDataFrame(rows + unusable, VECTORS), F.col("vec_id") % 20 == 0, k=10)
    found: dict = {}
    for r in sorted(got.collect(), key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append(r)
    exact, hits = made.astype(float), 0
    assert set(found) == set(range(0, 1500, 20))
    for q, near in found.items():
        score = (exact * exact[q]).sum(axis=1)
        assert [r["rank"] for r in near] == list(range(1, 11))
        assert np.allclose([r.score for r in near], [score[r.vec_id] for r in near], rtol=1e-12)
        score[q] = -np.inf
        hits += len({r.vec_id for r in near} & set(np.lexsort((np.arange(1500), -score))[:10].tolist()))
    assert hits >= 0.9 * 10 * len(found)
    assert [r.vec_id for r in found[0]] == list(range(200, 210))  # equal products: smaller ids first
    assert nearest_neighbours(spark.createDataFrame(unusable[:3], VECTORS), F.lit(True)).count() == 0
    few = nearest_neighbours(spark.createDataFrame(rows[:3], VECTORS), F.lit(True), k=10)
    assert few.count() == 6


def test_transcripts(spark):
    # Chat turns made up for the test.
    rows = [(c, t, ("user", "assistant")[t % 2], ("User: ", "Bot: ")[t % 2] + f"words {c} {t}" + "?."[t % 2])
            for c in range(40) for t in range(4)]
    model = train_roles(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    raw = [(1, 0, "User: hello?"), (1, 1, "no marker here."), (1, 2, "User: two\nlines"), (2, 0, "User: hi?\nBot: yes."),
           (3, None, None), (None, 5, "")]
    got = canonical_turns(spark.createDataFrame(raw, "conv_id long, turn int, text string"), model).collect()
    turns = {(r.conv_id, r.turn, r.part): (r.role, r.content) for r in got}
    assert turns[1, 0, 0] == ("user", "hello?") and turns[1, 1, 0] == ("assistant", "no marker here.")
    assert turns[1, 2, 0] == ("user", "two\nlines")
    assert (turns[2, 0, 0], turns[2, 0, 1]) == (("user", "hi?"), ("assistant", "yes."))
    assert turns[3, None, 0][1] == "" and turns[None, 5, 0][1] == "" and len(turns) == 7
    assert {r.rendered for r in got if r.conv_id == 1 and r.turn == 0} == {"<|user|>\nhello?<|end|>"}


def test_page_languages(spark):
    text = {"en": "the weather is nice and they went home with the others",
            "de": "das Wetter ist schön und sie gingen mit den anderen nach Hause"}
    labelled = spark.createDataFrame([(i, text[lang], lang) for i in range(20) for lang in text],
                                     "doc_id long, text string, lang string")
    pages = [(i, f"https://{lang}.example.org/{lang}/{i}", f'<html lang="{lang}"><p>{text[lang]}</p></html>')
             for i, lang in enumerate(["en", "de"] * 20)]
    pages += [(100, "https://de.example.org/de/x", '<html lang="de"><script>the and with</script></html>'),
              (101, None, None), (102, "", text["de"])]
    got = {r.page_id: r for r in page_languages(spark.createDataFrame(pages, "page_id long, url string, html string"),
                                                train_languages(labelled)).collect()}
    assert len(got) == len(pages) and all(got[i].lang == ("en", "de")[i % 2] for i in range(40))
    assert got[100].lang == got[102].lang == "de" and 0 < got[101].probability <= 1
    assert page_languages(spark.createDataFrame([], "page_id long, url string, html string"),
                          train_languages(labelled)).count() == 0
