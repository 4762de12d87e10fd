"""Filter audits and quality rules against plain statements of what they return."""

from __future__ import annotations

import re

import pytest
from chemtab.llm.quality_rules import Rule, judge_quality

WORD = re.compile("[^\x20\x09-\x0D]+")


def test_threshold_table(spark):
    # Texts made up for the test.
    good = "The weather was fine and they went to the lake with all of the others. " * 3
    rows = [(0, good), (1, good.replace("the", "xyz").replace("and", "|").replace(" ", " # ")), (2, "- a\n- the b\n" * 9), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.broken, r.kept) for r in judge_quality(docs, least_words=1, most_repeated=100).collect()}
    assert got[0] == ([], True) and got[1] == (["word_length", "symbols"], False) and got[3] == ([], False)
    assert got[2] == (["word_length", "repeated_lines", "list_lines"], False)
    few = judge_quality(docs, [Rule("short", "n_words", least=40)], 0, 100).collect()
    assert [r.broken for r in sorted(few, key=lambda r: r.doc_id)] == [[], [], [], ["short"]]
