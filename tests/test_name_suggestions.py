"""Suggested InChIKeys against a comparison of all names."""

from __future__ import annotations

import random
from string import ascii_lowercase, ascii_uppercase

from chemtab import schemas as S
from chemtab.jobs import observations as obs
from chemtab.operators.name_suggestions import inchikey_suggestions
from chemtab.sources.tables import read_table
from tests.conftest import as_bag

LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def plain_name(name):
    name = (name or "").strip(" ").translate(LOWER)
    return None if not name or name.startswith("unk_") else name


def distance(a, b):
    """0, 1, or None for more."""
    if a == b:
        return 0
    if abs(len(a) - len(b)) > 1:
        return None
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return 1 if a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):] else None


def plain_suggestions(compounds, lines):
    last = {}
    for line in sorted(lines, key=lambda r: r.line_no):
        last[line.name] = line
    listed = [(name, plain_name(name), r) for name, r in last.items() if r.inchikey and plain_name(name)]
    for c in compounds:
        own = plain_name(c.compound_name)
        if own is None or c.compound_name in last and last[c.compound_name].inchikey:
            continue
        near = [(d, name, r) for name, plain, r in listed if (d := distance(own, plain)) is not None]
        if near:
            d, name, r = min(near, key=lambda n: n[:2])
            alike = None if c.formula is None or r.formula is None else c.formula == r.formula
            yield c.id, c.compound_name, name, r.inchikey, d, alike


def test_tables(spark, odd_dir):
    tables = [read_table(spark, odd_dir, t).collect() for t in ("compounds", "inchikey_lines")]
    got = obs.inchikey_suggestions(spark, odd_dir).collect()
    assert as_bag(got) == as_bag(plain_suggestions(*tables)) and got


def test_made_up_names(spark):
    """Short names of few letters, so that most have several near ones; one name has many compounds."""
    rand = random.Random(3)

    def name():
        return rand.choice((None, "", " ", "Unk_1", "aab", "x" * 3000, "x" * 2999 + "y")) if rand.random() < 0.1 \
            else "".join(rand.choice("abAβ𝛼 ") for _ in range(rand.randint(1, 7)))

    compounds = [(i, name() if i % 3 else "hot nam", rand.choice((None, "H2O", "CO2")), None) for i in range(600)]
    lines = [(i, name(), rand.choice((None, "H2O", "CO2")), rand.choice((None, "", "KEY-A", "KEY-B"))) for i in range(300)]
    lines.append((300, "Hot name", "H2O", "KEY-C"))
    made = [spark.createDataFrame(compounds, S.COMPOUNDS),
            spark.createDataFrame([dict(zip(("line_no", "name", "formula", "inchikey"), r)) for r in lines], S.INCHIKEY_LINES)]
    got = inchikey_suggestions(*made, hot_key_rows=50).collect()
    assert as_bag(got) == as_bag(plain_suggestions(*(t.collect() for t in made))) and len(got) > 250
    assert inchikey_suggestions(made[0].limit(0), made[1]).count() == 0
    assert inchikey_suggestions(made[0], made[1].limit(0)).count() == 0
