"""Text rules checked against plain-Python statements of the same rules.

Strings are drawn at random (fixed seed) from alphabets rich in the
characters each rule cares about, and all of them go through Spark in one
DataFrame.
"""

from __future__ import annotations

import random
import re

from chemtab.functions import text as tx


def _strings(alphabet: str, n: int, max_len: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, max_len)))
            for _ in range(n)]


def unwrap_reference(text: str, total: int | None) -> str:
    """Drop the outer parentheses of the product side when total > 1.

    The earliest '>>(' from which the rest of the text up to a final ')' has
    no line break ('\\n') is rewritten; '.' in Python's re crosses '\\r'.
    """
    if total is None or total <= 1:
        return text
    return re.sub(r">>\((.*)\)\Z", r">>\1", text, count=1)


def test_unwrap_products_random(spark):
    texts = _strings("A>()x.\n\r", 3000, 14, seed=7)
    rng = random.Random(8)
    rows = [(t, rng.choice([None, 0, 1, 2, 3])) for t in texts]
    df = spark.createDataFrame(rows, "s string, t long")
    got = [r[0] for r in df.select(tx.unwrap_products("s", "t")).collect()]
    assert got == [unwrap_reference(s, t) for s, t in rows]


def ascii_lower(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def test_rxn_prefix_random(spark):
    # Includes the Kelvin sign and dotless i, which case-fold to ASCII letters
    # in Unicode but are not ASCII letters.
    texts = _strings("rRxXnN Kık_1", 3000, 5, seed=11) + [None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(tx.starts_with_rxn("s")).collect()]
    assert got == [t is not None and ascii_lower(t[:3]) == "rxn" for t in texts]


def test_placeholder_name_random(spark):
    texts = _strings("uUnNkK_ \nKx", 3000, 6, seed=13) + [None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(tx.has_placeholder_name("s")).collect()]
    assert got == [t is not None and len(t) >= 4 and ascii_lower(t[:3]) == "unk" for t in texts]
