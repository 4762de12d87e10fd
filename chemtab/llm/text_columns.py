"""Column expressions over texts.

A word is a maximal run of characters other than the blank and the control
characters 9 to 13, as in :mod:`chemtab.llm.text_arrays`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


# Elements that :func:`running` works on at once.
_PIECE = 128


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), 0)


def words(text: Column) -> Column:
    """The words of a text, in order, as an array."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def characters(text: Column, pattern: str) -> Column:
    """How many characters of a text match a character class."""
    return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("long")


def running(values: Column, merge: Callable[[Column, Column], Column], start: Column) -> Column:
    """For each element of an array, ``start`` merged with all elements up to it.

    ``merge`` is associative and ``start`` changes nothing.  The array is
    worked on in pieces, so that its length doesn't enter as a square.
    """
    def scan(part: Column) -> Column:
        done = F.aggregate(part, F.array(start), lambda done, x: F.concat(done, F.array(merge(F.element_at(done, -1), x))))
        return F.slice(done, 2, F.greatest(F.size(part), F.lit(0)))

    def pieces(whole: Column) -> Column:
        starts = F.sequence(F.lit(0), F.floor((F.greatest(F.size(whole), F.lit(1)) - 1) / _PIECE).cast("int"))
        return F.transform(starts, lambda i: scan(F.slice(whole, i * _PIECE + 1, _PIECE)))

    def join(scanned: Column) -> Column:
        last = F.transform(scanned, lambda part: F.coalesce(F.get(part, F.size(part) - 1), start))
        before = F.concat(F.array(start), scan(last))
        return F.flatten(F.zip_with(scanned, F.slice(before, 1, F.size(scanned)), lambda part, b: F.transform(
            part, lambda x: merge(b, x))))

    return bound(values, lambda whole: bound(pieces(whole), join))
