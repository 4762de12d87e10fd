"""Comma-joined list text built from arrays.

Lists are collected as arrays while computing and turned into text only in
the last projection.  An empty list (or one whose elements are all null) is
null, not ``''``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def joined_list(arr: Column, sep: str = ",") -> Column:
    """Join the non-null elements of ``arr`` with ``sep``; null when none is left."""
    kept = F.filter(arr, lambda x: x.isNotNull())
    return F.when(F.size(kept) > 0, F.array_join(kept.cast("array<string>"), sep))


def sorted_distinct(col: Column | str) -> Column:
    """Aggregate: the sorted distinct non-null values of ``col`` in a group.

    ``collect_set`` is combined map-side, so a hot group ships one partial set
    per task, never its raw rows.
    """
    return F.array_sort(F.collect_set(col))
