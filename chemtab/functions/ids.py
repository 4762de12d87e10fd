"""Preferred repository identifiers.

A compound or reaction is known in up to five repositories; the preferred id
is the first one present in a fixed order.  An empty string is a value, so it
wins over later columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fallback order of the compound id columns of chemical_species.
COMPOUND_ID_ORDER = ("seed", "bigg", "kegg", "metacyc", "mnxm")
# Fallback order of the reaction id columns of reactions (mnxr is the
# reaction namespace of the last repository).
REACTION_ID_ORDER = ("seed", "bigg", "kegg", "metacyc", "mnxr")


def compound_repo_id(prefix: str = "") -> Column:
    """First non-null of seed, bigg, kegg, metacyc, mnxm."""
    return F.coalesce(*[F.col(prefix + c) for c in COMPOUND_ID_ORDER])


def reaction_repo_id(prefix: str = "") -> Column:
    """First non-null of seed, bigg, kegg, metacyc, mnxr."""
    return F.coalesce(*[F.col(prefix + c) for c in REACTION_ID_ORDER])
