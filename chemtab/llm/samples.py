"""Bounded samples of tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_rows(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` rows, or all if there are fewer, picked by a hash of their key.

    Only keys are compared with each other; the rows themselves stay where
    they are.  Rows without a key are left out.
    """
    picked = rows.select(key).where(F.col(key).isNotNull()).orderBy(F.xxhash64(key), key).limit(size)
    return rows.join(F.broadcast(picked.distinct()), key, "left_semi")
