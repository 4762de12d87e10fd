"""Join helpers: bounded broadcast and hot-key splitting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chemtab.session import run_concurrently

# Upper bound on rows of a side that is broadcast on the strength of a count.
DEFAULT_BROADCAST_ROWS = 100_000
# A join key with more fact rows than this is split into buckets of about this
# many rows each.
HOT_KEY_ROWS = 1_000_000
# Rows with a null key never match; they are spread over this many salt
# values so that an outer join does not send them all to one task.
NULL_KEY_SPREAD = 1024
# At most this many keys are split; any other key takes the plain join path,
# which gives the same rows, only less evenly spread.
MAX_HOT_KEYS = 10_000
# Keys are counted on a sample in which a key right at the hot threshold is
# expected this many times; a key far above it (the skew that matters) is
# found with certainty for all practical purposes.
SAMPLE_HITS_AT_THRESHOLD = 100
SAMPLE_SEED = 17


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` if it has at most ``max_rows`` rows, else ``df`` unchanged.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap on a
    large table; a table over the bound goes through a shuffle join instead.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def broadcast_each_if_small(dfs: Sequence[DataFrame],
                            max_rows: int = DEFAULT_BROADCAST_ROWS) -> list[DataFrame]:
    """:func:`broadcast_if_small` for several independent tables, counted concurrently."""
    return run_concurrently(*[lambda df=df: broadcast_if_small(df, max_rows) for df in dfs])


def counted_side(df: DataFrame, rows: int, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df``, known to have ``rows`` rows, as a join's right side: broadcast if small, else merged.

    Left to itself, Spark broadcasts tables of many more rows.  In a job of
    many rounds these add up, as each passes through the driver.
    """
    return F.broadcast(df) if rows <= max_rows else df.hint("merge")


def hot_keys(fact: DataFrame, key: str, rows_per_bucket: int = HOT_KEY_ROWS,
             max_keys: int = MAX_HOT_KEYS) -> DataFrame:
    """``_hot_key, _buckets``: keys of ``fact`` with more than ``rows_per_bucket`` rows.

    Rows are counted on a seeded Bernoulli sample (the whole table when
    ``rows_per_bucket`` is small), scaled back up: a sample is filtered in
    each task without a shuffle, and only the sampled keys are aggregated, so
    finding the skew does not cost a shuffle of every key of a table whose
    keys are nearly unique.  The estimate only decides how widely a key is
    spread, never which rows join.  Only the ``max_keys`` heaviest keys are
    returned, so the result has a fixed size bound and may be broadcast.
    """
    fraction = min(1.0, SAMPLE_HITS_AT_THRESHOLD / max(rows_per_bucket, 1))
    rows = fact.select(key).where(F.col(key).isNotNull())
    if fraction < 1.0:
        rows = rows.sample(fraction=fraction, seed=SAMPLE_SEED)
    estimate = F.col("count") / F.lit(fraction)
    counts = rows.groupBy(key).count().where(estimate > F.lit(rows_per_bucket))
    top = counts.orderBy(F.col("count").desc()).limit(max_keys)
    return top.select(F.col(key).alias("_hot_key"),
                      F.ceil(estimate / F.lit(rows_per_bucket)).cast("int").alias("_buckets"))


def split_hot_join(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                   how: str = "inner", rows_per_bucket: int = HOT_KEY_ROWS,
                   max_keys: int = MAX_HOT_KEYS,
                   key_source: DataFrame | None = None) -> DataFrame:
    """Equi-join ``fact[fact_key] = dim[dim_key]`` that spreads hot keys over tasks.

    Rows of a hot key get a salt bucket from a hash of the whole row (stable
    under task retries); the matching ``dim`` rows are repeated once per
    bucket; the join runs on (key, bucket).  Other keys use bucket 0 on both
    sides; rows with a null key (which match nothing) are spread over many
    buckets.  The result equals the plain join for ``inner``, ``left``,
    ``left_semi`` and ``left_anti``; the output has the columns of both sides
    (only ``fact``'s for semi and anti joins).  Meant for a ``dim`` with few
    rows per key; the copies of a hot key's ``dim`` rows number about its
    fact rows divided by ``rows_per_bucket``.

    ``key_source`` (a DataFrame with a ``fact_key`` column) is where the keys
    are counted when ``fact`` is an expensive plan: a table that ``fact`` is
    a filtered subset of gives counts at least as large, so no hot key is
    missed, without computing ``fact`` twice.
    """
    if fact_key == dim_key:
        raise ValueError("name the two join keys differently")
    source = fact if key_source is None else key_source.select(fact_key)
    hot = F.broadcast(hot_keys(source, fact_key, rows_per_bucket, max_keys))
    fact_cols = fact.columns
    buckets = F.col("_buckets")
    row_hash = F.xxhash64(*[F.col(c) for c in fact_cols])
    salted_fact = fact.join(hot, F.col(fact_key) == hot._hot_key, "left").select(
        *[F.col(c) for c in fact_cols],
        F.when(F.col(fact_key).isNull(), F.pmod(row_hash, F.lit(NULL_KEY_SPREAD)))
        .when(buckets.isNull(), F.lit(0))
        .otherwise(F.pmod(row_hash, buckets))
        .cast("int").alias("_fact_salt"))
    salted_dim = dim.join(hot, F.col(dim_key) == hot._hot_key, "left").select(
        *[F.col(c) for c in dim.columns],
        F.explode(F.when(buckets.isNull(), F.array(F.lit(0)))
                  .otherwise(F.sequence(F.lit(0), buckets - 1))).alias("_dim_salt"))
    cond: Column = (F.col(fact_key) == F.col(dim_key)) \
        & (F.col("_fact_salt") == F.col("_dim_salt"))
    joined = salted_fact.join(salted_dim, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined.drop("_fact_salt")
    return joined.drop("_fact_salt", "_dim_salt")
