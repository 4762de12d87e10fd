"""Comparisons across matrix cells: who feeds whom, and which conditions look alike.

Both start from cells, of which a compound has at most one per condition.  A
self-join on the compound therefore makes at most the square of the number of
conditions per compound, however many observations the compound has, and the
pairs are counted map-side before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def metabolite_exchange(winners: DataFrame) -> DataFrame:
    """``environment_id, donor_id, receiver_id, n_compounds``.

    ``winners`` has one row per cell (see
    :func:`chemtab.operators.observations.cell_winners`).  In an environment,
    an organism gives what any of its cells there shows as excreted (E) and
    takes what any shows as taken up (I), in whatever project.  Only pairs of
    different organisms with a compound in common have a row.
    """
    def organisms(action: str, name: str) -> DataFrame:
        return winners.where(F.col("action") == action) \
            .select("environment_id", "compound_id", F.col("organism_id").alias(name)).distinct()

    return organisms("E", "donor_id").join(organisms("I", "receiver_id"), ["environment_id", "compound_id"]) \
        .where("donor_id <> receiver_id") \
        .groupBy("environment_id", "donor_id", "receiver_id").agg(F.count("*").alias("n_compounds"))


def condition_similarity(cells: DataFrame) -> DataFrame:
    """``key_a, key_b, n_shared, similarity`` of conditions that share measured compounds.

    ``cells`` is the long matrix.  The similarity is the cosine of the two
    conditions' values over all compounds, a missing value counting as 0,
    rounded to 6 decimals; null when all values of a condition are 0.
    """
    values = cells.where(F.col("value").isNotNull()).select("compound_id", "env_org_proj_id", "value")
    a = values.select("compound_id", F.col("env_org_proj_id").alias("key_a"), F.col("value").alias("_a"))
    b = values.select("compound_id", F.col("env_org_proj_id").alias("key_b"), F.col("value").alias("_b"))
    pairs = a.join(b, "compound_id").where("key_a < key_b").groupBy("key_a", "key_b") \
        .agg(F.count("*").alias("n_shared"), F.sum(F.col("_a") * F.col("_b")).alias("_dot"))
    lengths = values.groupBy("env_org_proj_id").agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("_length"))
    both = pairs.join(lengths.toDF("key_a", "_length_a"), "key_a").join(lengths.toDF("key_b", "_length_b"), "key_b")
    cosine = F.when((F.col("_length_a") > 0) & (F.col("_length_b") > 0),
                    F.col("_dot") / (F.col("_length_a") * F.col("_length_b")))
    return both.select("key_a", "key_b", "n_shared", F.round(cosine, 6).alias("similarity"))
