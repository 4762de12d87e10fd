"""Profiles of rule scores per enzyme class, from summaries that can be added up.

A summary holds counts and sketches of one diameter.  Profiles over all
diameters come from the summaries alone, so rules of a new diameter are added
without reading the others again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemtab.operators.ec_classes import ec_classes

# Sizes of the sketches: about 0.8 % standard error in distinct reactions, 0.3 % in the rank of a quantile.
REACTION_BITS = 14
SCORE_SIZE = 1000
SHARES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def score_summaries(rules: DataFrame, links: DataFrame) -> DataFrame:
    """``ec_class, diameter, n_rules, reactions, scores``: a count and two sketches per class and diameter.

    Rules without a score or with NaN are left out.  A rule belongs to each of
    the top-level classes of its reaction's EC numbers once.
    """
    classes = ec_classes(links).where("level = 1").select("reaction_id", "ec_class")
    return rules.where(F.col("score").isNotNull() & ~F.isnan("score")).select("reaction_id", "diameter", "score") \
        .join(classes, "reaction_id").groupBy("ec_class", "diameter").agg(
            F.count("*").alias("n_rules"), F.hll_sketch_agg("reaction_id", REACTION_BITS).alias("reactions"),
            F.kll_sketch_agg_double("score", SCORE_SIZE).alias("scores"))


def score_profile(summaries: DataFrame) -> DataFrame:
    """``ec_class, diameter, n_rules, n_reactions, p10, p50, p90``, with a null diameter for all of a class."""
    names = ("ec_class", "diameter", "n_rules", "reactions", "scores")
    merged = summaries.groupBy("ec_class").agg(
        F.sum("n_rules").alias("n_rules"), F.hll_union_agg("reactions").alias("reactions"),
        F.kll_merge_agg_double("scores", SCORE_SIZE).alias("scores")).withColumn("diameter", F.lit(None).cast("int"))
    return summaries.select(*names).union(merged.select(*names)).select(
        "ec_class", "diameter", "n_rules", F.hll_sketch_estimate("reactions").alias("n_reactions"),
        *(F.kll_sketch_get_quantile_double("scores", F.lit(share)).alias(name) for name, share in SHARES.items()))
