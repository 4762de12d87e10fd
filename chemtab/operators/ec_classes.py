"""How well the rules cover the classes of the enzyme (EC) hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EC_LEVELS = 4


def ec_classes(links: DataFrame) -> DataFrame:
    """Distinct ``reaction_id, ec_class, level`` of the reactions' EC numbers.

    A number belongs to the classes named by its first one to four parts, up
    to the first part that is empty or ``-``: ``2.7.1.-`` belongs to ``2``,
    ``2.7`` and ``2.7.1``.
    """
    numbers = links.where((F.col("role") == "ec") & F.col("ec_number").isNotNull()) \
        .select("reaction_id", F.split(F.trim("ec_number"), r"\.").alias("_parts"))
    levels = numbers.select("*", F.explode(F.sequence(F.lit(1), F.lit(EC_LEVELS))).alias("level"))
    named = F.slice("_parts", 1, F.col("level"))
    return levels.where((F.size("_parts") >= F.col("level"))
                        & ~F.array_contains(named, "") & ~F.array_contains(named, "-")) \
        .select("reaction_id", F.array_join(named, ".").alias("ec_class"), "level").distinct()


def ec_class_coverage(links: DataFrame, rules: DataFrame) -> DataFrame:
    """``ec_class, level, n_reactions, n_covered, n_rules`` for every class with a number.

    ``n_covered`` are the class's reactions that have rules, ``n_rules`` those
    rules, of every diameter.  Rules are counted per reaction before they meet
    the classes, so a reaction with a large share of them is one row.
    """
    per_reaction = rules.groupBy("reaction_id").agg(F.count("*").alias("_rules"))
    return ec_classes(links).join(per_reaction, "reaction_id", "left").groupBy("ec_class", "level").agg(
        F.count("*").alias("n_reactions"), F.count("_rules").alias("n_covered"),
        F.coalesce(F.sum("_rules"), F.lit(0)).alias("n_rules"))
