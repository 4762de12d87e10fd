"""What a reaction network can make, and how its chemicals come apart.

Both questions are answered in rounds.  A round works only on what the round
before has changed and writes what it finds, so a lost executor costs one
round and plans stay short however many rounds there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chemtab.operators.joins import counted_side
from chemtab.scratch import Scratch

STEP = ("reaction_id", "substrate_id", "isStereo")


def participants(links: DataFrame, role: str) -> DataFrame:
    """Distinct ``reaction_id, chemical_id`` of the links with a role."""
    return links.where((F.col("role") == role) & F.col("chemical_id").isNotNull()) \
        .select("reaction_id", "chemical_id").distinct()


def compound_scope(links: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """``chemical_id, round``: every chemical that the network can make from what it must be fed.

    Round 0 has the chemicals that reactions use and none makes.  Each reaction
    keeps a count of its substrates that are still missing; a round lowers the
    counts by the newly reached chemicals alone, and reactions that miss
    nothing any more give the next round's chemicals.
    """
    scratch = scratch or Scratch(links.sparkSession, "compound_scope")
    substrates = scratch.save(participants(links, "substrate"), "substrates")
    products = scratch.save(participants(links, "product"), "products")
    waiting = scratch.save(substrates.groupBy("reaction_id").agg(F.count("*").alias("missing")), "waiting-0")
    fed = substrates.select("chemical_id").distinct() \
        .join(products.select("chemical_id").distinct(), "chemical_id", "left_anti")
    every = F.lit(True)
    new, found = scratch.save_counting(fed.withColumn("round", F.lit(0)), "reached-0", every)
    rounds, reached = ["reached-0"], found
    while found:
        n = len(rounds)
        met = substrates.join(counted_side(new, found), "chemical_id", "left_semi") \
            .groupBy("reaction_id").agg(F.count("*").alias("met"))
        waiting, ready = scratch.save_counting(
            waiting.where("missing > 0").join(met.hint("merge"), "reaction_id", "left").select(
                "reaction_id", (F.col("missing") - F.coalesce("met", F.lit(0))).alias("missing")),
            f"waiting-{n}", F.col("missing") == 0)
        scratch.drop(f"waiting-{n - 1}")
        made = products.join(counted_side(waiting.where("missing = 0"), ready), "reaction_id", "left_semi") \
            .select("chemical_id").distinct()
        before = counted_side(scratch.read(new.schema, *rounds), reached)
        new, found = scratch.save_counting(made.join(before, "chemical_id", "left_anti").withColumn("round", F.lit(n)),
                                           f"reached-{n}", every)
        rounds.append(f"reached-{n}")
        reached += found
    return scratch.read(new.schema, *rounds)


def retro_steps(rules: DataFrame, products: DataFrame, diameter: int) -> tuple[DataFrame, DataFrame]:
    """Ways to take a chemical apart: ``(steps, parts)``.

    ``steps`` has the best score of each reaction, substrate and stereo flag
    that has products; ``parts`` has those products, once each.
    """
    def rated(score: Column) -> Column:
        return score.isNotNull() & ~F.isnan(score)

    parts = products.where((F.col("diameter") == diameter) & F.col("isStereo").isNotNull()) \
        .select(*STEP, "product_id").distinct()
    steps = rules.where((F.col("diameter") == diameter) & rated(F.col("score"))) \
        .groupBy(*STEP).agg(F.max("score").alias("score")).join(parts, list(STEP), "left_semi")
    return steps, parts


def best_retro_routes(rules: DataFrame, products: DataFrame, diameter: int = 16,
                      scratch: Scratch | None = None) -> DataFrame:
    """``chemical_id, best_score, reaction_id``: the best way to take each chemical apart.

    A route goes on until only chemicals are left that no step takes apart, and
    is as good as its worst step.  Round by round, the steps with a product
    whose best route has just got better are judged again.  A route is replaced
    only by a strictly better one, so routes never run in circles.  Chemicals
    without a finite route have no row.
    """
    scratch = scratch or Scratch(rules.sparkSession, "retro_routes")
    steps, parts = retro_steps(rules, products, diameter)
    steps = scratch.save(steps.withColumn("step", F.monotonically_increasing_id()), "steps")
    apart = steps.select(F.col("substrate_id").alias("product_id")).distinct()
    # Products that are taken apart further; the others need no route.
    further = scratch.save(parts.join(apart, "product_id", "left_semi").join(steps, list(STEP))
                           .select("step", "product_id", "substrate_id", "score", "reaction_id"), "further")

    def best_of(routes: DataFrame) -> DataFrame:
        """The best route of each chemical."""
        return routes.groupBy("chemical_id").agg(F.max(F.struct("best_score", "reaction_id")).alias("route")) \
            .select("chemical_id", "route.*")

    def judged(of: DataFrame) -> DataFrame:
        return best_of(of.select(F.col("substrate_id").alias("chemical_id"), F.col("score").alias("best_score"),
                                 "reaction_id"))

    every = F.lit(True)
    better, found = scratch.save_counting(judged(steps.join(further, "step", "left_anti")), "better-0", every)
    rounds = ["better-0"]
    while found:
        n = len(rounds)
        changed = better.select(F.col("chemical_id").alias("product_id"))
        touched, hit = scratch.save_counting(further.join(counted_side(changed, found), "product_id", "left_semi")
                                             .select("step").distinct(), f"touched-{n}", every)
        # A round writes only the routes that got better, so a chemical's best score is its highest so far.
        known = scratch.read(better.schema, *rounds).groupBy("chemical_id").agg(F.max("best_score").alias("known"))
        solved = further.join(counted_side(touched, hit), "step", "left_semi") \
            .join(known.withColumnRenamed("chemical_id", "product_id").hint("merge"), "product_id", "left") \
            .groupBy("step", "substrate_id", "score", "reaction_id") \
            .agg(F.min("known").alias("worst"), F.count("known").alias("solved"), F.count("*").alias("needed")) \
            .where("solved = needed").withColumn("score", F.least("score", "worst"))
        better, found = scratch.save_counting(
            judged(solved).join(known.hint("merge"), "chemical_id", "left")
            .where("known is null or best_score > known").drop("known"), f"better-{n}", every)
        scratch.drop(f"touched-{n}")
        rounds.append(f"better-{n}")
    return best_of(scratch.read(better.schema, *rounds))
