"""What text filters remove alone and together, for every order in which they can run.

Each filter has a table of the ids that fail it.  A left-semi and a left-anti
join with one such table after another part the documents into those that
fail the same filters, with what is asked about them counted along.  A prefix
of an order leaves the groups that fail none of its filters, so its survivors,
removals, redundancies and losses are sums over a table with at most one row
per combination of filters and part, whatever the number of documents.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chemtab.llm.text_columns import characters, words
from chemtab.scratch import Scratch

COUNTS = ("documents", "good", "toxic")


def text_filters(docs: DataFrame, scratch: Scratch) -> dict[str, DataFrame]:
    """``doc_id`` of the documents that fail each of five filters.

    A: under 200 words.  B: fewer than half of the words are distinct.  C: more
    than 3 % of the characters are capitals.  D: a sign of ``#$%&*|`` occurs.
    E: a document with a smaller id has the same text.
    """
    text = F.coalesce("text", F.lit(""))
    read = docs.select("doc_id", text.alias("text"), words(text).alias("words"))
    judged = scratch.save(read.select(
        "doc_id", F.sha2("text", 256).alias("content"), (F.size("words") < 200).alias("A"),
        (100 * F.size(F.array_distinct("words")) < 50 * F.size("words")).alias("B"),
        (100 * characters(F.col("text"), "[A-Z]") > 3 * F.length("text")).alias("C"), F.col("text").rlike("[#$%&*|]").alias("D")), "judged")
    failing = {name: judged.where(name).select("doc_id") for name in "ABCD"}
    first = judged.groupBy("content").agg(F.min("doc_id").alias("doc_id"))
    return failing | {"E": judged.select("doc_id").join(first, "doc_id", "left_anti")}


def groups_of_failures(docs: DataFrame, failing: Mapping[str, DataFrame], scratch: Scratch) -> DataFrame:
    """``part, failed`` with the summed ``COUNTS`` of the documents that fail exactly the filters in ``failed``."""
    rest = docs.withColumn("failed", F.array().cast("array<string>"))
    for name, ids in failing.items():
        ids = scratch.save(ids, f"failing-{name}")
        rest = scratch.save(rest.join(ids, "doc_id", "left_anti").union(
            rest.join(ids, "doc_id", "left_semi").withColumn("failed", F.array_append("failed", F.lit(name)))),
            f"parted-{name}")
    return rest.groupBy("part", "failed").agg(*(F.sum(c).alias(c) for c in COUNTS))


def filter_audit(docs: DataFrame, failing: Mapping[str, DataFrame], scratch: Scratch | None = None) -> DataFrame:
    """Effects of filters in every order, for each part of the documents.

    ``docs`` has ``doc_id`` (unique), ``part``, and ``good`` and ``toxic``,
    whether a document is known to be so (null: no).  ``failing`` gives each
    filter's failing ids under the name of the filter; its names have one
    character.  There is a row per part, order and step, also if nothing is
    removed: ``part``, ``filter_order``, ``step`` (from 1) and the numbers of
    documents ``kept`` after the step, ``removed`` by it, ``redundant`` (they
    fail its filter, but an earlier one has removed them), ``unique_fails``
    (they fail this filter only), ``good_lost`` and ``toxic_lost`` (removed by
    the step), and ``shapley``, what the step's filter removes summed over all
    orders.  A null part is the empty string.
    """
    scratch = scratch or Scratch(docs.sparkSession, "filter_audit")
    one = docs.select("doc_id", F.coalesce(F.col("part").cast("string"), F.lit("")).alias("part"),
                      F.lit(1).cast("long").alias("documents"),
                      *(F.coalesce(F.col(c).cast("boolean"), F.lit(False)).cast("long").alias(c) for c in ("good", "toxic")))
    groups = scratch.save(groups_of_failures(one, failing, scratch), "groups")

    names = list(failing)
    orders = ["".join(order) for order in permutations(names)]
    # What a step does depends on which filters ran before it, not on their order.
    before = [(list(earlier), name) for name in names for n in range(len(names))
              for earlier in combinations([x for x in names if x != name], n)]
    spark = docs.sparkSession
    steps = spark.createDataFrame(
        [(order, i + 1, name, sorted(order[:i], key=names.index)) for order in orders for i, name in enumerate(order)],
        "filter_order string, step int, filter string, earlier array<string>")
    pairs = F.array(*(F.struct(F.array(*map(F.lit, earlier)).cast("array<string>").alias("earlier"),
                               F.lit(name).alias("filter")) for earlier, name in before))

    survives = ~F.arrays_overlap("failed", "earlier")
    fails = F.array_contains(F.col("failed"), F.col("filter"))

    def total(which: Column, what: str = "documents") -> Column:
        return F.coalesce(F.sum(F.when(which, F.col(what))), F.lit(0))

    effects = groups.withColumn("pair", F.explode(pairs)).select("part", "failed", *COUNTS, "pair.*") \
        .groupBy("part", "earlier", "filter").agg(
            total(survives & ~fails).alias("kept"), total(survives & fails).alias("removed"),
            total(~survives & fails).alias("redundant"), total(fails & (F.size("failed") == 1)).alias("unique_fails"),
            total(survives & fails, "good").alias("good_lost"), total(survives & fails, "toxic").alias("toxic_lost"))
    effects = scratch.save(effects, "effects")
    every = steps.join(effects, ["earlier", "filter"])
    shapley = every.groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    return every.join(shapley, ["part", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
