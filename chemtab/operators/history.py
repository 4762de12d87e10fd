"""The matrix as it stood at any observation.

Each cell's observations form periods in which its action and value stay the
same.  One global sort brings them in order; partitions then work on their own,
as a period can only depend on the row before, and what lies across the border
of two partitions is known from one row per partition.  So a cell with a large
share of all observations is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chemtab.functions.text import cell_value, condition_key
from chemtab.operators.observations import CONDITION_IDS, valid_observations
from chemtab.scratch import Scratch

CELL = ("compound_id", "env_org_proj_id")
# monotonically_increasing_id has the partition above these bits, the row below.
_ROW_BITS = 33


def matrix_periods(observations: DataFrame, compounds: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """``compound_id, env_org_proj_id, from_id, to_id, action, value``, one row per period of a cell.

    Valid observations are taken in the order of their ids.  One that repeats
    the cell's action and value goes on with its period; any other starts a new
    one.  ``to_id`` is the start of the cell's next period, null for the last.
    The matrix at observation X is the periods with ``from_id <= X`` whose
    ``to_id`` is null or above X.
    """
    scratch = scratch or Scratch(observations.sparkSession, "matrix_periods")
    known = compounds.select(F.col("id").alias("compound_id"))
    rows = valid_observations(observations).join(known, "compound_id", "left_semi").select(
        "compound_id", condition_key(*CONDITION_IDS).alias("env_org_proj_id"), "id", "action",
        cell_value("action", "confidence").alias("value"))
    rows = scratch.save(rows.orderBy(*CELL, "id").withColumn("place", F.monotonically_increasing_id()), "ordered") \
        .withColumn("part", F.shiftright("place", _ROW_BITS))

    def same(a: str, b: str, *columns: str) -> Column:
        test = F.lit(True)
        for c in columns:
            test = test & F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
        return test

    row = F.struct(*CELL, "action", "value")
    # One row per sorted partition, so that these windows order a small table.
    edges = rows.groupBy("part").agg(F.min_by(row, "place").alias("head"), F.max_by(row, "place").alias("tail"))
    before = edges.select("part", F.lag("tail").over(Window.orderBy("part")).alias("tail"))
    own = Window.partitionBy("part", *CELL).orderBy("place")
    seen = rows.join(F.broadcast(before), "part").withColumn("own", row).withColumn("last", F.coalesce(
        F.lag("own").over(own), F.when(same("own", "tail", *CELL), F.col("tail"))))
    goes_on = F.col("last").isNotNull() & same("own", "last", "action", "value")
    starts = scratch.save(seen.where(~goes_on).select("part", "place", *CELL, F.col("id").alias("from_id"), "action", "value"),
                          "starts")

    # The next start after a partition's last cell is the first one of the partitions behind it, if that has the same cell.
    first = starts.join(F.broadcast(edges.select("part", "head")), "part") \
        .where((F.col("compound_id") == F.col("head.compound_id")) & (F.col("env_org_proj_id") == F.col("head.env_org_proj_id"))) \
        .groupBy("part").agg(F.min("from_id").alias("start"))
    behind = Window.orderBy("part").rowsBetween(1, Window.unboundedFollowing)
    later = edges.join(first, "part", "left").select("part", "tail", F.first(
        F.when(F.col("start").isNotNull(), F.struct("head.*", "start")), ignorenulls=True).over(behind).alias("next")) \
        .select("part", F.when(same("tail", "next", *CELL), F.col("next.start")).alias("next_part"),
                F.col("tail.compound_id").alias("_compound"), F.col("tail.env_org_proj_id").alias("_condition"))
    is_tail = (F.col("compound_id") == F.col("_compound")) & (F.col("env_org_proj_id") == F.col("_condition"))
    return starts.join(F.broadcast(later), "part").select(
        *CELL, "from_id", F.coalesce(F.lead("from_id").over(own), F.when(is_tail, F.col("next_part"))).alias("to_id"),
        "action", "value")
