"""Contiguous shards of nearly equal byte size.

Documents are put in one global order, their sizes are summed up along it, and
the order is cut where the running total passes each shard's equal part.  The
running total never goes through one task: every sorted partition sums its own
rows, and only the partitions' totals are added up in a row.  Equal texts are
neighbours in the order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chemtab.scratch import Scratch

# monotonically_increasing_id has the partition above these bits, the row below.
_ROW_BITS = 33


def balanced_shards(docs: DataFrame, shards: int = 16, whole_share: float = 0.01,
                    scratch: Scratch | None = None) -> DataFrame:
    """Deal documents into ``shards`` contiguous parts of nearly equal byte size.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A
    document's size is its text's UTF-8 length (null: 0) plus 1.  Equal texts
    stay in one shard if together they have at most ``whole_share`` of a
    shard's bytes; a larger group may be cut, so that sizes stay equal.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` (from 0) and
    ``slot`` (the place in the shard, gapless from 0).  With few documents
    some shards may be empty.
    """
    scratch = scratch or Scratch(docs.sparkSession, "shards")
    text = F.coalesce("text", F.lit(""))
    sized = scratch.save(docs.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("content")), "sized")
    same = ["content", "text_crc32", "size"]
    placed = scratch.save(sized.orderBy(*same, "doc_id").withColumn(
        "place", F.monotonically_increasing_id()), "ordered")
    scratch.drop("sized")
    placed = placed.withColumn("part", F.shiftright("place", _ROW_BITS))

    # One row per sorted partition: this window orders a small table.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    offsets = totals.select("part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
                            F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"))
    total = totals.agg(F.sum("bytes")).first()[0] or 1

    upto = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("bytes_before") + F.sum("size").over(upto) - F.col("size") / 2
    cut = scratch.save(placed.join(F.broadcast(offsets), "part").select(
        "doc_id", *same,
        (F.col("rows_before") + F.row_number().over(upto.orderBy("place")) - 1).alias("row"),
        F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int").alias("shard")), "cut")
    scratch.drop("ordered")

    # At most one group of equal texts lies across each cut.
    across = cut.groupBy(*same).agg(F.min("shard").alias("low"), F.max("shard").alias("high"),
                                    F.sum("size").alias("bytes")) \
        .where((F.col("low") < F.col("high")) & (F.col("bytes") <= total / shards * whole_share)) \
        .select(*same, "low")
    dealt = cut.join(F.broadcast(across), same, "left").select(
        "doc_id", "size", "text_crc32", "row", F.coalesce("low", "shard").alias("shard"))
    first = dealt.groupBy("shard").agg(F.min("row").alias("first"))
    return dealt.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot"))
