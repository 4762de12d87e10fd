"""Tables with a column for each value of a key, in files of a bounded width.

A cross table can have more columns than one line, one plan or one reader
holds.  Its columns therefore go into blocks, and a block's rows into lots:
``columns=<block>/rows=<lot>/`` has one tab-separated file with a header, whose
first column names the row.  Side by side, the blocks are the whole table.
Lines are put together from the filled fields alone, in one job whatever the
number of blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chemtab.plans.ordering import numbered_rows

COLUMNS_PER_FILE = 10_000
FIELDS_PER_FILE = 20_000_000


def _line(fields: Column, width: int) -> Column:
    """Fields ``(at, text)`` sorted by place as text, with a tab before each place from 0 to ``width - 1``."""
    parts = F.transform(fields, lambda f, i: F.concat(
        F.repeat(F.lit("\t"), f["at"] - F.coalesce(F.get(fields, i - 1)["at"], F.lit(-1))), f["text"]))
    last = F.coalesce(F.get(fields, F.size(fields) - 1)["at"], F.lit(-1))
    return F.concat(F.array_join(parts, ""), F.repeat(F.lit("\t"), width - 1 - last))


def write_cross_table(cells: DataFrame, rows: DataFrame, columns: DataFrame, path: str, row_key: str, column_key: str,
                      value: str = "value", columns_per_file: int = COLUMNS_PER_FILE) -> None:
    """Write ``cells`` with a line for each of ``rows`` and a column for each of ``columns``.

    ``rows`` and ``columns`` have one column, the key, without repeats; columns
    go in ascending order.  ``cells`` has at most one row per pair of keys.
    Null values and pairs without a cell are empty fields.  The texts of keys
    and values must be free of tabs and line breaks.
    """
    place = F.col("n") - 1
    numbered = numbered_rows(columns.select(column_key), [F.col(column_key)], "n") \
        .select(column_key, F.floor(place / columns_per_file).cast("int").alias("columns"),
                (place % columns_per_file).cast("int").alias("at"))
    wide = numbered.count()
    blocks = max(-(-wide // columns_per_file), 1)
    lots = -(-rows.count() * min(wide, columns_per_file) // FIELDS_PER_FILE) or 1
    widths = F.when(F.col("columns") == blocks - 1, wide - (blocks - 1) * columns_per_file).otherwise(columns_per_file)

    every_lot = F.explode(F.sequence(F.lit(0), F.lit(lots - 1)))
    names = F.transform(F.array_sort(F.collect_list(F.struct("at", F.col(column_key).cast("string").alias("name")))),
                        lambda c: c["name"])
    headers = numbered.groupBy("columns").agg(F.concat_ws("\t", F.lit(row_key), names).alias("line"))
    if not wide:
        headers = rows.sparkSession.createDataFrame([(0, row_key)], "columns int, line string")

    filled = cells.where(F.col(value).isNotNull()).join(numbered, column_key).groupBy(row_key, "columns").agg(
        F.array_sort(F.collect_list(F.struct("at", F.col(value).cast("string").alias("text")))).alias("fields"))
    lines = rows.select(row_key, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("columns")) \
        .join(filled, [row_key, "columns"], "left") \
        .withColumn("fields", F.coalesce("fields", F.array().cast("array<struct<at:int,text:string>>"))) \
        .select("columns", F.pmod(F.xxhash64(row_key), F.lit(lots)).cast("int").alias("rows"), F.lit(1).alias("part"),
                F.concat(F.col(row_key).cast("string"), _line(F.col("fields"), widths)).alias("line"))
    headers.select("columns", every_lot.alias("rows"), F.lit(0).alias("part"), "line").union(lines) \
        .repartition("columns", "rows").sortWithinPartitions("columns", "rows", "part", "line") \
        .select("columns", "rows", "line").write.partitionBy("columns", "rows").text(path)


def read_cross_table(spark: SparkSession, path: str, row_key: str, column_key: str, value_type: str = "double",
                     column_type: str = "bigint") -> DataFrame:
    """The filled fields of a written cross table: row key (text), column key and ``value``."""
    lines = spark.read.schema("value string, columns int, rows int").text(path)
    heads = F.col("value").startswith(row_key + "\t")
    texts = F.split("value", "\t", -1)
    names = lines.where(heads).groupBy("columns").agg(F.first("value").alias("value")) \
        .select("columns", F.posexplode(texts).alias("at", column_key)).where("at > 0")
    # The row key is taken once per line, before its fields become rows.
    fields = lines.where(~heads & (F.col("value") != row_key)) \
        .select("columns", "value", F.substring_index("value", "\t", 1).alias(row_key)) \
        .select("columns", row_key, F.posexplode(texts).alias("at", "text")).where("at > 0 and text <> ''")
    return fields.join(names, ["columns", "at"]).select(
        row_key, F.col(column_key).cast(column_type), F.col("text").cast(value_type).alias("value"))


def cross_table_rows(spark: SparkSession, path: str, row_key: str) -> DataFrame:
    """The row keys of a written cross table, as text."""
    first = spark.read.schema("value string, columns int, rows int").text(path).where("columns = 0")
    key = F.get(F.split("value", "\t", 2), 0)
    return first.select(key.alias(row_key)).where(key != row_key)


def cross_table_width(spark: SparkSession, path: str, row_key: str) -> int:
    """How many columns a written cross table has, its row key included."""
    lines = spark.read.schema("value string, columns int, rows int").text(path)
    heads = lines.where((F.col("value") == row_key) | F.col("value").startswith(row_key + "\t"))
    wide = heads.groupBy("columns").agg(F.max(F.size(F.split("value", "\t")) - 1).alias("n"))
    return 1 + wide.agg(F.sum("n")).first()[0]
