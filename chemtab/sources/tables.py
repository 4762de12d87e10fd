"""Parquet scans of the input tables with fixed schemas.

A fixed schema makes a wrong column type fail at read time instead of deep in
a join, and it spares Spark the schema merge over thousands of files.
Projection and filters applied later reach the scan (column pruning and
pushed filters), so reading a whole table here costs nothing extra.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from chemtab.schemas import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str,
                names: Iterable[str]) -> dict[str, DataFrame]:
    """Read several tables into a name -> DataFrame mapping."""
    return {name: read_table(spark, base_dir, name) for name in names}
