"""Intermediate tables in the cluster's shared folder.

A long job writes what later steps read again as Parquet under
``spark.checkpoint.dir``.  That cuts the lineage, so a lost executor costs the
running step and not the whole job, and it lets adaptive execution split hot
keys in the joins that follow, since both sides then come straight from a
shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chemtab.session import fresh_work_dir

# Lets Spark delete the shuffle files of a finished SQL execution at once,
# instead of when the driver happens to collect its garbage.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


# Folders that a task writes to side by side; only rows for further ones are sorted by folder.
_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def shuffle_files_freed(spark: SparkSession) -> AbstractContextManager[None]:
    """Inside, shuffle files go as soon as the query that wrote them has ended."""
    return _setting(spark, _CLEANUP, "true")


def folders_written_unsorted(spark: SparkSession, folders: int = 16) -> AbstractContextManager[None]:
    """Inside, a table written with few folders isn't sorted by folder first."""
    return _setting(spark, _WRITERS, str(folders))


class Scratch:
    """Tables that one job writes for itself under a fresh folder."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.base = fresh_work_dir(spark, label)
        self._made: dict[str, str] = {}
        self._count = 0

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df``, and return it as read back from the written files."""
        self._count += 1
        path = f"{self.base}/{self._count}-{name}"
        with shuffle_files_freed(self.spark):
            df.write.parquet(path)
        self._made[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def save_counting(self, df: DataFrame, name: str, rows: Column) -> tuple[DataFrame, int]:
        """Like :meth:`save`, with the number of written rows for which ``rows`` holds."""
        seen = Observation(f"{self.base}/{name}")
        saved = self.save(df.observe(seen, F.count_if(rows).alias("n")), name)
        return saved, seen.get["n"]

    def read(self, schema: StructType, *names: str) -> DataFrame:
        """Tables of one schema saved here under these names, as one table."""
        return self.spark.read.schema(schema).parquet(*(self._made[name] for name in names))

    def drop(self, *names: str) -> None:
        """Delete tables saved here under these names; nothing may read them any more."""
        jvm = self.spark._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(self._made.pop(name))
            path.getFileSystem(conf).delete(path, True)
