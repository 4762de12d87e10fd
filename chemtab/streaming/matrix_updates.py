"""Matrix cells kept up to date while observations are added in blocks.

The cell rule (the valid observation with the largest id wins) needs no
streaming state: each micro-batch is reduced to its own winners, and the
largest id over all batches decides when the cells are read.

Each micro-batch is written to its own folder ``batch_id=<n>`` with overwrite,
so a batch replayed after a failure replaces its own output and the result is
exactly-once.  :func:`current_cells` reads the batches and keeps, per cell,
the row with the largest observation id, which is the latest state; the
compound check and the decoding run there, so a compound added to the
compound table later is picked up without replaying the stream.

The batch folders grow with the age of the stream.  :func:`compact_cells`
writes the winners of all batches up to a finished one as a snapshot folder
``upto=<n>``; reads then start from the newest snapshot and only the batches
after it, which partition pruning on ``batch_id`` skips without listing their
files.  Nothing is deleted: older snapshots and batches stay for audit.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chemtab.functions.text import cell_value, condition_key
from chemtab.operators.observations import (CONDITION_IDS, last_observations,
                                            valid_observations)
from chemtab.schemas import OBSERVATIONS


def cell_updates(observations: DataFrame) -> DataFrame:
    """Per (compound, triple) the winning valid observation of one block."""
    return last_observations(valid_observations(observations))


def start_cell_stream(spark: SparkSession, source_path: str, out_path: str,
                      checkpoint_location: str, available_now: bool = True,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream from Parquet observation files under ``source_path``.

    ``available_now`` processes what is there (in as many micro-batches as
    ``max_files_per_trigger`` asks for) and stops; otherwise the query keeps
    running and picks up new files.
    """
    reader = spark.readStream.schema(OBSERVATIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        cell_updates(batch).write.mode("overwrite").parquet(f"{out_path.rstrip('/')}/batch_id={batch_id}")

    writer = reader.parquet(source_path).writeStream.foreachBatch(write_batch) \
        .option("checkpointLocation", checkpoint_location)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


_CELL_COLUMNS = ("compound_id", *CONDITION_IDS, "id", "action", "confidence")


def _winners(rows: DataFrame) -> DataFrame:
    """Per cell, the row with the largest observation id (combined map-side)."""
    return last_observations(rows)


def _newest_snapshot(spark: SparkSession,
                     snapshot_root: str | None) -> tuple[DataFrame | None, int]:
    """The newest snapshot under ``snapshot_root`` and the last batch it holds (-1: none)."""
    if snapshot_root is None:
        return None, -1
    try:
        snapshots = spark.read.parquet(snapshot_root)
    except AnalysisException:
        return None, -1
    upto = snapshots.agg(F.max("upto")).first()[0]
    if upto is None:
        return None, -1
    return snapshots.where(F.col("upto") == F.lit(upto)).select(*_CELL_COLUMNS), int(upto)


def _cell_state(spark: SparkSession, out_path: str, snapshot_root: str | None,
                upto: int | None = None) -> DataFrame:
    """Winners over the newest snapshot and the batches after it (up to ``upto``)."""
    snapshot, done = _newest_snapshot(spark, snapshot_root)
    batches = spark.read.parquet(out_path).where(F.col("batch_id") > F.lit(done))
    if upto is not None:
        batches = batches.where(F.col("batch_id") <= F.lit(upto))
    rows = batches.select(*_CELL_COLUMNS)
    if snapshot is not None:
        rows = snapshot.unionByName(rows)
    return _winners(rows)


def compact_cells(spark: SparkSession, out_path: str, snapshot_root: str, upto: int) -> str:
    """Write the cell winners of all batches up to ``upto`` as ``<snapshot_root>/upto=<upto>``.

    ``upto`` must be a finished batch (for instance the last ``batchId`` in
    the query's progress).  Returns the snapshot folder.
    """
    path = f"{snapshot_root.rstrip('/')}/upto={int(upto)}"
    _cell_state(spark, out_path, snapshot_root, upto).write.mode("overwrite").parquet(path)
    return path


def current_cells(spark: SparkSession, out_path: str, compounds: DataFrame,
                  snapshot_root: str | None = None) -> DataFrame:
    """The long matrix (``compound_id, env_org_proj_id, action, value``).

    Read from the newest snapshot under ``snapshot_root`` (if any) and the
    batches after it.
    """
    latest = _cell_state(spark, out_path, snapshot_root)
    known = compounds.select(F.col("id").alias("compound_id"))
    kept = latest.join(known, "compound_id", "left_semi")
    return kept.select("compound_id", condition_key(*CONDITION_IDS).alias("env_org_proj_id"),
                       "action", cell_value("action", "confidence").alias("value"))
