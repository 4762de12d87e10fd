"""Vectors dealt into cells, met by seekers that each visit some of the cells.

Neighbouring cells form groups of similar size, and a group too large for one
task is split into blocks.  A seeker is sent to a group once, together with
the list of cells that it visits there, so what travels doesn't grow with the
number of small cells.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Vectors, and seekers, that meet in one task at most.
BLOCK_ROWS = 10_000
# A small table is dealt into about so many groups, to keep a cluster busy.
LEAST_GROUPS = 24
# Seekers whose products are held at once.
_STRIP = 256


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))),
                      F.lit(False))


def of_common_length(rows: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector is as long as most are; none if all are empty."""
    common = rows.where(F.size(vector) > 0).groupBy(F.size(vector).alias("n")).count() \
        .orderBy(F.desc("count"), "n").first()
    return rows.where(F.size(vector) == (common["n"] if common else -1))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long vectors, one per row."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), len(flat) // max(len(column), 1)).astype(np.float64)


@dataclass
class Groups:
    """``of[cell]`` is a cell's group; ``blocks[group]`` says into how many blocks its vectors go."""

    of: np.ndarray
    blocks: np.ndarray

    @classmethod
    def of_sizes(cls, sizes: np.ndarray) -> Groups:
        """Groups of neighbouring cells, given the number of vectors in each cell."""
        room = min(BLOCK_ROWS, -(-int(sizes.sum()) // LEAST_GROUPS)) or 1
        of = (np.cumsum(sizes) - sizes) // room
        of = np.unique(of, return_inverse=True)[1]
        return cls(of, -(-np.bincount(of, sizes).astype(np.int64) // (2 * room)))

    def deal(self, seekers: pa.RecordBatch, visits: list[np.ndarray]) -> pa.RecordBatch:
        """A row for each seeker and group that it visits, with columns ``cell_group`` and ``cells``."""
        row, group, cells = [], [], []
        for i, visited in enumerate(visits):
            visited = np.sort(visited)
            own, first = np.unique(self.of[visited], return_index=True)
            row += [i] * len(own)
            group += own.tolist()
            cells += np.split(visited, first[1:]) if len(own) else []
        dealt = seekers.take(pa.array(row, pa.int64()))
        return pa.RecordBatch.from_arrays(
            [*dealt.columns, pa.array(group, pa.int64()), pa.array(cells, pa.list_(pa.int64()))],
            [*seekers.schema.names, "cell_group", "cells"])


def sizes_of_cells(rows: DataFrame, cells: int) -> np.ndarray:
    """How many rows each of the ``cells`` numbered cells has; one number per cell comes to the driver."""
    sizes = np.zeros(cells, np.int64)
    for cell, n in rows.groupBy("cell").count().collect():
        sizes[cell] = n
    return sizes


def meet(rows: DataFrame, row_id: str, seekers: DataFrame, seeker_id: str, groups: Groups,
         search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Run ``search(rows, seekers)`` wherever blocks of vectors and of their seekers meet.

    ``rows`` has ``cell``, ``seekers`` comes from :meth:`Groups.deal`.  Each
    pair of a vector and a seeker that visits its group meets exactly once.
    """
    spark = rows.sparkSession
    visitors = seekers.groupBy("cell_group").count().collect()  # one row per group of cells
    blocks = {g: (int(groups.blocks[g]), -(-n // BLOCK_ROWS)) for g, n in visitors}
    by_cell = spark.createDataFrame([(c, int(g), *blocks[g]) for c, g in enumerate(groups.of.tolist()) if g in blocks],
                                    "cell long, cell_group long, of_rows int, of_seekers int")
    by_group = by_cell.drop("cell").distinct()

    def dealt(side: DataFrame, places: DataFrame, on: str, key: str, own: str, other: str) -> DataFrame:
        return side.join(F.broadcast(places), on) \
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"of_{other}") - 1))) \
            .withColumn(own, F.pmod(F.xxhash64(key), f"of_{own}").cast("int")).drop("of_rows", "of_seekers")

    block = ["cell_group", "rows", "seekers"]
    left = dealt(rows, by_cell, "cell", row_id, "rows", "seekers")
    right = dealt(seekers, by_group, "cell_group", seeker_id, "seekers", "rows")

    def both(of_rows: pa.Table, of_seekers: pa.Table) -> pa.Table:
        if not of_rows.num_rows or not of_seekers.num_rows:
            return spark_schema.empty_table()
        return search(of_rows.sort_by([("cell", "ascending"), (row_id, "ascending")]), of_seekers)

    spark_schema = pa.schema([(name, {"long": pa.int64(), "double": pa.float64()}[kind])
                              for name, kind in (field.split() for field in schema.split(", "))])
    return left.groupBy(*block).cogroup(right.groupBy(*block)).applyInArrow(both, schema)


def products(vectors: np.ndarray, cells: np.ndarray, seekers: np.ndarray,
             visits: list) -> Iterator[tuple[int, np.ndarray]]:
    """Inner products of seekers with the vectors of the cells that they visit.

    ``vectors`` are ordered by their ``cells``.  Yields strips of seekers: the
    first one's index, and a row per seeker with ``-inf`` for other vectors.
    """
    known, first = np.unique(cells, return_index=True)
    after = np.append(first[1:], len(cells))
    for begin in range(0, len(seekers), _STRIP):
        strip = seekers[begin:begin + _STRIP]
        seen = np.stack([np.isin(known, visited) for visited in visits[begin:begin + _STRIP]])
        if seen.all():
            yield begin, strip @ vectors.T
            continue
        near = np.full((len(strip), len(vectors)), -np.inf)
        for cell, (a, b) in enumerate(zip(first, after, strict=True)):
            who = np.flatnonzero(seen[:, cell])
            if len(who):
                near[who, a:b] = strip[who] @ vectors[a:b].T
        yield begin, near
