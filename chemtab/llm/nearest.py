"""Approximate nearest neighbours by inner product, over a hierarchical k-means tree.

The tree is fitted on a bounded sample and holds no vectors; every vector of
the table is sent down to its leaf.  A query walks the tree best bin first: a
priority queue has the branches seen so far, the most promising one is opened
next.  How many leaves a query visits is settled on the sample, where exact
neighbours are known: visits are widened until the wanted recall is reached.
Queries and vectors meet in groups of neighbouring leaves.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chemtab.llm.cell_search import Groups, matrix, meet, of_common_length, products, sizes_of_cells, usable
from chemtab.llm.samples import sample_rows
from chemtab.scratch import Scratch

# Vectors that the tree is fitted on, picked by a hash of their id.
SAMPLE_VECTORS = 20_000
BRANCHES = 12
LEAF_SAMPLE = 100
# Recall on the sample that visits are widened to, and the sample's queries.
WANTED_RECALL = 0.95
SAMPLE_QUERIES = 200
FOUND = "query_id long, vec_id long, score double"


@dataclass
class Tree:
    """Nodes by number; a leaf has no children, ``leaf`` numbers the leaves from 0."""

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    leaf: list[int] = field(default_factory=list)
    leaves: int = 0
    stacked: np.ndarray | None = None

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: at each node, the child whose centre has its direction."""
        out = np.zeros(len(vectors), np.int64)
        todo = [(0, np.arange(len(vectors)))]
        while todo:
            node, rows = todo.pop()
            if not self.children[node]:
                out[rows] = self.leaf[node]
            elif len(rows):
                centres = np.stack([self.centres[c] for c in self.children[node]])
                best = (vectors[rows] @ centres.T).argmax(axis=1)
                todo += [(c, rows[best == i]) for i, c in enumerate(self.children[node])]
        return out

    def all_centres(self) -> np.ndarray:
        if self.stacked is None or len(self.stacked) < len(self.centres):
            self.stacked = np.stack(self.centres)
        return self.stacked

    def visits(self, query: np.ndarray, sizes: np.ndarray, least_leaves: int, least_rows: int) -> list[int]:
        """Leaves in best-bin-first order, until both numbers are reached."""
        nearness = (self.all_centres() @ query).tolist()
        queue, found, rows = [(0.0, 0)], [], 0
        while queue and (len(found) < least_leaves or rows < least_rows):
            _, node = heapq.heappop(queue)
            if self.children[node]:
                for c in self.children[node]:
                    heapq.heappush(queue, (-nearness[c], c))
            elif sizes[self.leaf[node]]:
                found.append(self.leaf[node])
                rows += int(sizes[self.leaf[node]])
        return found


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def fit_tree(sample: np.ndarray, seed: int = 7) -> Tree:
    """Split the sample by k-means on directions until the parts are small or all alike."""
    random, tree = np.random.default_rng(seed), Tree()

    def grow(rows: np.ndarray, centre: np.ndarray) -> int:
        node = len(tree.centres)
        tree.centres.append(centre)
        tree.children.append([])
        tree.leaf.append(-1)
        parts = []
        if len(rows) > LEAF_SAMPLE:
            centres = rows[random.choice(len(rows), min(BRANCHES, len(rows)), replace=False)]
            for _ in range(12):
                own = (rows @ centres.T).argmax(axis=1)
                centres = _unit(np.stack([rows[own == i].sum(axis=0) if (own == i).any() else centres[i]
                                          for i in range(len(centres))]))
            own = (rows @ centres.T).argmax(axis=1)
            parts = [(rows[own == i], centres[i]) for i in range(len(centres)) if (own == i).any()]
        if len(parts) > 1:
            tree.children[node] = [grow(*part) for part in parts]
        else:
            tree.leaf[node], tree.leaves = tree.leaves, tree.leaves + 1
        return node

    grow(_unit(sample), np.zeros(sample.shape[1]))
    return tree


def _best(query_id: int, query: np.ndarray, near: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
    """``(ids, products)`` of the ``k`` nearest of some vectors, equal ones by id."""
    near[ids == query_id] = -np.inf
    least = np.partition(near, len(ids) - k)[len(ids) - k] if len(ids) > k else -np.inf
    # Products from a matrix product may differ in the last bits for equal vectors.
    at = np.flatnonzero(near >= least - 1e-9 * (1 + abs(least)) if np.isfinite(least) else np.isfinite(near))
    exact = (vectors[at] * query).sum(axis=1)
    best = np.lexsort((ids[at], -exact))[:k]
    return ids[at[best]], exact[best]


def _calibrated_leaves(tree: Tree, sample: np.ndarray, k: int) -> int:
    ids, leaf = np.arange(len(sample)), tree.assign(sample)
    sizes = np.bincount(leaf, minlength=tree.leaves)
    ranks = []
    for q in range(min(len(sample), SAMPLE_QUERIES)):  # the place in the walk of each true neighbour's leaf
        true, _ = _best(q, sample[q], sample @ sample[q], ids, sample, k)
        place = np.full(tree.leaves, tree.leaves)
        walk = tree.visits(sample[q], sizes, tree.leaves, len(sample))
        place[walk] = np.arange(len(walk))
        ranks.append(place[leaf[true]])
    ranks = np.sort(np.concatenate(ranks)) if ranks else np.zeros(1)
    leaves = 1
    while leaves < tree.leaves and (ranks < leaves).mean() < WANTED_RECALL:
        leaves += 1
    return leaves


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20,
                       scratch: Scratch | None = None) -> DataFrame:
    """The ``k`` rows with the largest inner product found for each query row.

    ``vectors`` has ``vec_id`` (unique) and ``embedding`` (array of numbers);
    other columns are ignored.  Rows for which ``is_query`` holds are searched
    for among all rows but themselves.  Vectors that are null or zero, hold
    null or non-finite components, or differ in length from the most common
    length take no part.

    Returns ``query_id``, ``rank`` (from 1, equal products by smaller id),
    ``vec_id`` and ``score``, the product in double precision.  There are fewer
    than ``k`` rows for a query only if there are fewer other vectors.
    """
    scratch = scratch or Scratch(vectors.sparkSession, "nearest")
    known = vectors.select(F.col("vec_id").cast("long"), "embedding", F.coalesce(is_query, F.lit(False))
                           .alias("is_query")).where(usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0))
    known = of_common_length(known, "embedding")
    sample = matrix(sample_rows(known, "vec_id", SAMPLE_VECTORS).select("embedding").toArrow().column("embedding"))
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], FOUND).withColumn("rank", F.lit(1)) \
            .select("query_id", "rank", "vec_id", "score")
    tree = fit_tree(sample)
    leaves = _calibrated_leaves(tree, sample, k)

    def to_leaf(batches):
        for batch in batches:
            leaf = tree.assign(matrix(batch.column("embedding")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], [*batch.schema.names, "cell"])

    placed = scratch.save(known.mapInArrow(to_leaf, known.withColumn("cell", F.lit(0).cast("long")).schema), "placed")
    sizes = sizes_of_cells(placed, tree.leaves)
    groups = Groups.of_sizes(sizes)

    def to_visits(batches):
        for batch in batches:
            yield groups.deal(batch, [np.array(tree.visits(q, sizes, leaves, k + 1)) for q in matrix(batch.column("query"))])

    queries = placed.where("is_query").select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"))
    visits = scratch.save(queries.mapInArrow(to_visits, queries.select(
        "*", F.lit(0).cast("long").alias("cell_group"), F.array(F.lit(0).cast("long")).alias("cells")).schema), "visits")

    def search(rows: pa.Table, seekers: pa.Table) -> pa.Table:
        ids, vectors = rows.column("vec_id").to_numpy(), matrix(rows.column("embedding"))
        query_ids, queries = seekers.column("query_id").to_numpy(), matrix(seekers.column("query"))
        found = []
        for begin, near in products(vectors, rows.column("cell").to_numpy(), queries, seekers.column("cells").to_pylist()):
            for q, row in enumerate(near, begin):
                best, score = _best(query_ids[q], queries[q], row, ids, vectors, k)
                found.append((np.full(len(best), query_ids[q]), best, score))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    found = meet(placed.drop("is_query"), "vec_id", visits, "query_id", groups, search, FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
