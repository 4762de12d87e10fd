"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives.

An inverted multi-index deals the vectors into cells: each half of a vector
goes to the nearest centre of that half's codebook, and a cell is a pair of
centres.  No vector of a cell can have a larger product with an anchor than
the sum of two half bounds, the centre's product plus the anchor's length
times the centre's radius.  An anchor visits cells in the order of that bound,
by a heap over the two sorted lists of half bounds, and stops where no cell
left can change its answer.  So the result is exact; how much is skipped
depends on how well the vectors cluster.

Positives come first, as the windows for negatives follow from their scores.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chemtab.llm.cell_search import Groups, matrix, meet, of_common_length, products, sizes_of_cells, usable
from chemtab.llm.samples import sample_rows
from chemtab.scratch import Scratch

# Vectors that the codebooks are fitted on.  They also give each anchor's first bounds.
SAMPLE_VECTORS = 10_000
CENTRES = 24
# Scores are exact while products of lengths stay below 2**53; longer vectors take no part.
LONGEST = 2.0 ** 26

NEGATIVES = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def fit_codebook(halves: np.ndarray, seed: int = 7) -> np.ndarray:
    """Centres of a sample of half vectors, by k-means."""
    random = np.random.default_rng(seed)
    distinct = np.unique(halves, axis=0)
    centres = distinct[random.choice(len(distinct), min(CENTRES, len(distinct)), replace=False)]
    for _ in range(12):
        own = nearest_centre(halves, centres)
        centres = np.stack([halves[own == i].mean(axis=0) if (own == i).any() else c for i, c in enumerate(centres)])
    return centres


def nearest_centre(halves: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(axis=1) / 2 - halves @ centres.T).argmin(axis=1)


def visited_cells(bounds: tuple[np.ndarray, np.ndarray], least: float) -> list[int]:
    """Cells whose summed half bounds reach ``least``, the largest sum first.

    The heap has the next candidates of the walk over both lists, each sorted
    downwards; a cell enters when one of its two better neighbours has left.
    """
    order = [np.argsort(-b, kind="stable") for b in bounds]
    first, second = ((-b[o]).tolist() for b, o in zip(bounds, order, strict=True))
    heap, seen, found = [(first[0] + second[0], 0, 0)], {(0, 0)}, []
    while heap and -heap[0][0] >= least:
        _, i, j = heapq.heappop(heap)
        found.append(int(order[0][i]) * len(second) + int(order[1][j]))
        for a, b in ((i + 1, j), (i, j + 1)):
            if a < len(first) and b < len(second) and (a, b) not in seen:
                seen.add((a, b))
                heapq.heappush(heap, (first[a] + second[b], a, b))
    return found


def _in_window(score: np.ndarray, positive: np.ndarray, window: tuple[int, int]) -> np.ndarray:
    return (100 * score >= window[0] * positive) & (100 * score <= window[1] * positive)


def _kth(scores: np.ndarray, k: int) -> np.ndarray:
    """The ``k``-th largest score of each row; ``-inf`` if there are fewer."""
    if scores.shape[1] < k:
        return np.full(len(scores), -np.inf)
    return -np.partition(-scores, k - 1, axis=1)[:, k - 1]


def _first(scores: np.ndarray, k: int):
    """Row, column and score of the ``k`` largest of each row, equal ones by column."""
    every = np.arange(len(scores))
    for _ in range(min(k, scores.shape[1])):
        at = scores.argmax(axis=1)
        best = scores[every, at]
        real = np.isfinite(best)
        yield every[real], at[real], best[real]
        scores[every, at] = -np.inf


def hard_negatives(vectors: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 3,
                   window: tuple[int, int] = (50, 95), scratch: Scratch | None = None) -> DataFrame:
    """For each anchor and each of its positives, the nearest rows of other labels within a window.

    ``vectors`` has ``vec_id`` (unique), ``embedding`` and ``label``; other
    columns are ignored.  Components are multiplied by ``scale`` and rounded
    down, and scores are inner products of the results.  Higher scores come
    first, equal ones by smaller id.  An anchor's positives are its first
    ``positives`` other rows of its label.  Negatives of a positive have another
    label and a score between ``window`` percent of the positive's; the first
    ``negatives`` are returned, with ``rank`` from 1.

    Rows take no part without a label or vector, with null or non-finite
    components, with another length than most vectors have, or if they are
    longer than ``LONGEST`` after scaling.  Anchors without positives, and
    positives without rows in their window, have no row.
    """
    spark = vectors.sparkSession
    scratch = scratch or Scratch(spark, "hard_negatives")
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    known = vectors.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long"), F.xxhash64("label").alias("label"), scaled.alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    known = scratch.save(of_common_length(known, "vector").where(length < LONGEST), "scaled")

    some = sample_rows(known, "vec_id", SAMPLE_VECTORS).select("vec_id", "label", "vector").toArrow()
    if not some.num_rows:
        return spark.createDataFrame([], NEGATIVES)
    sample = matrix(some.column("vector"))
    sample_ids, sample_labels = some.column("vec_id").to_numpy(), some.column("label").to_numpy()
    middle = sample.shape[1] // 2
    books = fit_codebook(sample[:, :middle]), fit_codebook(sample[:, middle:])

    def to_cell(batches):
        for batch in batches:
            made = matrix(batch.column("vector"))
            own, far = [], []
            for half, book in zip((made[:, :middle], made[:, middle:]), books, strict=True):
                own.append(nearest_centre(half, book))
                far.append(np.linalg.norm(half - book[own[-1]], axis=1))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *map(pa.array, (own[0] * len(books[1]) + own[1], *own, *far))],
                [*batch.schema.names, "cell", "first", "second", "first_far", "second_far"])

    number, real = F.lit(0).cast("long"), F.lit(0.0)
    placed = scratch.save(known.mapInArrow(to_cell, known.select(
        "*", number.alias("cell"), number.alias("first"), number.alias("second"), real.alias("first_far"),
        real.alias("second_far")).schema), "placed")
    radii = []
    for half, book in zip(("first", "second"), books, strict=True):  # one row per centre
        radii.append(np.zeros(len(book)))
        for centre, far in placed.groupBy(half).agg(F.max(f"{half}_far")).collect():
            radii[-1][centre] = far
    groups = Groups.of_sizes(sizes_of_cells(placed, len(books[0]) * len(books[1])))
    rows = placed.select("cell", "vec_id", "label", "vector")

    def cells_for(anchor: np.ndarray, least: float) -> np.ndarray:
        bounds = tuple(book @ half + np.linalg.norm(half) * radius for book, half, radius in
                       zip(books, (anchor[:middle], anchor[middle:]), radii, strict=True))
        return np.array(visited_cells(bounds, least - 1e-6 * (1 + abs(least))), np.int64)

    def in_sample(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Anchors, their scores with the sample, and where the sample has their label."""
        anchors = matrix(batch.column("anchor"))
        scores = anchors @ sample.T
        scores[batch.column("anchor_id").to_numpy()[:, None] == sample_ids] = -np.inf
        return anchors, scores, batch.column("label").to_numpy()[:, None] == sample_labels

    # A positive below 0 has an empty window, so no score below 0 matters.
    def for_positives(batches):
        for batch in batches:
            anchors, scores, alike = in_sample(batch)
            least = np.maximum(_kth(np.where(alike, scores, -np.inf), positives), 0)
            yield groups.deal(batch, [cells_for(*x) for x in zip(anchors, least, strict=True)])

    def for_negatives(batches):
        for batch in batches:
            anchors, scores, alike = in_sample(batch)
            other, visits = np.where(alike, -np.inf, scores), []
            for anchor, own, of in zip(anchors, other, batch.column("positives").to_pylist(), strict=True):
                of = np.array(of, float)[:, None]
                known = _kth(np.where(_in_window(own, of, window), own, -np.inf), negatives)
                visits.append(cells_for(anchor, np.maximum(known, window[0] * of[:, 0] / 100).min()))
            yield groups.deal(batch, visits)

    def sent(anchors: DataFrame, deal, name: str) -> DataFrame:
        schema = anchors.select("*", number.alias("cell_group"), F.array(number).alias("cells")).schema
        return scratch.save(anchors.mapInArrow(deal, schema), name)

    def searched(of_rows: pa.Table, of_anchors: pa.Table):
        """Strips of anchors with their scores, and where labels are equal."""
        ids, labels = of_rows.column("vec_id").to_numpy(), of_rows.column("label").to_numpy()
        order = np.argsort(ids, kind="stable")  # columns by id, so that the first of equal scores has the smallest
        own_ids, own_labels = of_anchors.column("anchor_id").to_numpy(), of_anchors.column("label").to_numpy()
        for begin, scores in products(matrix(of_rows.column("vector")), of_rows.column("cell").to_numpy(),
                                      matrix(of_anchors.column("anchor")), of_anchors.column("cells").to_pylist()):
            part = slice(begin, begin + len(scores))
            scores = np.where(own_ids[part, None] == ids, -np.inf, scores)
            yield part, own_ids[part], ids[order], scores[:, order], (own_labels[part, None] == labels)[:, order]

    def table(found: list[tuple], names: tuple[str, ...]) -> pa.Table:
        columns = map(np.concatenate, zip(*found, strict=True)) if found else [np.zeros(0)] * len(names)
        return pa.table({name: pa.array(c.astype(np.int64)) for name, c in zip(names, columns, strict=True)})

    def find_positives(of_rows: pa.Table, of_anchors: pa.Table) -> pa.Table:
        found = [(own[q], ids[at], score) for _, own, ids, scores, alike in searched(of_rows, of_anchors)
                 for q, at, score in _first(np.where(alike & (scores >= 0), scores, -np.inf), positives)]
        return table(found, ("anchor_id", "positive_id", "positive_score"))

    def find_negatives(of_rows: pa.Table, of_anchors: pa.Table) -> pa.Table:
        found, wanted = [], of_anchors.column("positives").to_pylist()
        for part, own, ids, scores, alike in searched(of_rows, of_anchors):
            own_positives = wanted[part]
            for i in range(max(map(len, own_positives))):
                positive = np.array([p[i] if i < len(p) else -1 for p in own_positives], float)
                fits = ~alike & _in_window(scores, positive[:, None], window) & (positive >= 0)[:, None]
                found += [(own[q], positive[q], ids[at], score)
                          for q, at, score in _first(np.where(fits, scores, -np.inf), negatives)]
        return table(found, ("anchor_id", "positive_score", "negative_id", "negative_score"))

    def ranked(found: DataFrame, within: list[str], score: str, key: str, most: int) -> DataFrame:
        order = Window.partitionBy(*within).orderBy(F.desc(score), key)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    anchors = placed.where("is_anchor").select(F.col("vec_id").alias("anchor_id"), "label", F.col("vector").alias("anchor"))
    near = meet(rows, "vec_id", sent(anchors, for_positives, "for_positives"), "anchor_id", groups, find_positives,
                "anchor_id long, positive_id long, positive_score long")
    near = scratch.save(ranked(near, ["anchor_id"], "positive_score", "positive_id", positives).drop("rank"), "positives")
    scores_of = near.groupBy("anchor_id").agg(F.collect_set("positive_score").alias("positives"))
    found = meet(rows, "vec_id", sent(anchors.join(scores_of, "anchor_id"), for_negatives, "for_negatives"), "anchor_id",
                 groups, find_negatives, "anchor_id long, positive_score long, negative_id long, negative_score long")
    best = ranked(found, ["anchor_id", "positive_score"], "negative_score", "negative_id", negatives)
    return near.join(best, ["anchor_id", "positive_score"]).select(*(f.split()[0] for f in NEGATIVES.split(", ")))
