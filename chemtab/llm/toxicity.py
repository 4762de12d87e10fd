"""Toxicity scores from a linear classifier on character n-grams.

An n-gram's feature is its naive Bayes log-count ratio: how much likelier it
is to occur in a toxic text than in another.  The ratios come from counts over a
large, bounded sample of the labelled texts, which Spark adds up.  A logistic
regression on the scaled features of a smaller one then weighs them.  Scoring is one pass over the
texts with the weights of one fixed-size table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemtab.llm.text_arrays import BLOCK_BYTES, BREAKS, text_bytes

# n-grams are hashed into a table of this many bits; lengths in bytes.
TABLE_BITS = 18
LENGTHS = (4, 5, 6)
# Labelled texts that n-grams are counted in, and those of them that the
# regression is fitted on, picked by a hash of their id.
COUNTED_DOCS = 100_000
SAMPLE_DOCS = 12_000
# n-grams that the regression weighs: those that tell the classes apart best.
FEATURES = 4096

_U64 = np.uint64


def _codes() -> np.ndarray:
    codes = np.arange(1, 257, dtype=_U64)
    codes[65:91] = codes[97:123]
    codes[BREAKS] = 33
    return codes


_CODES = _codes()


def gram_places(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Table places of all n-grams, block by block: ``(first row, owners, places)``.

    Letters A-Z count as a-z, and all white space is alike.
    """
    data, offsets = text_bytes(texts)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        after = int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1
        after = min(max(after, row + 1), rows)
        codes = _CODES[data[offsets[row]:offsets[after]]]
        lengths = np.diff(offsets[row:after + 1])
        owner = np.repeat(np.arange(after - row, dtype=np.int32), lengths)
        grams = codes
        for n in range(2, max(LENGTHS) + 1):
            grams = (grams[:-1] if len(grams) else grams) * _U64(0x9E3779B97F4A7C15) + codes[n - 1:]
            if n in LENGTHS:
                inside = owner[:len(grams)] == owner[n - 1:]
                mixed = (grams ^ (grams >> _U64(31))) * _U64(0xBF58476D1CE4E5B9)
                yield row, owner[:len(grams)][inside], (mixed >> _U64(64 - TABLE_BITS))[inside]
        row = after


@dataclass
class Model:
    """Weight per place of the n-gram table, with a constant."""

    weights: np.ndarray
    constant: float


def _gram_counts(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Texts per class, and texts per class with each n-gram, with each n-gram."""
    size = 1 << TABLE_BITS

    def count(batches):
        texts = np.zeros(2, np.int64)
        having = np.zeros((2, size), np.int64)
        seen = np.zeros(size, bool)
        for batch in batches:
            labels = batch.column("label").to_numpy()
            texts += np.bincount(labels, minlength=2)
            for present, row in present_places(batch.column("text"), seen):
                having[labels[row], present] += 1
        for label in (0, 1):
            places = np.flatnonzero(having[label])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(places, -1)), pa.array(np.full(len(places) + 1, label)),
                 pa.array(np.append(having[label, places], texts[label]))], ["place", "label", "n"])

    rows = labelled.select("text", F.col("label").cast("long")) \
        .mapInArrow(count, "place long, label long, n long") \
        .groupBy("place", "label").agg(F.sum("n").alias("n")).toArrow()
    place, label, n = (rows.column(c).to_numpy() for c in ("place", "label", "n"))
    texts, having = np.zeros(2), np.zeros((2, size))
    texts[label[place < 0]] = n[place < 0]
    having[label[place >= 0], place[place >= 0]] = n[place >= 0]
    return texts, having


def present_places(texts: pa.Array, seen: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """For each text, the distinct table places of its n-grams, and its row."""
    held: dict[int, list[np.ndarray]] = {}
    start = 0

    def ready():
        for row, parts in held.items():
            for places in parts:
                seen[places] = True
            present = np.flatnonzero(seen)
            seen[present] = False
            yield present, row

    for row, owner, places in gram_places(texts):
        if row != start:
            yield from ready()
            held, start = {}, row
        edges = np.searchsorted(owner, np.arange(owner[-1] + 2)) if len(owner) else [0]
        for i in range(len(edges) - 1):
            held.setdefault(row + i, []).append(places[edges[i]:edges[i + 1]])
    yield from ready()


def _fit(rows: list[np.ndarray], labels: np.ndarray, scale: np.ndarray,
         penalty: float = 0.3, steps: int = 60) -> tuple[np.ndarray, float]:
    """Logistic regression by Newton steps with conjugate gradients, on 0/scale features."""
    at = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    which = np.concatenate(rows) if rows else np.zeros(0, np.int64)
    value = scale[which]
    size = len(scale) + 1
    ridge = np.append(np.full(len(scale), penalty), 1e-6)

    def forward(w):
        return np.bincount(at, value * w[which], len(rows)) + w[-1]

    def back(r):
        return np.append(np.bincount(which, value * r[at], len(scale)), r.sum())

    w = np.zeros(size)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(forward(w), -30, 30)))
        gradient = back(p - labels) + ridge * w
        if np.abs(gradient).max() < 1e-4 * max(len(rows), 1):
            break
        curve = p * (1 - p) + 1e-6
        step, r = np.zeros(size), -gradient
        d, rr = r.copy(), r @ r
        for _ in range(30):
            hd = back(curve * forward(d)) + ridge * d
            alpha = rr / (d @ hd)
            step, r = step + alpha * d, r - alpha * hd
            new = r @ r
            if new < 1e-8 * (gradient @ gradient):
                break
            d, rr = r + new / rr * d, new
        w += step
    return w[:-1], float(w[-1])


def _pick_labels(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """``doc_id, label`` of at most ``most`` labelled documents, evenly by a hash of the id."""
    known = docs.select("doc_id").join(labels, "doc_id")
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
    # Thinned in every task first, so that the final cut gets few rows more than it keeps.
    share = min(1.0, 1.1 * most / max(known.count(), 1))
    return known.where(place < int(share * (1 << 40))).orderBy(place, "doc_id").limit(most)


def train_toxicity(docs: DataFrame, labels: DataFrame, counted_docs: int = COUNTED_DOCS,
                   sample_docs: int = SAMPLE_DOCS) -> Model:
    """Learn from ``docs(doc_id, text)`` and ``labels(doc_id, label)``, 1 for toxic texts.

    Ids are unique in both.  Rows with a null label are left out.  n-grams are
    counted in at most ``counted_docs`` labelled texts, and the regression is
    fitted on at most ``sample_docs``.  Only these bounded lists of ids meet the
    texts, by broadcast, so no text is shuffled.  If a class has no text, every
    score is the share of toxic texts, smoothed.
    """
    docs = docs.select("doc_id", "text")
    labels = labels.where(F.col("label").isin(0, 1)).select("doc_id", "label")
    texts, having = _gram_counts(docs.join(F.broadcast(_pick_labels(docs, labels, counted_docs)), "doc_id"))
    share = float(np.log((texts[1] + 1) / (texts[0] + 1)))
    weights = np.zeros(1 << TABLE_BITS, np.float32)
    if not texts.all():
        return Model(weights, share)
    rates = (having + 1) / (texts[:, None] + 2)
    ratio = np.log(rates[1] / rates[0])
    # How far the toxic texts' count lies from what the other texts suggest, in standard errors.
    spread = np.sqrt(1 / (having[0] + 1) + 1 / (having[1] + 1))
    best = np.sort(np.argsort(-np.abs(ratio) / spread, kind="stable")[:FEATURES])
    slot = np.full(1 << TABLE_BITS, -1, np.int32)
    slot[best] = np.arange(len(best))

    def pick(batches):
        seen = np.zeros(1 << TABLE_BITS, bool)
        for batch in batches:
            found = [(slot[p][slot[p] >= 0], row) for p, row in present_places(batch.column("text"), seen)]
            have = {row: f for f, row in found}
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"),
                 pa.array([have.get(i, np.zeros(0, np.int32)).tobytes() for i in range(batch.num_rows)],
                          pa.binary())], ["label", "features"])

    sample = docs.join(F.broadcast(_pick_labels(docs, labels, sample_docs)), "doc_id") \
        .select("text", F.col("label").cast("int")).mapInArrow(pick, "label int, features binary").toArrow()
    rows = [np.frombuffer(f, np.int32) for f in sample.column("features").to_pylist()]
    fitted, constant = _fit(rows, sample.column("label").to_numpy().astype(float), ratio[best])
    weights[best] = fitted * ratio[best]
    return Model(weights, constant)


def score_toxicity(docs: DataFrame, model: Model, out: str = "score") -> DataFrame:
    """``docs`` with column ``out``: the probability that a text is toxic, from its text alone.

    Null and empty texts get the score of a text without any known n-gram.  A
    column of that name is replaced.
    """
    docs = docs.drop(out)
    known = model.weights != 0
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((model.weights, known, model.constant))

    def score(batches):
        weights, known, constant = shared.value
        for batch in batches:
            total = np.full(batch.num_rows, constant)
            for row, owner, places in gram_places(batch.column("text")):
                hit = np.flatnonzero(known[places])
                pairs = np.unique((owner[hit].astype(np.int64) << TABLE_BITS) | places[hit].astype(np.int64))
                np.add.at(total, row + (pairs >> TABLE_BITS), weights[pairs & ((1 << TABLE_BITS) - 1)])
            scores = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)],
                                             [*batch.schema.names, out])

    return docs.mapInArrow(score, docs.withColumn(out, F.lit(0.0)).schema)
