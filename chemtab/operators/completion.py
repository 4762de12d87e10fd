"""Predictions for matrix cells that were never measured.

A compound's values over the conditions are taken for a mean per condition plus
a few patterns that all compounds share, each by the compound's own weight, and
noise (probabilistic principal components with missing values).  Expectation
maximisation learns the patterns: in each round Spark runs over the compounds,
whose weights follow from the patterns so far, and adds up what the next
patterns need.  Only sums per condition reach the driver, as many for any
number of compounds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemtab.operators.joins import broadcast_if_small
from chemtab.operators.observations import condition_keys
from chemtab.scratch import Scratch

# Numbers of patterns that are tried.
PATTERNS = (1, 3)
# Rounds of learning, and the relative change of the noise that ends them.
MAX_ROUNDS = 40
SETTLED = 0.01
# One in so many known cells is kept from learning, to judge what was learned.
JUDGED_SHARE = 10
# Fields of compounds by conditions that a task holds at once.
FIELDS_AT_ONCE = 250_000


@dataclass
class Patterns:
    """Per condition its part in each pattern and, in the last column, its mean; and the variance of the noise."""

    parts: np.ndarray
    noise: float

    @classmethod
    def start(cls, conditions: int, patterns: int, mean: float, variance: float) -> Patterns:
        parts = np.random.default_rng(5).normal(0, np.sqrt(variance / 2), (conditions, patterns))
        return cls(np.column_stack([parts, np.full(conditions, mean)]), variance / 2 + 1e-9)

    def weights(self, rows: int, row: np.ndarray, at: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's weights, with a 1 for the mean, and the expected products of any two of them."""
        own, mean = self.parts[at, :-1], self.parts[at, -1]
        k = own.shape[1]
        inverse = np.linalg.inv(_sums(row, rows, own[:, :, None] * own[:, None, :]) + self.noise * np.eye(k))
        weights = np.ones((rows, k + 1))
        weights[:, :k] = np.einsum("nij,nj->ni", inverse, _sums(row, rows, own * (values - mean)[:, None]))
        products = weights[:, :, None] * weights[:, None, :]
        products[:, :k, :k] += self.noise * inverse
        return weights, products

    def sums(self, rows: int, row: np.ndarray, at: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Per condition, what :meth:`improved` needs of these rows."""
        weights, products = self.weights(rows, row, at, values)
        flat = np.column_stack([products.reshape(rows, -1)[row], weights[row] * values[:, None]])
        return _sums(at, len(self.parts), flat)

    def improved(self, sums: np.ndarray, mean: float, squares: float, cells: int) -> Patterns:
        """The patterns that fit best to the summed weights; a condition of few cells stays near the mean."""
        q = self.parts.shape[1]
        products, targets = sums[:, :q * q].reshape(-1, q, q), sums[:, q * q:]
        usual = np.append(np.zeros(q - 1), mean)
        parts = np.linalg.solve(products + np.eye(q), (targets + usual)[:, :, None])[:, :, 0]
        left = squares - 2 * (parts * targets).sum() + np.einsum("ni,nij,nj->", parts, products, parts)
        return Patterns(parts, max(left / cells, 1e-6))


def _sums(group: np.ndarray, groups: int, values: np.ndarray) -> np.ndarray:
    flat = values.reshape(len(values), -1)
    summed = np.column_stack([np.bincount(group, flat[:, i], groups) for i in range(flat.shape[1])])
    return summed.reshape(groups, *values.shape[1:])


def _blocks(batch: pa.RecordBatch, conditions: int):
    """``(ids, row, at, value, judged)`` for blocks of compounds; the last four have an entry per cell."""
    step = max(1, FIELDS_AT_ONCE // conditions)
    for begin in range(0, batch.num_rows, step):
        part = batch.slice(begin, step)
        cells = part.column("cells")
        row = np.repeat(np.arange(len(cells)), np.diff(cells.offsets.to_numpy()))
        at, value, judged = (cells.flatten().field(i) for i in range(3))
        yield (part.column("compound_id"), row, at.to_numpy(), value.to_numpy(zero_copy_only=False),
               judged.to_numpy(zero_copy_only=False))


def _learn(rows: DataFrame, conditions: int, mean: float, squares: float, cells: int) -> list[Patterns]:
    """Patterns in each of the numbers tried, learned side by side."""
    models = [Patterns.start(conditions, k, mean, max(squares / cells - mean ** 2, 0)) for k in PATTERNS]
    for _ in range(MAX_ROUNDS):
        def add(batches, models=models):
            total = 0
            for batch in batches:
                for ids, row, at, value, judged in _blocks(batch, conditions):
                    use = ~judged & ~np.isnan(value)
                    total = total + np.concatenate([m.sums(len(ids), row[use], at[use], value[use]).ravel() for m in models])
            if np.ndim(total):
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "part"])

        summed = rows.mapInArrow(add, "place long, part double").groupBy("place").agg(F.sum("part").alias("part")).toArrow()
        total = np.zeros(summed.num_rows)
        total[summed.column("place").to_numpy()] = summed.column("part").to_numpy()
        ends = np.cumsum([conditions * m.parts.shape[1] * (m.parts.shape[1] + 1) for m in models])
        better = [m.improved(part.reshape(conditions, -1), mean, squares, cells)
                  for m, part in zip(models, np.split(total, ends[:-1]), strict=True)]
        settled = all(abs(b.noise - m.noise) <= SETTLED * m.noise for b, m in zip(better, models, strict=True))
        models = better
        if settled:
            break
    return models


def _judge(rows: DataFrame, conditions: int, mean: float, models: list[Patterns]) -> tuple[Patterns, float]:
    """The patterns that predict the kept cells best, and how far to go from the mean to what they say."""
    def compare(batches):
        for batch in batches:
            for ids, row, at, value, judged in _blocks(batch, conditions):
                use, ask = ~judged & ~np.isnan(value), judged & ~np.isnan(value)
                for i, m in enumerate(models):
                    weights, _ = m.weights(len(ids), row[use], at[use], value[use])
                    says = np.clip((weights[row[ask]] * m.parts[at[ask]]).sum(axis=1), -1, 1) - mean
                    yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (
                        i, float(says @ (value[ask] - mean)), float(says @ says))], ["model", "together", "own"])

    best, share, gain = models[0], 0.0, 0.0
    for r in rows.mapInArrow(compare, "model long, together double, own double").groupBy("model") \
            .agg(F.sum("together").alias("together"), F.sum("own").alias("own")).orderBy("model").collect():
        if r.own > 0 and r.together > 0:
            w = min(r.together / r.own, 1.0)
            if 2 * w * r.together - w * w * r.own > gain:
                best, share, gain = models[r.model], w, 2 * w * r.together - w * w * r.own
    return best, share


def complete_matrix(cells: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """``compound_id, env_org_proj_id, predicted`` for every cell that is not in ``cells``.

    ``cells`` has ``compound_id``, ``env_org_proj_id`` and ``value``; it is read
    several times, so pass a written table.  Values from -1 to 1 are known;
    other values, NaN and null teach nothing, but their cells count as measured
    and aren't predicted.  Compounds and conditions without a known cell are
    left out.  Predictions lie between -1 and 1.

    A tenth of the known cells is kept from learning.  It decides how many
    patterns are used and how far they are trusted: where they say nothing
    about the kept cells, every prediction is the mean.
    """
    scratch = scratch or Scratch(cells.sparkSession, "matrix_completion")
    known = F.col("value").between(-1, 1)
    keys = condition_keys(cells.where(known))
    if not keys:
        return cells.select("compound_id", "env_org_proj_id", F.col("value").alias("predicted")).limit(0)
    numbers = broadcast_if_small(cells.sparkSession.createDataFrame(
        list(enumerate(keys)), "at int, env_org_proj_id string"))
    judged = F.pmod(F.xxhash64("compound_id", "env_org_proj_id"), F.lit(JUDGED_SHARE)) == 0
    rows = scratch.save(
        cells.join(numbers, "env_org_proj_id").groupBy("compound_id").agg(F.collect_list(F.struct(
            "at", F.when(known, F.col("value")).otherwise(F.lit(float("nan"))).alias("value"), judged.alias("judged")))
            .alias("cells")).where(F.exists("cells", lambda c: ~F.isnan(c["value"]))), "rows")
    learned = F.when(~judged, F.col("value"))
    seen = cells.where(known).agg(F.avg("value").alias("mean"), F.count(learned).alias("n"),
                                  F.sum(learned * learned).alias("squares")).first()
    conditions, mean = len(keys), seen["mean"]
    model, share = Patterns.start(conditions, 1, mean, 0.0), 0.0
    if seen.n:
        model, share = _judge(rows, conditions, mean, _learn(rows, conditions, mean, seen.squares, seen.n))

    def predict(batches):
        names = pa.array(keys)
        for batch in batches:
            for ids, row, at, value, _ in _blocks(batch, conditions):
                use = ~np.isnan(value)
                weights, _ = model.weights(len(ids), row[use], at[use], value[use])
                says = mean + share * (np.clip(weights @ model.parts.T, -1, 1) - mean)
                missing = np.ones(says.shape, bool)
                missing[row, at] = False
                i, j = np.nonzero(missing)
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(i)), names.take(pa.array(j)), pa.array(says[i, j])],
                                                 ["compound_id", "env_org_proj_id", "predicted"])

    return rows.mapInArrow(predict, "compound_id long, env_org_proj_id string, predicted double")
