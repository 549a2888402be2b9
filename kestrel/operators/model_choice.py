"""Choosing a linear SVM's penalty by cross-validation, with all models trained together.

For every penalty and fold there is one model, trained on the rows of the other folds.
They share every pass over the data: a step sends out one matrix of weights and brings
back, for each bucket, the gradients of all models as one row, summed on the executors.
So fifteen models take as many passes as the slowest of them, and what the driver holds
depends on buckets and models only.

Each model minimises the mean hinge loss plus half its penalty times the squared norm of
its weights, without intercept.  Within ``SMOOTH`` of its corner the loss is rounded off,
which raises it by at most half of that and lets L-BFGS converge in some tens of steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from kestrel.functions.hashing import DEFAULT_BUCKETS
from kestrel.operators.classification import roc_areas

SMOOTH = 0.1
#: Earlier steps that shape the next direction.
_HISTORY = 10


def _rows_of(indices: pa.Array, values: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, bucket and value of every entry."""
    row = np.repeat(np.arange(len(indices)), indices.value_lengths().to_numpy(zero_copy_only=False))
    return row, indices.flatten().to_numpy(zero_copy_only=False), values.flatten().to_numpy(zero_copy_only=False)


def _gradients(shared, folds: int, buckets: int):
    """Per partition: each model's summed loss (as bucket -1) and its gradient in every bucket that has one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        total = np.zeros((len(weights), buckets + 1))
        for batch in batches:
            row, bucket, value = _rows_of(batch.column("indices"), batch.column("values"))
            y, fold = (batch.column(c).to_numpy() for c in ("y", "fold"))
            for m, w in enumerate(weights):
                short = 1 - y * np.bincount(row, w[bucket] * value, len(y))
                short = np.where(fold == m % folds, 0, np.maximum(short, 0))
                total[m, -1] += np.where(short < SMOOTH, short**2 / (2 * SMOOTH), short - SMOOTH / 2).sum()
                pull = y * np.minimum(short / SMOOTH, 1)
                total[m, :-1] -= np.bincount(bucket, pull[row] * value, buckets)
        used = np.flatnonzero(total.any(axis=0))
        places = np.where(used == buckets, -1, used)
        names = ["bucket", *(f"m{m}" for m in range(len(weights)))]
        yield pa.RecordBatch.from_arrays([pa.array(places), *map(pa.array, total[:, used])], names)

    return run


def _direction(gradient: np.ndarray, steps: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The L-BFGS direction from the last steps, given as changes of weights and of gradients."""
    if not steps:
        return -gradient / max(np.linalg.norm(gradient), 1.0)
    out, taken = -gradient, []
    for moved, turned in reversed(steps):
        taken.append((moved @ out) / (moved @ turned))
        out = out - taken[-1] * turned
    moved, turned = steps[-1]
    out = out * (moved @ turned) / (turned @ turned)
    for (moved, turned), part in zip(steps, reversed(taken)):
        out = out + (part - (turned @ out) / (moved @ turned)) * moved
    return out


def train_folds(
    rows: DataFrame, penalties: list[float], folds: int, buckets: int = DEFAULT_BUCKETS, max_steps: int = 100, tolerance: float = 1e-4
) -> np.ndarray:
    """Weights of one model per penalty and fold, each trained without the rows of its fold.

    ``rows(label, fold, indices, values)`` have labels 0 and 1, folds from 0 and ascending buckets from 0.
    A model is done when a step lowers its objective by less than ``tolerance`` of it.
    """
    data = rows.select((F.col("label") * 2.0 - 1.0).alias("y"), "fold", "indices", "values").persist(StorageLevel.MEMORY_AND_DISK)
    context, models = rows.sparkSession.sparkContext, len(penalties) * folds
    columns = [f"m{m}" for m in range(models)]
    schema = ", ".join(["bucket long", *(f"{c} double" for c in columns)])
    try:
        sizes = {r["fold"]: r["count"] for r in data.groupBy("fold").count().collect()}
        others = np.tile([max(sum(sizes.values()) - sizes.get(k, 0), 1) for k in range(folds)], len(penalties))
        penalty = np.repeat(penalties, folds)

        def objectives(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            shared = context.broadcast(weights)
            sums = data.mapInArrow(_gradients(shared, folds, buckets), schema).groupBy("bucket").agg(*(F.sum(c).alias(c) for c in columns)).toArrow()
            shared.destroy()
            total = np.zeros((models, buckets + 1))
            total[:, sums["bucket"].to_numpy()] = [sums[c].to_numpy() for c in columns]
            total /= others[:, None]
            return total[:, -1] + penalty / 2 * (weights**2).sum(axis=1), total[:, :-1] + penalty[:, None] * weights

        weights = np.zeros((models, buckets))
        value, gradient = objectives(weights)
        history: list[list] = [[] for _ in range(models)]
        direction = np.array([_direction(g, []) for g in gradient])
        length, busy = np.ones(models), np.ones(models, bool)
        for _ in range(max_steps):
            tried = weights + (length * busy)[:, None] * direction
            new_value, new_gradient = objectives(tried)
            for m in np.flatnonzero(busy):
                if new_value[m] > value[m] + 1e-4 * length[m] * (direction[m] @ gradient[m]):
                    length[m] /= 2
                    busy[m] = length[m] > 1e-6
                    continue
                moved, turned = tried[m] - weights[m], new_gradient[m] - gradient[m]
                if moved @ turned > 0:
                    history[m] = [*history[m], (moved, turned)][-_HISTORY:]
                busy[m] = value[m] - new_value[m] > tolerance * value[m]
                weights[m], value[m], gradient[m], length[m] = tried[m], new_value[m], new_gradient[m], 1.0
                direction[m] = _direction(gradient[m], history[m])
            if not busy.any():
                break
        return weights
    finally:
        data.unpersist()


def fold_areas(rows: DataFrame, penalties: list[float], folds: int, weights: np.ndarray) -> DataFrame:
    """``penalty, fold, positives, negatives, roc_area``: each fold scored by the models trained without it."""
    shared = rows.sparkSession.sparkContext.broadcast(weights.reshape(len(penalties), folds, -1))

    def margins(fold: pa.Array, indices: pa.Array, values: pa.Array) -> pa.Array:
        row, bucket, value = _rows_of(indices, values)
        own = fold.to_numpy(zero_copy_only=False)[row]
        each = [np.bincount(row, w[own, bucket] * value, len(fold)) for w in shared.value]
        return pa.array(list(np.stack(each, axis=1)), pa.list_(pa.float64()))

    scored = rows.select("label", "fold", F.posexplode(F.arrow_udf(margins, "array<double>")("fold", "indices", "values")).alias("place", "margin"))
    areas = roc_areas(scored, ["place", "fold"])
    return areas.select(F.array(*map(F.lit, penalties))[F.col("place")].alias("penalty"), "fold", "positives", "negatives", "roc_area")
