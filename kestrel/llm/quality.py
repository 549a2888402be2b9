"""Document quality by Bradley-Terry ranking.

A document's strength is a weighted sum of measurements of its text.  The
weights maximise the likelihood that every good document is preferred to every
poor one, where ``P(a preferred to b) = 1 / (1 + exp(strength b - strength a))``:
logistic regression on differences of measurements, without an intercept.  The
limit between good and poor is the quantile of the strengths that leaves as many
labelled documents below it as are poor.

All pairs count, but none is formed: documents of one class and nearly the same
strength share a cell, and sums over the cells stand for the pairs between them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.text_arrays import byte_view, slices, words_of

#: Cells to a unit of strength while the weights are fitted, and when the limit is found.
_CELLS, _FINE_CELLS = 10, 1_000
#: Documents with at least this score count as good.
GOOD = 0.7

_LETTERS = np.array([chr(b).isalpha() or b > 127 for b in range(256)])
_KINDS = {
    "capitals": np.array([65 <= b <= 90 for b in range(256)]),
    "digits": np.array([48 <= b <= 57 for b in range(256)]),
    "stops": np.array([chr(b) in ".,;:" for b in range(256)]),
    "marks": np.array([chr(b) in "!?" for b in range(256)]),
    "bars": np.array([chr(b) in "|<>{}[]=/\\_" for b in range(256)]),
    "symbols": np.array([b < 128 and chr(b) in "#$%&*+@^~" for b in range(256)]),
    "breaks": np.array([b in (10, 13) for b in range(256)]),
}


def _row_sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])


def measure(column: pa.Array) -> np.ndarray:
    """One row of measurements per text: shares of kinds of characters and words, lengths, repetition."""
    data, offsets = byte_view(column)
    words = words_of(column)
    size = np.maximum(np.diff(offsets), 1)
    count = np.diff(words.rows)
    some = np.maximum(count, 1)
    shares = [_row_sums(flag[data], offsets) / size for flag in _KINDS.values()]
    again = np.zeros(len(words.hashes), bool)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    again[words.rows[:-1][count > 0]] = False
    long = (words.ends - words.starts) > 24
    distinct = np.array([len(np.unique(words.hashes[a:b])) for a, b in zip(words.rows[:-1], words.rows[1:])])
    # Long texts repeat common words, so distinct words are held against the square root of the length.
    shares += [
        _row_sums(again, words.rows) / some,
        _row_sums(long, words.rows) / some,
        1 - np.minimum(1, distinct / np.sqrt(some) / 4),
        1 - _row_sums(_LETTERS[data], offsets) / size,
    ]
    lengths = np.minimum(np.diff(offsets) / some, 40) / 10
    base = np.stack(shares, 1).reshape(len(column), -1)
    return np.concatenate([base, np.sqrt(base), np.minimum(base, 0.03) * 30, lengths[:, None], np.log1p(count)[:, None] / 10], 1)


def _measure_all(column: pa.Array) -> np.ndarray:
    parts = [measure(column.slice(a, b - a)) for a, b in slices(column)]
    return np.concatenate(parts) if parts else np.zeros((0, measure(pa.array([""])).shape[1]))


@dataclass
class Ranking:
    """Weights of the measurements, and the strength that separates poor from good."""

    weights: np.ndarray
    limit: float

    def score(self, measured: np.ndarray) -> np.ndarray:
        """From 0 to 1; a text at the limit scores ``GOOD``."""
        odds = np.clip(measured @ self.weights - self.limit + np.log(GOOD / (1 - GOOD)), -500, 500)
        return 1 / (1 + np.exp(-odds))


#: From measurements and whether each row is good to keys and a row of sums for each key.
Part = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def _cells(weights: np.ndarray, per_unit: int, moments: bool = True) -> Part:
    """For every cell its documents and the sums of their measurements, or else of their strengths."""

    def part(x: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        strengths = x @ weights
        keys, at = np.unique(2 * np.floor(strengths * per_unit).astype(np.int64) + good, return_inverse=True)
        order = np.argsort(at, kind="stable")
        rows = np.column_stack([np.ones(len(x)), x if moments else strengths])[order]
        return keys, np.add.reduceat(rows, np.searchsorted(at[order], np.arange(len(keys))))

    return part


def _products(weights: np.ndarray, places: list[np.ndarray], factors: list[np.ndarray]) -> Part:
    """The matrix of products of measurements; ``factors`` at the strengths ``places`` weigh the poor and the good rows."""

    def part(x: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        poor_factor, good_factor = (np.interp(x @ weights, *curve) for curve in zip(places, factors))
        return np.arange(x.shape[1]), (x * np.where(good, good_factor, poor_factor)[:, None]).T @ x

    return part


def _fit(total: Callable[[Part, int], tuple[np.ndarray, np.ndarray]], width: int, ridge: float) -> np.ndarray:
    """Weights by Newton's method; ``total`` adds up a part's sums, so many to a key, over all labelled documents."""
    weights = np.zeros(width)
    for _ in range(30):
        keys, sums = total(_cells(weights, _CELLS), width + 1)
        order = np.argsort(keys)
        poor, good = (sums[order][keys[order] % 2 == kind] for kind in (0, 1))
        places = [x[:, 1:] @ weights / x[:, 0] for x in (poor, good)]
        p = 1 / (1 + np.exp(np.clip(places[1][:, None] - places[0], -500, 500)))
        q = p * (1 - p)
        pairs = poor[:, 0].sum() * good[:, 0].sum()
        slope = (p @ poor[:, 0]) @ good[:, 1:] - (good[:, 0] @ p) @ poor[:, 1:]
        keys, products = total(_products(weights, places, [good[:, 0] @ q, q @ poor[:, 0]]), width)
        mixed = good[:, 1:].T @ q @ poor[:, 1:]
        bend = (products[np.argsort(keys)] - mixed - mixed.T) / pairs + ridge * np.eye(width)
        step = np.linalg.solve(bend, slope / pairs - ridge * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-3:
            break
    return weights


def fit_pairs(better: np.ndarray, worse: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Bradley-Terry weights from all pairs of a better and a worse row."""
    x, good = np.concatenate([better, worse]), np.arange(len(better) + len(worse)) < len(better)
    return _fit(lambda part, _: part(x, good), x.shape[1], ridge)


def _total(rows: DataFrame, part: Part, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The sums of a part over all of ``rows(quality, x)``, added up across the cluster."""
    names = [f"s{k}" for k in range(width)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = batch["x"].flatten().to_numpy().reshape(batch.num_rows, -1)
                keys, sums = part(x, batch["quality"].to_numpy() == 1)
                yield pa.RecordBatch.from_arrays([pa.array(keys), *(pa.array(s) for s in sums.T)], ["key", *names])

    parts = rows.mapInArrow(run, ", ".join(["key long", *(f"{name} double" for name in names)]))
    found = parts.groupBy("key").agg(*(F.sum(name).alias(name) for name in names)).toArrow()
    return found["key"].to_numpy(), np.column_stack([found[name].to_numpy() for name in names])


def learn_ranking(docs: DataFrame, labels: DataFrame) -> Ranking:
    """Learn from all of ``docs(doc_id, text)`` that have a label in ``labels(doc_id, quality)``.

    Without documents of both classes every text scores ``GOOD``.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
    width = measure(pa.array([""])).shape[1]

    def measured(texts: pa.Array) -> pa.Array:
        x = _measure_all(texts)
        return pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * width, x.ravel())

    # Measurements are much shorter than texts, so they are what is joined.
    found = docs.select("doc_id", F.arrow_udf(measured, "array<double>")("text").alias("x"))
    rows = found.join(known, "doc_id").select("quality", "x").persist()
    try:
        counts = {r["quality"]: r["count"] for r in rows.groupBy("quality").count().collect()}
        if len(counts) < 2:
            return Ranking(np.zeros(width), 0.0)
        weights = _fit(lambda part, size: _total(rows, part, size), width, ridge=1e-3)
        _, sums = _total(rows, _cells(weights, _FINE_CELLS, moments=False), 2)
    finally:
        rows.unpersist()
    n, strengths = sums[np.argsort(sums[:, 1] / sums[:, 0])].T
    strengths, below = strengths / n, np.cumsum(n)
    at, after = np.searchsorted(below, [counts[0] - 0.5, counts[0] + 0.5])
    return Ranking(weights, float(strengths[at] + strengths[after]) / 2)


def quality_udf(spark: SparkSession, ranking: Ranking):
    """A column function from text to its score; null and empty texts are scored as empty."""
    shared = spark.sparkContext.broadcast(ranking)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(_measure_all(texts)))

    return F.arrow_udf(score, "double")


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of those not held out.

    Documents whose ``crc32(doc_id) % 4`` is 2 are held out of training.  Returns
    ``doc_id, held_out, score, predicted``; ``predicted`` is 1 from a score of 0.7.
    """
    root, held = tables_dir.rstrip("/"), F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", held.alias("held_out"))
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held)
    score = quality_udf(spark, learn_ranking(docs, labels))
    scored = docs.select("doc_id", "held_out", score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
