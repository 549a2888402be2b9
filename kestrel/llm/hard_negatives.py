"""Hard negatives: near vectors with another label, for training embeddings.

Anchors are taken a bounded number at a time and gathered in clusters of similar
direction.  In each slice of the candidates, every cluster has one list of them in
order of the largest inner product that their angle to the cluster's centre allows.
All anchors of the cluster walk that list.  An anchor stops once nothing further down
can beat what it has, which makes its result exact however the clusters turn out.

A first walk finds each anchor's positives, its nearest vectors with its own label; a
second one the nearest others that are less like it than a positive, but not by much.
Candidates stay where they are read: each task returns its few best rows per anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import work_path

#: Numbers in the anchor vectors that are compared in one pass over the candidates (32 MB).
ANCHOR_VALUES = 1 << 22
#: Anchors that share a list, and how far they walk between two checks.
_MEMBERS, _STEP = 256, 1024


def _vectors(batch: pa.RecordBatch, width: int, scale: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and scaled vectors of the rows that take part; short vectors end in zeros."""
    vectors = batch.column("vector")
    lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(vectors)), lengths)
    place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    values = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    valid = pc.and_(pc.is_valid(vectors), pc.and_(pc.is_valid(batch.column("vec_id")), pc.is_valid(batch.column("label"))))
    keep = valid.to_numpy(zero_copy_only=False) & (np.bincount(row, ~np.isfinite(values), len(vectors)) == 0)
    matrix = np.zeros((len(vectors), width))
    matrix[row, place] = np.floor(scale * values)
    ids, labels = (batch.column(x).fill_null(0).to_numpy() for x in ("vec_id", "label"))
    return ids[keep], labels[keep], matrix[keep]


def _unit(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.linalg.norm(matrix, axis=1)
    return matrix / np.maximum(norms, 1e-300)[:, None], norms


@dataclass
class Cluster:
    """Anchors (by place) around a centre, none further from it than ``radius`` (an angle)."""

    members: np.ndarray
    centre: np.ndarray
    radius: float


def clusters_of(vectors: np.ndarray) -> list[Cluster]:
    """Clusters of at most ``_MEMBERS`` vectors by direction, from a few rounds of k-means."""
    units, _ = _unit(vectors)
    centres = units[:: max(1, min(_MEMBERS, len(units)))]
    for _ in range(5):
        nearest = np.argmax(units @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        centres = _unit(sums)[0]
    nearest = np.argmax(units @ centres.T, axis=1)
    out = []
    for k, centre in enumerate(centres):
        own = np.flatnonzero(nearest == k)
        for start in range(0, len(own), _MEMBERS):
            members = own[start : start + _MEMBERS]
            out.append(Cluster(members, centre, float(np.arccos(np.clip(units[members] @ centre, -1, 1)).max())))
    return out


@dataclass
class Anchors:
    """Anchors, and what each looks for: slot s wants ``count`` rows for ``anchor[s]`` with scores in a range.

    Rows have the anchor's label if ``same``, otherwise another one.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    clusters: list[Cluster]
    anchor: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray
    count: int
    same: bool


def _first(slot: np.ndarray, score: np.ndarray, found: np.ndarray, count: int) -> list[np.ndarray]:
    """The ``count`` highest scores of each slot, smaller ids first among equal ones."""
    order = np.lexsort((found, -score, slot))
    slot, score, found = slot[order], score[order], found[order]
    rank = np.arange(len(slot)) - np.searchsorted(slot, slot)
    return [x[rank < count] for x in (slot, score, found)]


def _search(anchors: Anchors, cluster: Cluster, best: list[np.ndarray], needed: np.ndarray, rows: tuple) -> list[np.ndarray]:
    """``best`` after a walk of one cluster through ``rows``; ``needed`` is the score that a slot still has use for."""
    ids, labels, vectors, units, norms = rows
    angle = np.arccos(np.clip(units @ cluster.centre, -1, 1))
    bound = norms * np.cos(np.maximum(angle - cluster.radius, 0))
    order = np.argsort(-bound)
    slots = np.flatnonzero(np.isin(anchors.anchor, cluster.members))
    lengths = np.linalg.norm(anchors.vectors[anchors.anchor[slots]], axis=1)
    for start in range(0, len(order), _STEP):
        at = order[start : start + _STEP]
        # Scores are whole numbers, so half a point covers the rounding of the bound.
        reach = bound[at[0]] * lengths * (1 + 1e-9) + 0.5
        walking = slots[reach >= needed[slots]]
        if not len(walking):
            break
        members, place = np.unique(anchors.anchor[walking], return_inverse=True)
        scores = anchors.vectors[members] @ vectors[at].T
        wanted = (anchors.labels[members][:, None] == labels[at]) == anchors.same
        wanted &= anchors.ids[members][:, None] != ids[at]
        hit = wanted[place] & (scores[place] >= needed[walking][:, None]) & (scores[place] <= anchors.highest[walking][:, None])
        slot, row = np.nonzero(hit)
        if len(slot):
            more = [walking[slot], scores[place[slot], row], ids[at[row]]]
            best = _first(*(np.concatenate(x) for x in zip(best, more)), anchors.count)
            full = np.flatnonzero(np.diff(best[0], append=-1))
            full = full[np.bincount(best[0])[best[0][full]] == anchors.count]
            needed[best[0][full]] = best[1][full]
    return best


def _nearest(candidates: DataFrame, anchors: Anchors, scale: int) -> DataFrame:
    """``slot, rank, found, score``: what the anchors look for among all candidates."""
    shared = candidates.sparkSession.sparkContext.broadcast(anchors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        needed = own.lowest.astype(float)
        best = [[np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)] for _ in own.clusters]
        for batch in batches:
            ids, labels, vectors = _vectors(batch, own.vectors.shape[1], scale)
            rows = (ids, labels, vectors, *_unit(vectors))
            best = [_search(own, cluster, b, needed, rows) for cluster, b in zip(own.clusters, best)]
        for slot, score, found in best:
            yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (slot, found, score)], ["slot", "found", "score"])

    order = Window.partitionBy("slot").orderBy(F.desc("score"), "found")
    ranked = candidates.mapInArrow(run, "slot long, found long, score long").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= anchors.count)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    between: tuple[int, int] = (50, 95),
    scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its ``positives``, the ``negatives`` nearest rows of another label.

    ``vectors(vec_id, label, vector)``; anchors are the rows where ``is_anchor`` holds.  Components count as
    ``floor(scale * x)`` and scores are inner products, exact below 2**53; equal scores are ordered by id.
    Positives are the anchor's nearest other rows of its label.  A negative's score lies ``between`` these
    percentages of the positive's, so a positive with a score below zero has none.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.  Rows with a null id
    or label, or a vector that is null or has a component that is null or not finite take no part.  Ids are
    taken as unique: rows that share one are candidates of their own, and one of them is the anchor.
    """
    session = vectors.sparkSession
    path = work_path(session, "hard-negatives")
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "vector")
    chosen = vectors.where(is_anchor).select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "vector")
    width = max(rows.agg(F.max(F.size("vector"))).first()[0] or 0, 1)
    parts = -(-chosen.count() * width // ANCHOR_VALUES)
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    session.createDataFrame([], schema).write.parquet(path)
    for part in range(parts):
        table = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part).toArrow().combine_chunks()
        for batch in table.to_batches():
            ids, labels, matrix = _vectors(batch, width, scale)
            order = np.lexsort([*matrix.T, labels, ids])
            order = order[np.diff(ids[order], prepend=ids[order][:1] - 1) != 0]
            ids, labels, matrix = ids[order], labels[order], matrix[order]
            every = np.arange(len(ids))
            own = Anchors(ids, labels, matrix, clusters_of(matrix), every, np.full(len(ids), -np.inf), np.full(len(ids), np.inf), positives, True)
            near = _nearest(rows, own, scale).toArrow()
            anchor, positive, score = (near[x].to_numpy() for x in ("slot", "found", "score"))
            own.anchor, own.count, own.same = anchor, negatives, False
            own.lowest, own.highest = -(-between[0] * score // 100), between[1] * score // 100
            slots = pa.table({"slot": np.arange(len(anchor)), "anchor_id": ids[anchor], "positive_id": positive, "positive_score": score})
            found = _nearest(rows, own, scale).join(F.broadcast(session.createDataFrame(slots)), "slot")
            found.select("anchor_id", "positive_id", "rank", F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")).write.mode("append").parquet(path)
    return session.read.schema(schema).parquet(path)
