"""Hard negatives against a plain search over all rows, odd ones included."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm import hard_negatives as mining

SCHEMA = "vec_id long, label int, vector array<float>, score int"


def plain_hard_negatives(rows, every=10, positives=5, negatives=3):
    rows = [r for r in rows if None not in r[:3] and all(x is not None and math.isfinite(x) for x in r[2])]
    width = max((len(r[2]) for r in rows), default=0)
    rows = [(i, label, [math.floor(256 * x) for x in v] + [0] * (width - len(v))) for i, label, v, *_ in rows]
    out = []
    for anchor, label, vector in rows:
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other == label) for i, other, v in rows if i != anchor)
        for score, positive, _ in [x for x in scored if x[2]][:positives]:
            near = [x for x in scored if not x[2] and 50 * -score <= 100 * -x[0] <= 95 * -score][:negatives]
            out += [(anchor, positive, k, i, -score, -s) for k, (s, i, _) in enumerate(near, 1)]
    return sorted(out)


def found(spark, rows):
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return sorted(tuple(r) for r in mining.hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect())


@pytest.fixture(scope="module")
def rows():
    """Made up: clusters, a vector that many rows share, ties, and rows that take no part."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    vectors = [(centres[k % 6] + rng.normal(size=8)).tolist() for k in range(150)]
    vectors += [vectors[7]] * 60
    rows = [(k, int(rng.integers(3)), v, 0) for k, v in enumerate(vectors)]
    odd = [None, [], [1.0], [math.nan] * 8, [math.inf] + [0.0] * 7, [None] + [1.0] * 7, [0.0] * 8]
    return rows + [(1000 + 10 * k, 1, v, 0) for k, v in enumerate(odd)] + [(2000, None, vectors[0], 0), (None, 1, vectors[0], 0)]


def test_hard_negatives_match_a_plain_search(spark, rows):
    assert found(spark, rows) == plain_hard_negatives(rows)
    assert found(spark, []) == [] and found(spark, [(3, 1, [1.0], 0)]) == []


def test_small_clusters_steps_and_parts_find_the_same(spark, rows, monkeypatch):
    for name, value in (("_MEMBERS", 3), ("_STEP", 7), ("ANCHOR_VALUES", 80)):
        monkeypatch.setattr(mining, name, value)
    assert found(spark, rows) == plain_hard_negatives(rows)


def test_a_walk_ends_before_rows_that_cannot_matter(monkeypatch):
    """Made up: ten vectors near the anchor, which are enough, and a thousand on the other side, whose labels are missing."""
    monkeypatch.setattr(mining, "_STEP", 10)
    vectors = np.concatenate([np.tile([100.0, 1.0], (10, 1)), np.tile([-100.0, 1.0], (1000, 1))])
    rows = (np.arange(1010), np.zeros(10, int), vectors, *mining._unit(vectors))
    one = np.zeros(1)
    anchors = mining.Anchors(one - 1, one, np.array([[100.0, 0.0]]), [], one.astype(int), one - np.inf, one + np.inf, 5, True)
    cluster = mining.clusters_of(anchors.vectors)[0]
    best = mining._search(anchors, cluster, [np.zeros(0, int), np.zeros(0), np.zeros(0, int)], anchors.lowest.copy(), rows)
    assert best[2].tolist() == [0, 1, 2, 3, 4]
