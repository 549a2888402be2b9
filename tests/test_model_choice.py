"""Cross-validation of the SVM's penalty: training all models at once, areas by group, folds."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.operators import classification as clf
from kestrel.operators import model_choice
from kestrel.plans import reviews

PENALTIES, FOLDS, BUCKETS = [0.01, 0.5], 3, 12
ROWS = "label double, fold int, indices array<int>, values array<double>"


@pytest.fixture(scope="module")
def made_up():
    """Made-up rows: a few noisy buckets, one row without words."""
    rng = np.random.default_rng(5)
    rows = [(1.0, 0, [], [])]
    for _ in range(240):
        indices = sorted(rng.choice(BUCKETS, 4, replace=False).tolist())
        values = rng.integers(1, 4, 4).astype(float).tolist()
        label = float(sum(v * (i - 5.5) for i, v in zip(indices, values)) + rng.normal(0, 8) > 0)
        rows.append((label, int(rng.integers(FOLDS)), indices, values))
    return rows


def dense(rows):
    x = np.zeros((len(rows), BUCKETS))
    for k, (_, _, indices, values) in enumerate(rows):
        x[k, indices] = values
    return x, np.array([2 * r[0] - 1 for r in rows]), np.array([r[1] for r in rows])


def objective(w, x, y, penalty):
    return np.maximum(0, 1 - y * (x @ w)).mean() + penalty / 2 * w @ w


def plain_optimum(x, y, penalty):
    """The dual solved one row at a time until nothing changes."""
    w, alpha, norms = np.zeros(BUCKETS), np.zeros(len(y)), (x**2).sum(axis=1)
    for _ in range(2000):
        for i in np.flatnonzero(norms):
            new = np.clip(alpha[i] + (1 - y[i] * (x[i] @ w)) * penalty * len(y) / norms[i], 0, 1)
            w += (new - alpha[i]) * y[i] * x[i] / (penalty * len(y))
            alpha[i] = new
    return objective(w, x, y, penalty)


def test_every_model_comes_near_its_own_optimum(spark, made_up):
    df = spark.createDataFrame(made_up, ROWS).repartition(3)
    weights = model_choice.train_folds(df, PENALTIES, FOLDS, BUCKETS)
    x, y, fold = dense(made_up)
    for m, w in enumerate(weights):
        penalty, own = PENALTIES[m // FOLDS], fold != m % FOLDS
        best = plain_optimum(x[own], y[own], penalty)
        assert best <= objective(w, x[own], y[own], penalty) <= best + model_choice.SMOOTH / 2 + 0.01
    assert not model_choice.train_folds(df.limit(0), PENALTIES, FOLDS, BUCKETS).any()


def test_folds_are_scored_by_models_that_did_not_see_them(spark, made_up):
    df = spark.createDataFrame(made_up, ROWS)
    weights = np.random.default_rng(1).normal(size=(len(PENALTIES) * FOLDS, BUCKETS))
    x, y, fold = dense(made_up)
    found = {(r.penalty, r.fold): r for r in model_choice.fold_areas(df, PENALTIES, FOLDS, weights).collect()}
    for m, w in enumerate(weights):
        own = fold == m % FOLDS
        margin, label = x[own] @ w, y[own] > 0
        wins = (margin[label][:, None] > margin[~label]).mean() + (margin[label][:, None] == margin[~label]).mean() / 2
        row = found[PENALTIES[m // FOLDS], m % FOLDS]
        assert (row.positives, row.negatives) == (label.sum(), (~label).sum()) and row.roc_area == pytest.approx(wins)


def test_areas_of_groups_equal_single_areas(spark):
    rng = np.random.default_rng(2)
    rows = [(k % 4, round(float(rng.normal()), 1), float(rng.integers(2)) if k % 4 else 1.0) for k in range(600)]
    df = spark.createDataFrame(rows, "g int, margin double, label double")
    found = {r.g: r.roc_area for r in clf.roc_areas(df, ["g"], blocks=7).collect()}
    assert found.pop(0) is None
    for g, area in found.items():
        assert area == pytest.approx(clf.roc_area(df.where(F.col("g") == g)))


def test_penalty_choice_over_the_small_table(spark, small_dir):
    rows = reviews.review_penalty_choice(spark, small_dir).collect()
    assert sorted((r.penalty, r.fold) for r in rows) == [(p, k) for p in (0.001, 0.01, 0.1) for k in range(5)]
    every = reviews.parse_review_lines(spark, small_dir)
    assert sum(r.positives + r.negatives for r in rows) == 3 * every.count()
    areas = defaultdict(list)
    for r in rows:
        areas[r.penalty, r.chosen].append(r.roc_area)
    (chosen,) = [np.mean(a) for (_, c), a in areas.items() if c]
    assert len(areas) == 3 and chosen == max(np.mean(a) for a in areas.values())
