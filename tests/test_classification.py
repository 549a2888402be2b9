"""Hashed features, the keyed split, SVM training steps and ROC areas."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.functions.hashing import term_bucket
from kestrel.functions.text import tokens
from kestrel.operators import classification as clf
from kestrel.plans import reviews


def test_sparse_counts_equal_explode_and_count(spark, small_dir):
    parsed = reviews.parse_review_lines(spark, small_dir)
    brute = (
        parsed.select("line_id", F.explode(tokens("text")).alias("t"))
        .groupBy("line_id", term_bucket("t").alias("bucket"))
        .agg(F.count(F.lit(1)).cast("double").alias("tf"))
    )
    got = clf.hashed_term_counts(clf.labelled_features(parsed))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, brute.collect()))
    feats = clf.labelled_features(parsed).collect()
    for r in feats:
        assert r.indices == sorted(set(r.indices))


def test_space_only_text_has_no_features(spark):
    df = spark.createDataFrame([(1, "   ", 1), (2, "", 0), (3, "a a b", 1)], "line_id long, text string, label int")
    got = {r.line_id: (r.indices, r.values) for r in clf.labelled_features(df).collect()}
    assert got[1] == ([], [])
    assert got[2] == ([3372], [1.0])
    assert sum(got[3][1]) == 3.0


def test_split_is_disjoint_complete_and_stable(spark, small_dir):
    parsed = reviews.parse_review_lines(spark, small_dir)
    a = {r.line_id: r.part for r in clf.train_test_split(parsed).collect()}
    b = {r.line_id: r.part for r in clf.train_test_split(parsed.repartition(3)).collect()}
    assert a == b
    assert set(a.values()) <= {"train", "test"}
    assert len(a) == parsed.count()


def test_svm_steps_on_two_rows(spark):
    df = spark.createDataFrame([(1.0, [0], [1.0]), (0.0, [1], [1.0])], "label double, indices array<int>, values array<double>")
    w1, _ = clf.train_svm_sgd(df, num_features=2, iterations=1)
    assert w1 == pytest.approx([0.5, -0.5])
    w2, _ = clf.train_svm_sgd(df, num_features=2, iterations=2)
    assert w2 == pytest.approx([0.850018, -0.850018], abs=1e-6)


def test_svm_reads_its_input_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = [(float(k % 2), [k % 2], [1.0]) for k in range(40)]
    df = spark.createDataFrame(rows, "label double, indices array<int>, values array<double>")
    w, _ = clf.train_svm_sgd(df.mapInArrow(counted, df.schema), num_features=2, iterations=2)
    assert w == pytest.approx([-0.850018, 0.850018], abs=1e-6) and read.value == 40


@pytest.mark.parametrize("label", [None, 2.0])
def test_svm_refuses_other_labels(spark, label):
    df = spark.createDataFrame([(1.0, [0], [1.0]), (label, [], [])], "label double, indices array<int>, values array<double>")
    with pytest.raises(ValueError):
        clf.train_svm_sgd(df, num_features=2, iterations=1)


def test_svm_matches_numpy_steps(spark, small_dir):
    feats = clf.train_test_split(clf.labelled_features(reviews.parse_review_lines(spark, small_dir)))
    train = feats.where(F.col("part") == "train")
    w, steps = clf.train_svm_sgd(train, iterations=25)
    rows = train.collect()
    n, ref = len(rows), np.zeros(15000)
    for t in range(1, steps + 1):
        s, g = 1 / np.sqrt(t), np.zeros(15000)
        for r in rows:
            y = 2 * r.label - 1
            if y * sum(ref[i] * v for i, v in zip(r.indices, r["values"])) < 1:
                for i, v in zip(r.indices, r["values"]):
                    g[i] += y * v
        ref = (1 - 0.01 * s) * ref + (s / n) * g
    assert np.abs(w - ref).max() < 1e-12


def test_roc_area_exact_and_binned(spark):
    df = spark.createDataFrame([(0.9, 1.0), (0.4, 1.0), (0.4, 0.0), (-0.2, 0.0)], "margin double, label double")
    assert clf.roc_area(df) == pytest.approx(0.875)
    assert clf.roc_area_binned(df) == pytest.approx(0.875)
    assert clf.roc_area(spark.createDataFrame([(0.1, 1.0)], "margin double, label double")) is None


def test_roc_area_against_pair_count(spark):
    rng = random.Random(3)
    rows = [(round(rng.gauss(lab, 1.0), 1), float(lab)) for lab in [rng.randint(0, 1) for _ in range(300)]]
    df = spark.createDataFrame(rows, "margin double, label double")
    pos = [m for m, lab in rows if lab == 1.0]
    neg = [m for m, lab in rows if lab == 0.0]
    pairs = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    assert clf.roc_area(df) == pytest.approx(pairs / (len(pos) * len(neg)), abs=1e-12)
    assert abs(clf.roc_area_binned(df, bins=1000) - pairs / (len(pos) * len(neg))) < 0.01
    assert clf.roc_area(df.repartition(5), blocks=3) == pytest.approx(pairs / (len(pos) * len(neg)), abs=1e-12)


def test_svm_weights_do_not_depend_on_partitions(spark, small_dir):
    feats = clf.train_test_split(clf.labelled_features(reviews.parse_review_lines(spark, small_dir)))
    train = feats.where(F.col("part") == "train")
    one, steps_a = clf.train_svm_sgd(train.coalesce(1), iterations=6)
    many, steps_b = clf.train_svm_sgd(train.repartition(5), iterations=6)
    assert steps_a == steps_b == 6
    assert np.abs(one - many).max() < 1e-12
