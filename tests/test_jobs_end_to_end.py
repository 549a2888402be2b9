"""Whole jobs with side outputs: report lines, quarantines, scored rows and model quality."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from kestrel.operators import classification as clf
from kestrel.plans import reviews
from kestrel.session import checkpoint_dir
from kestrel.sources.tables import read_table


def test_sentiment_job_side_outputs(spark, small_dir):
    out = f"{checkpoint_dir(spark)}/sentiment-{uuid.uuid4().hex}"
    row = reviews.review_sentiment_svm(spark, small_dir, out_dir=out).first()
    total = read_table(spark, small_dir, "review_lines").count()
    assert row.n_accepted + row.n_rejected == total
    assert row.n_train + row.n_test == row.n_accepted
    assert 0.0 <= row.roc_area <= 1.0
    scores = spark.read.parquet(f"{out}/scores")
    assert scores.count() == row.n_test
    assert scores.columns == ["line_id", "margin", "label"]
    reasons = {r.reason for r in spark.read.parquet(f"{out}/rejects").select("reason").distinct().collect()}
    assert reasons <= {"fields", "label"}
    assert clf.roc_area(scores) == row.roc_area


def test_linear_svc_meets_the_quality_floor(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    scored = reviews.linear_svc_classifier(spark, tables)
    n_train = reviews.split_features(spark, tables).where(F.col("part") == "train").count()
    assert n_train >= 1000
    area = clf.roc_area(scored.withColumn("label", F.col("label").cast("double")))
    assert area >= 0.7
    assert scored.where(F.col("predicted") != F.when(F.col("margin") > 0, 1).otherwise(0)).count() == 0
