"""Sentiment classification of labelled review lines (``review_lines``).

Lines ``text<TAB>label`` are parsed (bad lines quarantined), the words are
hashed into 15,000 raw-count buckets, the rows are split 60/40 by a keyed hash
(seed 123), a linear SVM is trained on the training part and the held-out
part is scored by its raw margin and summarised by the area under the ROC
curve.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.hashing import split_value
from kestrel.functions.text import is_hashtag, split_fields, tokens
from kestrel.operators import classification as clf
from kestrel.operators.model_choice import fold_areas, train_folds
from kestrel.operators.trends import distinct_messages
from kestrel.session import work_path
from kestrel.sinks.files import write_table
from kestrel.sources.lines import parse_review_lines as parse_lines
from kestrel.sources.lines import read_text_lines, write_text_lines
from kestrel.sources.tables import read_table

BUCKETS = 15000


def load_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "review_lines")


def parsed(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return parse_lines(load_lines(spark, tables_dir))


def accepted_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed ``text<TAB>label`` lines as ``line_id, text, label``."""
    return parsed(spark, tables_dir)[0]


def parse_review_lines(spark: SparkSession, tables_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Well-formed ``text<TAB>label`` lines as ``line_id, text, label``.

    Lines that are not well-formed are set aside in a table of their own.
    """
    accepted, rejected = parsed(spark, tables_dir)
    write_table(rejected, rejects_dir or work_path(spark, "review_rejects"))
    return accepted


def review_line_rejects(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines without a valid 0/1 label, landed unchanged as their own table."""
    return write_table(parsed(spark, tables_dir)[1], out_dir or work_path(spark, "review_line_rejects"))


def review_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each parsed review's tokens, as the classifier sees them."""
    return clf.review_tokens(accepted_lines(spark, tables_dir))


def labelled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each review's label with its sparse hashed term counts (ascending buckets)."""
    return clf.labelled_features(accepted_lines(spark, tables_dir), BUCKETS)


def hashed_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long form of the features: ``line_id, bucket, tf``."""
    return clf.hashed_term_counts(labelled_features(spark, tables_dir))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each parsed review's split value and part ('train' below 0.6, else 'test')."""
    return clf.train_test_split(accepted_lines(spark, tables_dir).select("line_id")).select("line_id", "u", "part")


def split_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled features with their ``part`` ('train' or 'test')."""
    return clf.train_test_split(labelled_features(spark, tables_dir)).drop("u")


def trained_weights(features: DataFrame):
    return clf.train_svm_sgd(features.where(F.col("part") == "train"), BUCKETS)[0]


def svm_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sub-gradient SVM's weight for every bucket (0 for unused ones)."""
    weights = trained_weights(split_features(spark, tables_dir))
    return clf.weights_frame(spark, weights)


def _scores(features: DataFrame, weights) -> DataFrame:
    test = features.where(F.col("part") == "test")
    return test.select("line_id", clf.margins(test, weights).alias("margin"), "label")


def svm_scores(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every held-out review with its raw margin and label, written to a folder."""
    features = split_features(spark, tables_dir)
    scored = _scores(features, trained_weights(features))
    return write_table(scored, out_dir or work_path(spark, "svm_scores"))


def _roc_row(spark: SparkSession, scored: DataFrame) -> DataFrame:
    counts = scored.agg(F.count_if(F.col("label") == 1.0).alias("p"), F.count_if(F.col("label") == 0.0).alias("q")).first()
    area = clf.roc_area(scored)
    return spark.createDataFrame([(int(counts["p"]), int(counts["q"]), area)], "positives long, negatives long, roc_area double")


def svm_roc_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC area of the held-out margins, with the class counts."""
    return _roc_row(spark, svm_scores(spark, tables_dir))


def svm_roc_area_binned(spark: SparkSession, tables_dir: str, bins: int = 1000) -> DataFrame:
    """ROC area from a curve down-sampled to at most ``bins`` thresholds."""
    scored = svm_scores(spark, tables_dir)
    area = clf.roc_area_binned(scored, bins=bins)
    return spark.createDataFrame([(area,)], "roc_area_binned double")


def linear_svc_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out reviews scored by a ``LinearSVC`` fit: margin and predicted class."""
    features = split_features(spark, tables_dir)
    return clf.linear_svc(features.where(F.col("part") == "train"), features.where(F.col("part") == "test"))


def review_penalty_choice(
    spark: SparkSession, tables_dir: str, penalties: tuple[float, ...] = (0.001, 0.01, 0.1), folds: int = 5
) -> DataFrame:
    """The sentiment model's penalty by cross-validation: the ROC area of every penalty and fold.

    ``penalty, fold, positives, negatives, roc_area, chosen``: ``chosen`` marks the penalty with the highest
    mean area.  A review's fold depends on its text, so copies stay together and no model is tested on
    a text that it has seen.
    """
    fold = F.floor(folds * split_value("text", clf.SPLIT_SEED)).cast("int").alias("fold")
    reviews = accepted_lines(spark, tables_dir).select(F.col("label").cast("double"), fold, tokens("text").alias("words"))
    rows = clf.with_sparse_counts(reviews, F.col("words"), BUCKETS).drop("words")
    weights = train_folds(rows, list(penalties), folds, BUCKETS)
    found = {(r.penalty, r.fold): r for r in fold_areas(rows, list(penalties), folds, weights).collect()}
    areas = {p: [r.roc_area for k in range(folds) if (r := found.get((p, k))) and r.roc_area is not None] for p in penalties}
    means = {p: sum(a) / len(a) for p, a in areas.items() if a}
    best = max(means, key=means.get, default=None)
    none = (0, 0, None)
    table = [(p, k, *(found[p, k][2:] if (p, k) in found else none), p == best) for p in penalties for k in range(folds)]
    return spark.createDataFrame(table, "penalty double, fold int, positives long, negatives long, roc_area double, chosen boolean")


def review_sentiment_svm(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole sentiment job: quarantine, featurise, split, train, score, report ROC area.

    Side outputs under ``out_dir``: ``rejects`` (quarantined lines with a
    reason, 'fields' or 'label') and ``scores`` (every test row's
    ``line_id, margin, label``).
    """
    base = out_dir or work_path(spark, "review_sentiment_svm")
    lines = load_lines(spark, tables_dir)
    accepted, rejected = parse_lines(lines)
    with_reason = rejected.withColumn(
        "reason",
        F.when(F.size(split_fields("line", "\t")) < 2, F.lit("fields")).otherwise(F.lit("label")),
    )
    rejects = write_table(with_reason, f"{base}/rejects")
    features = clf.train_test_split(clf.labelled_features(accepted, BUCKETS)).drop("u").persist()
    scored = clf.linear_svc(features.where(F.col("part") == "train"), features.where(F.col("part") == "test"), buckets=BUCKETS)
    scores = write_table(scored.select("line_id", "margin", F.col("label").cast("double").alias("label")), f"{base}/scores")
    sizes = features.groupBy().agg(
        F.count(F.lit(1)).alias("n_accepted"),
        F.count_if(F.col("part") == "train").alias("n_train"),
        F.count_if(F.col("part") == "test").alias("n_test"),
    ).first()
    area = clf.roc_area(scores)
    features.unpersist()
    row = (int(sizes["n_accepted"]), int(rejects.count()), int(sizes["n_train"]), int(sizes["n_test"]), area)
    return spark.createDataFrame([row], "n_accepted long, n_rejected long, n_train long, n_test long, roc_area double")


def hashtag_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hashtag of the message feed with its messages and their mean margin under the reviews' model."""
    weights = trained_weights(split_features(spark, tables_dir))
    posts = distinct_messages(read_table(spark, tables_dir, "posts")).select(tokens("value").alias("words"))
    features = clf.with_sparse_counts(posts, F.col("words"), BUCKETS)
    hashtags = F.array_distinct(F.filter("words", is_hashtag))
    scored = features.where(F.size(hashtags) > 0).select(hashtags.alias("hashtags"), clf.margins(features, weights).alias("margin"))
    return (
        scored.select(F.explode("hashtags").alias("token"), "margin")
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("messages"), F.avg("margin").alias("mean_margin"))
    )


def text_line_round_trip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the review lines as plain text and scan them back, one record per line."""
    path = out_dir or work_path(spark, "review_lines_text")
    write_text_lines(load_lines(spark, tables_dir), path)
    return read_text_lines(spark, path)


# ----------------------------------------------------------------------------- equivalent SQL
# Java-style split at tabs (trailing empty fields dropped); label trimmed of characters up to U+0020.
_FIELDS = r"""CASE WHEN line <> '' AND regexp_replace(line, '\t+$', '') = '' THEN []::VARCHAR[]
            ELSE string_split(regexp_replace(line, '\t+$', ''), chr(9)) END"""
_TRIM = r"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"

_PARSED = f"""parsed AS (
  SELECT line_id, line, f, len(f) AS n, f[1] AS text, {_TRIM.format(x='f[2]')} AS lab
  FROM (SELECT line_id, line, {_FIELDS} AS f FROM review_lines))"""

PARSE_REVIEW_LINES_SQL = f"""
WITH {_PARSED}
SELECT line_id, text, CAST(lab AS INTEGER) AS label FROM parsed WHERE n >= 2 AND lab IN ('0', '1')
"""

REVIEW_LINE_REJECTS_SQL = f"""
WITH {_PARSED}
SELECT line_id, line FROM parsed WHERE NOT (n >= 2 AND coalesce(lab IN ('0', '1'), false))
"""

REVIEW_TOKENS_SQL = f"""
WITH {_PARSED}
SELECT line_id,
       CASE WHEN text <> '' AND rtrim(text, ' ') = '' THEN []::VARCHAR[]
            ELSE string_split(rtrim(text, ' '), ' ') END AS tokens
FROM parsed WHERE n >= 2 AND lab IN ('0', '1')
"""

TRAIN_TEST_SPLIT_SQL = f"""
WITH {_PARSED},
u AS (SELECT line_id, ('0x' || substr(md5('123:' || CAST(line_id AS VARCHAR)), 1, 8))::UBIGINT / 4294967296.0 AS u
      FROM parsed WHERE n >= 2 AND lab IN ('0', '1'))
SELECT line_id, u, CASE WHEN u < 0.6 THEN 'train' ELSE 'test' END AS part FROM u
"""

TEXT_LINE_ROUND_TRIP_SQL = """
SELECT line FROM review_lines
"""
