"""Hashed-word features, a reproducible split, linear SVM training and scoring, ROC areas.

Features are raw token counts hashed into ``buckets`` (default 15,000).  They are
built per row from the token array alone: the bucket numbers are sorted and
run-length counted inside the row, so featurising never shuffles.

``train_svm_sgd`` is full-batch sub-gradient descent on the L2-regularised
hinge loss without intercept, step ``1/sqrt(t)``:

    w <- (1 - s*reg) * w + (s / n) * sum(y * x  over rows with y * (w . x) < 1)

stopping after ``iterations`` steps or at the first step t >= 2 whose change
has norm below ``tol * max(|w|, 1)``.  Each step is one distributed pass over
the cached training rows: the current weights go out as a broadcast variable,
every task adds up its violating rows into a partial gradient (numpy over
rows packed into plain buffers), and a grouped sum on the executors reduces
these to at most ``buckets`` values.  Nothing the driver holds grows with the
number of rows.

``linear_svc`` fits the same objective family with Spark ML's ``LinearSVC``, and
``kestrel.operators.model_choice`` many such models at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from kestrel.functions.hashing import DEFAULT_BUCKETS, split_value, term_bucket
from kestrel.functions.text import tokens
from kestrel.operators.clustering import with_sparse_vectors
from kestrel.operators.prefix import exclusive_prefix
from kestrel.session import work_path

SPLIT_SEED = 123
TRAIN_FRACTION = 0.6


def review_tokens(reviews: DataFrame) -> DataFrame:
    return reviews.select("line_id", tokens("text").alias("tokens"))


def with_sparse_counts(df: DataFrame, token_array: Column, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``indices, values``: ascending buckets holding a token and their token counts.

    The bucket numbers of a row are sorted and compared with the same array
    shifted by one; a change marks the start of a run, and the distance
    between consecutive run starts is the count.  Every lambda only sees its
    own elements, so the work is linear in the row's token count, and it runs
    where the row is, with no shuffle.
    """
    ids = df.withColumn("_ids", F.array_sort(F.transform(token_array, lambda t: term_bucket(t, buckets))))
    n = F.size("_ids")
    prev = F.concat(F.array(F.lit(-1)), F.slice("_ids", 1, F.greatest(n - 1, F.lit(0))))
    marked = ids.withColumn("_starts", F.filter(F.transform(F.zip_with("_ids", prev, lambda c, p: c != p), lambda f, i: F.when(f, i).otherwise(F.lit(-1))), lambda x: x >= 0)).withColumn(
        "indices", F.filter(F.zip_with("_ids", prev, lambda c, p: F.when(c != p, c).otherwise(F.lit(-1))), lambda x: x >= 0)
    )
    m = F.size("_starts")
    nexts = F.concat(F.slice("_starts", 2, F.greatest(m - 1, F.lit(0))), F.array(n))
    counts = F.zip_with("_starts", nexts, lambda a, b: (b - a).cast("double"))
    empty = F.array().cast("array<double>")
    return marked.withColumn("values", F.when(m == 0, empty).otherwise(counts)).drop("_ids", "_starts")


def labelled_features(reviews: DataFrame, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """``line_id, label (double), indices, values`` for every parsed review."""
    base = reviews.select("line_id", F.col("label").cast("double").alias("label"), tokens("text").alias("_tok"))
    return with_sparse_counts(base, F.col("_tok"), buckets).select("line_id", "label", "indices", "values")


def hashed_term_counts(features: DataFrame) -> DataFrame:
    """Long form of the features: ``line_id, bucket, tf``."""
    return features.select("line_id", F.explode(F.arrays_zip("indices", "values")).alias("_e")).select(
        "line_id", F.col("_e.indices").alias("bucket"), F.col("_e.values").alias("tf")
    )


def train_test_split(df: DataFrame, key: str = "line_id", seed: int = SPLIT_SEED, train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Add ``u`` (the key's split value) and ``part`` ('train' when u < fraction, else 'test')."""
    u = split_value(key, seed)
    return df.withColumn("u", u).withColumn(
        "part", F.when(F.col("u") < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test"))
    )


_PACKED = "rows long, bad long, lengths binary, buckets binary, signed binary"


def _pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch of training rows as one row of plain buffers.

    They hold the rows' numbers of entries, and every entry's bucket and its value times ``y``.  Beside
    them are the number of rows and of those whose label is neither 0 nor 1.
    """
    for batch in batches:
        label = batch.column("label").to_numpy(zero_copy_only=False)
        indices = batch.column("indices")
        lengths = indices.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int32)
        values = batch.column("values").flatten().to_numpy(zero_copy_only=False)
        buckets = indices.flatten().to_numpy(zero_copy_only=False).astype(np.int32)
        signed = values * np.repeat(label * 2.0 - 1.0, lengths)
        counts = [[batch.num_rows], [int((~np.isin(label, (0.0, 1.0))).sum())]]
        packed = [pa.array([array.tobytes()], pa.binary()) for array in (lengths, buckets, signed)]
        yield pa.RecordBatch.from_arrays([*map(pa.array, counts), *packed], ["rows", "bad", "lengths", "buckets", "signed"])


def _partition_gradients(weights_bc, num_features: int):
    """Per partition of packed rows: the sum of ``y * x`` over rows with ``y * (w . x) < 1``.

    Gives sparse ``(bucket, g)`` rows for a grouped sum.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = weights_bc.value
        total = np.zeros(num_features)
        for batch in batches:
            for lengths, buckets, signed in zip(*(batch.column(c) for c in ("lengths", "buckets", "signed"))):
                lengths = np.frombuffer(lengths.as_buffer(), np.int32)
                idx = np.frombuffer(buckets.as_buffer(), np.int32).astype(np.int64)
                val = np.frombuffer(signed.as_buffer(), np.float64)
                row = np.repeat(np.arange(len(lengths)), lengths)
                short = np.bincount(row, weights=w[idx] * val, minlength=len(lengths)) < 1.0
                total += np.bincount(idx, weights=short[row] * val, minlength=num_features)
        nz = np.nonzero(total)[0]
        yield pa.RecordBatch.from_pydict(
            {"bucket": nz.astype(np.int32), "g": total[nz]}, schema=pa.schema([("bucket", pa.int32()), ("g", pa.float64())])
        )

    return run


def train_svm_sgd(
    train: DataFrame,
    num_features: int = DEFAULT_BUCKETS,
    iterations: int = 10000,
    reg: float = 0.01,
    step: float = 1.0,
    tol: float = 0.001,
) -> tuple[np.ndarray, int]:
    """Weights and the number of steps taken, for rows ``label (0/1), indices (0-based), values``."""
    # The input is read once and packed; every step is then a pass that only copies and adds up.
    columns = (F.col(c).cast(kind).alias(c) for c, kind in (("label", "double"), ("indices", "array<int>"), ("values", "array<double>")))
    data = train.select(*columns).mapInArrow(_pack_rows, _PACKED).persist(StorageLevel.MEMORY_AND_DISK)
    sc = train.sparkSession.sparkContext
    w = np.zeros(num_features)
    try:
        n, bad = data.agg(F.sum("rows"), F.sum("bad")).first()
        if bad:
            raise ValueError("SVM labels must be 0 or 1")
        if not n:
            return w, 0
        # A partial gradient for each core, however many partitions the input has.
        shares = data.select("lengths", "buckets", "signed").coalesce(sc.defaultParallelism)
        taken = 0
        for t in range(1, iterations + 1):
            bc = sc.broadcast(w)
            grad = np.zeros(num_features)
            partials = shares.mapInArrow(_partition_gradients(bc, num_features), "bucket int, g double")
            reduced = partials.groupBy("bucket").agg(F.sum("g").alias("g")).toArrow()
            grad[reduced["bucket"].to_numpy()] = reduced["g"].to_numpy()
            bc.destroy()
            s = step / np.sqrt(t)
            new_w = (1.0 - s * reg) * w + (s / n) * grad
            change = float(np.linalg.norm(new_w - w))
            w = new_w
            taken = t
            if t >= 2 and change < tol * max(float(np.linalg.norm(w)), 1.0):
                break
        return w, taken
    finally:
        data.unpersist()


def weights_frame(spark, weights: np.ndarray) -> DataFrame:
    """``bucket, weight`` for every bucket (the weight vector is bounded by the bucket count)."""
    pdf = pd.DataFrame({"bucket": np.arange(len(weights), dtype=np.int32), "weight": weights.astype(np.float64)})
    return spark.createDataFrame(pdf, "bucket int, weight double")


def margins(features: DataFrame, weights: np.ndarray) -> Column:
    """Raw margin ``w . x`` of each row from its ``indices`` (0-based buckets) and ``values``."""
    return _margin_udf(features.sparkSession, weights)(F.col("indices"), F.col("values"))


def _margin_udf(spark, weights: np.ndarray):
    bc = spark.sparkContext.broadcast(weights)

    def margin(indices: pa.Array, values: pa.Array) -> pa.Array:
        lengths = indices.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        idx = indices.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        val = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        row = np.repeat(np.arange(len(indices)), lengths)
        return pa.array(np.bincount(row, weights=bc.value[idx] * val, minlength=len(indices)).astype(np.float64))

    return F.arrow_udf(margin, "double")


def _score_counts(scored: DataFrame, score: str, label: str) -> DataFrame:
    """Positives and negatives per distinct score (a partial aggregate shrinks ties map-side)."""
    return scored.groupBy(F.col(score).cast("double").alias("score")).agg(
        F.count_if(F.col(label) == 1.0).alias("pos"), F.count_if(F.col(label) == 0.0).alias("neg")
    )


def roc_area(scored: DataFrame, score: str = "margin", label: str = "label", blocks: int | None = None) -> float | None:
    """Exact area under the ROC curve: the share of (positive, negative) pairs ranked right.

    Tied scores count one half.  Per distinct score s it adds
    ``pos(s) * (negatives below s + neg(s) / 2)``; the negatives below every
    score are an exclusive prefix sum over the score order, computed block by
    block, so the result does not depend on partitioning.  Returns None when
    one class is missing.
    """
    per = _score_counts(scored, score, label)
    blocks = blocks or int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with_below = exclusive_prefix(per, "score", "neg", "sum", "below", blocks, strictly_smaller_key=False)
    row = with_below.agg(
        F.sum("pos").alias("p"),
        F.sum("neg").alias("q"),
        F.sum(F.col("pos").cast("double") * (F.col("below") + F.col("neg") / 2.0)).alias("wins"),
    ).first()
    if not row["p"] or not row["q"]:
        return None
    return float(row["wins"]) / (float(row["p"]) * float(row["q"]))


def roc_areas(scored: DataFrame, by: list[str], score: str = "margin", label: str = "label", blocks: int = 64) -> DataFrame:
    """``by, positives, negatives, roc_area``: the exact area of each group, null where one class is missing.

    As in ``roc_area``, tied scores count one half.  Each group's scores are cut into ``blocks`` at its own
    quantiles, so a large group is spread over as many tasks.
    """
    per = scored.groupBy(*by, F.col(score).cast("double").alias("score")).agg(
        F.count_if(F.col(label) == 1.0).alias("pos"), F.count_if(F.col(label) == 0.0).alias("neg")
    )
    shares = [k / blocks for k in range(1, blocks)]
    cuts = per.groupBy(*by).agg(F.percentile_approx("score", shares, 100 * blocks).alias("cuts"))
    placed = per.join(cuts, by).withColumn("block", F.size(F.filter("cuts", lambda c: c < F.col("score")))).drop("cuts")
    earlier = (Window.unboundedPreceding, -1)
    inside = F.sum("neg").over(Window.partitionBy(*by, "block").orderBy("score").rowsBetween(*earlier))
    before = F.sum("neg").over(Window.partitionBy(*by).orderBy("block").rowsBetween(*earlier))
    offsets = placed.groupBy(*by, "block").agg(F.sum("neg").alias("neg")).select(*by, "block", before.alias("before"))
    below = F.coalesce("inside", F.lit(0)) + F.coalesce("before", F.lit(0))
    wins = F.sum(F.col("pos") * (below + F.col("neg") / 2.0))
    ranked = placed.withColumn("inside", inside).join(offsets, [*by, "block"])
    areas = ranked.groupBy(*by).agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"), wins.alias("wins"))
    pairs = F.col("positives").cast("double") * F.col("negatives")
    return areas.select(*by, "positives", "negatives", F.when(pairs > 0, F.col("wins") / pairs).alias("roc_area"))


def roc_area_binned(scored: DataFrame, score: str = "margin", label: str = "label", bins: int = 1000) -> float | None:
    """ROC area from a curve down-sampled to at most ``bins`` thresholds.

    Thresholds are approximate quantiles of the scores, so bins hold about
    equal numbers of rows; the per-bin counts (at most ``bins`` rows) give the
    curve's points, joined by the trapezoid rule.
    """
    probs = [i / bins for i in range(1, bins)]
    cuts = sorted(set(scored.approxQuantile(score, probs, 1.0 / (4 * bins)))) if probs else []
    inner = [c for c in cuts if c not in (float("-inf"), float("inf"))]
    per = _score_counts(scored, score, label).where(~F.isnan("score"))
    if inner:
        binned = Bucketizer(splits=[float("-inf"), *inner, float("inf")], inputCol="score", outputCol="bin").transform(per)
    else:
        binned = per.withColumn("bin", F.lit(0.0))
    counts = binned.groupBy("bin").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")).collect()
    counts.sort(key=lambda r: -r["bin"])
    p = sum(r["pos"] for r in counts)
    q = sum(r["neg"] for r in counts)
    if not p or not q:
        return None
    area, tp, fp = 0.0, 0, 0
    for r in counts:
        ntp, nfp = tp + r["pos"], fp + r["neg"]
        area += (nfp - fp) / q * (tp + ntp) / (2.0 * p)
        tp, fp = ntp, nfp
    return area


def linear_svc(
    train: DataFrame, test: DataFrame, reg: float = 0.01, max_iter: int = 10_000, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Fit ``LinearSVC`` (hinge loss + reg/2 |w|^2, no intercept, no standardisation) and score ``test``.

    The training rows are stored as sparse vectors, which the optimiser reads from memory in
    its passes.  It stops at its tolerance, usually long before ``max_iter``.
    """
    spark = train.sparkSession
    one_based = train.select("label", F.transform("indices", lambda i: i + 1).alias("indices"), "values")
    vectors = with_sparse_vectors(one_based, buckets, work_path(spark, "training-vectors"))
    svc = LinearSVC(regParam=reg, fitIntercept=False, standardization=False, maxIter=max_iter)
    weights = svc.fit(vectors.select("label", "features")).coefficients.toArray()
    scored = test.select("line_id", F.col("label").cast("int").alias("label"), margins(test, weights).alias("margin"))
    return scored.withColumn("predicted", F.when(F.col("margin") > 0, F.lit(1)).otherwise(F.lit(0)))
