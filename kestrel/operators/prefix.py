"""Exclusive prefix aggregates over a global order, without a single-partition window.

A running maximum or sum over the whole table in some order is a classic
trap: ``Window.orderBy(...)`` with no partition pulls every row into one task.
Here the order key is cut into ordered blocks at approximate quantiles (or
equal-width slices of a known range); a window inside each block gives the
in-block prefix, and the per-block totals, one row per block, give every
block's offset through a tiny ordered scan that is broadcast back.  The block
count bounds everything that is not distributed.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def quantile_blocks(df: DataFrame, key: str, blocks: int) -> DataFrame:
    """Add ``block``: the ordered block of ``key`` among ``blocks`` quantile ranges."""
    probs = [i / blocks for i in range(1, blocks)]
    cuts = sorted(set(df.approxQuantile(key, probs, 1.0 / (4 * blocks)))) if probs else []
    inner = [c for c in cuts if c not in (float("-inf"), float("inf"))]
    if not inner:
        return df.withColumn("block", F.lit(0))
    splits = [float("-inf"), *inner, float("inf")]
    with_d = df.withColumn("_key_d", F.col(key).cast("double"))
    bucketizer = Bucketizer(splits=splits, inputCol="_key_d", outputCol="_block", handleInvalid="keep")
    return bucketizer.transform(with_d).withColumn("block", F.col("_block").cast("int")).drop("_key_d", "_block")


def range_blocks(df: DataFrame, key: str, blocks: int, lo: int, hi: int) -> DataFrame:
    """Add ``block``: equal-width ordered slices of the known integer range ``[lo, hi]``."""
    width = max(1, -(-(hi - lo + 1) // blocks))
    return df.withColumn("block", ((F.col(key) - F.lit(lo)) / F.lit(width)).cast("int"))


def exclusive_prefix(
    df: DataFrame,
    key: str,
    value: str,
    how: str,
    out: str,
    blocks: int,
    bounds: tuple[int, int] | None = None,
    strictly_smaller_key: bool = True,
) -> DataFrame:
    """Add ``out``: the ``how`` ('max' or 'sum') of ``value`` over all rows ordered before this one.

    With ``strictly_smaller_key`` rows sharing a key are excluded from each
    other's prefix (an integer key is needed for that); otherwise keys must be
    distinct and the prefix covers the rows before this one.
    """
    agg = {"max": F.max, "sum": F.sum}[how]
    blocked = quantile_blocks(df, key, blocks) if bounds is None else range_blocks(df, key, blocks, *bounds)
    ordered = Window.partitionBy("block").orderBy(key)
    frame = ordered.rangeBetween(Window.unboundedPreceding, -1) if strictly_smaller_key else ordered.rowsBetween(Window.unboundedPreceding, -1)
    totals = blocked.groupBy("block").agg(agg(value).alias("_bt"))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("block", agg("_bt").over(earlier).alias("_before"))
    joined = blocked.withColumn("_inside", agg(value).over(frame)).join(F.broadcast(offsets), "block")
    if how == "max":
        result = F.greatest("_inside", "_before")
    else:
        result = F.coalesce(F.col("_inside"), F.lit(0)) + F.coalesce(F.col("_before"), F.lit(0))
    return joined.withColumn(out, result).drop("_inside", "_before", "block")
