"""Distributed sorting by caller-defined orderings, with 1-based positions.

``numbered_sort`` is a global sort that also numbers the rows without moving
them into one task (a window ``row_number()`` with no partition would).  The
rows are range-partitioned on the sort keys, sorted inside each partition and
tagged with ``monotonically_increasing_id`` (partition index in the high bits,
row index in the low bits).  The tagged result is checkpointed, so both passes
over it see the same partitioning; the per-partition row counts, one row per
partition, give each partition's offset.  Partitions stay in range order and
rows are sorted inside each one, so reading the result partition by partition
delivers the rows in position order without another shuffle.

Orderings are lists of sort-order columns, e.g. ``[F.col("name").asc_nulls_last(),
F.col("price").desc_nulls_last(), F.col("swatch_id")]``; the caller ends the
list with a unique key so the order is total and reproducible.

Strings compare by UTF-8 bytes, which is Unicode code-point order.
``utf16_key`` gives the order of Java's ``String.compareTo`` instead (UTF-16
code units), which differs only for characters above U+FFFF.  Doubles sort
with -0.0 equal to 0.0 and NaN above +Infinity.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def numbered_sort(df: DataFrame, order: list[Column], pos_col: str = "pos", partitions: int | None = None) -> DataFrame:
    """Sort ``df`` by ``order`` and add ``pos_col``, the 1-based position in that order."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    # Without an explicit count the range exchange can be coalesced by adaptive
    # execution; coalescing merges adjacent ranges, so the global order holds.
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    tagged = (
        ranged.sortWithinPartitions(*order)
        .withColumn("_rid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright("_rid", 33)
    offsets = (
        tagged.groupBy(part.alias("_pid"))
        .agg(F.count(F.lit(1)).alias("_cnt"))
        .select("_pid", F.coalesce(F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    )
    return (
        tagged.withColumn("_pid", part)
        .join(F.broadcast(offsets), "_pid")
        .withColumn(pos_col, (F.col("_off") + F.col("_rid").bitwiseAND(F.lit(_LOW_BITS)) + 1).cast("long"))
        .drop("_pid", "_off", "_rid")
        .sortWithinPartitions(pos_col)
    )


def utf16_key(text: Column | str) -> Column:
    """Binary sort key ordering strings by UTF-16 code units (Java ``compareTo`` order)."""
    text = F.col(text) if isinstance(text, str) else text
    return F.encode(text, "UTF-16BE")


def comparator_from_greater(greater: Callable[[Column, Column], Column]) -> Callable[[Column, Column], Column]:
    """Turn a 'greater than' test into a -1/0/1 comparator, with nulls after every value.

    A comparator that only answers 1 (greater) or 0 (not greater) is not a valid
    ordering for a sort; asking in both directions restores the missing -1.
    """

    def compare(a: Column, b: Column) -> Column:
        return (
            F.when(a.isNull() & b.isNull(), F.lit(0))
            .when(a.isNull(), F.lit(1))
            .when(b.isNull(), F.lit(-1))
            .when(F.coalesce(greater(a, b), F.lit(False)), F.lit(1))
            .when(F.coalesce(greater(b, a), F.lit(False)), F.lit(-1))
            .otherwise(F.lit(0))
        )

    return compare


def sort_array_by(arr: Column | str, greater: Callable[[Column, Column], Column] = lambda a, b: a > b) -> Column:
    """Sort each array value by a caller's 'greater than' test, nulls last, repeats kept."""
    arr = F.col(arr) if isinstance(arr, str) else arr
    return F.array_sort(arr, comparator_from_greater(greater))
