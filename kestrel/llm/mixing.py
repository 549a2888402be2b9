"""Mixing sources to target weights by systematic sampling.

Every source gets a share of all words by its weight, but no more than a few
times its own size; what is cut off goes to the other sources by weight.  Each
document of a source is then due ``target / source size`` copies.  The documents
are laid out by size, their due copies are summed up in that order from one
random start per source, and a document is taken once for every whole number its
interval crosses.  Neighbours in the order have like sizes, so the words taken
come close to the target, and no document gets more than its due copies rounded up.

The order's running counts are built from counts of documents by source, size
and a hashed part, so that a source or a size with most of the rows is spread
over many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

WEIGHTS = (5, 2, 1)
#: No document is taken more often than this.
MOST_COPIES = 3


def word_count(text: Column | str) -> Column:
    """Words between spaces and the control characters from tab to carriage return; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Targets from ``source, source_size`` (one row per source, a null source last).

    The weights repeat over the sources in code-point order.  Sources whose limit
    is low for their weight are filled first; the others share the rest by weight.
    """
    placed = sizes.withColumn("at", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("at") % len(weights) + 1).cast("int"))
    limited = placed.withColumn("weight", weight).withColumn("most", F.lit(most) * F.col("source_size"))
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "at")
    everything = Window.partitionBy()
    filled = F.coalesce(F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    levels = limited.withColumn("level", (F.sum("source_size").over(everything) - filled) / open_weight)
    holds = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))
    return levels.withColumn("level", F.coalesce(F.max(holds).over(everything), F.lit(0.0))).select(
        "source", "source_size", F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")).alias("target")
    )


def copies_to_take(docs: DataFrame, size: Column, source: str = "source", seed: int = 11) -> DataFrame:
    """How often the mix takes each row of ``docs``.

    Returns ``doc`` (a struct with all columns of the row), ``size, source_size,
    target, copies``.  Rows without words have no part in the target but are
    sampled alike.  Repeated rows count each for itself; ties in size are ordered
    by a hash of the row, so the same table always gives the same mix.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.col(source).alias("source"), size.alias("size"))
    rows = rows.withColumn("mark", F.xxhash64("doc"))
    total = docs.count()
    parts = max(1, math.isqrt(total))
    rows = rows.withColumn("part", F.pmod("mark", F.lit(parts))).withColumn("null_source", F.col("source").isNull())
    rows = rows.withColumn("source", F.coalesce("source", F.lit("")))
    group = ["null_source", "source", "size"]
    counts = rows.groupBy(*group, "part").agg(F.count("*").alias("n")).persist()

    source_sizes = counts.groupBy("null_source", "source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = source_targets(
        source_sizes.select(F.when(~F.col("null_source"), F.col("source")).alias("source"), "source_size")
    ).select(F.col("source").isNull().alias("null_source"), F.coalesce("source", F.lit("")).alias("source"), "source_size", "target")

    def before(order: list[str], key: str) -> Column:
        earlier = Window.partitionBy(*order).orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("n").over(earlier), F.lit(0))

    smaller = counts.groupBy(*group).agg(F.sum("n").alias("n")).withColumn("smaller", before(["null_source", "source"], "size"))
    starts = (
        counts.withColumn("start", before(group, "part"))
        .join(smaller.drop("n"), group)
        .join(targets, ["null_source", "source"])
        .select(*group, "part", (F.col("start") + F.col("smaller")).alias("start"), "source_size", "target")
    )
    inside = Window.partitionBy(*group, "part").orderBy("mark")
    due = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    chance = F.pmod(F.xxhash64(F.lit(seed), "source", "null_source"), F.lit(1 << 30)) / float(1 << 30)
    place = F.col("start") + F.col("row")
    crossed = F.floor(due * place + chance) - F.floor(due * (place - 1) + chance)
    return (
        rows.withColumn("row", F.row_number().over(inside))
        .join(starts, [*group, "part"])
        .select("doc", "size", "source_size", "target", F.least(crossed, F.ceil(due)).cast("int").alias("copies"))
    )


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document.

    Sources in code-point order weigh 5, 2, 1 and so on.  Returns ``doc_id, size,
    source_size, target, taken``.
    """
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    sized = docs.select("doc_id", "source", word_count("text").alias("words"))
    return copies_to_take(sized, F.col("words")).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
