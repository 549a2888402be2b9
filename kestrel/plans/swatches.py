"""Sorting jobs over colour swatches (``swatches``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.ordering import numbered_sort, sort_array_by, utf16_key
from kestrel.sinks.files import write_table
from kestrel.session import work_path
from kestrel.sources.tables import read_table


def load_swatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "swatches")


def sort_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All swatches by name (code-point order, nulls first, then id), numbered 1..n."""
    df = load_swatches(spark, tables_dir).select("swatch_id", "name")
    return numbered_sort(df, [F.col("name").asc_nulls_first(), F.col("swatch_id")]).select("pos", "swatch_id", "name")


def sort_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All swatches by price (nulls first, -0.0 equal to 0.0, NaN last, then id), numbered 1..n."""
    df = load_swatches(spark, tables_dir).select("swatch_id", "price")
    return numbered_sort(df, [F.col("price").asc_nulls_first(), F.col("swatch_id")]).select("pos", "swatch_id", "price")


def sort_by_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name ascending (nulls last), then price descending (nulls last), then id."""
    df = load_swatches(spark, tables_dir).select("swatch_id", "name", "price")
    order = [F.col("name").asc_nulls_last(), F.col("price").desc_nulls_last(), F.col("swatch_id")]
    return numbered_sort(df, order).select("pos", "swatch_id", "name", "price")


def sort_names_utf16(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = load_swatches(spark, tables_dir).select("swatch_id", "name")
    keyed = df.withColumn("_key", utf16_key("name"))
    return numbered_sort(keyed, [F.col("_key").asc_nulls_first(), F.col("swatch_id")]).select("pos", "swatch_id", "name")


def sort_palettes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each palette sorted by a 'greater than' comparator on code points, nulls last."""
    df = load_swatches(spark, tables_dir)
    return df.select("swatch_id", sort_array_by("palette", lambda a, b: a > b).alias("sorted"))


def swatch_sort_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both sorted lists (by name, by price) with positions, written as one table."""
    df = load_swatches(spark, tables_dir).select("swatch_id", "name", "price")
    by_name = numbered_sort(df, [F.col("name").asc_nulls_first(), F.col("swatch_id")]).withColumn("kind", F.lit("name"))
    by_price = numbered_sort(df, [F.col("price").asc_nulls_first(), F.col("swatch_id")]).withColumn("kind", F.lit("price"))
    report = by_name.unionByName(by_price).select("kind", "pos", "swatch_id", "name", "price")
    path = out_dir or work_path(spark, "swatch_sort_report")
    return write_table(report, path, partition_by=["kind"], sort_within=["kind", "pos"])


# ----------------------------------------------------------------------------- equivalent SQL
# Prices sort with -0.0 equal to 0.0: adding 0.0 turns -0.0 into 0.0.

SORT_NAMES_SQL = """
SELECT row_number() OVER (ORDER BY name ASC NULLS FIRST, swatch_id) AS pos, swatch_id, name FROM swatches
"""

SORT_PRICES_SQL = """
SELECT row_number() OVER (ORDER BY price + 0.0 ASC NULLS FIRST, swatch_id) AS pos, swatch_id, price FROM swatches
"""

SORT_BY_KEYS_SQL = """
SELECT row_number() OVER (ORDER BY name ASC NULLS LAST, price + 0.0 DESC NULLS LAST, swatch_id) AS pos,
       swatch_id, name, price FROM swatches
"""

SORT_PALETTES_SQL = """
SELECT swatch_id, list_sort(palette, 'ASC', 'NULLS LAST') AS sorted FROM swatches
"""

SWATCH_SORT_REPORT_SQL = """
SELECT 'name' AS kind, row_number() OVER (ORDER BY name ASC NULLS FIRST, swatch_id) AS pos, swatch_id, name, price
FROM swatches
UNION ALL
SELECT 'price' AS kind, row_number() OVER (ORDER BY price + 0.0 ASC NULLS FIRST, swatch_id) AS pos, swatch_id, name, price
FROM swatches
"""
