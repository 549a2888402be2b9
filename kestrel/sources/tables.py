"""Declared schemas of the input tables and their readers.

Every reader passes its schema explicitly, so no job depends on inference and a
changed file layout fails loudly instead of silently re-typing a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POSTS = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

LINES = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("line", T.StringType())])

MEASUREMENT = T.StructType(
    [T.StructField("temperature", T.DoubleType()), T.StructField("time", T.IntegerType())]
)

STATIONS = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("measurements", T.ArrayType(MEASUREMENT)),
    ]
)

SWATCHES = T.StructType(
    [
        T.StructField("swatch_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("palette", T.ArrayType(T.StringType())),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "posts": POSTS,
    "geo_lines": LINES,
    "review_lines": LINES,
    "vector_lines": LINES,
    "stations": STATIONS,
    "swatches": SWATCHES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
