"""File sinks.  Every writer targets a folder that must not exist yet, so a job
never overwrites or deletes data it did not create in the same run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.sources.lines import read_text_lines, write_text_lines


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, sort_within: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back from it."""
    out = df
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    back = df.sparkSession.read.parquet(path)
    return back.select(*df.columns)


def write_report_lines(df: DataFrame, path: str, order: list[str], line: str = "line") -> DataFrame:
    """Write a small report as text lines in ``order`` (one file) and return ``df`` ordered.

    Reports are bounded by design (one line per cluster, per target, ...), so
    a single output file is fine.
    """
    ordered = df.orderBy(*order)
    write_text_lines(ordered.coalesce(1).select(F.col(line).alias("line")), path)
    return ordered


def read_report_lines(spark, path: str) -> DataFrame:
    return read_text_lines(spark, path)
