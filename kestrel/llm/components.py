"""Connected components of a table of links, and intermediate tables for iterative jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared work folder and read from there.

    What follows neither computes it again nor depends on an executor that held it.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_in_buckets(df: DataFrame, column: str, name: str) -> DataFrame:
    """``stored``, with as many buckets by ``column`` as shuffles have partitions.

    A join or grouping by that column then needs no shuffle of these rows.
    """
    spark = df.sparkSession
    path, table = work_path(spark, name), f"kestrel_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, column).option("path", path).saveAsTable(table)
    rows = spark.table(table)
    # The files stay; only the catalog forgets the name.
    spark.sql(f"DROP TABLE {table}")
    return rows


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: ``node, component``.

    ``links(a, b)`` connects two long ids; repeated links, links in both
    directions and links of an id to itself are allowed.  Ids without a link to
    another id don't appear.  Each pass points an id's larger neighbours, then the
    id and its smaller neighbours, at the smallest id among them, until every id
    points at the smallest id of its component.
    """
    a, b = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = stored(links.where("a != b").select(a, b).distinct(), "links")
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(
            F.explode(
                F.when(F.col("b") == F.col("low"), F.array(F.struct("a", F.col("low").alias("b")))).otherwise(
                    F.array(F.struct(F.col("b").alias("a"), F.col("low").alias("b")))
                )
            ).alias("edge")
        )
        after = stored(smaller.select("edge.a", "edge.b").distinct(), "links")
        # Finished when every id points at one other id that points at none.
        state = after.groupBy("a").count().agg(F.max("count")).first()[0]
        if state is None or (state == 1 and after.join(after.select(F.col("a").alias("b")), "b", "left_semi").isEmpty()):
            return after.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                after.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        edges = after
