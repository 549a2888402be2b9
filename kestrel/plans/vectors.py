"""Clustering of labelled sparse vectors given as LIBSVM lines (``vector_lines``).

Lines are parsed with the LIBSVM layout (bad lines quarantined, blank and
comment lines skipped), each accepted line becomes a point of width d (the
largest index seen), and k-means with k = 2 and seed 1 splits the points.
Cluster 0 is the one holding the smallest ``line_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import clustering
from kestrel.session import work_path
from kestrel.sinks.files import write_report_lines, write_table
from kestrel.sources.lines import parse_vector_lines as parse_lines
from kestrel.sources.tables import read_table

K = 2
SEED = 1
MAX_ITER = 20


def parsed(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return parse_lines(read_table(spark, tables_dir, "vector_lines"))


def accepted_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed LIBSVM lines as ``line_id, label, indices, values``."""
    return parsed(spark, tables_dir)[0]


def parse_vector_lines(spark: SparkSession, tables_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Well-formed LIBSVM lines as ``line_id, label, indices, values``.

    Lines that are not well-formed are set aside in a table of their own.
    """
    accepted, rejected = parsed(spark, tables_dir)
    write_table(rejected, rejects_dir or work_path(spark, "vector_rejects"))
    return accepted


def vector_line_rejects(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Malformed LIBSVM lines, landed unchanged as their own table."""
    return write_table(parsed(spark, tables_dir)[1], out_dir or work_path(spark, "vector_line_rejects"))


def width_of(points: DataFrame) -> int:
    """The vector width: the largest accepted index (one scalar reaches the driver)."""
    top = points.agg(F.max(F.array_max("indices")).alias("d")).first()["d"]
    return int(top or 0)


def points(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, int]:
    """Accepted lines as points with a sparse ``features`` vector, and the vectors' width."""
    accepted = accepted_lines(spark, tables_dir)
    width = width_of(accepted)
    return clustering.with_sparse_vectors(accepted, width, work_path(spark, "vector_points")), width


def fit(pts: DataFrame) -> clustering.Clustering:
    model = clustering.fit_kmeans(pts, K, MAX_ITER, seeds=(SEED,))
    return clustering.number_clusters(model, pts, "line_id")


def vector_point_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parsed vector with its cluster (0 holds the smallest line id)."""
    pts, _ = points(spark, tables_dir)
    return fit(pts).assigned.select("line_id", "cluster", "label")


def vector_kmeans_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: k, points, width and the within-cluster sum of squared distances."""
    pts, width = points(spark, tables_dir)
    assigned = fit(pts).assigned
    cost = clustering.sparse_cost(assigned, clustering.vector_centres(assigned))
    return cost.select(F.lit(K).alias("k"), "points", F.lit(width).alias("width"), "cost")


def vector_clusters_silhouette(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows 'centre' (cluster 0 and 1 with their centre) and one 'silhouette' row.

    Malformed lines are landed under ``out_dir`` (``rejects``) before the fit.
    """
    base = out_dir or work_path(spark, "vector_clusters")
    write_table(parsed(spark, tables_dir)[1], f"{base}/rejects")
    assigned = fit(points(spark, tables_dir)[0]).assigned
    centres = clustering.vector_centres(assigned).select(F.lit("centre").alias("kind"), "cluster", "centre")
    score = spark.createDataFrame([("silhouette", clustering.silhouette(assigned))], "kind string, silhouette double")
    return centres.unionByName(score, allowMissingColumns=True)


def vector_cluster_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The silhouette and both centres as four lines of text, written in order and returned as ``pos, line``."""
    base = out_dir or work_path(spark, "vector_cluster_report")
    found = vector_clusters_silhouette(spark, tables_dir, base)
    score = F.concat(F.lit("Silhouette with squared euclidean distance = "), F.col("silhouette").cast("string"))
    centre = F.concat(F.lit("["), F.array_join(F.col("centre").cast("array<string>"), ","), F.lit("]"))
    lines = found.select(
        F.coalesce(F.col("cluster") + 3, F.lit(1)).alias("pos"), F.when(F.col("kind") == "centre", centre).otherwise(score).alias("line")
    )
    title = spark.createDataFrame([(2, "Cluster Centers: ")], "pos int, line string")
    return write_report_lines(lines.unionAll(title), f"{base}/report", ["pos"])


# ----------------------------------------------------------------------------- equivalent SQL
_DEC = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
_VECTOR_ITEMS = rf"""trimmed AS (
  SELECT line_id, line, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM vector_lines),
items AS (
  SELECT line_id, line, list_filter(string_split(t, ' '), lambda s: s <> '') AS it
  FROM trimmed WHERE t <> '' AND NOT starts_with(t, '#')),
typed AS (
  SELECT line_id, line,
         CASE WHEN regexp_full_match(it[1], '{_DEC}') THEN TRY_CAST(it[1] AS DOUBLE) END AS label,
         it[2:] AS pairs
  FROM items),
judged AS (
  SELECT line_id, line, label,
         list_transform(pairs, lambda p: TRY_CAST(split_part(p, ':', 1) AS INTEGER)) AS indices,
         list_transform(pairs, lambda p: TRY_CAST(split_part(p, ':', 2) AS DOUBLE)) AS vals,
         list_bool_and(list_transform(pairs, lambda p: regexp_full_match(p, '[0-9]+:{_DEC}'))) AS well
  FROM typed),
ok AS (
  SELECT *, label IS NOT NULL AND isfinite(label) AND coalesce(well, true)
            AND coalesce(list_bool_and(list_transform(indices, lambda i: i IS NOT NULL AND i >= 1)), true)
            AND coalesce(list_bool_and(list_transform(vals, lambda v: v IS NOT NULL AND isfinite(v))), true)
            AND list_sort(indices) = indices AND len(list_distinct(indices)) = len(indices) AS accepted
  FROM judged)"""

PARSE_VECTOR_LINES_SQL = f"""
WITH {_VECTOR_ITEMS}
SELECT line_id, label, indices, vals AS "values" FROM ok WHERE accepted
"""

VECTOR_LINE_REJECTS_SQL = f"""
WITH {_VECTOR_ITEMS}
SELECT line_id, line FROM ok WHERE NOT coalesce(accepted, false)
"""
