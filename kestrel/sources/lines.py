"""Raw line formats: text files, ``flag,text,x,y`` geo lines, ``text<TAB>label`` reviews, LIBSVM.

Each parser returns a pair ``(accepted, rejected)`` of DataFrames over the same
input, so a job can land its quarantine table next to its result.  Both halves
are plain projections and filters of one scan: nothing shuffles, and the
acceptance rule is a single column expression evaluated in the JVM.

Fields are split with Java's ``String.split`` rule (trailing empty fields are
dropped) and there is no quoting, so a comma inside a geo text shifts the
fields; such a line is still accepted when the shifted fields parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.text import DECIMAL_PATTERN, finite_double, java_trim, split_fields

TEXT_LINES = T.StructType([T.StructField("value", T.StringType())])


# --------------------------------------------------------------------------- plain text


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Scan a text folder or file, one record per ``\\n``-terminated line, as column ``line``.

    The line separator is pinned to ``\\n`` so a carriage return before it stays
    part of the line instead of being taken as a second line end.
    """
    return spark.read.schema(TEXT_LINES).option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


def write_text_lines(df: DataFrame, path: str, column: str = "line") -> None:
    """Write one column as plain text, one record per line (``\\n`` separated)."""
    df.select(F.col(column).alias("value")).write.mode("errorifexists").option("lineSep", "\n").text(path)


# --------------------------------------------------------------------------- geo lines


def parse_geo_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``line_id, line`` rows into typed points and quarantined lines.

    Accepted: at least four fields, fields three and four (trimmed of characters
    up to U+0020) finite decimal numbers.  Columns ``line_id, flag, text, x, y``;
    the flag and text are kept exactly as written.
    Rejected: ``line_id, line, reason`` with reason ``fields`` or ``number``.
    """
    fields = split_fields("line", ",")
    staged = lines.select(
        "line_id",
        "line",
        fields.alias("_f"),
    ).select(
        "line_id",
        "line",
        F.size("_f").alias("_n"),
        F.get("_f", 0).alias("flag"),
        F.get("_f", 1).alias("text"),
        finite_double(java_trim(F.get("_f", 2))).alias("x"),
        finite_double(java_trim(F.get("_f", 3))).alias("y"),
    )
    ok = (F.col("_n") >= 4) & F.col("x").isNotNull() & F.col("y").isNotNull()
    accepted = staged.where(ok).select("line_id", "flag", "text", "x", "y")
    rejected = staged.where(~ok).select(
        "line_id", "line", F.when(F.col("_n") < 4, F.lit("fields")).otherwise(F.lit("number")).alias("reason")
    )
    return accepted, rejected


# --------------------------------------------------------------------------- review lines

LABELS = ("0", "1")


def parse_review_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``line_id, line`` rows into ``line_id, text, label`` and quarantined lines.

    A line is accepted when it has at least two tab-separated fields and the
    second, trimmed of characters up to U+0020, is exactly ``0`` or ``1``.  The
    text is field one as is.  Rejected rows keep ``line_id, line`` unchanged.
    """
    staged = lines.select("line_id", "line", split_fields("line", "\t").alias("_f")).select(
        "line_id", "line", F.size("_f").alias("_n"), F.get("_f", 0).alias("text"), java_trim(F.get("_f", 1)).alias("_label")
    )
    ok = (F.col("_n") >= 2) & F.coalesce(F.col("_label").isin(*LABELS), F.lit(False))
    accepted = staged.where(ok).select("line_id", "text", F.col("_label").cast("int").alias("label"))
    rejected = staged.where(~ok).select("line_id", "line")
    return accepted, rejected


# --------------------------------------------------------------------------- LIBSVM lines

_PAIR_PATTERN = r"^[0-9]+:" + DECIMAL_PATTERN[1:]


def parse_vector_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse LIBSVM ``label index:value ...`` lines.

    Blank and ``#`` comment lines (after trimming) are skipped: neither accepted
    nor rejected.  Accepted rows: ``line_id, label, indices, values`` with
    1-based indices as written.  A bad label, index 0, repeated or falling
    indices, or a missing or non-numeric value rejects the line.

    Each ``index:value`` item is parsed exactly once into a struct; the checks
    then read those structs, and the increasing-index test compares the index
    list with itself shifted by one, so the work per line is linear in its items.
    """
    trimmed = java_trim("line")
    items = F.filter(F.split(trimmed, " ", -1), lambda s: s != F.lit(""))
    staged = lines.select("line_id", "line", trimmed.alias("_t"), items.alias("_items")).where(
        (F.col("_t") != F.lit("")) & ~F.col("_t").startswith("#")
    )
    n_pairs = F.greatest(F.size("_items") - 1, F.lit(0))
    parsed = staged.select(
        "line_id",
        "line",
        finite_double(F.get("_items", 0)).alias("label"),
        F.transform(
            F.slice(F.col("_items"), 2, n_pairs),
            lambda p: F.struct(
                p.rlike(_PAIR_PATTERN).alias("ok"),
                F.substring_index(p, ":", 1).try_cast("int").alias("i"),
                F.substring_index(p, ":", -1).try_cast("double").alias("v"),
            ),
        ).alias("_kv"),
    )
    typed = parsed.select(
        "line_id",
        "line",
        "label",
        F.forall("_kv", lambda x: x["ok"] & (x["i"] >= 1) & (F.abs(x["v"]) < F.lit(float("inf")))).alias("_items_ok"),
        F.transform("_kv", lambda x: x["i"]).alias("indices"),
        F.transform("_kv", lambda x: x["v"]).alias("values"),
    )
    m = F.size("indices")
    increasing = F.forall(
        F.zip_with(F.slice("indices", 1, F.greatest(m - 1, F.lit(0))), F.slice("indices", 2, F.greatest(m - 1, F.lit(0))), lambda a, b: b > a),
        lambda ok: ok,
    )
    ok = F.coalesce(F.col("label").isNotNull() & F.col("_items_ok") & increasing, F.lit(False))
    judged = typed.withColumn("_ok", ok)
    accepted = judged.where("_ok").select("line_id", "label", "indices", "values")
    rejected = judged.where(~F.col("_ok")).select("line_id", "line")
    return accepted, rejected


def skipped_vector_lines(lines: DataFrame) -> DataFrame:
    """Blank and comment lines of a LIBSVM input."""
    trimmed = java_trim("line")
    return lines.where((trimmed == F.lit("")) | trimmed.startswith("#")).select("line_id", "line")


def write_libsvm_lines(vectors: DataFrame, path: str) -> None:
    """Write ``label, indices, values`` rows as LIBSVM text (``label i:v ...``, 1-based indices)."""
    items = F.transform(
        F.arrays_zip("indices", "values"), lambda e: F.concat(e["indices"].cast("string"), F.lit(":"), e["values"].cast("string"))
    )
    line = F.concat_ws(" ", F.col("label").cast("string"), F.array_join(items, " "))
    write_text_lines(vectors.select(F.rtrim(line).alias("line")), path)


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """Scan clean LIBSVM files with Spark's reader: ``label double, features vector``.

    The reader fails on malformed lines; raw feeds go through
    ``parse_vector_lines`` first, and its accepted rows can be written back with
    ``write_libsvm_lines``.
    """
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", str(num_features))
    return reader.load(path)
