"""From raw documents to token files: filter, de-duplicate, decontaminate, mix and encode.

``STAGES`` lists the steps in order.  Each takes the session, the documents that
the step before kept, and the folder of the tables; ``run`` applies all of them,
writing each result to the session's work folder before the next step reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.benchmark_leaks import items_in
from kestrel.llm.components import stored
from kestrel.llm.mixing import copies_to_take, word_count
from kestrel.llm.near_duplicates import near_duplicate_groups
from kestrel.llm.quality import GOOD, learn_ranking, quality_udf
from kestrel.llm.token_files import encode_documents


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text the quality ranking, learned from ``labels``, does not reject."""
    score = quality_udf(spark, learn_ranking(docs, _table(spark, tables_dir, "labels")))
    return docs.where(score(F.col("text")) >= GOOD)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id."""
    groups = near_duplicate_groups(docs.select("doc_id", "text"))
    others = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others.hint("merge"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no item of ``benchmark``."""
    return docs.where(F.size(items_in(F.col("text"), _table(spark, tables_dir, "benchmark"))) == 0)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that every source comes near its share of words."""
    taken = copies_to_take(docs, word_count("text")).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token files of the mix, and from them each document's place, length and checksum."""
    return encode_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = _table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
