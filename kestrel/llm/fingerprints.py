"""Document fingerprints that add up: a homomorphic hash of the multiset of paragraphs.

Each paragraph is hashed to a wide vector, and a text's fingerprint is the sum of
its paragraphs' vectors, so it does not depend on their order, and a paragraph
can be added or taken out by adding or subtracting its vector.

The vector has two parts.  Eight lanes modulo 2**32 hold hashes of the whole
paragraph and tell whether two texts have the same paragraphs.  The other lanes
count, for each of 120 hash bits, the paragraph's phrases that have it set; the
difference of two texts' counts estimates how much of their phrases they share.
Three of these counts are packed in a number, 20 bits apart.

Everything is DataFrame functions.  A phrase is a run of words up to one that
ends in a letter from a fixed set, a full stop or a symbol, so an edit changes only the
phrases it touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kestrel.operators.prefix import quantile_blocks

_EQUAL_HASHES = 4
_COUNT_HASHES = 2
_SPACING = 20
_PHRASE_END = r"(?<=[dghkorzDGHKORZ.%$|])[\x20\x09-\x0D]+"
_LOW_HALF = (1 << 32) - 1
_MASK = 1 | 1 << _SPACING | 1 << 2 * _SPACING


def _paragraph_lanes(paragraph: Column) -> list[Column]:
    hashes = [F.xxhash64(F.lit(k), paragraph) for k in range(_EQUAL_HASHES)]
    return [half for h in hashes for half in (h.bitwiseAND(_LOW_HALF), F.shiftrightunsigned(h, 32))]


def fingerprint_vectors(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and ``vector``: the lanes of each row's text, which must not be null.

    ``keys`` identify a row.  If they include the columns by which the rows are
    already partitioned, nothing is shuffled.
    """
    equal = [f"e{k}" for k in range(2 * _EQUAL_HASHES)]
    paragraphs = texts.select(*keys, F.explode(F.split(text, "\n")).alias("paragraph"))
    # A paragraph is hashed before it is split, so once and not for each of its phrases.
    lanes = [lane.alias(name) for name, lane in zip(equal, _paragraph_lanes(F.col("paragraph")))]
    hashed = paragraphs.select(*keys, *lanes, F.split("paragraph", _PHRASE_END).alias("phrases"))
    phrases = hashed.select(*keys, *equal, F.posexplode("phrases").alias("at", "phrase")).select(
        *keys, "at", *equal, *[F.xxhash64(F.lit(100 + k), F.lower("phrase")).alias(f"h{k}") for k in range(_COUNT_HASHES)]
    )
    whole = [F.sum(F.when(F.col("at") == 0, F.col(name)).otherwise(0)).bitwiseAND(_LOW_HALF) for name in equal]
    counts = [
        F.sum(F.shiftrightunsigned(f"h{k}", bit).bitwiseAND(_MASK)) for k in range(_COUNT_HASHES) for bit in range(_SPACING)
    ]
    return phrases.groupBy(*keys).agg(F.array(*whole, F.count("*"), *counts).alias("vector"))


def to_text(vector: Column) -> Column:
    """A fingerprint as a string of hexadecimal lanes."""
    return F.array_join(F.transform(vector, lambda lane: F.lower(F.hex(lane))), ".")


def likeness(one: Column, other: Column) -> Column:
    """About the share of phrases that two fingerprints have in common, from 0 to 1; 1 if they are equal."""
    first = 2 * _EQUAL_HASHES

    def counts(vector: Column) -> Column:
        total = F.element_at(vector, first + 1)
        packed = F.slice(vector, first + 2, _COUNT_HASHES * _SPACING)
        lanes = F.flatten(F.transform(packed, lambda x: F.array(*[F.shiftrightunsigned(x, _SPACING * k).bitwiseAND((1 << _SPACING) - 1) for k in range(3)])))
        return F.transform(lanes, lambda x: (2 * x - total).cast("double"))

    def squares(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda total, x: total + x * x)

    a, b = counts(one), counts(other)
    apart, size = squares(F.zip_with(a, b, lambda x, y: x - y)), squares(a) + squares(b)
    close = F.greatest(F.lit(0.0), F.least(F.lit(1.0), 1 - apart / F.greatest(size, F.lit(1.0))))
    return F.when(one == other, 1.0).otherwise(close)


def with_next(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text)`` with ``next``, the text of the next lower id; the lowest id is followed by the highest.

    Rows are ordered inside blocks of neighbouring ids.  Each block also gets the
    first row of the block below, so no join and no ordering in one task is
    needed.  The result stays partitioned by ``block``.
    """
    spark = docs.sparkSession
    # Blocks are dealt out by hash; with several for each task, tasks get about as much text each.
    blocks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = quantile_blocks(docs, "doc_id", blocks).select("block", "doc_id", "text", F.lit(0).alias("lent"))
    # One row per block: the highest id of the block below it, or of the highest block.
    below = Window.orderBy("block")
    heads = placed.groupBy("block").agg(F.max("doc_id").alias("head"))
    lent = heads.select(
        "block", F.coalesce(F.lag("head").over(below), F.max("head").over(Window.partitionBy())).alias("doc_id")
    )
    borrowed = docs.join(F.broadcast(lent), "doc_id").select("block", "doc_id", "text", F.lit(1).alias("lent"))
    order = Window.partitionBy("block").orderBy("lent", F.desc("doc_id"), "text")
    return placed.unionAll(borrowed).withColumn("next", F.lead("text").over(order)).where("lent = 0").drop("lent")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of texts, of edited texts, and their likeness.

    The edited text has its last ``floor(n_chars / 2)`` characters replaced by as
    many from the start of the next document's text.  Null texts count as empty;
    rows without an id are left out; rows that share an id are ordered by text.
    """
    texts = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.left("text", F.col("n_chars") - half), F.left("next", half))
    rows = (
        with_next(texts)
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("n_chars", F.length("text"))
        .withColumn("edited", edited)
        .withColumn("edited_sha256", F.sha2("edited", 256))
    )
    keys = ["block", "row", "doc_id", "n_chars", "edited_sha256"]
    kinds = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(c).alias("text")) for k, c in enumerate(("text", "edited", "next"))])
    vectors = fingerprint_vectors(rows.select(*keys, F.explode(kinds).alias("x")).select(*keys, "x.*"), [*keys, "kind"])
    three = vectors.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("kind", "vector"))).alias("v"))
    own, changed, following = (F.col("v")[k] for k in range(3))
    return three.select(
        "doc_id",
        F.col("n_chars").cast("long").alias("n_chars"),
        "edited_sha256",
        to_text(own).alias("fingerprint"),
        to_text(changed).alias("edited_fingerprint"),
        likeness(own, changed).alias("near_edited"),
        likeness(own, following).alias("near_next"),
    )


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts; see ``fingerprint_edits``."""
    return fingerprint_edits(spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet"))
