"""Near-duplicate documents by MinHash, odd sketches and full comparison.

1. Every text becomes its set of word shingles, and the set a MinHash signature.
   Texts with equal sets are settled at once: only the smallest id of each goes on.
2. Signatures are cut into bands.  Documents that agree in a band are linked to
   the smallest id there, which gathers all possible partners into neighbourhoods
   with as many links as documents.
3. Inside a neighbourhood the signatures' odd sketches (bitmaps in which every
   sample flips one bit) are compared: the bits in which two sketches differ give
   the similarity closely if it is high.  Pairs that may reach the threshold are
   confirmed on the full sets, unless other links already connect them.
4. The confirmed links give the groups.

A large neighbourhood is cut into blocks of documents; every pair of blocks is
compared in a task of its own, so no task has to hold the neighbourhood.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.components import connected_components, stored
from kestrel.llm.text_arrays import mix, shingles_of, slices, words_of

SAMPLES = 256
SKETCH_BITS = 1_024
#: Documents of a neighbourhood that are compared at a time.
BLOCK = 1_000
_MULTIPLIERS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
_ADDENDS = mix(np.arange(1_001, SAMPLES + 1_001, dtype=np.uint64)).astype(np.uint32)
_SIGNED = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"


def band_rows(threshold: float, samples: int = SAMPLES, miss: float = 1e-4) -> int:
    """Samples in a band, as many as leave a pair at the threshold in no common band with a chance of ``miss``."""
    return max([1] + [r for r in range(1, 33) if (1 - threshold**r) ** (samples // r) <= miss])


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of the set under each of ``SAMPLES`` hash functions."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full(SAMPLES, 0xFFFFFFFF, np.uint32)
    for k in range(0, len(low), 4_096):
        np.minimum(out, (low[k : k + 4_096, None] * _MULTIPLIERS + _ADDENDS).min(0), out=out)
    return out


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """A bitmap in which every sample of a signature flips one bit."""
    places = mix(samples.astype(np.uint64) << np.uint64(16) | np.arange(SAMPLES, dtype=np.uint64)) % np.uint64(SKETCH_BITS)
    return np.packbits(np.bincount(places.astype(np.int64), minlength=SKETCH_BITS) & 1)


def estimate(different: np.ndarray) -> np.ndarray:
    """Similarity of two sets from the number of bits in which their odd sketches differ."""
    share = np.minimum(2 * different / SKETCH_BITS, 0.999)
    return 1 + SKETCH_BITS / (4 * SAMPLES) * np.log(1 - share)


def _sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    for a, b in slices(column):
        hashes, rows = shingles_of(words_of(column.slice(a, b - a)), size)
        for start, stop in zip(rows[:-1], rows[1:]):
            yield np.unique(hashes[start:stop])


def _sign(size: int, rows: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salts = mix(np.arange(SAMPLES // rows, dtype=np.uint64) + np.uint64(77))
        for batch in batches:
            out = []
            for doc_id, shingles in zip(batch.column("doc_id").to_pylist(), _sets(batch.column("text"), size)):
                bands = []
                if len(shingles):
                    samples = signature(shingles)
                    band = samples[: len(salts) * rows].reshape(-1, rows).astype(np.uint64)
                    value = salts.copy()
                    for k in range(rows):
                        value = mix(value * np.uint64(0x9E3779B97F4A7C15) + band[:, k])
                    bands = value.view(np.int64)
                sums = np.array([shingles.sum(), mix(shingles).sum()], np.uint64).view(np.int64)
                out.append((doc_id, len(shingles), int(sums[0]), int(sums[1]), bands))
            if out:
                kinds = [pa.int64()] * 4 + [pa.list_(pa.int64())]
                names = ["doc_id", "n_shingles", "set_a", "set_b", "bands"]
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*out), kinds)], names)

    return sign


def compare(ids: np.ndarray, sides: np.ndarray, sets: list[np.ndarray], threshold: float) -> list[tuple[int, int]]:
    """Links that connect all documents that similar pairs connect, each pair confirmed on its sets.

    With two sides, only pairs across them are compared.
    """
    group, links = np.arange(len(ids)), []
    sizes = np.array([len(s) for s in sets])
    words = np.stack([odd_sketch(signature(s)) for s in sets]).view(np.uint64)
    two = len(np.unique(sides)) == 2
    for i in range(1, len(ids)):
        near = estimate(np.bitwise_count(words[:i] ^ words[i]).sum(1, dtype=np.int64))
        # The sketch is off by less than 0.12 but for one pair in some ten thousand.
        may = (near >= threshold - 0.12) & (np.minimum(sizes[:i], sizes[i]) >= threshold * np.maximum(sizes[:i], sizes[i]) - 1e-9)
        if two:
            may &= sides[:i] != sides[i]
        rest = np.flatnonzero(may & (group[:i] != group[i]))
        for j in rest[np.argsort(-near[rest], kind="stable")]:
            if group[i] == group[j]:
                continue
            both = len(sets[i]) + len(sets[j])
            joined = np.concatenate([sets[i], sets[j]])
            joined.sort()
            common = int((joined[1:] == joined[:-1]).sum())
            if common >= threshold * (both - common) - 1e-9:
                links.append((int(ids[i]), int(ids[j])))
                group[group == group[i]] = group[j]
    return links


def _confirm(size: int, threshold: float):
    def confirm(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        sets = list(_sets(pa.concat_arrays(table["text"].chunks), size))
        links = compare(table["node"].to_numpy(), table["side"].to_numpy(), sets, threshold)
        return pa.table({"a": pa.array([x[0] for x in links], pa.int64()), "b": pa.array([x[1] for x in links], pa.int64())})

    return confirm


def near_duplicate_groups(docs: DataFrame, shingle: int = 5, threshold: float = 0.8) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``threshold``.

    ``docs(doc_id, text)``; other columns are ignored, and rows without an id are
    left out.  Returns ``doc_id, n_shingles, component_id``, one row per row of
    ``docs``.  Words lie between spaces and the control characters from tab to
    carriage return, A-Z counts as a-z.  A text with fewer than ``shingle`` words
    is one shingle; a text without words is linked with nothing.  Rows that share
    an id count as one document that has the links of each.
    """
    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    signed = stored(rows.mapInArrow(_sign(shingle, band_rows(threshold)), _SIGNED), "signatures")
    filled = signed.where("n_shingles > 0")
    copies = filled.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node"))
    firsts = stored(
        filled.join(copies, ["set_a", "set_b"]).where("doc_id = node").select("node", "bands"),
        "distinct-texts",
    )
    banded = firsts.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    possible = banded.join(shared, "band").where("node != first").select(F.col("node").alias("a"), F.col("first").alias("b"))
    places = connected_components(possible).withColumnRenamed("component", "place")
    sizes = places.groupBy("place").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    blocks = F.col("blocks")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    # A document meets every block of its neighbourhood once: pair (low, high) is one task.
    pairs = F.transform(
        F.sequence(F.lit(0), blocks - 1),
        lambda other: F.struct(F.least(other, own).alias("low"), F.greatest(other, own).alias("high")),
    )
    members = places.join(sizes, "place").select("node", "place", own.alias("side"), F.explode(pairs).alias("pair"))
    confirmed = (
        rows.withColumnRenamed("doc_id", "node")
        .join(members.hint("merge"), "node")  # the same plan at every size
        .select("node", "place", "side", "pair", "text")
        .groupBy("place", "pair")
        .applyInArrow(_confirm(shingle, threshold), "a long, b long")
    )
    same = filled.join(copies, ["set_a", "set_b"]).where("doc_id != node").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    groups = connected_components(confirmed.unionAll(same)).withColumnRenamed("node", "doc_id")
    return signed.join(groups, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 of 100 three-word shingles, and the one of each that stays.

    Returns ``doc_id, n_shingles, component_id, kept``.
    """
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    return near_duplicate_groups(docs, shingle=3, threshold=0.85).withColumn("kept", F.col("doc_id") == F.col("component_id"))
