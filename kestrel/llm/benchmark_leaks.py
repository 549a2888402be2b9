"""Finds test items inside long documents by MinHash containment.

Items are grouped by their number of shingles.  Each group has its own number of
MinHash samples per item (the shingles with the smallest hashes) and its own
number of samples that a document must hold: a document with the wanted share of
an item's shingles holds fewer with a probability of at most one in a million.
Every document that passes is then checked against all shingles of the item.
Items shorter than a shingle are compared with shingles of their own length.

Items are broadcast in blocks of bounded size; every block meets all documents.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.text_arrays import PUNCTUATION_AND_SPACE, Words, shingles_of, slices, words_of

SHINGLE = 5
THRESHOLD = 0.8
#: Items broadcast at a time.
BLOCK = 50_000
_HITS = "array<struct<item_id: long, containment: double>>"


def samples_needed(samples: int, threshold: float, miss: float = 1e-6) -> int:
    """The most of ``samples`` that can be asked for while missing at most a share ``miss``."""
    below = 0.0
    for hits in range(samples + 1):
        below += math.comb(samples, hits) * threshold**hits * (1 - threshold) ** (samples - hits)
        if below > miss:
            return max(1, hits)
    return samples


def _words(column: pa.Array) -> Words:
    return words_of(pc.utf8_lower(column), PUNCTUATION_AND_SPACE)


class ItemIndex:
    """MinHash samples and all shingles of a block of items."""

    def __init__(self, ids: list[int], texts: list[str], size: int = SHINGLE, threshold: float = THRESHOLD):
        self.size, self.threshold = size, threshold
        words = _words(pa.array(texts, pa.string()))
        lengths = np.diff(words.rows)
        hashes, rows = shingles_of(words, size)
        sets = [np.unique(hashes[a:b]) for a, b in zip(rows[:-1], rows[1:])]
        kept = np.flatnonzero(lengths >= size)
        self.shorter = []
        for length in range(1, size):
            if len(own := np.flatnonzero(lengths == length)):
                self.shorter.append(ItemIndex([ids[k] for k in own], [texts[k] for k in own], length, threshold))
        self.ids, self.sets = [ids[k] for k in kept], [sets[k] for k in kept]
        self.needed = np.ones(len(kept), np.int64)
        samples = []
        for k, shingles in enumerate(self.sets):
            if len(shingles) <= 16:  # all of them: the need is exact
                samples.append(shingles)
                self.needed[k] = math.ceil(threshold * len(shingles) - 1e-9)
            else:
                group = (len(shingles) - 1).bit_length() - 4
                samples.append(shingles[: min(16 + 4 * group, 48)])
                self.needed[k] = samples_needed(len(samples[-1]), threshold)
        every = np.concatenate([*samples, np.zeros(0, np.uint64)])
        owner = np.repeat(np.arange(len(samples)), [len(s) for s in samples])
        order = np.argsort(every, kind="stable")
        self.samples, self.owner = every[order], owner[order]
        self.quick = np.zeros(1 << 20, bool)
        self.quick[self.samples >> np.uint64(44)] = True

    def find(self, column: pa.Array) -> list[list[tuple[int, float]]]:
        """For each text, the items it contains and the share of their shingles found."""
        return self._find(_words(column))

    def _find(self, words: Words) -> list[list[tuple[int, float]]]:
        found: list[list[tuple[int, float]]] = [[] for _ in range(len(words.rows) - 1)]
        for index in self.shorter:
            for hits, more in zip(found, index._find(words)):
                hits += more
        if not self.ids:
            return found
        hashes, rows = shingles_of(words, self.size)
        maybe = np.flatnonzero(self.quick[hashes >> np.uint64(44)])
        first = np.searchsorted(self.samples, hashes[maybe], "left")
        many = np.searchsorted(self.samples, hashes[maybe], "right") - first
        sample = np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())
        row = np.repeat(np.searchsorted(rows, maybe, "right") - 1, many)
        pairs = np.unique(row * max(1, len(self.samples)) + sample)
        row, sample = np.divmod(pairs, max(1, len(self.samples)))
        pairs, hits = np.unique(row * max(1, len(self.ids)) + self.owner[sample], return_counts=True)
        row, item = np.divmod(pairs, max(1, len(self.ids)))
        good = hits >= self.needed[item]
        for r, k in zip(row[good], item[good]):
            share = float(np.isin(self.sets[k], hashes[rows[r] : rows[r + 1]]).mean())
            if share >= self.threshold - 1e-9:
                found[r].append((self.ids[k], share))
        return found


def _find_udf(shared: Broadcast):
    def find(texts: pa.Array) -> pa.Array:
        hits = [x for a, b in slices(texts) for x in shared.value.find(texts.slice(a, b - a))]
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())]))
        return pa.array([[{"item_id": i, "containment": c} for i, c in x] for x in hits], kind)

    return F.arrow_udf(find, _HITS)


def items_in(text: Column | str, items: DataFrame, size: int = SHINGLE, threshold: float = THRESHOLD, block: int = BLOCK) -> Column:
    """The items of ``items(item_id, text)`` that a text contains: ``array<struct<item_id, containment>>``.

    An item counts if the text has at least ``threshold`` of its distinct shingles
    of ``size`` words; case and punctuation don't matter.  An item with fewer words
    counts if the text has it as a whole.  Null and empty texts contain nothing,
    and null or empty items are in nothing.
    """
    spark = items.sparkSession
    real = items.where("item_id is not null and text is not null").select("item_id", "text")
    blocks = -(-real.count() // block)
    found = []
    for k in range(blocks):
        rows = real.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k).toArrow()
        shared = spark.sparkContext.broadcast(ItemIndex(rows["item_id"].to_pylist(), rows["text"].to_pylist(), size, threshold))

        found.append(_find_udf(shared)(text))
    return F.concat(*found) if found else F.array().cast(_HITS)


def find_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain items of ``benchmark``: ``doc_id, item_id, containment``."""
    root = tables_dir.rstrip("/")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    hits = items_in(F.col("text"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return docs.select("doc_id", F.explode(hits).alias("hit")).select("doc_id", "hit.item_id", "hit.containment")
