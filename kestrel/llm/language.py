"""Language identification by prediction by partial matching (PPM) over bytes.

Every language gets a context tree of the last three, two, one and zero bytes.
A byte that a context has seen costs ``-log2(n / (total + distinct))`` bits; any
other byte first costs the context's escape, ``distinct / (total + distinct)``,
and is then coded by the next shorter context among the bytes not yet ruled out,
so the probabilities of each context sum to one.  The statistics are frozen
after training.  A text belongs to the language that codes it in the fewest bits.

Counting covers every training text.  What is kept per language is bounded:
about ``max_contexts`` of the most frequent three-byte contexts; a rarer one is
coded by its last two bytes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kestrel.llm.text_arrays import byte_view, slices

MAX_CONTEXTS = 16_384
_PAD = 3
_SHARES = 64
_GRAMS = "lang string, gram long, n long"
_trees: dict[str, ContextTrees] = {}


def _padded(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased text bytes with three zero bytes before each row; where each row starts and ends."""
    data, offsets = byte_view(pc.utf8_lower(column))
    rows = np.arange(len(offsets) - 1)
    starts, ends = offsets[:-1] + _PAD * (rows + 1), offsets[1:] + _PAD * (rows + 1)
    out = np.zeros(len(data) + _PAD * len(rows), np.uint8)
    inside = np.ones(len(out), bool)
    for k in range(1, _PAD + 1):
        inside[starts - k] = False
    out[inside] = data
    return out, starts, ends


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each byte with its three predecessors, by language, summed over the task."""
    found: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        text, lang = batch.column("text"), batch.column("lang")
        for start, stop in slices(text):
            part, names = text.slice(start, stop - start), lang.slice(start, stop - start)
            for name in pc.unique(names).to_pylist():
                data, starts, _ = _padded(part.filter(pc.equal(names, name)))
                wide = data.astype(np.uint32)
                grams = wide[3:] | wide[2:-1] << 8 | wide[1:-2] << 16 | wide[:-3] << 24
                real = np.ones(len(data), bool)
                for k in range(1, _PAD + 1):
                    real[starts - k] = False
                keys, counts = np.unique(grams[real[3:]], return_counts=True)
                if name in found:
                    keys = np.concatenate([found[name][0], keys])
                    counts = np.concatenate([found[name][1], counts])
                    keys, at = np.unique(keys, return_inverse=True)
                    counts = np.bincount(at, counts).astype(np.int64)
                found[name] = keys, counts
    for name, (keys, counts) in found.items():
        for k in range(0, len(keys), 50_000):
            n = len(keys[k : k + 50_000])
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * n), pa.array(keys[k : k + n].astype(np.int64)), pa.array(counts[k : k + n])],
                ["lang", "gram", "n"],
            )


def train_context_counts(labelled: DataFrame, max_contexts: int = MAX_CONTEXTS) -> dict[str, tuple]:
    """Byte statistics per language from the columns ``text`` and ``lang``.

    Rows without a text or a language are left out.  The result maps each
    language to its four-byte sequences and their counts; it holds at most
    ``max_contexts`` three-byte contexts and one merged row for each pair of
    bytes and successor besides, whatever the number of training texts.
    """
    counts = (
        labelled.where("text is not null and lang is not null")
        .select("text", "lang")
        .mapInArrow(_count_grams, _GRAMS)
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("context", F.shiftright("gram", 8))
    )
    # Each of _SHARES groups of contexts keeps its most frequent ones, so no task ranks a whole language.
    ranks = Window.partitionBy("lang", F.pmod(F.xxhash64("context"), F.lit(_SHARES))).orderBy(F.desc("seen"), "context")
    kept = (
        counts.groupBy("lang", "context")
        .agg(F.sum("n").alias("seen"))
        .withColumn("place", F.row_number().over(ranks))
        .where(F.col("place") <= max(1, max_contexts // _SHARES))
        .select("lang", "context", F.lit(True).alias("deep"))
    )
    # The oldest byte of a context that is not kept is replaced by 255, which UTF-8 never holds.
    rows = (
        counts.join(kept, ["lang", "context"], "left")
        .withColumn(
            "gram",
            F.when(F.col("deep"), F.col("gram")).otherwise(
                F.col("gram").bitwiseAND(0xFFFFFF).bitwiseOR(F.lit(0xFF000000))
            ),
        )
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    model = {}
    for name in sorted(pc.unique(rows["lang"]).to_pylist()):
        own = rows.filter(pc.equal(rows["lang"], name))
        model[name] = own["gram"].to_numpy().astype(np.uint32), own["n"].to_numpy()
    return model


class ContextTrees:
    """Code lengths in bits of every byte after every kept context, for each language."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        self.languages = list(counts)
        used = np.unique(np.concatenate([np.unique(g & 255) for g, _ in counts.values()]).astype(np.int64))
        #: Bytes seen in training have classes 0 to size - 2; the last class holds all others.
        self.size = len(used) + 1
        self.classes = np.full(256, self.size - 1, np.int32)
        self.classes[used] = np.arange(len(used))
        self.pad = int(self.classes[0])
        self.trees = [self._tree(*counts[name]) for name in self.languages]

    def _tree(self, grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size, unseen = self.size, 256 - (self.size - 1)
        wide = grams.astype(np.int64)
        symbol = self.classes[wide & 255].astype(np.int64)
        last, middle, oldest = (self.classes[(wide >> k) & 255].astype(np.int64) for k in (8, 16, 24))
        deep = (wide >> 24) != 255
        shorter = np.full((1, size), 1 / 256)
        shorter[0, -1] = unseen / 256
        levels, tables, below = [], [], None
        for order, context in enumerate((np.zeros_like(last), last, middle * size + last, (oldest * size + middle) * size + last)):
            pick = deep if order == 3 else np.ones(len(wide), bool)
            names, row = np.unique(context[pick], return_inverse=True)
            seen = np.bincount(row * size + symbol[pick], counts[pick], len(names) * size).reshape(-1, size)
            if order:
                at = np.searchsorted(below, names % size ** (order - 1))
                shorter = tables[-1][at]
            total, kinds = seen.sum(1, keepdims=True), (seen > 0).sum(1, keepdims=True)
            rest = np.where(seen > 0, 0, shorter)
            left = rest.sum(1, keepdims=True)
            escape = np.where(left > 0, kinds, 0)
            table = seen / (total + escape) + rest * (escape / (total + escape)) / np.where(left > 0, left, 1)
            levels.append(names)
            tables.append(table)
            below = names
        # The deepest kept context of each three bytes, as a row of all tables together.
        state = np.zeros((size, size, size), np.int32)
        first = np.cumsum([0] + [len(t) for t in tables])
        a = levels[1]
        state[:, :, a] = first[1] + np.arange(len(a))
        b = levels[2]
        state[:, b // size, b % size] = first[2] + np.arange(len(b))
        state.reshape(-1)[levels[3]] = first[3] + np.arange(len(levels[3]))
        bits = -np.log2(np.concatenate(tables))
        bits[:, -1] += np.log2(unseen)  # bytes of the last class are equally likely
        return state.reshape(-1), bits.astype(np.float32).reshape(-1)

    def bits(self, column: pa.Array) -> np.ndarray:
        """Code length of each row (rows down, languages across)."""
        out = np.zeros((len(column), len(self.languages)))
        data, starts, ends = _padded(column)
        filled = starts < ends
        if not filled.any():
            return out
        kinds = self.classes[data]
        context = (kinds[:-3] * self.size + kinds[1:-2]) * self.size + kinds[2:-1]
        edges = np.stack([starts[filled], ends[filled]], 1).reshape(-1) - _PAD
        for k, (state, bits) in enumerate(self.trees):
            cost = np.append(bits[state[context] * self.size + kinds[3:]], np.float32(0))
            out[filled, k] = np.add.reduceat(cost, edges, dtype=np.float64)[::2]
        return out


def _trees_of(key: str, counts: Broadcast) -> ContextTrees:
    """The trees, built once in each process."""
    if key not in _trees:
        _trees.clear()
        _trees[key] = ContextTrees(counts.value)
    return _trees[key]


def language_udf(spark: SparkSession, counts: dict[str, tuple]):
    """A column function from text to ``struct<lang_pred, score>``.

    ``score`` is the share of the best language in the probabilities that all
    languages give the text.  A text that is null or has no letter, and any text
    when nothing was learned, gets ``und`` and 0.
    """
    shared, key = spark.sparkContext.broadcast(counts), uuid.uuid4().hex

    def predict(texts: pa.Array, lettered: pa.Array) -> pa.Array:
        if not shared.value:
            names, scores = ["und"] * len(texts), np.zeros(len(texts))
        else:
            trees = _trees_of(key, shared)
            cost = np.concatenate(
                [trees.bits(texts.slice(a, b - a)) for a, b in slices(texts)] or [np.zeros((0, len(trees.languages)))]
            )
            best = cost.argmin(1) if len(cost) else np.zeros(0, int)
            scores = 1 / np.exp2(np.maximum(cost.min(1, keepdims=True) - cost, -1000)).sum(1) if len(cost) else np.zeros(0)
            known = lettered.to_numpy(zero_copy_only=False).astype(bool)
            names = np.where(known, np.array(trees.languages, object)[best], "und")
            scores = np.where(known, scores, 0.0)
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["lang_pred", "score"]
        )

    call = F.arrow_udf(predict, "lang_pred string, score double")
    return lambda text: call(text, F.coalesce(F.rlike(text, F.lit(r"\p{L}")), F.lit(False)))


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the texts that are not held out.

    Documents whose ``crc32(doc_id) % 3`` is 1 are held out of training.  Returns
    ``doc_id, held_out, lang_pred, score``, one row per row of ``documents``.
    """
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    )
    identify = language_udf(spark, train_context_counts(docs.where("not held_out").select("text", "lang")))
    found = docs.select("doc_id", "held_out", identify(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
