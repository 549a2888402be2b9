"""Toxicity by the nearest labelled examples.

Texts are compared by the exact cosine of TF-IDF vectors of all their words.  The
IDF of a word grows with how clearly it is more frequent in toxic examples than in
others, so that the topic of a text does not outweigh its tone; every word counts.
The index keeps the weights of the commonest words in a table and lists the examples
that have each of the others.  Many texts at once are multiplied with the table, and the
few examples that may be among the nearest are compared again in full precision, so the
neighbours are exact.

The neighbours' labels are weighted by nearness and by how many labelled
documents an example stands for; the neighbours themselves are the evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.text_arrays import PUNCTUATION_AND_SPACE, slices, words_of

#: Labelled documents of each class that serve as examples at most, and the length of all their
#: texts together.  A word takes two characters or more, so this bounds the index.
MAX_EXAMPLES, MAX_CHARACTERS = 8_000, 80_000_000
NEIGHBOURS = 15
#: What a word counts that is no more frequent in toxic examples, and how many standard errors
#: its log odds must exceed to count more.
BASE_WEIGHT, ERRORS = 0.1, 2.5
#: Words in the table of weights, texts multiplied with it at once, and what single precision may be off.
_COMMON, _TEXTS, _ROUNDING = 512, 64, 1e-5


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the row of each."""
    words = words_of(pc.utf8_lower(column), PUNCTUATION_AND_SPACE)
    return words.hashes, np.repeat(np.arange(len(column)), np.diff(words.rows))


def _word_lists(texts: pa.Array) -> pa.Array:
    """The distinct words of each text and how often it has them."""
    lists = [pa.array([], pa.list_(pa.struct([("word", pa.int64()), ("n", pa.int32())])))]
    for a, b in slices(texts):
        hashes, rows = _words(texts.slice(a, b - a))
        order = np.lexsort((hashes, rows))
        hashes, rows = hashes[order], rows[order]
        first = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1]))[: len(rows)])
        n = np.diff(np.append(first, len(rows))).astype(np.int32)
        found = pa.StructArray.from_arrays([pa.array(hashes[first].view(np.int64)), pa.array(n)], ["word", "n"])
        starts = np.searchsorted(rows[first], np.arange(b - a + 1)).astype(np.int32)
        lists.append(pa.ListArray.from_arrays(pa.array(starts), found))
    return pa.concat_arrays(lists)


def _ranges(starts: np.ndarray, many: np.ndarray) -> np.ndarray:
    """The ``many[k]`` numbers from ``starts[k]`` on, for one k after the other."""
    return np.repeat(starts - np.cumsum(many) + many, many) + np.arange(many.sum())


class ExampleIndex:
    """Labelled examples: a table of their weights for common words, and for every other word the examples that have it.

    Example ``owner[i]`` has the word ``hashes[i]`` ``counts[i]`` times; owners ascend.
    """

    def __init__(
        self, ids: np.ndarray, toxic: np.ndarray, stands_for: np.ndarray, owner: np.ndarray, hashes: np.ndarray, counts: np.ndarray
    ):
        self.words, word = np.unique(hashes, return_inverse=True)
        self.idf = self._idf(word, toxic[owner] == 1, int((toxic == 1).sum()), len(ids))
        #: Share of toxic documents; the score of a text without any known word.
        self.prior = float((stands_for * toxic).sum() / stands_for.sum()) if len(ids) else 0.0
        weight = (1 + np.log(counts)) * self.idf[word]
        weight /= np.sqrt(np.bincount(owner, weight**2, len(ids)))[owner]
        # Examples with the same heaviest word stand together; of equally near ones the first are taken.
        begin = np.flatnonzero(np.diff(owner, prepend=-1))
        largest = np.zeros(len(ids))
        largest[owner[begin]] = np.maximum.reduceat(weight, begin) if len(begin) else 0
        top = np.flatnonzero(weight == largest[owner])
        heaviest = np.full(len(ids), -1)
        heaviest[owner[top]] = word[top]
        order = np.argsort(heaviest, kind="stable")
        self.ids, self.toxic, self.stands_for = ids[order], toxic[order], stands_for[order]
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        place = place[owner]

        common = np.argsort(-np.bincount(word, minlength=len(self.words)), kind="stable")[:_COMMON]
        self.column = np.full(len(self.words), -1, np.int32)
        self.column[common] = np.arange(len(common))
        self.table = np.zeros((len(ids), len(common)), np.float32)
        column = self.column[word]
        self.table[place[column >= 0], column[column >= 0]] = weight[column >= 0]
        rare = np.flatnonzero(column < 0)
        rare = rare[np.argsort(word[rare], kind="stable")]
        self.first = np.searchsorted(word[rare], np.arange(len(self.words) + 1)).astype(np.int32)
        self.place, self.weight = place[rare].astype(np.int32), weight[rare].astype(np.float32)

    @staticmethod
    def _idf(word: np.ndarray, toxic: np.ndarray, bad_examples: int, examples: int) -> np.ndarray:
        every = np.bincount(word)
        bad = np.bincount(word, toxic, len(every)) + 0.5
        fine = every + 1 - bad
        odds = np.log(bad / (bad_examples + 1 - bad)) - np.log(fine / (examples - bad_examples + 1 - fine))
        evidence = np.maximum(odds - ERRORS * np.sqrt(1 / bad + 1 / fine), 0)
        return (np.log((1 + examples) / (1 + every)) + 1) * (BASE_WEIGHT + evidence)

    def vectors(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Row, words and weights (of length 1) of each text that has any of the index's words."""
        if not len(self.words):
            return
        hashes, row = _words(column)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = self.words[at] == hashes
        keys, counts = np.unique(row[known] * len(self.words) + at[known], return_counts=True)
        row, word = np.divmod(keys, len(self.words))
        weight = (1 + np.log(counts)) * self.idf[word]
        edges = np.flatnonzero(np.diff(row, prepend=-1, append=-1))
        for a, b in zip(edges[:-1], edges[1:]):
            yield int(row[a]), word[a:b], weight[a:b] / np.sqrt((weight[a:b] ** 2).sum())

    def nearest(self, words: np.ndarray, weights: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the ``k`` nearest examples with a cosine above 0, exactly."""
        return next(self.search([(words, weights)], k))

    def search(self, texts: list[tuple[np.ndarray, np.ndarray]], k: int = NEIGHBOURS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``nearest`` for the words and weights of each of several texts."""
        asked = np.zeros((len(texts), self.table.shape[1]), np.float32)
        for row, (words, weights) in zip(asked, texts):
            row[self.column[words][self.column[words] >= 0]] = weights[self.column[words] >= 0]
        for common, (words, weights) in zip(asked @ self.table.T, texts):
            many = self.first[words + 1] - self.first[words]
            at = _ranges(self.first[words], many)
            rare = np.bincount(self.place[at], self.weight[at] * np.repeat(weights, many), len(self.ids))
            rough = common + rare
            # Of 32 examples each the nearest: the k-th of these is no nearer than the k-th of all.
            best = rough[: len(rough) // 32 * 32].reshape(32, -1).max(0)
            limit = np.partition(best, -k)[-k] if len(best) >= k else 0.0
            where = np.flatnonzero(rough >= limit - _ROUNDING)
            column = self.column[words]
            near = rare[where] + (self.table[where[:, None], column[column >= 0]] * weights[column >= 0]).sum(1)
            keep = np.lexsort((where, -near))[:k]
            keep = keep[near[keep] > 0]
            yield where[keep], near[keep]

    def score(self, column: pa.Array) -> tuple[np.ndarray, list[list[int]]]:
        """The weighted share of toxic neighbours of each text, and the neighbours' ids."""
        scores, evidence = np.full(len(column), self.prior), [[] for _ in range(len(column))]
        vectors = self.vectors(column)
        while texts := list(islice(vectors, _TEXTS)):
            for (row, *_), (where, near) in zip(texts, self.search([x[1:] for x in texts])):
                vote = self.stands_for[where] / (1.05 - np.minimum(near, 1))
                if len(where):
                    scores[row] = (vote * self.toxic[where]).sum() / vote.sum()
                    evidence[row] = self.ids[where].tolist()
        return scores, evidence


def build_index(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES, max_characters: int = MAX_CHARACTERS
) -> ExampleIndex:
    """Index examples from ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``.

    At most ``max_examples`` labelled documents of each class are used, chosen by
    a hash of their id, and only the first of these whose texts have ``max_characters``
    together.  Without toxic examples every text scores 0.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    picked = known.where("toxic = 1").orderBy(*order).limit(max_examples).unionAll(
        known.where("toxic = 0").orderBy(*order).limit(max_examples)
    )
    # One example for each text, or the words of a text with many copies would pass for toxic terms.
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(picked), "doc_id")  # at most 2 * max_examples ids
        .groupBy("text")
        .agg(F.min(F.struct("doc_id", "toxic")).alias("first"))
        .select(F.coalesce("text", F.lit("")).alias("text"), "first.*", F.xxhash64("first.doc_id").alias("turn"))
        .persist()
    )
    sizes = examples.select("turn", F.length("text").cast("long").alias("size")).toArrow().sort_by("turn")
    fit = int(np.searchsorted(np.cumsum(sizes["size"].to_numpy()), max_characters, "right"))
    if fit < len(sizes):
        chosen = examples.where(F.col("turn") < sizes["turn"][fit].as_py())
    else:
        chosen = examples
    lists = F.arrow_udf(_word_lists, "array<struct<word: long, n: int>>")
    rows = chosen.select("doc_id", "toxic", lists("text").alias("words")).toArrow().combine_chunks()
    examples.unpersist()
    toxic = rows["toxic"].to_numpy().astype(float)
    words = pc.list_flatten(rows["words"]).combine_chunks()
    owner = np.repeat(np.arange(len(rows)), pc.list_value_length(rows["words"]).to_numpy())
    many = [max(int((toxic == kind).sum()), 1) for kind in (0, 1)]
    stands_for = np.where(toxic == 1, totals.get(1, 0) / many[1], totals.get(0, 0) / many[0])
    hashes, counts = (pc.struct_field(words, k).to_numpy() for k in (0, 1))
    return ExampleIndex(rows["doc_id"].to_numpy(), toxic, stands_for, owner, hashes.view(np.uint64), counts)


def toxicity_udf(spark: SparkSession, index: ExampleIndex):
    """A column function from text to ``struct<score, evidence>``: 0 to 1, and the neighbours' ids.

    A text without any word of the examples, as a null or empty one, scores the
    share of toxic documents among the labelled ones and has no evidence.
    """
    shared = spark.sparkContext.broadcast(index)

    def score(texts: pa.Array) -> pa.Array:
        scores, evidence = [], []
        for a, b in slices(texts):
            near, ids = shared.value.score(texts.slice(a, b - a))
            scores.extend(near.tolist())
            evidence.extend(ids)
        return pa.StructArray.from_arrays(
            [pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.int64()))], names=["score", "evidence"]
        )

    return F.arrow_udf(score, "score double, evidence array<long>")


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of those not held out.

    Documents whose ``crc32(doc_id) % 5`` is 0 are held out of training.  Returns
    ``doc_id, held_out, score, predicted, evidence``; ``predicted`` is 1 from a
    score of 0.5, ``evidence`` lists the labelled documents nearest to the text.
    """
    root, held = tables_dir.rstrip("/"), F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", held.alias("held_out"))
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held)
    score = toxicity_udf(spark, build_index(docs, labels))
    found = docs.select("doc_id", "held_out", score("text").alias("found"))
    return found.select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.evidence"
    )
