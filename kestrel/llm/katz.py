"""Scoring texts with a Katz back-off model of word pairs.

A token is a word or the end of a text.  Counts seen up to five times are
discounted by Good-Turing; what that frees in a context is spread over the words
never seen in it by their own probability:

    P(w | v) = d(n) * n / (count(v) + 1)     if the pair v w was seen
             = weight(v) * P(w)              otherwise

with ``weight(v)`` such that the probabilities after ``v`` sum to one.  All words
that training never saw are one event.

Every word and pair of the training texts is counted and stays in tables.  The most
frequent ones, up to a fixed number, are also broadcast, which saves joins but changes
no score.  A text's score is what its frequent words and pairs give by themselves,
summed up where the text is read, plus a correction for every rarer pair, word and
context.  The pairs lie in buckets by key, so only the texts' side of their join is
shuffled; the corrections of rare words and contexts join along the same keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.components import stored, stored_in_buckets
from kestrel.llm.text_arrays import slices, words_of

#: Words and pairs that are broadcast at most (32 and 16 MB); rarer ones are joined.
WORDS, PAIRS = 1 << 20, 1 << 20
_DISCOUNTED = 5
_END = np.uint64(0x5EED0E4D)
_FLUSH = 3_000_000
_LOWEST = -(2**63)
#: From here on, keys of rows without a correction.
_NOTHING = 2**62


def discounts(kinds: dict[int, int]) -> np.ndarray:
    """Good-Turing factors for counts 0 to 5, from how many things were seen how often.

    Where too few things were seen for an estimate between 0 and 1, half an
    occurrence is taken off instead.
    """
    n = [float(kinds.get(r, 0)) for r in range(_DISCOUNTED + 2)]
    top = (_DISCOUNTED + 1) * n[_DISCOUNTED + 1] / n[1] if n[1] else 1.0
    out = np.ones(_DISCOUNTED + 1)
    for r in range(1, _DISCOUNTED + 1):
        factor = ((r + 1) * n[r + 1] / (r * n[r]) - top) / (1 - top) if n[r] and top < 1 else 0.0
        out[r] = factor if 0 < factor < 1 else 1 - 0.5 / r
    return out


def _discounted(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return counts * np.where(counts <= _DISCOUNTED, factors[np.minimum(counts, _DISCOUNTED)], 1.0)


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, each row's end included, and the row of each."""
    words = words_of(column)
    return np.insert(words.hashes, words.rows[1:], _END), np.repeat(np.arange(len(column)), np.diff(words.rows) + 1)


def _codes(frequent: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's place among the frequent ones, or a hash below zero, and that of the token before it.

    Before a text comes the place after all frequent tokens.
    """
    at = np.minimum(np.searchsorted(frequent, tokens), len(frequent) - 1)
    code = np.where(frequent[at] == tokens, at, -(tokens >> np.uint64(1)).astype(np.int64) - 1)
    before = np.concatenate([[len(frequent)], code[:-1]])
    before[1:][tokens[:-1] == _END] = len(frequent)
    return code, before


def _pair_keys(before: np.ndarray, word: np.ndarray, size: int) -> np.ndarray:
    """One number for two codes: exact for two frequent tokens, otherwise a hash below zero."""
    bits = before.view(np.uint64)
    turned = ((bits << np.uint64(21)) | (bits >> np.uint64(43))).view(np.int64)
    return np.where((before >= 0) & (word >= 0), before * (size + 2) + word, (turned ^ word) | _LOWEST)


def _pair_key(before: Column, word: Column, size: int) -> Column:
    """``_pair_keys`` of columns."""
    turned = F.shiftleft(before, 21).bitwiseOR(F.shiftrightunsigned(before, 43))
    hashed = turned.bitwiseXOR(word).bitwiseOR(F.lit(_LOWEST))
    return F.when((before >= 0) & (word >= 0), before * (size + 2) + word).otherwise(hashed)


def _count(columns_of: Callable[[pa.Array], list[np.ndarray]], names: list[str]):
    """Counts of the distinct rows in all texts of a task, summed up before they are shuffled.

    The first column tells the rows apart; the others follow from it.
    """

    def summed(columns: list[np.ndarray], times: np.ndarray | None = None) -> list[np.ndarray]:
        _, first, at = np.unique(columns[0], return_index=True, return_inverse=True)
        return [*(x[first] for x in columns), np.bincount(at, times).astype(np.int64)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[list[np.ndarray]] = []

        def flush() -> Iterator[pa.RecordBatch]:
            *columns, times = (np.concatenate(x) for x in zip(*kept))
            kept.clear()
            rows = summed(columns, times)
            for k in range(0, len(rows[0]), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(x[k : k + 100_000]) for x in rows], [*names, "n"])

        for batch in batches:
            for a, b in slices(batch.column("text")):
                kept.append(summed(columns_of(batch.column("text").slice(a, b - a))))
                if sum(len(x[0]) for x in kept) > _FLUSH:
                    yield from flush()
        if kept:
            yield from flush()

    return count


def _counted(texts: DataFrame, columns_of: Callable[[pa.Array], list[np.ndarray]], *more: str) -> DataFrame:
    """How often each ``key`` occurs in the texts, with the columns that follow from it."""
    names = ["key", *more]
    schema = ", ".join(f"{x} long" for x in [*names, "n"])
    found = texts.select("text").mapInArrow(_count(columns_of, names), schema)
    return found.groupBy("key").agg(*(F.max(x).alias(x) for x in more), F.sum("n").alias("n"))


def _with_codes(
    table: DataFrame, column: str, known: dict[str, Callable[[np.ndarray], np.ndarray]], rarer: DataFrame
) -> DataFrame:
    """``table`` with what is known about the codes in a column: by place for frequent tokens, by a join for others."""

    def values_of(look_up: Callable[[np.ndarray], np.ndarray]) -> Column:
        return F.arrow_udf(lambda codes: pa.array(look_up(codes.to_numpy(zero_copy_only=False)), pa.float64()), "double")(column)

    common = table.where(F.col(column) >= 0).withColumns({name: values_of(look_up) for name, look_up in known.items()})
    return common.unionByName(table.where(F.col(column) < 0).join(rarer.hint("merge"), column))


def _kinds(counts: DataFrame) -> dict[int, int]:
    return {r[0]: r[1] for r in counts.where(F.col("n") <= _DISCOUNTED + 1).groupBy("n").agg(F.count("*")).collect()}


def _least_count(counts: DataFrame, limit: int) -> int:
    """A count that no more than ``limit`` rows reach, found from the numbers of rows with about equal counts."""
    size = F.floor(16 * F.log2("n"))
    least, rows = 2**62, 0
    for _, low, more in sorted(counts.groupBy(size).agg(F.min("n"), F.count("*")).collect(), reverse=True):
        rows += more
        if rows > limit:
            break
        least = low
    return least


def _drop_finished_shuffles(spark: SparkSession) -> None:
    """Spark deletes the files of a finished shuffle once the JVM has collected the plan that used it."""
    spark.sparkContext._jvm.System.gc()


def score_texts(docs: DataFrame, training: DataFrame, words_limit: int = WORDS, pairs_limit: int = PAIRS) -> DataFrame:
    """Log10 probabilities of ``docs(doc_id, text)`` under a model of ``training(text)``.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``;
    ``base_score`` is that of single tokens with one added to every count.  Null
    texts count as empty, which is one end.  Rows that share an id are added up.
    Without training texts every token is the unseen event, at no cost.
    """
    spark = docs.sparkSession
    words = stored(_counted(training, lambda text: [_tokens(text)[0].view(np.int64)]), "word-counts")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    factors = discounts(_kinds(words))
    low = [F.when(F.col("n") == r, float(factors[r])) for r in range(1, _DISCOUNTED + 1)]
    worth = F.col("n") * F.coalesce(*low, F.lit(1.0)) / max(total, 1)
    seen = words.agg(F.coalesce(F.sum(worth), F.lit(0.0))).first()[0]
    # Something is always left for the unseen event, even if no word was seen just once.
    scale = min(1.0, total / (total + 1) / seen) if seen else 1.0
    unseen = float(np.log10(1 - seen * scale)) if total else 0.0

    is_frequent = (F.col("n") >= _least_count(words, words_limit)) | (F.col("key") == int(_END))
    rows = words.where(is_frequent).toArrow()
    hashes, counts = rows["key"].to_numpy().view(np.uint64), rows["n"].to_numpy()
    if not len(hashes):
        hashes, counts = np.array([_END]), np.array([0])
    order = np.argsort(hashes)
    frequent, counts = hashes[order], counts[order]
    single = np.where(counts > 0, np.log10(np.maximum(_discounted(counts, factors) * scale / max(total, 1), 1e-300)), unseen)
    # Every token but an end has one after it, and every text has a first token.
    counts = np.append(counts, counts[frequent == _END])
    size, tokens = len(frequent), spark.sparkContext.broadcast((frequent, single))

    def pairs_of(text: pa.Array) -> list[np.ndarray]:
        word, before = _codes(tokens.value[0], _tokens(text)[0])
        keys = _pair_keys(before, word, size)
        # The key of two frequent tokens says which they are.
        return [keys, np.where(keys >= 0, 0, before), np.where(keys >= 0, 0, word)]

    pairs = stored_in_buckets(_counted(training, pairs_of, "before", "word"), "key", "pair-counts")
    _drop_finished_shuffles(spark)
    pair_factors = discounts(_kinds(pairs))
    low = [F.when(F.col("n") == r, float(pair_factors[r])) for r in range(1, _DISCOUNTED + 1)]
    rarer = words.where(~is_frequent).select(
        (-F.shiftrightunsigned("key", 1) - 1).alias("word"), F.log10(worth * scale).alias("single"), "n"
    )
    both_frequent = F.col("key") >= 0
    worths = pairs.select(
        F.when(both_frequent, F.expr(f"key div {size + 2}")).otherwise(F.col("before")).alias("before"),
        F.when(both_frequent, F.col("key") % (size + 2)).otherwise(F.col("word")).alias("word"),
        "n",
        (F.col("n") * F.coalesce(*low, F.lit(1.0))).alias("worth"),
    )
    single_of = {"single": lambda words: tokens.value[1][words]}
    likely = _with_codes(worths, "word", single_of, rarer.drop("n"))
    left = 1 - F.sum("worth") / (F.sum("n") + 1)
    open_ = 1 - F.sum(F.pow(F.lit(10.0), "single"))
    weight = F.log10(F.greatest(left, F.lit(1e-12)) / F.greatest(open_, F.lit(1e-12)))
    contexts = stored(likely.groupBy("before").agg((F.sum("n") + 1).alias("count"), weight.alias("weight")), "contexts")
    _drop_finished_shuffles(spark)
    rarer_contexts = contexts.where("before < 0")
    rows = contexts.where("before >= 0").toArrow()
    weights = np.zeros(size + 1)
    weights[rows["before"].to_numpy()] = rows["weight"].to_numpy()

    def gain(keys: np.ndarray, n: np.ndarray, single: np.ndarray, counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """What having seen a pair of frequent tokens ``n`` times adds to the score without it."""
        before, word = np.divmod(keys, size + 2)
        return np.log10(_discounted(n, pair_factors) / (counts[before] + 1)) - weights[before] - single[word]

    least = _least_count(pairs, pairs_limit)
    often = pairs.where(both_frequent & (F.col("n") >= least)).select("key", "n").toArrow().sort_by("key")
    keys, n = often["key"].to_numpy(), often["n"].to_numpy()
    often_keys, often_more = np.append(keys, 2**63 - 1), np.append(gain(keys, n, single, counts, weights), 0.0)
    tables = spark.sparkContext.broadcast((counts, weights, often_keys, often_more))

    def correction(before: Column, word: Column, more: Column, base: Column = F.lit(0.0), known: int = 0) -> list[Column]:
        key = _pair_key(before.cast("long"), word.cast("long"), size)
        return [key.alias("key"), more.alias("more"), base.alias("more_base"), F.lit(known).alias("more_known")]

    before, word, any_token = F.col("before"), F.col("word"), F.lit(size + 1)
    more = F.log10(F.col("worth") / F.col("count")) - F.col("weight") - F.col("single")
    of_rare = _with_codes(worths.where("before < 0 or word < 0"), "word", single_of, rarer.drop("n"))
    context_of = {"weight": lambda words: tables.value[1][words], "count": lambda words: tables.value[0][words] + 1}
    corrections = (
        _with_codes(of_rare, "before", context_of, rarer_contexts)
        .select(correction(before, word, more))
        .unionAll(rarer.select(correction(any_token, word, F.col("single") - unseen, F.log10(F.col("n") + 1), 1)))
        .unionAll(rarer_contexts.select(correction(before, any_token, F.col("weight"))))
    )

    def gains(keys: pa.Array, n: pa.Array) -> pa.Array:
        seen = n.is_valid().to_numpy(zero_copy_only=False)
        out = np.zeros(len(keys))
        out[seen] = gain(keys.to_numpy()[seen], n.drop_null().to_numpy(), tokens.value[1], *tables.value[:2])
        return pa.array(out)

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _parts(tokens, tables, unseen), "doc_id long, key long, times int, text struct<score double, base double, known int, tokens int>"
    )
    seldom = pairs.where(both_frequent & (F.col("n") < least)).select("key", "n")
    joined = found.join(seldom.hint("shuffle_hash"), "key", "left").join(corrections.hint("shuffle_hash"), "key", "left")
    # Computed before the join, this would hide from Spark that the pairs lie in buckets.
    joined = joined.withColumn("more", F.coalesce("more", F.arrow_udf(gains, "double")("key", "n")))

    def summed(own: str, more: str):
        return F.sum(F.coalesce(F.col(f"text.{own}"), F.lit(0)) + F.coalesce(F.col("times") * F.col(more), F.lit(0)))

    return joined.groupBy("doc_id").agg(
        F.sum("text.tokens").alias("n_tokens"),
        summed("known", "more_known").cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (summed("base", "more_base") - F.sum("text.tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        summed("score", "more").alias("score"),
    )


def _parts(frequent_tokens, tables, unseen: float):
    """Each text's rarer pairs, words and contexts; its first row has the sums over its tokens."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, single = frequent_tokens.value
        counts, weights, often_keys, often_more = tables.value
        size = len(frequent)
        for batch in batches:
            for a, b in slices(batch.column("text")):
                tokens, row = _tokens(batch.column("text").slice(a, b - a))
                word, before = _codes(frequent, tokens)
                common, follows, n = word >= 0, before >= 0, b - a
                place = np.where(common, word, 0)
                seen = counts[place]
                score = np.where(common, single[place], unseen) + np.where(follows, weights[np.where(follows, before, 0)], 0.0)
                sums = [
                    np.bincount(row, score, n),
                    np.bincount(row[common], np.log10(seen[common] + 1.0), n),
                    np.bincount(row[common], seen[common] > 0, n).astype(np.int32),
                    np.bincount(row, minlength=n).astype(np.int32),
                ]
                any_token = np.full(len(tokens), size + 1)
                pairs, at = np.unique(_pair_keys(before, word, size), return_inverse=True)
                place = np.searchsorted(often_keys, pairs)
                often = often_keys[place] == pairs
                sums[0] += np.bincount(row, np.where(often, often_more[place], 0.0)[at], n)
                rare = ~often[at]
                # One row stands for the text in the join, also if nothing in it is rare; their keys spread them.
                keys = [
                    pairs[at[rare]],
                    _pair_keys(any_token[~common], word[~common], size),
                    _pair_keys(before[~follows], any_token[~follows], size),
                    _NOTHING + a + np.arange(n),
                ]
                names, at = np.unique(np.concatenate(keys), return_inverse=True)
                rows = np.concatenate([row[rare], row[~common], row[~follows], np.arange(n)])
                rows, times = np.unique(rows * len(names) + at, return_counts=True)
                rows, at = np.divmod(rows, len(names))
                later = np.diff(rows, prepend=-1) == 0
                own = pa.StructArray.from_arrays([pa.array(x) for x in sums], ["score", "base", "known", "tokens"])
                columns = [
                    batch.column("doc_id").slice(a, n).take(pa.array(rows)),
                    pa.array(names[at]),
                    pa.array(times.astype(np.int32)),
                    own.take(pa.array(rows, mask=later)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "key", "times", "text"])

    return parts


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of those not held out.

    Documents whose ``crc32(doc_id) % 7`` is 2 are held out of training.  Returns
    ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.
    """
    held = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    scores = score_texts(docs, docs.where(~held))
    return scores.select("doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
