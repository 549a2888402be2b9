"""Phrases whose words belong together, mined from a sample and checked on all texts.

A phrase of two or three words can be frequent only if its parts are.  After the
words are counted, a sample of the texts proposes word pairs.  One pass over all
texts then counts exactly every pair of frequent words (the proposed ones and the
border around them) and every triple whose two pairs were proposed.  A frequent pair
that the sample missed may belong to triples not counted yet; a further pass counts
those.  No pair can be missing after the first pass, so that closes the search.  The
sample decides what is counted when, never the result.

What is proposed travels as a bitmap of fixed size.  Phrases that share a bit by chance
are counted too and cost time only.  All counts stay in tables, keyed by 64-bit hashes
of language and word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.components import stored
from kestrel.llm.text_arrays import LOWER, byte_view, count_rows, mix, slices, words_of

#: Share of the texts that proposes phrases.
SAMPLE = 1 / 8
#: Bits of the map of proposed phrases (16 MB).
BITS = 1 << 27
#: Words with a smaller share of all words are joined instead of broadcast, so 2**16 are broadcast at most.
RARE = 2.0**-16

#: Bytes of text handled at once; each gives several phrases for every word.
_SLICE = 200_000
_SPACE = b" \t"
_BREAKS = b".,;:!?\n\x0b\x0c\r"
_BREAK = np.isin(np.arange(256), list(_BREAKS))
_SEPARATORS = np.isin(np.arange(256), list(_SPACE + _BREAKS))
_TRIPLE = np.uint64(0x9E3779B97F4A7C15)


def _language_hashes(lang: pa.Array) -> np.ndarray:
    coded = lang.dictionary_encode()
    each = [int.from_bytes(hashlib.blake2b(str(x).encode(), digest_size=8).digest()) for x in coded.dictionary.to_pylist()]
    return np.array(each, np.uint64)[coded.indices.to_numpy()]


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """For every slice of text: its words, their keys, their languages and whether each is followed in its piece."""
    for batch in batches:
        for start, stop in slices(batch.column("text"), _SLICE):
            text, lang = (batch.column(x).slice(start, stop - start) for x in ("text", "lang"))
            words = words_of(text, _SEPARATORS)
            data, _ = byte_view(text)
            row = np.repeat(np.arange(len(text)), np.diff(words.rows))
            piece = np.cumsum(_BREAK[data])[words.starts]
            followed = (row[1:] == row[:-1]) & (piece[1:] == piece[:-1])
            yield data, words, mix(words.hashes + _language_hashes(lang)[row]), lang.take(pa.array(row)), followed


def _word_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def found() -> Iterator[list]:
        for data, words, keys, lang, _ in _words(batches):
            # Words and what lies between them, in turn, as one text column.
            ends = np.stack([words.starts, words.ends], 1).ravel().astype(np.int32)
            parts = pa.StringArray.from_buffers(max(len(ends) - 1, 0), pa.py_buffer(ends), pa.py_buffer(LOWER[data]))
            yield [keys.view(np.int64), lang, parts.take(pa.array(np.arange(0, len(ends), 2)))]

    return count_rows(found(), ["key", "lang", "word"])


def _pair_bits(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return ((first << np.uint64(1)) ^ second) & np.uint64(BITS - 1)


def _pair_bit(first: str, second: str) -> Column:
    """``_pair_bits`` of columns."""
    return F.shiftleft(first, 1).bitwiseXOR(F.col(second)).bitwiseAND(F.lit(BITS - 1))


def _bitmap(bits: DataFrame) -> np.ndarray:
    """A map with the bits of ``bits(bit)`` set, put together from parts of 4 KB."""
    at = F.col("bit") + 1
    parts = bits.groupBy(F.bitmap_bucket_number(at).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("map"))
    found = parts.toArrow()
    out = np.zeros((BITS >> 15, 4096), np.uint8)
    if found.num_rows:
        out[found["part"].to_numpy() - 1] = np.frombuffer(b"".join(found["map"].to_pylist()), np.uint8).reshape(-1, 4096)
    return out.ravel()


def _count_phrases(texts: DataFrame, proposed: np.ndarray, before: np.ndarray | None = None, longest: int = 3) -> DataFrame:
    """``first, second, third, n`` for the phrases whose parts are in ``proposed``; ``third`` is 0 in a pair.

    With ``before`` only triples that it left out are counted.
    """
    shared = texts.sparkSession.sparkContext.broadcast((proposed, before))

    def is_in(bits: np.ndarray, at: np.ndarray) -> np.ndarray:
        return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, earlier = shared.value

        def found() -> Iterator[list]:
            for _, _, keys, _, followed in _words(batches):
                known = is_in(now, keys & np.uint64(BITS - 1))
                pair = followed & known[1:] & known[:-1]
                at = np.flatnonzero(pair) if earlier is None else np.zeros(0, np.int64)
                columns = [(keys[at], keys[at + 1], np.zeros(len(at), np.uint64))]
                if longest > 2:
                    at = np.flatnonzero(pair[1:] & pair[:-1])
                    pairs = [_pair_bits(keys[at + k], keys[at + k + 1]) for k in (0, 1)]
                    wanted = is_in(now, pairs[0]) & is_in(now, pairs[1])
                    if earlier is not None:
                        wanted &= ~(is_in(earlier, pairs[0]) & is_in(earlier, pairs[1]))
                    at = at[wanted]
                    columns.append((keys[at], keys[at + 1], keys[at + 2]))
                first, second, third = (np.concatenate(x) for x in zip(*columns))
                yield [mix(mix(first * _TRIPLE + second) * _TRIPLE + third), *(x.view(np.int64) for x in (first, second, third))]

        return count_rows(found(), ["first", "second", "third"])

    rows = texts.mapInArrow(count, "first long, second long, third long, n long")
    return rows.groupBy("first", "second", "third").agg(F.sum("n").alias("n"))


def frequent_phrases(texts: DataFrame, words: DataFrame, min_count: int) -> DataFrame:
    """All phrases of two or three words with ``min_count`` occurrences: ``first, second, third, n``.

    ``words(key)`` are the frequent words of ``texts(text, lang)``.
    """
    often = F.col("n") >= min_count
    of_words = _bitmap(words.select(F.col("key").bitwiseAND(F.lit(BITS - 1)).alias("bit")))
    # In the sample a lower limit holds, half of what a frequent phrase can expect there.
    in_sample = _count_phrases(texts.sample(SAMPLE, seed=1), of_words, longest=2)
    sampled = stored(in_sample.where(F.col("n") >= max(1, int(min_count * SAMPLE / 2))), "sampled-pairs")
    bit = _pair_bit("first", "second").alias("bit")
    proposed = of_words | _bitmap(sampled.select(bit))
    found = stored(_count_phrases(texts, proposed).where(often), "phrases")
    missed = found.where("third = 0").join(sampled.hint("merge"), ["first", "second"], "left_anti")
    missed = _bitmap(missed.select(bit))
    if missed.any():
        found = found.unionAll(stored(_count_phrases(texts, proposed | missed, proposed).where(often), "further-phrases"))
    return found


def _with_word(phrases: DataFrame, words: DataFrame, column: str, names: dict[str, str]) -> DataFrame:
    """``phrases`` with what is known about the word in a column; only the most frequent words are broadcast."""
    named = words.select(F.col("key").alias(column), "common", *[F.col(a).alias(b) for a, b in names.items()])
    joined = phrases.join(F.broadcast(named.where("common")), column, "left")
    found = F.col("common").isNotNull()
    rest = joined.where(~found).select(phrases.columns).join(named.where("not common").hint("merge"), column)
    return joined.where(found).unionByName(rest).drop("common")


def _score(l: str, r: str) -> Column:
    """floor(1000000 * a * a / (l * r)) in decimals, exact for counts of up to 14 digits."""
    a, l, r = (F.col(x).cast("decimal(14,0)") for x in ("a", l, r))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), l * r)


def collocations(docs: DataFrame, min_count: int = 10, covered: float = 0.5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by the weakest bond between their parts.

    ``docs(text, lang)``: A-Z count as a-z, words are separated by spaces and tabs and phrases don't
    cross punctuation or line ends.  Phrases of two or three words with ``min_count`` occurrences are
    candidates.  Cut in two parts seen l and r times, a phrase seen a times scores 10**6 * a * a / (l * r),
    rounded down; the lowest cut counts, the first of equal ones.  A phrase that lies inside a longer
    candidate with at least ``covered`` of its occurrences is left out.

    Returns ``lang, rank, phrase, a, l, r, n, score``; n is the number of words of the language.  Equal
    scores are ordered by a, then phrase.  A null text is empty, a null language is ``und``, repeated rows
    count each time.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    counted = texts.mapInArrow(_word_rows, "key long, lang string, word string, n long")
    words = stored(counted.groupBy("key").agg(F.first("lang").alias("lang"), F.first("word").alias("word"), F.sum("n").alias("n")), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    every = words.agg(F.sum("n")).first()[0] or 0
    frequent = words.where(F.col("n") >= min_count).withColumn("common", F.col("n") >= RARE * every)
    phrases = frequent_phrases(texts, frequent, min_count).withColumnRenamed("n", "a")

    pairs = _with_word(phrases.where("third = 0").drop("third"), frequent, "first", {"lang": "lang", "word": "word_1", "n": "n_1"})
    pairs = stored(_with_word(pairs, frequent, "second", {"word": "word_2", "n": "n_2"}), "pairs")
    left = pairs.select("first", "second", "lang", "word_1", "word_2", "n_1", F.col("a").alias("n_12"))
    right = pairs.select(
        F.col("first").alias("second"), F.col("second").alias("third"), F.col("word_2").alias("word_3"), F.col("n_2").alias("n_3"), F.col("a").alias("n_23")
    )
    triples = phrases.where("third != 0").join(left.hint("merge"), ["first", "second"])
    triples = stored(triples.join(right.hint("merge"), ["second", "third"]), "triples")

    inside = triples.select("first", "second", "a").unionAll(triples.select("second", "third", "a"))
    longer = inside.groupBy("first", "second").agg(F.max("a").alias("longer"))
    alone = pairs.join(longer.hint("merge"), ["first", "second"], "left").where(
        F.col("longer").isNull() | (F.col("longer") < F.lit(covered) * F.col("a"))
    )
    two = alone.select("lang", F.concat_ws(" ", "word_1", "word_2").alias("phrase"), "a", F.col("n_1").alias("l"), F.col("n_2").alias("r"))
    cuts = F.array(*[F.struct(_score(l, r).alias("score"), F.lit(k).alias("k"), F.col(l).alias("l"), F.col(r).alias("r")) for k, (l, r) in enumerate([("n_1", "n_23"), ("n_12", "n_3")])])
    three = triples.select("lang", F.concat_ws(" ", "word_1", "word_2", "word_3").alias("phrase"), "a", F.array_min(cuts).alias("cut"))
    scored = two.withColumn("score", _score("l", "r")).unionByName(three.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def mine_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language in ``documents``; see ``collocations``."""
    return collocations(spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet"))
