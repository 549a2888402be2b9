"""Token ids in files with directly addressable codes.

An id is cut into chunks of eight bits, lowest first.  Level 0 holds the first
chunk of every id, level 1 the second chunk of those ids that need one, and so
on.  A bitmap per level says which ids go on to the next level, and a rank
directory counts the set bits before every 512th one, so the place of any id's
next chunk, and with it any token, is found without decoding its neighbours.

The files are Parquet tables of segments without compression: one row holds the
codes of about half a million tokens and the ids and ends of their documents.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kestrel.llm.text_arrays import byte_view, slices, words_of
from kestrel.session import work_path

SEGMENT_TOKENS = 500_000
#: Words whose ids a task remembers.
_REMEMBERED = 1_000_000
#: Texts given to the tokenizer at once, and bytes that a writing task gathers before it writes them.
_AT_ONCE = 4_000
_ROW_GROUP = 16 << 20
_SEGMENTS = (
    "part int, segment int, tokens_before long, n_tokens long, doc_ids binary, doc_nulls binary, doc_ends binary, "
    "levels array<struct<chunks: binary, more: binary, ranks: binary>>"
)


_encoders: dict[str, Encoder] = {}


@dataclass
class Level:
    """The chunks of one level; which of them go on, as bits in 64-bit words; bits set before each 8 words."""

    chunks: np.ndarray
    more: np.ndarray
    ranks: np.ndarray

    def places(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether the codes at these places go on, and where in the next level."""
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        goes_on = (self.more[word] >> bit) & np.uint64(1) == 1
        at, word, bit = at[goes_on], word[goes_on], bit[goes_on]
        place = self.ranks[word >> 3].astype(np.int64)
        for k in range(7):
            earlier = (word & 7) > k
            place[earlier] += np.bitwise_count(self.more[(word[earlier] & ~7) + k])
        place += np.bitwise_count(self.more[word] & ((np.uint64(1) << bit) - np.uint64(1)))
        return goes_on, place


def pack(ids: np.ndarray) -> list[Level]:
    """Directly addressable codes of non-negative ids."""
    levels, rest = [], ids.astype(np.uint64)
    while True:
        goes_on = rest > 255
        bits = np.zeros(-(-len(rest) // 512) * 512, bool)
        bits[: len(rest)] = goes_on
        more = np.packbits(bits, bitorder="little").view("<u8")
        counts = np.bitwise_count(more).astype(np.int64).reshape(-1, 8).sum(1)
        levels.append(Level((rest & np.uint64(255)).astype(np.uint8), more, (np.cumsum(counts) - counts).astype("<u4")))
        if not goes_on.any():
            return levels
        rest = rest[goes_on] >> np.uint64(8)


def unpack(levels: list[Level], at: np.ndarray) -> np.ndarray:
    """The ids at any places of a segment, in any order."""
    at = np.asarray(at, np.int64)
    ids, rows = levels[0].chunks[at].astype(np.uint64), np.arange(len(at))
    for depth, level in enumerate(levels[:-1]):
        goes_on, at = level.places(at)
        rows = rows[goes_on]
        ids[rows] |= levels[depth + 1].chunks[at].astype(np.uint64) << np.uint64(8 * (depth + 1))
    return ids


class Encoder:
    """Ids of texts; with ``words_apart``, ids of words are remembered instead of encoding them again."""

    def __init__(self, tokenizer: str, words_apart: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer, self.words_apart = Tokenizer.from_str(tokenizer), words_apart
        self._forget()

    def _forget(self) -> None:
        self.known, self.first, self.many = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [
            x.ids
            for k in range(0, len(texts), _AT_ONCE)
            for x in self.tokenizer.encode_batch_fast(texts[k : k + _AT_ONCE], add_special_tokens=False)
        ]
        many = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for x in found for i in x), np.uint32, int(many.sum())), many

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows and how many each row has."""
        if not self.words_apart:
            return self._encode(column.fill_null("").to_pylist())
        words = words_of(column, keep_case=True)
        data = byte_view(column)[0]
        keys, first, at = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.known) > _REMEMBERED:
            self._forget()
        new = np.flatnonzero(~np.isin(keys, self.known, assume_unique=True))
        if len(new):
            raw = data.tobytes()
            spans = zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist())
            ids, many = self._encode([raw[a:b].decode("utf-8", "replace") for a, b in spans])
            known = np.concatenate([self.known, keys[new]])
            order = np.argsort(known)
            starts = np.concatenate([self.first, len(self.pool) + np.cumsum(many) - many])
            self.known, self.first = known[order], starts[order]
            self.many = np.concatenate([self.many, many])[order]
            self.pool = np.concatenate([self.pool, ids])
        place = np.searchsorted(self.known, keys)[at]
        many = self.many[place]
        ends = np.concatenate([[0], np.cumsum(many)])
        ids = self.pool[np.repeat(self.first[place] - ends[:-1], many) + np.arange(ends[-1])]
        return ids, np.diff(ends[words.rows])


def _encoder(key: str, tokenizer: Broadcast, words_apart: bool) -> Encoder:
    """This process's encoder, which knows the words of earlier tasks."""
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(tokenizer.value, words_apart)
    return _encoders[key]


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, words_apart: bool = False, segment_tokens: int = SEGMENT_TOKENS
) -> None:
    """Encode ``docs(doc_id, text)`` in ascending ``doc_id`` order and write the segments to ``path``.

    Every document ends with ``end_id``; a null text counts as empty.  Null ids
    come first, rows that share an id follow each other in order of their text.
    ``words_apart`` states that the tokenizer drops white space and never joins
    what it separates; texts are then encoded word by word.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared, key = docs.sparkSession.sparkContext.broadcast(file.read()), uuid.uuid4().hex

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(key, shared, words_apart), TaskContext.get().partitionId()
        kept: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []
        number, before = 0, 0

        def segment() -> pa.RecordBatch:
            doc_ids = pa.concat_arrays([x[0] for x in kept])
            ids, sizes = (np.concatenate([x[k] for x in kept]) for k in (1, 2))
            row = {
                "part": part, "segment": number, "tokens_before": before, "n_tokens": len(ids),
                "doc_ids": doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes(),
                "doc_nulls": np.packbits(doc_ids.is_null().to_numpy(zero_copy_only=False)).tobytes(),
                "doc_ends": np.cumsum(sizes).astype("<i8").tobytes(),
                "levels": [{"chunks": x.chunks.tobytes(), "more": x.more.tobytes(), "ranks": x.ranks.tobytes()} for x in pack(ids)],
            }
            return pa.RecordBatch.from_pylist([row], SEGMENT_TYPE)

        for batch in batches:
            for a, b in slices(batch.column("text")):
                ids, sizes = encoder.encode(batch.column("text").slice(a, b - a))
                ids = np.insert(ids, np.cumsum(sizes), end_id)
                kept.append((batch.column("doc_id").slice(a, b - a), ids, sizes + 1))
                if sum(len(x[1]) for x in kept) >= segment_tokens:
                    yield segment()
                    number, before, kept = number + 1, before + sum(len(x[1]) for x in kept), []
        if kept:
            yield segment()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = ordered.mapInArrow(segments, _SEGMENTS).write.option("compression", "none")
    files.option("parquet.block.size", _ROW_GROUP).parquet(path)


_LEVEL_TYPE = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
SEGMENT_TYPE = pa.schema(
    [("part", pa.int32()), ("segment", pa.int32()), ("tokens_before", pa.int64()), ("n_tokens", pa.int64()),
     ("doc_ids", pa.binary()), ("doc_nulls", pa.binary()), ("doc_ends", pa.binary()), ("levels", pa.list_(_LEVEL_TYPE))]
)


def levels_of(row: dict) -> list[Level]:
    """The codes of a segment that was read from a file."""
    return [
        Level(np.frombuffer(x["chunks"], np.uint8), np.frombuffer(x["more"], "<u8"), np.frombuffer(x["ranks"], "<u4"))
        for x in row["levels"]
    ]


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(len(batch)):
            row = batch.slice(k, 1).to_pylist()[0]
            ids = unpack(levels_of(row), np.arange(row["n_tokens"])).astype("<u4")
            ends = np.frombuffer(row["doc_ends"], "<i8")
            starts = np.concatenate([[0], ends[:-1]])
            missing = np.unpackbits(np.frombuffer(row["doc_nulls"], np.uint8))[: len(ends)].astype(bool)
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.frombuffer(row["doc_ids"], "<i8"), mask=missing), pa.array(np.full(len(ends), row["part"], np.int32)),
                 pa.array(row["tokens_before"] + starts), pa.array(ends - starts), pa.array(sums, pa.int64())],
                ["doc_id", "part", "start", "n_tokens", "ids_crc32"],
            )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document in the files: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it; the checksum is that of
    its ids as little-endian unsigned 32-bit integers.
    """
    files = spark.read.parquet(path)
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # one row for each writing task
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    docs = files.mapInArrow(_documents, "doc_id long, part int, start long, n_tokens long, ids_crc32 long")
    return docs.join(offsets, "part").select("doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def encode_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write ``docs`` to token files in the session's work folder and read them back.

    The tokenizer is ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR`` unless
    another file that drops white space is given; id 1 ends each document.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = work_path(docs.sparkSession, "token-files")
    write_token_files(docs, path, file, end_id=1, words_apart=True)
    return read_token_files(docs.sparkSession, path)


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token ids in files: ``doc_id, start, n_tokens, ids_crc32`` read from them."""
    return encode_documents(spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet"))
