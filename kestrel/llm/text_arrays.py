"""Words and shingles of Arrow text columns as numpy arrays.

Spark deals the documents out; inside a task these helpers find and hash the
words of a whole column slice at once instead of looping over words in Python.
Hashes have 64 bits and depend only on the bytes of a word (after case folding),
never on the task, so they can be joined and grouped across the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Text handled at once in a task; a longer document forms a slice of its own.
SLICE_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit changes every output bit."""
    values = values.astype(np.uint64, copy=True)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


def _lower_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


#: A-Z to a-z; all other bytes stay.
LOWER = _lower_table()
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))

#: Space and the control characters from tab to carriage return.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[32, *range(9, 14)]] = True

#: All ASCII characters other than letters and digits; bytes above 127 belong to words.
PUNCTUATION_AND_SPACE = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0 .. base**(size-1) modulo 2**64, kept and grown per process."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(1 << (size - 1).bit_length(), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        _powers[base] = table
    return table


def byte_view(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and each row's offsets in them; null counts as empty."""
    if pa.types.is_large_string(column.type):
        column = column.cast(pa.string())
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32)[column.offset : column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a string column that hold about ``max_bytes`` of text each."""
    _, offsets = byte_view(column)
    start = 0
    while start < len(column):
        stop = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        stop = min(max(stop, start + 1), len(column))
        yield start, stop
        start = stop


@dataclass
class Words:
    """The words of some rows: row r has words ``rows[r]`` up to ``rows[r + 1]``."""

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    _sums: np.ndarray

    def prefix_hashes(self, length: int) -> np.ndarray:
        """Hashes of each word's first ``length`` bytes (of the whole word if it is shorter)."""
        return _span_hashes(self._sums, self.starts, np.minimum(self.ends, self.starts + length))


def _span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    inverse = _power_table(pow(_BASE, -1, 1 << 64), len(sums))
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def words_of(column: pa.Array, separators: np.ndarray = WHITE_SPACE, keep_case: bool = False) -> Words:
    """All maximal runs of non-separator bytes, hashed with A-Z read as a-z unless ``keep_case``.

    A word's hash is a polynomial of its bytes, taken from prefix sums over the
    whole slice, so the cost depends on the bytes and not on the number of words.
    """
    data, offsets = byte_view(column)
    inside = ~separators[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    first, last = offsets[:-1][filled], offsets[1:][filled] - 1
    begins[first] = inside[first]
    stops[last] = inside[last]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    values = _BYTE_VALUES if keep_case else _BYTE_VALUES[LOWER]
    np.cumsum(values[data] * _power_table(_BASE, len(data) + 1)[: len(data)], out=sums[1:])
    return Words(_span_hashes(sums, starts, ends), np.searchsorted(starts, offsets), starts, ends, sums)


def run_hashes(words: Words, size: int) -> np.ndarray:
    """Hashes of the ``size`` words from each word on, also of those that reach into the next row."""
    total = len(words.hashes)
    sums = np.zeros(total + 1, np.uint64)
    np.cumsum(words.hashes * _power_table(_BASE, total + 1)[:total], out=sums[1:])
    starts = np.arange(max(total - size + 1, 0))
    return _span_hashes(sums, starts, starts + size)


def shingles_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words of a row, and each row's offsets in them.

    A row with fewer words has one shingle of all its words; a row without words has none.
    Repeated shingles are repeated here.
    """
    hashes, counts = words.hashes, np.diff(words.rows)
    factor = np.uint64(0xD6E8FEB86659FD93)
    long = counts >= size
    offsets = np.concatenate([[0], np.cumsum(np.where(long, counts - size + 1, counts > 0))])
    out = np.empty(offsets[-1], np.uint64)
    whole = np.ones(len(out), bool)
    for length in range(1, size):
        short = np.flatnonzero(counts == length)
        at, value = words.rows[short], np.full(len(short), length, np.uint64)
        for k in range(length):
            value = mix(value * factor + hashes[at + k])
        out[offsets[short]] = value
        whole[offsets[short]] = False
    if long.any():
        windows = len(hashes) - size + 1
        value = np.full(windows, size, np.uint64)
        for k in range(size):
            value *= factor
            value += hashes[k : k + windows]
            value ^= value >> np.uint64(31)
        room = np.repeat(words.rows[1:], counts)[:windows] - np.arange(windows)
        out[whole] = mix(value[room >= size])
    return out, offsets


#: Distinct rows that a task gathers before it passes their counts on.
_GATHERED = 200_000


def _pick(column: np.ndarray | pa.Array, at: np.ndarray) -> np.ndarray | pa.Array:
    return column.take(pa.array(at)) if isinstance(column, pa.Array) else column[at]


def _summed(columns: list, times: np.ndarray | None = None) -> list:
    _, first, at = np.unique(columns[0], return_index=True, return_inverse=True)
    return [*(_pick(x, first) for x in columns), np.bincount(at, times, len(first)).astype(np.int64)]


def count_rows(found: Iterator[list], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Counts ``n`` of the distinct rows in ``found``, which gives columns for one slice of text after another.

    The first column tells the rows apart and the others follow from it; the last ``names`` are returned.
    Counts are summed up within the task, so that a frequent row crosses the network a few times at most.
    """
    kept: list[list] = []

    def flush() -> Iterator[pa.RecordBatch]:
        joined = [pa.concat_arrays(x) if isinstance(x[0], pa.Array) else np.concatenate(x) for x in zip(*kept)]
        kept.clear()
        rows = [x if isinstance(x, pa.Array) else pa.array(x) for x in _summed(joined[:-1], joined[-1])[-len(names) - 1 :]]
        for k in range(0, len(rows[0]), 100_000):
            yield pa.RecordBatch.from_arrays([x.slice(k, 100_000) for x in rows], [*names, "n"])

    for columns in found:
        kept.append(_summed(columns))
        if sum(len(x[0]) for x in kept) > _GATHERED:
            yield from flush()
    if kept:
        yield from flush()
