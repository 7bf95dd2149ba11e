"""Hashes of all words of a batch of texts at once, straight from Arrow's UTF-8 buffers.

Word statistics, learned filters and shingles all need "the same words" rather than the words
themselves.  A 64-bit hash per word answers that, and a few numpy passes over the bytes of a batch
compute it without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = b" \t\n\x0b\x0c\r"

_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_set(chars: bytes) -> np.ndarray:
    """A 256-entry truth table of the given bytes."""
    table = np.zeros(256, dtype=bool)
    table[np.frombuffer(chars, dtype=np.uint8)] = True
    return table


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that ``column`` holds about ``max_bytes`` in each: memory stays bounded
    whatever the batch size.  One row is never cut, so a longer text is a slice of its own."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(batch.schema.get_field_index(column)))
        ends = np.cumsum(np.nan_to_num(sizes.to_numpy(zero_copy_only=False)).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, end to end, and the n + 1 offsets of the texts; a null is empty."""
    column = column.fill_null("") if column.null_count else column
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def segment_starts(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> np.ndarray:
    """Where each maximal run of non-separator bytes begins; a run never crosses two texts."""
    inside = ~separators[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[firsts] = inside[firsts]
    return np.flatnonzero(begins)


def segment_hashes(
    data: np.ndarray, starts: np.ndarray, separators: np.ndarray, prefix: int | None = None
) -> np.ndarray:
    """A 64-bit hash of each run of non-separator bytes, or of its first ``prefix`` bytes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = np.diff(starts, append=len(data))
    place = np.arange(len(data)) - np.repeat(starts, lengths) if starts[0] == 0 else np.concatenate(
        [np.zeros(starts[0], np.int64), np.arange(starts[0], len(data)) - np.repeat(starts, lengths)]
    )
    powers = np.cumprod(np.full(int(lengths.max()) + 1, _BASE, dtype=np.uint64))
    values = np.where(separators, np.uint64(0), _BYTE_VALUES)[data]
    values *= powers[place]
    if prefix is not None:
        values[place >= prefix] = 0
    return mix(np.add.reduceat(values, starts))


def word_hashes(
    column: pa.Array, separators: bytes = BLANKS, prepare: Callable[[np.ndarray], np.ndarray] | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of all texts in order, and the n + 1 offsets of the texts' words."""
    data, offsets = utf8(column)
    if prepare is not None:
        data = prepare(data)
    table = byte_set(separators)
    starts = segment_starts(data, offsets, table)
    return segment_hashes(data, starts, table), np.searchsorted(starts, offsets)


def window_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a text, and the n + 1 offsets of the texts' runs.

    A text of fewer words has one run of all its words; a text without words has none.
    """
    counts = np.diff(offsets)
    runs = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    run_offsets = np.concatenate([[0], np.cumsum(runs)])
    first = np.arange(run_offsets[-1]) + np.repeat(offsets[:-1] - run_offsets[:-1], runs)
    last = np.repeat(offsets[1:], runs)
    total = np.zeros(len(first), np.uint64)
    for k in range(size):
        at = first + k
        there = at < last
        total = total * _BASE + np.where(there, words[np.minimum(at, max(0, len(words) - 1))], np.uint64(k + 1)) if len(words) else total
    return mix(total), run_offsets
