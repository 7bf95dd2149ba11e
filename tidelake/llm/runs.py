"""Periodic runs of words, found on a grammar of the text.

A run is a stretch of words that repeats with a period, such as a menu or a looping generated line.
The words of the texts are rewritten by Re-Pair: the most frequent pairs of neighbours become new
symbols, again and again, until no pair repeats; what is left is joined two by two.  Each symbol then
stands for the same words wherever it is derived, so the runs that cross the boundary between its two
halves are computed once and translated to all its places.  The smallest symbol that covers a run has
its boundary inside the run and shows it whole; larger and smaller symbols show it whole or in part,
and the parts are merged into maximal runs.

A run of at least 12 words holds some stretch of six words twice.  Only words in such repeated stretches are
rewritten, which leaves out most of ordinary text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidelake.llm.words import slices, window_hashes, word_hashes

#: The least length of a run in words; a run also has at least two periods.
LEAST = 12
_STRETCH = LEAST // 2


def own_prefixes(words: list[int], stop: int) -> list[int]:
    """For each place before ``stop``, how many words from there on equal the start of ``words``."""
    out = [0] * stop
    total, start = len(words), words[0]
    left = right = 0
    for i in range(1, stop):
        if i < right:
            size = out[i - left]
            if size < right - i:
                out[i] = size
                continue
            size = right - i
        elif words[i] != start:
            continue
        else:
            size = 1
        while i + size < total and words[size] == words[i + size]:
            size += 1
        out[i] = size
        left, right = i, i + size
    return out


def crossing_runs(first: list[int], second: list[int]) -> list[tuple[int, int, int]]:
    """(start, end, smallest period) of all runs that hold words of both halves, within these.

    A run with period p has p words in a row, all in one half, next to the boundary.  Where they begin the
    second half, the run reaches on as far as that half repeats itself p words later, and back as far
    as the ends of both stretches agree; the other case is its mirror image.
    """
    found: dict[tuple[int, int], int] = {}
    size = len(first)
    for mirrored in (False, True):
        a, b = (second[::-1], first[::-1]) if mirrored else (first, second)
        onward = own_prefixes(b, len(b))
        # The common end of a and of a + b without its last i words, for each i.
        back = own_prefixes([*a[::-1], -1, *b[::-1], *a[::-1]], len(a) + 1 + len(b))[len(a) + 1 :]
        for period in range(1, len(b) + 1):
            right = onward[period] if period < len(b) else 0
            left = back[len(b) - period]
            if left and left + right >= max(period, LEAST - period):
                start, end = len(a) - left, len(a) + period + right
                if mirrored:
                    start, end = size + len(second) - end, size + len(second) - start
                found[start, end] = min(period, found.get((start, end), period))
    return [(start, end, period) for (start, end), period in found.items()]


def merged_runs(starts: np.ndarray, ends: np.ndarray, periods: np.ndarray) -> np.ndarray:
    """Maximal runs from parts of them: rows of (start, end, period), by start, then period.

    Parts of the same period that share a period's words belong to one run.  A run also found with a
    multiple of its period keeps the smallest one.
    """
    order = np.lexsort((ends, starts, periods))
    rows: list[list[int]] = []
    for start, end, period in zip(starts[order].tolist(), ends[order].tolist(), periods[order].tolist()):
        if rows and rows[-1][2] == period and start <= rows[-1][1] - period:
            rows[-1][1] = max(rows[-1][1], end)
        else:
            rows.append([start, end, period])
    smallest: dict[tuple[int, int], int] = {}
    for start, end, period in rows:
        smallest[start, end] = min(period, smallest.get((start, end), period))
    return np.array(sorted((s, e, p) for (s, e), p in smallest.items()), np.int64).reshape(-1, 3)


def _chosen_pairs(symbols: np.ndarray, group: np.ndarray, sizes: np.ndarray, repeated: bool) -> tuple[np.ndarray, np.ndarray]:
    """The places of the pairs to replace at once, and a number for each different pair.

    While pairs repeat, a pair goes before its neighbours if it is more frequent (by powers of two),
    then if it is shorter, then by a scrambled number: no two overlap.  Afterwards every second pair goes.
    """
    joined = group[:-1] == group[1:]
    code = symbols[:-1] * (int(symbols.max()) + 1) + symbols[1:]
    at = np.flatnonzero(joined)
    _, number, count = np.unique(code[at], return_inverse=True, return_counts=True)
    if repeated:
        level = np.log2(count).astype(np.int64)[number]
        length = np.minimum(np.log2(sizes[at] + sizes[at + 1]).astype(np.int64), 62)
        scrambled = (number.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(12)).astype(np.int64) >> 12
        rank = np.full(len(code) + 2, -1)
        rank[at + 1] = np.where(level > 0, (level << 46) + ((62 - length) << 40) + scrambled, -1)
        best = (rank[1:-1] >= 0) & (rank[1:-1] >= rank[:-2]) & (rank[1:-1] >= rank[2:])
    else:
        best = joined
    # Neighbours that are both best are the same pair (a a a): every second one is taken.
    places = np.flatnonzero(best)
    begins = np.flatnonzero(np.diff(places, prepend=-2) != 1)
    inside = np.arange(len(places)) - np.repeat(begins, np.diff(begins, append=len(places)))
    places = places[inside % 2 == 0]
    return places, number[np.searchsorted(at, places)]


def find_runs(words: np.ndarray, group: np.ndarray) -> np.ndarray:
    """The maximal runs of a row of word numbers; none reaches over two groups.

    Returns rows of (start, end, period) by start, then period.
    """
    stretch, _ = window_hashes(words.astype(np.uint64), np.array([0, len(words)]), _STRETCH)
    order = np.argsort(stretch, kind="stable")
    same = (stretch[order][1:] == stretch[order][:-1]) & (group[order][1:] == group[order][:-1])
    following = np.full(len(words) + 1, len(words) * 2)
    following[order[:-1][same]] = order[1:][same]
    # The end of the nearest second copy of a stretch that begins at or after each place.
    repeats = np.minimum.accumulate(following[::-1])[::-1] + _STRETCH

    symbols, places, sizes = words.astype(np.int64), np.arange(len(words)), np.ones(len(words), np.int64)
    parts = [np.zeros((0, 3), np.int64)]
    repeated = True
    while len(symbols) > 1 and np.any(group[places[:-1]] == group[places[1:]]):
        chosen, pair = _chosen_pairs(symbols, group[places], sizes, repeated)
        if not len(chosen):
            repeated = False
            continue
        names, first, pair = np.unique(pair, return_index=True, return_inverse=True)
        starts, middles = places[chosen], places[chosen] + sizes[chosen]
        ends = middles + sizes[chosen + 1]
        for k in np.flatnonzero(repeats[starts[first]] <= ends[first]).tolist():
            start, middle, end = (int(x[first[k]]) for x in (starts, middles, ends))
            runs = np.array(crossing_runs(words[start:middle].tolist(), words[middle:end].tolist()), np.int64).reshape(-1, 3)
            if len(runs):
                shifts = starts[pair == k]
                moved = np.repeat(runs[None], len(shifts), 0)
                moved[:, :, :2] += shifts[:, None, None]
                parts.append(moved.reshape(-1, 3))
        fresh = int(symbols.max()) + 1
        symbols[chosen] = fresh + pair
        sizes[chosen] += sizes[chosen + 1]
        kept = np.ones(len(symbols), bool)
        kept[chosen + 1] = False
        symbols, places, sizes = symbols[kept], places[kept], sizes[kept]
        _, symbols = np.unique(symbols, return_inverse=True)
    return merged_runs(*np.concatenate(parts).T)


def repeated_parts(stretches: np.ndarray, offsets: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
    """Which words lie in a stretch of six words that the same text holds twice."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = np.lexsort((text, stretches))
    same = (stretches[order][1:] == stretches[order][:-1]) & (text[order][1:] == text[order][:-1])
    twice = np.zeros(len(stretches), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    at = np.flatnonzero(twice)
    first = at - offsets[text[at]] + word_offsets[text[at]]
    edges = np.zeros(int(word_offsets[-1]) + _STRETCH + 1, np.int64)
    np.add.at(edges, first, 1)
    np.add.at(edges, first + _STRETCH, -1)
    return np.cumsum(edges)[: int(word_offsets[-1])] > 0


def collapsed(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words without those that a run repeats: of each run, its first period stays."""
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 1], -1)
    return list(compress(words, (np.cumsum(edges)[:-1] == 0).tolist()))


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        texts = batch.column(1)
        hashes, offsets = word_hashes(texts)
        stretches, stretch_offsets = window_hashes(hashes, offsets, _STRETCH)
        repeated = repeated_parts(stretches, stretch_offsets, offsets)
        runs, short = [], []
        for k, text in enumerate(texts):
            words = (text.as_py() or "").encode().split()  # bytes are split at the same six blanks
            inside = np.flatnonzero(repeated[offsets[k] : offsets[k + 1]])
            found = np.zeros((0, 3), np.int64)
            if len(inside) >= LEAST:
                numbers = pa.array([words[i] for i in inside.tolist()], pa.binary()).dictionary_encode().indices
                found = find_runs(numbers.to_numpy().astype(np.int64), np.cumsum(np.diff(inside, prepend=inside[0]) > 1))
                found[:, :2] = np.stack([inside[found[:, 0]], inside[found[:, 1] - 1] + 1], 1)
                words = collapsed(words, found) if len(found) else words
            runs.append(found)
            short.append(b" ".join(words).decode())
        counts = np.cumsum([0, *map(len, runs)]).astype(np.int32)
        start, end, period = np.concatenate([np.zeros((0, 3), np.int64), *runs]).T
        rows = pa.StructArray.from_arrays([pa.array(start), pa.array(end - start), pa.array(period)], fields=list(_RUNS.value_type))
        lists = pa.ListArray.from_arrays(pa.array(counts), rows)
        yield pa.RecordBatch.from_arrays([batch.column(0), lists, pa.array(short, pa.string())], names=["doc_id", "runs", "collapsed"])


def periodic_runs(documents: DataFrame) -> DataFrame:
    """Find every periodic run of words in every text, and write each text without the repetitions.

    Words are separated by space, tab, line feed, vertical tab, form feed and carriage return.  A run
    is a stretch of at least 12 words with a smallest period of at most half its length, which no word
    beside it continues.  Returns one row per row of ``documents``: doc_id, runs (start counted in words
    from 0, length and period, by start, then period) and collapsed, the words joined by one blank without
    those that any run holds after its first period.

    A null, empty or blank text has no runs and an empty collapsed text.  Repeated rows are treated
    alike, an empty table gives no rows, and other columns are ignored.
    """
    texts = documents.select("doc_id", "text")
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        _collapse, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )
