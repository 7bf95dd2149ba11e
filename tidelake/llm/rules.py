"""Quality rules learned as a decision list.

Word, line and symbol statistics of every text are compared with thresholds.  The thresholds are not
written by hand: sequential covering grows a conjunction of conditions that picks out low-quality
documents among labelled ones, prunes it on documents that it has not seen, removes what it covers
and starts again.  The rules stay readable and become one ordered ``CASE WHEN`` expression.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.llm.samples import labelled_texts
from tidelake.llm.words import BLANKS, byte_set, segment_hashes, segment_starts, slices, utf8, window_hashes

SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks", "n_digits"]
#: What conditions may compare: shares and means, so that they hold for texts of any length.
FEATURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "chars_per_word": ("word_chars", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "capitals_per_char": ("n_capitals", "word_chars"),
    "marks_per_word": ("n_marks", "n_words"),
    "digits_per_char": ("n_digits", "word_chars"),
}


class Condition(NamedTuple):
    """A feature that is at least, or at most, a threshold."""

    feature: str
    at_least: bool
    threshold: float

    def holds(self, features: dict[str, np.ndarray]) -> np.ndarray:
        values = features[self.feature]
        return values >= self.threshold if self.at_least else values <= self.threshold

    def column(self) -> Column:
        value = feature_column(self.feature)
        return value >= self.threshold if self.at_least else value <= self.threshold


def feature_column(name: str) -> Column:
    above, below = FEATURES[name]
    return F.col(above) / F.greatest(F.col(below), F.lit(1))


def _earlier_equal(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash, whether its text has an equal one before it, and whether it has another at all."""
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets))
    order = np.lexsort((hashes, text))  # stable: equal hashes stay in page order
    h, t = hashes[order], text[order]
    same = np.zeros(len(h) + 1, dtype=bool)
    same[1:-1] = (h[1:] == h[:-1]) & (t[1:] == t[:-1])
    before, other = np.empty(len(h), dtype=bool), np.empty(len(h), dtype=bool)
    before[order], other[order] = same[:-1], same[:-1] | same[1:]
    return before, other


def text_counts(column: pa.Array) -> dict[str, np.ndarray]:
    """The counts of ``COUNTS`` for every text of an Arrow array."""
    data, offsets = utf8(column)
    n = len(offsets) - 1
    blank = byte_set(BLANKS)

    def per_text(flags: np.ndarray, at: np.ndarray = offsets) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[at[1:]] - sums[at[:-1]]

    starts = segment_starts(data, offsets, blank)
    words = segment_hashes(data, starts, blank)
    at = np.searchsorted(starts, offsets)
    # Windows of three words found twice or more: every word in one of them counts once.
    windows, window_at = window_hashes(words, at, 3)
    _, again = _earlier_equal(windows, window_at)
    first = np.arange(len(windows)) + np.repeat(at[:-1] - window_at[:-1], np.diff(window_at))
    repeated = np.zeros(len(words) + 3, dtype=bool)
    for k in range(3):
        repeated[first[again] + k] = True
    # Lines: runs between line feeds, equal if all their bytes are.
    feed = byte_set(b"\n")
    line_starts = segment_starts(data, offsets, feed)
    has_word = np.add.reduceat((~blank)[data], line_starts, dtype=np.int64) > 0 if len(line_starts) else np.zeros(0, bool)
    line_starts = line_starts[has_word]
    lines = _line_hashes(data, line_starts, offsets, feed)
    line_at = np.searchsorted(line_starts, offsets)
    line_again, _ = _earlier_equal(lines, line_at)
    # A code point is a byte that does not continue one.
    return {
        "n_words": np.diff(at),
        "word_chars": per_text(~blank[data] & ((data & 0xC0) != 0x80)),
        "n_symbols": per_text(byte_set(SYMBOLS)[data]),
        "n_dup_lines": per_text(line_again, line_at),
        "n_repeat_words": per_text(repeated[: len(words)], at),
        "n_lines": np.diff(line_at),
        "n_capitals": per_text((data >= 65) & (data <= 90)),
        "n_marks": per_text(byte_set(b"!?")[data]),
        "n_digits": per_text((data >= 48) & (data <= 57)),
    } if n else {name: np.zeros(0, np.int64) for name in COUNTS}


def _line_hashes(data: np.ndarray, starts: np.ndarray, offsets: np.ndarray, feed: np.ndarray) -> np.ndarray:
    """Hashes of the lines that begin at ``starts``, up to the next line feed or the text's end."""
    every = segment_starts(data, offsets, feed)
    return segment_hashes(data, every, feed)[np.searchsorted(every, starts)]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        counts = text_counts(batch.column(batch.schema.get_field_index("text")))
        rest = [(n, c) for n, c in zip(batch.schema.names, batch.columns) if n != "text"]
        yield pa.RecordBatch.from_arrays([c for _, c in rest] + [pa.array(counts[c], pa.int64()) for c in COUNTS], names=[n for n, _ in rest] + COUNTS)


def text_statistics(documents: DataFrame) -> DataFrame:
    """The counts of ``COUNTS`` for each row of (doc_id, text, ...); a null text has none of anything.

    Words are runs without blanks; equal words, windows and lines are recognised by 64-bit hashes.
    """
    rest = [f for f in documents.schema.fields if f.name != "text"]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rest] + [f"{c} long" for c in COUNTS])
    return documents.select(*(f.name for f in rest), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(_measure, schema)


def grow(features: dict[str, np.ndarray], bad: np.ndarray, most: int = 4) -> list[Condition]:
    """Add the condition that gains most (in the information of the bad rows kept) until none is good."""
    rule: list[Condition] = []
    inside = np.ones(len(bad), dtype=bool)
    while len(rule) < most and bad[inside].any() and not bad[inside].all():
        p0, n0 = bad[inside].sum(), inside.sum()
        best = (0.0, None)
        for name, all_values in features.items():
            values, y = all_values[inside], bad[inside]
            cuts = np.unique(np.quantile(values, np.linspace(0.0, 1.0, 101)))
            order = np.argsort(values, kind="stable")
            ordered, positive = values[order], np.concatenate([[0], np.cumsum(y[order])])
            low, high = np.searchsorted(ordered, cuts, "left"), np.searchsorted(ordered, cuts, "right")
            for at_least, p, n in ((True, positive[-1] - positive[low], len(y) - low), (False, positive[high], high)):
                with np.errstate(divide="ignore", invalid="ignore"):
                    gain = np.where(p > 0, p * (np.log2(p / n) - np.log2(p0 / n0)), 0.0)
                k = int(np.argmax(gain))
                if gain[k] > best[0] + 1e-9:
                    best = (float(gain[k]), Condition(name, at_least, float(cuts[k])))
        if best[1] is None:
            break
        rule.append(best[1])
        inside &= best[1].holds(features)
    return rule


def covered(rule: Sequence[Condition], features: dict[str, np.ndarray], n: int) -> np.ndarray:
    inside = np.ones(n, dtype=bool)
    for condition in rule:
        inside &= condition.holds(features)
    return inside


def prune(rule: list[Condition], features: dict[str, np.ndarray], bad: np.ndarray) -> list[Condition]:
    """Drop final conditions as long as that makes the rule better on rows it was not grown on.

    A good document that is caught weighs ten times a bad one that is missed.
    """
    def worth(part: list[Condition]) -> float:
        inside = covered(part, features, len(bad))
        return float((bad & inside).sum() - 10 * (~bad & inside).sum())

    return max((rule[:k] for k in range(len(rule), 0, -1)), key=worth, default=rule)


def tidy(rule: list[Condition]) -> list[Condition]:
    """The same rule with only the tightest threshold for each feature and direction."""
    last = {(c.feature, c.at_least): c for c in rule}  # later conditions are tighter
    return list(last.values())


def learn_rules(features: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.99, most: int = 12) -> list[list[Condition]]:
    """A decision list for the bad rows: every rule was right for ``precision`` of what it covers, on
    the rows held back for pruning and on all rows."""
    rules: list[list[Condition]] = []
    left = np.ones(len(bad), dtype=bool)
    held_back = np.arange(len(bad)) % 3 == 2
    while len(rules) < most and bad[left & ~held_back].any() and bad[left & held_back].any():
        part = lambda rows: ({k: v[rows] for k, v in features.items()}, bad[rows])
        rule = grow(*part(left & ~held_back))
        if not rule:
            break
        rule = prune(rule, *part(left & held_back))
        inside = covered(rule, features, len(bad)) & left
        checks = (inside & held_back, inside)
        if any(not rows.any() or bad[rows].mean() < precision for rows in checks):
            break
        rules.append(tidy(rule))
        left &= ~inside
    return rules


def keeps(rules: Sequence[Sequence[Condition]]) -> Column:
    """The decision list as an ordered expression: false for the first rule that holds, else true."""
    verdict = None
    for rule in rules:
        condition = rule[0].column()
        for more in rule[1:]:
            condition = condition & more.column()
        verdict = F.when(condition, F.lit(False)) if verdict is None else verdict.when(condition, F.lit(False))
    return F.lit(True) if verdict is None else verdict.otherwise(F.lit(True))


def learn_quality_rules(documents: DataFrame, labels: DataFrame, limit: int = 20_000) -> list[list[Condition]]:
    """Rules learned from at most ``limit`` labelled documents (``labels.quality`` 0 is bad)."""
    names = [n for pair in FEATURES.values() for n in pair]
    columns = list(dict.fromkeys(names))
    rows = text_statistics(labelled_texts(documents, labels, "quality", limit)).orderBy(F.xxhash64("doc_id"), "doc_id").select("label", *columns).collect()
    if not rows:
        return []
    table = np.array([tuple(r) for r in rows], dtype=np.float64)
    at = {c: table[:, k + 1] for k, c in enumerate(columns)}
    features = {f: at[a] / np.maximum(at[b], 1) for f, (a, b) in FEATURES.items()}
    return learn_rules(features, table[:, 0] == 0)


def quality_verdicts(documents: DataFrame, labels: DataFrame, limit: int = 20_000, min_words: int = 50, max_repeated: int = 50) -> DataFrame:
    """Every document's statistics and whether it stays: doc_id, the ``COUNTS``, base_failed and kept.

    base_failed holds for texts of fewer than ``min_words`` words or with more than ``max_repeated``
    percent of their words in repeated windows of three.  The others stay unless a learned rule
    rejects them.  Null and empty texts have no words and fail.  Without labels only the base rules
    act.  Repeated rows are judged again; an empty table gives no rows; other columns are ignored.
    """
    rules = learn_quality_rules(documents, labels, limit)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    counted = text_statistics(documents.select("doc_id", "text"))
    return counted.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & keeps(rules))
