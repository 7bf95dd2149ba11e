"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up what single terms say.  A factorization machine also gives every term a short
vector, and the product of two terms' vectors says what they mean together: an insult beside the
name of a group is worse than either.  All pairs of a text cost one pass over its terms.

Terms are lower-case words and their first four and six bytes, so unseen forms of a known stem count.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.llm.samples import labelled_texts
from tidelake.llm.words import BLANKS, byte_set, segment_hashes, segment_starts, slices, utf8

TERM_BITS = 20
PREFIXES = (None, 4, 6)
SEPARATORS = BLANKS + bytes(b for b in range(33, 127) if not chr(b).isalnum())
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


def terms(column: pa.Array, used: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed terms of every text, sorted, and the n + 1 offsets of the texts.

    ``used`` is a truth table of the hashed terms that matter; others are left out.
    """
    data, offsets = utf8(column)
    data, table = _LOWER[data], byte_set(SEPARATORS)
    starts = segment_starts(data, offsets, table)
    text = np.searchsorted(offsets, starts, "right").astype(np.uint64) - np.uint64(1)
    kinds = []
    for k, prefix in enumerate(PREFIXES):
        hashed = (segment_hashes(data, starts, table, prefix) + np.uint64(k)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - TERM_BITS)
        there = slice(None) if used is None else used[hashed]
        kinds.append(text[there] << np.uint64(TERM_BITS) | hashed[there])
    codes = np.unique(np.concatenate(kinds))
    at = np.searchsorted(codes, np.arange(len(offsets), dtype=np.uint64) << np.uint64(TERM_BITS))
    return (codes & np.uint64((1 << TERM_BITS) - 1)).astype(np.int32), at


class FactorizationMachine(NamedTuple):
    """Weights by position; ``position`` maps a hashed term to its position, 0 if it is not used."""

    position: np.ndarray
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def margins(self, used: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The log odds of each text, given the positions of its terms (0 has no weight)."""
        total = np.concatenate([[0.0], np.cumsum(self.linear[used])])
        vectors = self.factors[used]
        sums = np.concatenate([np.zeros((1, vectors.shape[1])), np.cumsum(vectors, axis=0)])
        squares = np.concatenate([[0.0], np.cumsum((vectors**2).sum(axis=1))])
        pairs = ((sums[at[1:]] - sums[at[:-1]]) ** 2).sum(axis=1) - (squares[at[1:]] - squares[at[:-1]])
        return self.bias + total[at[1:]] - total[at[:-1]] + pairs / 2

    def scores(self, hashed: np.ndarray, at: np.ndarray) -> np.ndarray:
        used = self.position[hashed]
        there = used > 0
        at = np.concatenate([[0], np.cumsum(there)])[at]
        return 1 / (1 + np.exp(-np.clip(self.margins(used[there], at), -50, 50)))


def count_terms(hashed: np.ndarray, at: np.ndarray, y: np.ndarray) -> np.ndarray:
    """By hashed term, in how many texts it occurs and in how many toxic ones."""
    size = 1 << TERM_BITS
    return np.stack([np.bincount(hashed, minlength=size), np.bincount(hashed[np.repeat(y > 0, np.diff(at))], minlength=size)])


def select_terms(counts: np.ndarray, share: float, most: int = 1 << 14) -> np.ndarray:
    """The hashed terms whose presence depends most on the label, by the chi-squared statistic.

    ``counts`` are those of :func:`count_terms`, and ``share`` is the toxic share of the texts.
    """
    there, toxic = counts
    score = np.abs(toxic - there * share) / np.sqrt(np.maximum(there * share * (1 - share), 1e-9))
    score[(there < 3) | (score < 4)] = 0
    order = np.argsort(-score, kind="stable")[:most]
    return order[score[order] > 0]


def fit(hashed: np.ndarray, at: np.ndarray, y: np.ndarray, chosen: np.ndarray, factors: int = 8, epochs: int = 30, seed: int = 3) -> FactorizationMachine:
    """Fit weights of the ``chosen`` terms by adaptive gradient descent on the log loss, in batches of 64 texts."""
    position = np.zeros(1 << TERM_BITS, np.int32)
    position[chosen] = np.arange(1, len(chosen) + 1)
    rng = np.random.default_rng(seed)
    share = min(max(y.mean(), 1e-3), 1 - 1e-3)
    linear = np.zeros(len(chosen) + 1)
    vectors = rng.normal(0, 0.01, (len(chosen) + 1, factors))
    vectors[0] = 0
    model = FactorizationMachine(position, 0.0, linear, vectors)
    weight = np.where(y > 0, min(10.0, (1 - share) / share), 1.0)  # toxic texts are few: a miss costs more
    used = position[hashed]
    rows = [used[a:b][used[a:b] > 0] for a, b in zip(at[:-1], at[1:])]
    g_bias, g_linear, g_vectors = 1e-6, np.full_like(linear, 1e-6), np.full_like(vectors, 1e-6)
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for start in range(0, len(order), 64):
            batch = order[start : start + 64]
            ids = np.concatenate([rows[i] for i in batch])
            sizes = np.array([len(rows[i]) for i in batch])
            ends = np.concatenate([[0], np.cumsum(sizes)])
            error = (1 / (1 + np.exp(-np.clip(model.margins(ids, ends), -50, 50))) - y[batch]) * weight[batch]
            each = np.repeat(error, sizes)
            there, where = np.unique(ids, return_inverse=True)
            counts = np.bincount(where, minlength=len(there))
            # A text's gradient for a term's vector is the sum of the other terms' vectors.
            own = model.factors[ids]
            sums = np.concatenate([np.zeros((1, factors)), np.cumsum(own, axis=0)])
            others = np.repeat(sums[ends[1:]] - sums[ends[:-1]], sizes, axis=0) - own
            step = np.bincount(where, weights=each, minlength=len(there)) + 1e-5 * counts * linear[there]
            g_linear[there] += step**2
            linear[there] -= 0.3 * step / np.sqrt(g_linear[there])
            for f in range(factors):
                step = np.bincount(where, weights=each * others[:, f], minlength=len(there)) + 1e-2 * counts * vectors[there, f]
                g_vectors[there, f] += step**2
                vectors[there, f] -= 0.02 * step / np.sqrt(g_vectors[there, f])
            # A bias near zero leaves a single telling term enough weight to decide.
            pull = error.sum() + 0.05 * len(batch) * model.bias
            g_bias += pull**2
            model = model._replace(bias=model.bias - 0.3 * pull / np.sqrt(g_bias))
    return model


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per term of a task's texts; the row of term -1 counts the texts themselves."""
    counts, texts = np.zeros((2, 1 << TERM_BITS), np.int64), np.zeros(2, np.int64)
    for batch in slices(batches, "text"):
        y = batch.column(2).to_numpy()
        counts += count_terms(*terms(batch.column(1)), y)
        texts += (len(y), (y > 0).sum())
    found = np.flatnonzero(counts[0])
    columns = [np.append(found, -1), *(np.append(c[found], n) for c, n in zip(counts, texts))]
    yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=["term", "there", "toxic"])


def _chosen_terms(chosen: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = np.zeros(1 << TERM_BITS, bool)
        used[chosen] = True
        for batch in slices(batches, "text"):
            hashed, at = terms(batch.column(1), used)
            lists = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(hashed))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, batch.column(2)], names=["doc_id", "terms", "label"])

    return run


def learn_toxicity(documents: DataFrame, labels: DataFrame, limit: int = 20_000) -> FactorizationMachine:
    """A model of ``labels.toxic`` from at most ``limit`` labelled documents.

    Tasks count the terms, and Spark's driver receives one row per hashed term, of which there are
    at most 2^20.  It then gathers only the chosen terms of each text, so long texts need no more
    memory there.  Without labels every text scores the same low rate.
    """
    sample = labelled_texts(documents, labels, "toxic", limit).select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "label")
    counted = sample.mapInArrow(_count, "term long, there long, toxic long").groupBy("term")
    term, *sums = (c.to_numpy() for c in counted.agg(F.sum("there"), F.sum("toxic")).toArrow().columns)
    n, toxic = (int(c[term < 0].sum()) for c in sums)
    if not n:
        return FactorizationMachine(np.zeros(1 << TERM_BITS, np.int32), -3.0, np.zeros(1), np.zeros((1, 1)))
    counts = np.zeros((2, 1 << TERM_BITS), np.int64)
    counts[:, term[term >= 0]] = [c[term >= 0] for c in sums]
    chosen = select_terms(counts, toxic / n)
    table = sample.mapInArrow(_chosen_terms(chosen), "doc_id long, terms array<int>, label int").toArrow().combine_chunks().sort_by("doc_id")
    lists = table.column("terms").combine_chunks()
    y = table.column("label").to_numpy().astype(np.float64)
    return fit(lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())]), y, chosen)


def _score(model: FactorizationMachine):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = model.position > 0
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(*terms(batch.column(1), used)))], names=["doc_id", "score"])

    return run


def score_toxicity(documents: DataFrame, model: FactorizationMachine, threshold: float = 0.7) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from ``threshold``) for every document.

    A null or empty text has no terms and scores the model's base rate.  Repeated rows are scored
    again, an empty table gives no rows, and other columns are ignored.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    scores = texts.mapInArrow(_score(model), "doc_id long, score double")
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
