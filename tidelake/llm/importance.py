"""Quality filtering by importance resampling.

Two generative models of hashed byte n-grams are counted: one of target text (documents labelled as
good) and one of all raw text.  A document's log weight is the sum of the log ratios of its n-grams:
how much likelier the target model makes it than the raw one.  Adding Gumbel noise to the log
weights and taking the k greatest draws k documents without replacement in proportion to their
weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.llm.mixing import uniform
from tidelake.llm.samples import sample_rows
from tidelake.llm.tables import stored
from tidelake.llm.words import slices, utf8
from tidelake.operators.numbering import number_rows

GRAM = 4
BUCKET_BITS = 16


def gram_buckets(data: np.ndarray) -> np.ndarray:
    """The bucket of the n-gram that begins at each byte (the last ones wrap over zero bytes)."""
    code = np.zeros(len(data), np.uint32)
    padded = np.concatenate([data, np.zeros(GRAM - 1, np.uint8)])
    for k in range(GRAM):
        code = (code << np.uint32(8)) | padded[k : k + len(data)]
    return (code * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)


def _inside(offsets: np.ndarray, length: int) -> np.ndarray:
    """Which n-grams end within the text that they begin in."""
    keep = np.ones(length, dtype=bool)
    for k in range(1, GRAM):
        ends = offsets[1:] - k
        keep[ends[ends >= offsets[:-1]]] = False
    return keep


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    size = 1 << BUCKET_BITS
    raw, target = np.zeros(size, np.int64), np.zeros(size, np.int64)
    for batch in slices(batches, "text"):
        data, offsets = utf8(batch.column(0))
        good = np.repeat(batch.column(1).to_numpy(zero_copy_only=False).astype(bool), np.diff(offsets))
        buckets, keep = gram_buckets(data), _inside(offsets, len(data))
        raw += np.bincount(buckets[keep], minlength=size)
        target += np.bincount(buckets[keep & good], minlength=size)
    there = np.flatnonzero(raw)
    yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(raw[there]), pa.array(target[there])], names=["bucket", "raw", "target"])


def log_ratios(documents: DataFrame, target_ids: DataFrame) -> np.ndarray:
    """log P(n-gram | target) - log P(n-gram | raw) for every bucket.

    All documents count towards the raw model.  ``target_ids`` must be small: it is broadcast.  What
    reaches the Spark driver is one row per bucket, whatever the corpus.
    """
    marked = documents.join(F.broadcast(target_ids.select("doc_id").distinct().withColumn("good", F.lit(True))), "doc_id", "left")
    rows = marked.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("good", F.lit(False)).alias("good"))
    counts = rows.mapInArrow(_count, "bucket long, raw long, target long").groupBy("bucket").agg(F.sum("raw"), F.sum("target"))
    raw, target = np.ones(1 << BUCKET_BITS), np.ones(1 << BUCKET_BITS)
    for bucket, r, t in counts.collect():
        raw[bucket] += r
        target[bucket] += t
    # The target model is smoothed towards the raw one, and a ratio counts only as far as it exceeds
    # three standard errors: rare n-grams, and noise that would add up over a long text, say nothing.
    share = raw / raw.sum()
    target = target - 1 + 10 * share * len(share)
    ratio = np.log(target / target.sum() / share)
    error = np.sqrt(1 / (share * target.sum()) + 1 / raw)
    return (np.sign(ratio) * np.maximum(0, np.abs(ratio) - 3 * error)).astype(np.float32)


def _score(ratios: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = utf8(batch.column(1))
            values = np.where(_inside(offsets, len(data)), ratios[gram_buckets(data)], np.float32(0))
            sums = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
            weight = (sums[offsets[1:]] - sums[offsets[:-1]]) / GRAM  # each byte is in so many n-grams
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(weight)], names=["doc_id", "log_weight"])

    return run


def kth_greatest(df: DataFrame, column: str, k: int, few: int = 10_000) -> float:
    """The k-th greatest value of a column of finite doubles, exactly.

    Values are counted in equal bins and the bin that holds the answer is divided again, until it
    has few values or a single one.  Only counts and at most ``few`` values reach the Spark driver.
    """
    low, high = df.agg(F.min(column), F.max(column)).first()
    bins = 1024
    while True:
        inside = df.where(F.col(column).between(low, high))
        if low == high or inside.count() <= few:
            return sorted((r[0] for r in inside.select(column).limit(few).collect()), reverse=True)[k - 1] if low < high else low
        place = F.least(F.floor((F.col(column) - low) / (high - low) * bins), F.lit(bins - 1))
        counts = inside.groupBy(place.alias("bin")).agg(F.count(F.lit(1)).alias("n"), F.min(column).alias("lo"), F.max(column).alias("hi"))
        for row in sorted(counts.collect(), key=lambda r: -r["bin"]):
            if k <= row["n"]:
                low, high = row["lo"], row["hi"]
                break
            k -= row["n"]


def resample(
    documents: DataFrame, labels: DataFrame, target_limit: int = 20_000, tolerance: float = 1000.0, k: int | None = None, seed: int = 5
) -> DataFrame:
    """Draw the documents that resemble target text: doc_id, log_weight, key and kept, one row each.

    Target text is a sample of at most ``target_limit`` documents with ``labels.quality`` = 1; it
    bounds the model's labelled part only, the raw model counts every document.  ``k`` documents are
    kept: those with the greatest key (log weight plus Gumbel noise), ties by smaller doc_id, rows without one last.  Without
    ``k`` it is the number that rejection sampling would accept if a document could be ``tolerance``
    times likelier raw than as a target and still be sure to stay, so clean documents stay.

    Null and empty texts have weight 1 (log weight 0).  Without target documents all weights are 1
    and all rows stay.  Rows that repeat a doc_id and text get the same key.  An empty table gives no
    rows; other columns are ignored.
    """
    good = sample_rows(labels.where("quality = 1").select("doc_id").distinct(), "doc_id", target_limit)
    texts = documents.select("doc_id", "text")
    ratios = log_ratios(texts, good) if good.head(1) else np.zeros(1 << BUCKET_BITS, np.float32)
    scores = texts.withColumn("text", F.coalesce("text", F.lit(""))).mapInArrow(_score(ratios), "doc_id long, log_weight double")
    noise = -F.log(-F.log(uniform(F.col("doc_id"), seed=seed)))
    scores = stored(scores.withColumn("key", F.col("log_weight") + noise), "importance")
    if k is None:
        accepted = F.least(F.lit(1.0), tolerance * F.exp(F.least(F.col("log_weight"), F.lit(0.0))))
        k = round(scores.agg(F.coalesce(F.sum(accepted), F.lit(0.0))).first()[0])
    total = scores.count()
    if k >= total:
        return scores.withColumn("kept", F.lit(True))
    if k <= 0:
        return scores.withColumn("kept", F.lit(False))
    cut = kth_greatest(scores, "key", k)
    spare = k - scores.where(F.col("key") > cut).count()
    tied = scores.where(F.col("key") == cut)
    if tied.count() == spare:
        return scores.withColumn("kept", F.col("key") >= cut)
    numbered = number_rows(tied, [F.col("doc_id").asc_nulls_last()], "place")
    decided = scores.where(F.col("key") != cut).withColumn("kept", F.col("key") > cut)
    return decided.unionByName(numbered.withColumn("kept", F.col("place") <= spare).drop("place"))
