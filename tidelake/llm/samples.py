"""Bounded, repeatable samples of labelled rows for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_rows(df: DataFrame, key: str, limit: int) -> DataFrame:
    """At most ``limit`` rows of ``df``: those whose ``key`` hashes lowest, the same in every run."""
    return df.where(F.col(key).isNotNull()).orderBy(F.xxhash64(F.col(key), F.lit(11)), F.col(key)).limit(limit)


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """(doc_id, text, label) of a bounded sample of labelled documents.

    The sample has at most ``limit`` rows of two small numbers, which bounds its broadcast.
    """
    chosen = sample_rows(
        labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).cast("int").alias("label")),
        "doc_id",
        limit,
    )
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
