"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame; its result is written as Parquet and
read again as the next stage's docs.  All but the last return the columns of documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.llm.exact import exact_duplicates
from tidelake.llm.importance import resample
from tidelake.llm.mixing import mix_sources
from tidelake.llm.near import near_duplicates
from tidelake.llm.packing import pack_documents
from tidelake.llm.tables import stored


def _kept(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps.

    It names them by doc_id.  Where some of these are null or repeated, it is given other numbers in
    their place, one for each row, with the doc_id itself in ``__doc_id``.  Rows without one have the greatest
    numbers, so that others stay before them.
    """
    rows = docs
    if docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").head(1):
        last = F.when(F.col("doc_id").isNull(), F.lit(1 << 62)).otherwise(F.lit(0))
        rows = docs.withColumn("__doc_id", F.col("doc_id")).withColumn("doc_id", F.monotonically_increasing_id() + last)
        rows = stored(rows, "numbered")  # the numbers would differ if they were computed again
    kept = rows.join(judge(rows).where("kept").select("doc_id"), "doc_id", "left_semi")
    if rows is not docs:
        kept = kept.withColumn("doc_id", F.col("__doc_id"))
    return kept.select(*docs.columns)


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that do not resemble text labelled as good."""

    def judge(rows: DataFrame) -> DataFrame:
        labels = spark.read.parquet(f"{folder}/labels.parquet")
        if "__doc_id" in rows.columns:  # labels name documents by their own doc_id
            labels = labels.withColumnRenamed("doc_id", "__doc_id").join(rows.select("__doc_id", "doc_id"), "__doc_id")
        return resample(rows, labels)

    return _kept(docs, judge)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that is equal apart from blanks."""
    return _kept(docs, exact_duplicates)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return _kept(docs, near_duplicates)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sources repeated or thinned towards their target weights, in random order."""
    return mix_sources(docs).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of 1024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", quality),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("source mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
