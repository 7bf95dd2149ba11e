"""Corpus jobs over a folder of Parquet tables: documents, labels, pages, conversations.

Each job is a function of (spark, folder) that applies one operator to its whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.llm import exact, html, importance, mixing, near, packing, pieces, rules, toxicity, warc


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html.extract_articles(_table(spark, folder, "pages"))


def exact_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that are equal apart from blanks, and which of them stays."""
    return exact.exact_duplicates(_table(spark, folder, "documents"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and the verdict of rules learned from the labels."""
    verdicts = rules.quality_verdicts(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return verdicts.select("doc_id", *counts, "base_failed", "kept")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; a third of the ids is held out of training."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = toxicity.learn_toxicity(documents, labels.where(~held_out))
    return toxicity.score_toxicity(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Importance weights of all documents towards good text, and the documents drawn by them."""
    return importance.resample(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents repeated so that small sources weigh more, in random order."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share most of their runs of five words."""
    return near.near_duplicates(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and read every record back through the index."""
    pages = _table(spark, folder, "pages")
    where = warc.archive_folder(pages)
    return warc.read_records(warc.write_archives(pages, where), where).drop("url", "html")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's ids in a SentencePiece vocabulary, and of the text read back from them."""
    encoded = pieces.encode_documents(_table(spark, folder, "documents"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
