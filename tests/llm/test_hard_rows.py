"""Rows without a doc_id or with a repeated one, ties, templates and very long runs of blanks."""

import os

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from test_corpus import classes_by_hand, changed, documents, prose
from tidelake.llm import importance, mixing, near, packing, warc


def test_large_buckets_give_the_classes_of_a_full_comparison(spark, monkeypatch):
    """Near-copies of several originals that share a template, in buckets far above the block size."""
    monkeypatch.setattr(near, "BLOCK", 8)
    rng = np.random.default_rng(21)
    template = prose(120, rng)
    originals = [f"{template} {prose(int(n), rng)}" for n in rng.integers(25, 60, 30)]
    texts = [changed(text, int(rng.integers(0, 5)), rng) for text in originals for _ in range(int(rng.integers(1, 9)))]
    texts += [changed(originals[0], 3, rng) for _ in range(40)]
    got = {r.doc_id: r.class_id for r in near.near_duplicates(documents(spark, texts), bands=15, rows=1).collect()}
    assert [got[i] for i in range(len(texts))] == classes_by_hand(texts)


def test_documents_of_a_template_are_not_compared_in_all_pairs(spark, monkeypatch):
    dealt, whole = [], near._plausible

    def counted(rows, *rest):
        dealt.append(rows.count())
        return whole(rows, *rest)

    monkeypatch.setattr(near, "_plausible", counted)
    rng = np.random.default_rng(22)
    template = prose(150, rng)
    for n in (600, 1200):
        near.near_duplicates(documents(spark, [f"{template} {prose(34, rng)}" for _ in range(n)]))
    assert dealt[2] + dealt[3] < 2.5 * (dealt[0] + dealt[1])


def rows_without_ids(spark, texts):
    return documents(spark, texts).withColumn("doc_id", F.when(F.col("doc_id") % 3 == 0, 7).when(F.col("doc_id") % 3 == 1, None).cast("long"))


def test_near_duplicates_keep_one_row_of_each_class_whatever_its_doc_id(spark):
    rng = np.random.default_rng(23)
    texts = [text for text in (prose(60, rng) for _ in range(20)) for _ in range(3)]
    got = near.near_duplicates(rows_without_ids(spark, texts)).collect()
    assert len(got) == 60 and {r.class_size for r in got} == {3}
    assert sum(r.kept for r in got) == 20
    assert all(r.class_id == 7 for r in got)  # of each class, the row with a doc_id stays


def test_mixing_and_resampling_lose_no_row_for_want_of_a_doc_id(spark):
    docs = rows_without_ids(spark, [prose(20) for _ in range(3000)]).withColumn("source", F.lit("one"))
    copies = mixing.mix_sources(docs, {"one": 1.0})
    assert abs(copies.count() / 3000 - 1) < 0.1 and copies.select("text").distinct().count() > 1700  # 1 - 1/e of all
    labels = spark.createDataFrame([(7, 1)], "doc_id long, quality int")
    drawn = importance.resample(docs, labels, k=2000)
    assert drawn.count() == 3000 and drawn.where("kept").count() == 2000 and not drawn.where("kept IS NULL").count()


def test_equal_rows_are_drawn_up_to_k(spark):
    docs = spark.range(1000).select(F.lit(1).cast("long").alias("doc_id"), F.lit("the same text").alias("text"))
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert importance.resample(docs, labels, k=500).where("kept").count() == 500


def test_very_long_runs_of_blanks_are_packed(spark):
    texts = [" " * 1_000_000, "a" + "\n" * 600_000 + "b"]
    pieces = packing.pack_documents(documents(spark, texts)).groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all"))
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = {i: len(library.encode(t, add_special_tokens=False).ids) + 1 for i, t in enumerate(texts)}
    assert {r.doc_id: r.n for r in pieces.collect()} == want == {r.doc_id: r["all"] for r in pieces.collect()}


def test_archives_are_read_by_as_many_tasks_as_their_bytes_need(spark):
    rows = [(i, f"u{i}", prose(200)) for i in range(200)]
    pages = spark.createDataFrame(rows + rows[:1], "page_id long, url string, html string")
    folder = warc.archive_folder(pages)
    index = warc.write_archives(pages, folder)
    size = index.agg(F.sum("length")).first()[0]
    read = warc.read_records(index, folder, task_bytes=size // 20)
    assert read.count() == 201
    assert read.select(F.spark_partition_id()).distinct().count() >= 15
