"""Approximate results against exact brute-force counts, on the project's tables and on made-up skew."""

import os

import pytest
from pyspark.sql import functions as F

from tidelake.jobs import quality, reads
from tidelake.operators.profiles import heavy_hitters, key_quantiles, top_k


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip("no tables")
    return path


def test_approx_profile_within_five_percent_and_exact_when_small(spark, folder):
    exact = {(r.table_name, r.column_name): r for r in quality.column_profile(spark, folder).collect()}
    approx = quality.approx_column_profile(spark, folder).collect()
    assert len(approx) == len(exact) == 24
    for r in approx:
        e = exact[(r.table_name, r.column_name)]
        assert (r.n_rows, r.null_count) == (e.n_rows, e.null_count)
        if e.distinct_count < 100:
            assert r.approx_distinct == e.distinct_count
        else:
            assert abs(r.approx_distinct - e.distinct_count) <= 0.05 * e.distinct_count


def test_approx_booked_vendors_within_two_percent(spark, folder):
    got = {r.source_name: r for r in quality.approx_distinct_booked_vendors(spark, folder).collect()}
    for prefix, source in (("pg", "postgres_source"), ("my", "mysql_source")):
        b = spark.read.parquet(f"{folder}/{prefix}_bookings.parquet")
        exact = b.where(F.col("vendor_id").isNotNull()).select("vendor_id").distinct().count()
        assert got[source].n_bookings == b.count()
        assert abs(got[source].approx_vendors - exact) <= 0.02 * exact


def check_heavy(rows, counts, n):
    est = {r[0]: r[1] for r in rows}
    assert len(est) == len(rows)
    for v, c in counts.items():
        if c >= 0.01 * n:
            assert v in est
        if c < 0.005 * n:
            assert v not in est
    for v, e in est.items():
        assert abs(e - counts[v]) <= 0.005 * n


def test_heavy_vendors_bounds(spark, folder):
    b = spark.read.parquet(f"{folder}/pg_bookings.parquet").where(F.col("vendor_id").isNotNull())
    counts = {r.vendor_id: r["count"] for r in b.groupBy("vendor_id").count().collect()}
    rows = [(r.vendor_id, r.est_bookings) for r in quality.approx_heavy_vendors(spark, folder).collect()]
    check_heavy(rows, counts, b.count())


def test_heavy_hitters_on_a_third_of_rows_in_one_key(spark):
    # Made-up skew: key 0 holds a third of the rows, keys 1..20 share a third, the rest is a long tail.
    df = spark.range(30_000).select(
        F.when(F.col("id") % 3 == 0, F.lit(0))
        .when(F.col("id") % 3 == 1, 1 + F.col("id") % 20)
        .otherwise(1000 + F.col("id"))
        .alias("k")
    ).repartition(6)
    counts = {r.k: r["count"] for r in df.groupBy("k").count().collect()}
    rows = [(r.k, r.est_count) for r in heavy_hitters(df, "k").collect()]
    check_heavy(rows, counts, 30_000)


def test_split_key_quantiles_bounds(spark, folder):
    keys = sorted(r.vendor_id for r in spark.read.parquet(f"{folder}/pg_bookings.parquet")
                  .where(F.col("vendor_id").isNotNull()).select("vendor_id").collect())
    n = len(keys)
    got = sorted((r.cut, r.boundary) for r in reads.split_key_quantiles(spark, folder).collect())
    assert [c for c, _ in got] == list(range(1, 10))
    bounds = [b for _, b in got]
    assert bounds == sorted(bounds)
    import bisect

    for i, b in got:
        assert bisect.bisect_left(keys, b) <= i * n / 10 + 0.01 * n
        assert bisect.bisect_right(keys, b) >= i * n / 10 - 0.01 * n


def test_quantiles_of_a_single_hot_key(spark):
    df = spark.range(1000).select(F.when(F.col("id") < 900, F.lit(5)).otherwise(F.col("id")).alias("k"))
    got = [r.boundary for r in key_quantiles(df, "k").orderBy("cut").collect()]
    assert got[:8] == [5] * 8


def test_top_k_counts_nulls_in_the_share_only(spark):
    df = spark.createDataFrame([(k,) for k in [None] * 4 + [3, 3, 2, 2, 9, 1]], "k bigint")
    assert [tuple(r) for r in top_k(df, "k", 3).collect()] == [(2, 2, 0.2), (3, 2, 0.2), (1, 1, 0.1)]
    assert top_k(df.limit(0), "k", 3).collect() == []
