import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidelake.plans.lake import append_batch, read_lake, table_path, write_snapshot, write_snapshots


def snapshot(spark, ids):
    return spark.createDataFrame([(i, f"v{i}") for i in ids], "vendor_id bigint, name string")


def days(df):
    return sorted((r.run_date, r.n) for r in df.groupBy("run_date").agg(F.count("*").alias("n")).collect())


def test_whole_table_overwrite_keeps_only_the_newest_date(spark, tmp_path):
    path = str(tmp_path / "lake" / "src" / "t")
    write_snapshot(snapshot(spark, [1, 2, 3]), path, "2025-01-01", replace="table")
    write_snapshot(snapshot(spark, [2]), path, "2025-01-02", replace="table")
    write_snapshot(snapshot(spark, [2]), path, "2025-01-02", replace="table")
    assert days(read_lake(spark, path)) == [(dt.date(2025, 1, 2), 1)]


def test_per_date_replacement_keeps_history_and_reruns_replace_the_day(spark, tmp_path):
    path = str(tmp_path / "t")
    write_snapshot(snapshot(spark, [1, 2, 3]), path, "2025-01-01", replace="partition")
    write_snapshot(snapshot(spark, [2, 4]), path, "2025-01-02", replace="partition")
    write_snapshot(snapshot(spark, [2, 4]), path, "2025-01-02", replace="partition")
    assert days(read_lake(spark, path)) == [(dt.date(2025, 1, 1), 3), (dt.date(2025, 1, 2), 2)]


def test_snapshots_of_several_dates_replace_their_own_and_share_one_read(spark, tmp_path):
    path = str(tmp_path / "t")
    write_snapshot(snapshot(spark, [1, 2, 3]), path, "2025-01-01", replace="partition")
    write_snapshot(snapshot(spark, [9]), path, "2025-01-02", replace="partition")
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        reads.add(1)
        yield from batches

    source = snapshot(spark, [2, 2, 4, None]).coalesce(1)
    shared = source.mapInArrow(counted, source.schema).repartition(2, "vendor_id")
    third, fourth = dt.date(2025, 1, 3), dt.date(2025, 1, 4)
    by_date = {dt.date(2025, 1, 2): shared, third: shared.withColumn("name", F.upper("name")), fourth: snapshot(spark, [1]).where("vendor_id < 0")}
    assert list(write_snapshots(by_date, path).values()) == [4, 4, 0]
    assert reads.value == 1
    lake = read_lake(spark, path)
    assert days(lake) == [(dt.date(2025, 1, 1), 3), (dt.date(2025, 1, 2), 4), (third, 4)]
    assert sorted(r.name for r in lake.where(F.col("run_date") == third).collect()) == ["V2", "V2", "V4", "VNONE"]
    assert spark.read.parquet(f"{path}/run_date=2025-01-04").columns == ["vendor_id", "name"]


def test_failed_per_date_write_leaves_the_lake_as_it_was(spark, tmp_path):
    path = str(tmp_path / "t")
    write_snapshot(snapshot(spark, [1, 2]), path, "2025-01-01", replace="partition")
    bad = snapshot(spark, [1, 2]).withColumn("name", F.raise_error(F.lit("interrupted")).cast("string"))
    with pytest.raises(Exception):
        write_snapshot(bad, path, "2025-01-02", replace="partition")
    assert days(read_lake(spark, path)) == [(dt.date(2025, 1, 1), 2)]


def test_empty_snapshot_leaves_a_readable_partition_and_clears_the_day(spark, tmp_path):
    path = str(tmp_path / "t")
    write_snapshot(snapshot(spark, [1]), path, "2025-01-02", replace="partition")
    rows = write_snapshot(snapshot(spark, [1]).where("vendor_id < 0"), path, "2025-01-02", replace="partition")
    back = read_lake(spark, path)
    assert rows == 0
    assert back.columns == ["vendor_id", "name", "run_date"]
    assert back.count() == 0


def test_rows_written_is_counted_during_the_write(spark, tmp_path):
    assert write_snapshot(snapshot(spark, range(10)), str(tmp_path / "t"), "2025-01-02") == 10


@pytest.mark.parametrize("source,table", [("", "t"), ("s", ""), ("s", "../t"), ("s/x", "t"), ("s", " t")])
def test_unsafe_names_never_make_a_lake_path(source, table):
    with pytest.raises(ValueError):
        table_path("/lake", source, table)


def test_table_path_turns_dots_into_underscores():
    assert table_path("/lake/", "postgres_source", "production.vendors") == "/lake/postgres_source/production_vendors"


def test_append_batches_create_the_table_and_a_rerun_appends_nothing(spark, tmp_path):
    target = str(tmp_path / "bookings")
    append_batch(snapshot(spark, [1, 2]), target, "base")
    append_batch(snapshot(spark, [2, 3]), target, "feed-1")
    append_batch(snapshot(spark, [2, 3]), target, "feed-1")
    assert sorted(r.vendor_id for r in spark.read.parquet(target).collect()) == [1, 2, 2, 3]
