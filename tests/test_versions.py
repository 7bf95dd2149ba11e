"""Lake tables replaced at once: what readers see before, during and after refreshes and failures."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidelake.jobs import upkeep
from tidelake.plans.versions import VersionedTable, files_of, maintain


def rows(df):
    return sorted(map(tuple, df.collect()))


def numbers(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "id long")


def test_readers_keep_the_old_version_until_the_new_one_is_named(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    with pytest.raises(ValueError):
        table.read()
    first = table.refresh(numbers(spark, 1, 2))
    reader = table.read()
    staged = table.stage(numbers(spark, 3))
    assert rows(table.read()) == [(1,), (2,)]
    table.publish(staged)
    assert rows(table.read()) == [(3,)] and rows(reader) == [(1,), (2,)]
    with pytest.raises(Exception):
        table.refresh(numbers(spark, 4, 5).withColumn("id", F.when(F.col("id") == 5, F.raise_error(F.lit("lost")).cast("long")).otherwise(F.col("id"))))
    assert rows(table.read()) == [(3,)]
    table.publish(first)
    assert rows(table.read()) == [(1,), (2,)] and table.history() == [first, staged, first]


def change_table(spark, path):
    table = VersionedTable(spark, str(path))
    days = spark.createDataFrame([(i, f"2024-01-{1 + i % 6:02d}") for i in range(600)], "lsn long, day string")
    days = days.withColumn("day", F.to_date("day"))
    table.refresh(days.repartition(7), ["day"])
    table.append(days.where("lsn < 60").withColumn("lsn", F.col("lsn") + 600).repartition(3), ["day"])
    return table


def test_maintenance_keeps_the_newest_dates_in_few_files(spark, tmp_path):
    table = change_table(spark, tmp_path / "t")
    before = table.read().where("day >= '2024-01-03'")
    assert files_of(before, "day").agg(F.min("n_files")).first()[0] > 1
    maintain(table, "day", 4, F.col("lsn"))
    after = table.read()
    assert rows(after) == rows(before)
    assert {r.n_files for r in files_of(after, "day").collect()} == {1}
    maintain(table, "day", 4, F.col("lsn"))
    assert rows(table.read()) == rows(before)


def test_large_dates_are_merged_to_several_files(spark, tmp_path):
    table = change_table(spark, tmp_path / "t")
    size = files_of(table.read(), "day").agg(F.max("n_bytes")).first()[0]
    merging = "spark.sql.adaptive.coalescePartitions.enabled"  # would put these tiny parts into one task
    spark.conf.set(merging, "false")
    try:
        maintain(table, "day", 2, F.col("lsn"), file_bytes=size // 3)
    finally:
        spark.conf.unset(merging)
    files = [r.n_files for r in files_of(table.read(), "day").collect()]
    assert len(files) == 2 and all(2 <= n <= 4 for n in files)


@pytest.mark.parametrize("broken", ["stage", "publish"])
def test_maintenance_that_fails_at_any_step_loses_no_row(spark, tmp_path, monkeypatch, broken):
    table = change_table(spark, tmp_path / "t")
    before = rows(table.read())

    def fail(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, broken, fail)
        with pytest.raises(RuntimeError):
            maintain(table, "day", 2, F.col("lsn"))
    assert rows(table.read()) == before


def test_clustered_files_are_even_and_narrow(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    files = upkeep.clustered_lake_layout(spark, folder).collect()
    bookings = spark.read.parquet(f"{folder}/pg_bookings.parquet").select("vendor_id", "created_at").collect()
    assert len(files) == 64 and sum(f.n_rows for f in files) == len(bookings)
    assert max(f.n_rows for f in files) <= 0.05 * len(bookings)
    for column in ("vendor_id", "created_at"):
        counts = Counter(b[column] for b in bookings if b[column] is not None)
        counts = {value: n for value, n in counts.items() if n <= 0.05 * len(bookings)}
        bounds = [(f[f"min_{column}"], f[f"max_{column}"]) for f in files if f[f"min_{column}"] is not None]
        read = sum(n * sum(low <= value <= high for low, high in bounds) for value, n in counts.items())
        assert read / sum(counts.values()) / 64 <= 0.35
