"""Erasure from kept snapshots, gaps of loads by update time, and balanced ranges, on hand-built rows."""

import datetime as dt
import os
from collections import Counter, defaultdict

from tidelake.functions.ranges import KeyCuts
from tidelake.jobs import history, reads
from tidelake.plans.lake import erase_keys, read_lake, write_snapshot

DAYS = [dt.date(2024, 5, day) for day in (1, 2, 3)]


def test_erasure_rewrites_only_days_that_hold_the_keys(spark, tmp_path):
    path = str(tmp_path / "lake")
    write_snapshot(spark.createDataFrame([(1, "a"), (2, "b")], "id long, x string"), path, DAYS[0], replace="partition")
    write_snapshot(spark.createDataFrame([(1, "a", 5)], "id long, x string, y int"), path, DAYS[1], replace="partition")
    write_snapshot(spark.createDataFrame([(2, "b")], "id long, x string"), path, DAYS[2], replace="partition")
    untouched = set(os.listdir(f"{path}/run_date=2024-05-02"))
    gone = spark.createDataFrame([(2,), (2,), (9,)], "id long")
    assert erase_keys(spark, path, gone, "id") == [DAYS[0], DAYS[2]]
    left = read_lake(spark, path).select("run_date", "id", "x", "y").orderBy("run_date").collect()
    assert list(map(tuple, left)) == [(DAYS[0], 1, "a", None), (DAYS[1], 1, "a", 5)]
    assert set(os.listdir(f"{path}/run_date=2024-05-02")) == untouched
    assert spark.read.parquet(f"{path}/run_date=2024-05-03").count() == 0
    assert erase_keys(spark, path, gone, "id") == []


def test_changes_missed_by_a_load_by_update_time(spark):
    columns = "id long, x string, updated_at timestamp_ntz"
    early, late = dt.datetime(2024, 5, 1), dt.datetime(2024, 5, 2)
    old = [(1, "a", early), (2, "b", early), (3, "c", early), (4, None, early), (5, "e", None)]
    new = [(1, "A", late), (2, "B", early), (4, None, None), (5, None, None), (6, "f", late), (7, "g", early)]
    frames = spark.createDataFrame(old, columns), spark.createDataFrame(new, columns)
    got = history.missed_by_update_time(*frames, "id", ["x"])
    assert sorted(map(tuple, got.collect())) == [(2, "update"), (3, "delete"), (5, "update"), (7, "insert")]
    undated = spark.createDataFrame([(1, "A", None)], columns)
    got = history.missed_by_update_time(undated, frames[1], "id", ["x"])
    assert sorted(map(tuple, got.collect())) == [(4, "insert"), (5, "insert")]


def test_balanced_ranges_hold_about_a_tenth_each(spark, data_dir):
    for folder in ("sf0.001", "sf0.01"):
        rows = reads.balanced_range_read(spark, os.path.join(data_dir, folder)).select("vendor_id", "read_partition").collect()
        ranges, ends = defaultdict(Counter), {}
        for vendor, part in rows:
            if vendor is None:
                assert part == 0
            else:
                ranges[part][vendor] += 1
                assert ends.setdefault(vendor, part) == part
        n = sum(sum(c.values()) for c in ranges.values())
        assert all(sum(c.values()) - max(c.values()) <= 0.12 * n + 1 for c in ranges.values())
        assert [ends[v] for v in sorted(ends)] == sorted(ends.values()) and set(ends.values()) <= set(range(10))


def test_cut_predicates_take_every_key_once(spark):
    keys = spark.createDataFrame([(k,) for k in (None, -5, 1, 2, 3, 4, 9)], "k long")
    for ends in ((), (2,), (2, 2, 4)):
        parts = [keys.where(p).count() for p in KeyCuts(ends).predicates("k")]
        assert sum(parts) == 7
        assert sorted(parts) == sorted(r["count"] for r in keys.groupBy(KeyCuts(ends).index(keys.k)).count().collect())
