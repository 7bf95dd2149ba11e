"""Long periods of a condition against a plain loop over all changes, whatever order they arrive in."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from test_streaming import write_file
from tidelake.streaming import stalled
from tidelake.streaming.changes import file_stream

DDL = "booking_id bigint, lsn bigint, changed_at timestamp_ntz, status string"
DAY = dt.timedelta(hours=24)
START = dt.datetime(2024, 12, 1)


def made_changes(seed, keys=12, n=240):
    """Made-up changes: one busy key, statuses with NULL, two copies in ten, times that grow with the lsn."""
    draw = random.Random(seed)
    rows = []
    for lsn in range(n):
        key = 0 if draw.random() < 0.3 else draw.randrange(keys)
        rows.append((key, lsn, START + dt.timedelta(hours=2 * lsn), draw.choice(["pending", "pending", "pending", "done", None])))
    return rows + draw.sample(rows, n // 5)


def long_periods(rows):
    clock = max(r[2] for r in rows)
    found, since = set(), {}
    for key, lsn, at, status in sorted(set(rows), key=lambda r: r[1]):
        if status == "pending":
            since.setdefault(key, (lsn, at))
        elif key in since:
            first, start = since.pop(key)
            if at - start > DAY:
                found.add((key, first, start, at))
    return found | {(key, first, start, None) for key, (first, start) in since.items() if clock - start > DAY}


def follow(spark, feed, run):
    stream = file_stream(spark, feed, "part*", max_files_per_trigger=1)
    stalled.watch_condition(stream, "booking_id", F.col("status") == "pending", DAY, f"{run}/out", f"{run}/ck")
    return {(r.booking_id, r.lsn, r.since, r.until) for r in stalled.reported_periods(spark, f"{run}/out").collect()}


@pytest.mark.parametrize("span", [7, 100_000])
def test_any_arrival_order_and_a_restart_give_the_periods_of_the_whole_feed(spark, tmp_path, monkeypatch, span):
    monkeypatch.setattr(stalled, "SPAN", span)
    rows = made_changes(span)
    random.Random(1).shuffle(rows)
    feed, run = str(tmp_path / "feed"), str(tmp_path / "run")
    for part, (a, b) in enumerate([(0, 90), (90, 200), (200, len(rows))]):
        write_file(spark, rows[a:b], DDL, f"{feed}/part{part}.parquet")
        assert follow(spark, feed, run) == long_periods(rows[:b])


def test_reported_while_open_once_and_taken_back_when_disproved(spark, tmp_path):
    feed, run = str(tmp_path / "feed"), str(tmp_path / "run")

    def at(hours):
        return START + dt.timedelta(hours=hours)

    def reported_in():
        return {r.lsn: r.reported_in for r in stalled.reported_periods(spark, f"{run}/out").collect()}

    write_file(spark, [(1, 10, at(0), "pending"), (2, 11, at(1), "pending"), (3, 12, at(24), "done")], DDL, f"{feed}/part0.parquet")
    assert follow(spark, feed, run) == set()  # exactly a day is not too long
    write_file(spark, [(3, 20, at(30), "done")], DDL, f"{feed}/part1.parquet")
    # Both are reported although neither booking changed again.
    assert follow(spark, feed, run) == {(1, 10, at(0), None), (2, 11, at(1), None)}
    assert reported_in() == {10: 1, 11: 1}
    # A late change ends the first period in time; the second one's end adds no new report.
    write_file(spark, [(1, 13, at(5), "done"), (2, 21, at(31), "done")], DDL, f"{feed}/part2.parquet")
    assert follow(spark, feed, run) == {(2, 11, at(1), at(31))}
    assert reported_in() == {11: 1}
    assert follow(spark, feed, run) == {(2, 11, at(1), at(31))}
