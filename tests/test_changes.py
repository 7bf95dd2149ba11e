import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tidelake.jobs import changes as jobs
from tidelake.operators.changes import (
    apply_summary, change_history, latest_changes, merge_changes, merge_summaries, snapshot_diff, summarize_by_moment,
)
from tidelake.operators.maintenance import apply_updates, assign_surrogate_keys, fill_defaults, upsert

VALUES = ["vendor_id", "status", "total_amount"]
SNAP = "booking_id bigint, vendor_id bigint, status string, total_amount decimal(10,2), created_at timestamp_ntz, updated_at timestamp_ntz"
CHG = ("lsn bigint, op string, booking_id bigint, vendor_id bigint, status string, total_amount decimal(10,2), "
       "changed_at timestamp_ntz, received_at timestamp_ntz")


def t(day, hour=0):
    return dt.datetime(2024, 12, day, hour)


def data(spark):
    snap = spark.createDataFrame([
        (1, 7, "pending", Decimal("10.00"), t(1), t(1)),
        (2, 7, "pending", Decimal("20.00"), None, t(1)),
        (3, 8, "confirmed", None, t(1), None),
    ], SNAP)
    changes = spark.createDataFrame([
        # booking 1: update, then a late-arriving older update, then a redelivered copy
        (10, "u", 1, 7, "confirmed", Decimal("11.00"), t(2), t(2)),
        (9, "u", 1, 7, "cancelled", Decimal("9.00"), t(1, 5), t(3)),
        (10, "u", 1, 7, "confirmed", Decimal("11.00"), t(2), t(4)),
        # booking 2: deleted, then inserted again with NULL values
        (11, "d", 2, None, None, None, t(3), t(3)),
        (12, "c", 2, None, None, None, t(4), t(4)),
        # booking 4: update of a key absent from the snapshot, then a delete
        (13, "u", 4, 9, "pending", Decimal("5.00"), t(5), t(5)),
        (14, "d", 4, None, None, None, t(6), t(6)),
        # booking 5: new key
        (15, "c", 5, 9, "pending", Decimal("1.00"), t(7), t(7)),
    ], CHG)
    return snap, changes


def by_key(df):
    return {r.booking_id: r for r in df.collect()}


def test_merge_decides_by_lsn_and_handles_deletes_and_nulls(spark):
    snap, changes = data(spark)
    got = by_key(merge_changes(snap, changes, "booking_id", VALUES))
    assert set(got) == {1, 2, 3, 5}
    assert (got[1].status, got[1].updated_at, got[1].created_at) == ("confirmed", t(2), t(1))
    assert (got[2].status, got[2].vendor_id, got[2].created_at, got[2].updated_at) == (None, None, None, t(4))
    assert got[3].updated_at is None
    assert got[5].created_at == t(7)


def test_as_of_uses_only_changes_committed_by_then(spark):
    snap, changes = data(spark)
    got = by_key(merge_changes(snap, changes, "booking_id", VALUES, as_of=t(3)))
    assert set(got) == {1, 3}
    assert got[1].status == "confirmed"


def test_latest_change_counts_copies_once(spark):
    _, changes = data(spark)
    got = by_key(latest_changes(changes, "booking_id", VALUES))
    assert (got[1].lsn, got[1].n_changes) == (10, 2)
    assert (got[4].op, got[4].n_changes) == ("d", 2)


def test_history_versions_and_intervals(spark):
    snap, changes = data(spark)
    rows = change_history(snap, changes, "booking_id", VALUES, t(1)).where("booking_id in (1, 4)").collect()
    h = sorted((r.booking_id, r.version, r.lsn, r.valid_from, r.valid_to, r.is_deleted, r.is_current) for r in rows)
    assert h == [
        (1, 0, None, t(1), t(1, 5), False, False),
        (1, 1, 9, t(1, 5), t(2), False, False),
        (1, 2, 10, t(2), None, False, True),
        (4, 1, 13, t(5), t(6), False, False),
        (4, 2, 14, t(6), None, True, True),
    ]


def test_history_of_a_key_that_spans_partitions(spark):
    # Made-up feed: booking 5 has a third of all changes, more than any one range partition holds.
    ids = F.when(F.col("id") % 3 == 0, F.lit(5)).otherwise(F.col("id") % 7 + F.when(F.col("id") % 2 == 0, 0).otherwise(6))
    time = (F.lit("2024-12-02").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.col("id")))
    changes = spark.range(3000).select(
        F.col("id").alias("lsn"), F.lit("u").alias("op"), ids.alias("booking_id"), F.col("id").alias("vendor_id"),
        F.lit("s").alias("status"), F.lit(1).cast("decimal(10,2)").alias("total_amount"), time.alias("changed_at"), time.alias("received_at"),
    )
    snap = spark.createDataFrame([(5, 7, "s", None, t(1), t(1)), (99, 7, "s", None, t(1), t(1))], SNAP)
    versions = {5: [(None, t(1))], 99: [(None, t(1))]}
    for r in sorted(changes.collect(), key=lambda r: r.lsn):
        versions.setdefault(r.booking_id, []).append((r.lsn, r.changed_at))
    want = set()
    for key, rows in versions.items():
        start = 0 if rows[0][0] is None else 1
        for i, (lsn, since) in enumerate(rows):
            until = rows[i + 1][1] if i + 1 < len(rows) else None
            want.add((key, start + i, lsn, since, until, until is None))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        got = change_history(snap, changes, "booking_id", VALUES, t(1)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(got) == len(want)
    assert {(r.booking_id, r.version, r.lsn, r.valid_from, r.valid_to, r.is_current) for r in got} == want


def test_snapshot_diff_classifies_keys(spark):
    snap, changes = data(spark)
    new = merge_changes(snap, changes, "booking_id", VALUES)
    got = {r.booking_id: r.change_kind for r in snapshot_diff(snap, new, "booking_id", VALUES).collect()}
    assert got == {1: "update", 2: "update", 5: "insert"}


def test_apply_updates_stamp_modes(spark):
    snap, _ = data(spark)
    upd = spark.createDataFrame([
        (1, "u", 1, 7, "pending", Decimal("10.00"), t(2), t(2)),  # same values
        (2, "u", 3, 8, "confirmed", None, t(2), t(2)),  # same values, NULL amount
        (3, "u", 2, 7, None, Decimal("20.00"), t(2), t(2)),  # status to NULL
        (4, "u", 9, 1, "x", None, t(2), t(2)),  # absent key, ignored
    ], CHG)
    now = dt.datetime(2025, 1, 2)
    always = by_key(apply_updates(snap, upd, "booking_id", VALUES, now, "always"))
    on_change = by_key(apply_updates(snap, upd, "booking_id", VALUES, now, "on_change"))
    assert set(always) == {1, 2, 3}
    assert [always[k].updated_at for k in (1, 2, 3)] == [now, now, now]
    assert [on_change[k].updated_at for k in (1, 2, 3)] == [t(1), now, None]
    assert always[2].status is None


def test_upsert_latest_line_wins_and_rerun_changes_nothing(spark):
    snap, _ = data(spark)
    cols = ["booking_id", "vendor_id", "status", "total_amount", "created_at", "updated_at"]
    incoming = spark.createDataFrame([
        ("f1", 2, 1, None, "new", None, None, t(9)),
        ("f2", 2, 1, None, "newer", None, None, t(9)),
        ("f1", 3, 6, 1, "pending", None, None, t(9)),
    ], "file_name string, line_no int, booking_id bigint, vendor_id bigint, status string, "
       "total_amount decimal(10,2), created_at timestamp_ntz, updated_at timestamp_ntz")
    once = upsert(snap, incoming, "booking_id", ["file_name", "line_no"], cols)
    twice = upsert(once, incoming, "booking_id", ["file_name", "line_no"], cols)
    got = by_key(once)
    assert got[1].status == "newer" and got[1].created_at is None
    assert set(got) == {1, 2, 3, 6}
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_defaults_fill_absent_columns_and_omitted_values(spark):
    df = spark.createDataFrame([(1, None), (2, "done")], "id int, status string")
    now = dt.datetime(2025, 1, 2)
    out = fill_defaults(df, {"status": "pending", "updated_at": now}, ["status"], {"updated_at": "timestamp_ntz"})
    assert sorted((r.id, r.status, r.updated_at) for r in out.collect()) == [(1, "pending", now), (2, "done", now)]


def test_surrogate_keys_do_not_depend_on_input_partitioning(spark):
    rows = [(i, None if i % 7 == 0 else dt.datetime(2024, 1, 1 + i % 5)) for i in range(500)]
    df = spark.createDataFrame(rows, "booking_id bigint, created_at timestamp_ntz")
    order = [F.col("created_at").asc_nulls_first(), F.col("booking_id")]
    a = {r.booking_id: r.new_id for r in assign_surrogate_keys(df.repartition(7), order).collect()}
    b = {r.booking_id: r.new_id for r in assign_surrogate_keys(df.coalesce(1), order, start=1).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1, 501))
    expected = sorted(rows, key=lambda r: (r[1] is not None, r[1] or dt.datetime.min, r[0]))
    assert [a[r[0]] for r in expected] == list(range(1, 501))


def test_summaries_by_moment_give_the_table_as_of_each(spark):
    snap, changes = data(spark)
    moments = [t(2), t(3, 12), t(6)]
    summaries = summarize_by_moment(changes, "booking_id", VALUES, moments)
    seen = []
    for moment in moments:
        known = merge_summaries(summaries.where(F.col("moment") <= F.lit(moment)), "booking_id")
        got = apply_summary(snap, known, "booking_id", VALUES)
        assert sorted(map(str, got.collect())) == sorted(map(str, merge_changes(snap, changes, "booking_id", VALUES, as_of=moment).collect()))
        seen.append({r.booking_id: r.status for r in got.collect()})
    assert seen == [
        {1: "confirmed", 2: "pending", 3: "confirmed"},
        {1: "confirmed", 3: "confirmed"},
        {1: "confirmed", 2: None, 3: "confirmed"},
    ]


def test_backfill_writes_all_missed_dates_together_even_one_without_rows(spark, tmp_path, monkeypatch):
    snap, changes = data(spark)
    gone = [(20 + i, "d", i, None, None, None, t(7, 12), t(7, 12)) for i in (1, 2, 3, 5)]
    changes = changes.unionByName(spark.createDataFrame(gone, CHG))
    snap.write.parquet(str(tmp_path / "pg_bookings.parquet"))
    changes.write.parquet(str(tmp_path / "booking_changes.parquet"))
    single, together = [], []
    monkeypatch.setattr(jobs, "write_snapshot", lambda *a, write=jobs.write_snapshot, **k: single.append(a[2]) or write(*a, **k))
    monkeypatch.setattr(jobs, "write_snapshots", lambda *a, write=jobs.write_snapshots: together.extend(a[0]) or write(*a))
    got = {r.run_date: (r.n_bookings, r.total_amount) for r in jobs.backfill_missed_run_dates(spark, str(tmp_path)).collect()}
    assert (single, together) == ([dt.date(2024, 12, 1)], jobs.MISSED_DATES)
    assert len(got) == 7 and got[dt.date(2024, 12, 8)] == (0, None)
    for day in jobs.MISSED_DATES:
        rows = merge_changes(snap, changes, "booking_id", VALUES, as_of=dt.datetime.combine(day, jobs.RUN_HOUR)).collect()
        amounts = [r.total_amount for r in rows if r.total_amount is not None]
        assert got[day] == (len(rows), sum(amounts) if amounts else None)
