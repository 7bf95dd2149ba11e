import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidelake.jobs import streams
from tidelake.jobs.feed import FEED_RULES, LINE
from tidelake.operators.changes import merge_changes
from tidelake.streaming.changes import (
    current_table, file_stream, hourly_volume, land_changes, read_summaries, summarize_stream,
)
from tidelake.streaming.feed import ingest_feed_stream
from tidelake.streaming.incremental import extract_updated, last_commit, poll_incremental

VALUES = ["vendor_id", "status", "total_amount"]
CHG = ("lsn bigint, op string, booking_id bigint, vendor_id bigint, status string, total_amount decimal(10,2), "
       "changed_at timestamp_ntz, received_at timestamp_ntz")
LINES = "file_name string, line_no bigint, booking_id string, vendor_id string, status string, total_amount string, created_at string"
SNAP = "booking_id bigint, vendor_id bigint, status string, total_amount decimal(10,2), created_at timestamp_ntz, updated_at timestamp_ntz"


def t(day, hour=0):
    return dt.datetime(2024, 12, day, hour)


FILES = [
    [(1, "u", 1, 7, "a", Decimal("1.00"), t(1), t(1)), (3, "u", 1, 7, "c", Decimal("3.00"), t(3), t(3))],
    # a late older change and a redelivery of lsn 1
    [(2, "u", 1, 7, "b", Decimal("2.00"), t(2), t(4)), (1, "u", 1, 7, "a", Decimal("1.00"), t(1), t(4))],
    [(4, "d", 2, None, None, None, t(5), t(5)), (5, "c", 3, 1, None, None, t(5, 1), t(5, 1))],
]


def write_file(spark, rows, ddl, path):
    """Land rows as one Parquet file, as a source system drops it."""
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    os.makedirs(os.path.dirname(path), exist_ok=True)
    df = spark.createDataFrame(rows, ddl)
    schema = pa.schema([(f.name, _arrow_type(f.dataType)) for f in df.schema.fields])
    pq.write_table(pa.Table.from_pylist([r.asDict() for r in df.collect()], schema=schema), path)


def _arrow_type(dtype):
    import pyarrow as pa

    name = dtype.simpleString()
    if name.startswith("decimal"):
        return pa.decimal128(dtype.precision, dtype.scale)
    return {"bigint": pa.int64(), "string": pa.string(), "timestamp_ntz": pa.timestamp("us")}[name]


def land(spark, folder, i):
    write_file(spark, FILES[i], CHG, f"{folder}/booking_changes_{i}.parquet")


def test_change_apply_survives_a_restart_and_ignores_late_older_changes(spark, tmp_path):
    feed, run = str(tmp_path / "feed"), str(tmp_path / "run")
    snap = spark.createDataFrame([(1, 7, "s", None, t(1), t(1)), (2, 7, "s", None, t(1), t(1))], SNAP)
    land(spark, feed, 0)
    summarize_stream(file_stream(spark, feed, "booking_changes*"), "booking_id", VALUES, f"{run}/s", f"{run}/ck")
    land(spark, feed, 1)
    land(spark, feed, 2)
    summarize_stream(file_stream(spark, feed, "booking_changes*"), "booking_id", VALUES, f"{run}/s", f"{run}/ck")
    got = current_table(snap, read_summaries(spark, f"{run}/s"), "booking_id", VALUES)
    all_changes = spark.read.parquet(*[f"{feed}/booking_changes_{i}.parquet" for i in range(3)])
    want = merge_changes(snap, all_changes, "booking_id", VALUES)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert {r.booking_id: r.status for r in got.collect()} == {1: "c", 3: None}


def test_compacted_summaries_give_the_same_table_across_restarts(spark, tmp_path):
    feed, run = str(tmp_path / "feed"), str(tmp_path / "run")
    snap = spark.createDataFrame([(1, 7, "s", None, t(1), t(1)), (2, 7, "s", None, t(1), t(1))], SNAP)
    land(spark, feed, 0)
    land(spark, feed, 1)

    def run_stream():
        stream = file_stream(spark, feed, "booking_changes*", max_files_per_trigger=1)
        summarize_stream(stream, "booking_id", VALUES, f"{run}/s", f"{run}/ck", compact_every=2)

    run_stream()  # batches 0 and 1: compacted after batch 1
    land(spark, feed, 2)
    run_stream()  # batch 2 stays uncompacted
    assert [r.upto for r in spark.read.parquet(f"{run}/s/compactions").collect()] == [1]
    folded = spark.read.parquet(f"{run}/s/compacted/upto=1")
    assert folded.count() == folded.select("booking_id").distinct().count() == 1
    got = current_table(snap, read_summaries(spark, f"{run}/s"), "booking_id", VALUES)
    all_changes = spark.read.parquet(*[f"{feed}/booking_changes_{i}.parquet" for i in range(3)])
    want = merge_changes(snap, all_changes, "booking_id", VALUES)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_landed_changes_drop_copies_across_restarts(spark, tmp_path):
    feed, run = str(tmp_path / "feed"), str(tmp_path / "run")
    land(spark, feed, 0)
    land_changes(file_stream(spark, feed, "booking_changes*"), f"{run}/lake", f"{run}/ck")
    land(spark, feed, 1)
    land_changes(file_stream(spark, feed, "booking_changes*"), f"{run}/lake", f"{run}/ck")
    lake = spark.read.parquet(f"{run}/lake")
    assert sorted(r.lsn for r in lake.collect()) == [1, 2, 3]
    assert {r.change_date for r in lake.collect()} == {dt.date(2024, 12, d) for d in (1, 2, 3)}


def test_hourly_volume_counts_late_changes_in_their_commit_hour(spark, tmp_path):
    feed, run = str(tmp_path / "feed"), str(tmp_path / "run")
    for i in range(3):
        land(spark, feed, i)
    hourly_volume(file_stream(spark, feed, "booking_changes*"), f"{run}/v", f"{run}/ck")
    got = sorted((r.hour, r.op, r.n_changes) for r in spark.read.parquet(f"{run}/v").collect())
    assert got == [(t(1), "u", 1), (t(2), "u", 1), (t(3), "u", 1), (t(5), "d", 1), (t(5, 1), "c", 1)]


def test_feed_stream_adds_nothing_for_a_resent_file(spark, tmp_path):
    landing, run = str(tmp_path / "landing"), str(tmp_path / "run")
    # Made-up partner lines: one good, one with a bad amount.
    lines = [("p/e1.csv", 2, "100", "7", " ok ", "12.50", "2024-11-01 10:00:00"),
             ("p/e1.csv", 3, "101", "7", None, "1e3", "2024-11-01 10:00:00")]
    write_file(spark, lines, LINES, f"{landing}/booking_feed_1.parquet")
    args = (LINE, FEED_RULES, f"{run}/acc", f"{run}/q", f"{run}/ck")
    ingest_feed_stream(file_stream(spark, landing, "booking_feed*"), *args)
    write_file(spark, lines, LINES, f"{landing}/booking_feed_2.parquet")
    ingest_feed_stream(file_stream(spark, landing, "booking_feed*"), *args)
    acc = spark.read.parquet(f"{run}/acc").collect()
    rej = spark.read.parquet(f"{run}/q").collect()
    assert [(r.booking_id, r.status) for r in acc] == [(100, "ok")]
    assert [(r.line_no, r.column_name, r.broken_rule, r.raw_value) for r in rej] == [(3, "total_amount", "type", "1e3")]


def test_incremental_extract_resumes_from_the_committed_watermark(spark, tmp_path):
    rows = [(i, dt.datetime(2024, 11, 1 + i // 3)) for i in range(30)] + [(99, None)]
    df = spark.createDataFrame(rows, "booking_id bigint, updated_at timestamp_ntz")
    lake, state = str(tmp_path / "lake"), str(tmp_path / "state")
    start = dt.datetime(2024, 11, 1)
    first = extract_updated(df, "updated_at", lake, state, start)
    assert first.count() == 27
    assert last_commit(spark, state) == (0, dt.datetime(2024, 11, 10))
    again = extract_updated(df, "updated_at", lake, state, start)
    assert sorted(r.booking_id for r in again.collect()) == list(range(3, 30))


def test_polling_never_splits_equal_update_times(spark, tmp_path):
    rows = [(i, dt.datetime(2024, 11, 2 + i // 10)) for i in range(100)]
    df = spark.createDataFrame(rows, "booking_id bigint, updated_at timestamp_ntz")
    got = poll_incremental(df, "updated_at", str(tmp_path / "l"), str(tmp_path / "s"), dt.datetime(2024, 11, 1),
                           max_rows_per_batch=15)
    assert sorted(r.booking_id for r in got.collect()) == list(range(100))
    assert last_commit(spark, str(tmp_path / "s"))[0] >= 2


def test_polling_reads_its_source_equally_often_for_any_number_of_batches(spark, tmp_path):
    # Rows without a time, a repeated row, and one time that more rows share than a batch takes.
    hours = [*range(60), *[60] * 25, *range(61, 80), 79, None]
    rows = [(i if i < 104 else 103, None if h is None else dt.datetime(2024, 11, 2) + dt.timedelta(hours=h)) for i, h in enumerate(hours)]
    table = spark.createDataFrame(rows, "booking_id bigint, updated_at timestamp_ntz").repartition(3)

    def poll(most):
        reads = spark.sparkContext.accumulator(0)

        def counted(parts):
            reads.add(1)
            yield from parts

        run = tmp_path / str(most)
        df = table.mapInArrow(counted, table.schema)
        got = poll_incremental(df, "updated_at", f"{run}/lake", f"{run}/state", dt.datetime(2024, 11, 1), most)
        assert sorted(map(tuple, got.collect())) == sorted(r for r in rows if r[1])
        batches = spark.read.parquet(f"{run}/lake").groupBy("batch").agg(F.count("*").alias("n"), F.min("updated_at"), F.max("updated_at"))
        return reads.value, [tuple(r) for r in batches.orderBy("batch").collect()]

    few, many = poll(40), poll(10)
    assert [n for _, n, _, _ in few[1]] == [40, 20, 40, 5]
    assert [n for _, n, _, _ in many[1]] == [*[10] * 6, 25, 10, 10]
    for batches in (few[1], many[1]):
        assert all(earlier[3] < later[2] for earlier, later in zip(batches, batches[1:]))
    assert few[0] == many[0]


def test_state_is_kept_on_disk_and_the_session_setting_is_left_alone(spark, tmp_path):
    feed, run = str(tmp_path / "feed"), str(tmp_path / "run")
    land(spark, feed, 0)
    land_changes(file_stream(spark, feed, "booking_changes*"), f"{run}/lake", f"{run}/ck")
    assert "spark.sql.streaming.stateStore.providerClass" not in spark.conf.getAll
    with open(f"{run}/ck/offsets/0", encoding="utf-8") as log:
        assert "RocksDBStateStoreProvider" in log.read()


@pytest.mark.parametrize("query", [
    streams.stalled_bookings_stream,
    streams.stream_change_apply,
    streams.stream_change_dedup,
    streams.stream_change_volume_hourly,
    streams.stream_feed_ingest,
])
def test_a_table_may_be_a_folder_of_files(spark, tmp_path, query):
    # Made-up changes and partner lines.
    changes = FILES[0] + FILES[1] + [(6, "c", 4, 1, "pending", None, t(1), t(1)), (7, "u", 4, 1, "done", None, t(4), t(4))]
    lines = [("p/e1.csv", n, str(n), "7", "ok", "12.50", "2024-11-01 10:00:00") for n in range(4)]
    one, many = str(tmp_path / "one"), str(tmp_path / "many")
    for name, rows, ddl in [("booking_changes", changes, CHG), ("booking_feed", lines, LINES), ("pg_bookings", [(2, 7, "s", None, t(1), t(1))], SNAP)]:
        write_file(spark, rows, ddl, f"{one}/{name}.parquet")
        for part in range(2):
            write_file(spark, rows[part::2], ddl, f"{many}/{name}.parquet/part-{part}.parquet")
    want = sorted(map(tuple, query(spark, one).collect()))
    assert want and sorted(map(tuple, query(spark, many).collect())) == want


@pytest.mark.parametrize("query", [
    streams.stream_change_apply,
    streams.stream_change_dedup,
    streams.stream_change_volume_hourly,
    streams.stream_feed_ingest,
])
def test_a_finished_stream_leaves_no_state_files_open(spark, tmp_path, query):
    # Made-up changes and partner lines.
    lines = [("p/e1.csv", n, str(n), "7", "ok", "12.50", "2024-11-01 10:00:00") for n in range(4)]
    for name, rows, ddl in [("booking_changes", FILES[0], CHG), ("booking_feed", lines, LINES), ("pg_bookings", [(2, 7, "s", None, t(1), t(1))], SNAP)]:
        write_file(spark, rows, ddl, f"{tmp_path}/{name}.parquet")
    before = open_state_stores(spark)
    assert query(spark, str(tmp_path)).count()
    assert open_state_stores(spark) <= before


def open_state_stores(spark):
    """Lock files that Spark's process holds: one for each state store that is open."""
    files = f"/proc/{spark._jvm.java.lang.ProcessHandle.current().pid()}/fd"
    return {path for fd in os.listdir(files) if os.path.islink(f"{files}/{fd}") and (path := os.readlink(f"{files}/{fd}")).endswith("/LOCK")}
