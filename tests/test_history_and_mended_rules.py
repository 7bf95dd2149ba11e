"""Schema changes between snapshots, version history, watermarks and checks, with rows written by hand."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from sql_check import compare

from tidelake.jobs import history
from tidelake.operators.changes import late_changes
from tidelake.operators.profiles import approx_column_profile, column_profile
from tidelake.plans.ingest import ingest_source
from tidelake.plans.lake import read_lake, schema_drift, write_snapshot
from tidelake.plans.spec import SourceSpec, TableSpec
from tidelake.sources.jdbc import valid_table_name
from tidelake.sources.result import ReadResult
from tidelake.streaming.incremental import poll_incremental

DAY1, DAY2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)


def test_history_mode_keeps_added_dropped_and_retyped_columns(spark, tmp_path):
    path = str(tmp_path / "t")
    one = spark.createDataFrame([(1, "a", Decimal("1.50"), 7)], "id bigint, gone string, price decimal(10,2), code int")
    two = spark.createDataFrame([(2, Decimal("99999999999.25"), "x", "new")], "id bigint, price decimal(13,2), code string, city string")
    write_snapshot(one, path, DAY1, replace="partition")
    write_snapshot(two, path, DAY2, replace="partition")
    rows = {r.id: r.asDict() for r in read_lake(spark, path).collect()}
    assert rows[1] == {"id": 1, "gone": "a", "price": Decimal("1.50"), "code": "7", "city": None, "run_date": DAY1}
    assert rows[2] == {"id": 2, "gone": None, "price": Decimal("99999999999.25"), "code": "x", "city": "new", "run_date": DAY2}
    assert schema_drift(one, two) == [
        ("gone", "dropped", "string", None),
        ("price", "retyped", "decimal(10,2)", "decimal(13,2)"),
        ("code", "retyped", "int", "string"),
        ("city", "added", None, "string"),
    ]
    assert schema_drift(one, one) == []


def test_schema_drift_of_vendors(spark, data_dir):
    got = {(r.column_name, r.change, r.old_type, r.new_type) for r in history.lake_schema_drift(spark, os.path.join(data_dir, "sf0.001")).collect()}
    assert got == {
        ("base_price", "retyped", "decimal(10,2)", "decimal(12,2)"),
        ("created_at", "dropped", "timestamp_ntz", None),
        ("city", "added", None, "string"),
    }


def test_vendor_versions(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    assert compare(history.vendor_history_versions(spark, folder), folder, history.VENDOR_VERSIONS_SQL) is None
    old = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "id bigint, v string")
    new = spark.createDataFrame([(1, "A"), (2, None), (4, "d")], "id bigint, v string")
    got = history.snapshot_versions([(DAY1, old), (DAY2, new), (DAY2, new)], "id", ["v"]).collect()
    assert len(got) == 5
    assert {(r.id, r.v, r.valid_from, r.valid_to) for r in got} == {
        (1, "a", DAY1, DAY2), (1, "A", DAY2, None), (2, None, DAY1, None), (3, "c", DAY1, DAY2), (4, "d", DAY2, None)
    }


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
@pytest.mark.parametrize("kind", ["timestamp", "timestamp_ntz"])
def test_extraction_takes_every_row_once_in_any_zone(spark, tmp_path, zone, kind):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        path = str(tmp_path / "source")
        # Times around a clock change in New York; seven rows share one time.
        hours = [*range(20), *[20] * 7, *range(21, 30)]
        expr = "timestamp_micros(1710036000000000L + h * 3600000000L + 123)" if kind == "timestamp" else "timestamp_ntz'2024-03-10 00:00:00.000123' + make_dt_interval(0, h)"
        rows = spark.createDataFrame([(i, h) for i, h in enumerate(hours)], "id bigint, h int").selectExpr("id", f"{expr} AS t")
        rows.write.parquet(path)
        source, lake, state = spark.read.parquet(path), str(tmp_path / "lake"), str(tmp_path / "state")
        start = dt.datetime(2024, 3, 9)
        poll_incremental(source.where("id < 12"), "t", lake, state, start, max_rows_per_batch=5)
        got = poll_incremental(source, "t", lake, state, start, max_rows_per_batch=5)
        assert sorted(r.id for r in got.select("id").collect()) == list(range(len(hours)))
        sizes = [r["count"] for r in spark.read.parquet(lake).groupBy("batch").count().collect()]
        assert sorted(sizes)[-1] == 7 and sorted(sizes)[-2] <= 5
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_late_changes_over_a_clock_change(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        at = lambda h, m, s=0: dt.datetime(2024, 3, 10, h, m, s)
        rows = [(1, 10, at(1, 45), at(3, 15)), (1, 10, at(1, 45), at(3, 15)), (2, 11, at(1, 45), at(2, 30)), (3, 12, at(1, 0), at(2, 0)), (4, 13, at(1, 0), at(2, 0, 1)), (5, 14, at(1, 0), dt.datetime(2024, 3, 12, 2, 0))]
        df = spark.createDataFrame(rows, "lsn bigint, booking_id bigint, changed_at timestamp_ntz, received_at timestamp_ntz")
        got = sorted((r.lsn, r.delay_seconds) for r in late_changes(df, "booking_id").collect())
        assert got == [(1, 5400), (4, 3601), (5, 2 * 86400 + 3600)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_profiles_count_empty_strings_and_empty_tables(spark):
    df = spark.createDataFrame([("", 1), ("a", None), (None, 1)], "s string, n int")
    assert {tuple(r) for r in column_profile(df, "t").collect()} == {("t", "s", 3, 1, 2), ("t", "n", 3, 1, 1)}
    assert {tuple(r) for r in approx_column_profile(df, "t").collect()} == {("t", "s", 3, 1, 2), ("t", "n", 3, 1, 1)}
    assert {tuple(r) for r in column_profile(df.limit(0), "t").collect()} == {("t", "s", 0, 0, 0), ("t", "n", 0, 0, 0)}


class TwoTables:
    def __init__(self, df):
        self.df = df

    def columns(self, source_name, table_name):
        return self.df.columns

    def read(self, source_name, table_name, split_key=None):
        return ReadResult(self.df, "serial", 1, None)


@pytest.mark.parametrize("bad, on_missing", [(("b\n", []), "ignore"), (("b", ["nope"]), "error")])
def test_a_bad_second_table_leaves_the_lake_untouched(spark, tmp_path, bad, on_missing):
    tables = [TableSpec("a", None, ["name"], 1), TableSpec(bad[0], None, bad[1], 2)]
    source = SourceSpec("s", tuple(tables))
    reader = TwoTables(spark.createDataFrame([(1, "x")], "id bigint, name string"))
    with pytest.raises(ValueError):
        ingest_source(spark, [source], "s", reader, str(tmp_path / "lake"), DAY1, on_missing=on_missing)
    assert not (tmp_path / "lake").exists()
    assert not valid_table_name("a\n") and valid_table_name("production.vendors")
