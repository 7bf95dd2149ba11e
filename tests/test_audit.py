import datetime as dt

import pytest

from tidelake.functions.masking import digest
from tidelake.operators.constraints import FieldRule
from tidelake.plans.audit import TableRules, publish_audited
from tidelake.plans.lake import read_lake
from tidelake.plans.spec import SourceSpec, TableSpec
from tidelake.sources.result import ReadResult

VENDORS, BOOKINGS = TableSpec("app.vendors", "id", ("name",), 1), TableSpec("app.bookings", "id", (), 2)
SOURCE = SourceSpec("shop", (VENDORS, BOOKINGS))


class Tables:
    """A source of made-up tables."""

    def __init__(self, **tables):
        self.tables = tables

    def read(self, source_name, table_name, split_key=None):
        return ReadResult(self.tables[table_name.removeprefix("app.")], "single", 1)


def publish(spark, tmp_path, vendors, bookings, day):
    vendors = spark.createDataFrame(vendors, "id bigint, name string")
    bookings = spark.createDataFrame(bookings, "id bigint, vendor_id bigint, status string")
    rules = {
        ("shop", "app.vendors"): TableRules("id", (FieldRule("name", required=True, max_length=5),)),
        ("shop", "app.bookings"): TableRules("id", (FieldRule("status", max_length=3),), (("vendor_id", vendors, "id"),)),
    }
    tables = Tables(vendors=vendors, bookings=bookings)
    report = publish_audited(spark, [SOURCE], tables, rules, f"{tmp_path}/lake", f"{tmp_path}/bad", day)
    return [tuple(r)[1:] for r in report.collect()]


def test_only_clean_tables_are_published(spark, tmp_path):
    first, second = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    good_vendors, good_bookings = [(1, "a"), (2, "bébés")], [(1, 1, None), (2, None, "new")]
    assert publish(spark, tmp_path, good_vendors, good_bookings, first) == [
        ("app.vendors", 2, 0, True), ("app.bookings", 2, 0, True),
    ]
    vendors = [(1, "a"), (3, "x"), (3, None), (None, "y"), (None, "z"), (4, "longer")]
    bookings = [(1, 1, "new"), (2, 1, "new"), (3, None, None)]
    assert publish(spark, tmp_path, vendors, bookings, second) == [
        ("app.vendors", 6, 5, False), ("app.bookings", 3, 0, True),
    ]
    lake = read_lake(spark, f"{tmp_path}/lake/shop/app_vendors")
    assert {(r.id, r.run_date) for r in lake.collect()} == {(1, first), (2, first)}
    bad = read_lake(spark, f"{tmp_path}/bad/shop/app_vendors").where("run_date = '2025-01-02'")
    masked = spark.createDataFrame([("x",), ("y",), ("z",), ("longer",), (None,)], "name string").select(digest("name"))
    assert sorted(str(r.name) for r in bad.collect()) == sorted(str(r[0]) for r in masked.collect())
    # After the repair the same day is published, and nothing is left to mend.
    assert publish(spark, tmp_path, good_vendors, [(1, 9, "new"), (2, 9, "longer")], second)[0] == ("app.vendors", 2, 0, True)
    assert bad.sparkSession.read.parquet(f"{tmp_path}/bad/shop/app_vendors/run_date=2025-01-02").count() == 0
    assert read_lake(spark, f"{tmp_path}/bad/shop/app_bookings").count() == 2


def test_a_table_without_rules_stops_the_job_first(spark, tmp_path):
    with pytest.raises(ValueError, match="without declared rules"):
        publish_audited(spark, [SOURCE], Tables(), {}, f"{tmp_path}/lake", f"{tmp_path}/bad")
    assert not list(tmp_path.iterdir())
