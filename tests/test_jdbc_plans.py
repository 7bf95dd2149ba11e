"""What the JDBC reader sends to a database and how it decides, checked without a connection."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, TimestampNTZType

from tidelake.functions.ranges import KeyRanges, ScanPolicy
from tidelake.sources import jdbc
from tidelake.sources.jdbc import Connection, decide_read, stats_query, valid_table_name

PG = Connection("jdbc:postgresql://db:5432/app", "org.postgresql.Driver", "etl", "secret")
MY = Connection("jdbc:mysql://db:3306/app?useCursorFetch=true", "com.mysql.cj.jdbc.Driver")


def test_probe_is_one_quoted_aggregate():
    assert stats_query(PG, "production.vendors", "vendor_id") == (
        'SELECT COUNT(*) AS total_rows, MIN("vendor_id") AS min_id, MAX("vendor_id") AS max_id '
        'FROM "production"."vendors"'
    )
    assert stats_query(MY, "vendors", "vendor_id").endswith("FROM `vendors`")
    with pytest.raises(ValueError):
        stats_query(PG, "vendors; drop table x", "vendor_id")


def test_reader_options_carry_fetch_size_and_hide_the_password():
    opts = PG.reader_options()
    assert opts["fetchsize"] == "10000" and opts["user"] == "etl" and opts["password"] == "secret"
    assert "secret" not in repr(PG)


@pytest.mark.parametrize(
    "lower, upper, requested, starts",
    [
        (1, 101, 10, [11, 21, 31, 41, 51, 61, 71, 81, 91]),  # nothing left over
        (1, 2090, 10, [213, 421, 629, 837, 1045, 1253, 1461, 1669, 1877]),  # 9 left over: 4 before the first boundary
        (0, 106, 10, [13, 23, 33, 43, 53, 63, 73, 83, 93]),  # 6 left over, 3 at each end
        (1, 4, 10, [2, 3]),  # a narrow span gives fewer ranges
        (5, 5, 10, []),
        (-7, 8, 4, [-3, 0, 3]),
    ],
)
def test_range_boundaries(lower, upper, requested, starts):
    assert KeyRanges(lower, upper, requested).starts() == starts


def test_range_predicates_cover_every_key_once():
    preds = KeyRanges(1, 101, 10).predicates('"k"')
    assert len(preds) == 10
    assert preds[0] == '"k" < 11 OR "k" IS NULL'
    assert preds[1] == '"k" >= 11 AND "k" < 21'
    assert preds[-1] == '"k" >= 91'


def test_range_index_matches_the_predicates(spark):
    df = spark.createDataFrame([(None,), (-5,), (1,), (212,), (213,), (1876,), (1877,), (5000,)], "k bigint")
    got = [r.p for r in df.select(KeyRanges(1, 2090, 10).index(F.col("k")).alias("p")).collect()]
    assert got == [0, 0, 0, 0, 1, 8, 9, 9]


def test_decision_follows_the_size_rule():
    policy = ScanPolicy()
    assert decide_read(LongType(), 1_000_000, 1, 5_000_000, policy).scan == "single"
    d = decide_read(LongType(), 7_000_001, 1, 9_000_000, policy)
    assert (d.scan, d.partitions, d.lower, d.upper) == ("parallel", 14, 1, 9_000_000)
    assert decide_read(LongType(), 2_000_000, None, None, policy).scan == "single"
    d = decide_read(DecimalType(10, 2), 3_000_000, 0.5, 4.5, policy)
    assert (d.lower, d.upper, d.partitions) == (0, 5, 5)
    for t in (StringType(), TimestampNTZType(), None):
        d = decide_read(t, 9_000_000, 1, 9, policy)
        assert d.scan == "single" and d.fallback


def test_size_rule_constants():
    p = ScanPolicy()
    assert p.partitions(1_000_000, 1, 9) == 1
    assert p.partitions(1_000_001, 1, 9) == 10
    assert p.partitions(5_499_999, 1, 9) == 10
    assert p.partitions(25_000_000, 1, 9) == 50
    assert p.partitions(90_000_000, None, 9) == 1


def test_identifiers_are_validated():
    assert valid_table_name("production.vendors")
    for bad in ("", "a.b.c", "1abc", "vendors; drop table x", "a b"):
        assert not valid_table_name(bad)


def test_narrow_key_span_shrinks_the_range_count():
    assert KeyRanges(1, 4, 10).count == 3
    assert KeyRanges(5, 5, 10).count == 1


def test_a_failed_probe_still_reads_the_whole_table(spark, monkeypatch):
    # A stand-in for the database: a table without the split key.
    vendors = spark.createDataFrame([(1, "a"), (2, "b")], "vendor_id bigint, name string")
    monkeypatch.setattr(jdbc, "read_table", lambda spark, conn, table: vendors)
    got = jdbc.read_adaptive(spark, PG, "production.vendors", "id")
    assert (got.scan, got.partitions) == ("single", 1)
    assert "'id' not in production.vendors" in got.fallback
    assert sorted(map(tuple, got.df.collect())) == [(1, "a"), (2, "b")]


def test_a_large_table_is_read_in_ranges(spark, monkeypatch):
    vendors = spark.createDataFrame([(1, "a")], "vendor_id bigint, name string")
    stats = spark.createDataFrame([(7_000_001, 1, 9_000_000)], "total_rows bigint, min_id bigint, max_id bigint")
    asked = []
    monkeypatch.setattr(jdbc, "read_table", lambda spark, conn, table: vendors)
    monkeypatch.setattr(jdbc, "read_query", lambda spark, conn, sql: stats)
    monkeypatch.setattr(jdbc, "read_ranges", lambda spark, conn, *how: asked.append(how) or vendors)
    got = jdbc.read_adaptive(spark, PG, "production.vendors", "VENDOR_ID")
    assert (got.scan, got.partitions, got.fallback) == ("parallel", 14, None)
    assert asked == [("production.vendors", "vendor_id", 1, 9_000_000, 14)]


def test_append_adds_to_the_quoted_table_in_batches():
    class Writer:
        """Records what a DataFrame's writer is told."""

        def __init__(self):
            self.told = {}

        def format(self, name):
            return self.option("format", name)

        def options(self, **all_options):
            self.told |= all_options
            return self

        def option(self, name, value):
            self.told[name] = value
            return self

        def mode(self, name):
            return self.option("mode", name)

        def save(self):
            self.told["saved"] = True

    class Rows:
        write = Writer()

    jdbc.append_table(Rows, MY, "bookings", batchsize=500)
    told = Rows.write.told
    assert (told["format"], told["mode"], told["dbtable"], told["batchsize"]) == ("jdbc", "append", "`bookings`", "500")
    assert told["url"] == MY.url and told["saved"]
