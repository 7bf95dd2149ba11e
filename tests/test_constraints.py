import datetime as dt
from decimal import Decimal

from tidelake.jobs.feed import FEED_RULES, LINE
from tidelake.operators.constraints import (
    FieldRule,
    accepted,
    check_text_fields,
    conformance_violations,
    domain_violations,
    foreign_key_violations,
    primary_key_summary,
    primary_key_violations,
    rejected,
    timestamp_violations,
)

FEED = "file_name string, line_no bigint, booking_id string, vendor_id string, status string, total_amount string, created_at string"
FIELDS = [r.column for r in FEED_RULES]


def check(spark, rows):
    checked = check_text_fields(spark.createDataFrame(rows, FEED), FEED_RULES)
    acc = {r.line_no: r for r in accepted(checked, FEED_RULES, LINE + FIELDS).collect()}
    rej = sorted((r.line_no, r.column_name, r.broken_rule, r.raw_value) for r in rejected(checked, FEED_RULES, LINE).collect())
    return acc, rej


def test_amounts(spark):
    amounts = ["12.5", "-3", "12345678.99", " 7.10 ", "", None,
               "1,234.50", "1e3", "12.345", "NaN", "123456789.00", "+5", "1.", ".5"]
    rows = [("f", i, str(100 + i), "1", "ok", a, None) for i, a in enumerate(amounts)]
    acc, rej = check(spark, rows)
    assert {i: acc[i].total_amount for i in acc} == {
        0: Decimal("12.50"), 1: Decimal("-3.00"), 2: Decimal("12345678.99"), 3: Decimal("7.10"), 4: None, 5: None}
    assert [r[0] for r in rej] == list(range(6, 14))
    assert all(r[1:3] == ("total_amount", "type") for r in rej)


def test_ids_times_and_statuses(spark):
    rows = [
        ("f", 1, " 42 ", " v-7 ", None, None, "2024-02-29 23:59:59"),
        ("f", 2, "", "7", "x" * 51, None, "2024-02-30 10:00:00"),
        ("f", 3, "N/A", "99999999999999999999", "Łąka" * 12, None, "2024-06-01T10:00:00Z"),
        ("f", 4, "-0007", "-1", "  ", None, None),
        ("f", 6, "8", None, None, None, "2024-06-01 24:00:00"),
        ("f", 5, "9223372036854775808", None, None, None, "01/06/2024"),
    ]
    acc, rej = check(spark, rows)
    assert list(acc) == [4] and acc[4].booking_id == -7 and acc[4].status is None
    assert rej == sorted([
        (1, "vendor_id", "type", " v-7 "),
        (2, "booking_id", "not_null", ""),
        (2, "status", "length", "x" * 51),
        (2, "created_at", "type", "2024-02-30 10:00:00"),
        (3, "booking_id", "type", "N/A"),
        (3, "vendor_id", "type", "99999999999999999999"),
        (3, "created_at", "type", "2024-06-01T10:00:00Z"),
        (5, "booking_id", "type", "9223372036854775808"),
        (5, "created_at", "type", "01/06/2024"),
        (6, "created_at", "type", "2024-06-01 24:00:00"),
    ])


def test_leap_day_is_a_real_time(spark):
    acc, _ = check(spark, [("f", 1, "1", None, None, None, "2024-02-29 23:59:59")])
    assert acc[1].created_at == dt.datetime(2024, 2, 29, 23, 59, 59)


def test_status_domain_ignores_case_and_surrounding_white_space(spark):
    df = spark.createDataFrame([(1, " Pending"), (2, "\tCONFIRMED\n"), (3, "refunded"), (4, None), (5, "pend ing")],
                               "booking_id bigint, status string")
    got = sorted(r.booking_id for r in domain_violations(df, "status", ["pending", "confirmed"]).collect())
    assert got == [3, 5]


def test_typed_conformance_counts_characters(spark):
    df = spark.createDataFrame([(1, "桜" * 255, "c"), (2, "a" * 256, None), (3, None, "é" * 101), (4, "", "")],
                               "vendor_id bigint, name string, category string")
    rules = [FieldRule("name", required=True, max_length=255), FieldRule("category", max_length=100)]
    got = sorted(tuple(r) for r in conformance_violations(df, rules, ["vendor_id"]).collect())
    assert got == [(2, "name", "length"), (3, "category", "length"), (3, "name", "not_null")]


def test_key_checks(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,), (3,), (3,), (3,)], "k bigint")
    s = primary_key_summary(df, "k").first()
    assert (s.n_rows, s.null_keys, s.duplicated_keys) == (8, 2, 2)
    assert sorted((r.k is None, r.k, r.n_rows) for r in primary_key_violations(df, "k").collect()) == [
        (False, 1, 2), (False, 3, 3), (True, None, 2)]


def test_foreign_keys_ignore_nulls(spark):
    child = spark.createDataFrame([(1, 10), (2, None), (3, 11), (4, 10)], "id bigint, vendor_id bigint")
    parent = spark.createDataFrame([(10,)], "vendor_id bigint")
    assert sorted(r.id for r in foreign_key_violations(child, parent, "vendor_id").collect()) == [3]


def test_timestamp_problems(spark):
    t = dt.datetime(2024, 1, 2)
    df = spark.createDataFrame([(1, None, None), (2, t, t), (3, t, dt.datetime(2024, 1, 1)), (4, None, t)],
                               "id bigint, created_at timestamp_ntz, updated_at timestamp_ntz")
    got = sorted(tuple(r) for r in timestamp_violations(df, "id").collect())
    assert got == [(1, "null_created"), (1, "null_updated"), (3, "updated_before_created"), (4, "null_created")]
