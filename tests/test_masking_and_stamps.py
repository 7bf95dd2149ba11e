import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidelake.functions.masking import EMPTY_STRING_DIGEST, mask_pii, resolve_pii
from tidelake.functions.stamps import stamp_run_date, utc_wall_clock, wall_clock_hour


def vendors(spark):
    rows = [(1, "Zoë", "Venue"), (2, "", None), (3, None, " venue"), (4, " A", "VENUE"), (5, "a", "Venue")]
    return spark.createDataFrame(rows, "vendor_id bigint, name string, category string")


def test_digest_is_md5_of_utf8_bytes_and_null_stays_null(spark):
    import hashlib

    got = {r.vendor_id: r.name for r in mask_pii(vendors(spark), ["name"]).collect()}
    assert got[1] == hashlib.md5("Zoë".encode("utf-8")).hexdigest()
    assert got[2] == EMPTY_STRING_DIGEST
    assert got[3] is None
    assert got[4] != got[5]  # no trimming or case folding


def test_exact_names_by_default_and_case_insensitive_on_request(spark):
    df = vendors(spark)
    assert mask_pii(df, ["Name"]).collect() == df.collect()
    masked = mask_pii(df, ["Name"], case_sensitive=False)
    assert masked.columns == df.columns
    assert masked.where(F.col("vendor_id") == 1).first().name != "Zoë"


def test_missing_names_are_skipped_or_stop_the_call(spark):
    df = vendors(spark)
    assert resolve_pii(df.columns, ["name", "phone", "name"]) == (["name"], ["phone"])
    with pytest.raises(ValueError):
        mask_pii(df, ["phone"], on_missing="error")
    with pytest.raises(TypeError):
        mask_pii(df, "name")


def test_other_columns_and_order_unchanged(spark):
    df = vendors(spark)
    masked = mask_pii(df, ["category"])
    assert masked.columns == df.columns
    assert [r.name for r in masked.orderBy("vendor_id").collect()] == [r.name for r in df.orderBy("vendor_id").collect()]


def test_non_string_and_dotted_columns_are_hashed(spark):
    df = spark.createDataFrame([(1, 12.5)], "`a.b` int, price double")
    out = mask_pii(df, ["a.b", "price"]).first()
    assert len(out[0]) == 32 and len(out[1]) == 32


def test_run_date_replaces_existing_column_in_any_case(spark):
    df = spark.createDataFrame([(1, "x")], "id int, RUN_DATE string")
    out = stamp_run_date(df, "2025-01-02")
    assert out.columns == ["id", "run_date"]
    assert out.first().run_date == dt.date(2025, 1, 2)
    assert stamp_run_date(spark.range(2), dt.date(2025, 1, 2)).columns == ["id", "run_date"]


def test_utc_wall_clock_ignores_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = spark.range(1).select(
                utc_wall_clock(F.lit(dt.datetime(2024, 11, 3, 6, 30, tzinfo=dt.timezone.utc))).alias("w")
            ).first()
            assert row.w == dt.datetime(2024, 11, 3, 6, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_wall_clock_hour_inside_a_daylight_saving_gap(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = spark.sql("SELECT timestamp_ntz'2024-03-10 02:30:00' AS t").select(wall_clock_hour(F.col("t")).alias("h")).first()
        assert row.h == dt.datetime(2024, 3, 10, 2, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
