"""Physical plans: the ingest path shuffles nothing, filters reach the scan, no Python UDF runs."""

import os


from tidelake.functions.masking import mask_pii
from tidelake.functions.stamps import stamp_run_date
from tidelake.jobs import changes, quality, reads


def plan(df) -> str:
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_mask_and_stamp_add_no_shuffle_and_no_python(spark, data_dir):
    df = spark.read.parquet(os.path.join(data_dir, "sf0.001", "pg_vendors.parquet"))
    p = plan(stamp_run_date(mask_pii(df, ["name"]), "2025-01-02"))
    assert "Exchange" not in p
    assert "Python" not in p and "ArrowEval" not in p


def test_filter_and_columns_reach_the_parquet_scan(spark, data_dir):
    p = plan(reads.pushed_filter_read(spark, os.path.join(data_dir, "sf0.001")))
    assert "PushedFilters: [IsNotNull(total_amount), GreaterThan(total_amount,250000.00)]" in p
    assert "ReadSchema: struct<booking_id:bigint,total_amount:decimal(10,2)>" in p


def test_batch_jobs_stay_in_the_jvm(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for job in (changes.latest_change_per_booking, changes.change_vendor_violations,
                quality.vendor_booking_totals, quality.orphan_bookings, reads.apply_booking_changes):
        p = plan(job(spark, folder))
        assert "Python" not in p and "BatchEval" not in p, job.__name__


def test_hot_vendor_is_combined_before_the_shuffle(spark, data_dir):
    p = plan(quality.vendor_booking_totals(spark, os.path.join(data_dir, "sf0.001")))
    assert "partial_count" in p and "partial_sum" in p
