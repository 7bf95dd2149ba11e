"""Every job with a fixed result equals its SQL statement, run by DuckDB over the same tables."""

import os

import pytest

from sql_check import compare
from tidelake.jobs import audit, changes, discovery, feed, history, ingestion, quality, reads, streams, upkeep

CASES = [
    (audit.audited_publish, audit.AUDIT_REPORT_SQL),
    (changes.change_log_dedup, changes.DISTINCT_CHANGES_SQL),
    (changes.latest_change_per_booking, changes.LATEST_CHANGE_PER_BOOKING_SQL),
    (changes.cdc_merge_bookings, changes.MERGED_BOOKINGS_SQL),
    (changes.bookings_as_of, changes.BOOKINGS_AS_OF_SQL),
    (changes.booking_status_history, changes.BOOKING_HISTORY_SQL),
    (changes.late_change_report, changes.LATE_CHANGES_SQL),
    (changes.snapshot_diff_job, changes.SNAPSHOT_DIFF_SQL),
    (changes.change_vendor_violations, changes.CHANGE_VENDOR_VIOLATIONS_SQL),
    (changes.lake_snapshot_day_diff, changes.SNAPSHOT_DIFF_SQL),
    (changes.backfill_missed_run_dates, changes.BACKFILLED_TOTALS_SQL),
    (history.ingest_across_schema_change, history.VENDORS_OF_BOTH_DAYS_SQL),
    (history.erase_deleted_vendors, history.REMAINING_VENDORS_SQL),
    (history.incremental_load_gaps, history.MISSED_VENDOR_CHANGES_SQL),
    (quality.category_month_revenue, quality.CATEGORY_MONTH_REVENUE_SQL),
    (feed.feed_upsert_bookings, feed.BOOKINGS_UPSERTED_FROM_FEED_SQL),
    (feed.continue_surrogate_keys, feed.CONTINUED_FEED_KEYS_SQL),
    (feed.conform_booking_feed, feed.ACCEPTED_FEED_LINES_SQL),
    (feed.repair_rejected_feed_lines, feed.REPAIRED_FEED_LINES_SQL),
    (feed.booking_feed_rejects, feed.FEED_REJECTS_SQL),
    (feed.fill_booking_defaults, feed.DEFAULTED_FEED_LINES_SQL),
    (feed.append_feed_to_bookings, feed.BOOKINGS_WITH_FEED_APPENDED_SQL),
    (feed.feed_key_violations, feed.FEED_KEY_VIOLATIONS_SQL),
    (ingestion.ingest_postgres_source, ingestion.INGEST_REPORT_POSTGRES_SQL),
    (ingestion.ingest_mysql_source, ingestion.INGEST_REPORT_MYSQL_SQL),
    (ingestion.ingest_all_sources, ingestion.INGEST_REPORT_ALL_SQL),
    (ingestion.ingest_vendor_snapshot, ingestion.MASKED_VENDOR_SNAPSHOT_SQL),
    (ingestion.ingest_plan, ingestion.INGEST_PLAN_SQL),
    (ingestion.ingest_rerun_same_day, ingestion.POSTGRES_LAKE_ONE_DAY_SQL),
    (ingestion.ingest_next_day_overwrite, ingestion.POSTGRES_LAKE_ONE_DAY_SQL),
    (ingestion.ingest_partition_history, ingestion.POSTGRES_LAKE_TWO_DAYS_SQL),
    (ingestion.source_lake_reconciliation, ingestion.SOURCE_LAKE_RECONCILIATION_SQL),
    (ingestion.lake_partitioned_write, ingestion.STAMPED_BOOKINGS_SQL),
    (ingestion.snapshot_overwrite_table, ingestion.EVEN_VENDORS_DAY_TWO_SQL),
    (ingestion.snapshot_overwrite_partition, ingestion.VENDOR_SNAPSHOT_HISTORY_SQL),
    (ingestion.mask_pii_columns, ingestion.MASKED_VENDOR_COLUMNS_SQL),
    (ingestion.stamp_run_date_job, ingestion.STAMPED_BOOKINGS_SQL),
    (ingestion.vendor_booking_lake_join, ingestion.BOOKINGS_WITH_MASKED_VENDORS_SQL),
    (ingestion.failed_write_keeps_history, ingestion.VENDORS_DAY_ONE_SQL),
    (ingestion.empty_snapshot_write, ingestion.EMPTY_BOOKINGS_SNAPSHOT_SQL),
    (ingestion.pii_residue_check, ingestion.PII_RESIDUE_SQL),
    (quality.shared_name_digests, quality.SHARED_NAME_DIGESTS_SQL),
    (quality.cross_source_booking_union, quality.CROSS_SOURCE_BOOKINGS_SQL),
    (quality.vendor_dimension_union, quality.VENDOR_DIMENSION_SQL),
    (quality.column_profile, quality.COLUMN_PROFILE_SQL),
    (quality.top_vendors_by_bookings, quality.TOP_VENDORS_SQL),
    (quality.timestamp_sanity_violations, quality.TIMESTAMP_VIOLATIONS_SQL),
    (quality.status_domain_violations, quality.STATUS_DOMAIN_VIOLATIONS_SQL),
    (quality.vendor_conformance_rejects, quality.VENDOR_CONFORMANCE_REJECTS_SQL),
    (quality.vendor_booking_totals, quality.VENDOR_BOOKING_TOTALS_SQL),
    (quality.orphan_bookings, quality.ORPHAN_BOOKINGS_SQL),
    (quality.source_key_checks, quality.SOURCE_KEY_CHECKS_SQL),
    (quality.table_stats, quality.TABLE_STATS_SQL),
    (reads.apply_booking_changes, reads.BOOKINGS_WITH_UPDATES_STAMPED_SQL),
    (reads.apply_booking_changes_on_change, reads.BOOKINGS_WITH_CHANGED_ROWS_STAMPED_SQL),
    (reads.assign_booking_surrogate_keys, reads.BOOKING_SURROGATE_KEYS_SQL),
    (reads.full_table_read, reads.ALL_BOOKINGS_SQL),
    (reads.pushed_filter_read, reads.LARGE_BOOKINGS_SQL),
    (reads.range_partitioned_read, reads.BOOKINGS_BY_READ_RANGE_SQL),
    (reads.adaptive_read_plan, reads.ADAPTIVE_READ_PLAN_SQL),
    (reads.read_fallback_missing_key, reads.VENDORS_IN_ONE_RANGE_SQL),
    (reads.range_read_skew, reads.VENDOR_RANGE_SKEW_SQL),
    (reads.incremental_extract_updated, reads.BOOKINGS_UPDATED_AFTER_WATERMARK_SQL),
    (streams.stream_change_apply, changes.MERGED_BOOKINGS_SQL),
    (streams.stream_change_dedup, changes.DEDUPED_CHANGES_BY_DATE_SQL),
    (streams.stream_feed_ingest, feed.ACCEPTED_FEED_LINES_SQL),
    (streams.stream_change_volume_hourly, changes.HOURLY_CHANGE_VOLUME_SQL),
    (streams.stream_incremental_bookings, reads.BOOKINGS_UPDATED_AFTER_WATERMARK_SQL),
    (streams.stalled_bookings_stream, streams.STALLED_BOOKINGS_SQL),
    (discovery.range_digest_reconciliation, discovery.DIFFERING_RANGES_SQL),
    (discovery.undeclared_foreign_keys, discovery.COLUMN_REFERENCES_SQL),
    (upkeep.change_lake_maintenance, upkeep.KEPT_CHANGES_SQL),
    (upkeep.atomic_table_refresh, upkeep.VENDORS_AFTER_EACH_REFRESH_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_its_sql(spark, data_dir, folder, job, sql):
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    assert compare(job(spark, path), path, sql) is None


ZONE_SENSITIVE = [
    (quality.category_month_revenue, quality.CATEGORY_MONTH_REVENUE_SQL),
    (quality.cross_source_booking_union, quality.CROSS_SOURCE_BOOKINGS_SQL),
    (quality.vendor_dimension_union, quality.VENDOR_DIMENSION_SQL),
    (changes.bookings_as_of, changes.BOOKINGS_AS_OF_SQL),
    (changes.late_change_report, changes.LATE_CHANGES_SQL),
    (streams.stream_change_volume_hourly, changes.HOURLY_CHANGE_VOLUME_SQL),
    (reads.incremental_extract_updated, reads.BOOKINGS_UPDATED_AFTER_WATERMARK_SQL),
    (feed.fill_booking_defaults, feed.DEFAULTED_FEED_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", ZONE_SENSITIVE, ids=[c[0].__name__ for c in ZONE_SENSITIVE])
def test_results_do_not_depend_on_the_session_time_zone(spark, data_dir, job, sql):
    path = os.path.join(data_dir, "sf0.001")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert compare(job(spark, path), path, sql) is None
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
