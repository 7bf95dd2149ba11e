"""Change-feed jobs for PostgreSQL ``production.bookings``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.functions.stamps import wall_clock_literal
from tidelake.jobs.layout import AS_OF, BOOKING_VALUES, PREVIOUS_RUN_DATE, RUN_DATE, SNAPSHOT_TIME, table
from tidelake.operators.changes import (
    apply_summary,
    change_history,
    dedup_changes,
    late_changes,
    latest_changes,
    merge_changes,
    merge_summaries,
    snapshot_diff,
    summarize_by_moment,
)
from tidelake.operators.constraints import foreign_key_violations
from tidelake.plans.lake import read_lake, table_path, write_snapshot, write_snapshots
from tidelake.workspace import new_run_dir

KEY = "booking_id"
# Run dates without a run, and the hour at which the daily run reads its source.
MISSED_DATES = [dt.date(2024, 12, day) for day in range(2, 9)]
RUN_HOUR = dt.time(1)
# Rows of the last snapshot that one task of a backfill sorts, merges and writes.
ROWS_PER_TASK = 150_000


def _changes(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "booking_changes")


def change_log_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The change feed with redelivered copies removed: one row per log position."""
    return dedup_changes(_changes(spark, folder))


def latest_change_per_booking(spark: SparkSession, folder: str) -> DataFrame:
    """Per booking, its greatest-lsn change and how many distinct changes it had."""
    return latest_changes(_changes(spark, folder), KEY, BOOKING_VALUES)


def merged_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """The bookings snapshot with the whole change feed applied (lazy, not written)."""
    return merge_changes(table(spark, folder, "pg_bookings"), _changes(spark, folder), KEY, BOOKING_VALUES)


def cdc_merge_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the change feed into the snapshot and write the merged table; returns it read back.

    The merge is a pure function of the snapshot and the changes, and the write replaces the
    table, so a rerun with the same changes gives the same table.
    """
    path = new_run_dir(spark, "cdc-merge") + "/production_bookings"
    merged_bookings(spark, folder).write.mode("overwrite").parquet(path)
    return read_lake(spark, path)


def bookings_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The bookings table as it stood at 2024-12-15 00:00:00, from changes committed by then."""
    return merge_changes(
        table(spark, folder, "pg_bookings"), _changes(spark, folder), KEY, BOOKING_VALUES, as_of=AS_OF
    )


def booking_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every booking with its validity interval."""
    return change_history(
        table(spark, folder, "pg_bookings"), _changes(spark, folder), KEY, BOOKING_VALUES, SNAPSHOT_TIME
    )


def late_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Changes received more than an hour after their commit."""
    return late_changes(_changes(spark, folder), KEY, 3600)


def snapshot_diff_job(spark: SparkSession, folder: str) -> DataFrame:
    """Keys inserted, deleted or updated between the snapshot and the merged table."""
    return snapshot_diff(table(spark, folder, "pg_bookings"), merged_bookings(spark, folder), KEY, BOOKING_VALUES)


def lake_snapshot_day_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Keys inserted, deleted or updated between two run dates of a per-date lake table.

    Day 1 holds the bookings snapshot, day 2 the bookings with the change feed merged; both are
    written with per-date replacement, and each side is read back with partition pruning on
    ``run_date``, so comparing two days never scans the rest of the history.
    """
    path = table_path(new_run_dir(spark, "day-diff"), "postgres_source", "production.bookings")
    write_snapshot(table(spark, folder, "pg_bookings"), path, PREVIOUS_RUN_DATE, replace="partition")
    write_snapshot(merged_bookings(spark, folder), path, RUN_DATE, replace="partition")
    lake = read_lake(spark, path)
    old = lake.where(F.col("run_date") == F.lit(PREVIOUS_RUN_DATE)).drop("run_date")
    new = lake.where(F.col("run_date") == F.lit(RUN_DATE)).drop("run_date")
    return snapshot_diff(old, new, KEY, BOOKING_VALUES)


def change_vendor_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Inserts and updates in the feed pointing at a vendor PostgreSQL does not have."""
    changes = dedup_changes(_changes(spark, folder).where(F.col("op").isin("c", "u")))
    orphans = foreign_key_violations(changes, table(spark, folder, "pg_vendors"), "vendor_id")
    return orphans.select("lsn", KEY, "vendor_id")


def backfill_missed_run_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the bookings snapshots of a week without runs; one row of totals per missed date.

    Each date is the last kept snapshot with the changes committed by that date's run hour, written
    under its own run date, so a rerun replaces it with the same rows.
    """
    run = new_run_dir(spark, "backfill")
    path = table_path(run, "postgres_source", "production.bookings")
    last = SNAPSHOT_TIME.date()
    rows = write_snapshot(table(spark, folder, "pg_bookings"), path, last, replace="partition")
    # Both sides are dealt out by key alike, so all dates share one shuffle of the snapshot.
    parts = rows // ROWS_PER_TASK + 1
    kept = spark.read.parquet(f"{path}/run_date={last.isoformat()}").repartition(parts, KEY)
    runs = {day: dt.datetime.combine(day, RUN_HOUR) for day in MISSED_DATES}
    summarize_by_moment(_changes(spark, folder), KEY, BOOKING_VALUES, list(runs.values())).write.parquet(f"{run}/summaries")
    summaries = spark.read.parquet(f"{run}/summaries").repartition(parts, KEY)
    known = {day: merge_summaries(summaries.where(F.col("moment") <= wall_clock_literal(moment)), KEY) for day, moment in runs.items()}
    write_snapshots({day: apply_summary(kept, changes, KEY, BOOKING_VALUES) for day, changes in known.items()}, path)
    missed = read_lake(spark, path).where(F.col("run_date").isin(MISSED_DATES))
    totals = missed.groupBy("run_date").agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("total_amount"))
    dates = spark.createDataFrame([(day,) for day in MISSED_DATES], "run_date date")
    return dates.join(totals, "run_date", "left").select(
        "run_date", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_bookings"), F.col("total_amount").cast("decimal(20,2)")
    )


# DuckDB SQL stating the change-feed results, over views named after the landed tables.

DISTINCT_CHANGES_SQL = "SELECT DISTINCT * FROM booking_changes"

LATEST_CHANGE_PER_BOOKING_SQL = """
WITH d AS (SELECT DISTINCT * FROM booking_changes),
r AS (SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY lsn DESC) AS rn,
             count(*) OVER (PARTITION BY booking_id) AS n FROM d)
SELECT booking_id, lsn, op, vendor_id, status, total_amount, changed_at, n AS n_changes FROM r WHERE rn = 1
"""

MERGED_BOOKINGS_CTE = """
d AS (SELECT DISTINCT * FROM booking_changes WHERE {cutoff}),
lastc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY lsn DESC) AS rn FROM d)
          WHERE rn = 1),
firstc AS (SELECT * FROM (SELECT booking_id, changed_at,
                                 row_number() OVER (PARTITION BY booking_id ORDER BY lsn) AS rn FROM d) WHERE rn = 1),
keys AS (SELECT booking_id FROM pg_bookings UNION SELECT booking_id FROM lastc),
merged AS (
  SELECT k.booking_id,
         CASE WHEN l.booking_id IS NULL THEN b.vendor_id ELSE l.vendor_id END AS vendor_id,
         CASE WHEN l.booking_id IS NULL THEN b.status ELSE l.status END AS status,
         CASE WHEN l.booking_id IS NULL THEN b.total_amount ELSE l.total_amount END AS total_amount,
         CASE WHEN b.booking_id IS NOT NULL THEN b.created_at ELSE f.changed_at END AS created_at,
         CASE WHEN l.booking_id IS NULL THEN b.updated_at ELSE l.changed_at END AS updated_at
  FROM keys k LEFT JOIN pg_bookings b ON b.booking_id = k.booking_id
              LEFT JOIN lastc l ON l.booking_id = k.booking_id
              LEFT JOIN firstc f ON f.booking_id = k.booking_id
  WHERE l.booking_id IS NULL OR l.op <> 'd')
"""

MERGED_BOOKINGS_SQL = "WITH " + MERGED_BOOKINGS_CTE.format(cutoff="TRUE") + " SELECT * FROM merged"

BOOKINGS_AS_OF_SQL = (
    "WITH " + MERGED_BOOKINGS_CTE.format(cutoff="changed_at <= TIMESTAMP '2024-12-15 00:00:00'")
    + " SELECT * FROM merged"
)

BACKFILLED_TOTALS_SQL = " UNION ALL ".join(
    f"SELECT DATE '{day}' AS run_date, count(*) AS n_bookings, sum(total_amount)::DECIMAL(20,2) AS total_amount FROM (WITH "
    + MERGED_BOOKINGS_CTE.format(cutoff=f"changed_at <= TIMESTAMP '{day} {RUN_HOUR}'")
    + " SELECT * FROM merged)"
    for day in MISSED_DATES
)

BOOKING_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT * FROM booking_changes),
v AS (SELECT booking_id, 0 AS src, CAST(NULL AS BIGINT) AS lsn, CAST(NULL AS VARCHAR) AS op, vendor_id, status,
             total_amount, TIMESTAMP '2024-12-01 00:00:00' AS valid_from FROM pg_bookings
      UNION ALL
      SELECT booking_id, 1, lsn, op, vendor_id, status, total_amount, changed_at FROM d),
n AS (SELECT *, row_number() OVER w AS rn, lead(valid_from) OVER w AS nxt,
             min(src) OVER (PARTITION BY booking_id) AS first_src,
             count(*) OVER (PARTITION BY booking_id) AS cnt
      FROM v WINDOW w AS (PARTITION BY booking_id ORDER BY src, lsn))
SELECT booking_id, CAST(rn - 1 + first_src AS INTEGER) AS version, lsn, op, vendor_id, status, total_amount,
       valid_from, nxt AS valid_to, coalesce(op = 'd', FALSE) AS is_deleted, rn = cnt AS is_current
FROM n
"""

LATE_CHANGES_SQL = """
SELECT lsn, booking_id, changed_at, received_at,
       CAST((epoch_us(received_at) - epoch_us(changed_at)) // 1000000 AS BIGINT) AS delay_seconds
FROM (SELECT DISTINCT * FROM booking_changes)
WHERE epoch_us(received_at) - epoch_us(changed_at) > 3600000000
"""

SNAPSHOT_DIFF_SQL = "WITH " + MERGED_BOOKINGS_CTE.format(cutoff="TRUE") + """
SELECT coalesce(o.booking_id, m.booking_id) AS booking_id,
       CASE WHEN o.booking_id IS NULL THEN 'insert' WHEN m.booking_id IS NULL THEN 'delete' ELSE 'update' END
         AS change_kind
FROM pg_bookings o FULL JOIN merged m ON o.booking_id = m.booking_id
WHERE o.booking_id IS NULL OR m.booking_id IS NULL OR o.vendor_id IS DISTINCT FROM m.vendor_id
   OR o.status IS DISTINCT FROM m.status OR o.total_amount IS DISTINCT FROM m.total_amount
"""

CHANGE_VENDOR_VIOLATIONS_SQL = """
SELECT lsn, booking_id, vendor_id FROM (SELECT DISTINCT * FROM booking_changes)
WHERE op IN ('c', 'u') AND vendor_id IS NOT NULL AND vendor_id NOT IN (SELECT vendor_id FROM pg_vendors)
"""

DEDUPED_CHANGES_BY_DATE_SQL = "SELECT *, CAST(changed_at AS DATE) AS change_date FROM (SELECT DISTINCT * FROM booking_changes)"

HOURLY_CHANGE_VOLUME_SQL = """
SELECT date_trunc('hour', changed_at) AS hour, op, count(*) AS n_changes
FROM (SELECT DISTINCT * FROM booking_changes) GROUP BY 1, 2
"""
