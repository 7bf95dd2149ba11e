"""Streaming jobs over the landed change feed, partner feed and bookings table.

Each job runs its query until the available input is consumed (``availableNow``), with its
checkpoint in a fresh folder under the shared checkpoint directory, and returns the final table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.jobs.feed import FEED_RULES, LINE
from tidelake.jobs.layout import BOOKING_VALUES, WATERMARK, table
from tidelake.streaming.changes import (
    current_table, file_stream, hourly_volume, land_changes, read_summaries, summarize_stream,
)
from tidelake.streaming.feed import ingest_feed_stream
from tidelake.streaming.incremental import poll_incremental
from tidelake.streaming.stalled import reported_periods, watch_condition
from tidelake.workspace import new_run_dir


# Micro-batches between compactions of the streaming merge's change summaries.
COMPACT_EVERY = 20

LONGEST_PENDING = dt.timedelta(hours=24)


def stream_change_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Land the change feed with redeliveries removed, partitioned by commit date."""
    run = new_run_dir(spark, "stream-dedup")
    land_changes(file_stream(spark, folder, "booking_changes*.parquet"), f"{run}/lake", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/lake")


def stream_change_volume_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct changes per commit hour and operation."""
    run = new_run_dir(spark, "stream-volume")
    hourly_volume(file_stream(spark, folder, "booking_changes*.parquet"), f"{run}/volume", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/volume")


def stream_change_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the change stream into the bookings snapshot; the table after the whole stream."""
    run = new_run_dir(spark, "stream-apply")
    summarize_stream(
        file_stream(spark, folder, "booking_changes*.parquet"), "booking_id", BOOKING_VALUES,
        f"{run}/summaries", f"{run}/checkpoint", compact_every=COMPACT_EVERY,
    )
    return current_table(
        table(spark, folder, "pg_bookings"), read_summaries(spark, f"{run}/summaries"), "booking_id", BOOKING_VALUES
    )


def stream_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Validate partner files as they land: accepted lines appended, rejects quarantined."""
    run = new_run_dir(spark, "stream-feed")
    stream = file_stream(spark, folder, "booking_feed*.parquet")
    ingest_feed_stream(stream, LINE, FEED_RULES, f"{run}/accepted", f"{run}/quarantine", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/accepted").drop("batch_id")


def stream_incremental_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Poll bookings by update time from the starting watermark, committing it per batch."""
    run = new_run_dir(spark, "stream-incremental")
    return poll_incremental(
        table(spark, folder, "pg_bookings"), "updated_at", f"{run}/lake", f"{run}/state", WATERMARK,
        max_rows_per_batch=50_000,
    )


def stalled_bookings_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings that stay pending for more than a day, reported while somebody can still act on it."""
    run = new_run_dir(spark, "stream-stalled")
    status = F.lower(F.btrim("status", F.lit(" \t\n\x0b\f\r")))
    watch_condition(
        file_stream(spark, folder, "booking_changes*.parquet"), "booking_id", (F.col("op") != "d") & (status == "pending"),
        LONGEST_PENDING, f"{run}/stalled", f"{run}/checkpoint",
    )
    return reported_periods(spark, f"{run}/stalled").select(
        "booking_id", "lsn", F.col("since").alias("pending_since"), F.col("until").alias("pending_until")
    )


# DuckDB SQL stating the result, over views named after the landed tables.

STALLED_BOOKINGS_SQL = """
WITH d AS (SELECT DISTINCT booking_id, lsn, changed_at, coalesce(op <> 'd' AND lower(trim(status)) = 'pending', false) AS p
           FROM booking_changes),
t AS (SELECT *, lag(p, 1, false) OVER (PARTITION BY booking_id ORDER BY lsn) AS before FROM d),
e AS (SELECT *, lead(changed_at) OVER (PARTITION BY booking_id ORDER BY lsn) AS until FROM t WHERE p <> before)
SELECT booking_id, lsn, changed_at AS pending_since, until AS pending_until FROM e
WHERE p AND coalesce(until, (SELECT max(changed_at) FROM booking_changes)) - changed_at > INTERVAL 24 HOURS
"""
