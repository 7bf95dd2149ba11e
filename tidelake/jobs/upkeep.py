"""Jobs that keep lake tables small, complete and quick to filter, and release them safely."""

from __future__ import annotations

import logging

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.functions.masking import mask_pii
from tidelake.jobs.layout import BOOKING_COLUMNS, POSTGRES, table
from tidelake.operators.anonymity import coarsen
from tidelake.operators.changes import dedup_changes
from tidelake.operators.clustering import cluster_rows
from tidelake.plans.lake import table_path
from tidelake.plans.versions import VersionedTable, files_of, maintain
from tidelake.workspace import new_run_dir

log = logging.getLogger(__name__)

KEPT_CHANGE_DATES = 14
BOOKING_FILES = 64


def change_lake_maintenance(spark: SparkSession, folder: str) -> DataFrame:
    """Land the change feed by arrival and commit date, then drop expired dates and merge small files.

    One row per kept commit date with its distinct changes and data files.
    """
    lake = VersionedTable(spark, table_path(new_run_dir(spark, "change-lake"), POSTGRES, "production.booking_changes"))
    day = lambda column: F.to_date(column)
    changes = dedup_changes(table(spark, folder, "booking_changes"))
    landed = changes.withColumns({"change_date": day("changed_at"), "arrived": day("received_at")})
    lake.refresh(landed.repartition("arrived"), ["arrived", "change_date"])
    maintain(lake, "change_date", KEPT_CHANGE_DATES, F.col("lsn"))
    kept = lake.read()
    counts = kept.groupBy("change_date").agg(F.count_distinct("lsn").alias("n_changes"))
    return counts.join(files_of(kept, "change_date").drop("n_bytes"), "change_date")


def atomic_table_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """What readers of production.vendors get after two refreshes, one that fails, and a restored version."""
    lake = VersionedTable(spark, table_path(new_run_dir(spark, "atomic-refresh"), POSTGRES, "production.vendors"))
    old, new = (mask_pii(table(spark, folder, name), ["name"]) for name in ("pg_vendors", "pg_vendors_next"))
    seen = []
    first = lake.refresh(old)
    seen.append(lake.read())
    lake.refresh(new)
    seen.append(lake.read())
    # The third refresh breaks off at the last vendors, when others may have been written.
    last = old.agg(F.max("vendor_id")).first()[0]
    lost = F.when(F.col("vendor_id") == last, F.raise_error(F.lit("connection lost")).cast("string")).otherwise(F.col("name"))
    try:
        lake.refresh(old.withColumn("name", lost))
    except PySparkException as error:
        log.warning("refresh failed, the table stays as it was: %s", str(error).splitlines()[0])
    seen.append(lake.read())
    lake.publish(first)
    seen.append(lake.read())
    columns = ["vendor_id", "name", "category", F.col("base_price").cast("decimal(12,2)").alias("base_price"), "updated_at"]
    parts = [rows.select(F.lit(event).alias("event"), *columns) for event, rows in enumerate(seen, start=1)]
    return parts[0].unionAll(parts[1]).unionAll(parts[2]).unionAll(parts[3])


def clustered_lake_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Write pg_bookings clustered by vendor and creation time; one row per file with its value ranges."""
    path = table_path(new_run_dir(spark, "clustered"), POSTGRES, "production.bookings")
    bookings = table(spark, folder, "pg_bookings").select(*BOOKING_COLUMNS)
    cluster_rows(bookings, ["vendor_id", "created_at"], BOOKING_FILES).write.parquet(path)
    written = spark.read.parquet(path)
    number = F.regexp_extract(F.col("_metadata.file_name"), r"^part-(\d+)", 1).cast("int").alias("file_no")
    ranges = written.select(number, "vendor_id", "created_at").groupBy("file_no").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *(f(c).alias(f"{name}_{c}") for c in ("vendor_id", "created_at") for name, f in (("min", F.min), ("max", F.max))),
    )
    files = spark.range(BOOKING_FILES).select(F.col("id").cast("int").alias("file_no"))
    return files.join(ranges, "file_no", "left").withColumn("n_rows", F.coalesce("n_rows", F.lit(0)))


def k_anonymous_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """All bookings for outside analysts, each alike in vendor, time and amount to at least nine others."""
    bookings = table(spark, folder, "pg_bookings").select("vendor_id", "created_at", "total_amount", "status")
    return coarsen(bookings, ["vendor_id", "created_at", "total_amount"], k=10)


# DuckDB SQL stating the results, over views named after the landed tables.

KEPT_CHANGES_SQL = """
SELECT changed_at::DATE AS change_date, count(DISTINCT lsn) AS n_changes, 1 AS n_files
FROM booking_changes GROUP BY 1 ORDER BY 1 DESC LIMIT 14
"""

VENDORS_AFTER_EACH_REFRESH_SQL = """
SELECT e AS event, vendor_id, md5(name) AS name, category, base_price::DECIMAL(12,2) AS base_price, updated_at
FROM pg_vendors, (VALUES (1), (4)) t(e)
UNION ALL
SELECT e, vendor_id, md5(name), category, base_price, updated_at FROM pg_vendors_next, (VALUES (2), (3)) t(e)
"""
