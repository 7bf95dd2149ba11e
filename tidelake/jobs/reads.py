"""Reads of the source tables: whole, filtered at the source, in key ranges, adaptive, incremental.

On landed tables the read ranges are computed by the same equal-width rule a JDBC range read uses,
so ``read_partition`` tells which range, and hence which database connection, delivers each row.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.functions.ranges import KeyCuts, KeyRanges, ScanPolicy, partitions_rule
from tidelake.jobs.layout import BOOKING_COLUMNS, BOOKING_VALUES, NOW, WATERMARK, landed, specs, table
from tidelake.operators.maintenance import apply_updates, assign_surrogate_keys
from tidelake.operators.profiles import key_quantiles, range_histogram
from tidelake.operators.profiles import table_stats as stats_of
from tidelake.streaming.incremental import extract_updated
from tidelake.workspace import new_run_dir

log = logging.getLogger(__name__)


def full_table_read(spark: SparkSession, folder: str) -> DataFrame:
    """Every row and column of pg_bookings, exactly as stored."""
    return table(spark, folder, "pg_bookings")


def pushed_filter_read(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings over 250,000.00 with their amounts; the filter reaches the scan."""
    return (
        table(spark, folder, "pg_bookings")
        .where(F.col("total_amount") > F.lit(250000).cast("decimal(10,2)"))
        .select("booking_id", "total_amount")
    )


def key_ranges(df: DataFrame, key: str, requested: int) -> KeyRanges | None:
    """Equal-width ranges over the key's bounds, from one aggregate row (None if no bounds)."""
    row = stats_of(df, key).first()
    if row["min_id"] is None or row["max_id"] is None:
        return None
    return KeyRanges(int(row["min_id"]), int(row["max_id"]), requested)


def range_partitioned_read(spark: SparkSession, folder: str) -> DataFrame:
    """pg_bookings as ten equal-width booking_id ranges, each row tagged with its range."""
    df = table(spark, folder, "pg_bookings")
    ranges = key_ranges(df, "booking_id", 10)
    index = ranges.index(F.col("booking_id")) if ranges else F.lit(0)
    return df.withColumn("read_partition", index.cast("int"))


def balanced_range_read(spark: SparkSession, folder: str) -> DataFrame:
    """pg_bookings in up to ten vendor_id ranges of about equal row count, each row tagged with its range."""
    df = table(spark, folder, "pg_bookings")
    cuts = KeyCuts(tuple(sorted(row["boundary"] for row in key_quantiles(df, "vendor_id", 10).collect())))  # nine rows
    return df.withColumn("read_partition", cuts.index(F.col("vendor_id")))


def read_fallback_missing_key(spark: SparkSession, folder: str) -> DataFrame:
    """production.vendors with the default split key ``id``, which it lacks: one range."""
    result = landed(spark, folder).read("postgres_source", "production.vendors", "id")
    if result.fallback:
        log.warning("production.vendors read in one partition: %s", result.fallback)
        return result.df.withColumn("read_partition", F.lit(0))
    ranges = key_ranges(result.df, "id", 10)
    return result.df.withColumn("read_partition", ranges.index(F.col("id")) if ranges else F.lit(0))


def adaptive_read_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Per configured table: probe statistics and the serial-or-parallel choice of the size rule."""
    reader = landed(spark, folder)
    policy = ScanPolicy()
    parts = []
    for s in specs(spark, folder):
        for t in s.tables:
            df = reader.read(s.name, t.name).df
            key = t.key
            meta = [F.lit(s.name).alias("source_name"), F.lit(t.name).alias("table_name"), F.lit(key).alias("split_key")]
            if key in df.columns:
                probe = df.agg(
                    F.count(F.lit(1)).cast("bigint").alias("total_rows"),
                    F.min(key).cast("bigint").alias("min_id"),
                    F.max(key).cast("bigint").alias("max_id"),
                ).select(*meta, "total_rows", "min_id", "max_id", F.lit(False).alias("fallback"))
            else:
                probe = spark.range(1).select(
                    *meta,
                    F.lit(None).cast("bigint").alias("total_rows"),
                    F.lit(None).cast("bigint").alias("min_id"),
                    F.lit(None).cast("bigint").alias("max_id"),
                    F.lit(True).alias("fallback"),
                )
            parts.append(probe)
    out = reduce(lambda a, b: a.unionByName(b), parts)
    n = partitions_rule(F.col("total_rows"), F.col("min_id"), F.col("max_id"), policy)
    return out.withColumn("n_partitions", n).withColumn(
        "scan", F.when(F.col("n_partitions") > 1, F.lit("parallel")).otherwise(F.lit("single"))
    )


def range_read_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per equal-width vendor_id range of pg_bookings: how skew unbalances a range read."""
    df = table(spark, folder, "pg_bookings")
    ranges = key_ranges(df, "vendor_id", 10) or KeyRanges(0, 0, 1)
    return range_histogram(df, "vendor_id", ranges)


def split_key_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Nine approximate equal-count split points of pg_bookings.vendor_id."""
    return key_quantiles(table(spark, folder, "pg_bookings"), "vendor_id", cuts=10)


def incremental_extract_updated(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings updated after the committed watermark, written to the lake; read back."""
    state = new_run_dir(spark, "incremental")
    return extract_updated(
        table(spark, folder, "pg_bookings"), "updated_at", f"{state}/lake", f"{state}/state", WATERMARK
    )


def assign_booking_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings numbered 1..n by created_at (NULL first), then booking_id."""
    keyed = assign_surrogate_keys(
        table(spark, folder, "pg_bookings").select("booking_id", "created_at"),
        [F.col("created_at").asc_nulls_first(), F.col("booking_id").asc()],
    )
    return keyed.select("booking_id", "new_id")


def apply_booking_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Latest update per booking applied; every updated row stamped, as a row trigger does."""
    return apply_updates(
        table(spark, folder, "pg_bookings").select(*BOOKING_COLUMNS),
        table(spark, folder, "booking_changes"), "booking_id", BOOKING_VALUES, NOW, touch="always",
    )


def apply_booking_changes_on_change(spark: SparkSession, folder: str) -> DataFrame:
    """Latest update per booking applied; only rows whose values change get a new stamp."""
    return apply_updates(
        table(spark, folder, "pg_bookings").select(*BOOKING_COLUMNS),
        table(spark, folder, "booking_changes"), "booking_id", BOOKING_VALUES, NOW, touch="on_change",
    )


# DuckDB SQL stating the read results, over views named after the landed tables.

ALL_BOOKINGS_SQL = "SELECT * FROM pg_bookings"

LARGE_BOOKINGS_SQL = "SELECT booking_id, total_amount FROM pg_bookings WHERE total_amount > 250000.00"

_RANGES_CTE = """
s AS (SELECT min({key}) AS lo, max({key}) AS hi FROM pg_bookings),
n AS (SELECT lo, hi, CASE WHEN hi - lo >= 10 OR hi - lo < 0 THEN 10 ELSE greatest(1, hi - lo) END AS k FROM s),
st AS (SELECT k, (hi - lo) // k AS stride, lo + (hi - lo) // k + (hi - lo - k * ((hi - lo) // k)) // 2 AS inner_start FROM n)
"""
# The range of a key: those before the first inner boundary, and NULL keys, are in range 0.
_RANGE_OF = """CASE WHEN {key} IS NULL OR {key} < st.inner_start OR st.k = 1 THEN 0
     ELSE least(st.k - 1, 1 + (({key} - st.inner_start) // st.stride)) END"""

BOOKINGS_BY_READ_RANGE_SQL = "WITH " + _RANGES_CTE.format(key="booking_id") + """
SELECT b.*, CAST(""" + _RANGE_OF.format(key="b.booking_id") + """ AS INTEGER) AS read_partition
FROM pg_bookings b, st
"""

VENDOR_RANGE_SKEW_SQL = "WITH " + _RANGES_CTE.format(key="vendor_id") + """,
r AS (SELECT """ + _RANGE_OF.format(key="b.vendor_id") + """ AS p FROM pg_bookings b, st),
c AS (SELECT p, count(*) AS n FROM r GROUP BY p)
SELECT CAST(g.p AS INTEGER) AS read_partition, coalesce(c.n, 0) AS n_rows,
       coalesce(c.n, 0) / (SELECT count(*) FROM pg_bookings) AS share
FROM (SELECT generate_series AS p FROM st, generate_series(0, st.k - 1)) g LEFT JOIN c ON c.p = g.p
"""

VENDORS_IN_ONE_RANGE_SQL = "SELECT *, 0 AS read_partition FROM pg_vendors"

ADAPTIVE_READ_PLAN_SQL = """
WITH n AS (
  SELECT 'postgres_source' AS src, 'production.vendors' AS t, count(*) AS c,
         ['vendor_id', 'name', 'category', 'base_price', 'created_at', 'updated_at'] AS cols,
         min(vendor_id) AS lo_vendor, max(vendor_id) AS hi_vendor, NULL AS lo_booking, NULL AS hi_booking
  FROM pg_vendors
  UNION ALL SELECT 'postgres_source', 'production.bookings', count(*),
         ['booking_id', 'vendor_id', 'status', 'total_amount', 'created_at', 'updated_at'],
         min(vendor_id), max(vendor_id), min(booking_id), max(booking_id) FROM pg_bookings
  UNION ALL SELECT 'mysql_source', 'vendors', count(*),
         ['vendor_id', 'name', 'category', 'base_price', 'created_at', 'updated_at'],
         min(vendor_id), max(vendor_id), NULL, NULL FROM my_vendors
  UNION ALL SELECT 'mysql_source', 'bookings', count(*),
         ['booking_id', 'vendor_id', 'status', 'total_amount', 'created_at', 'updated_at'],
         min(vendor_id), max(vendor_id), min(booking_id), max(booking_id) FROM my_bookings),
p AS (SELECT s.source_name, s.table_name, coalesce(s.split_key, 'id') AS split_key, n.*
      FROM (SELECT DISTINCT * FROM table_specs) s JOIN n ON n.src = s.source_name AND n.t = s.table_name),
q AS (SELECT source_name, table_name, split_key, list_contains(cols, split_key) AS found,
             CASE WHEN list_contains(cols, split_key) THEN c END AS total_rows,
             CASE split_key WHEN 'vendor_id' THEN lo_vendor WHEN 'booking_id' THEN lo_booking END AS min_id,
             CASE split_key WHEN 'vendor_id' THEN hi_vendor WHEN 'booking_id' THEN hi_booking END AS max_id
      FROM p)
SELECT source_name, table_name, split_key, total_rows, CAST(min_id AS BIGINT) AS min_id, CAST(max_id AS BIGINT) AS max_id,
       NOT found AS fallback,
       CAST(CASE WHEN total_rows > 1000000 AND min_id IS NOT NULL AND max_id IS NOT NULL
                 THEN least(50, greatest(10, total_rows // 500000)) ELSE 1 END AS INTEGER) AS n_partitions,
       CASE WHEN total_rows > 1000000 AND min_id IS NOT NULL AND max_id IS NOT NULL THEN 'parallel' ELSE 'single' END
         AS scan
FROM q
"""

BOOKINGS_UPDATED_AFTER_WATERMARK_SQL = "SELECT * FROM pg_bookings WHERE updated_at > TIMESTAMP '2024-11-01 00:00:00'"

BOOKING_SURROGATE_KEYS_SQL = """
SELECT booking_id, row_number() OVER (ORDER BY created_at NULLS FIRST, booking_id) AS new_id FROM pg_bookings
"""

_LATEST_UPDATES_CTE = """
u AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY lsn DESC) AS rn
                     FROM (SELECT DISTINCT * FROM booking_changes WHERE op = 'u')) WHERE rn = 1)
"""

BOOKINGS_WITH_UPDATES_STAMPED_SQL = "WITH " + _LATEST_UPDATES_CTE + """
SELECT b.booking_id,
       CASE WHEN u.booking_id IS NULL THEN b.vendor_id ELSE u.vendor_id END AS vendor_id,
       CASE WHEN u.booking_id IS NULL THEN b.status ELSE u.status END AS status,
       CASE WHEN u.booking_id IS NULL THEN b.total_amount ELSE u.total_amount END AS total_amount,
       b.created_at,
       CASE WHEN u.booking_id IS NULL THEN b.updated_at ELSE TIMESTAMP '2025-01-02 00:00:00' END AS updated_at
FROM pg_bookings b LEFT JOIN u ON u.booking_id = b.booking_id
"""

BOOKINGS_WITH_CHANGED_ROWS_STAMPED_SQL = "WITH " + _LATEST_UPDATES_CTE + """
SELECT b.booking_id,
       CASE WHEN u.booking_id IS NULL THEN b.vendor_id ELSE u.vendor_id END AS vendor_id,
       CASE WHEN u.booking_id IS NULL THEN b.status ELSE u.status END AS status,
       CASE WHEN u.booking_id IS NULL THEN b.total_amount ELSE u.total_amount END AS total_amount,
       b.created_at,
       CASE WHEN u.booking_id IS NOT NULL AND (b.vendor_id IS DISTINCT FROM u.vendor_id
                 OR b.status IS DISTINCT FROM u.status OR b.total_amount IS DISTINCT FROM u.total_amount)
            THEN TIMESTAMP '2025-01-02 00:00:00' ELSE b.updated_at END AS updated_at
FROM pg_bookings b LEFT JOIN u ON u.booking_id = b.booking_id
"""
