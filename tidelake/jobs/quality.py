"""Profiles, key and value checks, and cross-source views of the marketplace tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidelake.functions.masking import digest
from tidelake.functions.stamps import to_wall_clock
from tidelake.jobs.layout import ALLOWED_STATUSES, MYSQL, POSTGRES, SOURCE_OF, TABLE_KEYS, table
from tidelake.operators.constraints import (
    FieldRule,
    conformance_violations,
    domain_violations,
    foreign_key_violations,
    primary_key_summary,
    timestamp_violations,
)
from tidelake.operators.numbering import number_rows
from tidelake.operators.profiles import (
    approx_column_profile as approx_profile,
    approx_distinct,
    column_profile as exact_profile,
    heavy_hitters,
    table_stats as stats_of,
    top_k,
)

SOURCE_TABLES = ("pg_vendors", "pg_bookings", "my_vendors", "my_bookings")
# Declared limits of the vendors table.
VENDOR_RULES = (FieldRule("name", required=True, max_length=255), FieldRule("category", max_length=100))


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, NULLs and exact distinct values of every column of the four source tables."""
    return _union([exact_profile(table(spark, folder, t), t) for t in SOURCE_TABLES])


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and NULLs exactly, distinct values by sketch, for every source column."""
    return _union([approx_profile(table(spark, folder, t), t) for t in SOURCE_TABLES])


def approx_distinct_booked_vendors(spark: SparkSession, folder: str) -> DataFrame:
    """Per source, bookings and an estimate of the distinct vendor ids booked."""
    parts = [
        table(spark, folder, t).agg(
            F.count(F.lit(1)).cast("bigint").alias("n_bookings"),
            approx_distinct(F.col("vendor_id"), 16).cast("bigint").alias("approx_vendors"),
        ).select(F.lit(SOURCE_OF[t]).alias("source_name"), "n_bookings", "approx_vendors")
        for t in ("pg_bookings", "my_bookings")
    ]
    return _union(parts)


def top_vendors_by_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten PostgreSQL vendor ids with the most bookings, ranked, with their share.

    The ranking window runs over the ten selected rows only.
    """
    top = top_k(table(spark, folder, "pg_bookings"), "vendor_id", 10)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("vendor_id").asc()))
    )
    return ranked.select(F.col("rank").cast("int"), "vendor_id", F.col("n").cast("bigint").alias("n_bookings"), "share")


def approx_heavy_vendors(spark: SparkSession, folder: str) -> DataFrame:
    """Vendors holding at least 1% of PostgreSQL bookings, found in one pass."""
    hh = heavy_hitters(table(spark, folder, "pg_bookings"), "vendor_id", support=0.01, error=0.0025)
    return hh.select("vendor_id", F.col("est_count").alias("est_bookings"))


def table_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and key range of each source table."""
    return _union([
        stats_of(table(spark, folder, t), TABLE_KEYS[t]).select(F.lit(t).alias("table_name"), "*")
        for t in SOURCE_TABLES
    ])


def source_key_checks(spark: SparkSession, folder: str) -> DataFrame:
    """NULL and duplicated primary keys of each source table."""
    return _union([
        primary_key_summary(table(spark, folder, t), TABLE_KEYS[t]).select(
            F.lit(t).alias("table_name"), F.lit(TABLE_KEYS[t]).alias("key_column"), "*"
        )
        for t in SOURCE_TABLES
    ])


def timestamp_sanity_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Missing insert or update times, and updates recorded before the insert."""
    return _union([
        timestamp_violations(table(spark, folder, t), TABLE_KEYS[t]).select(F.lit(t).alias("table_name"), "*")
        for t in SOURCE_TABLES
    ])


def status_domain_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings whose status, trimmed and lower-cased, is not an allowed status."""
    return _union([
        domain_violations(table(spark, folder, t), "status", ALLOWED_STATUSES).select(
            F.lit(SOURCE_OF[t]).alias("source_name"), "booking_id", "status"
        )
        for t in ("pg_bookings", "my_bookings")
    ])


def vendor_conformance_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor rows breaking the declared NOT NULL and length limits."""
    return _union([
        conformance_violations(table(spark, folder, t), VENDOR_RULES, ["vendor_id"]).select(
            F.lit(SOURCE_OF[t]).alias("source_name"), "vendor_id", "column_name", "broken_rule"
        )
        for t in ("pg_vendors", "my_vendors")
    ])


def orphan_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings whose vendor id matches no vendor of the same database."""
    parts = []
    for prefix, source in (("pg", POSTGRES), ("my", MYSQL)):
        orphans = foreign_key_violations(
            table(spark, folder, f"{prefix}_bookings"), table(spark, folder, f"{prefix}_vendors"), "vendor_id"
        )
        parts.append(orphans.select(F.lit(source).alias("source_name"), "booking_id", "vendor_id"))
    return _union(parts)


def vendor_booking_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per PostgreSQL vendor, its bookings and their exact total.

    Bookings are aggregated per vendor id before the join (partial aggregation absorbs the hot
    vendor), so the join sees one row per vendor on each side.
    """
    per_vendor = (
        table(spark, folder, "pg_bookings")
        .where(F.col("vendor_id").isNotNull())
        .groupBy("vendor_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("total"))
    )
    vendors = table(spark, folder, "pg_vendors").select("vendor_id")
    return vendors.join(per_vendor, "vendor_id", "left").select(
        "vendor_id",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_bookings"),
        F.col("total").cast("decimal(20,2)").alias("total_amount"),
    )


def shared_name_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Masked vendor names present in both databases, with how many vendors carry each."""
    def counts(t: str, alias: str) -> DataFrame:
        return table(spark, folder, t).groupBy(digest("name").alias("name_digest")).agg(
            F.count(F.lit(1)).cast("bigint").alias(alias)
        )

    return counts("pg_vendors", "pg_vendors").join(counts("my_vendors", "my_vendors"), "name_digest")


def cross_source_booking_union(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings of both databases in one table, tagged by source, times as UTC wall clock."""
    return _union([
        to_wall_clock(table(spark, folder, t)).select(F.lit(SOURCE_OF[t]).alias("source_name"), "*")
        for t in ("pg_bookings", "my_bookings")
    ])


def vendor_dimension_union(spark: SparkSession, folder: str) -> DataFrame:
    """Masked vendors of both databases with a key unique across sources (1..n)."""
    both = _union([
        to_wall_clock(table(spark, folder, t)).select(F.lit(SOURCE_OF[t]).alias("source_name"), "*")
        for t in ("pg_vendors", "my_vendors")
    ]).withColumn("name", digest("name"))
    keyed = number_rows(both, ["source_name", "vendor_id"], name="unified_id")
    return keyed.select(
        "source_name", "vendor_id", "unified_id", "name", "category", "base_price", "created_at", "updated_at"
    )


def category_month_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings and completed revenue per month and vendor category, over both databases.

    Bookings are added up per vendor and month before they meet the vendors, so a vendor with very
    many bookings joins as a few rows.
    """
    status = F.lower(F.trim("status"))
    bookings = cross_source_booking_union(spark, folder).groupBy(
        "source_name", "vendor_id", F.trunc(F.col("created_at").cast("date"), "month").alias("month")
    ).agg(F.count(F.lit(1)).alias("n"), F.sum(F.when(status == "completed", F.col("total_amount"))).alias("amount"))
    category = F.lower(F.trim("category"))
    vendors = _union([
        table(spark, folder, t).select(F.lit(SOURCE_OF[t]).alias("source_name"), "vendor_id", F.nullif(category, F.lit("")).alias("category"))
        for t in ("pg_vendors", "my_vendors")
    ])
    return bookings.join(vendors, ["source_name", "vendor_id"], "left").groupBy("month", "category").agg(
        F.sum("n").alias("n_bookings"), F.sum("amount").cast("decimal(20,2)").alias("completed_amount")
    )


# DuckDB SQL stating the quality results, over views named after the landed tables.

_TABLE_COLUMNS = {
    "pg_vendors": ["vendor_id", "name", "category", "base_price", "created_at", "updated_at"],
    "pg_bookings": ["booking_id", "vendor_id", "status", "total_amount", "created_at", "updated_at"],
    "my_vendors": ["vendor_id", "name", "category", "base_price", "created_at", "updated_at"],
    "my_bookings": ["booking_id", "vendor_id", "status", "total_amount", "created_at", "updated_at"],
}

COLUMN_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, count(*) - count({c}) AS null_count, "
    f"count(DISTINCT {c}) AS distinct_count FROM {t}"
    for t, cols in _TABLE_COLUMNS.items()
    for c in cols
)

TOP_VENDORS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, vendor_id) AS INTEGER) AS rank, vendor_id, n AS n_bookings,
       n / (SELECT count(*) FROM pg_bookings) AS share
FROM (SELECT vendor_id, count(*) AS n FROM pg_bookings WHERE vendor_id IS NOT NULL GROUP BY vendor_id)
QUALIFY rank <= 10
"""

TABLE_STATS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS total_rows, min({k}) AS min_id, max({k}) AS max_id FROM {t}"
    for t, k in TABLE_KEYS.items()
)

SOURCE_KEY_CHECKS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{k}' AS key_column, count(*) AS n_rows, count(*) - count({k}) AS null_keys, "
    f"(SELECT count(*) FROM (SELECT {k} FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1)) "
    f"AS duplicated_keys FROM {t}"
    for t, k in TABLE_KEYS.items()
)

TIMESTAMP_VIOLATIONS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, {k} AS row_key, 'null_created' AS problem FROM {t} WHERE created_at IS NULL "
    f"UNION ALL SELECT '{t}', {k}, 'null_updated' FROM {t} WHERE updated_at IS NULL "
    f"UNION ALL SELECT '{t}', {k}, 'updated_before_created' FROM {t} WHERE updated_at < created_at"
    for t, k in TABLE_KEYS.items()
)

STATUS_DOMAIN_VIOLATIONS_SQL = """
SELECT 'postgres_source' AS source_name, booking_id, status FROM pg_bookings
WHERE status IS NOT NULL AND lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) NOT IN ('pending', 'confirmed', 'completed', 'cancelled')
UNION ALL
SELECT 'mysql_source', booking_id, status FROM my_bookings
WHERE status IS NOT NULL AND lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) NOT IN ('pending', 'confirmed', 'completed', 'cancelled')
"""

VENDOR_CONFORMANCE_REJECTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{src}' AS source_name, vendor_id, 'name' AS column_name, "
    f"CASE WHEN name IS NULL THEN 'not_null' ELSE 'length' END AS broken_rule FROM {t} "
    f"WHERE name IS NULL OR length(name) > 255 "
    f"UNION ALL SELECT '{src}', vendor_id, 'category', 'length' FROM {t} WHERE length(category) > 100"
    for t, src in (("pg_vendors", "postgres_source"), ("my_vendors", "mysql_source"))
)

ORPHAN_BOOKINGS_SQL = """
SELECT 'postgres_source' AS source_name, booking_id, vendor_id FROM pg_bookings
WHERE vendor_id IS NOT NULL AND vendor_id NOT IN (SELECT vendor_id FROM pg_vendors)
UNION ALL
SELECT 'mysql_source', booking_id, vendor_id FROM my_bookings
WHERE vendor_id IS NOT NULL AND vendor_id NOT IN (SELECT vendor_id FROM my_vendors)
"""

VENDOR_BOOKING_TOTALS_SQL = """
SELECT v.vendor_id, coalesce(b.n, 0) AS n_bookings, CAST(b.total AS DECIMAL(20, 2)) AS total_amount
FROM pg_vendors v LEFT JOIN (SELECT vendor_id, count(*) AS n, sum(total_amount) AS total FROM pg_bookings
                             WHERE vendor_id IS NOT NULL GROUP BY vendor_id) b ON b.vendor_id = v.vendor_id
"""

SHARED_NAME_DIGESTS_SQL = """
SELECT p.name_digest, p.n AS pg_vendors, m.n AS my_vendors
FROM (SELECT md5(name) AS name_digest, count(*) AS n FROM pg_vendors GROUP BY 1) p
JOIN (SELECT md5(name) AS name_digest, count(*) AS n FROM my_vendors GROUP BY 1) m ON p.name_digest = m.name_digest
"""

CROSS_SOURCE_BOOKINGS_SQL = """
SELECT 'postgres_source' AS source_name, booking_id, vendor_id, status, total_amount, created_at, updated_at
FROM pg_bookings
UNION ALL
SELECT 'mysql_source', booking_id, vendor_id, status, total_amount, created_at AT TIME ZONE 'UTC',
       updated_at AT TIME ZONE 'UTC' FROM my_bookings
"""

CATEGORY_MONTH_REVENUE_SQL = f"""
WITH b AS ({CROSS_SOURCE_BOOKINGS_SQL}),
v AS (SELECT 'postgres_source' AS source_name, vendor_id, category FROM pg_vendors
      UNION ALL SELECT 'mysql_source', vendor_id, category FROM my_vendors)
SELECT date_trunc('month', b.created_at)::DATE AS month, nullif(lower(trim(v.category, ' ')), '') AS category,
       count(*) AS n_bookings,
       sum(b.total_amount) FILTER (WHERE lower(trim(b.status, ' ')) = 'completed')::DECIMAL(20,2) AS completed_amount
FROM b LEFT JOIN v ON v.source_name = b.source_name AND v.vendor_id = b.vendor_id GROUP BY ALL
"""

VENDOR_DIMENSION_SQL = """
SELECT source_name, vendor_id, row_number() OVER (ORDER BY source_name, vendor_id) AS unified_id, md5(name) AS name,
       category, base_price, created_at, updated_at
FROM (SELECT 'postgres_source' AS source_name, vendor_id, name, category, base_price, created_at, updated_at
      FROM pg_vendors
      UNION ALL
      SELECT 'mysql_source', vendor_id, name, category, base_price, created_at AT TIME ZONE 'UTC',
             updated_at AT TIME ZONE 'UTC' FROM my_vendors)
"""
