"""Daily snapshot ingestion of the marketplace sources, and the lake's replacement rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from tidelake.functions.masking import mask_pii
from tidelake.functions.stamps import stamp_run_date
from tidelake.jobs.layout import (
    MYSQL,
    POSTGRES,
    PREVIOUS_RUN_DATE,
    RUN_DATE,
    TABLE_KEYS,
    landed,
    specs,
    table,
)
from tidelake.plans.ingest import ingest_plan as plan_report
from tidelake.plans.ingest import ingest_source, ingest_sources
from tidelake.plans.lake import read_lake, run_date_counts, table_path, write_snapshot
from tidelake.plans.spec import find_source, lake_dir
from tidelake.workspace import new_run_dir, path_exists

VENDORS = "production.vendors"
BOOKINGS = "production.bookings"


def ingest_postgres_source(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest every configured PostgreSQL table; one report row per table."""
    root = new_run_dir(spark, "ingest-postgres")
    report = ingest_source(spark, specs(spark, folder), POSTGRES, landed(spark, folder), root, RUN_DATE)
    return report.select("source_name", "table_name", "lake_dir", "run_date", "rows_written", "masked_columns")


def ingest_mysql_source(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest every configured MySQL table (its PII names match no column exactly)."""
    root = new_run_dir(spark, "ingest-mysql")
    report = ingest_source(spark, specs(spark, folder), MYSQL, landed(spark, folder), root, RUN_DATE)
    return report.select("source_name", "table_name", "lake_dir", "run_date", "rows_written", "masked_columns")


def ingest_all_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Both sources in one job with one run date; one report row per configured table."""
    root = new_run_dir(spark, "ingest-all")
    report = ingest_sources(spark, specs(spark, folder), None, landed(spark, folder), root, RUN_DATE)
    return report.select("source_name", "table_name", "lake_dir", "rows_written", "masked_columns")


def ingest_vendor_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot production.vendors with name masked, then read the lake table back."""
    root = new_run_dir(spark, "vendor-snapshot")
    path = table_path(root, POSTGRES, VENDORS)
    write_snapshot(mask_pii(table(spark, folder, "pg_vendors"), ["name"]), path, RUN_DATE)
    return read_lake(spark, path)


def ingest_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Per configured table: lake directory, collisions, split key, PII resolution, verdict."""
    return plan_report(spark, specs(spark, folder), landed(spark, folder))


class _StopAfter:
    """A reader that fails once ``limit`` tables have been read: a job stopped mid-run."""

    def __init__(self, inner, limit: int):
        self.inner, self.limit, self.reads = inner, limit, 0

    def columns(self, source_name, table_name):
        return self.inner.columns(source_name, table_name)

    def read(self, source_name, table_name, split_key=None):
        if self.reads >= self.limit:
            raise RuntimeError("run stopped")
        self.reads += 1
        return self.inner.read(source_name, table_name, split_key)


def _postgres_dirs(spark: SparkSession, folder: str) -> list[str]:
    return [lake_dir(POSTGRES, t.name) for t in find_source(specs(spark, folder), POSTGRES).tables]


def ingest_rerun_same_day(spark: SparkSession, folder: str) -> DataFrame:
    """A run stopped after its first table, rerun the same day: the lake equals one clean run."""
    root = new_run_dir(spark, "rerun")
    cfg, reader = specs(spark, folder), landed(spark, folder)
    try:
        ingest_source(spark, cfg, POSTGRES, _StopAfter(reader, 1), root, RUN_DATE)
    except RuntimeError:
        pass
    ingest_source(spark, cfg, POSTGRES, reader, root, RUN_DATE)
    return run_date_counts(spark, root, _postgres_dirs(spark, folder))


def ingest_next_day_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Two consecutive days under whole-table overwrite: only the newer run date survives."""
    root = new_run_dir(spark, "next-day")
    cfg, reader = specs(spark, folder), landed(spark, folder)
    for day in (PREVIOUS_RUN_DATE, RUN_DATE):
        ingest_source(spark, cfg, POSTGRES, reader, root, day, replace="table")
    return run_date_counts(spark, root, _postgres_dirs(spark, folder))


def ingest_partition_history(spark: SparkSession, folder: str) -> DataFrame:
    """Day 1, day 2 and day 2 again with per-date replacement: one snapshot per day."""
    root = new_run_dir(spark, "history")
    cfg, reader = specs(spark, folder), landed(spark, folder)
    for day in (PREVIOUS_RUN_DATE, RUN_DATE, RUN_DATE):
        ingest_source(spark, cfg, POSTGRES, reader, root, day, replace="partition")
    return run_date_counts(spark, root, _postgres_dirs(spark, folder))


def ingest_unknown_source(spark: SparkSession, folder: str) -> DataFrame:
    """An unknown source name fails before the lake is touched; reports the failure."""
    root = new_run_dir(spark, "unknown-source")
    name = "unknown_source"
    try:
        ingest_source(spark, specs(spark, folder), name, landed(spark, folder), root, RUN_DATE)
        failed, message = False, None
    except ValueError as exc:
        failed, message = True, str(exc)
    touched = path_exists(spark, root)
    schema = StructType(
        [
            StructField("source_name", StringType(), False),
            StructField("failed", BooleanType(), False),
            StructField("lake_touched", BooleanType(), False),
            StructField("error", StringType(), True),
        ]
    )
    return spark.createDataFrame([(name, failed, bool(touched), message)], schema)


def source_lake_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """After ingesting both sources, compare each lake table with its source by count and keys."""
    root = new_run_dir(spark, "reconcile")
    cfg, reader = specs(spark, folder), landed(spark, folder)
    ingest_sources(spark, cfg, None, reader, root, RUN_DATE)
    parts = []
    for s in cfg:
        for t in s.tables:
            src = reader.read(s.name, t.name).df
            name = reader.path(s.name, t.name).rsplit("/", 1)[-1].removesuffix(".parquet")
            key = TABLE_KEYS[name]
            lake = read_lake(spark, table_path(root, s.name, t.name)).where(F.col("run_date") == F.lit(RUN_DATE))
            parts.append(_reconcile(s.name, t.name, src, lake, key))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def pii_residue_check(spark: SparkSession, folder: str) -> DataFrame:
    """After ingesting both sources, count configured PII values still in clear text in the lake.

    Each configured PII name is matched to the lake table's columns without regard to case, so a
    name whose case differs from the column (which the exact-name masking leaves unmasked) shows
    up here with every non-NULL value counted as clear text.  A value counts as masked when it is
    32 lower-case hex digits.
    """
    root = new_run_dir(spark, "pii-residue")
    cfg, reader = specs(spark, folder), landed(spark, folder)
    ingest_sources(spark, cfg, None, reader, root, RUN_DATE)
    parts = []
    for s in cfg:
        for t in s.tables:
            lake = read_lake(spark, table_path(root, s.name, t.name)).where(F.col("run_date") == F.lit(RUN_DATE))
            by_lower = {c.lower(): c for c in lake.columns}
            for name in t.pii_columns:
                column = by_lower.get(name.lower())
                meta = [F.lit(s.name).alias("source_name"), F.lit(t.name).alias("table_name"),
                        F.lit(name).alias("pii_name"), F.lit(column).cast("string").alias("column_name")]
                if column is None:
                    counts = lake.agg(F.count(F.lit(1)).alias("n_rows")).select(
                        *meta, F.col("n_rows").cast("bigint"), F.lit(0).cast("bigint").alias("n_clear"))
                else:
                    clear = F.col(column).isNotNull() & ~F.col(column).cast("string").rlike(r"^[0-9a-f]{32}\z")
                    counts = lake.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(clear).alias("n_clear")).select(
                        *meta, F.col("n_rows").cast("bigint"), F.col("n_clear").cast("bigint"))
                parts.append(counts)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _reconcile(source_name: str, table_name: str, src: DataFrame, lake: DataFrame, key: str) -> DataFrame:
    s = src.groupBy(key).agg(F.count(F.lit(1)).alias("__s"))
    lk = lake.groupBy(key).agg(F.count(F.lit(1)).alias("__l"))
    j = s.join(lk, key, "full_outer")
    return j.agg(
        F.coalesce(F.sum("__s"), F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce(F.sum("__l"), F.lit(0)).cast("bigint").alias("lake_rows"),
        F.count_if(F.col("__l").isNull()).cast("bigint").alias("missing_keys"),
        F.count_if(F.col("__s").isNull()).cast("bigint").alias("extra_keys"),
    ).select(
        F.lit(source_name).alias("source_name"),
        F.lit(table_name).alias("table_name"),
        "source_rows",
        "lake_rows",
        "missing_keys",
        "extra_keys",
        ((F.col("source_rows") == F.col("lake_rows")) & (F.col("missing_keys") == 0) & (F.col("extra_keys") == 0)).alias("matched"),
    )


def lake_partitioned_write(spark: SparkSession, folder: str) -> DataFrame:
    """pg_bookings written as postgres_source/production_bookings for one run date, read back."""
    root = new_run_dir(spark, "partitioned-write")
    path = table_path(root, POSTGRES, BOOKINGS)
    write_snapshot(table(spark, folder, "pg_bookings"), path, RUN_DATE)
    return read_lake(spark, path)


def _even_vendors(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "pg_vendors").where(F.col("vendor_id") % 2 == 0)


def snapshot_overwrite_table(spark: SparkSession, folder: str) -> DataFrame:
    """Day 1 all vendors, day 2 the even ones twice, whole-table overwrite: day 2 only."""
    path = table_path(new_run_dir(spark, "overwrite-table"), POSTGRES, VENDORS)
    write_snapshot(table(spark, folder, "pg_vendors"), path, PREVIOUS_RUN_DATE, replace="table")
    for _ in range(2):
        write_snapshot(_even_vendors(spark, folder), path, RUN_DATE, replace="table")
    return read_lake(spark, path)


def snapshot_overwrite_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Day 1 all vendors, day 2 the even ones twice, per-date replacement: both days kept."""
    path = table_path(new_run_dir(spark, "overwrite-partition"), POSTGRES, VENDORS)
    write_snapshot(table(spark, folder, "pg_vendors"), path, PREVIOUS_RUN_DATE, replace="partition")
    for _ in range(2):
        write_snapshot(_even_vendors(spark, folder), path, RUN_DATE, replace="partition")
    return read_lake(spark, path)


def failed_write_keeps_history(spark: SparkSession, folder: str) -> DataFrame:
    """A day-2 write that fails mid-way leaves day 1 as it was and no day-2 rows."""
    path = table_path(new_run_dir(spark, "failed-write"), POSTGRES, VENDORS)
    vendors = table(spark, folder, "pg_vendors")
    write_snapshot(vendors, path, PREVIOUS_RUN_DATE, replace="partition")
    # The second write fails inside its tasks: a row-level assertion trips on every row.
    failing = vendors.withColumn("vendor_id", F.when(F.col("vendor_id").isNotNull(), F.raise_error(F.lit("write interrupted"))).otherwise(F.col("vendor_id")).cast("bigint"))
    try:
        write_snapshot(failing, path, RUN_DATE, replace="partition")
    except Exception:
        pass
    return read_lake(spark, path)


def empty_snapshot_write(spark: SparkSession, folder: str) -> DataFrame:
    """A snapshot with no rows still leaves a readable run-date partition with its columns."""
    path = table_path(new_run_dir(spark, "empty-snapshot"), POSTGRES, BOOKINGS)
    empty = table(spark, folder, "pg_bookings").where(F.col("booking_id").isNull())
    write_snapshot(empty, path, RUN_DATE)
    return read_lake(spark, path)


def mask_pii_columns(spark: SparkSession, folder: str) -> DataFrame:
    """pg_vendors with name and category masked; the unknown name 'phone' changes nothing."""
    return mask_pii(table(spark, folder, "pg_vendors"), ["name", "category", "phone"])


def stamp_run_date_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every pg_bookings row with the job's run date."""
    return stamp_run_date(table(spark, folder, "pg_bookings"), RUN_DATE)


def vendor_booking_lake_join(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the PostgreSQL source, read both lake tables back and join bookings to vendors."""
    root = new_run_dir(spark, "lake-join")
    ingest_source(spark, specs(spark, folder), POSTGRES, landed(spark, folder), root, RUN_DATE)
    vendors = read_lake(spark, table_path(root, POSTGRES, VENDORS)).where(F.col("run_date") == F.lit(RUN_DATE))
    bookings = read_lake(spark, table_path(root, POSTGRES, BOOKINGS)).where(F.col("run_date") == F.lit(RUN_DATE))
    v = vendors.select("vendor_id", "name")
    return bookings.where(F.col("vendor_id").isNotNull()).join(v, "vendor_id").select(
        "booking_id", "total_amount", "vendor_id", "name", "run_date"
    )


# DuckDB SQL stating the ingestion results, over views named after the landed tables.

_SOURCE_TABLE_COUNTS_CTE = """
n AS (
  SELECT 'postgres_source' AS src, 'production.vendors' AS t, count(*) AS c,
         ['vendor_id', 'name', 'category', 'base_price', 'created_at', 'updated_at'] AS cols FROM pg_vendors
  UNION ALL SELECT 'postgres_source', 'production.bookings', count(*),
         ['booking_id', 'vendor_id', 'status', 'total_amount', 'created_at', 'updated_at'] FROM pg_bookings
  UNION ALL SELECT 'mysql_source', 'vendors', count(*),
         ['vendor_id', 'name', 'category', 'base_price', 'created_at', 'updated_at'] FROM my_vendors
  UNION ALL SELECT 'mysql_source', 'bookings', count(*),
         ['booking_id', 'vendor_id', 'status', 'total_amount', 'created_at', 'updated_at'] FROM my_bookings),
s AS (SELECT DISTINCT * FROM table_specs),
report AS (
  SELECT s.source_name, s.table_name, s.source_name || '/' || replace(s.table_name, '.', '_') AS lake_dir,
         DATE '2025-01-02' AS run_date, n.c AS rows_written,
         list_filter(s.pii_columns, lambda x: list_contains(n.cols, x)) AS masked_columns
  FROM s JOIN n ON n.src = s.source_name AND n.t = s.table_name)
"""

INGEST_REPORT_POSTGRES_SQL = "WITH " + _SOURCE_TABLE_COUNTS_CTE + " SELECT * FROM report WHERE source_name = 'postgres_source'"
INGEST_REPORT_MYSQL_SQL = "WITH " + _SOURCE_TABLE_COUNTS_CTE + " SELECT * FROM report WHERE source_name = 'mysql_source'"
INGEST_REPORT_ALL_SQL = (
    "WITH " + _SOURCE_TABLE_COUNTS_CTE
    + " SELECT source_name, table_name, lake_dir, rows_written, masked_columns FROM report"
)

_POSTGRES_LAKE_DAYS = "WITH " + _SOURCE_TABLE_COUNTS_CTE + """
SELECT lake_dir, d AS run_date, rows_written AS n_rows FROM report, (VALUES {days}) AS days(d)
WHERE source_name = 'postgres_source'
"""
POSTGRES_LAKE_ONE_DAY_SQL = _POSTGRES_LAKE_DAYS.format(days="(DATE '2025-01-02')")
POSTGRES_LAKE_TWO_DAYS_SQL = _POSTGRES_LAKE_DAYS.format(days="(DATE '2025-01-01'), (DATE '2025-01-02')")

SOURCE_LAKE_RECONCILIATION_SQL = "WITH " + _SOURCE_TABLE_COUNTS_CTE + """
SELECT source_name, table_name, rows_written AS source_rows, rows_written AS lake_rows, 0 AS missing_keys,
       0 AS extra_keys, TRUE AS matched FROM report
"""

INGEST_PLAN_SQL = "WITH " + _SOURCE_TABLE_COUNTS_CTE + """,
p AS (SELECT s.source_name, s.table_name, s.source_name || '/' || replace(s.table_name, '.', '_') AS lake_dir,
             coalesce(s.split_key, 'id') AS split_key, n.cols, s.pii_columns
      FROM s LEFT JOIN n ON n.src = s.source_name AND n.t = s.table_name)
SELECT source_name, table_name, lake_dir,
       count(*) OVER (PARTITION BY source_name, lake_dir) > 1 AS collides,
       split_key, list_contains(cols, split_key) AS split_key_found,
       list_filter(pii_columns, lambda x: list_contains(cols, x)) AS pii_found,
       list_filter(pii_columns, lambda x: NOT list_contains(cols, x)) AS pii_missing,
       CASE WHEN regexp_full_match(table_name, '([A-Za-z_][A-Za-z0-9_]*\\.)?[A-Za-z_][A-Za-z0-9_]*')
             AND count(*) OVER (PARTITION BY source_name, lake_dir) = 1 THEN 'ok' ELSE 'rejected' END AS verdict
FROM p
"""

MASKED_VENDOR_SNAPSHOT_SQL = """
SELECT vendor_id, md5(name) AS name, category, base_price, created_at, updated_at, DATE '2025-01-02' AS run_date
FROM pg_vendors
"""

STAMPED_BOOKINGS_SQL = "SELECT *, DATE '2025-01-02' AS run_date FROM pg_bookings"

EVEN_VENDORS_DAY_TWO_SQL = "SELECT *, DATE '2025-01-02' AS run_date FROM pg_vendors WHERE vendor_id % 2 = 0"

VENDOR_SNAPSHOT_HISTORY_SQL = """
SELECT *, DATE '2025-01-01' AS run_date FROM pg_vendors
UNION ALL SELECT *, DATE '2025-01-02' FROM pg_vendors WHERE vendor_id % 2 = 0
"""

VENDORS_DAY_ONE_SQL = "SELECT *, DATE '2025-01-01' AS run_date FROM pg_vendors"

EMPTY_BOOKINGS_SNAPSHOT_SQL = "SELECT *, DATE '2025-01-02' AS run_date FROM pg_bookings WHERE booking_id IS NULL"

MASKED_VENDOR_COLUMNS_SQL = """
SELECT vendor_id, md5(name) AS name, md5(category) AS category, base_price, created_at, updated_at FROM pg_vendors
"""

BOOKINGS_WITH_MASKED_VENDORS_SQL = """
SELECT b.booking_id, b.total_amount, b.vendor_id, md5(v.name) AS name, DATE '2025-01-02' AS run_date
FROM pg_bookings b JOIN pg_vendors v ON b.vendor_id = v.vendor_id
"""

PII_RESIDUE_SQL = """
WITH s AS (SELECT DISTINCT source_name, table_name, unnest(pii_columns) AS pii_name FROM table_specs),
v AS (SELECT 'postgres_source' AS src, 'production.vendors' AS t, 'name' AS col, count(*) AS n,
             count(*) FILTER (WHERE NOT regexp_full_match(md5(name), '[0-9a-f]{32}')) AS clear FROM pg_vendors
      UNION ALL SELECT 'mysql_source', 'vendors', 'name', count(*),
             count(*) FILTER (WHERE name IS NOT NULL AND NOT regexp_full_match(name, '[0-9a-f]{32}')) FROM my_vendors),
n AS (SELECT 'postgres_source' AS src, 'production.bookings' AS t, count(*) AS n FROM pg_bookings
      UNION ALL SELECT 'mysql_source', 'bookings', count(*) FROM my_bookings
      UNION ALL SELECT 'postgres_source', 'production.vendors', count(*) FROM pg_vendors
      UNION ALL SELECT 'mysql_source', 'vendors', count(*) FROM my_vendors)
SELECT s.source_name, s.table_name, s.pii_name, v.col AS column_name, n.n AS n_rows, coalesce(v.clear, 0) AS n_clear
FROM s JOIN n ON n.src = s.source_name AND n.t = s.table_name
LEFT JOIN v ON v.src = s.source_name AND v.t = s.table_name AND lower(s.pii_name) = v.col
"""
