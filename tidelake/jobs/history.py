"""Jobs over successive daily snapshots of the vendors table, whose schema changed in between."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.functions.masking import mask_pii
from tidelake.jobs.layout import MYSQL, POSTGRES, table
from tidelake.operators.changes import snapshot_diff
from tidelake.plans.lake import erase_keys, read_lake, schema_drift, table_path, write_snapshot
from tidelake.plans.pseudonyms import rotate_pseudonyms
from tidelake.workspace import new_run_dir

log = logging.getLogger(__name__)

VENDORS = "production.vendors"
FIRST_DAY, SECOND_DAY = dt.date(2024, 12, 1), dt.date(2024, 12, 2)
DRIFT_COLUMNS = "table_name string, run_date date, column_name string, change string, old_type string, new_type string"


def lake_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Columns that the second day's vendors add, drop or retype, found before they are written."""
    path = table_path(new_run_dir(spark, "schema-drift"), POSTGRES, VENDORS)
    write_snapshot(mask_pii(table(spark, folder, "pg_vendors"), ["name"]), path, FIRST_DAY, replace="partition")
    changed = schema_drift(read_lake(spark, path).drop("run_date"), table(spark, folder, "pg_vendors_next"))
    return spark.createDataFrame([(VENDORS, SECOND_DAY, *row) for row in changed], DRIFT_COLUMNS)


def snapshot_versions(
    days: list[tuple[dt.date, DataFrame]], key: str, compare: list[str]
) -> DataFrame:
    """Type-2 history of a table from its daily snapshots: key, compare, valid_from, valid_to, is_current.

    A version lasts while every snapshot repeats it; ``valid_to`` is the first day without it.
    Snapshots are taken in order of their days, and one given twice adds nothing.
    """
    order = sorted(dict(days).items())
    history = None
    for day, snapshot in order:
        new = snapshot.select(key, *compare).withColumn("__new", F.lit(True))
        if history is None:
            history = new.drop("__new").select("*", F.lit(day).alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
            continue
        current = history.where("valid_to IS NULL").drop("valid_to")
        same = F.lit(True)
        for name in (key, *compare):
            same = same & current[name].eqNullSafe(new[name])
        goes_on = (current[key] == new[key]) & same
        both = current.join(new, goes_on, "full_outer")
        ended = F.when(new["__new"].isNull(), F.lit(day))
        merged = both.select(
            *(F.coalesce(current[c], new[c]).alias(c) for c in (key, *compare)),
            F.coalesce(current["valid_from"], F.lit(day)).alias("valid_from"),
            ended.alias("valid_to"),
        )
        history = history.where("valid_to IS NOT NULL").unionByName(merged)
    return history.withColumn("is_current", F.col("valid_to").isNull())


def vendor_history_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of each vendor's masked name, category and price over two daily snapshots."""
    price = F.col("base_price").cast("decimal(12,2)")
    days = [
        (day, mask_pii(table(spark, folder, name).withColumn("base_price", price), ["name"]))
        for day, name in ((FIRST_DAY, "pg_vendors"), (SECOND_DAY, "pg_vendors_next"))
    ]
    return snapshot_versions(days, "vendor_id", ["name", "category", "base_price"])


def _two_days_of_vendors(spark: SparkSession, folder: str, label: str) -> str:
    """Ingest both days of masked vendors, reporting changed columns before the second write."""
    path = table_path(new_run_dir(spark, label), POSTGRES, VENDORS)
    write_snapshot(mask_pii(table(spark, folder, "pg_vendors"), ["name"]), path, FIRST_DAY, replace="partition")
    new = table(spark, folder, "pg_vendors_next")
    for column, change, was, now in schema_drift(read_lake(spark, path).drop("run_date"), new):
        log.warning("%s on %s: column %s %s (%s, now %s)", VENDORS, SECOND_DAY, column, change, was, now)
    write_snapshot(mask_pii(new, ["name"]), path, SECOND_DAY, replace="partition")
    return path


def ingest_across_schema_change(spark: SparkSession, folder: str) -> DataFrame:
    """Two daily snapshots of vendors with a migration in between, read back with all columns of both."""
    columns = ["vendor_id", "name", "category", "base_price", "created_at", "updated_at", "city", "run_date"]
    return read_lake(spark, _two_days_of_vendors(spark, folder, "schema-change")).select(*columns)


def erase_deleted_vendors(spark: SparkSession, folder: str) -> DataFrame:
    """Erase vendors that the newest snapshot lacks from every day in the lake; the rest read back."""
    path = _two_days_of_vendors(spark, folder, "erase-vendors")
    ids = spark.read.parquet(path).select("vendor_id", "run_date")
    newest = ids.where(F.col("run_date") == F.lit(SECOND_DAY))
    erase_keys(spark, path, ids.join(newest, "vendor_id", "left_anti"), "vendor_id")
    return read_lake(spark, path).select("vendor_id", "name", "category", "base_price", "run_date")


def rotate_lake_pseudonyms(spark: SparkSession, folder: str, key: bytes = b"rotate-2025") -> DataFrame:
    """Keyed pseudonyms for the vendor names of both sources in every snapshot; the lake read back.

    The MySQL names are still in clear, since their configured column name matched none.  The default
    key is an example: pass one from a secret store.
    """
    postgres = _two_days_of_vendors(spark, folder, "pseudonyms")
    mysql = table_path(new_run_dir(spark, "pseudonyms"), MYSQL, "vendors")
    write_snapshot(table(spark, folder, "my_vendors"), mysql, FIRST_DAY, replace="partition")
    parts = []
    for source, path, in_clear in ((POSTGRES, postgres, False), (MYSQL, mysql, True)):
        rotate_pseudonyms(spark, path, "name", key, in_clear)
        price = F.col("base_price").cast("decimal(12,2)").alias("base_price")
        parts.append(read_lake(spark, path).select(F.lit(source).alias("source_name"), "run_date", "vendor_id", "name", "category", price))
    return parts[0].unionByName(parts[1])


def missed_by_update_time(old: DataFrame, new: DataFrame, key: str, compare: list[str], updated_at: str = "updated_at") -> DataFrame:
    """Keys that stay wrong if only rows updated after the last full load are taken, and why.

    The load takes rows of ``new`` whose update time is greater than any in ``old``; it never takes
    rows without one, and it cannot see deletions.
    """
    watermark = old.agg(F.max(updated_at)).scalar()
    taken = new.where(F.col(updated_at).isNotNull() & F.coalesce(F.col(updated_at) > watermark, F.lit(True)))
    return snapshot_diff(old, new, key, compare).join(taken.select(key), key, "left_anti")


def incremental_load_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Vendors that an incremental load by updated_at would leave wrong, since no trigger maintains it."""
    old, new = table(spark, folder, "pg_vendors"), table(spark, folder, "pg_vendors_next")
    return missed_by_update_time(old, new, "vendor_id", ["name", "category", "base_price"])


# DuckDB SQL stating the results, over views named after the landed tables.

VENDORS_OF_BOTH_DAYS_SQL = """
SELECT vendor_id, md5(name) AS name, category, base_price::DECIMAL(12,2) AS base_price, created_at, updated_at,
       CAST(NULL AS VARCHAR) AS city, DATE '2024-12-01' AS run_date FROM pg_vendors
UNION ALL SELECT vendor_id, md5(name), category, base_price, NULL, updated_at, city, DATE '2024-12-02' FROM pg_vendors_next
"""

REMAINING_VENDORS_SQL = f"""
SELECT vendor_id, name, category, base_price, run_date FROM ({VENDORS_OF_BOTH_DAYS_SQL})
WHERE vendor_id IN (SELECT vendor_id FROM pg_vendors_next)
"""

MISSED_VENDOR_CHANGES_SQL = """
WITH w AS (SELECT max(updated_at) AS w FROM pg_vendors),
n AS (SELECT v.*, updated_at IS NOT NULL AND (w IS NULL OR updated_at > w) AS taken FROM pg_vendors_next v, w)
SELECT vendor_id, 'delete' AS change_kind FROM pg_vendors WHERE vendor_id NOT IN (SELECT vendor_id FROM n)
UNION ALL SELECT vendor_id, 'insert' FROM n WHERE NOT taken AND vendor_id NOT IN (SELECT vendor_id FROM pg_vendors)
UNION ALL SELECT n.vendor_id, 'update' FROM n JOIN pg_vendors o ON o.vendor_id = n.vendor_id
WHERE NOT taken AND (n.name IS DISTINCT FROM o.name OR n.category IS DISTINCT FROM o.category
                     OR n.base_price IS DISTINCT FROM o.base_price)
"""

VENDOR_VERSIONS_SQL = """
WITH o AS (SELECT vendor_id, md5(name) AS name, category, base_price::DECIMAL(12,2) AS base_price FROM pg_vendors),
n AS (SELECT vendor_id, md5(name) AS name, category, base_price::DECIMAL(12,2) AS base_price FROM pg_vendors_next),
kept AS (SELECT * FROM o INTERSECT SELECT * FROM n)
SELECT *, DATE '2024-12-01' AS valid_from, CAST(NULL AS DATE) AS valid_to, true AS is_current FROM kept
UNION ALL SELECT *, DATE '2024-12-01', DATE '2024-12-02', false FROM (SELECT * FROM o EXCEPT SELECT * FROM kept)
UNION ALL SELECT *, DATE '2024-12-02', NULL, true FROM (SELECT * FROM n EXCEPT SELECT * FROM kept)
"""
