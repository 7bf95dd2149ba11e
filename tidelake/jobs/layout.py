"""The marketplace's sources, tables and fixed job parameters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidelake.plans.spec import SourceSpec, specs_from_table
from tidelake.sources.landed import LandedTables

POSTGRES = "postgres_source"
MYSQL = "mysql_source"
# File prefix of each source database's landed tables.
PREFIXES = {POSTGRES: "pg", MYSQL: "my"}

BOOKING_COLUMNS = ["booking_id", "vendor_id", "status", "total_amount", "created_at", "updated_at"]
BOOKING_VALUES = ["vendor_id", "status", "total_amount"]
VENDOR_COLUMNS = ["vendor_id", "name", "category", "base_price", "created_at", "updated_at"]
# Primary key of each landed source table.
TABLE_KEYS = {
    "pg_vendors": "vendor_id",
    "pg_bookings": "booking_id",
    "my_vendors": "vendor_id",
    "my_bookings": "booking_id",
}
SOURCE_OF = {"pg_vendors": POSTGRES, "pg_bookings": POSTGRES, "my_vendors": MYSQL, "my_bookings": MYSQL}
# Statuses the bookings table allows.
ALLOWED_STATUSES = ("pending", "confirmed", "completed", "cancelled")

RUN_DATE = dt.date(2025, 1, 2)
PREVIOUS_RUN_DATE = dt.date(2025, 1, 1)
NOW = dt.datetime(2025, 1, 2, 0, 0, 0)
SNAPSHOT_TIME = dt.datetime(2024, 12, 1, 0, 0, 0)
AS_OF = dt.datetime(2024, 12, 15, 0, 0, 0)
WATERMARK = dt.datetime(2024, 11, 1, 0, 0, 0)


def landed(spark: SparkSession, folder: str) -> LandedTables:
    return LandedTables(spark, folder, PREFIXES)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return landed(spark, folder).table(name)


def specs(spark: SparkSession, folder: str) -> list[SourceSpec]:
    return specs_from_table(table(spark, folder, "table_specs"))
