"""Jobs that find what tables do not say themselves: keys, references, and where copies differ."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidelake.jobs.changes import MERGED_BOOKINGS_CTE
from tidelake.jobs.history import ingest_across_schema_change
from tidelake.jobs.layout import BOOKING_VALUES, table
from tidelake.jobs.quality import cross_source_booking_union
from tidelake.operators.changes import merge_changes
from tidelake.operators.digests import differing_ranges
from tidelake.operators.keys import column_references, smallest_keys

NEXT_RUN = dt.datetime(2024, 12, 2, 1, 0, 0)
DATABASES = (("pg_vendors", "pg_bookings"), ("my_vendors", "my_bookings"))


def range_digest_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Ranges of 16 booking ids in which the lake's bookings differ from the source at its next daily run."""
    copy = table(spark, folder, "pg_bookings")
    source = merge_changes(copy, table(spark, folder, "booking_changes"), "booking_id", BOOKING_VALUES, as_of=NEXT_RUN)
    return differing_ranges(source, copy, "booking_id", [*BOOKING_VALUES, "created_at", "updated_at"])


def undeclared_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of each database whose values occur in another, unique column of it."""
    found = [column_references({name: table(spark, folder, name) for name in names}) for names in DATABASES]
    return found[0].unionAll(found[1])


def candidate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The smallest sets of columns that identify a row of each lake table."""
    tables = {
        "vendor_days": ingest_across_schema_change(spark, folder),
        "all_bookings": cross_source_booking_union(spark, folder),
        "booking_changes": table(spark, folder, "booking_changes"),
        "booking_feed": table(spark, folder, "booking_feed"),
    }
    rows = [(name, list(key)) for name, df in tables.items() for key in smallest_keys(df)]
    return spark.createDataFrame(rows, "table_name string, key_columns array<string>")


# DuckDB SQL stating the results, over views named after the landed tables.


def _references_sql() -> str:
    """Every pair of columns of one type, counted one pair at a time."""
    kinds = {
        "id": [("vendors", "vendor_id"), ("bookings", "booking_id"), ("bookings", "vendor_id")],
        "text": [("vendors", "name"), ("vendors", "category"), ("bookings", "status")],
        "amount": [("vendors", "base_price"), ("bookings", "total_amount")],
        "time": [(t, c) for t in ("vendors", "bookings") for c in ("created_at", "updated_at")],
    }
    pairs = []
    for database in ("pg", "my"):
        for columns in kinds.values():
            for (t, c), (rt, rc) in ((a, b) for a in columns for b in columns if a != b):
                one, other = f"{database}_{t}", f"{database}_{rt}"
                pairs.append(
                    f"SELECT '{one}' AS table_name, '{c}' AS column_name, '{other}' AS ref_table, '{rc}' AS ref_column, "
                    f"count(*) AS n_values, count(*) FILTER (v IN (SELECT {rc} FROM {other} WHERE {rc} IS NOT NULL)) AS n_found, "
                    f"(SELECT count({rc}) > 0 AND count({rc}) = count(DISTINCT {rc}) FROM {other}) AS is_key "
                    f"FROM (SELECT DISTINCT {c} AS v FROM {one} WHERE {c} IS NOT NULL)"
                )
    return "\nUNION ALL ".join(pairs)


COLUMN_REFERENCES_SQL = f"""
SELECT * EXCLUDE (is_key), n_found / n_values AS coverage FROM ({_references_sql()})
WHERE is_key AND n_values > 0 AND n_found >= 0.9 * n_values
"""

DIFFERING_RANGES_SQL = "WITH " + MERGED_BOOKINGS_CTE.format(cutoff=f"changed_at <= TIMESTAMP '{NEXT_RUN}'") + """,
j AS (SELECT coalesce(s.booking_id, b.booking_id) AS id, s.booking_id IS NULL AS extra, b.booking_id IS NULL AS missing,
             (s.vendor_id, s.status, s.total_amount, s.created_at, s.updated_at)
             IS DISTINCT FROM (b.vendor_id, b.status, b.total_amount, b.created_at, b.updated_at) AS differs
      FROM merged s FULL JOIN pg_bookings b ON s.booking_id = b.booking_id)
SELECT CAST(floor(id / 16) * 16 AS BIGINT) AS range_start, count(*) FILTER (missing) AS n_missing,
       count(*) FILTER (extra) AS n_extra, count(*) FILTER (differs AND NOT missing AND NOT extra) AS n_changed
FROM j WHERE missing OR extra OR differs GROUP BY 1
"""
