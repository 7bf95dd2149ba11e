"""Daily ingestion of the marketplace tables that keeps broken snapshots out of the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidelake.jobs.layout import RUN_DATE, landed, specs
from tidelake.operators.constraints import FieldRule
from tidelake.plans.audit import TableRules, publish_audited
from tidelake.sources.landed import bare_name
from tidelake.workspace import new_run_dir

# Declared limits of the source tables.
VENDOR_FIELDS = (FieldRule("name", required=True, max_length=255), FieldRule("category", max_length=100))
BOOKING_FIELDS = (FieldRule("status", max_length=50),)


def audited_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Check every configured table against its declared rules; publish the clean ones."""
    sources, reader = specs(spark, folder), landed(spark, folder)
    rules = {}
    for source in sources:
        for table in source.tables:
            if bare_name(table.name) == "vendors":
                rules[source.name, table.name] = TableRules("vendor_id", VENDOR_FIELDS)
            elif bare_name(table.name) == "bookings":
                schema = table.name.removesuffix("bookings")
                vendors = reader.read(source.name, f"{schema}vendors").df
                rules[source.name, table.name] = TableRules("booking_id", BOOKING_FIELDS, (("vendor_id", vendors, "vendor_id"),))
    run = new_run_dir(spark, "audited-publish")
    return publish_audited(spark, sources, reader, rules, f"{run}/lake", f"{run}/quarantine", RUN_DATE)


_BROKEN_VENDORS = """
SELECT '{source}' AS source_name, 'vendors' AS bare_name, count(*) AS n_rows,
       count(*) FILTER (vendor_id IS NULL OR n > 1 OR name IS NULL OR length(name) > 255 OR length(category) > 100) AS bad_rows
FROM (SELECT *, count(*) OVER (PARTITION BY vendor_id) AS n FROM {prefix}_vendors)
"""
_BROKEN_BOOKINGS = """
SELECT '{source}', 'bookings', count(*),
       count(*) FILTER (booking_id IS NULL OR n > 1 OR length(status) > 50 OR (vendor_id IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM {prefix}_vendors v WHERE v.vendor_id = b.vendor_id)))
FROM (SELECT *, count(*) OVER (PARTITION BY booking_id) AS n FROM {prefix}_bookings) b
"""
AUDIT_REPORT_SQL = "WITH checked AS (" + " UNION ALL ".join(
    part.format(source=source, prefix=prefix)
    for source, prefix in (("postgres_source", "pg"), ("mysql_source", "my"))
    for part in (_BROKEN_VENDORS, _BROKEN_BOOKINGS)
) + """)
SELECT DISTINCT s.source_name, s.table_name, n_rows, bad_rows, bad_rows = 0 AS published
FROM table_specs s JOIN checked c ON c.source_name = s.source_name AND c.bare_name = split_part(s.table_name, '.', -1)
"""
