"""Partner booking feed: validation against the bookings schema, defaults, append, upsert, keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.jobs.layout import BOOKING_COLUMNS, NOW, table
from tidelake.operators.constraints import FieldRule, accepted, check_text_fields, rejected
from tidelake.operators.maintenance import assign_surrogate_keys, fill_defaults, upsert
from tidelake.plans.lake import append_batch, read_lake
from tidelake.plans.repairs import Rewrite, repair_quarantine
from tidelake.plans.versions import VersionedTable
from tidelake.workspace import new_run_dir, shared_root

LINE = ["file_name", "line_no"]
# Declared bookings schema, as the feed's text fields must satisfy it.
FEED_RULES = (
    FieldRule("booking_id", "bigint", required=True),
    FieldRule("vendor_id", "bigint"),
    FieldRule("status", "string", max_length=50),
    FieldRule("total_amount", "decimal(10,2)"),
    FieldRule("created_at", "timestamp_ntz"),
)
FEED_FIELDS = [r.column for r in FEED_RULES]
# Column defaults of the bookings table.
BOOKING_DEFAULTS = {"status": "pending", "updated_at": NOW}

# Broken values that partners write in a form with only one meaning.
FEED_REWRITES = {
    "vendor_id": [Rewrite(r"v-[0-9]+", "^v-", "")],
    "total_amount": [Rewrite(r"-?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]+)?", ",", "")],
    "created_at": [
        Rewrite(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z", "^(.*)T(.*)Z$", "$1 $2"),
        Rewrite(r"[0-9]{2}/[0-9]{2}/[0-9]{4}", "^(.*)/(.*)/(.*)$", "$3-$2-$1 00:00:00"),
    ],
}


def distinct_lines(feed: DataFrame) -> DataFrame:
    """Each (file, line) once: repeated lines and re-sent files are exact copies."""
    return feed.dropDuplicates(LINE)


def checked_feed(feed: DataFrame) -> DataFrame:
    return check_text_fields(distinct_lines(feed), FEED_RULES)


def accepted_lines(feed: DataFrame) -> DataFrame:
    return accepted(checked_feed(feed), FEED_RULES, LINE + FEED_FIELDS)


def rejected_lines(feed: DataFrame) -> DataFrame:
    return rejected(checked_feed(feed), FEED_RULES, LINE)


def defaulted_lines(feed: DataFrame) -> DataFrame:
    return fill_defaults(accepted_lines(feed), BOOKING_DEFAULTS, null_means_omitted=["status"],
                         types={"updated_at": "timestamp_ntz"})


def conform_booking_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted feed lines, typed; rejects are written to a quarantine table first.

    The feed is de-duplicated and checked once: the checked lines are materialised with
    ``checkpoint()`` and both the quarantine write and the accepted rows read that copy.
    """
    shared_root(spark)
    checked = checked_feed(table(spark, folder, "booking_feed")).checkpoint(eager=True)
    quarantine = new_run_dir(spark, "feed-quarantine")
    rejected(checked, FEED_RULES, LINE).write.mode("overwrite").parquet(quarantine)
    return accepted(checked, FEED_RULES, LINE + FEED_FIELDS)


def repair_rejected_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines whose broken values have only one reading, added to the accepted bookings.

    Lines that still break a rule stay in quarantine as the partner delivered them.
    """
    shared_root(spark)
    run = new_run_dir(spark, "feed-repair")
    checked = checked_feed(table(spark, folder, "booking_feed")).checkpoint(eager=True)
    append_batch(accepted(checked, FEED_RULES, LINE + FEED_FIELDS), f"{run}/accepted", "feed")
    broken = F.coalesce(*[F.col(f"__err_{name}") for name in FEED_FIELDS]).isNotNull()
    quarantine = VersionedTable(spark, f"{run}/quarantine")
    quarantine.refresh(checked.where(broken).select(*LINE, *[F.col(f"__raw_{name}").alias(name) for name in FEED_FIELDS]))
    return repair_quarantine(quarantine, f"{run}/accepted", FEED_REWRITES, FEED_RULES, LINE)


def booking_feed_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (distinct line, broken field) with the rule and the raw value."""
    return rejected_lines(table(spark, folder, "booking_feed"))


def fill_booking_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted lines with status 'pending' where the partner left it out and updated_at = now."""
    return defaulted_lines(table(spark, folder, "booking_feed"))


def append_feed_to_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """A copy of production.bookings with the accepted feed rows appended; read back.

    The target is created when missing.  Each feed batch goes into its own folder, written with
    overwrite, so a restart that writes the batch again does not append it twice.
    """
    target = new_run_dir(spark, "append-target")
    append_batch(table(spark, folder, "pg_bookings").select(*BOOKING_COLUMNS), target, "snapshot")
    rows = defaulted_lines(table(spark, folder, "booking_feed")).select(*BOOKING_COLUMNS)
    append_batch(rows, target, "feed")
    return spark.read.parquet(target).select(*BOOKING_COLUMNS)


def feed_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Integer booking ids on two or more distinct lines, and the count of lines without an id."""
    checked = checked_feed(table(spark, folder, "booking_feed"))
    usable = checked.where(F.col("__err_booking_id").isNull() | (F.col("__err_booking_id") == "not_null"))
    counted = usable.groupBy("booking_id").agg(F.count(F.lit(1)).alias("n_lines"))
    return counted.where(F.col("booking_id").isNull() | (F.col("n_lines") > 1)).select(
        "booking_id", F.col("n_lines").cast("bigint")
    )


def feed_upsert_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert accepted feed bookings into production.bookings and write the result; read back.

    The latest line per booking (greatest file, then line) wins.  The upsert replaces rows by key,
    so applying the same feed again changes nothing further.
    """
    base = table(spark, folder, "pg_bookings").select(*BOOKING_COLUMNS)
    incoming = defaulted_lines(table(spark, folder, "booking_feed"))
    merged = upsert(base, incoming, "booking_id", order=LINE, columns=BOOKING_COLUMNS)
    path = new_run_dir(spark, "feed-upsert") + "/production_bookings"
    merged.write.mode("overwrite").parquet(path)
    return read_lake(spark, path)


def continue_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """New ids for accepted feed lines, continuing after the bookings' row count."""
    m = table(spark, folder, "pg_bookings").count()
    lines = accepted_lines(table(spark, folder, "booking_feed"))
    keyed = assign_surrogate_keys(
        lines,
        [F.col("created_at").asc_nulls_first(), F.col("file_name").asc(), F.col("line_no").asc()],
        name="new_id",
        start=m + 1,
    )
    return keyed.select("file_name", "line_no", "booking_id", "new_id")


# DuckDB SQL stating the feed results, over views named after the landed tables.

_CHECKED_FEED_CTE = r"""
lines AS (SELECT DISTINCT * FROM booking_feed),
t AS (SELECT file_name, line_no, booking_id AS raw_b, vendor_id AS raw_v, status AS raw_s, total_amount AS raw_a,
             created_at AS raw_c, nullif(trim(booking_id), '') AS b, nullif(trim(vendor_id), '') AS v,
             nullif(trim(status), '') AS s, nullif(trim(total_amount), '') AS a, nullif(trim(created_at), '') AS c
      FROM lines),
p AS (SELECT *,
        CASE WHEN regexp_full_match(b, '-?[0-9]+') THEN TRY_CAST(b AS BIGINT) END AS pb,
        CASE WHEN regexp_full_match(v, '-?[0-9]+') THEN TRY_CAST(v AS BIGINT) END AS pv,
        CASE WHEN regexp_full_match(a, '-?[0-9]{1,8}(\.[0-9]{1,2})?') THEN TRY_CAST(a AS DECIMAL(10, 2)) END AS pa,
        CASE WHEN regexp_full_match(c, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN TRY_CAST(c AS TIMESTAMP) END AS pc
      FROM t),
e AS (SELECT *,
        CASE WHEN b IS NULL THEN 'not_null' WHEN pb IS NULL THEN 'type' END AS eb,
        CASE WHEN v IS NOT NULL AND pv IS NULL THEN 'type' END AS ev,
        CASE WHEN s IS NOT NULL AND length(s) > 50 THEN 'length' END AS es,
        CASE WHEN a IS NOT NULL AND pa IS NULL THEN 'type' END AS ea,
        CASE WHEN c IS NOT NULL AND pc IS NULL THEN 'type' END AS ec
      FROM p),
acc AS (SELECT file_name, line_no, pb AS booking_id, pv AS vendor_id, s AS status, pa AS total_amount,
               pc AS created_at
        FROM e WHERE eb IS NULL AND ev IS NULL AND es IS NULL AND ea IS NULL AND ec IS NULL),
dflt AS (SELECT file_name, line_no, booking_id, vendor_id, coalesce(status, 'pending') AS status, total_amount,
                created_at, TIMESTAMP '2025-01-02 00:00:00' AS updated_at FROM acc)
"""

ACCEPTED_FEED_LINES_SQL = "WITH " + _CHECKED_FEED_CTE + " SELECT * FROM acc"

# A value in one of these forms breaks a rule as it stands, so a line is repaired if it has one and passes.
REPAIRED_FEED_LINES_SQL = r"""
WITH r AS (
  SELECT file_name, line_no, booking_id, status, trim(vendor_id) AS v, trim(total_amount) AS a, trim(created_at) AS c,
         regexp_full_match(v, 'v-[0-9]+') AS fix_v, regexp_full_match(a, '-?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]+)?') AS fix_a,
         regexp_full_match(c, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') AS iso,
         regexp_full_match(c, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AS day
  FROM booking_feed),
rewritten AS (
  SELECT file_name, line_no, booking_id, CASE WHEN fix_v THEN v[3:] ELSE v END AS vendor_id, status,
         CASE WHEN fix_a THEN replace(a, ',', '') ELSE a END AS total_amount,
         CASE WHEN iso THEN c[1:10] || ' ' || c[12:19] WHEN day THEN c[7:10] || '-' || c[4:5] || '-' || c[1:2] || ' 00:00:00'
              ELSE c END AS created_at
  FROM r WHERE fix_v OR fix_a OR iso OR day),
""" + _CHECKED_FEED_CTE.replace("booking_feed", "rewritten") + " SELECT * FROM acc"

FEED_REJECTS_SQL = "WITH " + _CHECKED_FEED_CTE + """
SELECT file_name, line_no, 'booking_id' AS column_name, eb AS broken_rule, raw_b AS raw_value FROM e WHERE eb IS NOT NULL
UNION ALL SELECT file_name, line_no, 'vendor_id', ev, raw_v FROM e WHERE ev IS NOT NULL
UNION ALL SELECT file_name, line_no, 'status', es, raw_s FROM e WHERE es IS NOT NULL
UNION ALL SELECT file_name, line_no, 'total_amount', ea, raw_a FROM e WHERE ea IS NOT NULL
UNION ALL SELECT file_name, line_no, 'created_at', ec, raw_c FROM e WHERE ec IS NOT NULL
"""

DEFAULTED_FEED_LINES_SQL = "WITH " + _CHECKED_FEED_CTE + " SELECT * FROM dflt"

BOOKINGS_WITH_FEED_APPENDED_SQL = "WITH " + _CHECKED_FEED_CTE + """
SELECT * FROM pg_bookings
UNION ALL SELECT booking_id, vendor_id, status, total_amount, created_at, updated_at FROM dflt
"""

FEED_KEY_VIOLATIONS_SQL = "WITH " + _CHECKED_FEED_CTE + """
SELECT pb AS booking_id, count(*) AS n_lines FROM e WHERE eb IS NULL OR eb = 'not_null'
GROUP BY pb HAVING pb IS NULL OR count(*) > 1
"""

BOOKINGS_UPSERTED_FROM_FEED_SQL = "WITH " + _CHECKED_FEED_CTE + """,
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY file_name DESC, line_no DESC) AS rn
                     FROM dflt) WHERE rn = 1)
SELECT coalesce(w.booking_id, b.booking_id) AS booking_id,
       CASE WHEN w.booking_id IS NULL THEN b.vendor_id ELSE w.vendor_id END AS vendor_id,
       CASE WHEN w.booking_id IS NULL THEN b.status ELSE w.status END AS status,
       CASE WHEN w.booking_id IS NULL THEN b.total_amount ELSE w.total_amount END AS total_amount,
       CASE WHEN w.booking_id IS NULL THEN b.created_at ELSE w.created_at END AS created_at,
       CASE WHEN w.booking_id IS NULL THEN b.updated_at ELSE w.updated_at END AS updated_at
FROM pg_bookings b FULL JOIN w ON b.booking_id = w.booking_id
"""

CONTINUED_FEED_KEYS_SQL = "WITH " + _CHECKED_FEED_CTE + """
SELECT file_name, line_no, booking_id,
       (SELECT count(*) FROM pg_bookings) + row_number() OVER (ORDER BY created_at NULLS FIRST, file_name, line_no)
         AS new_id
FROM acc
"""
