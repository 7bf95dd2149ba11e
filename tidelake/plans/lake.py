"""The Parquet lake: one directory per source table, one sub-directory per run date.

``<root>/<source>/<table with '.' as '_'>/run_date=YYYY-MM-DD/part-*.parquet``

Two replacement modes:

- ``replace="table"`` (whole-table overwrite): a write deletes every earlier run date of the table.
  The old data goes before the new is written, so a failed write leaves the table empty.
- ``replace="partition"`` (per-date overwrite): a write replaces only its own run date.  Spark
  stages the new files and swaps them in at commit, so a failed write leaves the lake as it was.

A snapshot with no rows still leaves a readable run-date directory: a schema-only Parquet file.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tidelake.functions.stamps import RUN_DATE, as_date, stamp_run_date
from tidelake.plans.spec import lake_dir
from tidelake.workspace import new_run_dir

REPLACE_MODES = ("table", "partition")


def table_path(root: str, source_name: str, table_name: str) -> str:
    """The lake directory of a table, refusing names that could point the write elsewhere."""
    for part, what in ((source_name, "source"), (table_name, "table")):
        if not part or part.strip() != part or "/" in part or "\\" in part or ".." in part:
            raise ValueError(f"unsafe {what} name for a lake path: {part!r}")
    return f"{root.rstrip('/')}/{lake_dir(source_name, table_name)}"


def write_snapshot(
    df: DataFrame,
    path: str,
    run_date: dt.date | str | None = None,
    replace: str = "table",
) -> int:
    """Write ``df`` stamped with ``run_date`` under ``path``, partitioned by run date.

    Returns the number of rows written, counted during the write itself (no second scan).
    """
    if replace not in REPLACE_MODES:
        raise ValueError(f"replace must be one of {REPLACE_MODES}")
    day = as_date(run_date)
    stamped = stamp_run_date(df, day)
    obs = Observation("snapshot_rows")
    observed = stamped.observe(obs, F.count(F.lit(1)).alias("rows"))
    (
        observed.write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if replace == "table" else "dynamic")
        .partitionBy(RUN_DATE)
        .parquet(path)
    )
    rows = int(obs.get["rows"])
    if rows == 0:
        # No row means no run-date directory; leave a schema-only file there so readers find the
        # columns, and so an empty day replaces stale rows of that day.
        empty = stamped.drop(RUN_DATE).limit(0)
        empty.coalesce(1).write.mode("overwrite").parquet(f"{path}/{RUN_DATE}={day.isoformat()}")
    return rows


def write_snapshots(days: Mapping[dt.date, DataFrame], path: str) -> dict[dt.date, int]:
    """Write the snapshots of several run dates in one job; each replaces only its own date.

    What the snapshots are worked out from in common is then read and shuffled once.  Returns the number of
    rows written for each date.
    """
    stamped = reduce(DataFrame.unionByName, [stamp_run_date(df, day) for day, df in days.items()])
    obs = Observation("snapshots_rows")
    observed = stamped.observe(obs, *[F.count_if(F.col(RUN_DATE) == F.lit(day)).alias(day.isoformat()) for day in days])
    writer = observed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(RUN_DATE).parquet(path)
    counts = obs.get
    rows = {day: int(counts[day.isoformat()]) for day in days}
    for day in [day for day, n in rows.items() if n == 0]:
        write_snapshot(days[day], path, day, replace="partition")  # leaves the columns of a date without rows
    return rows


def read_lake(spark: SparkSession, path: str) -> DataFrame:
    """A lake table with ``run_date`` read back from the directory names as a date.

    The columns are those of all its days: a day without a column has NULL there.  Where a column
    changed its type, numbers widen and anything else is read as text.
    """
    try:
        return spark.read.option("mergeSchema", "true").parquet(path)
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        return _union_of_days(spark, path)


def _union_of_days(spark: SparkSession, path: str) -> DataFrame:
    """All days of a table whose files have no common schema, each read with its own."""
    found = spark.read.parquet(path).select(RUN_DATE).distinct().collect()  # one row per day
    days = [
        spark.read.option("basePath", path).parquet(f"{path}/{RUN_DATE}={day[0].isoformat()}") for day in sorted(found)
    ]
    kinds: dict[str, set] = {}
    for day in days:
        for field in day.schema.fields:
            kinds.setdefault(field.name, set()).add(field.dataType)
    text = {n for n, types in kinds.items() if len(types) > 1 and not all(isinstance(t, NumericType) for t in types)}
    read = [day.withColumns({n: F.col(f"`{n}`").cast("string") for n in text & set(day.columns)}) for day in days]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), read)


def read_day(spark: SparkSession, path: str, day: dt.date) -> DataFrame:
    """One run date of a lake table with its own columns, without ``run_date``."""
    return spark.read.parquet(f"{path}/{RUN_DATE}={day.isoformat()}")


def replace_days(spark: SparkSession, path: str, days: dict[dt.date, DataFrame]) -> None:
    """Replace run dates of a lake table by rows that may be worked out from the table itself.

    All of them are first written beside the lake; then each replaces its day in one commit.  A
    failure leaves every day either as it was or replaced.
    """
    staging = new_run_dir(spark, "replaced-days")
    for day, rows in days.items():
        rows.write.parquet(f"{staging}/{RUN_DATE}={day.isoformat()}")
    for day in days:
        write_snapshot(read_day(spark, staging, day), path, day, replace="partition")


def erase_keys(spark: SparkSession, path: str, gone: DataFrame, key: str) -> list[dt.date]:
    """Remove every row whose ``key`` is in ``gone`` from all run dates of a lake table.

    Returns the run dates rewritten: those that held such a row.  A day keeps its own columns.  A
    failure loses none of the remaining rows, and running again finishes the work.
    """
    staging = new_run_dir(spark, "erasure")
    # Worked out once: the keys may themselves come from the days that are rewritten below.
    gone.select(key).distinct().write.parquet(f"{staging}/keys")
    gone = spark.read.parquet(f"{staging}/keys")
    held = spark.read.parquet(path).select(key, RUN_DATE).join(gone, key, "left_semi")
    days = sorted(row[0] for row in held.select(RUN_DATE).distinct().collect())  # one row per day
    replace_days(spark, path, {day: read_day(spark, path, day).join(gone, key, "left_anti") for day in days})
    return days


def schema_drift(old: DataFrame, new: DataFrame) -> list[tuple[str, str, str | None, str | None]]:
    """(column, change, old type, new type) of every column that was added, dropped or retyped."""
    before, after = ({f.name: f.dataType.simpleString() for f in df.schema.fields} for df in (old, new))
    rows = []
    for name in dict.fromkeys([*before, *after]):
        was, now = before.get(name), after.get(name)
        if was != now:
            rows.append((name, "added" if was is None else "dropped" if now is None else "retyped", was, now))
    return rows


def run_date_counts(spark: SparkSession, root: str, lake_dirs: list[str]) -> DataFrame:
    """One row per (lake_dir, run_date) present, with its row count."""
    parts = [
        spark.read.parquet(f"{root.rstrip('/')}/{d}")
        .groupBy(RUN_DATE)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(d).alias("lake_dir"), F.col(RUN_DATE), F.col("n_rows"))
        for d in lake_dirs
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def append_batch(df: DataFrame, target: str, batch_id: str) -> None:
    """Append ``df`` to the table at ``target`` as batch ``batch_id``, creating the table if missing.

    Each batch lives in its own ``batch=<id>`` folder and is written with overwrite, so writing a
    batch again after a stop replaces it instead of appending it twice.  Readers of ``target`` see
    the union of all batches.
    """
    safe = "".join(ch if ch.isalnum() or ch in "-_" else "_" for ch in str(batch_id))
    if not safe:
        raise ValueError("batch_id must not be empty")
    df.write.mode("overwrite").parquet(f"{target.rstrip('/')}/batch={safe}")
