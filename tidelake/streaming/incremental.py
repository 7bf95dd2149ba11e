"""Incremental extraction by an update-time watermark.

Each batch takes the rows with ``ts`` greater than the last committed watermark, and up to a
boundary value of ``ts``: all rows at the boundary are taken together, so rows with equal update
times are never split between batches.  The batch's rows are written to ``lake/batch=<id>`` (an
overwrite, so a batch written again after a stop replaces itself), and only then is the commit
record ``state/commits/batch=<id>`` holding the new watermark written.  A restart reads the last
commit and redoes at most the uncommitted batch.  Readers see only committed batches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tidelake.functions.stamps import wall_clock_literal
from tidelake.workspace import new_run_dir

EPOCH = dt.datetime(1970, 1, 1)
COMMIT_SCHEMA = StructType([StructField("batch", LongType(), False), StructField("watermark", StringType(), False)])


def last_commit(spark: SparkSession, state: str) -> tuple[int, dt.datetime | None]:
    """(last committed batch id, its watermark); (-1, None) before the first commit."""
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).json(f"{state}/commits/*/")
        row = commits.orderBy(F.col("batch").desc()).select("batch", "watermark").first()
    except AnalysisException:
        return -1, None
    if row is None:
        return -1, None
    return int(row["batch"]), dt.datetime.fromisoformat(row["watermark"])


def _commit(spark: SparkSession, state: str, batch: int, watermark: dt.datetime) -> None:
    spark.createDataFrame([(batch, watermark.isoformat(sep=" "))], COMMIT_SCHEMA).coalesce(1).write.mode(
        "overwrite"
    ).json(f"{state}/commits/batch={batch:010d}")


def read_committed(spark: SparkSession, lake: str, state: str) -> DataFrame:
    """Rows of all committed batches."""
    last, _ = last_commit(spark, state)
    df = spark.read.parquet(lake)
    return df.where(F.col("batch") <= F.lit(last)).drop("batch")


def _moment(micros: int) -> dt.datetime:
    return EPOCH + dt.timedelta(microseconds=micros)


def _micros(df: DataFrame, ts: str) -> Column:
    """``ts`` as microseconds since 1970: of the instant, or of the wall clock if it has no zone."""
    if isinstance(df.schema[ts].dataType, TimestampType):
        return F.unix_micros(ts)
    # Days and the time of day are taken apart, so no session zone is involved.
    day = F.datediff(F.to_date(F.col(ts)), F.lit(EPOCH.date())).cast("bigint")
    second = F.hour(ts) * 3600 + F.minute(ts) * 60
    return (day * 86_400 + second) * 1_000_000 + (F.extract(F.lit("SECOND"), F.col(ts)) * 1_000_000).cast("bigint")


def _point(df: DataFrame, ts: str, mark: dt.datetime) -> Column:
    """A watermark as a literal of ``ts``'s type, so that filters on it reach the source.

    Watermarks of instants are in UTC; one with another zone is converted.
    """
    if mark.tzinfo is not None:
        mark = mark.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(df.schema[ts].dataType, TimestampType):
        return F.timestamp_micros(F.lit((mark - EPOCH) // dt.timedelta(microseconds=1)))
    return wall_clock_literal(mark)


def _write_batch(rows: DataFrame, ts: str, lake: str, batch: int) -> tuple[int, dt.datetime | None]:
    obs = Observation(f"extract_{batch}")
    observed = rows.observe(obs, F.count(F.lit(1)).alias("n"), F.max(_micros(rows, ts)).alias("hi"))
    observed.write.mode("overwrite").parquet(f"{lake}/batch={batch}")
    got = obs.get
    return int(got["n"]), None if got["hi"] is None else _moment(int(got["hi"]))


def extract_updated(
    df: DataFrame, ts: str, lake: str, state: str, initial: dt.datetime
) -> DataFrame:
    """One incremental batch: rows with ``ts`` above the committed watermark; returns all rows
    extracted so far.  The next watermark is the greatest ``ts`` extracted.

    ``ts`` may be an instant or a wall clock without a zone; watermarks of instants are kept in UTC,
    so neither the session's zone nor the machine's changes what is extracted.
    """
    spark = df.sparkSession
    last, committed = last_commit(spark, state)
    watermark = committed or initial
    rows = df.where(F.col(ts) > _point(df, ts, watermark))
    n, hi = _write_batch(rows, ts, lake, last + 1)
    _commit(spark, state, last + 1, hi if n else watermark)
    return read_committed(spark, lake, state)


def _next_bound(remaining: DataFrame, ts: str, most: int) -> dt.datetime | None:
    """The greatest ``ts`` up to which at most ``most`` rows remain; None if there is no row.

    Rows with equal times stay together, so only a single time with more rows goes beyond ``most``.
    """
    first = remaining.select(_micros(remaining, ts).alias("t")).orderBy("t").limit(most + 1)
    times = first.groupBy("t").agg(F.count(F.lit(1)).alias("n"))
    last = times.orderBy(F.col("t").desc()).limit(2).collect()
    if not last:
        return None
    whole = len(last) == 1 or first.count() <= most
    return _moment(int(last[0 if whole else 1]["t"]))


class _TimeRange(NamedTuple):
    """A file of staged rows: its first and last time, how many rows it has, and where it lies."""

    first: dt.datetime
    last: dt.datetime
    rows: int
    path: str


def _stage_by_time(rows: DataFrame, ts: str, files: int) -> list[_TimeRange]:
    """Write ``rows`` once, in about ``files`` files that follow one another in time.

    Equal times are told apart by the partition they were read in, so that a bulk update, which gives
    very many rows one time, is spread over several tasks and files.
    """
    path = new_run_dir(rows.sparkSession, "backlog")
    parts = rows.withColumn("__part", F.spark_partition_id()).repartitionByRange(files, ts, "__part")
    parts.drop("__part").write.parquet(path)
    staged = rows.sparkSession.read.schema(rows.schema).parquet(path)
    time = _micros(staged, ts)
    ranges = staged.groupBy(F.col("_metadata.file_name").alias("name")).agg(
        F.min(time).alias("first"), F.max(time).alias("last"), F.count(F.lit(1)).alias("n")
    )
    found = ranges.collect()  # one row per file
    return sorted(_TimeRange(_moment(r["first"]), _moment(r["last"]), r["n"], f"{path}/{r['name']}") for r in found)


def _batches(df: DataFrame, ts: str, mark: dt.datetime, most: int) -> Iterator[tuple[DataFrame, dt.datetime]]:
    """The rows of ``df`` after ``mark`` in batches of at most ``most``, each with its greatest ``ts``.

    More rows than one batch takes are staged in time order first.  Each batch then reads only the few
    files that hold its rows, so ``df`` is read equally often for any number of batches.
    """
    remaining = df.where(F.col(ts) > _point(df, ts, mark))
    n, newest = remaining.agg(F.count(F.lit(1)), F.max(_micros(df, ts))).first()
    if n == 0:
        return
    if n <= most:
        bound = _moment(newest)
        yield remaining.where(F.col(ts) <= _point(df, ts, bound)), bound
        return
    files = _stage_by_time(remaining, ts, -(-n // most))
    staged = df.sparkSession.read.schema(df.schema)
    while files:
        # Enough files for a full batch and one row more, even if the first has hardly any row left.
        near, later_rows = [], -files[0].rows
        for file in files:
            near.append(file.path)
            later_rows += file.rows
            if later_rows > most:
                break
        bound = _next_bound(staged.parquet(*near).where(F.col(ts) > _point(df, ts, mark)), ts, most)
        rows = staged.parquet(*[file.path for file in files if file.first <= bound])
        yield rows.where((F.col(ts) > _point(df, ts, mark)) & (F.col(ts) <= _point(df, ts, bound))), bound
        files = [file for file in files if file.last > bound]
        mark = bound


def poll_incremental(
    df: DataFrame,
    ts: str,
    lake: str,
    state: str,
    initial: dt.datetime,
    max_rows_per_batch: int = 1_000_000,
) -> DataFrame:
    """Poll ``df`` in batches of at most ``max_rows_per_batch`` rows until nothing is newer.

    Rows with equal times are never split, so only such a group can make a batch larger.  Returns
    the rows of all committed batches.
    """
    spark = df.sparkSession
    last, committed = last_commit(spark, state)
    mark, polled = committed or initial, None
    while polled != last:
        polled = last
        for rows, mark in _batches(df, ts, mark, max_rows_per_batch):
            last += 1
            _write_batch(rows, ts, lake, last)
            _commit(spark, state, last, mark)
    return read_committed(spark, lake, state)
