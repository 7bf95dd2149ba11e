"""Run-date stamps and time bases.

A job takes its run date once and every table of the run carries the same date, so a snapshot is
identified by one value even when the job crosses midnight.  PostgreSQL ``TIMESTAMP`` values are
wall-clock times (``timestamp_ntz``) while MySQL ``TIMESTAMP`` values are instants (``timestamp``);
``utc_wall_clock`` puts instants on the wall-clock basis without consulting the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

RUN_DATE = "run_date"


def as_date(value: dt.date | str | None) -> dt.date:
    """A run date from a ``date`` or ``YYYY-MM-DD`` text; today on the Spark driver when None."""
    if value is None:
        return dt.date.today()
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def stamp_run_date(df: DataFrame, run_date: dt.date | str | None = None) -> DataFrame:
    """Add ``run_date`` (a date literal) to every row.

    An existing column named ``run_date`` in any letter case is replaced in place, never duplicated.
    """
    day = F.lit(as_date(run_date)).alias(RUN_DATE)
    cols = []
    replaced = False
    for name in df.columns:
        if name.lower() == RUN_DATE:
            if not replaced:
                cols.append(day)
                replaced = True
        else:
            cols.append(F.col("`" + name.replace("`", "``") + "`"))
    if not replaced:
        cols.append(day)
    return df.select(*cols)


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock time (``timestamp_ntz``) of an instant (``timestamp``) column.

    Built from the microseconds since the epoch, so it is exact for every session time zone,
    including the repeated hour at a daylight-saving change.
    """
    epoch = wall_clock_literal(dt.datetime(1970, 1, 1))
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch)


def wall_clock_literal(value: dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal of a naive datetime or ``yyyy-MM-dd HH:mm:ss`` text.

    Built from text, so neither the Python process's nor the session's time zone shifts it.
    """
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def wall_clock_hour(ts: Column) -> Column:
    """A wall-clock time truncated to its hour, as ``timestamp_ntz``.

    Built from the time's own fields, so no session time zone (and no daylight-saving gap) moves it;
    ``date_trunc`` would return a zoned timestamp here.
    """
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def wall_clock(df: DataFrame, name: str) -> Column:
    """Column ``name`` on the wall-clock basis: unchanged when it already is, else UTC wall clock."""
    column = F.col(name)
    if isinstance(df.schema[name].dataType, TimestampType):
        return utc_wall_clock(column).alias(name)
    return column.alias(name)


def to_wall_clock(df: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Convert every instant column (or the listed ones) to UTC wall clock, in place."""
    targets = set(names) if names is not None else {
        f.name for f in df.schema.fields if isinstance(f.dataType, TimestampType)
    }
    return df.select(*[wall_clock(df, c) if c in targets else F.col(c) for c in df.columns])
