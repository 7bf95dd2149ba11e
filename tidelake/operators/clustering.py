"""Row order that keeps several columns' values together in few files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS = 5


def value_rank(df: DataFrame, column: str, accuracy: int = 10_000) -> Column:
    """Which of 32 equally full ranges of the column's values a row lies in; NULL is in the first.

    The bounds come from a mergeable sketch, and only they reach Spark's driver.  A value that many rows
    share fills several ranges; its rows are all in the first of these.
    """
    shares = [i / 2**_BITS for i in range(1, 2**_BITS)]
    number = _seconds(column) if df.schema[column].dataType.typeName().startswith("timestamp") else F.col(column)
    bounds = df.agg(F.percentile_approx(number, shares, accuracy)).first()[0]
    if not bounds:
        return F.lit(0)
    return F.coalesce(F.size(F.filter(F.array(*map(F.lit, bounds)), lambda bound: bound < number)), F.lit(0))


def _seconds(column: str) -> Column:
    return F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(column).cast("timestamp_ntz"))


def interleaved(ranks: Sequence[Column]) -> Column:
    """One number from the bits of several, taken in turns from the highest: near in it is near in all."""
    n = len(ranks)
    bits = [
        F.shiftleft(F.shiftright(rank, bit).bitwiseAND(1).cast("long"), bit * n + n - 1 - i)
        for i, rank in enumerate(ranks)
        for bit in range(_BITS)
    ]
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def cluster_rows(df: DataFrame, columns: Sequence[str], files: int) -> DataFrame:
    """``df`` in ``files`` partitions of about equal size, each with few different values of each column.

    Written as it is, each partition is a file, and a filter on any of the columns skips most of them.
    Rows with the same place in the order are told apart by a hash, so a frequent value fills several files.
    """
    order = interleaved([value_rank(df, column) for column in columns])
    keyed = df.withColumns({"__order": order, "__row": F.xxhash64(*df.columns)})
    return keyed.repartitionByRange(files, "__order", "__row").drop("__order", "__row")
