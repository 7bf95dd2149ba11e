"""Comparison of two copies of a large table by digests of key ranges.

Both copies are summed up in wide ranges first.  Only ranges whose digests differ are summed up again
in narrow ones, and single rows are compared only where those differ too, so copies that are nearly
equal exchange few rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.operators.changes import snapshot_diff


def range_start(key: str, width: int) -> Column:
    """The first key of the range that holds a key; ranges start at multiples of their width."""
    return F.col(key) - F.pmod(F.col(key), F.lit(width))


def range_digests(df: DataFrame, key: str, columns: Sequence[str], width: int) -> DataFrame:
    """(range_start, n, low, high) of each range with rows.

    A row's hash covers each value and whether it is missing.  The hashes of a range are combined in
    ways that do not depend on the rows' order, before rows are shuffled.
    """
    parts = [part for c in (key, *columns) for part in (F.col(c), F.col(c).isNull())]
    hashed = df.select(range_start(key, width).alias("range_start"), F.xxhash64(*parts).alias("h"))
    return hashed.groupBy("range_start").agg(
        F.count(F.lit(1)).alias("n"),
        F.bit_xor("h").alias("low"),
        F.sum(F.shiftrightunsigned("h", 24)).alias("high"),  # 40 bits: sums of 8 million rows a range fit
    )


def differing_ranges(
    source: DataFrame, copy: DataFrame, key: str, columns: Sequence[str], widths: Sequence[int] = (4096, 16)
) -> DataFrame:
    """(range_start, n_missing, n_extra, n_changed) of the narrowest ranges in which two tables differ.

    Missing rows are only in ``source``, extra ones only in ``copy``, changed ones in both with other
    values; NULL equals NULL.  Keys must be unique and not NULL.  Each width must be a multiple of the next.
    """
    kinds = {f.name: f.dataType for f in source.schema.fields}
    sides = [df.select(key, *(F.col(c).cast(kinds[c]).alias(c) for c in columns)) for df in (source, copy)]
    for width in widths:
        a, b = (range_digests(side, key, columns, width) for side in sides)
        same = a["n"].eqNullSafe(b["n"]) & a["low"].eqNullSafe(b["low"]) & a["high"].eqNullSafe(b["high"])
        both = a.join(b, a["range_start"] == b["range_start"], "full_outer").where(~same)
        suspects = both.select(F.coalesce(a["range_start"], b["range_start"]).alias("__start"))
        sides = [side.join(suspects, range_start(key, width) == F.col("__start"), "left_semi") for side in sides]
    differences = snapshot_diff(sides[1], sides[0], key, columns)
    counts = {"n_missing": "insert", "n_extra": "delete", "n_changed": "update"}
    return differences.groupBy(range_start(key, widths[-1]).alias("range_start")).agg(
        *(F.count_if(F.col("change_kind") == kind).alias(name) for name, kind in counts.items())
    )
