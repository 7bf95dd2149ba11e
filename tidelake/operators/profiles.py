"""Statistics and profiles of source tables.

Everything here is one pass of partial aggregation (map-side combine), so a hot value costs no
more than a cold one: counts and sketches are combined per task before the shuffle.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidelake.functions.ranges import KeyRanges


def table_stats(df: DataFrame, key: str) -> DataFrame:
    """One row: total_rows, min_id, max_id of ``key`` (0, NULL, NULL for an empty table)."""
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_rows"),
        F.min(key).alias("min_id"),
        F.max(key).alias("max_id"),
    )


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: n_rows, null_count and exact distinct_count of non-NULL values.

    Each column is read alone and counted per value in its own type, so values are combined before
    the shuffle and never turned into text.  A table without rows gives zeros.
    """
    parts = []
    for name in df.columns:
        value = F.col(f"`{name}`")
        per_value = df.select(value.alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            per_value.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
                F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_count"),
                F.count("value").cast("bigint").alias("distinct_count"),
            ).select(F.lit(table_name).alias("table_name"), F.lit(name).alias("column_name"), "n_rows", "null_count", "distinct_count")
        )
    return reduce(DataFrame.unionAll, parts)


def approx_distinct(value: Column, lg_config_k: int = 14) -> Column:
    """Mergeable HyperLogLog estimate of distinct non-NULL values.

    The sketch counts small sets exactly (it keeps the hashes themselves until they no longer fit)
    and has about 0.8% relative standard error at ``lg_config_k=14``.
    """
    # Hashed first: the sketch itself passes over empty strings.
    hashed = F.when(value.isNotNull(), F.xxhash64(value))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, lg_config_k))


def approx_column_profile(df: DataFrame, table_name: str, lg_config_k: int = 14) -> DataFrame:
    """Per column: exact n_rows and null_count, approximate distinct count; one aggregation."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(df.columns):
        aggs += [
            F.count(F.col(f"`{c}`")).alias(f"__nn{i}"),
            approx_distinct(F.col(f"`{c}`"), lg_config_k).alias(f"__d{i}"),
        ]
    one = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                (F.col("__rows") - F.col(f"__nn{i}")).cast("bigint").alias("null_count"),
                F.col(f"__d{i}").cast("bigint").alias("approx_distinct"),
            )
            for i, c in enumerate(df.columns)
        ]
    )
    return one.select(F.col("__rows").cast("bigint").alias("n_rows"), F.explode(entries).alias("e")).select(
        F.lit(table_name).alias("table_name"),
        "e.column_name",
        "n_rows",
        "e.null_count",
        "e.approx_distinct",
    )


def top_k(df: DataFrame, column: str, k: int = 10) -> DataFrame:
    """The k most frequent non-NULL values (ties by smaller value), with their count and share.

    The share divides by all rows, NULLs included.  One aggregation counts the values and, as one
    more group, all rows; that group sorts first, so it comes along with the top k.
    """
    counts = df.rollup(column).agg(F.count(F.lit(1)).alias("n"), F.grouping(column).alias("__all"))
    best = (
        counts.where((F.col("__all") == 1) | F.col(column).isNotNull())
        .orderBy(F.col("__all").desc(), F.col("n").desc(), F.col(column).asc())
        .limit(k + 1)
    )
    # The window covers the k + 1 selected rows only.
    total = F.max(F.when(F.col("__all") == 1, F.col("n"))).over(Window.partitionBy())
    return best.withColumn("share", (F.col("n") / total).cast("double")).where("__all = 0").select(column, "n", "share")


def heavy_hitters(df: DataFrame, column: str, support: float = 0.01, error: float = 0.0025) -> DataFrame:
    """Values holding at least ``support`` of the column's non-NULL rows, in one pass.

    Each task keeps a frequent-items sketch and the sketches are merged.  It misjudges a count by at
    most 3.5 rows in every ``tracked`` ones, which is ``error`` of them or less.  Values estimated at
    ``support - error`` or more are returned, so every value with a true share of ``support`` is
    present and none below ``support - 2 * error``.
    """
    # The sketch has a power of two of slots and keeps to its bound from there.
    tracked = 1 << math.ceil(math.log2(3.5 / error))
    most = math.ceil(1 / (support - 2 * error))  # no more values can hold that share each
    values = df.select(column).where(F.col(column).isNotNull())
    one = values.agg(
        F.expr(f"approx_top_k(`{column}`, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("__rows")
    )
    items = one.select("__rows", F.explode("top").alias("e")).where(F.col("e.count") >= F.lit(support - error) * F.col("__rows"))
    return items.select(F.col("e.item").alias(column), F.col("e.count").cast("bigint").alias("est_count"))


def key_quantiles(df: DataFrame, column: str, cuts: int = 10, accuracy: int = 10_000) -> DataFrame:
    """``cuts - 1`` approximate equal-count split points of a key (NULLs excluded).

    Rank error is about ``1/accuracy`` of the rows; boundaries are values of the column.
    """
    probs = [i / cuts for i in range(1, cuts)]
    q = df.agg(F.percentile_approx(F.col(column), probs, accuracy).alias("q"))
    return q.select(F.posexplode("q").alias("pos", "boundary")).select(
        (F.col("pos") + 1).cast("int").alias("cut"), F.col("boundary")
    )


def range_histogram(df: DataFrame, column: str, ranges: KeyRanges) -> DataFrame:
    """Rows per equal-width read range (empty ranges included) and their share of all rows."""
    spark = df.sparkSession
    counts = df.groupBy(ranges.index(F.col(column)).alias("read_partition")).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    all_ranges = spark.range(ranges.count).select(F.col("id").cast("int").alias("read_partition"))
    return all_ranges.join(counts, "read_partition", "left").select(
        "read_partition",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_rows"),
        (F.coalesce(F.col("n"), F.lit(0)) / total).cast("double").alias("share"),
    )
