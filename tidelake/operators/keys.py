"""Keys and references that tables do not declare, found from their values."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType, TimestampNTZType, TimestampType
from pyspark.sql.window import Window

from tidelake.workspace import new_run_dir


def _comparable(column: str, kind: DataType) -> Column:
    """A value to group by: numbers and times as they are, all else as text, which differs if the value does."""
    if isinstance(kind, (IntegralType, DecimalType, DateType, TimestampType, TimestampNTZType)):
        return F.col(column)
    return F.col(column).cast("string")


def column_references(tables: Mapping[str, DataFrame], coverage: float = 0.9) -> DataFrame:
    """Pairs of columns of one type where the values of the first (nearly) all occur in the second.

    Returns table_name, column_name, ref_table, ref_column, n_values (distinct values of the first
    column, NULL aside), n_found (those that occur in the second) and their quotient, coverage.  Only a
    column with values, none of them on two rows, can be referred to.

    The columns of one type are grouped by value once, with the rows of each column counted side by side,
    so a task holds only a value and a few numbers.  Values that the same columns hold, once or more
    often, are then alike; the pairs are counted from these few cases.
    """
    columns = [(name, f) for name, df in tables.items() for f in df.schema.fields]
    kinds: dict[str, list[int]] = {}
    for i, (_, f) in enumerate(columns):
        kinds.setdefault(f.dataType.simpleString(), []).append(i)
    parts = []
    for same in kinds.values():
        values = reduce(DataFrame.unionAll, [
            tables[name].where(F.col(f.name).isNotNull()).select(F.lit(i).alias("column"), _comparable(f.name, f.dataType).alias("value"))
            for i, (name, f) in enumerate(columns) if i in same
        ])
        counts = values.groupBy("value").agg(*[F.least(F.count_if(F.col("column") == i), F.lit(2)).alias(f"n{i}") for i in same])
        cases = counts.groupBy(*[f"n{i}" for i in same]).agg(F.count(F.lit(1)).alias("n"))
        holders = [F.when(F.col(f"n{i}") > 0, F.struct(F.lit(i).alias("column"), F.col(f"n{i}").alias("rows"))) for i in same]
        parts.append(cases.select("n", F.array_compact(F.array(*holders)).alias("holders")))
    pairs = reduce(DataFrame.unionAll, parts).select("n", F.explode("holders").alias("one"), "holders")
    pairs = pairs.select("n", "one.column", F.explode("holders").alias("other"))
    found = pairs.groupBy("column", F.col("other.column").alias("ref")).agg(
        F.sum("n").alias("n_found"), F.max("other.rows").alias("most")
    )
    # A column shares all its values with itself: that gives their number, and whether one is on two rows.
    found = found.withColumns({
        "n_values": F.max("n_found").over(Window.partitionBy("column")),
        "most": F.max("most").over(Window.partitionBy("ref")),
    })
    names = F.array(*[F.struct(F.lit(name).alias("table"), F.lit(f.name).alias("column")) for name, f in columns])
    share = F.col("n_found") / F.col("n_values")
    return found.where((F.col("column") != F.col("ref")) & (F.col("most") == 1) & (share >= coverage)).select(
        names[F.col("column")]["table"].alias("table_name"),
        names[F.col("column")]["column"].alias("column_name"),
        names[F.col("ref")]["table"].alias("ref_table"),
        names[F.col("ref")]["column"].alias("ref_column"),
        "n_values",
        "n_found",
        share.alias("coverage"),
    )


def smallest_keys(df: DataFrame, sample_rows: int = 10_000) -> list[tuple[str, ...]]:
    """The sets of columns without NULL that identify a row and from which none can be left out.

    Rows that are equal in every column count once.  Sets are tried from small to large, leaving out
    those that contain a key.  Two equal rows in a sample of at most ``sample_rows`` rows already prove that a set is no key;
    the sets left are checked on the whole table.  An empty table has the keys of one column each.
    """
    path = new_run_dir(df.sparkSession, "distinct-rows")
    df.distinct().write.parquet(path)
    rows = df.sparkSession.read.schema(df.schema).parquet(path)
    missing = rows.agg(*(F.count_if(F.col(c).isNull()).alias(c) for c in rows.columns)).first()
    columns = [c for c in rows.columns if not missing[c]]
    sample = [tuple(row) for row in rows.select(*columns).limit(sample_rows).collect()] if columns else []
    keys: list[tuple[str, ...]] = []
    for size in range(1, len(columns) + 1):
        for chosen in combinations(range(len(columns)), size):
            names = tuple(columns[i] for i in chosen)
            if any(set(key) <= set(names) for key in keys):
                continue
            if len({tuple(row[i] for i in chosen) for row in sample}) < len(sample):
                continue
            if rows.groupBy(*names).count().where("count > 1").isEmpty():
                keys.append(names)
    return keys
