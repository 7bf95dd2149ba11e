"""Releasing a table with values coarsened until no row stands out (k-anonymity).

The rows are split again and again between two values of a column, as long as both sides keep k rows;
each value is then replaced by the range it has in its group.  Groups of many rows are split by Spark, all at
once in each round; what is small enough for one task is split to the end there.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType, TimestampNTZType

from tidelake.workspace import new_run_dir

#: Stands for NULL, which orders below all values.
_MISSING = -(1 << 63)


def _to_number(column: str, kind: DataType) -> Column:
    """A whole number that orders like the value."""
    if isinstance(kind, TimestampNTZType):
        number = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(column))
    elif isinstance(kind, DecimalType) and kind.precision <= 18:
        number = (F.col(column) * F.lit(10**kind.scale)).cast("long")
    elif isinstance(kind, IntegralType):
        number = F.col(column).cast("long")
    else:
        raise TypeError(f"{column}: values of type {kind.simpleString()} cannot be coarsened")
    return F.coalesce(number, F.lit(_MISSING))


def _from_number(column: str, kind: DataType) -> Column:
    number = F.when(F.col(column) != _MISSING, F.col(column))
    if isinstance(kind, TimestampNTZType):
        return F.timestamp_add("MICROSECOND", number, F.lit("1970-01-01").cast("timestamp_ntz"))
    if isinstance(kind, DecimalType):
        return (number.cast("decimal(19,0)") / F.lit(10**kind.scale)).cast(kind)
    return number.cast(kind)


def finest_groups(values: np.ndarray, k: int) -> list[np.ndarray]:
    """The row numbers of groups of at least ``k`` rows that no column can split further.

    A group is split where a column's sorted values change nearest to the middle, on the column whose values
    spread most in it, measured against the whole.
    """
    whole = np.maximum(1.0, np.ptp(np.where(values == _MISSING, values.max(axis=0), values).astype(float), axis=0))
    done, waiting = [], [np.arange(len(values))] if len(values) >= k else []
    while waiting:
        rows = waiting.pop()
        here = values[rows]
        spread = np.ptp(here.astype(float), axis=0) / whole
        for column in np.argsort(-spread, kind="stable") if len(rows) >= 2 * k else ():
            order = np.argsort(here[:, column], kind="stable")
            ordered = here[order, column]
            cuts = np.flatnonzero(ordered[k : len(rows) - k + 1] != ordered[k - 1 : len(rows) - k]) + k
            if len(cuts):
                cut = cuts[np.argmin(np.abs(cuts - len(rows) // 2))]
                waiting += [rows[order[:cut]], rows[order[cut:]]]
                break
        else:
            done.append(rows)
    return done


def _split_large(rows: DataFrame, names: Sequence[str], k: int, most: int) -> DataFrame:
    """``rows`` with ``cell``, a group of at most ``most`` rows, or a larger one that is ``final``.

    Each round splits every larger group at the median of a column: above it or, if too few rows are, below
    it.  If neither leaves k rows on both sides, all but some 2k rows have the median itself, and no other
    value of that column can split the group either.

    At first all rows are one group, so what is found for a group goes to its rows by broadcast: brought
    together by group, they would meet in one task.
    """
    spark = rows.sparkSession
    rows = rows.withColumns({"cell": F.lit(1).cast("long"), "final": F.lit(False)})
    turn = 0
    while True:
        path = new_run_dir(spark, "anonymity-cells")
        rows.write.parquet(path)
        rows = spark.read.parquet(path)
        middle = rows.where("NOT final").groupBy("cell").agg(
            F.count(F.lit(1)).alias("n"), *(F.percentile_approx(c, 0.5).alias(f"mid_{c}") for c in names)
        )
        path = new_run_dir(spark, "anonymity-medians")
        middle.where(F.col("n") > most).write.parquet(path)
        middle = spark.read.parquet(path)
        if middle.isEmpty():
            return rows
        sides = rows.join(F.broadcast(middle), "cell").groupBy("cell", "n", *(f"mid_{c}" for c in names)).agg(
            *(F.count_if(F.col(c) > F.col(f"mid_{c}")).alias(f"above_{c}") for c in names),
            *(F.count_if(F.col(c) < F.col(f"mid_{c}")).alias(f"below_{c}") for c in names),
        )
        order = [names[(turn + i) % len(names)] for i in range(len(names))]  # columns take turns
        cut = F.coalesce(*(
            F.when(F.col(f"above_{c}") >= k, F.struct(F.lit(c).alias("column"), F.col(f"mid_{c}").alias("last")))
            .when(F.col(f"below_{c}") >= k, F.struct(F.lit(c).alias("column"), (F.col(f"mid_{c}") - 1).alias("last")))
            for c in order
        ))
        cuts = sides.select("cell", cut.alias("cut"), F.lit(True).alias("large"))
        joined = rows.join(F.broadcast(cuts), "cell", "left")
        value = F.coalesce(*(F.when(F.col("cut.column") == c, F.col(c)) for c in names))
        rows = joined.select(
            *rows.columns[:-2],
            F.when(F.col("cut").isNotNull(), 2 * F.col("cell") + (value > F.col("cut.last")).cast("long")).otherwise(F.col("cell")).alias("cell"),
            (F.col("final") | (F.col("large").isNotNull() & F.col("cut").isNull())).alias("final"),
        )
        turn += 1


def coarsen(df: DataFrame, columns: Sequence[str], k: int, most: int = 1 << 16) -> DataFrame:
    """``df`` with each of ``columns`` replaced by its smallest and largest value in the row's group.

    The new columns end in ``_from`` and ``_to``; NULL orders below all values.  Every group has at least
    ``k`` rows, groups do not overlap, and none can be split further.  Other columns stay as they are.  A table
    of fewer than ``k`` rows gives none.  Columns may hold whole numbers, decimals of up to 18 digits and
    times without a zone.  A task holds at most ``most`` rows at once.
    """
    kinds = {c: df.schema[c].dataType for c in columns}
    names = [f"__v{i}" for i in range(len(columns))]
    others = [c for c in df.columns if c not in columns]
    rows = _split_large(df.select(*others, *(_to_number(c, kinds[c]).alias(v) for c, v in zip(columns, names))), names, k, most)
    ends = [f"{v}_{end}" for v in names for end in ("from", "to")]

    def split(table: pa.Table) -> pa.Table:
        values = np.stack([table.column(v).to_numpy() for v in names], axis=1)
        groups = finest_groups(values, k)
        low, high = np.empty_like(values), np.empty_like(values)
        for group in groups:
            low[group], high[group] = values[group].min(axis=0), values[group].max(axis=0)
        found = table.select(others)
        for i in range(len(names)):
            found = found.append_column(ends[2 * i], pa.array(low[:, i])).append_column(ends[2 * i + 1], pa.array(high[:, i]))
        return found if groups else found.slice(0, 0)

    schema = df.select(*others).schema
    for end in ends:
        schema = schema.add(end, "long")
    # As many tasks as groups, so that a task gets a few of them however long the table is.
    small = rows.where("NOT final")
    n_groups = small.select("cell").distinct().count()
    small = small.repartition(max(1, n_groups), "cell").groupBy("cell").applyInArrow(split, schema)
    final = rows.where("final")
    ranges = final.groupBy("cell").agg(*(f(v).alias(f"{v}_{end}") for v in names for end, f in (("from", F.min), ("to", F.max))))
    released = small.unionByName(final.join(F.broadcast(ranges), "cell").select(*others, *ends))
    return released.select(
        *(_from_number(f"{v}_{end}", kinds[c]).alias(f"{c}_{end}") for c, v in zip(columns, names) for end in ("from", "to")), *others
    )
