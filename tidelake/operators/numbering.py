"""Dense numbering of a whole table in a stated order.

A window ``row_number()`` without a partition puts every row into one task.  Instead the rows are
range-partitioned on the ordering (bounds come from a sample, so hot values still spread when the
order has a unique tie-breaker), sorted within each partition, and given an in-partition position.
The result is materialised once with ``checkpoint()`` so the sampled bounds and positions are fixed,
then each partition adds the number of rows in the partitions before it.  Only one count per
partition reaches the Spark driver, and the offsets go back to the tasks as a broadcast table of
one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.workspace import shared_root

_POSITION = "__tl_position"
_LOW_BITS = (1 << 33) - 1


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str = "row_number",
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """``df`` with ``name`` = start, start+1, ... in ``order_by`` order, without gaps or repeats.

    ``order_by`` must make the order total (end it with a unique key); the numbers then do not
    depend on how the input was partitioned.
    """
    spark = df.sparkSession
    shared_root(spark)  # make sure the checkpoint folder is known
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ordered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_POSITION, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col(_POSITION), 33)
    counts = sorted(
        (int(r[0]), int(r[1]))
        for r in ordered.groupBy(part.alias("p")).agg(F.count(F.lit(1))).collect()
    )
    rows = []
    before = 0
    for p, c in counts:
        rows.append((p, before))
        before += c
    # One row per partition: a size bound known before the join, so broadcasting it is safe.
    offsets = spark.createDataFrame(rows or [(0, 0)], "__tl_part bigint, __tl_offset bigint")
    joined = ordered.join(F.broadcast(offsets), part == F.col("__tl_part"), "left")
    number = (
        F.lit(start).cast("bigint")
        + F.coalesce(F.col("__tl_offset"), F.lit(0))
        + F.col(_POSITION).bitwiseAND(F.lit(_LOW_BITS))
    )
    return joined.withColumn(name, number.cast("bigint")).drop(_POSITION, "__tl_part", "__tl_offset")
