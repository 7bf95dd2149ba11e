"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.workspace import new_run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet into a fresh shared folder and read it back.

    The result has no lineage: losing an executor later does not repeat the work, and Spark knows
    the table's size when it chooses joins.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rows_with_own_ids(docs: DataFrame, *columns: str) -> DataFrame | None:
    """``columns`` of ``docs`` with ``row``, a number of its own for each row, and ``doc_id`` beside it.

    None if no doc_id is missing or repeated, so that it serves as the number itself.  Rows with a doc_id have
    smaller numbers than rows without one.
    """
    if not docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").head(1):
        return None
    last = F.when(F.col("doc_id").isNull(), F.lit(1 << 62)).otherwise(F.lit(0))
    numbered = docs.select("doc_id", *columns, (F.monotonically_increasing_id() + last).alias("row"))
    return stored(numbered, "numbered")  # the numbers would differ if they were computed again
