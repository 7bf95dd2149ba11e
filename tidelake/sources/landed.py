"""Source tables landed as Parquet snapshots.

A landing folder holds one Parquet dataset per source table, named ``<prefix>_<table>.parquet``
where the prefix stands for the source database and ``<table>`` is the table name without its
schema (``production.vendors`` of the ``pg`` source is ``pg_vendors.parquet``).  Reading is lazy:
filters and column selections reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tidelake.sources.result import ReadResult


def bare_name(table_name: str) -> str:
    """``schema.table`` without its schema."""
    return table_name.rsplit(".", 1)[-1]


@dataclass(frozen=True)
class LandedTables:
    """Reader over a landing folder; ``prefixes`` maps a source name to its file prefix."""

    spark: SparkSession
    folder: str
    prefixes: Mapping[str, str] = field(default_factory=dict)

    def path(self, source_name: str, table_name: str) -> str:
        if source_name not in self.prefixes:
            raise KeyError(f"no landing prefix for source {source_name!r}")
        return f"{self.folder.rstrip('/')}/{self.prefixes[source_name]}_{bare_name(table_name)}.parquet"

    def table(self, name: str) -> DataFrame:
        """A landed dataset by its file name without extension, e.g. ``pg_bookings``."""
        return self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")

    def columns(self, source_name: str, table_name: str) -> list[str]:
        return self.spark.read.parquet(self.path(source_name, table_name)).columns

    def read(self, source_name: str, table_name: str, split_key: str | None = None) -> ReadResult:
        df = self.spark.read.parquet(self.path(source_name, table_name))
        found = split_key is not None and split_key in df.columns
        return ReadResult(
            df=df,
            scan="landed",
            partitions=None,
            fallback=None if found or split_key is None else f"split key {split_key!r} not found",
        )
