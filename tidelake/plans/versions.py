"""Lake tables whose whole content is replaced at once.

    <path>/versions/<name>/    the rows of one version, never changed by a later refresh
    <path>/current/<number>/   one row each, naming the version that readers get from then on

A refresh writes all rows of a new version first and the row that names it last.  Until that row is
there, readers get the version before; a failed refresh leaves files that nothing refers to.  Restoring
a version only names it again.  Nothing is deleted: how long unnamed versions are kept is up to the
storage's own retention.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.workspace import path_exists

_NAMED = "number long, version string"


@dataclass(frozen=True)
class VersionedTable:
    """A lake table under ``path``, refreshed by one writer at a time and read by any number."""

    spark: SparkSession
    path: str

    def history(self) -> list[str]:
        """The versions readers were given, oldest first; a restored one appears again."""
        named = f"{self.path}/current"
        if not path_exists(self.spark, named):
            return []
        rows = self.spark.read.schema(_NAMED).option("recursiveFileLookup", "true").json(named)
        return [row.version for row in rows.orderBy("number", "version").collect()]  # one row per refresh

    def folder(self, version: str) -> str:
        return f"{self.path}/versions/{version}"

    def read(self, version: str | None = None) -> DataFrame:
        """The rows of a version, by default the current one, with the columns it was written with."""
        if version is None:
            history = self.history()
            if not history:
                raise ValueError(f"{self.path} has no version yet")
            version = history[-1]
        return self.spark.read.parquet(self.folder(version))

    def stage(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write the rows of a new version that no reader sees yet; returns its name."""
        version = uuid.uuid4().hex[:12]
        df.write.partitionBy(*partition_by).parquet(self.folder(version))
        return version

    def publish(self, version: str) -> None:
        """Give readers ``version`` from now on: a new one, or an earlier one to restore it."""
        number = len(self.history())
        row = self.spark.createDataFrame([(number, version)], _NAMED)
        row.coalesce(1).write.json(f"{self.path}/current/{number:012d}")

    def refresh(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Replace the whole table by ``df``; returns the new version's name."""
        version = self.stage(df, partition_by)
        self.publish(version)
        return version

    def append(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Add rows to the current version, or begin the table with them."""
        history = self.history()
        if history:
            df.write.mode("append").partitionBy(*partition_by).parquet(self.folder(history[-1]))
        else:
            self.refresh(df, partition_by)


def files_of(df: DataFrame, by: str) -> DataFrame:
    """(by, n_files, n_bytes) of the data files that hold the rows of a freshly read table."""
    files = df.select(by, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"))
    return files.distinct().groupBy(by).agg(F.count(F.lit(1)).alias("n_files"), F.sum("size").alias("n_bytes"))


def maintain(table: VersionedTable, date: str, keep: int, identity: Column, file_bytes: int = 256 << 20) -> str:
    """Keep the newest ``keep`` dates that hold rows, and merge each date's files to about ``file_bytes``.

    The kept rows are written once more as a new version, spread over a date's files by ``identity``;
    readers get it when all of it is there, so a run that fails at any point loses no row.  Running it
    again changes no row.  Returns the new version's name.
    """
    rows = table.read()
    files = files_of(rows, date).orderBy(F.col(date).desc()).limit(keep)
    planned = files.select(date, F.ceil(F.col("n_bytes") / file_bytes).alias("__files"))
    kept = rows.join(F.broadcast(planned), date)  # one row per date, ``keep`` at most
    part = F.pmod(F.xxhash64(identity), F.col("__files")).alias("__part")
    merged = kept.select("*", part).repartition(date, "__part").drop("__files", "__part")
    return table.refresh(merged.select(*rows.columns), [date])
