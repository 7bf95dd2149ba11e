"""Streaming jobs over the change feed of a keyed table.

The feed is read as a file stream in arrival order.  Copies of a change share its lsn and are
dropped by streaming de-duplication on lsn, however far apart they arrive (the state keeps every
lsn seen, on the executors' disks).  The merge keeps per key only the greatest-lsn change and the
first change's time, both order-independent, so a late older change never overwrites a newer one and
a replayed batch changes nothing.  The same property lets the per-batch summaries be compacted at any
point without changing the current table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.functions.stamps import wall_clock_hour
from tidelake.operators.changes import CHANGED_AT, LSN, apply_summary, merge_summaries, summarize_changes
from tidelake.streaming.state import run_available


def file_stream(spark: SparkSession, folder: str, pattern: str, max_files_per_trigger: int = 100) -> DataFrame:
    """Parquet tables in ``folder`` whose names match ``pattern``, as a stream, oldest file first.

    A table may be one file or a folder of files.  Files landing later with a matching name, or in a
    matching folder, are picked up by the next micro-batch.
    """
    path = f"{folder.rstrip('/')}/{pattern}"
    return (
        spark.readStream.schema(spark.read.parquet(path).schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", "false")
        .parquet(path)
    )


def land_changes(stream: DataFrame, lake: str, checkpoint: str) -> None:
    """Append distinct changes to a lake table partitioned by commit date; runs to the end of the
    available files, then stops.  The file sink's log makes the output exactly once."""
    writer = (
        stream.dropDuplicates([LSN])
        .withColumn("change_date", F.to_date(F.col(CHANGED_AT)))
        .writeStream.format("parquet")
        .option("path", lake)
        .option("checkpointLocation", checkpoint)
        .partitionBy("change_date")
        .outputMode("append")
    )
    run_available(writer, stream.sparkSession)


def hourly_volume(stream: DataFrame, target: str, checkpoint: str, op: str = "op") -> None:
    """Distinct changes per commit hour and operation, counted in the hour they were committed.

    The result table is small (hours times operations) and is replaced by each micro-batch.
    """
    counts = (
        stream.dropDuplicates([LSN])
        .groupBy(wall_clock_hour(F.col(CHANGED_AT)).alias("hour"), F.col(op))
        .agg(F.count(F.lit(1)).alias("n_changes"))
    )

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(replace)
        .option("checkpointLocation", checkpoint)
    )
    run_available(writer, stream.sparkSession)


def summarize_stream(
    stream: DataFrame,
    key: str,
    values: Sequence[str],
    summaries: str,
    checkpoint: str,
    compact_every: int = 0,
) -> None:
    """Keep per key the deciding change and the first change's time; each micro-batch writes the
    keys it updated to ``summaries/batches/batch_id=<id>`` (replacing that folder on replay).

    With ``compact_every`` > 0, every ``compact_every``-th batch also folds the batches since the
    last compaction into it (see :func:`compact_summaries`), so readers of the current table read
    one row per key plus the few batches after it instead of every batch ever written.
    """
    if compact_every < 0:
        raise ValueError("compact_every must be 0 (never) or a positive number of batches")
    spark = stream.sparkSession
    # An empty log from the start, so readers never have to probe for its existence.
    spark.createDataFrame([], "upto bigint").write.mode("append").parquet(f"{summaries}/compactions")
    summary = summarize_changes(stream, key, values)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{summaries}/batches/batch_id={batch_id}")
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_summaries(batch.sparkSession, summaries, key, batch_id)

    writer = (
        summary.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    run_available(writer, stream.sparkSession)


def _last_compaction(spark: SparkSession, summaries: str, before: int | None = None) -> int | None:
    """The greatest batch id folded by a committed compaction (below ``before`` if given)."""
    log = spark.read.parquet(f"{summaries}/compactions")
    if before is not None:
        log = log.where(F.col("upto") < F.lit(before))
    return log.agg(F.max("upto")).first()[0]


def _summaries_after(spark: SparkSession, summaries: str, since: int | None, upto: int | None = None) -> DataFrame:
    """The compaction up to ``since`` (if any) and the batch summaries after it (up to ``upto``)."""
    batches = spark.read.parquet(f"{summaries}/batches")
    if since is not None:
        batches = batches.where(F.col("batch_id") > F.lit(since))
    if upto is not None:
        batches = batches.where(F.col("batch_id") <= F.lit(upto))
    batches = batches.drop("batch_id")
    if since is None:
        return batches
    return spark.read.parquet(f"{summaries}/compacted/upto={since}").unionByName(batches)


def compact_summaries(spark: SparkSession, summaries: str, key: str, upto: int) -> None:
    """Fold the last compaction and the batches after it, up to ``upto``, into one summary.

    The result has one row per key and goes to ``summaries/compacted/upto=<upto>``; only after
    that write commits is ``upto`` appended to the log, so a compaction cut short is never read
    and a replayed batch simply redoes it.  Batch folders and older compactions stay in place;
    any at or below the last logged ``upto`` are no longer read and may be expired by retention.
    """
    since = _last_compaction(spark, summaries, before=upto)
    folded = merge_summaries(_summaries_after(spark, summaries, since, upto), key)
    folded.write.mode("overwrite").parquet(f"{summaries}/compacted/upto={upto}")
    spark.createDataFrame([(upto,)], "upto bigint").write.mode("append").parquet(f"{summaries}/compactions")


def read_summaries(spark: SparkSession, summaries: str) -> DataFrame:
    """Every summary needed for the current table: the last compaction and the batches after it."""
    return _summaries_after(spark, summaries, _last_compaction(spark, summaries))


def current_table(
    snapshot: DataFrame, summaries: DataFrame, key: str, values: Sequence[str]
) -> DataFrame:
    """The snapshot with all summarised changes applied; ``summaries`` as from :func:`read_summaries`."""
    return apply_summary(snapshot, merge_summaries(summaries, key), key, values)
