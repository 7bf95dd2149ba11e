"""Keys that stay in one condition for too long, reported from a change stream while it still lasts.

Every micro-batch appends its changes to a log and works out anew the periods of the keys it
touched, so a change that arrives late corrects what was reported before it.  Periods that are open
or too long are kept in a watch list.  Keys the batch did not touch stay on the list as they are; the
stream's own clock, the greatest commit time so far, decides when an open period has lasted too long.

Batch ``n`` reads the watch list of batch ``n - 1`` and writes its own.  A batch that runs again after
a stop writes the same list again, and a period keeps the number of the batch that reported it first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidelake.operators.changes import CHANGED_AT, LSN
from tidelake.streaming.state import run_available

# Log positions whose changes of one key are put in order together.  It bounds what a task holds of a
# key, however many changes that key has.
SPAN = 100_000


def condition_periods(changes: DataFrame, key: str, holds: str) -> DataFrame:
    """One row per unbroken run, in lsn order, of a key's changes for which ``holds`` is true.

    ``lsn`` and ``since`` are those of the run's first change; ``until`` is the time of the key's next
    change after the run, and ``open`` tells that there is none.  Copies of a change count once.
    """
    change = F.struct(F.col(LSN).alias("lsn"), F.col(CHANGED_AT).alias("at"), F.col(holds).alias("holds"))
    spans = changes.groupBy(key, F.floor(F.col(LSN) / SPAN).alias("span")).agg(F.array_sort(F.collect_set(change)).alias("all"))
    # The changes at which the condition turns, and the first of the span, whatever came before it.
    turns = spans.select(
        key, "span", F.filter("all", lambda c, i: (i == 0) | (c["holds"] != F.get("all", i - 1)["holds"])).alias("turns")
    )
    # Seen from the latest span: the rows before a span's own are those that follow it in time.
    later = Window.partitionBy(key).orderBy(F.desc("span"))
    ends = turns.select(
        key,
        "turns",
        F.coalesce(F.lead(F.element_at("turns", -1)["holds"]).over(later), F.lit(False)).alias("goes_on"),
        F.last(F.get(F.filter("turns", lambda c: ~c["holds"]), F.lit(0)), ignorenulls=True)
        .over(later.rowsBetween(Window.unboundedPreceding, -1))
        .alias("next_end"),
    )

    def period(turn: Column, i: Column) -> Column:
        starts = turn["holds"] & ((i > 0) | ~F.col("goes_on"))
        return F.struct(starts.alias("starts"), turn.alias("first"), F.coalesce(F.get("turns", i + 1), "next_end").alias("end"))

    periods = F.filter(F.transform("turns", period), lambda p: p["starts"])
    return ends.select(key, F.explode(periods).alias("p")).select(
        key,
        F.col("p.first.lsn").alias(LSN),
        F.col("p.first.at").alias("since"),
        F.col("p.end.at").alias("until"),
        F.col("p.end").isNull().alias("open"),
    )


def watch_condition(
    stream: DataFrame, key: str, holds: Column, longest: dt.timedelta, target: str, checkpoint: str
) -> None:
    """Follow the periods in which ``holds`` is true, through all changes available now.

    Each micro-batch reads three narrow columns of the log but shuffles only the changes of the keys
    it touched.  ``target/watch/batch_id=<n>`` holds the list after batch ``n``; rows with
    ``reported_in = n`` are those to tell somebody about in that batch.
    """
    spark = stream.sparkSession
    log_path, watch_path = f"{target}/log", f"{target}/watch"
    narrow = stream.select(key, LSN, CHANGED_AT, F.coalesce(holds, F.lit(False)).alias("holds"))
    nothing = condition_periods(spark.createDataFrame([], narrow.schema), key, "holds").withColumn("reported_in", F.lit(None).cast("bigint"))
    # The list before the first batch.
    nothing.write.mode("overwrite").parquet(f"{watch_path}/batch_id=-1")

    def follow(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{log_path}/batch_id={batch_id}")
        log = session.read.parquet(log_path).where(F.col("batch_id") <= batch_id)
        touched = session.read.schema(narrow.schema).parquet(f"{log_path}/batch_id={batch_id}").select(key).distinct()
        before = session.read.schema(nothing.schema).parquet(f"{watch_path}/batch_id={batch_id - 1}")
        anew = condition_periods(log.join(touched, key, "left_semi"), key, "holds")
        anew = anew.join(before.select(LSN, "reported_in"), LSN, "left")
        clock = log.agg(F.max(CHANGED_AT)).scalar()
        too_long = F.coalesce(F.when(F.col("open"), clock).otherwise(F.col("until")) - F.col("since") > F.lit(longest), F.lit(False))
        watched = before.join(touched, key, "left_anti").unionByName(anew).where(F.col("open") | too_long)
        reported = F.when(too_long, F.coalesce("reported_in", F.lit(batch_id).cast("bigint")))
        watched.withColumn("reported_in", reported).write.mode("overwrite").parquet(f"{watch_path}/batch_id={batch_id}")

    run_available(narrow.writeStream.foreachBatch(follow).option("checkpointLocation", checkpoint), spark)


def reported_periods(spark: SparkSession, target: str) -> DataFrame:
    """Every period reported so far that no later change has disproved."""
    lists = spark.read.parquet(f"{target}/watch")
    newest = spark.read.parquet(f"{target}/log").agg(F.max("batch_id")).scalar()
    return lists.where((F.col("batch_id") == newest) & F.col("reported_in").isNotNull()).drop("batch_id")
