"""Change-data-capture handling for a keyed table and its change feed.

A change row carries a log position (``lsn``, unique per change and increasing with commit time),
an operation (``c`` insert, ``u`` update, ``d`` delete), the row key and the after-image of the
row's values (NULL for a delete; NULL may also be a real new value), plus its commit time.  Feeds
redeliver changes (exact copies with the same lsn) and deliver some late, after later changes, so
every operator here decides by lsn, never by arrival order, and counts copies once.

For each key the change with the greatest lsn decides the key's current state; ``max`` over a
struct led by the lsn picks it with partial aggregation, so a key with very many changes is
combined on the map side instead of landing in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidelake.functions.stamps import wall_clock_literal
from tidelake.workspace import new_run_dir

LSN = "lsn"
OP = "op"
CHANGED_AT = "changed_at"
RECEIVED_AT = "received_at"


def dedup_changes(changes: DataFrame, lsn: str = LSN) -> DataFrame:
    """One row per log position: redelivered copies removed, late first deliveries kept."""
    return changes.dropDuplicates([lsn])


def summarize_changes(
    changes: DataFrame,
    key: str | list[str],
    values: Sequence[str],
    lsn: str = LSN,
    op: str = OP,
    changed_at: str = CHANGED_AT,
) -> DataFrame:
    """Per key: ``last`` (the greatest-lsn change) and ``first`` (lsn and time of the lowest).

    Both are idempotent in copies and in order, so the summary of a union of summaries is the
    summary of the union of their changes; streaming jobs rely on that.
    """
    return changes.groupBy(key).agg(
        F.max(F.struct(F.col(lsn).alias("lsn"), F.col(op).alias("op"), *[F.col(v) for v in values],
                       F.col(changed_at).alias("changed_at"))).alias("last"),
        F.min(F.struct(F.col(lsn).alias("lsn"), F.col(changed_at).alias("changed_at"))).alias("first"),
    )


def summarize_by_moment(
    changes: DataFrame, key: str, values: Sequence[str], moments: Sequence[dt.datetime], changed_at: str = CHANGED_AT
) -> DataFrame:
    """Summaries of the changes between successive ``moments``, in one pass over the feed.

    Each has the ``moment`` by which its changes were committed, so the table as of a moment is the
    snapshot with the merged summaries up to it.  Changes after the last moment are left out.
    """
    by = F.coalesce(*[F.when(F.col(changed_at) <= wall_clock_literal(m), wall_clock_literal(m)) for m in sorted(moments)])
    return summarize_changes(changes.withColumn("moment", by).where("moment IS NOT NULL"), [key, "moment"], values)


def merge_summaries(summaries: DataFrame, key: str) -> DataFrame:
    """Combine several summaries of the same key (from different batches) into one."""
    return summaries.groupBy(key).agg(F.max("last").alias("last"), F.min("first").alias("first"))


def latest_changes(
    changes: DataFrame,
    key: str,
    values: Sequence[str],
    lsn: str = LSN,
    op: str = OP,
    changed_at: str = CHANGED_AT,
    count_name: str = "n_changes",
) -> DataFrame:
    """The greatest-lsn change of each key, with the number of distinct changes of that key."""
    distinct = dedup_changes(changes, lsn)
    agg = distinct.groupBy(key).agg(
        F.max(F.struct(F.col(lsn).alias("lsn"), F.col(op).alias("op"), *[F.col(v) for v in values],
                       F.col(changed_at).alias("changed_at"))).alias("last"),
        F.count(F.lit(1)).alias(count_name),
    )
    return agg.select(
        key,
        F.col("last.lsn").alias(lsn),
        F.col("last.op").alias(op),
        *[F.col(f"last.{v}").alias(v) for v in values],
        F.col("last.changed_at").alias(changed_at),
        F.col(count_name),
    )


def apply_summary(
    snapshot: DataFrame,
    summary: DataFrame,
    key: str,
    values: Sequence[str],
    created_at: str = "created_at",
    updated_at: str = "updated_at",
) -> DataFrame:
    """The table after its changes: deletes drop the key, other changes set the values.

    Inserted and updated keys take the deciding change's values (NULL included) and its commit
    time as ``updated_at``; ``created_at`` stays the snapshot's, or, for keys the snapshot lacks,
    is the commit time of the key's first change.  A change after a delete brings the key back.
    Keys without changes pass unchanged.  Both sides have unique keys, so the join is skew-free.
    """
    snap = snapshot.withColumn("__in_snapshot", F.lit(True))
    joined = snap.join(summary, key, "full_outer")
    changed = F.col("last").isNotNull()
    in_snap = F.col("__in_snapshot").isNotNull()
    return joined.where(~changed | (F.col("last.op") != F.lit("d"))).select(
        F.col(key),
        *[F.when(changed, F.col(f"last.{v}")).otherwise(F.col(v)).alias(v) for v in values],
        F.when(in_snap, F.col(created_at)).otherwise(F.col("first.changed_at")).alias(created_at),
        F.when(changed, F.col("last.changed_at")).otherwise(F.col(updated_at)).alias(updated_at),
    )


def merge_changes(
    snapshot: DataFrame,
    changes: DataFrame,
    key: str,
    values: Sequence[str],
    as_of: dt.datetime | None = None,
    created_at: str = "created_at",
    updated_at: str = "updated_at",
) -> DataFrame:
    """Current state of a keyed table from a snapshot and its change feed.

    With ``as_of`` only changes committed at or before that moment count, whenever they arrived:
    the table as it stood then (time travel).
    """
    if as_of is not None:
        changes = changes.where(F.col(CHANGED_AT) <= wall_clock_literal(as_of))
    summary = summarize_changes(changes, key, values)
    return apply_summary(snapshot, summary, key, values, created_at, updated_at)


def change_history(
    snapshot: DataFrame,
    changes: DataFrame,
    key: str,
    values: Sequence[str],
    snapshot_time: dt.datetime,
) -> DataFrame:
    """One row per version of each key with its validity interval (a type-2 history).

    Version 0 is the snapshot row (valid from ``snapshot_time``); each distinct change in lsn order
    is the next version, from 1 for keys the snapshot lacks.  ``valid_to`` is the next version's
    ``valid_from``; the last version is current.

    Rows are range-partitioned and stored in (key, lsn) order, and versions are numbered within
    each (partition, key), so a key with very many changes is still spread over several tasks.
    Only the first and last key of a partition can go on in another one; what their versions lack
    comes from a table of at most two rows per partition.
    """
    snap_rows = snapshot.select(
        F.col(key),
        F.lit(0).alias("__src"),
        F.lit(None).cast("bigint").alias(LSN),
        F.lit(None).cast("string").alias(OP),
        *[F.col(v) for v in values],
        wall_clock_literal(snapshot_time).alias("valid_from"),
    )
    change_rows = dedup_changes(changes).select(
        F.col(key),
        F.lit(1).alias("__src"),
        F.col(LSN),
        F.col(OP),
        *[F.col(v) for v in values],
        F.col(CHANGED_AT).alias("valid_from"),
    )
    spark = snapshot.sparkSession
    # Written once, so that the partition of a row is final and later reads take only their columns.
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = snap_rows.unionByName(change_rows).repartitionByRange(ranges, key, "__src", LSN)
    ordered = ordered.withColumn("__part", F.spark_partition_id())
    path = new_run_dir(spark, "versions")
    ordered.write.parquet(path)
    rows = spark.read.schema(ordered.schema).parquet(path)
    ends = rows.groupBy("__part").agg(F.min(key).alias("lo"), F.max(key).alias("hi"))
    ends = ends.select("__part", F.explode(F.array_distinct(F.array("lo", "hi"))).alias(key))
    # Two rows per partition: a size bound known before the joins, so broadcasting them is safe.
    runs = (
        rows.join(F.broadcast(ends), ["__part", key])
        .groupBy("__part", key)
        .agg(F.count(F.lit(1)).alias("__n"), F.min(F.struct("__src", LSN, "valid_from")).alias("__head"))
    )
    parts = Window.partitionBy(key).orderBy("__part")
    runs = runs.select(
        "__part",
        key,
        F.coalesce(F.sum("__n").over(parts.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__before"),
        F.first("__head.__src").over(parts).alias("__first_src"),
        F.lead("__head").over(parts).alias("__later"),
    )
    within = Window.partitionBy("__part", key).orderBy("__src", LSN)
    numbered = rows.select(
        "*",
        F.row_number().over(within).alias("__rn"),
        F.first("__src").over(within).alias("__src_here"),
        F.lead(F.struct("__src", LSN, "valid_from")).over(within).alias("__next"),
    ).join(F.broadcast(runs), ["__part", key], "left")
    following = F.coalesce("__next", "__later")
    version = F.col("__rn") - 1 + F.coalesce("__before", F.lit(0)) + F.coalesce("__first_src", "__src_here")
    return numbered.select(
        F.col(key),
        version.cast("int").alias("version"),
        F.col(LSN),
        F.col(OP),
        *[F.col(v) for v in values],
        F.col("valid_from"),
        following["valid_from"].alias("valid_to"),
        F.coalesce(F.col(OP) == F.lit("d"), F.lit(False)).alias("is_deleted"),
        following.isNull().alias("is_current"),
    )


def late_changes(changes: DataFrame, key: str, max_delay_seconds: int = 3600) -> DataFrame:
    """Changes that reached the lake more than ``max_delay_seconds`` after their commit.

    Both times are wall clocks without a zone, so their difference never meets a clock change.  The
    delay is reported in whole seconds, rounded down.  Late changes are few and copies are equal, so
    rows are filtered before redeliveries are removed.
    """
    delay = F.col(RECEIVED_AT) - F.col(CHANGED_AT)
    late = changes.where(delay > F.lit(dt.timedelta(seconds=max_delay_seconds)))
    parts = {"DAY": 86_400, "HOUR": 3_600, "MINUTE": 60, "SECOND": 1}
    seconds = sum((F.floor(F.extract(F.lit(part), delay)) * size for part, size in parts.items()), F.lit(0))
    return dedup_changes(late).select(
        F.col(LSN), F.col(key), F.col(CHANGED_AT), F.col(RECEIVED_AT), seconds.cast("bigint").alias("delay_seconds")
    )


def snapshot_diff(old: DataFrame, new: DataFrame, key: str, compare: Sequence[str]) -> DataFrame:
    """Keys inserted, deleted or updated between two snapshots (NULL equals NULL)."""
    o = old.select(F.col(key), F.lit(True).alias("__old"), *[F.col(c).alias(f"__o_{c}") for c in compare])
    n = new.select(F.col(key), F.lit(True).alias("__new"), *[F.col(c).alias(f"__n_{c}") for c in compare])
    j = o.join(n, key, "full_outer")
    differs: Column = F.lit(False)
    for c in compare:
        differs = differs | ~F.col(f"__o_{c}").eqNullSafe(F.col(f"__n_{c}"))
    kind = (
        F.when(F.col("__old").isNull(), F.lit("insert"))
        .when(F.col("__new").isNull(), F.lit("delete"))
        .when(differs, F.lit("update"))
    )
    return j.select(F.col(key), kind.alias("change_kind")).where(F.col("change_kind").isNotNull())
