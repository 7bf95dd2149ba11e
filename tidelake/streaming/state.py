"""Where streaming queries keep their state, and for how long it stays open."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def run_available(writer: DataStreamWriter, spark: SparkSession) -> None:
    """Run a streaming query over all input available now, with its state on the executors' disks.

    De-duplication remembers every id of a feed.  In the default store that memory grows with the
    feed's age; RocksDB keeps only a cache of it in memory, and saves each batch's changes to the
    checkpoint.  Each shuffle partition has a store of its own with several open files.  A task closes
    its store when it is done, so an executor has as many open as it runs tasks, and none is left after
    the query; the next batch loads it again from the checkpoint.

    A query takes its settings when it starts, so the session's own are put back after.  A session that
    names a store or says when to close it keeps that, and a checkpoint goes on in the store it began with.
    """
    chosen = spark.conf.getAll
    ours = {name: value for name, value in _SETTINGS.items() if name not in chosen}
    for name, value in ours.items():
        spark.conf.set(name, value)
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        for name in ours:
            spark.conf.unset(name)
    query.awaitTermination()
