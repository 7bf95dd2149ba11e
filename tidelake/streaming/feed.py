"""Streaming validation of partner feed files.

Landing files are read as a stream; lines already seen (same file and line, including whole files
sent again) are dropped by streaming de-duplication, the rest are validated against the declared
schema, and each micro-batch writes its accepted rows and its rejects into its own folders of the
accepted table and the quarantine table.  A replayed batch replaces its folders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidelake.operators.constraints import FieldRule, accepted, check_text_fields, rejected
from tidelake.streaming.state import run_available


def ingest_feed_stream(
    stream: DataFrame,
    line_columns: Sequence[str],
    rules: Sequence[FieldRule],
    accepted_path: str,
    quarantine_path: str,
    checkpoint: str,
) -> None:
    fields = [r.column for r in rules]

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = check_text_fields(batch, rules).persist()
        try:
            accepted(checked, rules, list(line_columns) + fields).write.mode("overwrite").parquet(
                f"{accepted_path}/batch_id={batch_id}"
            )
            rejected(checked, rules, list(line_columns)).write.mode("overwrite").parquet(
                f"{quarantine_path}/batch_id={batch_id}"
            )
        finally:
            checked.unpersist()

    writer = (
        stream.dropDuplicates(list(line_columns))
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    run_available(writer, stream.sparkSession)
