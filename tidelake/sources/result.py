"""What a source read returns besides its rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class ReadResult:
    """Rows of one source table and how they were read.

    ``scan`` is ``single``, ``parallel`` or ``landed``; ``partitions`` the number of read ranges
    (None when the source decides); ``fallback`` the reason a parallel read was not possible.
    """

    df: DataFrame
    scan: str
    partitions: int | None
    fallback: str | None = None
