"""Keyed pseudonyms in place of the lake's unsalted digests.

Anybody can hash guessed names and look them up among unsalted digests.  A keyed digest (HMAC-SHA-256)
of the old one keeps equal names equal across sources and run dates, but cannot be guessed without
the key.

Every rewritten file carries a mark of the key in the metadata of its column.  A run that stopped half
way therefore goes on with the days that lack the mark, and never hashes a pseudonym again.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tidelake.functions.masking import digest
from tidelake.functions.stamps import RUN_DATE
from tidelake.plans.lake import read_day, replace_days

KEY_MARK = "pseudonym_key"


def keyed_digest(value: Column, key: bytes) -> Column:
    """Lower-case hex HMAC-SHA-256 of a string's UTF-8 bytes under ``key``; NULL stays NULL.

    Built-in functions could compute it too, but the key would then be a literal that query plans and
    event logs show.  Here it reaches the tasks inside the serialised function.
    """

    @F.pandas_udf("string")
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda t: hmac.digest(key, t.encode(), "sha256").hex(), na_action="ignore").astype(object)

    return sign(value)


def rotate_pseudonyms(spark: SparkSession, path: str, column: str, key: bytes, in_clear: bool = False) -> list[dt.date]:
    """Replace the MD5 digests in ``column`` by keyed ones on all run dates; returns those rewritten.

    With ``in_clear`` the column still holds clear values, which become MD5 digests first.  All other
    columns stay, each day with its own.  Days already under this key are left alone; one under
    another key stops the call before anything is written, since its old digests are gone.
    """
    mark = hmac.digest(key, b"key mark", hashlib.sha256).hex()[:16]
    days = sorted(row[0] for row in spark.read.parquet(path).select(RUN_DATE).distinct().collect())  # one row per day
    renewed = {}
    for day in days:
        rows = read_day(spark, path, day)
        found = rows.schema[column].metadata.get(KEY_MARK)
        if found not in (None, mark):
            raise ValueError(f"{column} of {day} has pseudonyms under another key")
        if found is None:
            old = F.col(f"`{column}`")
            new = keyed_digest(digest(old) if in_clear else old, key)
            renewed[day] = rows.withColumn(column, new).withMetadata(column, {KEY_MARK: mark})
    replace_days(spark, path, renewed)
    return list(renewed)
