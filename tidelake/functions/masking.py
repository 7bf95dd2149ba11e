"""Pseudonymisation of personal-data columns.

A listed column is replaced, in place, by the lower-case hex MD5 digest of its value's UTF-8 bytes.
The digest is unsalted and takes no trimming or case folding, so equal values give equal digests in
every table and source: masked columns still join across sources, but guessable values can be
recovered by a dictionary.  This is pseudonymisation, not anonymisation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, TimestampType

EMPTY_STRING_DIGEST = "d41d8cd98f00b204e9800998ecf8427e"  # MD5 of zero bytes


def digest(column: Column | str) -> Column:
    """Lower-case hex MD5 of a string or binary column; NULL stays NULL."""
    return F.md5(F.col(column) if isinstance(column, str) else column)


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def resolve_pii(
    columns: Sequence[str], pii_names: Iterable[str], case_sensitive: bool = True
) -> tuple[list[str], list[str]]:
    """Split configured PII names into (found, missing), both in configuration order.

    ``found`` holds the table's own column names.  With ``case_sensitive`` (the default, and how a
    hand-written config is matched by the ingestion) ``Name`` does not find ``name``.  A name listed
    twice is reported once.
    """
    if isinstance(pii_names, str):
        raise TypeError("pii_names must be a list of column names, not a single string")
    found: list[str] = []
    missing: list[str] = []
    by_lower: dict[str, str] = {}
    for c in columns:
        by_lower.setdefault(c.lower(), c)
    for name in pii_names:
        if name is None:
            continue
        hit = name if name in columns else (None if case_sensitive else by_lower.get(name.lower()))
        if hit is None:
            if name not in missing:
                missing.append(name)
        elif hit not in found:
            found.append(hit)
    return found, missing


def _digest_of(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    source = _quoted(name)
    if isinstance(dtype, (StringType, BinaryType)):
        value = source
    elif isinstance(dtype, TimestampType):
        # An instant has no zone-free text form; hash its UTC wall clock so the digest never
        # depends on the session time zone.
        from tidelake.functions.stamps import utc_wall_clock

        value = utc_wall_clock(source).cast("string")
    else:
        value = source.cast("string")
    return digest(value)


def mask_pii(
    df: DataFrame,
    pii_names: Iterable[str],
    case_sensitive: bool = True,
    on_missing: str = "ignore",
) -> DataFrame:
    """Replace each listed column present in ``df`` by its MD5 digest, in one projection.

    Column order and all other columns are unchanged.  Names that match no column are skipped
    (``on_missing="ignore"``) or stop the call (``"error"``), so a misspelt name can be caught before
    any write.  Non-string scalars are hashed through their string form.
    """
    if on_missing not in ("ignore", "error"):
        raise ValueError("on_missing must be 'ignore' or 'error'")
    found, missing = resolve_pii(df.columns, pii_names, case_sensitive)
    if missing and on_missing == "error":
        raise ValueError(f"PII columns not in the table: {missing}")
    if not found:
        return df
    return df.select(
        *[
            _digest_of(df, c).alias(c) if c in found else _quoted(c)
            for c in df.columns
        ]
    )
