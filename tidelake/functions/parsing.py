"""Strict parsing of text fields against declared column types.

Each parser returns the typed value, or NULL when the text is absent or does not parse, and a
matching ``*_ok`` test tells the two apart.  Every check is a built-in expression, so validation
stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^-?[0-9]+\z"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def blank_to_null(text: Column) -> Column:
    """Trim leading and trailing blanks; an empty result becomes NULL."""
    trimmed = F.btrim(text)
    return F.when(trimmed == F.lit(""), F.lit(None).cast("string")).otherwise(trimmed)


def parse_bigint(text: Column) -> Column:
    """An optional '-' and digits, within bigint; anything else is NULL."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def decimal_pattern(precision: int, scale: int) -> str:
    """Plain decimal text for ``decimal(precision, scale)``: no sign but '-', no exponent or commas."""
    whole = precision - scale
    return rf"^-?[0-9]{{1,{whole}}}(\.[0-9]{{1,{scale}}})?\z"


def parse_decimal(text: Column, precision: int, scale: int) -> Column:
    return F.when(
        text.rlike(decimal_pattern(precision, scale)), text.try_cast(f"decimal({precision},{scale})")
    )


def parse_wall_clock(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` naming a real calendar time, as ``timestamp_ntz``."""
    return F.when(text.rlike(TIMESTAMP_TEXT), text.try_cast("timestamp_ntz"))
