"""Table rules of the source schemas, checked on whole DataFrames.

Parquet tables enforce no keys, lengths or ``NOT NULL``; these operators state such rules as
DataFrame operations that return the rows breaking them (or the accepted rows, typed), so a
snapshot can be checked before and after ingestion, and untyped feeds can be held to the declared
schema with rejects quarantined rather than dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.functions.parsing import blank_to_null, parse_bigint, parse_decimal, parse_wall_clock


@dataclass(frozen=True)
class FieldRule:
    """Declared type and limits of one column.

    ``type`` is ``bigint``, ``decimal(p,s)``, ``timestamp_ntz`` or ``string``; ``required`` means
    ``NOT NULL``; ``max_length`` counts Unicode characters.
    """

    column: str
    type: str = "string"
    required: bool = False
    max_length: int | None = None


def _parse(text: Column, type_name: str) -> Column:
    t = type_name.replace(" ", "").lower()
    if t == "bigint":
        return parse_bigint(text)
    if t.startswith("decimal("):
        p, s = (int(x) for x in t[len("decimal("):-1].split(","))
        return parse_decimal(text, p, s)
    if t == "timestamp_ntz":
        return parse_wall_clock(text)
    if t == "string":
        return text
    raise ValueError(f"unsupported declared type {type_name!r}")


def check_text_fields(df: DataFrame, rules: Sequence[FieldRule]) -> DataFrame:
    """Type text fields by their rules, keeping per field the broken rule (or NULL).

    Each field is trimmed of surrounding blanks and an empty field counts as missing.  A field
    breaks at most one rule: ``not_null`` (required and missing), ``type`` (does not parse) or
    ``length`` (longer than allowed).  The output keeps every input column except the checked ones,
    which become typed; ``__raw_<c>`` holds the field as delivered and ``__err_<c>`` the broken rule.
    """
    cols: list[Column] = [F.col(c) for c in df.columns if c not in {r.column for r in rules}]
    for r in rules:
        raw = F.col(r.column)
        text = blank_to_null(raw)
        typed = _parse(text, r.type)
        err = F.when(text.isNull(), F.lit("not_null") if r.required else F.lit(None)).when(
            typed.isNull(), F.lit("type")
        )
        if r.max_length is not None:
            err = err.when(F.char_length(text) > F.lit(r.max_length), F.lit("length"))
        cols += [typed.alias(r.column), raw.alias(f"__raw_{r.column}"), err.alias(f"__err_{r.column}")]
    return df.select(*cols)


def accepted(checked: DataFrame, rules: Sequence[FieldRule], columns: Sequence[str]) -> DataFrame:
    """Rows of ``check_text_fields`` that break no rule, reduced to ``columns``."""
    ok: Column = F.lit(True)
    for r in rules:
        ok = ok & F.col(f"__err_{r.column}").isNull()
    return checked.where(ok).select(*columns)


def rejected(checked: DataFrame, rules: Sequence[FieldRule], id_columns: Sequence[str]) -> DataFrame:
    """One row per (row, broken field): the ids, column_name, broken_rule and raw_value."""
    entries = F.array(
        *[
            F.struct(
                F.lit(r.column).alias("column_name"),
                F.col(f"__err_{r.column}").alias("broken_rule"),
                F.col(f"__raw_{r.column}").cast("string").alias("raw_value"),
            )
            for r in rules
        ]
    )
    broken = F.filter(entries, lambda e: e["broken_rule"].isNotNull())
    any_err: Column = F.lit(False)
    for r in rules:
        any_err = any_err | F.col(f"__err_{r.column}").isNotNull()
    return (
        checked.where(any_err)
        .select(*id_columns, F.explode(broken).alias("__e"))
        .select(*id_columns, "__e.column_name", "__e.broken_rule", "__e.raw_value")
    )


def conformance_violations(
    df: DataFrame, rules: Sequence[FieldRule], id_columns: Sequence[str]
) -> DataFrame:
    """Rows of a typed table breaking ``NOT NULL`` or length rules: one row per (row, column)."""
    entries = []
    for r in rules:
        c = F.col(r.column)
        err = F.when(c.isNull(), F.lit("not_null") if r.required else F.lit(None))
        if r.max_length is not None:
            err = err.when(F.char_length(c) > F.lit(r.max_length), F.lit("length"))
        entries.append(F.struct(F.lit(r.column).alias("column_name"), err.alias("broken_rule")))
    broken = F.filter(F.array(*entries), lambda e: e["broken_rule"].isNotNull())
    return (
        df.select(*id_columns, F.explode(broken).alias("__e"))
        .select(*id_columns, "__e.column_name", "__e.broken_rule")
    )


def primary_key_summary(df: DataFrame, key: str) -> DataFrame:
    """One row: n_rows, null_keys and duplicated_keys (distinct non-NULL keys on several rows)."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    return per_key.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("__n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count_if(F.col(key).isNotNull() & (F.col("__n") > 1)).cast("bigint").alias("duplicated_keys"),
    )


def primary_key_violations(df: DataFrame, key: str, count_name: str = "n_rows") -> DataFrame:
    """Each key value that is NULL or on several rows, with its row count."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(key).isNull() | (F.col(count_name) > 1))
    )


def foreign_key_violations(
    child: DataFrame, parent: DataFrame, child_key: str, parent_key: str | None = None
) -> DataFrame:
    """Child rows whose non-NULL key has no parent row (NULL keys are valid)."""
    parent_keys = parent.select(F.col(parent_key or child_key).alias("__pk")).where(F.col("__pk").isNotNull())
    return child.where(F.col(child_key).isNotNull()).join(
        parent_keys, F.col(child_key) == F.col("__pk"), "left_anti"
    )


def domain_violations(df: DataFrame, column: str, allowed: Sequence[str]) -> DataFrame:
    """Rows whose non-NULL value, without surrounding white space and lower-cased, is not in
    ``allowed``."""
    normal = F.lower(F.regexp_replace(F.col(column), r"^\s+|\s+$", ""))
    return df.where(F.col(column).isNotNull() & ~normal.isin([a.lower() for a in allowed]))


def timestamp_violations(
    df: DataFrame, key: str, created_at: str = "created_at", updated_at: str = "updated_at"
) -> DataFrame:
    """One row per (row, problem): ``null_created``, ``null_updated``, ``updated_before_created``."""
    c, u = F.col(created_at), F.col(updated_at)
    problems = F.array(
        F.when(c.isNull(), F.lit("null_created")),
        F.when(u.isNull(), F.lit("null_updated")),
        F.when(c.isNotNull() & u.isNotNull() & (u < c), F.lit("updated_before_created")),
    )
    return df.select(F.col(key).alias("row_key"), F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem"))
