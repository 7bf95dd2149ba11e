"""Ingestion that publishes a table only when every row keeps the table's declared rules.

A snapshot that breaks them stays out of the lake: the last good one remains, and the broken rows,
masked like the table, go to a quarantine table for repair.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.functions.masking import mask_pii
from tidelake.functions.stamps import as_date
from tidelake.operators.constraints import FieldRule, primary_key_violations
from tidelake.plans.lake import table_path, write_snapshot
from tidelake.plans.spec import SourceSpec, check_source

AUDIT_COLUMNS = "source_name string, table_name string, n_rows bigint, bad_rows bigint, published boolean"


@dataclass(frozen=True)
class TableRules:
    """What a table declares: a primary key, field rules, and parents as (column, table, its key)."""

    key: str
    fields: tuple[FieldRule, ...] = ()
    parents: tuple[tuple[str, DataFrame, str], ...] = ()


def flag_broken_rows(df: DataFrame, rules: TableRules, flag: str = "__broken") -> DataFrame:
    """``df`` with ``flag``: whether the row breaks a rule of its key, its fields or its parents.

    Both joins meet a table with one row per key, so they neither repeat nor lose a row.
    """
    repeated = primary_key_violations(df, rules.key, "__n").where(F.col(rules.key).isNotNull())
    out = df.join(repeated.select(rules.key, F.lit(True).alias("__repeated")), rules.key, "left")
    broken: Column = F.col(rules.key).isNull() | F.col("__repeated").isNotNull()
    for i, (column, parent, parent_key) in enumerate(rules.parents):
        known = parent.select(F.col(parent_key).alias(f"__parent{i}")).distinct()
        out = out.join(known, F.col(column) == F.col(f"__parent{i}"), "left")
        broken = broken | (F.col(column).isNotNull() & F.col(f"__parent{i}").isNull())
    for rule in rules.fields:
        if rule.required:
            broken = broken | F.col(rule.column).isNull()
        if rule.max_length is not None:
            broken = broken | F.coalesce(F.char_length(rule.column) > rule.max_length, F.lit(False))
    return out.select(*df.columns, broken.alias(flag))


def publish_audited(
    spark: SparkSession,
    sources: Sequence[SourceSpec],
    reader,
    rules: Mapping[tuple[str, str], TableRules],
    root: str,
    quarantine: str,
    run_date: dt.date | str | None = None,
) -> DataFrame:
    """Check every configured table and publish the clean ones; one report row per table.

    ``rules`` is keyed by (source name, table name); a table without an entry stops the job before
    anything is written.  ``quarantine`` has the lake's layout and keeps the broken rows of each run
    date, so a day that is clean after a repair has none left there.
    """
    day = as_date(run_date)
    for source in sources:
        check_source(source)
    tables = [(source.name, table) for source in sources for table in sorted(source.tables, key=lambda t: t.position)]
    missing = [(name, table.name) for name, table in tables if (name, table.name) not in rules]
    if missing:
        raise ValueError(f"tables without declared rules: {missing}")
    report = []
    for name, table in tables:
        df = reader.read(name, table.name, table.key).df
        flagged = flag_broken_rows(df, rules[name, table.name])
        n_rows, bad_rows = flagged.agg(F.count(F.lit(1)), F.count_if("__broken")).first()
        broken = flagged.where("__broken").drop("__broken") if bad_rows else df.limit(0)
        write_snapshot(mask_pii(broken, table.pii_columns), table_path(quarantine, name, table.name), day, "partition")
        if not bad_rows:
            write_snapshot(mask_pii(df, table.pii_columns), table_path(root, name, table.name), day)
        report.append((name, table.name, n_rows, bad_rows, not bad_rows))
    return spark.createDataFrame(report, AUDIT_COLUMNS)
