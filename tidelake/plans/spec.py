"""Ingestion configuration.

A source is a named database connection with an ordered list of tables; each table may name a
split key for parallel reads (default ``id``) and the personal-data columns to mask.  The YAML form
is::

    sources:
      - name: postgres_source
        url: jdbc:postgresql://host:5432/db
        driver: org.postgresql.Driver
        user: etl
        password: ${DB_PASSWORD}
        tables:
          - name: production.vendors
            partition_col: vendor_id
            pii_columns: [name]

``${NAME}`` placeholders are resolved after parsing, from a mapping or the environment, so a secret
containing quotes or backslashes cannot change the document.
"""

from __future__ import annotations

import os
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tidelake.sources.jdbc import Connection, valid_table_name

DEFAULT_SPLIT_KEY = "id"
PLACEHOLDER = re.compile(r"\$\{([A-Za-z_][A-Za-z0-9_]*)\}")


@dataclass(frozen=True)
class TableSpec:
    name: str
    split_key: str | None = None
    pii_columns: tuple[str, ...] = ()
    position: int = 0

    @property
    def key(self) -> str:
        return self.split_key or DEFAULT_SPLIT_KEY


@dataclass(frozen=True)
class SourceSpec:
    name: str
    tables: tuple[TableSpec, ...] = ()
    connection: Connection | None = field(default=None, repr=False)


def _resolve(value, secrets: Mapping[str, str]):
    if not isinstance(value, str):
        return value

    def sub(m: re.Match) -> str:
        name = m.group(1)
        if name in secrets:
            return secrets[name]
        if name in os.environ:
            return os.environ[name]
        raise KeyError(f"no value for placeholder ${{{name}}}")

    return PLACEHOLDER.sub(sub, value)


def load_config(text: str, secrets: Mapping[str, str] | None = None) -> list[SourceSpec]:
    """Sources of a YAML document, placeholders resolved; duplicate source names are rejected."""
    import yaml

    doc = yaml.safe_load(text) or {}
    secrets = secrets or {}
    out: list[SourceSpec] = []
    for src in doc.get("sources", []):
        tables = []
        for pos, t in enumerate(src.get("tables", []), start=1):
            pii = t.get("pii_columns") or []
            if isinstance(pii, str):
                raise TypeError(f"pii_columns of {t.get('name')!r} must be a list")
            tables.append(TableSpec(t["name"], t.get("partition_col"), tuple(pii), pos))
        conn = Connection(
            url=_resolve(src["url"], secrets),
            driver=src["driver"],
            user=_resolve(src.get("user", "") or "", secrets),
            password=_resolve(src.get("password", "") or "", secrets),
        )
        out.append(SourceSpec(src["name"], tuple(tables), conn))
    names = [s.name for s in out]
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ValueError(f"source names configured twice: {dupes}")
    return out


def specs_from_table(df: DataFrame) -> list[SourceSpec]:
    """Sources from a configuration table (source_name, table_name, split_key, pii_columns, position).

    The table is configuration, a handful of rows, so it is read to the Spark driver.  Exact copies
    of a row count once; sources keep the order of their first table.
    """
    rows = df.select("source_name", "table_name", "split_key", "pii_columns", "position").distinct()
    rows = sorted(rows.collect(), key=lambda r: (r["position"], r["source_name"], r["table_name"]))
    by_source: dict[str, list[TableSpec]] = {}
    for r in rows:
        by_source.setdefault(r["source_name"], []).append(
            TableSpec(r["table_name"], r["split_key"], tuple(r["pii_columns"] or ()), r["position"])
        )
    return [SourceSpec(name, tuple(tables)) for name, tables in by_source.items()]


def find_source(specs: Sequence[SourceSpec], name: str) -> SourceSpec:
    """The configured source called ``name``; an unknown name raises before anything is read."""
    for s in specs:
        if s.name == name:
            return s
    raise ValueError(f"source {name!r} is not configured (known: {[s.name for s in specs]})")


def lake_dir(source_name: str, table_name: str) -> str:
    """``source/table`` with '.' in the table name turned into '_'."""
    return f"{source_name}/{table_name.replace('.', '_')}"


@dataclass(frozen=True)
class PlanEntry:
    source_name: str
    table_name: str
    lake_dir: str
    collides: bool
    split_key: str
    split_key_found: bool | None
    pii_found: list[str]
    pii_missing: list[str]
    verdict: str


def plan_source(
    source: SourceSpec, columns_of=None
) -> list[PlanEntry]:
    """Check every table of a source before any write.

    ``columns_of(table_name)`` returns the table's column names (None when unknown).  A table is
    rejected when its name is not an identifier or ``schema.identifier``, or when its lake directory
    coincides with another table's of the same source.
    """
    from tidelake.functions.masking import resolve_pii

    dirs = [lake_dir(source.name, t.name) for t in source.tables]
    out = []
    for t, d in zip(source.tables, dirs):
        cols = _columns(columns_of, t.name) if valid_table_name(t.name) else None
        found, missing = resolve_pii(cols, t.pii_columns) if cols is not None else ([], list(t.pii_columns))
        collides = dirs.count(d) > 1
        valid = valid_table_name(t.name) and valid_table_name(source.name.replace("-", "_"))
        out.append(
            PlanEntry(
                source.name,
                t.name,
                d,
                collides,
                t.key,
                (t.key in cols) if cols is not None else None,
                found,
                missing,
                "ok" if valid and not collides else "rejected",
            )
        )
    return out


def _columns(columns_of, name: str):
    if columns_of is None:
        return None
    try:
        return columns_of(name)
    except Exception:  # a table that cannot be read has unknown columns here
        return None


def check_source(source: SourceSpec) -> list[PlanEntry]:
    """Structural check of a source's tables (names, lake paths), raising when any is rejected.

    Reads nothing, so a rejected configuration stops the job before any table is touched.
    """
    plan = plan_source(source)
    bad = [p for p in plan if p.verdict != "ok"]
    if bad:
        raise ValueError(
            "configuration rejected: "
            + "; ".join(f"{p.table_name} ({'collides' if p.collides else 'invalid name'})" for p in bad)
        )
    return plan
