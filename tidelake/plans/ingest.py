"""Daily full-snapshot ingestion of a configured source.

For every table of the source, in configured order: read the whole table (serially or in key
ranges), mask the listed personal-data columns, stamp the run date shared by the whole job, and
write the snapshot to the lake.  The configuration is checked before the first write; an unknown
source or a rejected table stops the job with the lake untouched.  A failing table stops the job
and leaves earlier tables written, so a rerun of the same day repairs the lake: every write
replaces what it covers.

PII names are matched to column names exactly (``Name`` does not mask ``name``), as hand-written
configs are interpreted; ``case_sensitive=False`` matches without regard to case instead, and
``on_missing="error"`` stops before writing when a name matches nothing.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tidelake.functions.masking import mask_pii, resolve_pii
from tidelake.functions.stamps import as_date
from tidelake.plans.lake import table_path, write_snapshot
from tidelake.plans.spec import SourceSpec, TableSpec, check_source, find_source, lake_dir
from tidelake.sources.result import ReadResult

log = logging.getLogger(__name__)

REPORT_SCHEMA = StructType(
    [
        StructField("source_name", StringType(), False),
        StructField("table_name", StringType(), False),
        StructField("lake_dir", StringType(), False),
        StructField("run_date", DateType(), False),
        StructField("rows_written", LongType(), False),
        StructField("masked_columns", ArrayType(StringType(), False), False),
        StructField("scan", StringType(), True),
        StructField("read_partitions", IntegerType(), True),
        StructField("fallback", StringType(), True),
    ]
)


class TableReader(Protocol):
    def read(self, source_name: str, table_name: str, split_key: str | None = None) -> ReadResult: ...

    def columns(self, source_name: str, table_name: str) -> list[str]: ...


def ingest_table(
    reader: TableReader,
    source_name: str,
    table: TableSpec,
    root: str,
    run_date: dt.date,
    replace: str = "table",
    case_sensitive: bool = True,
    on_missing: str = "ignore",
) -> tuple:
    """Read, mask, stamp and write one table; returns its report row."""
    result = reader.read(source_name, table.name, table.key)
    found, missing = resolve_pii(result.df.columns, table.pii_columns, case_sensitive)
    if missing:
        log.warning("%s.%s: PII columns not found, left as they are: %s", source_name, table.name, missing)
    masked = mask_pii(result.df, table.pii_columns, case_sensitive, on_missing)
    rows = write_snapshot(masked, table_path(root, source_name, table.name), run_date, replace)
    return (
        source_name,
        table.name,
        lake_dir(source_name, table.name),
        run_date,
        rows,
        found,
        result.scan,
        result.partitions,
        result.fallback,
    )


def ingest_source(
    spark: SparkSession,
    specs: Sequence[SourceSpec],
    source_name: str,
    reader: TableReader,
    root: str,
    run_date: dt.date | str | None = None,
    replace: str = "table",
    case_sensitive: bool = True,
    on_missing: str = "ignore",
    parallel_tables: int = 1,
) -> DataFrame:
    """Ingest every table of ``source_name``; one report row per table written.

    Tables run one after another in configured order (``parallel_tables=1``), or several at a time.
    The report is built from per-table metadata on the Spark driver (one row per configured
    table); table rows never leave the executors.
    """
    day = as_date(run_date)
    source = find_source(specs, source_name)
    _check_tables([source], reader, case_sensitive, on_missing)
    rows = _ingest(source, reader, root, day, replace, case_sensitive, on_missing, parallel_tables)
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def _check_tables(sources: Sequence[SourceSpec], reader: TableReader, case_sensitive: bool, on_missing: str) -> None:
    """Refuse a configuration before anything is written: bad names, and PII names that must match."""
    for source in sources:
        check_source(source)
    if on_missing != "error":
        return
    for source in sources:
        for table in source.tables:
            missing = resolve_pii(reader.columns(source.name, table.name), table.pii_columns, case_sensitive)[1]
            if missing:
                raise ValueError(f"PII columns not in {source.name}.{table.name}: {missing}")


def _ingest(source, reader, root, day, replace, case_sensitive, on_missing, parallel_tables=1) -> list[tuple]:
    tables = sorted(source.tables, key=lambda t: t.position)
    if parallel_tables <= 1:
        return [ingest_table(reader, source.name, t, root, day, replace, case_sensitive, on_missing) for t in tables]
    # Several tables in flight: each table is its own Spark job, submitted from its own thread, so
    # small range reads (at most a few dozen connections per table) do not leave the cluster idle.
    # Once a table fails no further table starts; tables already running finish.
    from concurrent.futures import ThreadPoolExecutor

    failed = []

    def run(table):
        if failed:
            return None
        try:
            return ingest_table(reader, source.name, table, root, day, replace, case_sensitive, on_missing)
        except Exception as exc:
            failed.append(exc)
            raise

    with ThreadPoolExecutor(max_workers=parallel_tables) as pool:
        futures = [pool.submit(run, t) for t in tables]
    rows = []
    for f in futures:
        row = f.result()
        if row is not None:
            rows.append(row)
    return rows


def ingest_sources(
    spark: SparkSession,
    specs: Sequence[SourceSpec],
    source_names: Sequence[str] | None,
    reader: TableReader,
    root: str,
    run_date: dt.date | str | None = None,
    replace: str = "table",
    parallel_tables: int = 1,
    case_sensitive: bool = True,
    on_missing: str = "ignore",
) -> DataFrame:
    """Ingest several sources in one job, all with one run date; one report row per table.

    Every source is checked before the first write, and lake directories must not coincide
    across sources either.
    """
    day = as_date(run_date)
    names = list(source_names) if source_names is not None else [s.name for s in specs]
    sources = [find_source(specs, n) for n in names]
    all_dirs = [lake_dir(s.name, t.name) for s in sources for t in s.tables]
    clash = sorted({d for d in all_dirs if all_dirs.count(d) > 1})
    if clash:
        raise ValueError(f"lake directories configured twice: {clash}")
    _check_tables(sources, reader, case_sensitive, on_missing)
    rows: list[tuple] = []
    for s in sources:
        rows.extend(_ingest(s, reader, root, day, replace, case_sensitive, on_missing, parallel_tables))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def plan_schema() -> StructType:
    return StructType(
        [
            StructField("source_name", StringType(), False),
            StructField("table_name", StringType(), False),
            StructField("lake_dir", StringType(), False),
            StructField("collides", BooleanType(), False),
            StructField("split_key", StringType(), False),
            StructField("split_key_found", BooleanType(), True),
            StructField("pii_found", ArrayType(StringType(), False), False),
            StructField("pii_missing", ArrayType(StringType(), False), False),
            StructField("verdict", StringType(), False),
        ]
    )


def ingest_plan(spark: SparkSession, specs: Sequence[SourceSpec], reader: TableReader) -> DataFrame:
    """Per configured table: lake directory, collisions, split key and PII resolution, verdict.

    Only table schemas are read; nothing is written.
    """
    from tidelake.plans.spec import plan_source

    rows = []
    for s in specs:
        for p in plan_source(s, lambda name, s=s: reader.columns(s.name, name)):
            rows.append(
                (p.source_name, p.table_name, p.lake_dir, p.collides, p.split_key,
                 p.split_key_found, p.pii_found, p.pii_missing, p.verdict)
            )
    return spark.createDataFrame(rows, plan_schema())


def main(argv: Sequence[str] | None = None) -> int:
    """``spark-submit tidelake/plans/ingest.py CONFIG.yaml SOURCE ROOT [RUN_DATE] [options]``.

    ``--history`` keeps the snapshots of other run dates, ``--parallel-tables=N`` reads N tables at a
    time, and ``--strict-pii`` matches PII names without regard to case and refuses unknown ones.

    Reads the sources over JDBC; the password placeholders resolve from the environment.  Exit
    code 0 on success, 1 on failure.
    """
    import sys

    from tidelake.sources.jdbc import JdbcTables

    args = list(sys.argv[1:] if argv is None else argv)
    options = dict(a[2:].partition("=")[::2] for a in args if a.startswith("--"))
    args = [a for a in args if not a.startswith("--")]
    parallel = options.pop("parallel-tables", "1")
    replace = "partition" if options.pop("history", None) is not None else "table"
    strict = options.pop("strict-pii", None) is not None
    if len(args) not in (3, 4) or options or not parallel.isdigit():
        print(main.__doc__)
        return 2
    config_path, source_name, root = args[:3]
    run_date = args[3] if len(args) == 4 else None
    spark = SparkSession.builder.appName(f"ingest {source_name}").getOrCreate()
    try:
        with open(config_path, encoding="utf-8") as fh:
            from tidelake.plans.spec import load_config

            specs = load_config(fh.read())
        reader = JdbcTables(spark, {s.name: s.connection for s in specs})
        report = ingest_source(
            spark, specs, source_name, reader, root, run_date, replace, not strict, "error" if strict else "ignore", int(parallel)
        )
        report.show(truncate=False)
        return 0
    except Exception:
        log.exception("ingestion of %s failed", source_name)
        return 1
    finally:
        spark.stop()


if __name__ == "__main__":
    raise SystemExit(main())
