"""Reading source tables over JDBC, and appending to them.

``read_adaptive`` is the ingestion's read: it asks the database for the row count and key range
with one aggregate subquery, then reads the table over one connection when it is small, or as
equal-width key ranges on parallel connections when it has more rows than the policy's threshold.
If the probe fails (most often because the split key does not exist) the whole table is still read
over one connection, and the result says why.

Table and key names are validated as identifiers and quoted for the database before they reach
SQL, and the key is matched to the table's columns without regard to case.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, DoubleType, FloatType, IntegralType

from tidelake.functions.ranges import KeyRanges, ScanPolicy
from tidelake.sources.result import ReadResult

log = logging.getLogger(__name__)

IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


def valid_table_name(name: str | None) -> bool:
    """``identifier`` or ``schema.identifier`` of ASCII letters, digits and underscores."""
    if not name:
        return False
    parts = name.split(".")
    return len(parts) <= 2 and all(IDENTIFIER.fullmatch(p) for p in parts)


@dataclass(frozen=True)
class Connection:
    """A JDBC source: URL, driver class, credentials and extra reader options.

    ``fetchsize`` keeps drivers from buffering a whole result on the executor; MySQL also needs
    ``useCursorFetch=true`` in the URL for it to take effect.
    """

    url: str
    driver: str
    user: str = ""
    password: str = field(default="", repr=False)
    options: Mapping[str, str] = field(default_factory=dict)
    fetchsize: int = 10_000

    def reader_options(self) -> dict[str, str]:
        opts = {"url": self.url, "driver": self.driver, "fetchsize": str(self.fetchsize)}
        if self.user:
            opts["user"] = self.user
        if self.password:
            opts["password"] = self.password
        opts.update(self.options)
        return opts

    def properties(self) -> dict[str, str]:
        opts = self.reader_options()
        opts.pop("url")
        return opts

    @property
    def quote(self) -> str:
        return "`" if self.url.startswith(("jdbc:mysql:", "jdbc:mariadb:")) else '"'

    def quote_name(self, name: str) -> str:
        """Quote ``schema.table`` or a column for this database after validating it."""
        if not valid_table_name(name):
            raise ValueError(f"not a valid identifier: {name!r}")
        q = self.quote
        return ".".join(f"{q}{p}{q}" for p in name.split("."))


def read_table(spark: SparkSession, conn: Connection, table: str) -> DataFrame:
    """Every row and column of ``table`` over one connection."""
    return (
        spark.read.format("jdbc")
        .options(**conn.reader_options())
        .option("dbtable", conn.quote_name(table))
        .load()
    )


def read_query(spark: SparkSession, conn: Connection, sql: str) -> DataFrame:
    """The result of a query evaluated inside the database."""
    return spark.read.format("jdbc").options(**conn.reader_options()).option("query", sql).load()


def resolve_column(spark: SparkSession, conn: Connection, table: str, key: str) -> tuple[str, object]:
    """The table's own spelling and Spark type of ``key``, matched without regard to case."""
    schema = read_table(spark, conn, table).schema
    for f in schema.fields:
        if f.name.lower() == key.lower():
            return f.name, f.dataType
    raise KeyError(f"column {key!r} not in {table}")


def read_stats(spark: SparkSession, conn: Connection, table: str, key: str) -> DataFrame:
    """One row ``(total_rows, min_id, max_id)``, computed by the database in one aggregate."""
    column, _ = resolve_column(spark, conn, table, key)
    return read_query(spark, conn, stats_query(conn, table, column))


def read_ranges(
    spark: SparkSession, conn: Connection, table: str, key: str, lower: int, upper: int, partitions: int
) -> DataFrame:
    """``table`` read as equal-width ranges of ``key``, one connection per range.

    Range i of the DataFrame is partition i, so ``spark_partition_id()`` names the range a row came
    from.  NULL keys and keys outside the bounds are read too.
    """
    ranges = KeyRanges(lower, upper, partitions)
    return spark.read.jdbc(
        conn.url,
        conn.quote_name(table),
        predicates=ranges.predicates(conn.quote_name(key)),
        properties=conn.properties(),
    )


def _whole(value, upward: bool) -> int | None:
    if value is None:
        return None
    import math

    return int(math.ceil(value) if upward else math.floor(value))


@dataclass(frozen=True)
class ReadDecision:
    """How to read a table: ``partitions`` ranges between ``lower`` and ``upper``, or one read."""

    scan: str
    partitions: int
    lower: int | None = None
    upper: int | None = None
    fallback: str | None = None


def decide_read(
    key_type, total_rows, low, high, policy: ScanPolicy = ScanPolicy()
) -> ReadDecision:
    """The read for a probed table: key type, row count and key bounds give serial or ranges.

    Keys that cannot be split (text, time) fall back to one read; fractional bounds are widened
    to whole numbers.
    """
    if key_type is None:
        return ReadDecision("single", 1, fallback="split key not found")
    if not isinstance(key_type, (IntegralType, DecimalType, FloatType, DoubleType)):
        return ReadDecision("single", 1, fallback=f"split key is {key_type.simpleString()}, not numeric")
    lower, upper = _whole(low, upward=False), _whole(high, upward=True)
    n = policy.partitions(int(total_rows) if total_rows is not None else None, lower, upper)
    if n > 1:
        return ReadDecision("parallel", KeyRanges(lower, upper, n).count, lower, upper)
    return ReadDecision("single", 1)


def read_adaptive(
    spark: SparkSession,
    conn: Connection,
    table: str,
    key: str = "id",
    policy: ScanPolicy = ScanPolicy(),
) -> ReadResult:
    """Read ``table`` serially or in key ranges, by the size rule of ``policy``.

    The probe is one aggregate row computed by the database.  A failed probe (for instance a
    split key the table lacks) still reads the whole table over one connection.
    """
    try:
        column, dtype = resolve_column(spark, conn, table, key)
        stats = read_stats(spark, conn, table, column).first()
        decision = decide_read(dtype, stats[0], stats[1], stats[2], policy)
    except Exception as exc:  # any probe failure still reads the table
        log.warning("statistics probe of %s failed (%s); reading over one connection", table, exc)
        return ReadResult(read_table(spark, conn, table), "single", 1, fallback=str(exc).splitlines()[0])
    if decision.scan == "parallel":
        df = read_ranges(spark, conn, table, column, decision.lower, decision.upper, decision.partitions)
        return ReadResult(df, "parallel", decision.partitions)
    if decision.fallback:
        log.warning("%s read over one connection: %s", table, decision.fallback)
    return ReadResult(read_table(spark, conn, table), "single", 1, fallback=decision.fallback)


def stats_query(conn: Connection, table: str, column: str) -> str:
    """The probe: row count and key bounds in one aggregate, names validated and quoted."""
    qk = conn.quote_name(column)
    return (
        f"SELECT COUNT(*) AS total_rows, MIN({qk}) AS min_id, MAX({qk}) AS max_id "
        f"FROM {conn.quote_name(table)}"
    )


def append_table(df: DataFrame, conn: Connection, table: str, batchsize: int = 10_000) -> None:
    """Append ``df`` to ``table``, creating it from the DataFrame's schema when it is missing."""
    (
        df.write.format("jdbc")
        .options(**conn.reader_options())
        .option("dbtable", conn.quote_name(table))
        .option("batchsize", str(batchsize))
        .mode("append")
        .save()
    )


@dataclass(frozen=True)
class JdbcTables:
    """Reader over JDBC sources, one ``Connection`` per source name."""

    spark: SparkSession
    connections: Mapping[str, Connection]
    policy: ScanPolicy = ScanPolicy()

    def columns(self, source_name: str, table_name: str) -> list[str]:
        return read_table(self.spark, self.connections[source_name], table_name).columns

    def read(self, source_name: str, table_name: str, split_key: str | None = None) -> ReadResult:
        conn = self.connections[source_name]
        return read_adaptive(self.spark, conn, table_name, split_key or "id", self.policy)
