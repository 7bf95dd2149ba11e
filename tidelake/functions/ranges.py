"""Equal-width key ranges and the read-size rule of the ingestion.

A parallel read divides a numeric key between a lower bound L and an upper bound U into N ranges
of equal width.  The bounds only set the stride, they filter nothing: range 0 also takes NULL keys
and keys below L, the last range takes keys at or above its start, so every row is read once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ScanPolicy:
    """When to read a table in parallel, and into how many ranges.

    The defaults are the ingestion's rule: more than 1,000,000 rows (strictly) and both key
    bounds known give ``min(50, max(10, rows // 500000))`` ranges, anything else one range.
    """

    threshold: int = 1_000_000
    rows_per_partition: int = 500_000
    min_partitions: int = 10
    max_partitions: int = 50

    def partitions(self, total_rows: int | None, lower: int | None, upper: int | None) -> int:
        if total_rows is None or lower is None or upper is None:
            return 1
        if total_rows <= self.threshold:
            return 1
        wanted = total_rows // self.rows_per_partition
        return min(self.max_partitions, max(self.min_partitions, wanted))


def partitions_rule(
    total_rows: Column, lower: Column, upper: Column, policy: ScanPolicy = ScanPolicy()
) -> Column:
    """``ScanPolicy.partitions`` as a column expression, for reports over many tables."""
    wanted = F.floor(total_rows / F.lit(policy.rows_per_partition)).cast("bigint")
    clamped = F.least(F.lit(policy.max_partitions), F.greatest(F.lit(policy.min_partitions), wanted))
    return (
        F.when(
            total_rows.isNotNull()
            & lower.isNotNull()
            & upper.isNotNull()
            & (total_rows > F.lit(policy.threshold)),
            clamped,
        )
        .otherwise(F.lit(1))
        .cast("int")
    )


@dataclass(frozen=True)
class KeyCuts:
    """Ranges that end at given keys (ascending, each the last key of its range).

    With equal-count split points as cuts, every range holds about as many rows as any other, but for
    the rows of one frequent key, which stay together.  Range 0 also takes NULL keys.
    """

    ends: tuple[int, ...]

    def index(self, key: Column) -> Column:
        """The range index of ``key``: how many ranges end before it."""
        before = [F.when(key > F.lit(end), 1).otherwise(0) for end in self.ends]
        return sum(before, F.lit(0)).cast("int")

    def predicates(self, quoted_key: str) -> list[str]:
        """One SQL WHERE clause per range that can hold rows, for a source that evaluates the split itself."""
        ends = sorted(set(self.ends))
        if not ends:
            return ["1=1"]
        between = [f"{quoted_key} > {lo} AND {quoted_key} <= {hi}" for lo, hi in zip(ends, ends[1:])]
        return [f"{quoted_key} <= {ends[0]} OR {quoted_key} IS NULL", *between, f"{quoted_key} > {ends[-1]}"]


@dataclass(frozen=True)
class KeyRanges:
    """N ranges of equal width floor((U - L) / N); the first and last share what is left over.

    When the key span U - L is smaller than the requested count, the count shrinks to the span
    (at least 1), so narrow tables never get empty ranges by construction.
    """

    lower: int
    upper: int
    requested: int

    @property
    def count(self) -> int:
        span = self.upper - self.lower
        if span >= self.requested or span < 0:
            return self.requested
        return max(1, span)

    @property
    def stride(self) -> int:
        return (self.upper - self.lower) // self.count

    def starts(self) -> list[int]:
        """Start of each range after the first (the boundaries, in key order)."""
        left_over = self.upper - self.lower - self.count * self.stride
        first = self.lower + self.stride + left_over // 2
        return [first + i * self.stride for i in range(self.count - 1)]

    def index(self, key: Column) -> Column:
        """The range index of ``key``: 0 for NULL and low keys, ``count - 1`` for high keys."""
        idx = F.lit(0)
        for i, start in enumerate(self.starts(), start=1):
            idx = F.when(key >= F.lit(start), F.lit(i)).otherwise(idx)
        return F.when(key.isNull(), F.lit(0)).otherwise(idx).cast("int")

    def predicates(self, quoted_key: str) -> list[str]:
        """One SQL WHERE clause per range, for a source that evaluates the split itself."""
        starts = self.starts()
        if not starts:
            return ["1=1"]
        clauses = [f"{quoted_key} < {starts[0]} OR {quoted_key} IS NULL"]
        for lo, hi in zip(starts, starts[1:]):
            clauses.append(f"{quoted_key} >= {lo} AND {quoted_key} < {hi}")
        clauses.append(f"{quoted_key} >= {starts[-1]}")
        return clauses
