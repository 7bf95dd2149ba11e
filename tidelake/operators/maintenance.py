"""Table maintenance rules of the source databases, as whole-table DataFrame operators.

- ``fill_defaults``: column defaults for values a writer did not send.
- ``apply_updates``: keyed updates with the update stamp of a trigger (every updated row) or of an
  on-update timestamp column (only rows whose values really change).
- ``upsert``: insert new keys, replace existing ones, latest incoming row per key winning.
- ``assign_surrogate_keys``: auto-increment style keys 1, 2, 3, ... in a stated order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.functions.stamps import wall_clock_literal
from tidelake.operators.changes import LSN, OP
from tidelake.operators.numbering import number_rows

TOUCH_MODES = ("always", "on_change")


def fill_defaults(
    df: DataFrame,
    defaults: Mapping[str, object],
    null_means_omitted: Sequence[str] = (),
    types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Give omitted values their column default.

    A column absent from ``df`` is added with its default.  For columns in ``null_means_omitted``
    a NULL stands for a value the writer left out and gets the default too; elsewhere an explicit
    NULL stays NULL.
    """
    types = types or {}
    out = df
    for name, value in defaults.items():
        lit = wall_clock_literal(value) if isinstance(value, dt.datetime) else F.lit(value)
        if name in types:
            lit = lit.cast(types[name])
        if name not in df.columns:
            out = out.withColumn(name, lit)
        elif name in null_means_omitted:
            out = out.withColumn(name, F.coalesce(F.col(name), lit))
    return out


def latest_per_key(df: DataFrame, key: str, order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key: the one greatest in ``order`` (partial aggregation, skew-safe)."""
    agg = df.groupBy(key).agg(
        F.max(F.struct(*[F.col(c) for c in order], *[F.col(v) for v in values])).alias("__w")
    )
    return agg.select(F.col(key), *[F.col(f"__w.{v}").alias(v) for v in values])


def apply_updates(
    base: DataFrame,
    changes: DataFrame,
    key: str,
    values: Sequence[str],
    now: dt.datetime,
    touch: str = "always",
    updated_at: str = "updated_at",
    op_value: str = "u",
) -> DataFrame:
    """Apply the latest update per key to ``base`` and stamp ``updated_at`` with ``now``.

    Only ``op == op_value`` rows count, the greatest lsn per key wins, and a change to NULL is
    applied.  ``touch="always"`` stamps every updated row (a row trigger); ``"on_change"`` only rows
    where a value differs, NULL equal to NULL.  Updates for keys absent from ``base`` are ignored,
    and rows without an update pass unchanged: one output row per base row.
    """
    if touch not in TOUCH_MODES:
        raise ValueError(f"touch must be one of {TOUCH_MODES}")
    upd = changes.where(F.col(OP) == F.lit(op_value)).groupBy(key).agg(
        F.max(F.struct(F.col(LSN), *[F.col(v) for v in values])).alias("__u")
    )
    joined = base.join(upd, key, "left")
    matched = F.col("__u").isNotNull()
    differs: Column = F.lit(False)
    for v in values:
        differs = differs | ~F.col(v).eqNullSafe(F.col(f"__u.{v}"))
    stamp = matched if touch == "always" else (matched & differs)
    now_lit = wall_clock_literal(now).cast(base.schema[updated_at].dataType)
    cols = []
    for c in base.columns:
        if c in values:
            cols.append(F.when(matched, F.col(f"__u.{c}")).otherwise(F.col(c)).alias(c))
        elif c == updated_at:
            cols.append(F.when(stamp, now_lit).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def upsert(
    base: DataFrame,
    incoming: DataFrame,
    key: str,
    order: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Insert new keys and replace existing rows, in all columns, NULL included.

    When a key arrives several times the incoming row greatest in ``order`` wins.  Applying the
    same incoming rows again changes nothing further.
    """
    cols = [c for c in (columns or base.columns) if c != key]
    winners = latest_per_key(incoming, key, order, cols).withColumn("__incoming", F.lit(True))
    b = base.select(F.col(key), *[F.col(c).alias(f"__b_{c}") for c in cols])
    j = b.join(winners, key, "full_outer")
    has_new = F.col("__incoming").isNotNull()
    return j.select(
        F.col(key), *[F.when(has_new, F.col(c)).otherwise(F.col(f"__b_{c}")).alias(c) for c in cols]
    )


def assign_surrogate_keys(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str = "new_id",
    start: int = 1,
) -> DataFrame:
    """Number rows start, start+1, ... in ``order_by`` order (which must be total)."""
    return number_rows(df, order_by, name=name, start=start)
