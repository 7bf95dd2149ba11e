"""Repair of quarantined text rows whose broken values can be read in only one way."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.functions.parsing import blank_to_null
from tidelake.operators.constraints import FieldRule, accepted, check_text_fields
from tidelake.plans.lake import append_batch
from tidelake.plans.versions import VersionedTable

REPAIRED = "repaired-"


class Rewrite(NamedTuple):
    """A field that matches ``form`` as a whole has every ``find`` in it replaced by ``put``."""

    form: str
    find: str
    put: str


def rewrite_fields(df: DataFrame, rewrites: Mapping[str, Sequence[Rewrite]]) -> DataFrame:
    """Trimmed text fields with the first rewrite whose form they have; others keep their text."""
    fields = {}
    for name, known in rewrites.items():
        text = blank_to_null(F.col(name))
        ways = [F.when(text.rlike(rf"^(?:{w.form})\z"), F.regexp_replace(text, w.find, w.put)) for w in known]
        fields[name] = F.coalesce(*ways, text)
    return df.withColumns(fields)


def repair_quarantine(
    quarantine: VersionedTable,
    target: str,
    rewrites: Mapping[str, Sequence[Rewrite]],
    rules: Sequence[FieldRule],
    ids: Sequence[str],
) -> DataFrame:
    """Append the rows that keep every rule once rewritten to ``target``; all others stay in quarantine.

    The appended batch is named for the quarantine's version, and the next version lacks its rows.  A
    run that stops in between therefore writes the same batch again, and a further run adds nothing.
    Returns the rows of this batch.
    """
    version = quarantine.history()[-1]
    rows = quarantine.read(version)
    checked = check_text_fields(rewrite_fields(rows, rewrites), rules)
    append_batch(accepted(checked, rules, [*ids, *(r.column for r in rules)]), target, REPAIRED + version)
    repaired = quarantine.spark.read.parquet(f"{target}/batch={REPAIRED}{version}")
    quarantine.refresh(rows.join(repaired.select(*ids), list(ids), "left_anti"))
    return repaired
