"""Exact de-duplication by composable polynomial fingerprints.

A text is a long number in a prime base: the fingerprint of two joined pieces is that of the first,
shifted by the length of the second, plus that of the second.  So huge documents are cut into
pieces whose fingerprints are computed by different tasks and added up, and no task needs to hold
more than a piece.  Documents with equal fingerprints are then compared with the text itself, piece
by piece: the least and the greatest piece at each place of a group must be the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.llm.tables import stored
from tidelake.llm.words import slices, utf8

#: Two primes below 2**31: products of two remainders fit 64 bits.
PRIMES = (2147483647, 2147483629)
BASES = (911382323, 972663749)
_BLOCK = 1 << 16


def normalised(text: Column) -> Column:
    """The text without blanks (space, tab, line feed, vertical tab, form feed, carriage return)."""
    return F.translate(F.coalesce(text, F.lit("")), " \t\n\x0b\x0c\r", "")


def joined(left: int, right: int, right_length: int, base: int, prime: int) -> int:
    """The fingerprint of two joined pieces from theirs and the second's length in bytes."""
    return (left * pow(base, right_length, prime) + right) % prime


def fingerprint(data: np.ndarray, powers: np.ndarray, base: int, prime: int) -> int:
    """The fingerprint of bytes: blocks of 64 KiB, joined by shifting."""
    total = 0
    for at in range(0, len(data), _BLOCK):
        block = data[at : at + _BLOCK].astype(np.int64)
        total = joined(total, int(np.dot(block + 1, powers[_BLOCK - len(block) :])) % prime, len(block), base, prime)
    return total


def _powers(base: int, prime: int) -> np.ndarray:
    out = [1]
    for _ in range(_BLOCK - 1):
        out.append(out[-1] * base % prime)
    return np.array(out[::-1], dtype=np.int64)


def _fingerprints(primes: tuple[int, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [_powers(b, p) for b, p in zip(BASES, primes)]
        for batch in slices(batches, "piece"):
            data, offsets = utf8(batch.column(batch.schema.get_field_index("piece")))
            parts = [data[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
            columns = [c for c, name in zip(batch.columns, batch.schema.names) if name != "piece"]
            for table, base, prime in zip(tables, BASES, primes):
                columns.append(pa.array([fingerprint(x, table, base, prime) for x in parts], pa.int64()))
            columns.append(pa.array(np.diff(offsets)))
            names = [n for n in batch.schema.names if n != "piece"]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, "f1", "f2", "n_bytes"])

    return run


def _pieces(text: Column, size: int) -> Column:
    """The text cut into pieces of ``size`` characters; the empty text is one empty piece."""
    count = F.greatest(F.lit(1), F.ceil(F.length(text) / size)).cast("int")
    return F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.substring(text, i * size + 1, F.lit(size)))


def fingerprints(documents: DataFrame, piece_chars: int, primes: tuple[int, int] = PRIMES) -> DataFrame:
    """(doc_id, n_chars, text_sha256, f1, f2, n_bytes) of every document's text without blanks.

    Documents longer than ``piece_chars`` are cut and their pieces spread over all tasks; the
    pieces' fingerprints are joined from the last piece backwards by length-shifted sums.
    """
    base = documents.select(
        "doc_id",
        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"),
        normalised(F.col("text")).alias("piece"),
    ).withColumn("text_sha256", F.sha2(F.col("piece").cast("binary"), 256))
    kind = "doc_id long, n_chars long, text_sha256 string"
    out = "f1 long, f2 long, n_bytes long"
    whole = base.where(F.length("piece") <= piece_chars).select("doc_id", "n_chars", "text_sha256", "piece")
    whole = whole.mapInArrow(_fingerprints(primes), f"{kind}, {out}")
    cut = (
        base.where(F.length("piece") > piece_chars)
        .withColumn("row", F.monotonically_increasing_id())  # tells repeated rows apart
        .select("row", "doc_id", "n_chars", "text_sha256", F.posexplode(_pieces(F.col("piece"), piece_chars)).alias("place", "piece"))
        .repartition(F.col("row"), F.col("place"))
        .mapInArrow(_fingerprints(primes), f"row long, {kind}, place int, {out}")
        .groupBy("row", "doc_id", "n_chars", "text_sha256")
        .agg(F.array_sort(F.collect_list(F.struct("place", "f1", "f2", "n_bytes"))).alias("pieces"))
        .drop("row")
        .mapInArrow(_join_pieces(primes), f"{kind}, {out}")
    )
    return whole.unionByName(cut)


def _join_pieces(primes: tuple[int, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                f, length = [0, 0], 0
                for piece in row.pop("pieces"):
                    f = [
                        joined(f[k], piece[name], piece["n_bytes"], BASES[k], primes[k])
                        for k, name in enumerate(("f1", "f2"))
                    ]
                    length += piece["n_bytes"]
                rows.append(row | {"f1": f[0], "f2": f[1], "n_bytes": length})
            kinds = [("doc_id", pa.int64()), ("n_chars", pa.int64()), ("text_sha256", pa.string())]
            kinds += [(n, pa.int64()) for n in ("f1", "f2", "n_bytes")]
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(kinds))

    return run


def exact_duplicates(
    documents: DataFrame, piece_chars: int = 65536, primes: tuple[int, int] = PRIMES
) -> DataFrame:
    """Group documents whose texts are equal apart from blanks; the fullest original stays.

    Returns one row per row of ``documents``: doc_id, keep_id (of the row with the most characters
    in its original text, then the smallest doc_id; null only if no row has a doc_id), group_size, kept and text_sha256 (of the text
    without blanks).  A null text counts as empty, and all empty texts are equal.  An empty table
    gives no rows; other columns are ignored.  Rows that repeat a doc_id with the same text are
    copies of one another: each counts in group_size and each is kept or dropped by its doc_id.
    """
    key = ["f1", "f2", "n_bytes"]
    marks = stored(fingerprints(documents, piece_chars, primes), "fingerprints")
    shared = marks.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*key)
    members = marks.join(shared, key, "left_semi").select("doc_id", *key)
    # Compare the texts of each group piece by piece.  Min and max are merged before the shuffle,
    # so a group sends at most two pieces per place and task, however many copies it has.
    pieces = documents.select("doc_id", normalised(F.col("text")).alias("t")).join(members.distinct(), "doc_id")
    pieces = pieces.select(*key, F.posexplode(_pieces(F.col("t"), piece_chars)).alias("place", "piece"))
    unequal = stored(
        pieces.groupBy(*key, "place")
        .agg(F.min("piece").alias("low"), F.max("piece").alias("high"))
        .where(F.col("low") != F.col("high"))
        .select(*key)
        .distinct()
        .withColumn("unequal", F.lit(True)),
        "unequal-texts",
    )
    # A fingerprint shared by different texts is told apart by the texts' digests.
    marks = marks.join(unequal, key, "left")
    marks = marks.withColumn("text", F.when(F.col("unequal"), F.col("text_sha256")).otherwise(F.lit("")))
    group = [*key, "text"]
    best = stored(
        marks.groupBy(*group).agg(
            F.count(F.lit(1)).alias("group_size"),
            F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), (-F.col("n_chars")).alias("n"), "doc_id")).getField("doc_id").alias("keep_id"),
        ),
        "exact-groups",
    )
    return marks.join(best, group).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
