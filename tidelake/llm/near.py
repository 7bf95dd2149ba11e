"""Near-duplicates by weighted minwise hashing (BagMinHash), banding and exact verification.

A document is the bag of its runs of five words.  Each distinct run emits the points of a Poisson
process whose rate is its weight: a point has a time and one of the signature's registers, and the
first point in a register is its value.  Two bags agree in a register with a probability that is
their weighted Jaccard similarity.  Weights are discretised into doubling ranges, each a process of
its own, so a run that occurs w times costs about log w processes and bags of different weights
share the points below the smaller one.  Only points before a time at which every register is
expected to be full are generated; a document with an empty register is redone with a later time.

Documents that agree in all registers of a band are candidates.  Links count only when the bags
themselves overlap enough, and the classes are the connected components of the links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.llm.tables import rows_with_own_ids, stored
from tidelake.llm.words import mix, slices, window_hashes, word_hashes

BANDS = 25
ROWS = 5
#: Buckets of up to so many documents are compared pair by pair at once.
BLOCK = 256
#: So many of the commonest runs of each batch are counted, to put them last in a bag's order.
COMMON = 1024
#: So many of the commonest runs of all are sent to every task for that order (16 bytes each).
MOST_COMMON = 1 << 17
#: Bins of a bag's outline, the number of its runs whose hash falls into each.
BINS = 256
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def bags(column: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of all texts, their counts, and the n + 1 offsets."""
    hashes, offsets = window_hashes(*word_hashes(column), shingle)
    for a, b in zip(offsets[:-1], offsets[1:]):
        hashes[a:b].sort()
    if not len(hashes):
        return hashes, np.zeros(0, np.int64), offsets
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    at = np.flatnonzero(new)
    return hashes[at], np.diff(at, append=len(hashes)), np.searchsorted(at, offsets)


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53


def signatures(hashes: np.ndarray, counts: np.ndarray, offsets: np.ndarray, registers: int, slack: float = 3.0) -> np.ndarray:
    """The BagMinHash signature of each bag, an array of (bags, registers); empty bags give zeros."""
    n = len(offsets) - 1
    sizes = np.diff(offsets)
    doc = np.repeat(np.arange(n), sizes)
    totals = np.bincount(doc, weights=counts, minlength=n)
    horizon = registers * (np.log(registers) + slack) / np.maximum(totals, 1)
    # One process for each doubling range [low, low + width) of the weight that the count reaches.
    seeds, docs, widths, shares = [], [], [], []
    low, width, level = 0, 1, 0
    here = np.arange(len(hashes))
    while len(here):
        seeds.append(mix(hashes[here] + np.uint64(level * int(_GOLDEN) % 2**64)))
        docs.append(doc[here])
        widths.append(np.full(len(here), float(width)))
        shares.append(np.minimum(1.0, (counts[here] - low) / width))
        low, width, level = low + width, max(width, low + width), level + 1
        here = here[counts[here] > low]
    if not seeds:
        return np.zeros((n, registers), np.uint64)
    seed, doc_of, rate, share = map(np.concatenate, (seeds, docs, widths, shares))
    best = np.full(n * registers, np.inf)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    time, step = np.zeros(len(seed)), 0
    while len(seed):
        block = 1 if step < 4 else 8
        ticks = np.arange(step + 1, step + block + 1, dtype=np.uint64) * _GOLDEN
        draw = mix(seed[:, None] + ticks)
        times = time[:, None] - np.cumsum(np.log(_uniform(draw)), axis=1) / rate[:, None]
        value = mix(draw ^ _GOLDEN)
        early = times <= horizon[doc_of][:, None]
        use = early & (_uniform(mix(value)) < share[:, None]) if (share < 1).any() else early
        slot = (doc_of[:, None] * registers + (value % np.uint64(registers)).astype(np.int64))[use]
        np.minimum.at(best, slot, times[use])
        found.append((slot, times[use], value[use]))
        go = early[:, -1]
        seed, doc_of, rate, share, time, step = seed[go], doc_of[go], rate[go], share[go], times[go, -1], step + block
    out = np.zeros(n * registers, np.uint64)
    for slot, times, value in found:
        first = times == best[slot]
        out[slot[first]] = value[first]
    out = out.reshape(n, registers)
    redo = np.flatnonzero((sizes > 0) & np.isinf(best.reshape(n, registers)).any(axis=1))
    if len(redo):
        pick = np.isin(doc, redo)
        again = np.concatenate([[0], np.cumsum(sizes[redo])])
        out[redo] = signatures(hashes[pick], counts[pick], again, registers, slack + 5.0)
    return out


def _sketch(shingle: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, counts, offsets = bags(batch.column(1), shingle)
            n = batch.num_rows
            marks = []
            for salt in (1, 2):  # equal bags have equal sums, in whatever order
                parts = mix(mix(hashes + np.uint64(salt)) + counts.astype(np.uint64))
                sums = np.concatenate([[np.uint64(0)], np.cumsum(parts, dtype=np.uint64)])
                marks.append(pa.array((sums[offsets[1:]] - sums[offsets[:-1]]).view(np.int64)))
            registers = signatures(hashes, counts, offsets, bands * rows).reshape(n, bands, rows)
            keys = np.zeros((n, bands), np.uint64)
            for k in range(rows):
                keys = mix(keys * _GOLDEN + registers[:, :, k])
            flat = pa.array(keys.view(np.int64).reshape(-1))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * bands), flat)
            runs = np.concatenate([[0], np.cumsum(counts)])
            size = pa.array(runs[offsets[1:]] - runs[offsets[:-1]])
            yield pa.RecordBatch.from_arrays([batch.column(0), *marks, size, lists], names=["doc_id", "b1", "b2", "n_runs", "bands"])

    return run


def outlines(hashes: np.ndarray, counts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many runs of each bag fall into each of ``BINS`` bins, up to 255: an array of (bags, BINS)."""
    n = len(offsets) - 1
    slot = np.repeat(np.arange(n), np.diff(offsets)) * BINS + (mix(hashes) % np.uint64(BINS)).astype(np.int64)
    return np.minimum(np.bincount(slot, weights=counts, minlength=n * BINS), 255).astype(np.uint8).reshape(n, BINS)


def _bags_as_bytes(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, counts, offsets = bags(batch.column(1), shingle)
            pairs = np.empty(len(hashes), dtype=[("h", "<u8"), ("n", "<u4")])
            pairs["h"], pairs["n"] = hashes, counts
            data = [pairs[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
            outline = [row.tobytes() for row in outlines(hashes, counts, offsets)]
            columns = [batch.column(0), pa.array(data, pa.binary()), pa.array(outline, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "bag", "outline"])

    return run


def overlap(left: bytes, right: bytes) -> float:
    """The weighted Jaccard similarity of two bags: the sum of the lesser counts over the greater."""
    a, b = (np.frombuffer(x, dtype=[("h", "<u8"), ("n", "<u4")]) for x in (left, right))
    both, i, j = np.intersect1d(a["h"], b["h"], assume_unique=True, return_indices=True)
    shared = int(np.minimum(a["n"][i], b["n"][j]).sum())
    total = int(a["n"].sum()) + int(b["n"].sum()) - shared
    return shared / total if total else 1.0


def _verify(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column(2), batch.column(3)
            keep = [overlap(x.as_buffer(), y.as_buffer()) >= threshold for x, y in zip(left, right)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def linked(pairs: DataFrame, bag_of: DataFrame, threshold: float) -> DataFrame:
    """Those of the pairs (a, b) whose bags overlap by at least ``threshold``; a pair may come twice.

    A document has few partners (those of its buckets' blocks), so they are gathered beside it.
    """
    left = bag_of.select(F.col("doc_id").alias("a"), F.col("bag").alias("bag_a"))
    right = bag_of.select(F.col("doc_id").alias("b"), F.col("bag").alias("bag_b"))
    partners = pairs.groupBy("a").agg(F.collect_set("b").alias("bs"))
    both = partners.join(left, "a").withColumn("b", F.explode("bs")).join(right, "b").select("a", "b", "bag_a", "bag_b")
    return both.mapInArrow(_verify(threshold), "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """(node, root) of every node of the links (a, b): root is the least node that it can reach.

    Alternates two steps until nothing changes: every node hands its least neighbour to its greater
    neighbours, then to its lesser ones.  Each is a grouped minimum and a join of narrow rows; a
    table of links is written after each round, so nothing is gathered or recomputed.  Links that come
    twice in between do no harm: there are never more than before the step.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    while not _settled(edges):
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = stored(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")), "links")
        # Lesser neighbours: all of them, and the node itself, now point at the least one.
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v")).where("u != v").distinct()
        edges = stored(small, "links")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))


def _settled(edges: DataFrame) -> bool:
    """Whether every node points at a single other one that points nowhere itself."""
    ends = edges.select("u", F.lit(1).alias("out"), F.lit(0).alias("into")).union(edges.select("v", F.lit(0), F.lit(1)))
    seen = ends.groupBy("u").agg(F.sum("out").alias("out"), F.sum("into").alias("into"))
    return not seen.where("out > 1 OR (out > 0 AND into > 0)").head(1)


def joined_classes(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``components`` of the links behind ``roots`` and of further ``links`` (a, b) together.

    The further links are taken as links between roots, so only classes that they join are worked on again.
    """
    for end in ("a", "b"):
        known = roots.select(F.col("node").alias(end), "root")
        links = links.join(known, end, "left").withColumn(end, F.coalesce("root", end)).drop("root")
    again = components(links)
    moved = roots.join(again.select(F.col("node").alias("root"), F.col("root").alias("moved")), "root", "left")
    return moved.select("node", F.coalesce("moved", "root").alias("root")).union(again)


def _comparable(x: Column, y: Column, threshold: float) -> Column:
    """Whether two bags of these sizes can overlap by ``threshold``: the smaller one bounds what they share."""
    return F.least(x, y) >= threshold * F.greatest(x, y)


def plausible_pairs(
    block: np.ndarray,
    doc: np.ndarray,
    root: np.ndarray,
    size: np.ndarray,
    outline: np.ndarray,
    threshold: float,
    rest: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of one block but two classes whose outlines allow an overlap of ``threshold``.

    Rows of a block are adjacent.  Outlines differ by no more than the bags do, and bags that overlap
    by t differ in at most (1 - t) / (1 + t) of their runs, so no pair that would link is left out.
    ``rest`` is how many runs of a bag two documents of the block can share at most, if not all.
    """
    rest = size if rest is None else rest
    least, greatest = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    lag = 1
    while len(i := np.flatnonzero(block[lag:] == block[:-lag])):
        i = i[root[i] != root[i + lag]]
        shared = np.minimum(rest[i], rest[i + lag])  # bags that overlap by t share t / (1 + t) of both sizes
        i = i[shared + 1e-6 >= (size[i] + size[i + lag]) * threshold / (1 + threshold)]
        apart = np.abs(outline[i].astype(np.int16) - outline[i + lag]).sum(axis=1)
        i = i[apart <= (size[i] + size[i + lag]) * (1 - threshold) / (1 + threshold) + 1e-6]
        least.append(np.minimum(doc[i], doc[i + lag]))
        greatest.append(np.maximum(doc[i], doc[i + lag]))
        lag += 1
    return np.concatenate(least), np.concatenate(greatest)


def _pairs_of_blocks(threshold: float):
    """Reads rows sorted by block; the last block of a batch may go on in the next one, so it waits."""

    def pairs(rows: list[np.ndarray]) -> pa.RecordBatch:
        found = plausible_pairs(*rows[:5], threshold, *rows[5:])
        return pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = [np.zeros(0, np.int64)] * 4 + [np.zeros((0, BINS), np.uint8), np.zeros(0, np.int64)]
        for batch in batches:
            if not batch.num_rows:
                continue
            new = [batch.column(k).to_numpy() for k in range(4)]
            new.append(np.frombuffer(b"".join(batch.column(4).to_pylist()), np.uint8).reshape(-1, BINS))
            new.append(batch.column(5 if batch.num_columns > 5 else 3).to_numpy())
            rows = [np.concatenate(both) for both in zip(waiting, new)]
            end = int(np.argmax(rows[0] == rows[0][-1]))
            yield pairs([x[:end] for x in rows])
            waiting = [x[end:] for x in rows]
        yield pairs(waiting)

    return run


def _plausible(dealt: DataFrame, bag_of: DataFrame, threshold: float) -> DataFrame:
    """The plausible pairs (a, b) of rows (block, doc_id, root, n_runs, rest)."""
    rows = dealt.join(bag_of.select("doc_id", "outline"), "doc_id").select("block", "doc_id", "root", "n_runs", "outline", "rest")
    return rows.repartition("block").sortWithinPartitions("block").mapInArrow(_pairs_of_blocks(threshold), "a long, b long")


def _mixed(members: DataFrame) -> DataFrame:
    """(band, key, n) of the buckets that hold more than one class."""
    sizes = members.groupBy("band", "key").agg(F.count(F.lit(1)).alias("n"), F.min("root").alias("lo"), F.max("root").alias("hi"))
    return sizes.where("lo != hi").select("band", "key", "n")


def _within_blocks(members: DataFrame, bag_of: DataFrame, threshold: float) -> DataFrame:
    """Pairs of documents that share a bucket but not yet a class, and may overlap enough.

    A bucket of up to ``BLOCK`` documents gives all such pairs.  A larger one is dealt into blocks of
    about that size: most of its classes join there, which leaves less for the full comparison.
    """
    part = F.pmod(F.xxhash64("doc_id", "band"), F.ceil(F.col("n") / BLOCK))
    dealt = members.join(_mixed(members), ["band", "key"])
    dealt = dealt.select(F.xxhash64("band", "key", part).alias("block"), "doc_id", "root", "n_runs", F.col("n_runs").alias("rest"))
    return _plausible(dealt, bag_of, threshold)


def _common_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs = np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype=[("h", "<u8"), ("n", "<u4")])["h"]
        runs, n = np.unique(runs, return_counts=True)
        top = np.argsort(-n, kind="stable")[:COMMON]
        top = top[n[top] > 1]
        yield pa.RecordBatch.from_arrays([pa.array(runs[top].view(np.int64)), pa.array(n[top])], names=["run", "n"])


def rarest_runs(
    bag: bytes, common: np.ndarray, counts: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first runs of a bag, rare ones before common ones, how many runs there are from each on, and
    which of them the bag shares with larger ones.

    All bags are put into the same order.  Bags that overlap by t share at least t of the runs of the
    larger and 2t / (1 + t) of those of the smaller one.  So the first run that they share is among the
    first 1 - t of the larger and the first (1 - t) / (1 + t) of the smaller bag.  The k-th occurrence of a run
    counts as a run of its own.  ``common`` is sorted; ``counts`` says how common its runs are.
    """
    pairs = np.frombuffer(bag, dtype=[("h", "<u8"), ("n", "<u4")])
    hashes, n = pairs["h"], pairs["n"].astype(np.int64)
    often = np.zeros(len(hashes), np.int64)
    if len(common):
        at = np.minimum(np.searchsorted(common, hashes), len(common) - 1)
        often = np.where(common[at] == hashes, counts[at], 0)
    size = int(n.sum())
    first = lambda share: size - int(np.ceil(share * size - 1e-6)) + 1
    order = np.argsort(np.repeat(often, n), kind="stable")[: first(threshold)]
    occurrence = np.arange(size) - np.repeat(np.cumsum(n) - n, n)
    runs = mix(np.repeat(hashes, n)[order] + occurrence[order].astype(np.uint64) * _GOLDEN)
    place = np.arange(len(order))
    return runs, size - place, place < first(2 * threshold / (1 + threshold))


def _rarest(common: np.ndarray, counts: np.ndarray, threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "bag"):
            found = [rarest_runs(bag, common, counts, threshold) for bag in batch.column(3).to_pylist()]
            each = np.repeat(np.arange(batch.num_rows), [len(runs) for runs, _, _ in found])
            runs, rest, leading = (np.concatenate(x) for x in zip(*found))
            columns = [batch.column(k).take(pa.array(each)) for k in range(3)]
            columns += [pa.array(runs.view(np.int64)), pa.array(rest), pa.array(leading)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "root", "n_runs", "run", "rest", "leading"])

    return run


def _across_large_buckets(members: DataFrame, bag_of: DataFrame, threshold: float) -> DataFrame:
    """All plausible pairs of two classes among the documents of buckets of more than ``BLOCK``.

    Two documents that overlap enough share one of their rarest runs, which is a leading one of the smaller
    document.  So the documents with a run form a group in which only pairs with a leading member count;
    runs of a template that lead in no document bring nobody together.  A group is dealt into parts by
    whether a document leads and whether it is of the group's largest class, and two parts meet in a block of
    their own if they can hold such a pair of two classes.
    """
    large = members.join(_mixed(members).where(f"n > {BLOCK}"), ["band", "key"], "left_semi").select("doc_id", "root", "n_runs").distinct()
    large = stored(large.join(bag_of.select("doc_id", "bag"), "doc_id"), "large-buckets")
    common = large.select("bag").mapInArrow(_common_runs, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
    common = common.where(f"n > {BLOCK}").orderBy(F.col("n").desc(), "run").limit(MOST_COMMON).toArrow()
    runs, counts = common["run"].to_numpy().view(np.uint64), common["n"].to_numpy()
    order = np.argsort(runs)
    schema = "doc_id long, root long, n_runs long, run long, rest long, leading boolean"
    rarest = stored(large.mapInArrow(_rarest(runs[order], counts[order], threshold), schema), "rarest-runs")
    classes = rarest.groupBy("run", "root").agg(F.count(F.lit(1)).alias("n"), F.count_if("leading").alias("leads"))
    groups = classes.groupBy("run").agg(
        F.sum("n").alias("n"), F.sum("leads").alias("leads"), F.max(F.struct("n", "root", "leads")).alias("top")
    )
    groups = groups.where("n > top.n AND leads > 0")
    # Documents by kind: others that lead, leading ones of the largest class, others, the rest of that class.
    members_of = ["leads - top.leads", "top.leads", "n - top.n - leads + top.leads", "top.n - top.leads"]
    parts = [F.ceil(F.expr(f"({members}) / {BLOCK}")) for members in members_of]
    ends = [sum(parts[: k + 1]) for k in range(4)]
    groups = groups.select("run", F.col("top.root").alias("top"), *(end.alias(f"end{k}") for k, end in enumerate(ends)))
    dealt = rarest.join(groups, "run")
    is_top = F.col("root") == F.col("top")
    kind = F.when(F.col("leading"), is_top.cast("int")).otherwise(2 + is_top.cast("int"))
    begin = lambda k: F.col(f"end{k - 1}") if k else F.lit(0)
    draw = F.xxhash64("doc_id", "run")
    part = F.lit(None)
    for k in range(4):
        part = F.when(kind == k, begin(k) + F.pmod(draw, F.col(f"end{k}") - begin(k))).otherwise(part)
    dealt = dealt.withColumns({"kind": kind, "part": part})
    # Leading others meet all; leading ones of the largest class meet the others; the rest meet those that lead.
    meets = (
        (F.col("kind") == 0)
        | (F.col("other") < F.col("end0"))
        | ((F.col("kind") == 1) & F.col("other").between(F.col("end1"), F.col("end2") - 1))
        | ((F.col("kind") == 2) & (F.col("other") < F.col("end1")))
    )
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("end3") - 1))).where(meets & (F.col("part") != F.col("other")))
    block = F.xxhash64("run", F.least("part", "other"), F.greatest("part", "other")).alias("block")
    return _plausible(dealt.select(block, "doc_id", "root", "n_runs", "rest"), bag_of, threshold)


def _classes(documents: DataFrame, threshold: float, shingle: int, bands: int, rows: int) -> DataFrame:
    """``near_duplicates`` of documents whose doc_id is a number of their own."""
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sketches = stored(
        texts.mapInArrow(_sketch(shingle, bands, rows), "doc_id long, b1 long, b2 long, n_runs long, bands array<long>"), "sketches"
    )
    bag = ["b1", "b2", "n_runs"]
    copies = stored(sketches.groupBy(*bag).agg(F.min("doc_id").alias("rep"), F.count(F.lit(1)).alias("copies")), "copies")
    firsts = sketches.join(copies.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi").where("n_runs > 0")
    buckets = firsts.select("doc_id", "n_runs", F.posexplode("bands").alias("band", "key"))
    ends = F.struct("doc_id", "n_runs")
    centres = buckets.groupBy("band", "key").agg(F.min(ends).alias("first"), F.max(ends).alias("last")).where("first != last")
    members = stored(buckets.join(centres, ["band", "key"]).select("band", "key", "doc_id", "n_runs", "first", "last"), "buckets")
    needed = members.select("doc_id").distinct()
    bag_of = stored(texts.join(needed, "doc_id", "left_semi").mapInArrow(_bags_as_bytes(shingle), "doc_id long, bag binary, outline binary"), "bags")
    pairs = members.select(F.col("doc_id").alias("a"), "n_runs", F.explode(F.array("first", "last")).alias("end"))
    pairs = pairs.where((F.col("a") != F.col("end.doc_id")) & _comparable(F.col("n_runs"), F.col("end.n_runs"), threshold))
    pairs = pairs.select("a", F.col("end.doc_id").alias("b"))
    roots = components(linked(pairs, bag_of, threshold))
    for compare in (_within_blocks, _across_large_buckets):
        root = roots.withColumnRenamed("node", "doc_id")
        rooted = members.select("band", "key", "doc_id", "n_runs").join(root, "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))
        roots = joined_classes(roots, linked(compare(rooted, bag_of, threshold), bag_of, threshold))
    classes = copies.join(roots, F.col("rep") == F.col("node"), "left").withColumn("class_id", F.coalesce("root", "rep"))
    sizes = classes.groupBy("class_id").agg(F.sum("copies").alias("class_size"))
    classes = stored(classes.join(sizes, "class_id").select(*bag, "class_id", "class_size"), "classes")
    return sketches.join(classes, bag).select("doc_id", "class_id", "class_size", (F.col("doc_id") == F.col("class_id")).alias("kept"))


def near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle: int = 5,
    bands: int = BANDS,
    rows: int = ROWS,
) -> DataFrame:
    """Classes of documents whose bags of ``shingle``-word runs overlap by ``threshold`` or more.

    Returns one row per row of ``documents``: doc_id, class_id (the least doc_id of the class),
    class_size and kept (whether it is the document that stays, the one named by class_id).
    Words are separated by blanks.  A text of fewer than ``shingle`` words is one run, so it matches
    only the same words; all texts without a word, null ones included, are copies of one another.
    An empty table gives no rows; other columns are ignored.  Where a doc_id is missing or repeated, each row is a
    document of its own, class_id is the doc_id of the row that stays, and rows without a doc_id stay last.

    Equal bags are merged first, so that thousands of copies cost as much as one.  Every document
    of a bucket is then compared with the bucket's first and last, and members that are still in
    different classes with each other.  Buckets of more than ``BLOCK`` documents do so in two steps:
    within random blocks, and then all that are still apart, found by the rare runs they share.
    """
    numbered = rows_with_own_ids(documents, "text")
    if numbered is None:
        return _classes(documents, threshold, shingle, bands, rows)
    found = _classes(numbered.select(F.col("row").alias("doc_id"), "text"), threshold, shingle, bands, rows)
    own = numbered.select("row", F.col("doc_id").alias("own_id"))
    first = numbered.select(F.col("row").alias("first"), F.col("doc_id").alias("first_id"))
    found = found.join(own, F.col("doc_id") == F.col("row")).join(first, F.col("class_id") == F.col("first"))
    return found.select(F.col("own_id").alias("doc_id"), F.col("first_id").alias("class_id"), "class_size", "kept")
