"""Repair of the turn structure of conversations at the least cost.

A sound conversation is an optional system turn and then user and assistant turns by turns, or has no
turns.  Each row may be kept, given another role or deleted, and empty turns may be put in.  These edits
are steps through a lattice of (rows done, state of the structure).  Dijkstra's search runs from both ends;
where its two halves meet, all crossings of the least cost are finished, and of these the edits whose
letters come first in ASCII order are taken.

Long conversations are cut into blocks of rows that are searched by different tasks, once for each state
to enter and to leave them in; the blocks' edits are then joined.  Only a letter per row has to meet in
one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelake.llm.tables import stored

#: Costs of the edits, and of leaving a truncated row in.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: States: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
SOUND = (START, ASSISTANT)
_AFTER = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
_BLANKS = r"\x20\x09-\x0D"

Way = tuple[int, str]  # cost and letters of the edits


def _steps(code: str, state: int) -> Iterator[tuple[int, str, int, int]]:
    """(cost, letter, rows done, next state) of the edits possible before or at a row.

    A row's code is the initial of its role, a capital if it is truncated, or ``-`` if it must go.
    """
    following = ASSISTANT if state == USER else USER
    yield INSERT, "I", 0, following
    if code:
        yield DELETE, "D", 1, state
    if code and code != "-":
        extra = TRUNCATED if code.isupper() else 0
        yield REROLE + extra, "R", 1, following
        if (state, code.lower()) in _AFTER:
            yield extra, "K", 1, _AFTER[state, code.lower()]


def cheapest_edits(codes: str, entry: int = START, exits: tuple[int, ...] = SOUND) -> Way | None:
    """The cheapest edits that lead through all rows from one state to one of others, or None."""
    rows = len(codes)
    forward: dict[tuple[int, int], list] = {}
    reverse: dict[tuple[int, int], list] = {}
    for row in range(rows + 1):
        for state in range(4):
            for cost, letter, done, after in _steps(codes[row : row + 1], state):
                forward.setdefault((row, state), []).append((cost, letter, (row + done, after)))
                reverse.setdefault((row + done, after), []).append((cost, letter, (row, state)))
    # Both heaps go by cost, then by rows done from their own end (free steps always do a row), then by letters.
    ahead = [(0, 0, "", (0, entry))]
    behind = [(0, 0, "", (rows, state)) for state in exits]
    from_start: dict[tuple[int, int], Way] = {}
    to_end: dict[tuple[int, int], Way] = {}
    least = None
    while ahead and behind and (least is None or ahead[0][0] + behind[0][0] <= least):
        if ahead[0][0] <= behind[0][0]:
            cost, _, letters, node = heappop(ahead)
            if node in from_start:
                continue
            from_start[node] = cost, letters
            if node in to_end:
                least = min(cost + to_end[node][0], cost + to_end[node][0] if least is None else least)
            for step, letter, after in forward.get(node, ()):
                if after not in from_start:
                    heappush(ahead, (cost + step, after[0], letters + letter, after))
                if after in to_end:
                    total = cost + step + to_end[after][0]
                    least = total if least is None else min(least, total)
        else:
            cost, _, letters, node = heappop(behind)
            if node in to_end:
                continue
            to_end[node] = cost, letters
            if node in from_start:
                least = min(cost + from_start[node][0], cost + from_start[node][0] if least is None else least)
            for step, letter, before in reverse.get(node, ()):
                if before not in to_end:
                    heappush(behind, (cost + step, rows - before[0], letter + letters, before))
                if before in from_start:
                    total = cost + step + from_start[before][0]
                    least = total if least is None else min(least, total)
    crossings = []
    for node, (cost, letters) in from_start.items():
        if node in to_end:
            crossings.append((cost + to_end[node][0], letters + to_end[node][1]))
        for step, letter, after in forward.get(node, ()):
            if after in to_end and cost + step + to_end[after][0] == least:
                crossings.append((least, letters + letter + to_end[after][1]))
    return min(crossings, default=None)


def block_ways(codes: str, first: bool, last: bool) -> list[tuple[int, int, int, str]]:
    """(entry, exit, cost, letters) of the cheapest edits of a block for the states it may join."""
    found = []
    for entry in (START,) if first else range(4):
        for exits in (SOUND,) if last else [(state,) for state in range(4)]:
            way = cheapest_edits(codes, entry, exits)
            if way:
                found.append((entry, exits[0], *way))
    return found


def joined_ways(blocks: list[list[dict]]) -> Way:
    """The cheapest edits of a whole conversation from those of its blocks."""
    best: dict[int, Way] = {START: (0, "")}
    for ways in blocks:
        after: dict[int, Way] = {}
        for way in ways:
            if way["entry"] in best:
                cost, letters = best[way["entry"]]
                total = cost + way["cost"], letters + way["letters"]
                after[way["exit"]] = min(after.get(way["exit"], total), total)
        best = after
    return min(best.values())


def turn_edits(audit: str) -> list[dict]:
    """For each edit that leaves a turn: its letter, the row's place and the turn's role if it is new."""
    turns, place = [], 0
    system = sum(letter != "D" for letter in audit) % 2  # user and assistant turns come in pairs
    for letter in audit:
        place += letter != "I"
        if letter != "D":
            role = ("user", "assistant")[(len(turns) - system) % 2] if letter in "RI" else None
            turns.append({"edit": letter, "place": None if letter == "I" else place, "role": role})
    return turns


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ways = pa.list_(pa.struct([("entry", pa.int32()), ("exit", pa.int32()), ("cost", pa.int64()), ("letters", pa.string())]))
    for batch in batches:
        conversation, block, n_blocks, codes = batch.columns
        found = [
            [dict(zip(("entry", "exit", "cost", "letters"), way)) for way in block_ways(c, b == 0, b == n - 1)]
            for b, n, c in zip(block.to_pylist(), n_blocks.to_pylist(), codes.to_pylist())
        ]
        yield pa.RecordBatch.from_arrays([conversation, block, pa.array(found, ways)], names=["conv_id", "block", "ways"])


def _join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edits = pa.list_(pa.struct([("edit", pa.string()), ("place", pa.int64()), ("role", pa.string())]))
    for batch in batches:
        plans = [joined_ways([b["ways"] for b in blocks]) for blocks in batch.column(1).to_pylist()]
        columns = [pa.array([p[0] for p in plans], pa.int64()), pa.array([p[1] for p in plans], pa.string())]
        columns.append(pa.array([turn_edits(p[1]) for p in plans], edits))
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["conv_id", "cost", "audit", "edits"])


def checked_turns(conversations: DataFrame) -> DataFrame:
    """Every row with its place in its conversation, its fault and whether it may follow the row before.

    The fault is the first that applies: ``blank`` (no character but blanks), ``duplicate`` (role and text
    of an earlier row) or ``truncated`` (the last character but blanks ends no sentence).
    """
    given = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    rows = conversations.select("conv_id", "turn", given("role"), given("text"))
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    whole = Window.partitionBy("conv_id").orderBy(*order)
    alike = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    fault = (
        F.when(~F.col("text").rlike(f"[^{_BLANKS}]"), "blank")
        .when(F.row_number().over(alike) > 1, "duplicate")
        .when(~F.col("text").rlike(rf"[.!?][{_BLANKS}]*\z"), "truncated")
    )
    initial = F.substring("role", 1, 1)
    pair = F.concat(F.lag(initial).over(whole), initial)
    return rows.select(
        "*",
        F.row_number().over(whole).cast("long").alias("place"),
        fault.alias("fault"),
        F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("illegal"),
    )


def _code(role: Column, fault: Column) -> Column:
    initial = F.substring(role, 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    return F.when(fault.isin("blank", "duplicate"), "-").when(fault == "truncated", F.upper(known)).otherwise(known)


def repair_conversations(conversations: DataFrame, block_rows: int = 512) -> tuple[DataFrame, DataFrame]:
    """Find the cheapest repair of each conversation and apply it.

    Keeping a row is free, a new role (user or assistant) costs 3, deleting a row 4, an empty new turn 3, and
    each truncated row that stays 3.  Blank and duplicate rows are always deleted.

    Returns two tables.  The first has a row per conversation: conv_id, gaps (missing turn numbers between
    the first and last), blank, duplicate, truncated (rows with that fault), illegal (rows whose role may not
    follow the row before), cost, and audit, the initials of the edits (Keep, Rerole, Delete, Insert) in order.
    The second has the turns of the repaired conversations: conv_id, place (from 0), role, text and edit.

    Rows are ordered by turn, nulls first, then role and text; repeated rows are duplicates.  A null role or
    text is empty; rows without a conv_id are one conversation.  An empty table gives two empty ones, and other
    columns are ignored.
    """
    turns = stored(checked_turns(conversations), "checked-turns")
    count = lambda condition: F.count(F.when(condition, 1))
    numbers = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = turns.groupBy("conv_id").agg(
        F.coalesce(numbers, F.lit(0)).cast("long").alias("gaps"),
        *(count(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")),
        count(F.col("illegal")).alias("illegal"),
        F.ceil(F.count(F.lit(1)) / block_rows).alias("n_blocks"),
    )
    block = F.floor((F.col("place") - 1) / block_rows).alias("block")
    codes = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "code"))), lambda x: x["code"]), "")
    blocks = (
        turns.select("conv_id", block, "place", _code(F.col("role"), F.col("fault")).alias("code"))
        .groupBy("conv_id", "block")
        .agg(codes.alias("codes"))
        .withColumnRenamed("conv_id", "id")
        .join(counts.select("conv_id", "n_blocks"), F.col("id").eqNullSafe(F.col("conv_id")))
        .select("conv_id", "block", "n_blocks", "codes")
    )
    kind = turns.schema["conv_id"].dataType.simpleString()
    way = "struct<entry: int, exit: int, cost: long, letters: string>"
    ways = blocks.mapInArrow(_search, f"conv_id {kind}, block long, ways array<{way}>")
    ways = ways.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("block", "ways"))).alias("blocks"))
    edit = "struct<edit: string, place: long, role: string>"
    plans = stored(ways.mapInArrow(_join, f"conv_id {kind}, cost long, audit string, edits array<{edit}>"), "repairs")

    report = counts.drop("n_blocks").withColumnRenamed("conv_id", "id")
    report = report.join(plans.drop("edits"), F.col("id").eqNullSafe(F.col("conv_id"))).select("conv_id", *report.columns[1:], "cost", "audit")
    edits = plans.select(F.col("conv_id").alias("id"), F.posexplode("edits").alias("at", "new"))
    same = F.col("id").eqNullSafe(F.col("conv_id")) & (F.col("new.place") == F.col("place"))
    repaired = edits.join(turns.select("conv_id", "place", "role", "text"), same, "left").select(
        F.col("id").alias("conv_id"),
        F.col("at").alias("place"),
        F.coalesce("new.role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.col("new.edit").alias("edit"),
    )
    return report, repaired
