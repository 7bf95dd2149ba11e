"""Repairs of conversations compared with a search through all edits.  All chat turns are made up."""

import random
import re
from functools import lru_cache

import pytest

from tidelake.llm.repair import block_ways, cheapest_edits, joined_ways, repair_conversations

SOUND = re.compile(r"(s?(ua)+)?")


def plain_repair(codes):
    """(cost, letters) by trying every edit at every row, forwards only."""

    @lru_cache(None)
    def best(row, last):  # ``last``: initial of the turn before, or "" at the start
        expected = "a" if last == "u" else "u"
        if row == len(codes):  # only turns that close the last pair are left to put in
            return {"": (0, ""), "a": (0, ""), "u": (3, "I"), "s": (6, "II")}[last]
        code, initial = codes[row], codes[row].lower()
        extra = 3 if code.isupper() else 0
        found = [step(4, "D", best(row + 1, last))]
        for inserted in range(3):  # more than two new turns in a row only lead back
            cost, letters = 3 * inserted, "I" * inserted
            found.append(step(cost + 4, letters + "D", best(row + 1, last)))
            if code != "-":
                found.append(step(cost + 3 + extra, letters + "R", best(row + 1, expected)))
                if initial == expected or (initial == "s" and last == ""):
                    found.append(step(cost + extra, letters + "K", best(row + 1, initial)))
            last, expected = expected, "a" if expected == "u" else "u"
        return min(found)

    def step(cost, letters, rest):
        return cost + rest[0], letters + rest[1]

    return best(0, "")


def random_codes(seed, count, longest):
    rng = random.Random(seed)
    for _ in range(count):
        yield "".join(rng.choice("suasuauaxSUAX-") for _ in range(rng.randrange(longest)))


def test_edits_match_a_plain_search():
    for codes in ["", "s", "u", "a", "-", "ss", "ua", "sua", *random_codes(1, 3000, 12)]:
        assert cheapest_edits(codes) == plain_repair(codes), codes


@pytest.mark.parametrize("size", [1, 3, 5])
def test_blocks_join_to_the_same_edits(size):
    for codes in random_codes(2, 300, 16):
        parts = [codes[i : i + size] for i in range(0, len(codes), size)]
        names = ("entry", "exit", "cost", "letters")
        ways = [[dict(zip(names, w)) for w in block_ways(p, k == 0, k == len(parts) - 1)] for k, p in enumerate(parts)]
        assert (joined_ways(ways) if parts else (0, "")) == cheapest_edits(codes), codes


def tables(spark, rows, **options):
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost string")
    report, turns = repair_conversations(frame, **options)
    texts = {}
    for r in sorted(turns.collect(), key=lambda r: (r.conv_id or 0, r.place)):
        texts.setdefault(r.conv_id, []).append((r.role, r.text, r.edit))
    return {r.conv_id: tuple(r)[1:] for r in report.collect()}, texts


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 1, "system", "Be kind."), (1, 2, "user", "Hi?"), (1, 3, "assistant", "Hello."),
        (2, 1, "user", "Hi?"), (2, 1, "user", "Hi?"), (2, 4, "assistant", "Well \n"), (2, None, "tool", " \t"),
        (3, 5, "assistant", "Lost its question!"), (4, None, None, None), (None, 1, "user", "No id."),
    ]
    report, turns = tables(spark, [(*r, "clash") for r in rows])
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert report[1] == (0, 0, 0, 0, 0, 0, "KKK")
    assert report[2] == (2, 1, 1, 1, 2, 11, "DKDK")
    assert report[3] == (0, 0, 0, 0, 0, 3, "IK")
    assert report[4] == (0, 1, 0, 0, 0, 4, "D")
    assert report[None] == (0, 0, 0, 0, 0, 3, "KI")
    assert turns[2] == [("user", "Hi?", "K"), ("assistant", "Well \n", "K")]
    assert turns[3] == [("user", "", "I"), ("assistant", "Lost its question!", "K")]
    assert 4 not in turns
    assert turns[None] == [("user", "No id.", "K"), ("assistant", "", "I")]


def test_long_conversation_in_blocks(spark):
    rng = random.Random(3)
    rows = [(7, i, rng.choice(["user", "assistant"]), f"{i}" + rng.choice(["", ".", ".", "!"]), "") for i in range(3000)]
    report, turns = tables(spark, rows, block_rows=100)
    assert SOUND.fullmatch("".join(role[0] for role, _, _ in turns[7]))
    assert report == tables(spark, rows, block_rows=5000)[0]
    assert len(report[7][-1].replace("I", "")) == 3000


def test_empty_table(spark):
    assert tables(spark, []) == ({}, {})
