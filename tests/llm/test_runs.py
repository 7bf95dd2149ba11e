"""Periodic runs compared with a search through all periods and places."""

import random

from tidelake.llm.runs import periodic_runs


def runs_by_hand(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(12, 2 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def made_up_texts():
    rng = random.Random(8)
    for k in range(600):
        if k % 3 == 0:  # two words at random: many short runs
            yield [rng.choice("ab") for _ in range(rng.randrange(60))]
        elif k % 3 == 1:  # a repeated block with errors, partly copied once more
            block = [rng.choice("abcdefgh") for _ in range(rng.randrange(1, 20))]
            words = [rng.choice("abcdefgh") for _ in range(rng.randrange(20))] + block * rng.randrange(1, 7)
            for _ in range(rng.randrange(3)):
                words[rng.randrange(len(words))] = "z"
            yield words + words[rng.randrange(len(words)) :]
        else:  # Fibonacci words: runs within runs
            a, b = ["a"], ["a", "b"]
            for _ in range(rng.randrange(8)):
                a, b = b, b + a
            yield b + [rng.choice("ab")] * rng.randrange(15)
    yield ["same"] * 30_000
    yield [str(i) for i in range(5_000)] * 2 + ["0", "1"]


def check(found, texts):
    rows = {r.doc_id: r for r in found.collect()}
    assert sorted(rows) == list(range(len(texts)))
    for k, words in enumerate(texts):
        want = [(0, 30_000, 1)] if len(words) == 30_000 else [(0, 10_002, 5_000)] if len(words) == 10_002 else runs_by_hand(words)
        assert [tuple(r) for r in rows[k].runs] == want
        dropped = {i for start, length, period in want for i in range(start + period, start + length)}
        assert rows[k].collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_runs_match_a_full_search(spark):
    texts = list(made_up_texts())
    check(periodic_runs(spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(texts)], "doc_id long, text string")), texts)


def test_blanks_nulls_and_other_columns(spark):
    looped = "menu home\t" * 6
    rows = [(1, None, "x"), (2, "", "x"), (3, " \n\r\x0b\x0c", "x"), (4, looped, "x"), (4, looped, "x"), (None, "\xa0  é " * 12, "x")]
    got = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    want = [(1, [], ""), (2, [], ""), (3, [], ""), (4, [(0, 12, 2)], "menu home"), (4, [(0, 12, 2)], "menu home"), (None, [(0, 24, 2)], "\xa0  é")]
    assert [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in got] == want


def test_empty_table(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
