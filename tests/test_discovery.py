"""Keys, references and differing ranges found from values, compared with plain searches of small tables."""

import datetime as dt
import itertools
import os
import random
from decimal import Decimal

import pytest

from tidelake.jobs import discovery
from tidelake.operators.digests import differing_ranges
from tidelake.operators.keys import column_references, smallest_keys


def random_table(rng, columns, rows, values):
    return list({tuple(rng.choice([None] * (c == 0) + list(range(values))) for c in range(columns)) for _ in range(rows)})


def keys_by_hand(rows, columns):
    found = []
    for size in range(1, columns + 1):
        for chosen in itertools.combinations(range(columns), size):
            parts = [tuple(r[i] for i in chosen) for r in rows]
            if not any(set(k) <= set(chosen) for k in found) and len(set(parts)) == len(parts) and None not in sum(parts, ()):
                found.append(chosen)
    return sorted(found)


@pytest.mark.parametrize("sample_rows", [3, 10_000])
def test_smallest_keys_match_a_full_search(spark, sample_rows):
    rng = random.Random(4)
    for columns, rows, values in ((3, 12, 6), (4, 25, 4), (4, 8, 3)):
        table = random_table(rng, columns, rows, values)
        frame = spark.createDataFrame(table * 2, ", ".join(f"c{i} int" for i in range(columns)))
        got = sorted(tuple(int(c[1:]) for c in key) for key in smallest_keys(frame, sample_rows))
        assert got == keys_by_hand(table, columns)


def test_composite_key_of_the_feed_and_none_of_equal_rows(spark):
    feed = spark.createDataFrame([("a", 1, "x"), ("a", 2, "x"), ("b", 1, "x"), ("b", 1, "x")], "file string, line int, text string")
    assert smallest_keys(feed) == [("file", "line")]
    assert smallest_keys(spark.createDataFrame([(None, 1), (None, 1), ("a", 1)], "a string, b int")) == []


def test_references_need_a_unique_column_and_nearly_all_values(spark):
    parents = spark.createDataFrame([(i, i % 3) for i in range(20)], "id long, kind long")
    children = spark.createDataFrame([(100 + i, i % 10 + (15 if i > 95 else 0)) for i in range(100)] + [(200, None)], "id long, parent long")
    got = {tuple(r)[:4]: tuple(r)[4:] for r in column_references({"p": parents, "c": children}).collect()}
    assert got == {
        ("p", "kind", "p", "id"): (3, 3, 1.0),
        # Children name the parents 0..9 and 21..24: too few of these exist to count as a reference.
    }
    got = {tuple(r)[:4] for r in column_references({"p": parents, "c": children}, coverage=0.7).collect()}
    assert ("c", "parent", "p", "id") in got


def test_references_of_every_type_with_missing_repeated_and_odd_values(spark):
    nan = float("nan")
    day = lambda n: dt.datetime(2024, 3, n)
    left = [
        (1, 0.0, "a", Decimal("1.50"), day(1), day(1), b"x", None),
        (2, nan, "A", Decimal("2.00"), day(2), day(2), b"y", None),
        (3, 1.5, " a", Decimal("3.00"), day(3), day(3), None, None),
        (3, None, None, None, None, None, None, None),
    ]
    right = [(1, 0.0, "a", Decimal("1.5"), day(1), day(1), b"x", None), (2, nan, "A", Decimal("2"), day(2), day(2), b"y", None),
             (3, -0.0, "", None, day(4), None, b"", None)]
    kinds = "i int, f double, s string, d decimal(9,2), t timestamp, n timestamp_ntz, b binary, e int"
    found = column_references({"l": spark.createDataFrame(left, kinds), "r": spark.createDataFrame(right, kinds)}, coverage=0.6)
    assert {tuple(r)[:6] for r in found.collect()} == {
        ("l", "i", "r", "i", 3, 3),
        ("l", "f", "r", "f", 3, 2), ("r", "f", "l", "f", 3, 2),
        ("l", "s", "r", "s", 3, 2), ("r", "s", "l", "s", 3, 2),
        ("l", "d", "r", "d", 3, 2), ("r", "d", "l", "d", 2, 2),
        ("l", "t", "r", "t", 3, 2), ("r", "t", "l", "t", 3, 2),
        ("l", "n", "r", "n", 3, 2), ("r", "n", "l", "n", 2, 2),
        ("l", "b", "r", "b", 2, 2), ("r", "b", "l", "b", 3, 2),
    }
    # Lists of columns are built for the few cases of shared values, not for every value.
    assert "collect_list" not in found._jdf.queryExecution().toString()


def test_vendor_keys_are_found_unprompted(spark, data_dir):
    got = {tuple(r)[:4] for r in discovery.undeclared_foreign_keys(spark, os.path.join(data_dir, "sf0.001")).collect()}
    assert {("pg_bookings", "vendor_id", "pg_vendors", "vendor_id"), ("my_bookings", "vendor_id", "my_vendors", "vendor_id")} <= got


def test_differing_ranges_on_planted_differences(spark):
    rows = {k: (k, f"v{k}", None if k % 2 else 1) for k in range(-40, 10_000, 3)}
    changed = dict(rows)
    changed[-40] = (-40, "other", 1)
    changed[2] = (2, "v2", 1)  # a value and a missing one change places
    rows[2] = (2, "v2", None)
    changed.pop(5000)
    changed[5001] = (5001, "new", None)
    frames = [spark.createDataFrame(list(x.values()), "id long, a string, b int") for x in (rows, changed)]
    got = differing_ranges(*frames, "id", ["a", "b"], widths=(256, 16))
    assert sorted(map(tuple, got.collect())) == [(-48, 0, 0, 1), (0, 0, 0, 1), (4992, 1, 1, 0)]
    assert differing_ranges(frames[0], frames[0].repartition(3), "id", ["a", "b"]).count() == 0
