"""Coarsened releases: every group has k rows, groups do not overlap, and none can be split further."""

import os
import random
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tidelake.jobs import upkeep
from tidelake.operators.anonymity import _split_large, coarsen


def order(value):
    return (value is not None, value if value is not None else 0)


def check(original, released, width, k):
    """``original`` rows start with the ``width`` coarsened values, ``released`` with their ranges."""
    assert len(original) == len(released)
    assert Counter(r[width:] for r in original) == Counter(r[2 * width :] for r in released)
    sizes = Counter(r[: 2 * width] for r in released)
    members = defaultdict(list)
    for row in original:
        inside = [g for g in sizes if all(order(g[2 * i]) <= order(row[i]) <= order(g[2 * i + 1]) for i in range(width))]
        assert len(inside) == 1, "a row lies in the ranges of one group only"
        members[inside[0]].append(row)
    for group, rows in members.items():
        assert len(rows) == sizes[group] >= k
        for i in range(width):
            values = sorted((order(r[i]) for r in rows))
            assert (values[0], values[-1]) == (order(group[2 * i]), order(group[2 * i + 1]))
            assert all(values[cut - 1] == values[cut] for cut in range(k, len(rows) - k + 1) if cut < len(rows))


@pytest.mark.parametrize("most", [40, 1 << 20])
def test_groups_are_as_fine_as_k_allows(spark, most):
    rng = random.Random(6)
    hot = (7, datetime(2024, 1, 1), "x")
    rows = [hot] * 150 + [
        (rng.choice([None, 7, rng.randrange(50)]), rng.choice([None, datetime(2024, rng.randrange(1, 13), 3, 4, 5, 6)]), rng.choice("abc"))
        for _ in range(350)
    ]
    frame = spark.createDataFrame(rows, "id long, at timestamp_ntz, note string")
    check(rows, [tuple(r) for r in coarsen(frame, ["id", "at"], 5, most).collect()], 2, 5)


def test_too_few_rows_are_not_released(spark):
    frame = spark.createDataFrame([(i, "x") for i in range(9)], "id long, note string")
    assert coarsen(frame, ["id"], 10).count() == 0 and coarsen(frame, ["id"], 9).count() == 9
    assert coarsen(frame.limit(0), ["id"], 2).count() == 0


def test_a_large_group_is_split_where_its_rows_lie(spark):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as for a table that is too large to broadcast
    try:
        rows = _split_large(spark.range(0, 2000, 1, 4).toDF("v"), ["v"], 5, 600)
        assert sorted(r["count"] for r in rows.groupBy("cell").count().collect()) == [500] * 4
        assert [r["count"] for r in rows.groupBy(F.input_file_name()).count().collect()] == [500] * 4, "no task got all rows"
    finally:
        spark.conf.set(threshold, before)


def test_released_bookings(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    values = ["vendor_id", "created_at", "total_amount", "status"]
    bookings = [tuple(r) for r in spark.read.parquet(f"{folder}/pg_bookings.parquet").select(*values).collect()]
    released = upkeep.k_anonymous_bookings(spark, folder)
    assert released.schema["total_amount_to"].dataType.simpleString() == "decimal(10,2)"
    check(bookings, [tuple(r) for r in released.collect()], 3, 10)
