"""Property tests: results do not depend on arrival order, copies or partitioning."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidelake.functions.masking import mask_pii
from tidelake.functions.ranges import KeyRanges
from tidelake.operators.changes import merge_changes

VALUES = ["vendor_id", "status", "total_amount"]
CHG = ("lsn bigint, op string, booking_id bigint, vendor_id bigint, status string, total_amount decimal(10,2), "
       "changed_at timestamp_ntz, received_at timestamp_ntz")
SNAP = "booking_id bigint, vendor_id bigint, status string, total_amount decimal(10,2), created_at timestamp_ntz, updated_at timestamp_ntz"

changes = st.lists(
    st.tuples(st.sampled_from("cud"), st.integers(1, 4), st.one_of(st.none(), st.integers(1, 3)),
              st.one_of(st.none(), st.sampled_from(["pending", "Done ", ""]))),
    min_size=1, max_size=12,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(changes, st.randoms(use_true_random=False))
def test_merge_ignores_arrival_order_and_copies(spark, rows, rnd):
    base = dt.datetime(2024, 12, 1)
    feed = [(i + 1, op, k, None if op == "d" else v, None if op == "d" else s, None,
             base + dt.timedelta(hours=i), base + dt.timedelta(hours=i)) for i, (op, k, v, s) in enumerate(rows)]
    shuffled = feed + [feed[rnd.randrange(len(feed))]]
    rnd.shuffle(shuffled)
    snap = spark.createDataFrame([(1, 1, "pending", None, base, base), (2, 2, None, None, None, base)], SNAP)
    a = merge_changes(snap, spark.createDataFrame(feed, CHG), "booking_id", VALUES)
    b = merge_changes(snap, spark.createDataFrame(shuffled, CHG).repartition(3), "booking_id", VALUES)
    assert sorted(map(tuple, a.collect()), key=lambda r: r[0]) == sorted(map(tuple, b.collect()), key=lambda r: r[0])


@settings(max_examples=200, deadline=None)
@given(st.integers(-50, 50), st.integers(0, 200), st.integers(1, 12), st.lists(st.integers(-100, 300), max_size=30))
def test_every_key_falls_in_exactly_one_range(lo, span, n, keys):
    ranges = KeyRanges(lo, lo + span, n)
    starts = ranges.starts()
    for k in keys:
        hits = [i for i in range(ranges.count)
                if (i == 0 or k >= starts[i - 1]) and (i == ranges.count - 1 or k < starts[i])]
        assert len(hits) == 1


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 10**6), st.text(max_size=8), st.one_of(st.none(), st.text(max_size=5))),
                min_size=1, max_size=20, unique_by=lambda r: r[0]))
def test_masking_changes_only_the_listed_column(spark, rows):
    df = spark.createDataFrame(rows, "id bigint, name string, note string")
    out = mask_pii(df, ["name"])
    assert sorted(out.select("id", "note").collect()) == sorted(df.select("id", "note").collect())
    assert out.where(F.length("name") != 32).count() == 0
