"""Repair of quarantined lines, on made-up partner lines with the result written by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from tidelake.jobs.feed import FEED_REWRITES, FEED_RULES, LINE
from tidelake.plans import repairs
from tidelake.plans.versions import VersionedTable

NOON = "2024-12-03 12:00:00"
LINES = [
    # (line, booking, vendor, status, amount, created)
    (2, "1", "v-12", "pending", "5.00", NOON),
    (3, " 2", "3", None, "-1,234.50 ", "2024-12-03T12:00:00Z"),
    (4, "2", "", "done", "12,345,678.9", "03/12/2024"),
    # never guessed, or still broken after one field is rewritten
    (5, None, "v-12", "pending", "5.00", NOON),
    (6, "6", "v-12", "pending", "1e3", NOON),
    (7, "7", "v-x", "pending", "5.00", NOON),
    (8, "8", "3", "pending", "1,23.00", NOON),
    (9, "9", "3", "pending", "123,456,789.00", NOON),
    (10, "10", "3", "pending", "5.00", "31/02/2024"),
    (11, "11", "v-12\n", "pending", "5.00", NOON),
]
REPAIRED = [
    ("f", 2, 1, 12, "pending", Decimal("5.00"), dt.datetime(2024, 12, 3, 12)),
    ("f", 3, 2, 3, None, Decimal("-1234.50"), dt.datetime(2024, 12, 3, 12)),
    ("f", 4, 2, None, "done", Decimal("12345678.90"), dt.datetime(2024, 12, 3)),
]


def test_repair_is_finished_after_a_failure_and_adds_no_line_twice(spark, tmp_path, monkeypatch):
    columns = "file_name string, line_no long, booking_id string, vendor_id string, status string, total_amount string, created_at string"
    quarantine, target = VersionedTable(spark, str(tmp_path / "quarantine")), str(tmp_path / "accepted")
    quarantine.refresh(spark.createDataFrame([("f", *line) for line in LINES], columns))

    def repair():
        repairs.repair_quarantine(quarantine, target, FEED_REWRITES, FEED_RULES, LINE)

    def fails(*args, **options):
        raise OSError("made-up failure")

    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "refresh", fails)
        with pytest.raises(OSError):
            repair()
    assert quarantine.read().count() == len(LINES)
    for _ in range(2):
        repair()
        assert sorted(map(tuple, spark.read.parquet(target).drop("batch").collect()), key=lambda r: r[1]) == REPAIRED
        assert sorted(tuple(r)[1:] for r in quarantine.read().collect()) == [line for line in LINES if line[0] > 4]
