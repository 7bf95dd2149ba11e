"""Keyed pseudonyms against Python's own HMAC, in the data files themselves, and after a failed run."""

import datetime as dt
import glob
import hashlib
import hmac
import os

import pyarrow.parquet as pq
import pytest

from tidelake.jobs import history
from tidelake.plans import lake
from tidelake.plans.lake import read_lake, write_snapshot
from tidelake.plans.pseudonyms import rotate_pseudonyms

KEY = b"made up for the test"
DAYS = [dt.date(2024, 5, day) for day in (1, 2)]
NAMES = ["Zoë", "", " Ann", "Ann", None]


def md5(name):
    return None if name is None else hashlib.md5(name.encode()).hexdigest()


def expected(name, key=KEY):
    return None if name is None else hmac.new(key, md5(name).encode(), "sha256").hexdigest()


def names_in_files(path):
    files = glob.glob(f"{path}/run_date=*/*.parquet")
    return sorted((str(n) for f in files for n in pq.ParquetFile(f).read(columns=["name"])["name"].to_pylist()))


@pytest.fixture(params=[False, True], ids=["digests", "in clear"])
def table(request, spark, tmp_path):
    path, in_clear = str(tmp_path / "lake"), request.param
    held = [n if in_clear else md5(n) for n in NAMES]
    write_snapshot(spark.createDataFrame(list(enumerate(held)), "id long, name string"), path, DAYS[0], replace="partition")
    rows = [(i, n, "x") for i, n in enumerate(held)]
    write_snapshot(spark.createDataFrame(rows, "id long, name string, city string"), path, DAYS[1], replace="partition")
    return path, in_clear


def test_a_run_that_fails_half_way_loses_nothing_and_is_finished_by_the_next(spark, table, monkeypatch):
    path, in_clear = table
    written = []

    def fails_on_the_second_day(*args, **options):
        if written:
            raise OSError("made-up failure")
        written.append(write_snapshot(*args, **options))

    with monkeypatch.context() as patch:
        patch.setattr(lake, "write_snapshot", fails_on_the_second_day)
        with pytest.raises(OSError):
            rotate_pseudonyms(spark, path, "name", KEY, in_clear)
    assert read_lake(spark, path).count() == 2 * len(NAMES)
    assert rotate_pseudonyms(spark, path, "name", KEY, in_clear) == [DAYS[1]]
    assert names_in_files(path) == sorted(str(expected(n)) for n in NAMES * 2)
    got = {(r.run_date, r.id, r.name, r.city) for r in read_lake(spark, path).collect()}
    assert got == {(d, i, expected(n), c) for d, c in zip(DAYS, (None, "x")) for i, n in enumerate(NAMES)}
    files = set(glob.glob(f"{path}/run_date=*/*.parquet"))
    assert rotate_pseudonyms(spark, path, "name", KEY, in_clear) == []
    assert set(glob.glob(f"{path}/run_date=*/*.parquet")) == files
    with pytest.raises(ValueError, match="another key"):
        rotate_pseudonyms(spark, path, "name", b"another made-up key", in_clear)


def test_vendors_of_both_sources_share_pseudonyms(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    want = []
    for source, name, day in (("postgres_source", "pg_vendors", 1), ("postgres_source", "pg_vendors_next", 2), ("mysql_source", "my_vendors", 1)):
        for r in spark.read.parquet(f"{folder}/{name}.parquet").collect():
            want.append((source, dt.date(2024, 12, day), r.vendor_id, expected(r.name, KEY), r.category, r.base_price))
    got = list(map(tuple, history.rotate_lake_pseudonyms(spark, folder, KEY).collect()))
    assert sorted(map(str, got)) == sorted(map(str, want))
