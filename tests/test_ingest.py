import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidelake.plans.ingest import ingest_plan, ingest_source, ingest_sources
from tidelake.plans.spec import SourceSpec, TableSpec, load_config, specs_from_table
from tidelake.sources.landed import LandedTables
from tidelake.workspace import path_exists

CONFIG = """
sources:
  - name: postgres_source
    url: jdbc:postgresql://db:5432/app
    driver: org.postgresql.Driver
    user: etl
    password: ${DB_PASSWORD}
    tables:
      - name: production.vendors
        pii_columns: [name]
      - name: production.bookings
        partition_col: booking_id
"""


@pytest.fixture()
def landing(spark, tmp_path):
    folder = str(tmp_path / "landing")
    spark.createDataFrame([(1, "Ann", "venue"), (2, None, "cater")], "vendor_id bigint, name string, category string") \
        .write.parquet(f"{folder}/pg_vendors.parquet")
    spark.createDataFrame([(10, 1, "pending"), (11, 2, "done")], "booking_id bigint, vendor_id bigint, status string") \
        .write.parquet(f"{folder}/pg_bookings.parquet")
    return LandedTables(spark, folder, {"postgres_source": "pg"})


def test_load_config_resolves_placeholders_after_parsing():
    # A made-up secret with characters that would break YAML if pasted into the text.
    secret = 'p"a\\ss: {x}'
    (src,) = load_config(CONFIG, {"DB_PASSWORD": secret})
    assert src.connection.password == secret
    assert [t.name for t in src.tables] == ["production.vendors", "production.bookings"]
    assert src.tables[0].key == "id" and src.tables[1].key == "booking_id"


def test_duplicate_sources_and_bare_string_pii_are_rejected():
    with pytest.raises(ValueError):
        load_config(CONFIG + CONFIG.replace("sources:\n", ""), {"DB_PASSWORD": "x"})
    with pytest.raises(TypeError):
        load_config(CONFIG.replace("[name]", "name"), {"DB_PASSWORD": "x"})


def test_specs_from_table_counts_copies_once_and_orders_by_position(spark):
    rows = [("s", "b", None, [], 2), ("s", "a", "id", ["x"], 1), ("s", "a", "id", ["x"], 1)]
    df = spark.createDataFrame(rows, "source_name string, table_name string, split_key string, pii_columns array<string>, position int")
    (src,) = specs_from_table(df)
    assert [t.name for t in src.tables] == ["a", "b"]


def test_ingestion_masks_stamps_and_reports(spark, landing, tmp_path):
    specs = [SourceSpec("postgres_source", (TableSpec("production.vendors", None, ("name", "Nope"), 1),
                                             TableSpec("production.bookings", "booking_id", (), 2)))]
    root = str(tmp_path / "lake")
    report = ingest_source(spark, specs, "postgres_source", landing, root, dt.date(2025, 1, 2)).collect()
    assert [(r.table_name, r.rows_written, r.masked_columns) for r in report] == [
        ("production.vendors", 2, ["name"]), ("production.bookings", 2, [])]
    lake = spark.read.parquet(f"{root}/postgres_source/production_vendors")
    names = {r.vendor_id: r.name for r in lake.collect()}
    assert len(names[1]) == 32 and names[2] is None
    assert lake.select(F.collect_set("run_date")).first()[0] == [dt.date(2025, 1, 2)]


def test_unknown_source_fails_before_touching_the_lake(spark, landing, tmp_path):
    root = str(tmp_path / "lake")
    with pytest.raises(ValueError):
        ingest_source(spark, [SourceSpec("a")], "b", landing, root)
    assert not path_exists(spark, root)


def test_colliding_lake_paths_are_rejected_before_any_write(spark, landing, tmp_path):
    specs = [SourceSpec("postgres_source", (TableSpec("production.vendors", position=1),
                                             TableSpec("production_vendors", position=2)))]
    root = str(tmp_path / "lake")
    with pytest.raises(ValueError):
        ingest_source(spark, specs, "postgres_source", landing, root)
    assert not path_exists(spark, root)
    plan = {r.table_name: r for r in ingest_plan(spark, specs, landing).collect()}
    assert plan["production.vendors"].collides and plan["production.vendors"].verdict == "rejected"


def test_invalid_table_name_is_rejected(spark, landing):
    specs = [SourceSpec("postgres_source", (TableSpec("production.vendors; drop", position=1),))]
    plan = ingest_plan(spark, specs, landing).first()
    assert plan.verdict == "rejected"


def test_one_run_date_for_all_sources(spark, landing, tmp_path):
    specs = [SourceSpec("postgres_source", (TableSpec("production.vendors", position=1),))]
    report = ingest_sources(spark, specs, None, landing, str(tmp_path / "lake"), "2025-01-03").collect()
    assert {r.run_date for r in report} == {dt.date(2025, 1, 3)}


def test_parallel_tables_write_the_same_lake(spark, landing, tmp_path):
    specs = [SourceSpec("postgres_source", (TableSpec("production.vendors", None, ("name",), 1),
                                             TableSpec("production.bookings", "booking_id", (), 2)))]
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    ra = ingest_source(spark, specs, "postgres_source", landing, a, "2025-01-02").collect()
    rb = ingest_source(spark, specs, "postgres_source", landing, b, "2025-01-02", parallel_tables=2).collect()
    assert [tuple(r) for r in ra] == [tuple(r) for r in rb]
    for t in ("production_vendors", "production_bookings"):
        la = sorted(map(tuple, spark.read.parquet(f"{a}/postgres_source/{t}").collect()), key=str)
        lb = sorted(map(tuple, spark.read.parquet(f"{b}/postgres_source/{t}").collect()), key=str)
        assert la == lb
