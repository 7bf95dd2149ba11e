"""Jobs whose result has no SQL statement, checked by what they promise."""

import os

from tidelake.jobs import ingestion
from tidelake.plans.ingest import main


def test_unknown_source_fails_before_the_lake_exists(spark, data_dir):
    row = ingestion.ingest_unknown_source(spark, os.path.join(data_dir, "sf0.001")).first()
    assert row.failed and not row.lake_touched
    assert "unknown_source" in row.error


def test_command_line_prints_usage_on_wrong_arguments(capsys):
    assert main(["only-one-argument"]) == 2
    assert "CONFIG.yaml SOURCE ROOT" in capsys.readouterr().out
