"""End-to-end CLI tests, from ingesting synthetic CSV files to building the core layer."""

import pytest

from staymart.cli import main
from staymart.runtime import RECOMMENDED_SETTINGS, default_settings
from staymart.sources.warehouse import CORE, Warehouse
from staymart.streaming.arrivals import CsvLoadJob
from tests.support import rows_to_csv, make_train_row


@pytest.fixture(autouse=True)
def restore_settings(spark):
    """Restore the Spark config after each test, since CLI commands modify the shared session."""
    with default_settings(spark, RECOMMENDED_SETTINGS):
        yield


def test_ingest_then_build_core(spark, tmp_path, capsys):
    (tmp_path / "train.csv").write_text(
        rows_to_csv(make_train_row(user_id=user_id) for user_id in (1, 1, 2))
    )
    (tmp_path / "test.csv").write_text("header\n7,2015-01-02 03:04:05\n")
    (tmp_path / "destinations.csv").write_text("header\n800,-2.5\n")
    warehouse_root = str(tmp_path / "warehouse")
    assert main(["ingest", str(tmp_path), "--warehouse", warehouse_root]) == 0
    assert main(["build-core", "--warehouse", warehouse_root]) == 0
    assert "fct_booking" in capsys.readouterr().out
    assert Warehouse(spark, warehouse_root).read(CORE, "fct_event").count() == 3


def test_query_command_writes_report(spark, odd_dir, tmp_path):
    assert (
        main(
            [
                "query",
                "eda_volume",
                "--raw",
                odd_dir,
                "--warehouse",
                str(tmp_path),
                "--format",
                "csv",
            ]
        )
        == 0
    )
    assert (
        Warehouse(spark, str(tmp_path)).report("eda_volume", "csv").read().count() == 1
    )


def test_missing_inputs_and_failed_checks_exit_with_status_one(
    spark, odd_dir, tmp_path, capsys
):
    assert main(["build-analytics", "--warehouse", str(tmp_path)]) == 1
    assert "core.fct_event" in capsys.readouterr().err
    assert main(["validate", "--raw", odd_dir, "--warehouse", str(tmp_path)]) == 1
    assert capsys.readouterr().err.count("mart is missing") == 14


def test_stream_command_processes_available_files_and_exits(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "train.csv").write_text(
        rows_to_csv([make_train_row(), make_train_row()])
    )
    assert (
        main(["stream", "csv", str(tmp_path / "landing"), "--warehouse", str(tmp_path)])
        == 0
    )
    assert CsvLoadJob(spark, str(tmp_path / "streams" / "csv")).read().count() == 2
