"""Tests for CSV ingestion and fragment assembly. All lines are synthetic, and some are deliberately malformed."""

import gzip
from datetime import date, datetime
from pathlib import Path

import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from staymart import schema
from staymart.errors import MissingInputError, WarehouseError
from staymart.ingest.csv_files import ingest_csv
from staymart.ingest.exports import export_location_codes
from staymart.ingest.fragments import assemble_train
from staymart.ingest.line_checks import split_by_field_count
from staymart.runtime import default_settings
from staymart.sources.raw import RawTables
from staymart.sources.warehouse import RAW, Warehouse
from staymart.sql_specs import with_dependencies
from tests.odd_data import generate_edge_case_tables
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_same_table,
    rows_to_csv,
    make_train_row,
    to_sorted_tuples,
)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def landing(tmp_path) -> Path:
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


def read_file_contents(directory) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


def test_every_line_of_malformed_files_is_loaded_or_quarantined(
    warehouse, landing, odd_dir
):
    lines = generate_edge_case_tables()["csv_lines"]
    for name in {line["file_name"] for line in lines}:
        (landing / name).write_text(
            "".join(line["line"] + "\n" for line in lines if line["file_name"] == name)
        )
    landing_snapshot = read_file_contents(landing)
    assert set(ingest_csv(str(landing), warehouse).values()) == {"loaded"}

    valid_rows_sql = with_dependencies(
        "SELECT * EXCLUDE (file_name, fits) FROM typed_train_lines WHERE fits"
    )
    assert_matches_sql(warehouse.read(RAW, "train_log"), odd_dir, valid_rows_sql)
    quarantined = to_sorted_tuples(
        warehouse.read(RAW, "train_log_quarantine"), "line_no", "line"
    )
    data_lines = [
        (line["line_no"], line["line"])
        for line in lines
        if line["dataset"] == "train" and line["line_no"] > 1
    ]
    assert set(quarantined) <= set(data_lines) and len(quarantined) + warehouse.read(
        RAW, "train_log"
    ).count() == len(data_lines)
    valid_df = warehouse.read(RAW, "test_log")
    quarantine_df = warehouse.read(RAW, "test_log_quarantine")
    assert to_sorted_tuples(valid_df, "date_time", "srch_co") == [
        (datetime(2015, 1, 2, 3, 4, 5), date(2015, 2, 2))
    ]
    assert to_sorted_tuples(quarantine_df, "line_no", "problem") == [
        (3, "bad date_time"),
        (4, "empty"),
    ]
    assert to_sorted_tuples(
        warehouse.read(RAW, "destinations"), "srch_destination_id", "d149"
    ) == [(800, -2.5), (801, None)]

    warehouse_snapshot = read_file_contents(warehouse.root)
    assert set(ingest_csv(str(landing), warehouse).values()) == {"already_complete"}
    assert (
        read_file_contents(warehouse.root) == warehouse_snapshot
        and read_file_contents(landing) == landing_snapshot
    )


def test_line_numbers_are_correct_across_splits_line_endings_and_compression(
    spark, warehouse, landing
):
    text = rows_to_csv(
        make_train_row(user_id=line_no, cnt="bad" if line_no % 97 == 0 else 1)
        for line_no in range(2, 600)
    )
    (landing / "train_1.csv").write_bytes(text.replace("\n", "\r\n").encode())
    (landing / "train_2.csv.gz").write_bytes(gzip.compress(text.encode()))
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        statuses = ingest_csv(str(landing), warehouse)
    assert statuses == {
        "train": "loaded",
        "test": "no_source",
        "destinations": "no_source",
    }
    quarantine_df = warehouse.read(RAW, "train_log_quarantine")
    assert to_sorted_tuples(quarantine_df, "line_no") == sorted(
        [(n,) for n in range(97, 600, 97)] * 2
    )
    assert to_sorted_tuples(warehouse.read(RAW, "train_log"), "user_id") == sorted(
        [(n,) for n in range(2, 600) if n % 97] * 2
    )


def test_split_by_field_count_preserves_all_data_lines(spark, odd_dir):
    lines_df = RawTables(spark, odd_dir).csv_lines
    valid_df, malformed_df = split_by_field_count(lines_df)
    assert_same_table(
        valid_df.union(malformed_df).select(lines_df.columns),
        lines_df.filter("line_no > 1"),
    )


@pytest.fixture
def fragments(landing) -> list[str]:
    train = create_arrow_table(generate_edge_case_tables()["train_log"], schema.TRAIN)
    paths = [str(landing / name) for name in ("a.parquet", "b.csv", "c.csv.gz")]
    pq.write_table(train[:200], paths[0])
    pyarrow.csv.write_csv(train[200:700], paths[1])
    with gzip.open(paths[2], "wb") as gzip_file:
        pyarrow.csv.write_csv(train[700:], gzip_file)
    return paths


def test_mixed_format_fragments_round_trip(spark, warehouse, fragments, odd_dir):
    train_df = RawTables(spark, odd_dir).train
    stats_df = assemble_train(
        warehouse, fragments, expected_rows=train_df.count(), multiline=True
    )
    assert_same_table(warehouse.read(RAW, "train_log"), train_df)
    assert stats_df.first().booking_rows == train_df.filter("is_booking = 1").count()


def test_rejects_incomplete_or_unsupported_sources(warehouse, fragments, landing):
    with pytest.raises(ValueError, match="d.json"):
        assemble_train(warehouse, [*fragments, str(landing / "d.json")])
    with pytest.raises(MissingInputError, match="d.csv"):
        assemble_train(warehouse, [*fragments, str(landing / "d.csv")])
    with pytest.raises(WarehouseError, match="200 rows instead of 201"):
        assemble_train(warehouse, fragments[:1], expected_rows=201)
    assert warehouse.missing(RAW, ["train_log"])


def test_rejects_fragments_with_missing_columns_or_data_files(
    warehouse, fragments, landing
):
    pq.write_table(
        pq.read_table(fragments[0]).drop_columns(["is_booking", "cnt"]),
        landing / "narrow.parquet",
    )
    (landing / "emptied.parquet").mkdir()
    (landing / "emptied.parquet" / "_SUCCESS").touch()
    (landing / "cut off.csv").touch()
    with pytest.raises(MissingInputError) as exc_info:
        assemble_train(warehouse, sorted(map(str, landing.iterdir())))
    assert [Path(name).name for name in exc_info.value.names] == [
        "cut off.csv (no data file)",
        "emptied.parquet (no data file)",
        "narrow.parquet (lacks is_booking cnt)",
    ]


def test_rejects_raw_table_with_missing_column(spark, tmp_path):
    pq.write_table(
        create_arrow_table([make_train_row()], schema.TRAIN).drop_columns("is_booking"),
        tmp_path / "train_log.parquet",
    )
    with pytest.raises(MissingInputError, match="train_log.is_booking"):
        RawTables(spark, str(tmp_path)).read("train_log")


def test_location_code_export_preserves_values(spark, warehouse, odd_dir):
    log_df = RawTables(spark, odd_dir).test
    exported = export_location_codes(log_df, warehouse)
    assert_same_table(
        exported["location_codes"], log_df.select(exported["location_codes"].columns)
    )
    profile = (
        exported["location_code_profile"].filter("column_name = 'channel'").first()
    )
    assert (profile.missing_count, profile.distinct_count) == (
        log_df.filter("channel IS NULL").count(),
        3,
    )
