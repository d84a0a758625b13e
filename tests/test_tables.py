"""Tests for versioned table storage and scratch space."""

import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from staymart.errors import MissingInputError, WarehouseError
from staymart.operators.frames import literal_table
from staymart.sources.scratch import get_checkpoint_root, materialize, materialized
from staymart.sources.tables import KeyedTable, Table
from staymart.sources.warehouse import CORE, Warehouse
from tests.support import SimulatedCrash, stop_at_commit, to_sorted_tuples


def rows(spark, *pairs):
    return literal_table(spark, pairs, "key bigint, value string")


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_replace_and_append(spark, tmp_path, file_format):
    table = Table(spark, str(tmp_path / "a folder"), file_format)
    table.replace(rows(spark, (1, "old")))
    table.replace(rows(spark, (2**62 + 1, 'a, "b"'), (None, None)))
    table.append(rows(spark, (3, "c")), "batch-7")
    assert to_sorted_tuples(table.read()) == [
        (None, None),
        (3, "c"),
        (2**62 + 1, 'a, "b"'),
    ]
    assert table.has("batch-7") and not table.has("batch-8")


def test_empty_partitioned_table_preserves_columns(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition_by="key")
    assert sorted(table.replace(rows(spark)).columns) == ["key", "value"]


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    strings = [
        " 2014-07-05 ",
        "",
        None,
        "two\nlines",
        "a\r\nb",
        "cr\r",
        '"',
        "back\\slash",
        " ",
        "#1",
    ]
    assert to_sorted_tuples(
        Table(spark, str(tmp_path), "csv").replace(rows(spark, *enumerate(strings)))
    ) == list(enumerate(strings))


def test_partitioned_table_reads_all_versions_in_one_scan(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition_by="key")
    for value in "abc":
        table.append(rows(spark, (1, value), (-2, value)))
    assert (
        table.read()._jdf.queryExecution().executedPlan().toString().count("FileScan")
        == 1
    )
    assert to_sorted_tuples(table.read([-2, 7])) == [(-2, "a"), (-2, "b"), (-2, "c")]


def test_reruns_remove_only_their_own_old_versions_and_failed_writes_are_listed(
    spark, tmp_path
):
    Warehouse(spark, str(tmp_path)).write(
        CORE, "example", rows(spark, (1, "from an earlier run"))
    )
    warehouse = Warehouse(spark, str(tmp_path))
    for version_number in range(2, 6):
        warehouse.write(CORE, "example", rows(spark, (version_number, "from this run")))
    with pytest.raises(SimulatedCrash), stop_at_commit("/never_written/"):
        warehouse.write(CORE, "never_written", rows(spark))
    assert [
        version.number for version in warehouse.table(CORE, "example").versions()
    ] == [1, 4, 5]
    superseded = [
        (Path(folder).parent.name, Path(folder).name[:10])
        for folder in warehouse.superseded_folders()
    ]
    assert superseded == [
        ("example", "v000000001"),
        ("example", "v000000004"),
        ("never_written", "v000000001"),
    ]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(rows(spark, (1, "kept")))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).selectExpr(
                "id AS key", "if(id = 8, raise_error('stop'), 'x') AS value"
            )
        )
    assert to_sorted_tuples(table.read()) == [(1, "kept")]


def test_files_without_commit_marker_are_ignored(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(rows(spark, (1, "a")), "1")
    version_dir = next(tmp_path.glob("v*"))
    shutil.copytree(
        version_dir,
        tmp_path / "v000000002_change_2_stopped",
        ignore=shutil.ignore_patterns("*_COMMITTED*"),
    )
    assert not table.has("2")
    table.append(rows(spark, (2, "b")), "2")
    assert to_sorted_tuples(table.read()) == [(1, "a"), (2, "b")]


def test_upserts_apply_updates_and_deletes_and_are_compacted(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_changes=3)
    table.upsert(rows(spark, (None, "a"), (1, "a"), (2, "a"), (3, "a")), "0")
    initial_snapshot = table.read()
    table.upsert(
        rows(spark, (None, "b"), (2, "b"), (4, "b")),
        "1",
        removed=rows(spark, (1, None), (2, None)),
    )
    assert to_sorted_tuples(table.read()) == [(None, "b"), (2, "b"), (3, "a"), (4, "b")]
    table.upsert(rows(spark, (1, "c")), "2")
    table.upsert(rows(spark, (4, "d")), "3")
    assert to_sorted_tuples(table.read()) == [
        (None, "b"),
        (1, "c"),
        (2, "b"),
        (3, "a"),
        (4, "d"),
    ]
    assert len(table.current_versions()) == 1 and table.has("1")
    assert {value for _, value in to_sorted_tuples(initial_snapshot)} == {"a"}


def test_label_with_path_traversal_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        Table(spark, str(tmp_path)).append(rows(spark), "../elsewhere")


def test_warehouse_registers_tables_and_reports_missing_tables(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.write(CORE, "present", rows(spark, (1, "a")))
    assert spark.sql("SELECT value FROM core_present").first().value == "a"
    with pytest.raises(MissingInputError) as exc_info:
        warehouse.require(core=["present", "absent"], marts=["gone"])
    assert exc_info.value.names == ["core.absent", "marts.gone"]


def test_other_sessions_read_latest_version_through_catalog(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), database="reporting")
    dashboard_session = spark.newSession()
    for value in ("old", "new"):
        warehouse.write(CORE, "example", rows(spark, (1, value)))
        assert to_sorted_tuples(dashboard_session.table("reporting.core_example")) == [
            (1, value)
        ]
    assert warehouse.superseded_folders() == [
        warehouse.table(CORE, "example").versions()[0].path
    ]
    with pytest.raises(ValueError, match="database"):
        Warehouse(spark, str(tmp_path), database="two words")


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    root = urlparse(get_checkpoint_root(spark)).path
    assert all(
        urlparse(file).path.startswith(root)
        for file in materialize(spark.range(9)).inputFiles()
    )
    with materialized(spark.range(9)) as temp_df:
        files = [Path(urlparse(file).path) for file in temp_df.inputFiles()]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    # Stub a cluster session that has no checkpoint directory.
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(WarehouseError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=spark_context))
