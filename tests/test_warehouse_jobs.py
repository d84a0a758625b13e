"""Tests for batch jobs on a small warehouse: reruns, missing inputs, corrupt tables, publishing and releases."""

import shutil
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from staymart import schema
from staymart.core import staging
from staymart.core.checks import check_fact_integrity
from staymart.errors import (
    MissingInputError,
    StageFailedError,
    StaleInputError,
    WarehouseError,
)
from staymart.marts.catalog import EXTRA_MARTS, MARTS
from staymart.plans.core_layer import TABLE_KEYS, build_core_layer
from staymart.plans.dashboard_tables import build_dashboard_tables
from staymart.plans.dictionary import document_warehouse, write_dictionary
from staymart.plans.extend import extend_core_layer
from staymart.plans.manifest import Manifest
from staymart.plans.mart_layer import (
    build_main_marts,
    build_supplementary_marts,
    ensure_session_buckets,
    read_core_events,
)
from staymart.plans.publish import METRIC_DEFINITIONS, publish
from staymart.plans.release import (
    DASHBOARD_MARTS,
    build_for_dashboard,
    check_dashboard_marts,
    release,
)
from staymart.plans.validate import validate_folder
from staymart.sessions.checks import VIOLATION_COLUMNS, check_sessions
from staymart.sources.raw import RawTables
from staymart.sources.warehouse import CORE, MART, SERVING, STAGING, Warehouse
from tests.odd_data import generate_edge_case_tables
from tests.support import (
    SimulatedCrash,
    assert_same_table,
    create_df,
    make_test_row,
    stop_at_commit,
    make_train_row,
    to_sorted_tuples,
    write_raw_tables,
)


@pytest.fixture(scope="module")
def built(spark, odd_dir, tmp_path_factory) -> Warehouse:
    """Build a shared warehouse with all tables and marts. Tests must not modify it."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    assert build_core_layer(RawTables(spark, odd_dir), warehouse).passed
    assert build_main_marts(warehouse).passed
    assert build_supplementary_marts(warehouse).passed
    return warehouse


@pytest.fixture
def warehouse(spark, built, tmp_path) -> Warehouse:
    """Return a per-test copy of `built` that is safe to modify."""
    return Warehouse(spark, shutil.copytree(built.root, str(tmp_path / "copy")))


def registry(spark, metrics_by_mart: dict[str, list | None]):
    return create_df(
        spark,
        [
            {"mart_name": name, "metrics": metrics}
            for name, metrics in metrics_by_mart.items()
        ],
        schema.REGISTRY,
    )


def list_relative_paths(folder: str) -> set[Path]:
    return {path.relative_to(folder) for path in Path(folder).rglob("*")}


def test_staging_records_source_and_load_time(built, odd_dir):
    sources = (
        built.read(STAGING, "stg_interaction")
        .groupBy("source_file")
        .agg(F.count_distinct("loaded_at"))
    )
    assert to_sorted_tuples(sources) == [
        (f"{odd_dir}/test_log", 1),
        (f"{odd_dir}/train_log", 1),
    ]


def test_data_dictionary_lists_every_table_with_its_key(warehouse):
    dictionary = write_dictionary(warehouse)
    fact = warehouse.read(CORE, "fct_event")
    table_counts = dictionary.groupBy("layer").agg(F.count_distinct("table_name"))
    assert to_sorted_tuples(table_counts) == [(CORE, 16), (MART, 14), (STAGING, 2)]
    assert to_sorted_tuples(
        dictionary.filter("table_name = 'fct_event'"),
        "position",
        "column_name",
        "is_key",
    ) == [
        (position, name, name == "event_id")
        for position, name in enumerate(fact.columns, start=1)
    ]
    assert (
        dictionary.filter("table_name = 'fct_event'").first().row_count == fact.count()
    )


def test_lineage_covers_every_table_and_column(spark, warehouse, odd_dir):
    tables = {
        row.table_name: row
        for row in document_warehouse(RawTables(spark, odd_dir), warehouse).collect()
    }

    def get_ancestors(name: str) -> set[str]:
        sources = filter(None, tables[name].upstream_tables.split(","))
        return {
            ancestor
            for source in sources
            for ancestor in (source, *get_ancestors(source))
        }

    assert len(tables) == 34 and all(
        row.grain and row.description and row.location for row in tables.values()
    )
    assert [
        tables[name].upstream_tables for name in ("train_log", "stg_interaction")
    ] == ["", "test_log,train_log"]
    assert all(
        "train_log" in get_ancestors(name)
        for name in (TABLE_KEYS[CORE].keys() | MARTS.keys()) - {"dim_hour"}
    )
    assert {name for name in MARTS if "fct_event" not in get_ancestors(name)} == {
        "mart_distance_quality"
    }
    assert (
        tables["fct_booking"].row_count == warehouse.read(CORE, "fct_booking").count()
    )
    assert (
        to_sorted_tuples(
            warehouse.report("data_dictionary", "csv")
            .read()
            .filter("description IS NULL"),
            "column_name",
        )
        == []
    )
    assert ("fct_event", "fct_booking", "keep the bookings") in to_sorted_tuples(
        warehouse.report("lineage", "csv").read()
    )


def test_interrupted_build_blocks_downstream_jobs_and_rerun_is_idempotent(
    spark, built, warehouse, odd_dir
):
    with pytest.raises(SimulatedCrash), stop_at_commit("/fct_event/"):
        build_core_layer(RawTables(spark, odd_dir), warehouse)
    with pytest.raises(WarehouseError, match="did not finish"):
        build_main_marts(warehouse)
    with pytest.raises(WarehouseError, match="did not finish"):
        extend_core_layer(RawTables(spark, odd_dir).deliveries, warehouse)

    rerun = build_core_layer(RawTables(spark, odd_dir), warehouse)
    assert warehouse.common_build(CORE, TABLE_KEYS[CORE]) == rerun.content["build_id"]
    assert_same_table(
        rerun.section("tables"), Manifest.read(built, "build_core").section("tables")
    )
    assert_same_table(warehouse.read(CORE, "fct_event"), built.read(CORE, "fct_event"))
    assert (
        spark.table("reports_build_core_manifest").first().build_id
        == rerun.content["build_id"]
    )

    # The sessions and marts are now stale relative to the core layer.
    paths_before = list_relative_paths(warehouse.root)
    registry_df = registry(spark, {"mart_user_360": None})
    for job in (build_supplementary_marts, build_dashboard_tables):
        with pytest.raises(StaleInputError, match="marts.mart_user_360"):
            job(warehouse)
    for job in (validate_folder, publish):
        with pytest.raises(StaleInputError, match="marts.mart_user_360"):
            job(warehouse, registry_df)
    assert list_relative_paths(warehouse.root) == paths_before


def test_missing_staging_row_fails_build(spark, tmp_path, monkeypatch):
    original_stage = staging.stage_interactions
    monkeypatch.setattr(
        staging,
        "stage_interactions",
        lambda df: original_stage(df).filter("duplicate_rank = 1"),
    )
    raw = RawTables(
        spark,
        write_raw_tables(
            tmp_path, train_log=[make_train_row()] * 2, test_log=[make_test_row(1)]
        ),
    )
    (failure,) = build_core_layer(
        raw, Warehouse(spark, str(tmp_path / "warehouse"))
    ).failures
    assert failure.startswith(
        "row_accounting: source_dataset=train, raw_rows=2, staging_rows=1"
    )


def test_late_arriving_rows_extend_star_schema_even_after_crash(
    spark, built, warehouse
):
    def make_late_row(load_day: int, event_time: str, **overrides) -> dict:
        return make_train_row(
            event_time,
            **{
                "user_id": 777_777,
                "loaded_at": datetime(2015, 1, load_day),
                **overrides,
            },
        )

    existing_row = generate_edge_case_tables()["train_log"][0] | {
        "loaded_at": datetime(2015, 1, 1)
    }
    rows = [
        make_late_row(2, "2014-01-01 00:00:00", site_name=901, is_booking=1),
        make_late_row(
            1, "2014-09-09 09:00:00", site_name=903, srch_destination_id=777_777
        ),
        make_late_row(1, "junk", site_name=902),
        make_late_row(2, "other junk", site_name=902),
        make_late_row(
            2, "2014-09-09 09:00:00", site_name=903, srch_destination_id=777_777
        ),
        existing_row,
        make_late_row(3, "2014-09-09 08:59:00", site_name=903, channel=4),
    ]
    deliveries = create_df(spark, rows, schema.DELIVERIES)
    with pytest.raises(SimulatedCrash), stop_at_commit("/fct_event/"):
        extend_core_layer(deliveries.filter("day(loaded_at) = 1"), warehouse)
    with pytest.raises(WarehouseError, match="did not finish"):
        build_main_marts(warehouse)
    assert extend_core_layer(deliveries, warehouse).passed
    paths_after_load = list_relative_paths(warehouse.path(CORE))
    assert (
        extend_core_layer(deliveries, warehouse).passed
        and list_relative_paths(warehouse.path(CORE)) == paths_after_load
    )

    def get_added_rows(name: str):
        return warehouse.read(CORE, name).exceptAll(built.read(CORE, name))

    event_count, platform_count = (
        built.read(CORE, name).count() for name in ("fct_event", "dim_platform")
    )
    assert to_sorted_tuples(get_added_rows("dim_platform")) == [
        (platform_count + 1, 902, 3),
        (platform_count + 2, 903, 3),
        (platform_count + 3, 901, 3),
    ]
    assert to_sorted_tuples(
        get_added_rows("fct_event"), "event_id", "event_date_key", "platform_id"
    ) == [
        (event_count + 1, 20140909, platform_count + 2),
        (event_count + 2, None, platform_count + 1),
        (event_count + 3, 20140101, platform_count + 3),
        (event_count + 4, 20140909, platform_count + 2),
    ]
    assert to_sorted_tuples(get_added_rows("fct_booking"), "booking_id") == [
        (event_count + 3,)
    ]
    assert (
        to_sorted_tuples(get_added_rows("dim_user"))
        == to_sorted_tuples(get_added_rows("dim_destination"), "destination_id")
        == [(777_777,)]
    )
    assert spark.table("core_fct_event").count() == event_count + 4
    with pytest.raises(StaleInputError):
        build_supplementary_marts(warehouse)

    assert build_main_marts(warehouse).passed
    out_of_order = warehouse.read(CORE, "fct_session").filter(
        "user_id = 777777 AND row_count = 2"
    )
    assert to_sorted_tuples(out_of_order, "first_channel", "last_channel") == [(4, 9)]


def test_supplementary_job_modifies_only_its_own_tables(warehouse):
    paths_before = list_relative_paths(warehouse.root)
    build_supplementary_marts(warehouse)
    assert {
        path.parts[1] for path in list_relative_paths(warehouse.root) ^ paths_before
    } == {*EXTRA_MARTS, "build_extra_marts_manifest"}


def test_jobs_fail_before_writing_and_report_missing_inputs(spark, tmp_path):
    target = Warehouse(spark, str(tmp_path / "target"))
    only_train = RawTables(
        spark, write_raw_tables(tmp_path / "raw", train_log=[make_train_row()])
    )
    with pytest.raises(MissingInputError, match="train_log, test_log, destinations"):
        build_core_layer(RawTables(spark, str(tmp_path)), target)
    with pytest.raises(MissingInputError, match="empty: test_log"):
        build_core_layer(only_train, target)
    with pytest.raises(MissingInputError, match="core.fct_event.*core.dim_date"):
        build_main_marts(target)
    with pytest.raises(MissingInputError, match="marts.mart_user_360"):
        build_supplementary_marts(target)
    with pytest.raises(StageFailedError, match="stage build_core failed"):
        build_for_dashboard(only_train, target)
    pq.write_table(pa.table({"id": [1]}), f"{only_train.folder}/test_log.parquet")
    with pytest.raises(MissingInputError, match="test_log.date_time"):
        build_core_layer(only_train, target)
    assert not Path(target.root).exists()


def test_integrity_checks_detect_missing_dimension_row_and_duplicate_fact_row(built):
    tables = {name: built.read(CORE, name) for name in TABLE_KEYS[CORE]}
    fact = tables["fct_event"]
    tables["dim_user"] = tables["dim_user"].filter("user_id <> 1")
    tables["fct_event"] = fact.union(fact.filter("user_id = 2").limit(1))
    failed_checks = check_fact_integrity(tables, fact).filter("NOT passed")
    assert to_sorted_tuples(failed_checks, "check_name", "violations") == [
        ("fanout", 1),
        ("user_id", fact.filter("user_id = 1").count()),
    ]


def test_session_checks_detect_each_violation_type(built):
    events = read_core_events(built)
    mapping = built.read(CORE, "event_session_map")
    sessions = built.read(CORE, "fct_session")
    is_sample_event = F.col("event_id") == mapping.first().event_id

    def get_violations(mapping_df, sessions_df) -> set[str]:
        report = check_sessions(events, mapping_df, sessions_df).first()
        assert not report.passed
        return {name for name in VIOLATION_COLUMNS if report[name]}

    assert get_violations(mapping.filter(~is_sample_event), sessions) == set()
    invalid_rows = mapping.filter(is_sample_event).union(
        mapping.filter(is_sample_event).withColumn("event_id", F.lit(-1))
    )
    assert get_violations(
        mapping.union(invalid_rows).withColumn("session_id", F.lit("shared")), sessions
    ) == set(VIOLATION_COLUMNS[:3])
    negative_duration_sessions = sessions.withColumns(
        {
            "session_end_ts": F.expr("session_start_ts - INTERVAL 1 SECOND"),
            "session_duration_seconds": F.lit(-1),
        }
    )
    assert get_violations(mapping, sessions.union(negative_duration_sessions)) == set(
        VIOLATION_COLUMNS[3:]
    )


def test_session_checks_scan_mapping_once_and_count_each_violation(built, capsys):
    mapping = built.read(CORE, "event_session_map")
    sessions = built.read(CORE, "fct_session")
    check_sessions(read_core_events(built), mapping, sessions).explain("formatted")
    assert capsys.readouterr().out.count("/event_session_map/") == 1

    sample_row = mapping.filter(F.col("event_id") == mapping.first().event_id)
    null_id_row = sample_row.withColumn("event_id", F.lit(None))
    for invalid_row in (
        sample_row,
        sample_row,
        sample_row.withColumn("session_rule_version", F.lit(None)),
        null_id_row,
        null_id_row,
    ):
        mapping = mapping.union(invalid_row)
    report = check_sessions(read_core_events(built), mapping, sessions).first()
    assert (
        report.map_rows - report.eligible_events,
        *(report[name] for name in VIOLATION_COLUMNS[:3]),
    ) == (5, 2, 2, 0)


def test_validation_reports_every_violation_in_csv_export(spark, built, tmp_path):
    marts = {name: built.read(MART, name) for name in MARTS}
    del marts["mart_origin_destination"]
    marts |= {
        "mart_trip_profile": marts["mart_trip_profile"].drop("party_segment"),
        "mart_booking_frequency": marts["mart_booking_frequency"].union(
            marts["mart_booking_frequency"].limit(1)
        ),
        "mart_session_daily": marts["mart_session_daily"]
        .limit(1)
        .withColumns(
            {
                "sessions": F.lit(-1),
                "session_booking_rate": F.lit(1.5),
                "multi_destination_session_share": F.lit(-0.1),
            }
        ),
    }
    for name, mart in marts.items():
        mart.write.csv(str(tmp_path / "export" / f"{name}.csv"), header=True)
    full_registry = registry(
        spark, dict.fromkeys(MARTS) | {"mart_user_360": ["sum__revenue"]}
    )
    report = validate_folder(
        Warehouse(spark, str(tmp_path)), full_registry, str(tmp_path / "export")
    )

    tables = {row["mart_name"]: row for row in report.content["tables"]}
    assert tables["mart_product_daily"]["passed"] and tables["mart_user_360"]["passed"]
    assert tables["mart_origin_destination"]["problem"] == "mart is missing"
    assert (
        tables["mart_trip_profile"]["problem"] == "columns are missing: party_segment"
    )
    assert tables["mart_booking_frequency"]["duplicate_grain_groups"] == 1
    expected_violations = {
        "bad_rate_values": 2,
        "negative_count_values": 1,
        "constraint_violations": 1,
    }
    assert expected_violations.items() <= tables["mart_session_daily"].items()
    assert {
        row["check_name"]
        for row in report.content["reconciliation"]
        if not row["passed"]
    } == {
        "product_vs_origin_row_events",
        "product_vs_origin_bookings",
        "user360_vs_booking_frequency_users",
    }
    assert not report.passed and any(
        "sum__revenue" in failure for failure in report.failures
    )


def test_dashboard_marts_must_be_non_empty_and_reconcile(built):
    marts = {name: built.read(MART, name) for name in DASHBOARD_MARTS}
    marts["mart_session_daily"] = marts["mart_session_daily"].limit(0)
    calendar = marts["mart_travel_calendar_daily"]
    marts["mart_travel_calendar_daily"] = calendar.withColumn(
        "weighted_events_on_date", F.lit(0)
    )
    passed_marts = to_sorted_tuples(
        check_dashboard_marts(marts).filter("passed"), "mart_name"
    )
    assert passed_marts == [
        ("mart_product_daily",),
        ("mart_retention_cohort",),
        ("mart_trip_profile",),
    ]


def test_publish_casts_columns_replaces_metrics_and_rejects_invalid_names(
    spark, warehouse
):
    calendar_mart = "mart_travel_calendar_daily"
    cohort_mart = "mart_retention_cohort"
    publish(
        warehouse,
        registry(
            spark, {calendar_mart: ["sum__outdated"], cohort_mart: ["sum__bookings"]}
        ),
    )
    # The last mart name simulates a path traversal and SQL injection attempt.
    metrics_by_mart = {
        calendar_mart: ["sum__year", "sum__year", "nonsense", None],
        "mart_user_360": None,
        "../x; DROP": ["sum__a"],
    }
    report = publish(warehouse, registry(spark, metrics_by_mart))

    day_count, user_count = (
        warehouse.read(MART, name).count() for name in (calendar_mart, "mart_user_360")
    )
    assert to_sorted_tuples(
        report.section("tables"),
        "mart_name",
        "status",
        "row_count",
        "column_count",
        "metric_count",
    ) == [
        ("../x; DROP", "refused", None, None, None),
        (calendar_mart, "published", day_count, 14, 2),
        ("mart_user_360", "published", user_count, 26, 0),
    ]
    assert len(report.failures) == 1
    assert {dtype for _, dtype in warehouse.read(SERVING, calendar_mart).dtypes} == {
        "bigint",
        "double",
        "date",
        "string",
    }
    assert to_sorted_tuples(
        warehouse.read(SERVING, METRIC_DEFINITIONS), "mart_name", "metric"
    ) == [
        (cohort_mart, "sum__bookings"),
        (calendar_mart, "nonsense"),
        (calendar_mart, "sum__year"),
    ]


def test_nothing_is_published_for_dry_run_or_missing_mart(spark, warehouse, tmp_path):
    registry_df = registry(spark, {"mart_product_daily": ["sum__bookings"]})
    assert to_sorted_tuples(
        publish(warehouse, registry_df, dry_run=True).summary(),
        "status",
        "metric_count",
    ) == [("planned", 1)]
    assert not Path(warehouse.path(SERVING)).exists()
    assert to_sorted_tuples(
        publish(Warehouse(spark, str(tmp_path / "new")), registry_df).summary(),
        "status",
    ) == [("refused",)]


def test_release_publishes_only_when_all_checks_pass(spark, tmp_path):
    train = [
        make_train_row(
            user_id=i % 9, is_booking=i % 2, orig_destination_distance=i + 0.5
        )
        for i in range(40)
    ]
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    build_core_layer(
        RawTables(
            spark,
            write_raw_tables(tmp_path, train_log=train, test_log=[make_test_row(1)]),
        ),
        warehouse,
    )

    successful_release = release(warehouse, registry(spark, dict.fromkeys(MARTS)))
    assert successful_release.passed and not warehouse.missing(SERVING, MARTS)
    serving_paths = list_relative_paths(warehouse.path(SERVING))
    core_paths = list_relative_paths(warehouse.path(CORE))

    failed_release = release(
        warehouse,
        registry(spark, dict.fromkeys(MARTS) | {"mart_user_360": ["median__sessions"]}),
    )
    assert to_sorted_tuples(
        failed_release.summary(), "stage_no", "status", "failures"
    ) == [
        (1, "ok", 0),
        (2, "ok", 0),
        (3, "failed", 1),
        (4, "skipped", None),
    ]
    assert (
        "validate_marts" in failed_release.failures[0]
        and "median__sessions" in failed_release.failures[0]
    )
    assert list_relative_paths(warehouse.path(SERVING)) == serving_paths

    assert (
        Manifest.read(warehouse, "build_analytics").content["session_action"]
        == "reused"
    )
    assert list_relative_paths(warehouse.path(CORE)) == core_paths
    next(Path(warehouse.path(CORE, "fct_session")).rglob("*.parquet")).unlink()
    assert build_main_marts(warehouse).content["session_action"] == "built"


def test_session_buckets_are_reused_unless_corrupt_or_stale(spark, warehouse):
    def get_latest_version_dir() -> Path:
        return max(Path(warehouse.path(CORE, "session_buckets")).glob("v*"))

    assert ensure_session_buckets(warehouse) == "built"
    buckets_df = spark.read.parquet(str(get_latest_version_dir()))
    assert len(list(get_latest_version_dir().glob("bucket=*"))) == 32
    assert (
        buckets_df.select("user_id", "bucket").distinct().count()
        == buckets_df.select("user_id").distinct().count()
    )
    assert (
        buckets_df.select("user_id", "session_no").distinct().count()
        == warehouse.read(CORE, "fct_session").count()
    )

    paths_before = list_relative_paths(warehouse.root)
    assert (
        ensure_session_buckets(warehouse) == "reused"
        and list_relative_paths(warehouse.root) == paths_before
    )
    for file_pattern in ("bucket=*/*.parquet", "_signature.json"):
        next(get_latest_version_dir().glob(file_pattern)).unlink()
        assert ensure_session_buckets(warehouse) == "built"
    warehouse.write(CORE, "fct_event", warehouse.read(CORE, "fct_event"))
    assert ensure_session_buckets(warehouse) == "built"
