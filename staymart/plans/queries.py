"""Queries that run each batch job on a folder of raw tables in a scratch warehouse and return its report."""

from pyspark.sql import DataFrame, SparkSession

from staymart.marts.catalog import MARTS
from staymart.marts.customers import PROFILE_INPUTS
from staymart.plans.core_layer import build_core_layer, extract_manifest_metrics
from staymart.plans.dictionary import document_warehouse, write_dictionary
from staymart.plans.extend import LATE_EVENTS_TABLE, extend_core_layer
from staymart.plans.manifest import Manifest
from staymart.plans.mart_layer import (
    EVENT_TABLES,
    build_main_marts,
    build_marts_only,
    build_supplementary_marts,
    bucket_by_user,
    read_core_events,
    write_marts,
)
from staymart.plans.publish import publish
from staymart.plans.release import build_for_dashboard, release
from staymart.plans.validate import validate_folder
from staymart.sessions.rule import session_totals
from staymart.sources.raw import RawTables
from staymart.sources.scratch import ScratchFolder
from staymart.sources.warehouse import CORE, STAGING, Warehouse
from staymart.validation.marts import VIOLATION_COLUMNS, build_column_catalogue
from staymart.validation.reconcile import RECONCILED_MARTS, reconcile
from staymart.validation.registry import (
    check_registry,
    evaluate_metrics,
    build_grouped_series,
)


def _create_scratch_environment(
    spark: SparkSession, data_dir: str
) -> tuple[RawTables, Warehouse]:
    return RawTables(spark, data_dir), Warehouse.scratch(spark)


def build_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staging layer and the star schema; report each table's size and key checks."""
    return build_core_layer(*_create_scratch_environment(spark, data_dir)).section(
        "tables"
    )


def core_build_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the core layer and return the counts, checks, settings and holdout errors from its manifest."""
    raw, warehouse = _create_scratch_environment(spark, data_dir)
    build_core_layer(raw, warehouse)
    return extract_manifest_metrics(Manifest.read(warehouse, "build_core"))


def extend_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load late-arriving events into a fresh core layer and return the new fact rows."""
    raw, warehouse = _create_scratch_environment(spark, data_dir)
    build_core_layer(raw, warehouse)
    extend_core_layer(raw.deliveries, warehouse)
    late_events = warehouse.read(STAGING, LATE_EVENTS_TABLE).select(
        "event_id", "loaded_at"
    )
    return late_events.join(warehouse.read(CORE, "fct_event"), "event_id").select(
        *late_events.columns,
        "event_ts",
        "event_date_key",
        "checkin_date_key",
        "checkout_date_key",
        "user_id",
        "user_location_id",
        "platform_id",
        "destination_id",
        "hotel_market_id",
        "hotel_cluster_id",
        "search_params_id",
        "is_booking",
        "cnt",
        "distance_filled",
        "distance_imputation_level",
    )


def build_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """On a fresh core layer, write sessions and the twelve main marts; report row counts and booking totals."""
    raw, warehouse = _create_scratch_environment(spark, data_dir)
    build_core_layer(raw, warehouse)
    return build_main_marts(warehouse).section("tables")


def build_extra_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the two supplementary marts from a fresh core layer and user mart; report their totals."""
    raw, warehouse = _create_scratch_environment(spark, data_dir)
    build_core_layer(raw, warehouse)
    core_events = read_core_events(warehouse)
    pinned_warehouse = warehouse.on_build_of(core=EVENT_TABLES)
    with ScratchFolder(spark) as folder:
        events = bucket_by_user(core_events, PROFILE_INPUTS, folder, core_events)
        write_marts(
            pinned_warehouse,
            ["mart_user_360"],
            events=events,
            sessions=session_totals(events),
        )
    return build_supplementary_marts(warehouse).section("tables").drop("grain")


def build_dashboard_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seven product dashboard marts from the raw logs and return their validation results."""
    return build_for_dashboard(*_create_scratch_environment(spark, data_dir)).section(
        "tables"
    )


def release_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts on a fresh core layer and publish them if validation passes; report each stage."""
    raw, warehouse = _create_scratch_environment(spark, data_dir)
    build_core_layer(raw, warehouse)
    return release(warehouse, raw.registry).section("stages").drop("details", "passed")


def validate_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all fourteen marts and validate their grain, value ranges and constraints."""
    raw, warehouse = _create_scratch_environment(spark, data_dir)
    build_marts_only(raw, warehouse)
    report = validate_folder(warehouse, raw.registry).section("tables")
    return report.select("mart_name", "row_count", *VIOLATION_COLUMNS, "passed")


def publish_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all marts, publish them twice to demonstrate idempotency, and return the second report."""
    raw, warehouse = _create_scratch_environment(spark, data_dir)
    build_marts_only(raw, warehouse)
    publish(warehouse, raw.registry)
    return publish(warehouse, raw.registry).section("tables").drop("passed")


def reconcile_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row, booking and user totals across marts of different grain."""
    return reconcile(
        spark,
        build_marts_only(
            *_create_scratch_environment(spark, data_dir), RECONCILED_MARTS
        ),
    )


def validate_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the manually maintained registry against the mart schemas."""
    raw, warehouse = _create_scratch_environment(spark, data_dir)
    return check_registry(raw.registry, build_marts_only(raw, warehouse))


def registry_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every registered metric on its mart, both overall and grouped by the time column."""
    raw, warehouse = _create_scratch_environment(spark, data_dir)
    return evaluate_metrics(raw.registry, build_marts_only(raw, warehouse))


def registry_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build time series for every registered metric, one per value of each non-time key column of its mart."""
    raw, warehouse = _create_scratch_environment(spark, data_dir)
    composite_key_marts = [name for name, mart in MARTS.items() if len(mart.grain) > 1]
    return build_grouped_series(
        raw.registry, build_marts_only(raw, warehouse, composite_key_marts)
    )


def profile_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a CSV profile with the type, null count, distinct count and grain role of every mart column."""
    raw, warehouse = _create_scratch_environment(spark, data_dir)
    return warehouse.report("mart_profile", "csv").replace(
        build_column_catalogue(build_marts_only(raw, warehouse))
    )


def core_data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a CSV data dictionary (tables, columns, types, keys and sizes) for fresh staging and core layers."""
    raw, warehouse = _create_scratch_environment(spark, data_dir)
    build_core_layer(raw, warehouse)
    return write_dictionary(warehouse)


def warehouse_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full warehouse and return each table's grain, purpose and upstream tables."""
    raw, warehouse = _create_scratch_environment(spark, data_dir)
    build_core_layer(raw, warehouse)
    build_main_marts(warehouse)
    build_supplementary_marts(warehouse)
    return document_warehouse(raw, warehouse).drop("location")
