"""Multi-stage jobs that stop at the first failed stage."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.errors import StageFailedError
from staymart.functions.measures import added_up
from staymart.operators.frames import union_with_label, literal_table
from staymart.plans.core_layer import build_core_layer
from staymart.plans.manifest import Manifest
from staymart.plans.mart_layer import build_main_marts, build_supplementary_marts
from staymart.plans.publish import publish
from staymart.plans.validate import validate_folder
from staymart.sources.raw import RawTables
from staymart.sources.warehouse import MART, Warehouse
from staymart.validation.marts import check_marts

# Product dashboard marts, mapped to their row, weighted event and booking count columns (None if not reconciled).
_EVENT_TOTALS = ("row_events", "weighted_events", "bookings")
DASHBOARD_MARTS = {
    "mart_product_daily": _EVENT_TOTALS,
    "mart_session_daily": None,
    "mart_channel_platform": _EVENT_TOTALS,
    "mart_trip_profile": None,
    "mart_retention_cohort": None,
    "mart_travel_calendar_daily": (
        "events_on_date",
        "weighted_events_on_date",
        "bookings_made_on_date",
    ),
    "mart_destination_performance": _EVENT_TOTALS,
}
_TOTAL_COLUMNS = ("total_rows", "total_weighted", "total_bookings")
_STAGE_RESULT_SCHEMA = (
    "stage_no int, stage string, status string, table_count bigint, row_count bigint, failures bigint,"
    " details string, passed boolean"
)


class _Outcome(NamedTuple):
    """Result of a release stage. Metrics are None for a skipped stage."""

    stage_no: int
    stage: str
    status: str
    table_count: int | None = None
    row_count: int | None = None
    failures: int | None = None
    details: str | None = None
    passed: bool | None = None

    @classmethod
    def of(cls, stage_no: int, stage: str, manifest: Manifest) -> "_Outcome":
        tables = manifest.content["tables"]
        return cls(
            stage_no,
            stage,
            status="ok" if manifest.passed else "failed",
            table_count=len(tables),
            row_count=sum(table["row_count"] or 0 for table in tables),
            failures=len(manifest.failures),
            details="\n".join(manifest.failures),
            passed=manifest.passed,
        )


def _run_stage(stage: str, job: Callable[[], Manifest]) -> Manifest:
    try:
        return job()
    except Exception as error:
        raise StageFailedError(stage, [str(error)]) from error


def release(warehouse: Warehouse, registry: DataFrame) -> Manifest:
    """Rebuild all marts from the core layer, validate them, and publish them only if every check passes."""
    stages = {
        "build_analytics": lambda: build_main_marts(warehouse),
        "build_extra_marts": lambda: build_supplementary_marts(warehouse),
        "validate_marts": lambda: validate_folder(warehouse, registry),
        "publish_marts": lambda: publish(warehouse, registry),
    }
    outcomes: list[_Outcome] = []
    for stage_no, (stage, job) in enumerate(stages.items(), start=1):
        if all(outcome.passed for outcome in outcomes):
            outcomes.append(_Outcome.of(stage_no, stage, _run_stage(stage, job)))
        else:
            outcomes.append(_Outcome(stage_no, stage, "skipped"))
    report = literal_table(warehouse.spark, outcomes, _STAGE_RESULT_SCHEMA)
    return Manifest.write(warehouse, "release_marts", stages=report)


def build_for_dashboard(raw: RawTables, warehouse: Warehouse) -> Manifest:
    """Build the core layer and the main marts, then validate and reconcile the DASHBOARD_MARTS.

    A failed build raises `StageFailedError`. A failed validation is reported in the manifest.
    """
    builds = {
        "build_core": lambda: build_core_layer(raw, warehouse),
        "build_analytics": lambda: build_main_marts(warehouse),
    }
    for stage, job in builds.items():
        if failures := _run_stage(stage, job).failures:
            raise StageFailedError(stage, failures)
    marts = {name: warehouse.read(MART, name) for name in DASHBOARD_MARTS}
    return Manifest.write(
        warehouse, "build_dashboard_layer", tables=check_dashboard_marts(marts)
    )


def check_dashboard_marts(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Check that each mart is non-empty and has no violations, and that its totals, if any, match the product mart."""
    totals = {
        name: marts[name].agg(*map(added_up, columns)).toDF(*_TOTAL_COLUMNS)
        for name, columns in DASHBOARD_MARTS.items()
        if columns
    }
    expected = totals["mart_product_daily"]
    totals_match = F.col("total_rows").isNull() | (
        F.array(*_TOTAL_COLUMNS) == expected.select(F.array(*_TOTAL_COLUMNS)).scalar()
    )
    violation_count = F.expr(
        "null_grain_rows + duplicate_grain_rows + bad_rate_values + constraint_violations"
    )
    is_valid = (F.col("row_count") > 0) & (violation_count == 0)
    return (
        check_marts(expected.sparkSession, marts, DASHBOARD_MARTS)
        .join(union_with_label(totals, "mart_name"), "mart_name", "left")
        .select(
            "mart_name",
            "row_count",
            "null_grain_rows",
            "duplicate_grain_rows",
            "bad_rate_values",
            *_TOTAL_COLUMNS,
            (is_valid & totals_match).alias("passed"),
        )
    )
