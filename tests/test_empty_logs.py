"""On empty input, queries return their columns and reports keep their fixed rows with zero counts."""

import pyarrow as pa
import pytest

from staymart.queries import QUERIES
from tests.support import run_queries

QUERIES_REJECTING_EMPTY_LOGS = {
    "build_analytics",
    "build_core",
    "build_dashboard_layer",
    "build_extra_marts",
    "core_build_manifest",
    "core_data_dictionary",
    "extend_star_schema",
    "release_marts",
    "warehouse_lineage",
}
EXPECTED_ROW_COUNTS = {
    "core_dimensions": 24,
    "core_integrity_checks": 12,
    "distance_summary": 1,
    "eda_column_profile": 24,
    "eda_date_quality": 1,
    "eda_destination_coverage": 1,
    "eda_lead_stay_quantiles": 1,
    "eda_session_summary": 4,
    "eda_user_frequency": 1,
    "eda_volume": 1,
    "kpi_snapshot": 1,
    "mapping_stability": 7,
    "profile_marts": 184,
    "reconcile_marts": 12,
    "repeat_bookers": 1,
    "rerun_compare": 12,
    "row_accounting": 2,
    "session_checks": 1,
    "session_sensitivity": 4,
    "validate_marts": 14,
    "validate_registry": 14,
}
# Expected values for the integer columns that are not all zero.
EXPECTED_VALUE_OVERRIDES = {
    ("core_dimensions", "member_id"): set(range(24)),
    **{("core_dimensions", f"value_{i}"): {None} for i in range(1, 5)},
    ("core_integrity_checks", "reference_rows"): {0, 24},
    ("eda_session_summary", "gap_minutes"): {15, 30, 60, 120},
    ("profile_marts", "distinct_count"): {0, None},
    ("session_checks", "max_duration_seconds"): {None},
    ("session_sensitivity", "gap_minutes"): {15, 30, 60, 120},
}


@pytest.fixture(scope="module")
def empty_results(request, empty_dir):
    return run_queries(request, empty_dir)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - QUERIES_REJECTING_EMPTY_LOGS))
def test_query_on_empty_tables(empty_results, name):
    result = empty_results[name].result()
    assert result.num_rows == EXPECTED_ROW_COUNTS.get(name, 0)
    for field in result.schema:
        if result.num_rows and pa.types.is_integer(field.type):
            assert set(result[field.name].to_pylist()) == EXPECTED_VALUE_OVERRIDES.get(
                (name, field.name), {0}
            ), field.name
