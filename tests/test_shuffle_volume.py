"""Tests that warehouse jobs keep the intermediate data passed between stages small."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from staymart import schema
from staymart.core import distance, staging
from staymart.operators.quantiles import Quantile, exact_quantiles
from staymart.plans.mart_layer import build_marts_only
from staymart.sessions.sensitivity import compare_gaps
from staymart.sources.raw import RawTables
from staymart.sources.scratch import ScratchFolder
from staymart.sources.warehouse import Warehouse
from tests.support import create_df, make_test_row, to_sorted_tuples


@pytest.fixture
def written(monkeypatch) -> list:
    """Capture the intermediate tables materialized during the test."""
    tables, original_hold = [], ScratchFolder.hold

    def hold_spy(folder, *args):
        table = original_hold(folder, *args)
        tables.append(table)
        return table

    monkeypatch.setattr(ScratchFolder, "hold", hold_spy)
    return tables


def test_session_size_histograms_are_built_separately_per_metric(spark, written):
    # 400 sessions of two events: every combination of 20 weights and 20 durations.
    events = spark.range(800).selectExpr(
        "id div 2 AS user_id",
        "TIMESTAMP_NTZ '2014-01-01 00:00:00' + make_dt_interval(0, 0, 0, id % 2 * (id div 40)) AS event_ts",
        "id div 2 % 20 AS cnt",
        "0L AS is_booking",
        "1L AS destination_id",
    )
    report = compare_gaps(events, [30])
    assert to_sorted_tuples(
        report, "sessions", "active_users", "median_session_duration_seconds"
    ) == [(400, 400, 9.5)]
    assert sum(table.count() for table in written) == 1 + 20 + 20


def test_holdout_events_are_looked_up_once_for_all_error_metrics(spark, odd_dir):
    with patch.object(
        distance, "known_distances", wraps=distance.known_distances
    ) as known_distances_spy:
        build_marts_only(
            RawTables(spark, odd_dir),
            Warehouse.scratch(spark),
            ["mart_distance_quality"],
        )
    assert (
        sum("event_id" in call.args[2:] for call in known_distances_spy.call_args_list)
        == 1
    )


def test_skewed_group_ranks_only_values_near_requested_quantiles(
    spark, as_on_a_cluster, written
):
    non_finite_cases = "CASE id WHEN 0 THEN double('-inf') WHEN 19999 THEN double('inf') WHEN 20000 THEN double('nan')"
    df = spark.range(20_001).selectExpr(
        "bigint(NULL) AS key",
        f"{non_finite_cases} ELSE id - 5000 END AS value",
        "1 AS weight",
    )
    quantiles = {
        name: Quantile(fraction, "weight")
        for name, fraction in {"a": 0.125, "b": 0.25, "c": 33 / 64}.items()
    }
    result = exact_quantiles(
        df, ["key"], "value", quantiles, F.count("*").alias("rows")
    )
    assert to_sorted_tuples(result) == [(None, 20_001, 20_001, -2500, 0, 5312.5)]
    assert max(table.count() for table in written) < 2000


def test_search_deduplication_ranks_only_duplicate_candidates(spark, written):
    searches = [
        make_test_row(row_id, user_id=user_id)
        for row_id, user_id in enumerate((7, 8, 7, 9))
    ]
    numbered = staging.assign_row_ids(
        create_df(spark, []), create_df(spark, searches, schema.TEST)
    )
    columns = ("source_row_id", "duplicate_rank", "duplicate_group_size")
    assert to_sorted_tuples(numbered, *columns) == [
        (0, 1, 2),
        (1, 1, 1),
        (2, 2, 2),
        (3, 1, 1),
    ]
    ranked = next(table for table in written if "copies" in table.columns)
    assert to_sorted_tuples(ranked, "id") == [(0,), (2,)]
