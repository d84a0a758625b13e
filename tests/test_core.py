"""Tests for staging, events, distance imputation and sessionization on small, hand-checkable inputs."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from staymart import schema
from staymart.core import distance, staging
from staymart.core.events import (
    build_deduplicated_events,
    eligible_events,
    build_events_with_ids,
)
from staymart.core.hierarchy import compare_hierarchies, get_selected_hierarchy
from staymart.queries import QUERIES
from staymart.sessions.intent import split_by_intent
from tests.odd_data import generate_edge_case_tables
from tests.support import (
    assert_same_table,
    create_df,
    make_test_row,
    make_train_row,
    to_sorted_tuples,
    write_raw_tables,
)


def create_log_dfs(spark, train_rows, test_rows=()):
    return create_df(spark, train_rows), create_df(spark, test_rows, schema.TEST)


def test_unparseable_timestamps_are_duplicates_but_keep_row_id_order(spark):
    train_rows = [
        make_train_row(None),
        make_train_row("unknown"),
        make_train_row(),
        make_train_row(""),
        make_train_row(""),
        make_train_row(),
    ]
    staged_df = staging.stage_interactions(
        staging.assign_row_ids(
            *create_log_dfs(spark, train_rows, [make_test_row(9), make_test_row(4)])
        )
    )
    assert to_sorted_tuples(
        staged_df,
        "source_dataset",
        "source_row_id",
        "duplicate_rank",
        "duplicate_group_size",
    ) == [
        ("test", 4, 1, 2),
        ("test", 9, 2, 2),
        ("train", 1, 1, 4),
        ("train", 2, 2, 4),
        ("train", 3, 1, 2),
        ("train", 4, 2, 2),
        ("train", 5, 3, 4),
        ("train", 6, 4, 4),
    ]


def test_nulls_sort_last_except_for_distance(spark):
    train_rows = [
        make_train_row(site_name=None, cnt=3),
        make_train_row(cnt=2),
        make_train_row(orig_destination_distance=None, cnt=1),
    ]
    events_df = build_events_with_ids(
        *create_log_dfs(spark, train_rows, [make_test_row(50)])
    )
    assert to_sorted_tuples(events_df, "event_id", "source_row_id", "cnt") == [
        (1, 50, None),
        (2, 1, 1),
        (3, 2, 2),
        (4, 3, 3),
    ]


def test_event_fact_is_independent_of_input_order(spark, odd_dir, tmp_path):
    reversed_dir = write_raw_tables(
        tmp_path,
        **{name: rows[::-1] for name, rows in generate_edge_case_tables().items()},
    )
    assert_same_table(
        QUERIES["fct_event"](spark, reversed_dir), QUERIES["fct_event"](spark, odd_dir)
    )


def test_imputes_distance_from_first_level_with_min_support(spark):
    observed_rows = [
        make_train_row(orig_destination_distance=value)
        for value in (10.0, 20.0, 30.0, 40.0, 1000.0)
    ]
    observed_rows += [
        make_train_row(user_location_city=2, orig_destination_distance=50.0)
    ] * 9
    null_distance_rows = [
        make_train_row(orig_destination_distance=None, user_id=user_id, **overrides)
        for user_id, overrides in enumerate(
            [
                {},
                {"srch_destination_id": None},
                {"user_location_city": 2},
                {"user_location_city": None, "srch_destination_id": 1},
                {"user_location_city": 2, "user_location_region": None},
            ]
        )
    ]
    events_df = build_deduplicated_events(
        *create_log_dfs(spark, observed_rows + null_distance_rows)
    )
    imputed_df = distance.impute_missing_distances(
        events_df, distance.compute_group_medians(events_df)
    ).filter("distance_was_missing")
    assert to_sorted_tuples(
        imputed_df,
        "user_id",
        "distance_imputation_level",
        "distance_filled",
        "distance_imputation_support",
    ) == [
        (0, "city_destination", 30.0, 5),
        (1, "city_market", 30.0, 5),
        (2, "region_destination", 35.0, 6),
        (3, "region_market", 35.0, 6),
        (4, None, None, None),
    ]


def test_hierarchy_selects_only_predictive_levels_and_reports_accurate_metrics(spark):
    # The distance depends on city and market alone, so only that level can estimate it.
    rng = random.Random(4)
    city_market_pairs = [(rng.randrange(12), rng.randrange(5)) for _ in range(1500)]
    train_rows = [
        make_train_row(
            f"2014-03-10 12:{rng.randrange(60):02d}:00",
            user_location_city=city,
            hotel_market=market,
            orig_destination_distance=500 * (1 + (7 * city + 5 * market) % 11)
            + rng.random(),
        )
        for city, market in city_market_pairs
    ]
    events_df = build_events_with_ids(*create_log_dfs(spark, train_rows))
    report_df = compare_hierarchies(events_df)
    levels, min_support = get_selected_hierarchy(report_df)
    assert [level.name for level in levels] == ["city_market"]

    masked_df = events_df.withColumns(
        {
            "truth": F.col("distance_raw"),
            "distance_raw": F.expr(
                f"if({distance.HOLDOUT_PREDICATE}, NULL, distance_raw)"
            ),
        }
    )
    imputed_df = distance.impute_missing_distances(
        masked_df,
        distance.compute_group_medians(masked_df, levels),
        levels,
        min_support,
    )
    measured_metrics_df = imputed_df.filter("distance_was_missing").selectExpr(
        "100 * avg(int(distance_is_imputed))", "avg(abs(distance_filled - truth))"
    )
    reported_metrics_df = report_df.filter("is_selected").select(
        "hierarchy_coverage_pct", "hierarchy_mae"
    )
    assert tuple(reported_metrics_df.first()) == pytest.approx(
        tuple(measured_metrics_df.first())
    )


def test_hierarchy_excludes_country_levels_on_realistic_logs(spark, data_dir):
    levels, _ = get_selected_hierarchy(
        QUERIES["select_imputation_hierarchy"](spark, data_dir)
    )
    assert set(levels) == set(distance.APPLIED_LEVELS)


def test_session_is_not_split_by_exact_thirty_minute_gap_or_midnight(spark, tmp_path):
    train_rows = [
        make_train_row("2014-03-10 23:45:00", channel=None),
        make_train_row(
            "2014-03-11 00:15:00", channel=3, is_booking=1, is_package=1, cnt=None
        ),
        make_train_row("2014-03-11 00:45:01", channel=None),
    ]
    sessions_df = QUERIES["fct_session"](
        spark,
        write_raw_tables(tmp_path, train_log=train_rows, test_log=[make_test_row(1)]),
    )
    first_id, second_id = (
        hashlib.md5(f"gap_30m_v1|train|1|{event_id}".encode()).hexdigest()
        for event_id in (2, 4)
    )
    metric_columns = (
        "weighted_event_count",
        "time_to_first_booking_seconds",
        "first_channel",
    )
    assert to_sorted_tuples(
        sessions_df, "session_date_key", "session_id", *metric_columns
    ) == [
        (20140310, first_id, 1, 1800, 3),
        (20140311, second_id, 1, None, None),
    ]


def test_intents_split_only_on_non_null_changes(spark):
    searches = [
        {},
        {"srch_destination_id": None, "srch_ci": "2014-04-04"},
        {"srch_destination_id": 5},
        {"srch_destination_id": 5, "srch_co": "2014-04-20", "srch_adults_cnt": 1},
    ]
    times = ("12:00", "12:30", "13:00", "13:30")
    train_rows = [
        make_train_row(f"2014-03-10 {time}:00", **search)
        for time, search in zip(times, searches)
    ]
    events_df = eligible_events(create_df(spark, train_rows))
    assert to_sorted_tuples(
        split_by_intent(events_df), "intent_no", "opened_by", "row_count"
    ) == [
        (1, "session_start", 2),
        (2, "destination", 1),
        (3, "stay+travellers", 1),
    ]
    assert to_sorted_tuples(
        split_by_intent(events_df, tolerated_changes=1), "intent_no", "row_count"
    ) == [(1, 3), (2, 1)]
