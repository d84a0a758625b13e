"""Check that sketches and samples stay within their error bounds of the exact results."""

import math

import numpy as np
import pytest

from staymart.queries import QUERIES
from staymart.users.audience import audience_cube, trailing_audience
from staymart.users.sampling import sample_users
from tests.support import run_reference_sql, to_sorted_tuples


def assert_quantiles_within_tolerance(estimates, values, probabilities) -> None:
    """Assert that each estimate has a rank error of at most half a percentage point."""
    values = [float(value) for value in values if value is not None]
    for estimate, probability in zip(estimates, probabilities, strict=True):
        low, high = np.quantile(
            values, [probability - 0.005, probability + 0.005], method="inverted_cdf"
        )
        assert low <= estimate <= high


def assert_counts_within_tolerance(pairs: list[tuple[int, int]]) -> None:
    """Assert that at least 95% of (estimate, exact) pairs are within 5%, all are within 15%, and zeros are exact."""
    assert all(
        abs(estimate - exact) <= max(2 * bool(exact), 0.15 * exact)
        for estimate, exact in pairs
    )
    assert (
        np.mean(
            [abs(estimate - exact) <= max(2, 0.05 * exact) for estimate, exact in pairs]
        )
        >= 0.95
    )


def test_cnt_statistics_by_outcome(spark, folder):
    counts = dict(
        run_reference_sql(
            folder, "SELECT is_booking, list(cnt) FROM train_log GROUP BY is_booking"
        )
    )
    result = QUERIES["eda_cnt_by_outcome"](spark, folder).collect()
    assert len(result) == len(counts)
    for row in result:
        non_null = [count for count in counts[row.is_booking] if count is not None]
        expected = (
            len(counts[row.is_booking]),
            sum(non_null),
            np.mean(non_null),
            min(non_null),
            max(non_null),
        )
        assert row[1:6] == pytest.approx(expected)
        assert_quantiles_within_tolerance(row[6:], non_null, (0.5, 0.95, 0.99))


def test_lead_and_stay_quantiles(spark, folder):
    trips = run_reference_sql(
        folder,
        "SELECT checkin_date - event_date AS lead, checkout_date - checkin_date AS stay"
        " FROM dated_train_rows WHERE lead >= 0 AND stay >= 0",
    )
    row = QUERIES["eda_lead_stay_quantiles"](spark, folder).first()
    assert row.row_count == len(trips)
    for estimates, values in zip((row[1:5], row[5:]), zip(*trips)):
        assert_quantiles_within_tolerance(estimates, values, (0.1, 0.5, 0.9, 0.99))


def test_user_frequency(spark, folder):
    users = run_reference_sql(
        folder,
        """
        SELECT count(DISTINCT event_date), sum(weight), sum(booked_weight), count(DISTINCT srch_destination_id),
            count(srch_destination_id) FILTER (searched > 1), count(DISTINCT srch_destination_id) FILTER (booked > 0)
        FROM (
            SELECT *, sum(weight) OVER place AS searched, sum(booked_weight) OVER place AS booked
            FROM dated_train_rows WINDOW place AS (PARTITION BY user_id, srch_destination_id)
        )
        WHERE user_id IS NOT NULL GROUP BY user_id
        """,
    )
    days, events, bookings, destinations, repeated, booked = np.array(users).T
    row = QUERIES["eda_user_frequency"](spark, folder).first()
    expected = (
        len(users),
        sum(bookings > 0),
        sum(days == 1),
        100 * np.mean(repeated > 0),
        100 * np.mean(booked > 1),
    )
    assert row[:5] == pytest.approx(expected)
    for index, values in enumerate((days, events, bookings, destinations)):
        assert_quantiles_within_tolerance(
            row[5 + 2 * index : 7 + 2 * index], values, (0.5, 0.9)
        )


def test_raw_session_summary(spark, folder):
    expected = run_reference_sql(
        folder,
        """
        SELECT gap_minutes, count(*) AS sessions, count_if(bookings > 0) AS booking,
            count_if(bookings > 0 AND clicks = 0) AS clickless, 100 * booking / sessions,
            avg(if(places > 1, 100, 0)), 100 * clickless / booking, list(row_count), list(events), list(minutes)
        FROM raw_minute_sessions GROUP BY gap_minutes ORDER BY gap_minutes
        """,
    )
    for row, expected_row in zip(
        to_sorted_tuples(QUERIES["eda_session_summary"](spark, folder)),
        expected,
        strict=True,
    ):
        assert row[:7] == pytest.approx(expected_row[:7])
        for estimate, values in zip(row[7:], expected_row[7:], strict=True):
            assert_quantiles_within_tolerance([estimate], values, [0.5])


def test_distance_medians(spark, folder):
    groups = run_reference_sql(
        folder,
        "SELECT imputation_level, origin_id, target_id, observations, list(known) FROM distance_groups"
        " WHERE observations >= 5 GROUP BY ALL ORDER BY 1, 2, 3",
    )
    for row, group in zip(
        to_sorted_tuples(QUERIES["approx_distance_medians"](spark, folder)),
        groups,
        strict=True,
    ):
        assert row[:4] == group[:4]
        assert_quantiles_within_tolerance([row[4]], group[4], [0.5])


def test_sketches_stay_accurate_for_large_audiences(spark):
    # Each day has 5,000 new users, but only the first five days have bookings.
    events_df = spark.range(300_000).selectExpr(
        "id AS user_id",
        "date_add(DATE '2014-01-01', int(id div 5000)) AS event_date",
        "int(id < 25000) AS is_booking",
    )
    pairs = [
        (row.active_users, row.row_events)
        for row in audience_cube(events_df, ["event_date"]).collect()
    ]
    pairs += [
        (row.active_users, row.row_events)
        for row in trailing_audience(events_df, [7, 30]).collect()
    ]
    assert max(abs(estimate / exact - 1) for estimate, exact in pairs) < 0.03


def test_sampling_is_uniform_over_patterned_ids(spark):
    sample_df = sample_users(
        spark.range(200_000).selectExpr(
            "id * 1000000 AS user_id", "id div 50000 AS quarter"
        )
    )
    assert all(
        abs(count - 2500) <= math.sqrt(50_000)
        for _, count in sample_df.groupBy("quarter").count().collect()
    )
