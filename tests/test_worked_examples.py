"""Test marts, dashboard tables and user analyses on three synthetic event logs against hand-calculated values."""

from datetime import date, datetime

import pytest

from staymart.core.distance import LEVELS
from tests.support import (
    run_queries,
    make_train_row,
    to_sorted_tuples,
    write_raw_tables,
)

STAY_DATES = {"srch_ci": "2014-02-01", "srch_co": "2014-02-03"}
NULL_FIELDS = dict.fromkeys(
    ["cnt", "channel", "hotel_market", "orig_destination_distance"]
)
# User 1 has a duplicated click, books a package exactly 30 minutes later, and books again the next day. User 2's
# click has null and invalid fields. User 3 books without a click. The first row has a null user_id.
TWO_DAY_ROWS = [
    make_train_row("2014-01-31 08:00:00", **STAY_DATES, user_id=None),
    *[make_train_row("2014-01-31 10:00:00", **STAY_DATES, cnt=3)] * 2,
    make_train_row(
        "2014-01-31 10:30:00", **STAY_DATES, is_booking=1, is_package=1, is_mobile=1
    )
    | {"srch_destination_id": 801, "orig_destination_distance": 400.0},
    make_train_row(
        "2014-01-31 12:00:00",
        **NULL_FIELDS,
        user_id=2,
        srch_adults_cnt=0,
        srch_ci="soon",
        srch_co=None,
    ),
    make_train_row("2014-02-01 09:00:00", **STAY_DATES, is_booking=1, cnt=2),
    make_train_row("2014-02-01 09:00:00", **STAY_DATES, is_booking=1, cnt=2, user_id=3),
]
JAN, FEB = "2014-01", "2014-02"
JAN_1, JAN_31, FEB_1, FEB_2, FEB_3 = (
    date(2014, *day) for day in ((1, 1), (1, 31), (2, 1), (2, 2), (2, 3))
)
LEAD, NIGHTS, PARTY = TRIP = ("same_next_day", "2_3", "couple")
EXPECTED_TRIP_TOTALS = (4, 8, 3, 5, 3 / 4, 5 / 8)
EXPECTED_SERIES = {
    "bookings": (1, 2),
    "checkins_on_date": (0, 3, 0, 0),
    "checkouts_on_date": (0, 0, 0, 3),
    "conversion": (1 / 3, 1),
    "imputed_distance_share": (0, 0),
    "invalid_lead_time_share": (1 / 3, 0),
    "invalid_stay_share": (1 / 3, 0),
    "missing_distance_share": (1 / 3, 0),
    "quality_issue_share": (2 / 3, 0),
}
TWO_DAY_EXPECTED = {
    "mart_product_daily": [
        (
            20140131,
            2,
            3,
            4,
            1,
            1,
            1 / 3,
            1 / 4,
            1 / 2,
            2,
            1,
            2,
            1 / 3,
            1,
            1,
            1,
            2,
            250,
            0,
        ),
        (20140201, 2, 2, 4, 2, 2, 1, 1, 1, 2, 1, 1, 0, 0, 0, 0, 2, 100, 0),
    ],
    "mart_data_quality_daily": [
        (20140131, 3, 4, 1 / 3, 0, 1 / 3, 1 / 3, 1 / 3, 2 / 3),
        (20140201, 2, 4, 0, 0, 0, 0, 0, 0),
    ],
    "mart_session_daily": [
        (20140131, 2, 2, 1, 1 / 2, 1, 3 / 2, 2, 900, 1800, 1 / 2, 2, 1),
        (20140201, 2, 2, 2, 1, 1, 1, 2, 0, 0, 0, 2, 1),
    ],
    "mart_travel_calendar_daily": [
        (20140131, JAN_31, 2014, 1, JAN, 3, 4, 1, 0, 0, 0, 0, None, None),
        (20140201, FEB_1, 2014, 2, FEB, 2, 4, 2, 3, 0, 4, 1, 2, 1 / 3),
        (20140202, FEB_2, 2014, 2, FEB, 0, 0, 0, 0, 0, 0, 0, None, None),
        (20140203, FEB_3, 2014, 2, FEB, 0, 0, 0, 0, 3, 0, 0, None, None),
    ],
    "mart_channel_platform": [
        (JAN, None, 1, 0, 1, 1, 0, 0, 0, None, 0, 0, None, None, None),
        (JAN, 9, 1, 0, 1, 1, 3, 0, 0, 0, 0, 0, None, 1, 2),
        (JAN, 9, 1, 1, 1, 1, 1, 1, 1, 1, 2, 2, 1, 1, 2),
        (FEB, 9, 1, 0, 2, 2, 4, 2, 1, 1, 2, 1, 0, 0, 2),
    ],
    "mart_destination_performance": [
        (
            JAN,
            800,
            None,
            1,
            1,
            0,
            0,
            0,
            0,
            None,
            None,
            0,
            None,
            None,
            None,
            False,
            False,
        ),
        (JAN, 800, 1, 1, 1, 3, 0, 0, 0, 0, None, 0, 100, 1, 2, False, False),
        (JAN, 801, 1, 1, 1, 1, 1, 1, 1, 1, 1, 2, 400, 1, 2, False, False),
        (FEB, 800, 1, 2, 2, 4, 2, 2, 1, 1, 0, 2, 100, 0, 2, False, False),
    ],
    "mart_origin_destination": [
        (JAN, 66, None, 1, 1, 0, 0, 0, 0, None, None, None, None),
        (JAN, 66, 50, 1, 2, 4, 1, 1 / 2, 2, 250, 1, 2, 1),
        (FEB, 66, 50, 2, 2, 4, 2, 1, 2, 100, 0, 2, 0),
    ],
    "mart_trip_profile": [
        (JAN, *TRIP, 1, 2, 4, 1, 1 / 2, 1 / 4, 1, 1 / 2, 2, 1, 1, 1),
        (FEB, *TRIP, 2, 2, 4, 2, 1, 1, 0, 0, 2, 2, 2, 1),
    ],
    "mart_package_profile": [
        (JAN, 0, *TRIP, 9, 0, 1, 1, 3, 0, 0, 0, 0, 0),
        (JAN, 1, *TRIP, 9, 1, 1, 1, 1, 1, 1, 1, 1, 2),
        (FEB, 0, *TRIP, 9, 0, 2, 2, 4, 2, 4, 1, 1, 2),
    ],
    "mart_user_360": [
        (1, JAN_31, FEB_1, 2, 2, 3, 6, 2, JAN_31, FEB_1, 3, 3 / 2, 1, 1 / 2)
        + (1 / 3, 2, 1, 2 / 3, 2, 200, 2, 2, 0, 1, 1, FEB_1),
        (2, JAN_31, JAN_31, 1, 1, 1, 0, 0, None, None, 0, None, 0, None)
        + (0, 1, 0, None, None, None, 1, 0, None, 0, 1, FEB_1),
        (
            3,
            FEB_1,
            FEB_1,
            1,
            1,
            1,
            2,
            1,
            FEB_1,
            FEB_1,
            1,
            1,
            0,
            0,
            0,
            1,
            1,
            0,
            2,
            100,
            1,
            1,
            0,
            1,
            1,
            FEB_1,
        ),
    ],
    "mart_retention_cohort": [
        (JAN_1, 0, 1, 1, 1, 1, 2),
        (JAN_1, 1, 1, 1, 1, 1, 1),
        (FEB_1, 0, 1, 1, 1, 1, 1),
    ],
    "mart_booking_frequency": [
        ("0", 0, 1, 1 / 3, 1, 1, 0, None),
        ("1", 1, 1, 1 / 3, 1, 1, 1, 0),
        ("2", 2, 1, 1 / 3, 2, 2, 3, 1 / 2),
    ],
    "mart_booking_frequency_exact": [(0, 1, 1 / 3), (1, 1, 1 / 3), (2, 1, 1 / 3)],
    "kpi_snapshot": [
        (
            JAN_31,
            FEB_1,
            5,
            8,
            3,
            3 / 5,
            5 / 8,
            3,
            2,
            2 / 3,
            2,
            4,
            3,
            3 / 4,
            1 / 5,
            1 / 3,
            1 / 3,
            2 / 5,
            1 / 5,
            0,
        )
    ],
    "dash_product_monthly": [
        (JAN, 2, 2, 3, 1, 1 / 3, 1 / 3, 1, 2, 1, 1 / 2),
        (FEB, 2, 2, 2, 2, 1, 0, 0, 2, 2, 1),
    ],
    "dash_daily_series": sorted(
        (day, metric, value)
        for metric in EXPECTED_SERIES
        for day, value in zip((JAN_31, FEB_1, FEB_2, FEB_3), EXPECTED_SERIES[metric])
    ),
    "dash_travel_seasonality": [
        ("month", JAN, 1, 1, 0, 0),
        ("month", FEB, 3, 2, 3, 1),
        ("weekday", "Friday", 1, 1, 0, 0),
        ("weekday", "Monday", 1, 0, 0, 0),
        ("weekday", "Saturday", 1, 2, 3, 3),
        ("weekday", "Sunday", 1, 0, 0, 0),
    ],
    "dash_channel_device": [
        ("channel", None, None, None, 1, 0, 0, 0, 0, None, 0),
        ("channel", None, 9, None, 4, 8, 3, 4, 3 / 4, 5 / 8, 1),
        ("channel_device", None, None, 0, 1, 0, 0, 0, 0, None, 0),
        ("channel_device", None, 9, 0, 3, 7, 2, 2, 2 / 3, 4 / 7, 2 / 3),
        ("channel_device", None, 9, 1, 1, 1, 1, 2, 1, 1, 1 / 3),
        ("device", None, None, 0, 4, 7, 2, 2, 1 / 2, 4 / 7, 2 / 3),
        ("device", None, None, 1, 1, 1, 1, 2, 1, 1, 1 / 3),
        ("month_device", JAN, None, 0, 2, 3, 0, 0, 0, 0, 0),
        ("month_device", JAN, None, 1, 1, 1, 1, 2, 1, 1, 1 / 3),
        ("month_device", FEB, None, 0, 2, 4, 2, 2, 1, 1, 2 / 3),
    ],
    "dash_trip_conversion": [
        ("lead", None, LEAD, None, None, None, *EXPECTED_TRIP_TOTALS),
        ("lead_stay", None, LEAD, NIGHTS, None, None, *EXPECTED_TRIP_TOTALS),
        ("month_party", JAN, None, None, PARTY, None, 2, 4, 1, 1, 1 / 2, 1 / 4),
        ("month_party", FEB, None, None, PARTY, None, 2, 4, 2, 4, 1, 1),
        ("package", None, None, None, None, 0, 3, 7, 2, 4, 2 / 3, 4 / 7),
        ("package", None, None, None, None, 1, 1, 1, 1, 1, 1, 1),
        ("party", None, None, None, PARTY, None, *EXPECTED_TRIP_TOTALS),
        ("stay", None, None, NIGHTS, None, None, *EXPECTED_TRIP_TOTALS),
    ],
    "dash_retention_curve": [(0, 2, 2, 2, 1), (1, 1, 1, 1, 1)],
    "dash_cohort_milestones": [(JAN_1, 1, 1, None, None), (FEB_1, 1, None, None, None)],
    "dash_booking_ladder": [
        (0, False, 1, 1 / 3, 3, 2 / 3),
        (1, False, 1, 1 / 3, 2, 1 / 2),
        (2, False, 1, 1 / 3, 1, 0),
    ],
    "dash_overview_charts": [
        ("bookings_by_channel", None, 0),
        ("bookings_by_channel", "9", 3),
        ("bookings_by_day", "20140131", 1),
        ("bookings_by_day", "20140201", 2),
        ("conversion_by_day", "20140131", 1 / 3),
        ("conversion_by_day", "20140201", 1),
        ("top_destinations", "800", 2),
        ("top_destinations", "801", 1),
    ],
    "user_rf_segments": [
        (1, 2, 0, 0, 1, 3, "R1F3"),
        (2, 0, 1, None, None, None, "no_booking"),
        (3, 1, 0, 0, 1, 1, "R1F1"),
    ],
    "user_timeline_gaps": [
        (1, 3, 2, 0, 1, 81_000, 2, 1, 1, 1),
        (2, 1, 1, 0, 1, None, 0, None, None, 0),
        (3, 1, 1, 0, 1, None, 1, None, None, 0),
    ],
    "user_history_as_of": [
        (2, 1, datetime(2014, 1, 31, 10), 0, 0, 0, 0, 0, 0, None, None),
        (4, 1, datetime(2014, 1, 31, 10, 30), 1, 1, 1, 1, 0, 0, 0, None),
        (5, 2, datetime(2014, 1, 31, 12), 0, 0, 0, 0, 0, 0, None, None),
        (6, 1, datetime(2014, 2, 1, 9), 1, 2, 1, 2, 1, 0, 1, 1),
        (7, 3, datetime(2014, 2, 1, 9), 1, 0, 0, 0, 0, 0, None, None),
    ],
    "session_booking_funnel": [
        (JAN, 2, 2, 1, 1, 0, 0, 0, 0),
        (FEB, 2, 0, 2, 0, 2, 0, 0, 0),
    ],
}

# Five destinations with their row and booking counts. The first and the fourth tie exactly at both thresholds.
THRESHOLD_ROWS = [
    make_train_row(
        user_id=user_id,
        srch_destination_id=dest_id,
        hotel_market=dest_id,
        is_booking=int(user_id < bookings),
    )
    for dest_id, rows, bookings in (
        (1, 100, 10),
        (2, 99, 10),
        (3, 100, 9),
        (4, 100, 10),
        (5, 1000, 20),
    )
    for user_id in range(rows)
]
THRESHOLD_EXPECTED = {
    "mart_destination_performance": [
        (
            "2014-03",
            1,
            1,
            100,
            100,
            100,
            10,
            10,
            0.1,
            0.1,
            0,
            10,
            100,
            22,
            2,
            True,
            True,
        ),
        (
            "2014-03",
            2,
            2,
            99,
            99,
            99,
            10,
            10,
            10 / 99,
            10 / 99,
            0,
            10,
            100,
            22,
            2,
            False,
            True,
        ),
        (
            "2014-03",
            3,
            3,
            100,
            100,
            100,
            9,
            9,
            0.09,
            0.09,
            0,
            9,
            100,
            22,
            2,
            True,
            False,
        ),
        (
            "2014-03",
            4,
            4,
            100,
            100,
            100,
            10,
            10,
            0.1,
            0.1,
            0,
            10,
            100,
            22,
            2,
            True,
            True,
        ),
        (
            "2014-03",
            5,
            5,
            1000,
            1000,
            1000,
            20,
            20,
            0.02,
            0.02,
            0,
            20,
            100,
            22,
            2,
            True,
            True,
        ),
    ],
    "dash_top_destinations": [
        ("bookings", 1, 5, 1000, 20, 0.02),
        ("bookings", 2, 1, 100, 10, 0.1),
        ("bookings", 3, 4, 100, 10, 0.1),
        ("conversion", 1, 5, 1000, 20, 0.02),
    ],
    "dash_market_conversion": [
        (1, 1, 50, 100, 100, 10, 10, 0.1, 2, 2),
        (2, 2, 50, 99, 99, 10, 10, 10 / 99, 5, None),
        (3, 3, 50, 100, 100, 9, 9, 0.09, 3, None),
        (4, 4, 50, 100, 100, 10, 10, 0.1, 4, 3),
        (5, 5, 50, 1000, 1000, 20, 20, 0.02, 1, 1),
    ],
}

# Two events in 2013 and eight in 2014. The tenth is held out, and the median of the other distances is 5.
TWO_YEAR_ROWS = [
    make_train_row(
        f"{2013 if row_num < 3 else 2014}-03-10 12:00:00",
        orig_destination_distance=float(row_num),
    )
    | {"is_booking": int(row_num in (1, 9, 10)), "channel": None if row_num > 8 else 9}
    for row_num in range(1, 11)
]
TWO_YEAR_EXPECTED = {
    "mart_distance_quality": sorted(
        (
            level.name,
            min_support,
            *(
                (1, 1, 100, 5, 5, 5, 9)
                if min_support <= 9
                else (1, 0, 0, None, None, None, None)
            ),
        )
        for level in LEVELS
        for min_support in (1, 3, 5, 10, 20, 50, 100)
    ),
    "yearly_mix_drift": [
        ("2013-03", "channel", 9, 2, 1, 1 / 2, None, None),
        ("2013-03", "is_mobile", 0, 2, 1, 1 / 2, None, None),
        ("2013-03", "is_package", 0, 2, 1, 1 / 2, None, None),
        ("2014-03", "channel", None, 2, 1 / 4, 1, 1 / 4, None),
        ("2014-03", "channel", 9, 6, 3 / 4, 0, -1 / 4, -1 / 2),
        ("2014-03", "is_mobile", 0, 8, 1, 1 / 4, 0, -1 / 4),
        ("2014-03", "is_package", 0, 8, 1, 1 / 4, 0, -1 / 4),
    ],
}


@pytest.fixture(scope="module")
def two_days(request, tmp_path_factory):
    return run_queries(
        request,
        write_raw_tables(tmp_path_factory.mktemp("days"), train_log=TWO_DAY_ROWS),
    )


@pytest.fixture(scope="module")
def at_the_limits(request, tmp_path_factory):
    return run_queries(
        request,
        write_raw_tables(tmp_path_factory.mktemp("limits"), train_log=THRESHOLD_ROWS),
    )


@pytest.fixture(scope="module")
def two_years(request, tmp_path_factory):
    return run_queries(
        request,
        write_raw_tables(tmp_path_factory.mktemp("years"), train_log=TWO_YEAR_ROWS),
    )


@pytest.mark.parametrize("name", TWO_DAY_EXPECTED)
def test_null_group_keys_and_division_by_zero(two_days, name):
    assert to_sorted_tuples(two_days[name].result()) == TWO_DAY_EXPECTED[name]


@pytest.mark.parametrize("name", THRESHOLD_EXPECTED)
def test_volume_thresholds_and_rank_ties(at_the_limits, name):
    assert to_sorted_tuples(at_the_limits[name].result()) == THRESHOLD_EXPECTED[name]


@pytest.mark.parametrize("name", TWO_YEAR_EXPECTED)
def test_distance_holdout_and_year_over_year_drift(two_years, name):
    assert to_sorted_tuples(two_years[name].result()) == TWO_YEAR_EXPECTED[name]
