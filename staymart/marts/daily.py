"""Marts with one row per day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.operators.aggregates import summarize
from staymart.operators.quantiles import Quantile, exact_quantiles

# Event columns required by `data_quality_daily`, in addition to weight and distance.
QUALITY_COLUMNS = (
    "valid_for_lead_time",
    "valid_for_stay_length",
    "party_size",
    "quality_issue_count",
)

# Session columns required by `session_daily`.
SESSION_DAILY_INPUTS = (
    "session_date_key",
    "user_id",
    "session_duration_seconds",
    "row_count",
    "weighted_event_count",
    "has_booking",
    "has_several_destinations",
    "time_to_first_booking_seconds",
    "booking_value_proxy_total",
)


def product_daily(events: DataFrame) -> DataFrame:
    """Aggregate user, activity, conversion, value and trip metrics by event date."""
    return summarize(
        events,
        ["date_key"],
        "active_users",
        "row_events",
        "weighted_events",
        "bookings",
        "bookers",
        "booking_row_rate",
        "booking_weighted_event_rate",
        "booker_rate",
        "booking_value_proxy_total",
        "booking_value_proxy_per_active_user",
        "avg_booking_value_proxy_per_booking",
        "mobile_row_share",
        "mobile_booking_share",
        "package_booking_share",
        "avg_valid_lead_days",
        "avg_valid_stay_nights",
        "avg_distance_filled",
        "distance_imputed_share",
    )


def data_quality_daily(events: DataFrame) -> DataFrame:
    """Compute the daily shares of events with missing, imputed or invalid values."""
    return summarize(
        events,
        ["date_key"],
        "row_events AS rows",
        "weighted_events",
        "missing_distance_share",
        "distance_imputed_share AS imputed_distance_share",
        "invalid_lead_time_share",
        "invalid_stay_share",
        "zero_party_share",
        "quality_issue_share",
    )


def session_daily(sessions: DataFrame) -> DataFrame:
    """Aggregate session count, conversion, depth and duration by session start date."""
    sessions = sessions.withColumnRenamed("session_date_key", "date_key")
    duration_counts = sessions.groupBy("date_key", "session_duration_seconds").count()
    medians = exact_quantiles(
        duration_counts,
        ["date_key"],
        "session_duration_seconds",
        {"median": Quantile(0.5, "count")},
    )
    daily_stats = sessions.groupBy("date_key").agg(
        F.expr("count(DISTINCT user_id) AS active_users"),
        F.expr("count(*) AS sessions"),
        F.expr("count_if(has_booking) AS booking_sessions"),
        F.expr("count_if(has_several_destinations) AS multi_destination_sessions"),
        F.expr("avg(row_count) AS avg_rows_per_session"),
        F.expr("avg(weighted_event_count) AS avg_weighted_events_per_session"),
        F.expr(
            "avg(time_to_first_booking_seconds) AS avg_time_to_first_booking_seconds"
        ),
        F.expr("sum(booking_value_proxy_total) AS booking_value_proxy_total"),
    )
    return daily_stats.join(medians, "date_key").selectExpr(
        "date_key",
        "active_users",
        "sessions",
        "booking_sessions",
        "booking_sessions / sessions AS session_booking_rate",
        "sessions / active_users AS sessions_per_user",
        "avg_rows_per_session",
        "avg_weighted_events_per_session",
        "median AS median_session_duration_seconds",
        "avg_time_to_first_booking_seconds",
        "multi_destination_sessions / sessions AS multi_destination_session_share",
        "booking_value_proxy_total",
        "booking_value_proxy_total / sessions AS booking_value_proxy_per_session",
    )


def travel_calendar_daily(events: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate search activity and booked check-ins and check-outs for every calendar day."""
    unpivoted_events = events.selectExpr(
        "stack(3, 'event', event_date_key, 'checkin', checkin_date_key, 'checkout', checkout_date_key)"
        " AS (role, date_key)",
        "is_booking",
        "is_package",
        "cnt",
        "stay_nights",
        "lead_days",
    ).filter("role = 'event' OR is_booking = 1")
    count_exprs = {
        "events_on_date": "count_if(role = 'event')",
        "weighted_events_on_date": "sum(if(role = 'event', cnt, 0))",
        "bookings_made_on_date": "count_if(role = 'event' AND is_booking = 1)",
        "checkins_on_date": "count_if(role = 'checkin')",
        "checkouts_on_date": "count_if(role = 'checkout')",
        "booking_value_proxy_for_checkins": "sum(if(role = 'checkin', if(is_package = 1, 2, 1), 0))",
        "package_checkins": "count_if(role = 'checkin' AND is_package = 1)",
    }
    avg_exprs = {
        "avg_stay_nights_for_checkins": "avg(if(role = 'checkin', stay_nights, NULL))",
        "avg_lead_days_for_checkins": "avg(if(role = 'checkin', lead_days, NULL))",
    }
    activity_aggs = (
        F.expr(sql).alias(name) for name, sql in (count_exprs | avg_exprs).items()
    )
    daily_activity = unpivoted_events.groupBy("date_key").agg(*activity_aggs)
    date_spine = calendar.select("date_key", "full_date", "year", "month", "year_month")
    return date_spine.join(daily_activity, "date_key", "left").fillna(
        0, list(count_exprs)
    )
