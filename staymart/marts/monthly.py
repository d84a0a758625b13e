"""Marts with one row per month and segment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.functions.measures import (
    added_up,
    get_measure_dependencies,
    measure,
    total,
)
from staymart.operators.aggregates import summarize
from staymart.operators.colocation import apply_per_group
from staymart.operators.sessionize import MergeableMeasure, attach_sessions
from staymart.sessions.rule import GAP_SECONDS

CHANNEL_GRAIN = ("year_month", "channel", "platform_id", "is_mobile")
DESTINATION_GRAIN = ("year_month", "destination_id", "hotel_market_id")
ORIGIN_GRAIN = ("year_month", "user_country", "hotel_country")
TRIP_GRAIN = ("year_month", "lead_time_bucket", "stay_length_bucket", "party_segment")
PACKAGE_GRAIN = ("year_month", "is_package", *TRIP_GRAIN[1:], "channel", "is_mobile")

# Below these volumes, a rate is too noisy to rank by.
MIN_ROW_EVENTS = 100
MIN_BOOKINGS = 10


def channel_platform(events: DataFrame) -> DataFrame:
    """Aggregate activity and conversion by marketing channel, point of sale and device."""
    return summarize(
        events,
        CHANNEL_GRAIN,
        "active_users",
        "row_events",
        "weighted_events",
        "bookings",
        "booking_row_rate",
        "booking_weighted_event_rate",
        "booking_value_proxy_total",
        "booking_value_proxy_per_active_user",
        "package_booking_share",
        "avg_valid_lead_days",
        "avg_valid_stay_nights",
    )


def destination_performance(events: DataFrame) -> DataFrame:
    """Aggregate demand and conversion by destination and hotel market, with minimum-volume flags."""
    return summarize(
        events,
        DESTINATION_GRAIN,
        "active_users",
        "row_events",
        "weighted_events",
        "bookings",
        "bookers",
        "booking_row_rate",
        "booking_weighted_event_rate",
        "package_booking_share",
        "booking_value_proxy_total",
        "avg_distance_filled",
        "avg_valid_lead_days",
        "avg_valid_stay_nights",
    ).selectExpr(
        "*",
        f"row_events >= {MIN_ROW_EVENTS} AS meets_min_volume_flag",
        f"bookings >= {MIN_BOOKINGS} AS meets_booking_min_volume_flag",
    )


def origin_destination(events: DataFrame) -> DataFrame:
    """Aggregate travel flows by user country and hotel market country."""
    return summarize(
        events.withColumn("hotel_country", F.col("market_country")),
        ORIGIN_GRAIN,
        "active_users",
        "row_events",
        "weighted_events",
        "bookings",
        "booking_row_rate",
        "booking_value_proxy_total",
        "avg_distance_filled",
        "package_booking_share",
        "avg_valid_stay_nights",
        "avg_valid_lead_days",
    )


def package_profile(events: DataFrame) -> DataFrame:
    """Compare package and hotel-only activity for valid trips by trip segment, channel and device."""
    return summarize(
        events.filter("valid_trip"),
        PACKAGE_GRAIN,
        "active_users AS users",
        "row_events AS events",
        "weighted_events",
        "bookings",
        "weighted_bookings",
        "booking_row_rate",
        "booking_weighted_event_rate",
        "booking_value_proxy_total",
    )


def trip_profile(events: DataFrame) -> DataFrame:
    """Compute row- and session-level conversion for valid trips by lead time, stay length and party segment.

    Sessions are built from all events, and a session with any booking counts as a booking session in every group
    it appears in. Aggregating by session, then user, then group yields distinct session and user counts.
    """
    totals, _ = get_measure_dependencies(
        [
            "booking_weighted_event_rate",
            "package_booking_share",
            "mobile_row_share",
            "booking_value_proxy_total",
        ]
    )
    sum_aggs = [added_up(name) for name in (*totals, "sessions", "booking_sessions")]

    def aggregate_per_user(df: DataFrame) -> DataFrame:
        return (
            df.filter("valid_trip")
            .groupBy(*TRIP_GRAIN, "user_id", "session_no", "booking_sessions")
            .agg(*map(total, totals), F.lit(1).alias("sessions"))
            .groupBy(*TRIP_GRAIN, "user_id")
            .agg(*sum_aggs)
        )

    session_measures = {
        "booking_sessions": MergeableMeasure("max", "if(is_booking = 1, 1, 0)")
    }
    return (
        apply_per_group(
            attach_sessions(events, GAP_SECONDS, session_measures),
            "user_id",
            aggregate_per_user,
        )
        .groupBy(*TRIP_GRAIN)
        .agg(F.count("*").alias("users"), *sum_aggs)
        .select(
            *TRIP_GRAIN,
            "users",
            measure("row_events").alias("events"),
            "weighted_events",
            "bookings",
            measure("booking_row_rate"),
            measure("booking_weighted_event_rate"),
            measure("package_booking_share").alias("package_share"),
            measure("mobile_row_share").alias("mobile_share"),
            "booking_value_proxy_total",
            "sessions",
            "booking_sessions",
            F.try_divide("booking_sessions", "sessions").alias("session_booking_rate"),
        )
    )
