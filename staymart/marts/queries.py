"""Queries that build each mart from a directory of raw tables, running only the core transformations it needs."""

from pyspark.sql import DataFrame, SparkSession

from staymart.core import distance
from staymart.core.dimensions import PLATFORM
from staymart.core.events import (
    eligible_events,
    union_logs_with_core_names,
    build_events_with_ids,
)
from staymart.core.queries import dim_date
from staymart.core.shortcut import build_imputed_events
from staymart.marts import customers, daily, monthly
from staymart.operators.aggregates import summarize
from staymart.sessions.rule import session_totals
from staymart.sources.raw import RawTables
from staymart.sources.scratch import materialize

_TRIP_COLUMNS = ("lead_days", "stay_nights")


def _load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return eligible_events(RawTables(spark, data_dir).train)


def mart_product_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily user counts, activity, three booking rates, value and trip averages."""
    return daily.product_daily(
        build_imputed_events(RawTables(spark, data_dir), "is_mobile", *_TRIP_COLUMNS)
    )


def mart_data_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily shares of events with missing, imputed or invalid values."""
    return daily.data_quality_daily(
        build_imputed_events(RawTables(spark, data_dir), *daily.QUALITY_COLUMNS)
    )


def mart_session_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily session count, conversion, depth and duration."""
    sessions = session_totals(_load_events(spark, data_dir))
    return daily.session_daily(
        materialize(sessions.select(*daily.SESSION_DAILY_INPUTS))
    )


def mart_travel_calendar_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return search activity and booked check-ins and check-outs for every calendar day."""
    return daily.travel_calendar_daily(
        _load_events(spark, data_dir), dim_date(spark, data_dir)
    )


def mart_channel_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly activity and conversion by channel, point of sale and device."""
    raw = RawTables(spark, data_dir)
    platforms = PLATFORM.build(union_logs_with_core_names(raw.train, raw.test))
    return monthly.channel_platform(
        PLATFORM.resolve(eligible_events(raw.train), platforms)
    )


def mart_destination_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly demand and conversion by destination and hotel market."""
    events = build_imputed_events(
        RawTables(spark, data_dir),
        "year_month",
        *_TRIP_COLUMNS,
        dimensions=["dim_hotel_market"]
    )
    return monthly.destination_performance(events)


def mart_origin_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly travel flows from user country to hotel country."""
    events = build_imputed_events(
        RawTables(spark, data_dir),
        "year_month",
        "user_country",
        "market_country",
        *_TRIP_COLUMNS
    )
    return monthly.origin_destination(events)


def mart_trip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly row- and session-level conversion by lead time, stay length and party segment."""
    return monthly.trip_profile(_load_events(spark, data_dir))


def mart_package_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly package and hotel-only activity by trip segment, channel and device."""
    return monthly.package_profile(_load_events(spark, data_dir))


def mart_user_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one profile per user: activity, bookings, trip metrics, sessions, recency and frequency."""
    columns = ("event_ts", "event_date", "is_mobile", *_TRIP_COLUMNS)
    events = materialize(
        build_imputed_events(
            RawTables(spark, data_dir), *columns, dimensions=["dim_hotel_market"]
        )
    )
    return customers.user_360(events, session_totals(events))


def mart_retention_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booking retention by first booking month and months elapsed."""
    return customers.retention_cohort(_load_events(spark, data_dir))


def mart_booking_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user counts and average user metrics by booking count bucket (0, 1, 2, 3, 4+)."""
    events = _load_events(spark, data_dir)
    return customers.booking_frequency(
        customers.build_user_booking_stats(events, session_totals(events))
    )


def mart_booking_frequency_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user counts by exact number of bookings."""
    return customers.booking_frequency_exact(
        summarize(_load_events(spark, data_dir), ["user_id"], "bookings")
    )


def mart_distance_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coverage and error of median distance imputation on a 10% holdout, per level and support threshold."""
    raw = RawTables(spark, data_dir)
    events = build_events_with_ids(raw.train, raw.test)
    medians = materialize(
        distance.compute_group_medians_with_holdout(events).drop(
            "observations", "median_distance"
        )
    )
    return distance.validate_medians(
        distance.materialize_errors(distance.compute_holdout_errors(events, medians))
    )
