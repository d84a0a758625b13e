"""Data contracts for the marts: the grain, inputs and logical constraints of each."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from staymart.marts import customers, daily, monthly


@dataclass(frozen=True)
class Mart:
    """Definition of a data mart.

    `build` receives the `inputs` in order: `events`, `sessions`, `calendar`, `distance_validation` or other marts.
    `part_of_whole` names two columns where the first must never exceed the second.
    """

    grain: tuple[str, ...]
    build: Callable[..., DataFrame]
    inputs: tuple[str, ...] = ("events",)
    part_of_whole: tuple[str, str] | None = None


# All event columns read by any mart: the event's own (EVENT_INPUTS) and those added by lookups (LOOKUP_INPUTS).
EVENT_INPUTS = (
    "event_ts",
    "event_date",
    "date_key",
    "year_month",
    "event_date_key",
    "checkin_date_key",
    "checkout_date_key",
    "user_id",
    "user_country",
    "channel",
    "is_mobile",
    "destination_id",
    "market_country",
    "cnt",
    "is_booking",
    "is_package",
    "booking_value_proxy",
    "lead_days",
    "stay_nights",
    "lead_time_bucket",
    "stay_length_bucket",
    "party_segment",
    "valid_trip",
    "distance_raw",
    *daily.QUALITY_COLUMNS,
)
LOOKUP_INPUTS = (
    "platform_id",
    "hotel_market_id",
    "distance_filled",
    "distance_is_imputed",
)

_DAILY_GRAIN = ("date_key",)

MAIN_MARTS: Mapping[str, Mart] = {
    "mart_product_daily": Mart(
        _DAILY_GRAIN, daily.product_daily, part_of_whole=("bookings", "row_events")
    ),
    "mart_session_daily": Mart(
        _DAILY_GRAIN,
        daily.session_daily,
        ("sessions",),
        ("booking_sessions", "sessions"),
    ),
    "mart_travel_calendar_daily": Mart(
        _DAILY_GRAIN, daily.travel_calendar_daily, ("events", "calendar")
    ),
    "mart_channel_platform": Mart(monthly.CHANNEL_GRAIN, monthly.channel_platform),
    "mart_destination_performance": Mart(
        monthly.DESTINATION_GRAIN, monthly.destination_performance
    ),
    "mart_user_360": Mart(("user_id",), customers.user_360, ("events", "sessions")),
    "mart_origin_destination": Mart(monthly.ORIGIN_GRAIN, monthly.origin_destination),
    "mart_trip_profile": Mart(monthly.TRIP_GRAIN, monthly.trip_profile),
    "mart_retention_cohort": Mart(
        customers.COHORT_GRAIN,
        customers.retention_cohort,
        part_of_whole=("returned_bookers", "cohort_users"),
    ),
    "mart_booking_frequency": Mart(
        ("booking_count_bucket",), customers.booking_frequency, ("mart_user_360",)
    ),
    "mart_data_quality_daily": Mart(_DAILY_GRAIN, daily.data_quality_daily),
    "mart_distance_quality": Mart(
        ("imputation_level", "min_support"),
        lambda validation: validation,
        ("distance_validation",),
        ("covered_rows", "holdout_rows"),
    ),
}
EXTRA_MARTS: Mapping[str, Mart] = {
    "mart_package_profile": Mart(
        monthly.PACKAGE_GRAIN,
        monthly.package_profile,
        part_of_whole=("bookings", "events"),
    ),
    "mart_booking_frequency_exact": Mart(
        ("bookings",), customers.booking_frequency_exact, ("mart_user_360",)
    ),
}
MARTS: Mapping[str, Mart] = {**MAIN_MARTS, **EXTRA_MARTS}
