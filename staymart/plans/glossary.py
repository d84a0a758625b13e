"""Column descriptions for the data dictionary. A column name has the same meaning in every table."""

import re

from staymart.core.events import CORE_COLUMN_MAPPING
from staymart.functions.measures import RATIOS
from staymart.functions.quality import QUALITY_RULES

# Maps each description to the space-separated column names it applies to.
_COLUMNS_BY_DESCRIPTION = {
    "The event time as it was delivered": "date_time",
    "The test log's own row id": "id",
    "The log that the row comes from": "source_dataset",
    "The row's reproducible number in its log": "source_row_id",
    "The file or table that the row was read from": "source_file",
    "When the row was loaded": "loaded_at",
    "The event time, without a zone": "event_ts",
    "The day of arrival as it was delivered": "srch_ci raw_srch_ci",
    "The day of departure as it was delivered": "srch_co raw_srch_co",
    "The day of arrival, if it is readable": "checkin_date",
    "The day of departure, if it is readable": "checkout_date",
    "The site of the point of sale": "site_name",
    "The continent of the point of sale": "posa_continent",
    "The country that the user was in": "user_country origin_country",
    "The region that the user was in": "user_region origin_region",
    "The city that the user was in": "user_city origin_city",
    "The logged distance from user to hotel": "distance_raw",
    "The user": "user_id",
    "Whether the device was mobile": "is_mobile",
    "Whether the offer was a package": "is_package",
    "The marketing channel": "channel",
    "The adults in the party": "adults_cnt",
    "The children in the party": "children_cnt",
    "The rooms asked for": "room_cnt",
    "The destination searched for": "destination_id",
    "The type of that destination": "destination_type_id",
    "1 for a booking, 0 for a click": "is_booking",
    "The number of similar events behind the row": "cnt",
    "The hotel's continent": "hotel_continent",
    "The hotel's country": "hotel_country",
    "The hotel's market": "hotel_market",
    "The hotel's group of similar hotels": "hotel_cluster_id",
    "The row's place among its duplicates": "duplicate_rank",
    "The number of rows equal to this one, itself included": "duplicate_group_size",
    "The number of quality flags raised": "quality_issue_count",
    "The day as the number yyyyMMdd": "date_key",
    "The day": "full_date",
    "This part of the day's date": "year quarter year_quarter month month_name day_of_month day_of_year",
    "The month as yyyy-MM": "year_month",
    "The ISO week": "iso_week",
    "The weekday, from Monday": "day_of_week day_name",
    "Whether it is Saturday or Sunday": "is_weekend",
    "The season in the north, by whole months": "season",
    "The hour of the day": "hour hour_key event_hour_key",
    "The quarter of the day": "daypart",
    "The grouping of origin and target that a median belongs to": "imputation_level distance_imputation_level",
    "The median of the group's known distances": "median_distance",
    "The number of known distances behind the median": "observations distance_imputation_support",
    "The fewest known distances from which a median is used": "minimum_support min_support",
    "The held-out events": "holdout_rows",
    "The held-out events that get an estimate": "covered_rows",
    "The percentage of held-out events that get an estimate": "coverage_pct validation_coverage_pct",
    "The level's mean error on held-out events": "mae validation_mae distance_imputation_mae",
    "The level's median error on held-out events": "median_absolute_error validation_median_absolute_error",
    "The error that nine in ten held-out events stay within": "p90_absolute_error validation_p90_absolute_error",
    "The mean number of known distances behind an estimate": "average_support",
    "The event's number": "event_id booking_id",
    "The event day's key in the calendar": "event_date_key",
    "The arrival's key in the calendar": "checkin_date_key",
    "The departure's key in the calendar": "checkout_date_key",
    "The id in the dimension of this name": "user_location_id platform_id hotel_market_id search_params_id",
    "The days from the event to the arrival": "lead_days",
    "The nights of the stay": "stay_nights",
    "The adults and children together": "party_size",
    "Whether the party has children": "has_children",
    "2 for each booked package and 1 for each other booking": "booking_value_proxy booking_value_proxy_total",
    "The logged distance, or else a group's median": "distance_filled",
    "Whether no distance was logged": "distance_was_missing",
    "Whether the distance is a group's median": "distance_is_imputed",
    "Whether the inputs are present and agree": "valid_for_lead_time valid_for_stay_length valid_for_party_metrics",
    "The session's id, which is the same in every rebuild": "session_id",
    "The rule by which sessions were cut": "session_rule_version",
    "When the session's first event happened": "session_start_ts session_date_key session_start_hour_key",
    "When the session's last event happened": "session_end_ts",
    "The seconds from the first to the last event": "session_duration_seconds",
    "The number of events": "row_count row_events rows events events_on_date",
    "The sum of cnt": "weighted_event_count weighted_events weighted_events_on_date",
    "The number of different destinations": "distinct_destination_count distinct_destinations",
    "The number of different markets": "distinct_hotel_market_count distinct_hotel_markets",
    "The number of different kinds of stay": "distinct_search_params_count",
    "Whether any event is a booking": "has_booking",
    "The number of bookings": "booking_row_count bookings bookings_made_on_date",
    "The sum of cnt over bookings": "weighted_bookings",
    "When the first booking was made": "first_booking_ts first_booking_date",
    "When the last booking was made": "last_booking_date",
    "The seconds from the session's start to its first booking": "time_to_first_booking_seconds",
    "The number of booked packages": "package_booking_count package_bookings",
    "The number of different users": "active_users users",
    "The number of different users who booked": "bookers returned_bookers",
    "The number of sessions": "sessions",
    "The number of sessions with a booking": "booking_sessions",
    "The share of sessions with a booking": "session_booking_rate",
    "The sessions for each user": "sessions_per_user",
    "The events for each session": "avg_rows_per_session",
    "The sum of cnt for each session": "avg_weighted_events_per_session",
    "The booking value for each session": "booking_value_proxy_per_session",
    "The share of sessions with several destinations": "multi_destination_session_share",
    "The bookings that arrive on the day": "checkins_on_date",
    "The bookings that depart on the day": "checkouts_on_date",
    "The booked packages that arrive on the day": "package_checkins",
    "Whether there are at least 100 events": "meets_min_volume_flag",
    "Whether there are at least 10 bookings": "meets_booking_min_volume_flag",
    "The day of the first event": "first_seen_date",
    "The day of the last event": "last_seen_date",
    "The number of days with events": "active_days",
    "The number of months with events": "active_months",
    "The share of events on mobile devices": "mobile_event_share mobile_share",
    "The share of packages among bookings": "package_share",
    "The share of events whose distance is a group's median": "imputed_distance_share",
    "The days from the last booking to the end of the log": "days_since_last_booking",
    "The bookings for each month with events": "booking_frequency",
    "The sessions for each month with events": "session_frequency",
    "The last event day of the log": "observation_end_date",
    "The band of the days from event to arrival": "lead_time_bucket",
    "The band of the nights": "stay_length_bucket",
    "Solo, couple, family or group": "party_segment",
    "The month of the users' first booking": "cohort_month",
    "The calendar months since then": "months_since_first_booking",
    "The number of users in the cohort": "cohort_users",
    "The share of the cohort that booked in the month": "booking_retention_rate",
    "The band of the users' bookings": "booking_count_bucket booking_count_bucket_order",
    "The share of all users": "user_share",
}
_COLUMN_DESCRIPTIONS = (
    {flag: f"Whether {rule}" for flag, rule in QUALITY_RULES.items()}
    | {
        name: "The {} divided by the {}".format(*operands).replace("_", " ")
        for name, operands in RATIOS.items()
    }
    | {
        column: description
        for description, columns in _COLUMNS_BY_DESCRIPTION.items()
        for column in columns.split()
    }
)
# Name patterns for derived columns, each with the suffix to append to the base column's description.
_DESCRIPTION_PATTERNS = {
    r"(\w+)_for_checkins": "over the bookings that arrive on the day",
    r"avg_(\w+)": "on average",
    r"median_(\w+)": "as a median",
    r"first_(\w+)": "as first known in the session",
    r"last_(\w+)": "as last known in the session",
}


def describe_column(name: str) -> str | None:
    """Return the column's description, or None if it is undocumented."""
    name = CORE_COLUMN_MAPPING.get(name, name)
    if name in _COLUMN_DESCRIPTIONS:
        return _COLUMN_DESCRIPTIONS[name]
    if re.fullmatch(r"d\d+", name):
        return f"Latent feature {name[1:]} of the destination"
    for pattern, suffix in _DESCRIPTION_PATTERNS.items():
        if (match := re.fullmatch(pattern, name)) and (
            base_description := describe_column(match[1])
        ):
            return f"{base_description}, {suffix}"
    return None
