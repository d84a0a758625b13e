"""Single source of truth for event measure definitions.

Totals are additive across groups; distinct user counts are not. Ratios are always computed from
totals and distinct user counts to avoid averaging rates.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTALS = {
    "row_events": "count(*)",
    "weighted_events": "sum(cnt)",
    "bookings": "count_if(is_booking = 1)",
    "weighted_bookings": "sum(if(is_booking = 1, cnt, 0))",
    "package_bookings": "count_if(is_booking = 1 AND is_package = 1)",
    "booking_value_proxy_total": "sum(booking_value_proxy)",
    "mobile_rows": "count_if(is_mobile = 1)",
    "mobile_bookings": "count_if(is_booking = 1 AND is_mobile = 1)",
    "lead_days_total": "sum(lead_days)",
    "lead_days_rows": "count(lead_days)",
    "stay_nights_total": "sum(stay_nights)",
    "stay_nights_rows": "count(stay_nights)",
    "distance_total": "sum(distance_filled)",
    "distance_rows": "count(distance_filled)",
    "missing_distance_rows": "count_if(distance_raw IS NULL)",
    "imputed_distance_rows": "count_if(distance_is_imputed)",
    "invalid_lead_time_rows": "count_if(NOT valid_for_lead_time)",
    "invalid_stay_rows": "count_if(NOT valid_for_stay_length)",
    "zero_party_rows": "count_if(party_size = 0)",
    "quality_issue_rows": "count_if(quality_issue_count > 0)",
    "late_rows": "count_if(is_late)",
}

# Each of these measures counts the distinct users for whom the mapped total is positive.
DISTINCT_USER_COUNTS = {"active_users": "row_events", "bookers": "bookings"}

# (numerator, denominator) pairs. A zero denominator yields null.
RATIOS = {
    "booking_row_rate": ("bookings", "row_events"),
    "booking_weighted_event_rate": ("weighted_bookings", "weighted_events"),
    "booker_rate": ("bookers", "active_users"),
    "booking_value_proxy_per_active_user": (
        "booking_value_proxy_total",
        "active_users",
    ),
    "avg_booking_value_proxy_per_booking": ("booking_value_proxy_total", "bookings"),
    "mobile_row_share": ("mobile_rows", "row_events"),
    "mobile_booking_share": ("mobile_bookings", "bookings"),
    "package_booking_share": ("package_bookings", "bookings"),
    "avg_valid_lead_days": ("lead_days_total", "lead_days_rows"),
    "avg_valid_stay_nights": ("stay_nights_total", "stay_nights_rows"),
    "avg_distance_filled": ("distance_total", "distance_rows"),
    "missing_distance_share": ("missing_distance_rows", "row_events"),
    "distance_imputed_share": ("imputed_distance_rows", "row_events"),
    "invalid_lead_time_share": ("invalid_lead_time_rows", "row_events"),
    "invalid_stay_share": ("invalid_stay_rows", "row_events"),
    "zero_party_share": ("zero_party_rows", "row_events"),
    "quality_issue_share": ("quality_issue_rows", "row_events"),
}


def get_measure_dependencies(measures: Iterable[str]) -> tuple[list[str], list[str]]:
    """Return the totals and distinct user counts required to compute the given measures."""
    deps = [dep for name in measures for dep in RATIOS.get(name, (name,))]
    user_counts = [dep for dep in dict.fromkeys(deps) if dep in DISTINCT_USER_COUNTS]
    return (
        list(dict.fromkeys(DISTINCT_USER_COUNTS.get(dep, dep) for dep in deps)),
        user_counts,
    )


def total(name: str) -> Column:
    """Aggregate events into the named total; 0 if there are no events."""
    return F.expr(f"coalesce({TOTALS[name]}, 0) AS {name}")


def added_up(name: str) -> Column:
    """Roll up a pre-aggregated total, keeping its name; 0 if there are no rows."""
    return F.expr(f"coalesce(sum({name}), 0) AS {name}")


def measure(name: str) -> Column:
    """Compute the named measure from a row that contains its dependencies."""
    return F.try_divide(*RATIOS[name]).alias(name) if name in RATIOS else F.col(name)


def percent(numerator: str | Column, denominator: str | Column) -> Column:
    """Return `numerator` as a percentage of `denominator`; null if the denominator is zero."""
    return F.try_divide(
        (F.col(numerator) if isinstance(numerator, str) else numerator) * 100.0,
        denominator,
    )
