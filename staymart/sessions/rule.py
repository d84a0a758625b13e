"""The sessionization rule and the session measures that can be merged from partial aggregates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymart.functions.dates import date_key, seconds_between
from staymart.operators.sessionize import Measures, MergeableMeasure, sessionize

# An inactivity gap longer than GAP_SECONDS ends a session. The rule version is part of every session id.
GAP_SECONDS = 1800
RULE_VERSION = "gap_30m_v1"

VOLUME_MEASURES = {
    "row_count": MergeableMeasure("sum", "1L"),
    "weighted_event_count": MergeableMeasure("sum", "coalesce(cnt, 0)"),
    "booking_row_count": MergeableMeasure("sum", "if(is_booking = 1, 1L, 0)"),
}
FIRST_BOOKING_MEASURES = {
    "first_booking_ts": MergeableMeasure("min", "if(is_booking = 1, event_ts, NULL)")
}
FIRST_CLICK_MEASURES = {
    "first_click_ts": MergeableMeasure("min", "if(is_booking = 0, event_ts, NULL)")
}
PACKAGE_MEASURES = {
    "package_booking_count": MergeableMeasure(
        "sum", "if(is_booking = 1 AND is_package = 1, 1L, 0)"
    )
}
STANDARD_MEASURES = VOLUME_MEASURES | FIRST_BOOKING_MEASURES | PACKAGE_MEASURES


def min_max_measures(name: str, expr: str) -> Measures:
    """Return min and max measures of `expr`, which let `has_multiple_values(name)` avoid a distinct count."""
    return {
        f"lowest_{name}": MergeableMeasure("min", expr),
        f"highest_{name}": MergeableMeasure("max", expr),
    }


def has_multiple_values(name: str) -> Column:
    """Check whether the expression in `min_max_measures(name, ...)` has multiple non-null values in the session."""
    return F.expr(f"(lowest_{name} < highest_{name}) IS TRUE")


def duration_seconds() -> Column:
    return seconds_between(F.col("session_start_ts"), F.col("session_end_ts"))


def with_derived_measures(sessions: DataFrame) -> DataFrame:
    """Add columns derived from the session's start and end timestamps and STANDARD_MEASURES."""
    return sessions.withColumns(
        {
            "session_date_key": date_key("session_start_ts"),
            "session_start_hour_key": F.hour("session_start_ts").cast("bigint"),
            "session_duration_seconds": duration_seconds(),
            "has_booking": F.expr("booking_row_count > 0"),
            "time_to_first_booking_seconds": seconds_between(
                F.col("session_start_ts"), F.col("first_booking_ts")
            ),
            "booking_value_proxy_total": F.expr(
                "booking_row_count + package_booking_count"
            ),
        }
    )


def session_totals(events: DataFrame) -> DataFrame:
    """Return one row per session with the measures the marts use. Unlike the session fact, it needs no event ids."""
    sessions = sessionize(
        events,
        GAP_SECONDS,
        STANDARD_MEASURES | min_max_measures("destination", "destination_id"),
    )
    return with_derived_measures(sessions).withColumn(
        "has_several_destinations", has_multiple_values("destination")
    )
