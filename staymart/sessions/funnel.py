"""Click-to-booking conversion funnel within sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.functions.dates import year_month
from staymart.operators.sessionize import sessionize
from staymart.sessions.rule import (
    FIRST_BOOKING_MEASURES,
    FIRST_CLICK_MEASURES,
    GAP_SECONDS,
    VOLUME_MEASURES,
    has_multiple_values,
    min_max_measures,
)


def booking_funnel(events: DataFrame) -> DataFrame:
    """Count sessions with clicks, bookings and atypical booking patterns, by session start month."""
    measures = (
        VOLUME_MEASURES
        | FIRST_CLICK_MEASURES
        | FIRST_BOOKING_MEASURES
        | min_max_measures(
            "booked_destination", "if(is_booking = 1, destination_id, NULL)"
        )
        | min_max_measures(
            "booked_cluster", "if(is_booking = 1, hotel_cluster_id, NULL)"
        )
    )
    has_booking = F.expr("booking_row_count > 0")
    has_prior_click = F.expr("(first_click_ts < first_booking_ts) IS TRUE")
    funnel_conditions = {
        "click_sessions": F.col("first_click_ts").isNotNull(),
        "booking_sessions": has_booking,
        "booked_after_click_sessions": has_prior_click,
        "booked_without_prior_click_sessions": has_booking & ~has_prior_click,
        "multi_booking_sessions": F.expr("booking_row_count > 1"),
        "multi_booked_destination_sessions": has_multiple_values("booked_destination"),
        "multi_booked_cluster_sessions": has_multiple_values("booked_cluster"),
    }
    return (
        sessionize(events, GAP_SECONDS, measures)
        .groupBy(year_month("session_start_ts").alias("year_month"))
        .agg(
            F.count("*").alias("sessions"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in funnel_conditions.items()
            )
        )
    )
