"""Recency and frequency segmentation. The log has no revenue data, so RFM's monetary score is omitted."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staymart.functions.dates import days_between
from staymart.functions.measures import total
from staymart.sources.scratch import materialize

NUM_SCORE_BUCKETS = 5


def recency_frequency_segments(events: DataFrame) -> DataFrame:
    """Return one row per user with quintile scores computed among bookers; 5 is the most recent or most frequent."""
    users = materialize(
        events.groupBy("user_id").agg(
            total("bookings"),
            F.max("event_date").alias("last_event_date"),
            F.expr("max(if(is_booking = 1, event_date, NULL)) AS last_booking_date"),
        )
    )
    bookers = users.filter("bookings > 0")
    observation_end = F.lit(users.agg(F.max("last_event_date")).first()[0]).cast("date")
    return (
        users.join(
            _compute_quintile_scores(bookers, "last_booking_date", "recency_score"),
            "last_booking_date",
            "left",
        )
        .join(
            _compute_quintile_scores(bookers, "bookings", "frequency_score"),
            "bookings",
            "left",
        )
        .select(
            "user_id",
            "bookings",
            days_between("last_event_date", observation_end).alias(
                "days_since_last_event"
            ),
            days_between("last_booking_date", observation_end).alias(
                "days_since_last_booking"
            ),
            "recency_score",
            "frequency_score",
            _segment_label(),
        )
    )


def _compute_quintile_scores(
    bookers: DataFrame, value_col: str, score_col: str
) -> DataFrame:
    """Score each distinct value by the fraction of bookers below it, so that ties get the same score.

    The histogram is small enough for an unpartitioned window and a broadcast: distinct dates are bounded by
    the number of calendar days, and n bookings yield fewer than sqrt(2n) distinct counts.
    """
    value_window = Window.orderBy(value_col)
    count_below = F.sum("count").over(value_window) - F.col("count")
    total_count = F.sum("count").over(
        value_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    score = (1 + F.floor(NUM_SCORE_BUCKETS * count_below / total_count)).cast("int")
    return F.broadcast(
        bookers.groupBy(value_col).count().select(value_col, score.alias(score_col))
    )


def _segment_label() -> Column:
    return F.expr(
        "coalesce(concat('R', recency_score, 'F', frequency_score), 'no_booking') AS segment"
    )
