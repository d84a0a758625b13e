"""Sensitivity of session statistics to the inactivity gap threshold."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymart.functions.measures import added_up, percent
from staymart.operators.frames import fill_missing_keys
from staymart.operators.quantiles import Quantile, approx_quantiles, exact_quantiles
from staymart.operators.sessionize import sessionize_at_gaps
from staymart.sessions.rule import (
    FIRST_CLICK_MEASURES,
    VOLUME_MEASURES,
    duration_seconds,
    has_multiple_values,
    min_max_measures,
)
from staymart.sources.scratch import materialize

# Inactivity gap thresholds to compare.
GAPS_MINUTES = (15, 30, 60, 120)
_SIZE_METRICS = ("row_count", "weighted_event_count", "duration")


def compare_gaps(
    events: DataFrame, gaps_minutes: Sequence[int] = GAPS_MINUTES
) -> DataFrame:
    """Compute exact session statistics over all eligible events, with one row per gap threshold."""
    rate_conditions = {
        "one_row_session_share_pct": F.expr("row_count = 1"),
        "booking_session_rate_pct": F.expr("booking_row_count > 0"),
        "multi_destination_session_share_pct": has_multiple_values("destination"),
        "multi_booking_row_session_share_pct": F.expr("booking_row_count > 1"),
    }
    flags = {"active_users": F.expr("session_no = 1"), **rate_conditions}
    # Build a separate histogram per size metric, since sessions rarely match on all metrics at once.
    histograms = materialize(
        sessionize_at_gaps(
            events,
            gaps_minutes,
            VOLUME_MEASURES | min_max_measures("destination", "destination_id"),
        )
        .withColumns({"duration": duration_seconds(), **flags})
        .unpivot(["gap_minutes", *flags], list(_SIZE_METRICS), "size", "value")
        .groupBy("gap_minutes", "size", "value")
        .agg(
            F.count("*").alias("sessions"),
            *(
                F.expr(f"count_if(size = 'row_count' AND {name}) AS {name}")
                for name in flags
            ),
        )
    )
    counts = (
        histograms.filter("size = 'row_count'")
        .groupBy("gap_minutes")
        .agg(*map(added_up, ("sessions", *flags)))
    )
    quantiles = _size_quantiles(histograms)
    report = counts.join(quantiles, "gap_minutes").select(
        "gap_minutes",
        "sessions",
        "active_users",
        F.try_divide("sessions", "active_users").alias("sessions_per_active_user"),
        *quantiles.columns[1:],
        *(percent(name, "sessions").alias(name) for name in rate_conditions),
    )
    return fill_missing_keys(
        report, "gap_minutes", gaps_minutes, ["sessions", "active_users"]
    )


def _size_quantiles(histograms: DataFrame) -> DataFrame:
    def pivot_quantile(metric: str, quantile: str) -> Column:
        return F.max(F.when(F.col("size") == metric, F.col(quantile)))

    quantile_specs = {
        "median": Quantile(0.5, "sessions"),
        "p90": Quantile(0.9, "sessions"),
    }
    return (
        exact_quantiles(histograms, ["gap_minutes", "size"], "value", quantile_specs)
        .groupBy("gap_minutes")
        .agg(
            pivot_quantile("row_count", "median").alias("median_rows_per_session"),
            pivot_quantile("weighted_event_count", "median").alias(
                "median_weighted_events_per_session"
            ),
            pivot_quantile("duration", "median").alias(
                "median_session_duration_seconds"
            ),
            pivot_quantile("duration", "p90").alias("p90_session_duration_seconds"),
        )
    )


def explore_gaps(
    conformed_events: DataFrame, gaps_minutes: Sequence[int] = GAPS_MINUTES
) -> DataFrame:
    """Profile sessions in conformed raw rows, keeping duplicates and outlier years and truncating times to minutes."""
    truncated_events = conformed_events.dropna(
        subset=["user_id", "event_ts"]
    ).withColumn(
        "event_ts", F.expr("event_ts - make_dt_interval(0, 0, 0, second(event_ts))")
    )
    measures = (
        VOLUME_MEASURES
        | FIRST_CLICK_MEASURES
        | min_max_measures("destination", "srch_destination_id")
    )
    count_columns = ["sessions", "booking_sessions", "booking_sessions_without_click"]
    report = (
        sessionize_at_gaps(truncated_events, gaps_minutes, measures)
        .groupBy("gap_minutes")
        .agg(
            F.expr("count(*) AS sessions"),
            F.expr("count_if(booking_row_count > 0) AS booking_sessions"),
            F.expr(
                "count_if(booking_row_count > 0 AND first_click_ts IS NULL) AS booking_sessions_without_click"
            ),
            F.count_if(has_multiple_values("destination")).alias(
                "multi_destination_sessions"
            ),
            *approx_quantiles("row_count", {"rows_p50": 0.5}),
            *approx_quantiles("weighted_event_count", {"events_p50": 0.5}),
            *approx_quantiles(duration_seconds() / 60, {"duration_min_p50": 0.5}),
        )
    )
    return fill_missing_keys(report, "gap_minutes", gaps_minutes, count_columns).select(
        "gap_minutes",
        *count_columns,
        percent("booking_sessions", "sessions").alias("booking_session_rate_pct"),
        percent("multi_destination_sessions", "sessions").alias(
            "multi_destination_session_pct"
        ),
        percent("booking_sessions_without_click", "booking_sessions").alias(
            "without_click_pct"
        ),
        "rows_p50",
        "events_p50",
        "duration_min_p50",
    )
