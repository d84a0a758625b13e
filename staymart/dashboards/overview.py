"""Headline KPIs and their trends over time."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from staymart.functions.dates import date_from_key, year_month
from staymart.functions.measures import added_up, get_measure_dependencies, measure
from staymart.operators.aggregates import summarize
from staymart.operators.frames import combine_summaries, union_all

# Columns tracked for year-over-year mix drift, and data quality metrics charted by day.
MIX_COLUMNS = ("channel", "is_mobile", "is_package")
QUALITY_SERIES = (
    "missing_distance_share",
    "imputed_distance_share",
    "invalid_lead_time_share",
    "invalid_stay_share",
    "quality_issue_share",
)
_SESSION_METRICS = (
    "count(*) AS sessions",
    "count_if(has_booking) AS booking_sessions",
    "try_divide(count_if(has_booking), count(*)) AS session_booking_rate",
)


def compute_headline_metrics(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return a single row of KPIs for the full period."""
    volume_measures = (
        "row_events",
        "weighted_events",
        "bookings",
        "booking_row_rate",
        "booking_weighted_event_rate",
    )
    share_measures = (
        "mobile_row_share",
        "mobile_booking_share",
        "package_booking_share",
        "quality_issue_share",
        "missing_distance_share",
        "distance_imputed_share",
    )
    additive_measures, _ = get_measure_dependencies([*volume_measures, *share_measures])
    event_summary = summarize(
        events, ["event_date"], "active_users", *additive_measures
    ).agg(
        F.min("event_date").alias("min_event_date"),
        F.max("event_date").alias("max_event_date"),
        F.avg("active_users").alias("avg_daily_active_users"),
        *map(added_up, additive_measures),
    )
    user_summary = (
        sessions.groupBy("user_id")
        .agg(*map(F.expr, _SESSION_METRICS))
        .agg(
            F.expr("count(*) AS unique_users"),
            F.expr("count_if(booking_sessions > 0) AS unique_bookers"),
            added_up("sessions"),
            added_up("booking_sessions"),
        )
    )
    return combine_summaries(event_summary, user_summary).select(
        "min_event_date",
        "max_event_date",
        *map(measure, volume_measures),
        "unique_users",
        "unique_bookers",
        F.try_divide("unique_bookers", "unique_users").alias("unique_booker_share"),
        "avg_daily_active_users",
        "sessions",
        "booking_sessions",
        F.try_divide("booking_sessions", "sessions").alias("session_booking_rate"),
        *map(measure, share_measures),
    )


def compute_monthly_product_metrics(
    events: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Compute user activity, conversion, mobile shares and session metrics per month."""
    measures = (
        "row_events",
        "bookings",
        "booking_row_rate",
        "mobile_row_share",
        "mobile_booking_share",
    )
    additive_measures, _ = get_measure_dependencies(measures)
    monthly_events = (
        summarize(events, ["event_date"], "active_users", *additive_measures)
        .groupBy(year_month("event_date").alias("year_month"))
        .agg(
            F.sum("active_users").alias("user_days"),
            F.avg("active_users").alias("avg_daily_active_users"),
            *map(added_up, additive_measures),
        )
        .select(
            "year_month", "user_days", "avg_daily_active_users", *map(measure, measures)
        )
    )
    monthly_sessions = sessions.groupBy(
        year_month("session_start_ts").alias("year_month")
    ).agg(*map(F.expr, _SESSION_METRICS))
    return monthly_events.join(monthly_sessions, "year_month", "left").fillna(
        0, ["sessions", "booking_sessions"]
    )


def unpivot_daily_metrics(
    product: DataFrame, travel_calendar: DataFrame, data_quality: DataFrame
) -> DataFrame:
    """Unpivot the three daily marts into one long-format table of (full_date, metric, value)."""

    def unpivot_mart(mart: DataFrame, *metrics: str) -> DataFrame:
        metric_columns = [
            F.col(metric).cast("double").alias(metric) for metric in metrics
        ]
        daily_metrics = mart.select(
            date_from_key("date_key").alias("full_date"), *metric_columns
        )
        return daily_metrics.unpivot("full_date", list(metrics), "metric", "value")

    return union_all(
        [
            unpivot_mart(
                product.withColumnRenamed("booking_row_rate", "conversion"),
                "bookings",
                "conversion",
            ),
            unpivot_mart(travel_calendar, "checkins_on_date", "checkouts_on_date"),
            unpivot_mart(data_quality, *QUALITY_SERIES),
        ]
    )


def compute_travel_seasonality(travel_calendar: DataFrame) -> DataFrame:
    """Aggregate bookings and check-ins by month and by weekday."""
    return (
        travel_calendar.withColumns(
            {
                "month": F.col("year_month"),
                "weekday": F.date_format("full_date", "EEEE"),
            }
        )
        .unpivot(
            ["bookings_made_on_date", "checkins_on_date"],
            ["month", "weekday"],
            "cut",
            "period",
        )
        .groupBy("cut", "period")
        .agg(
            F.count("*").alias("calendar_days"),
            F.sum("bookings_made_on_date").alias("bookings_made"),
            F.sum("checkins_on_date").alias("checkins"),
            F.avg("checkins_on_date").alias("avg_checkins_per_day"),
        )
    )


def compute_mix_drift(events: DataFrame) -> DataFrame:
    """Compute each segment's monthly share and conversion rate, with their year-over-year changes."""

    def build_lag_window(lag_months: int, *partition_keys: str) -> WindowSpec:
        month_index = F.expr(
            "12 * int(left(year_month, 4)) + int(right(year_month, 2))"
        )
        return (
            Window.partitionBy(*partition_keys)
            .orderBy(month_index)
            .rangeBetween(-lag_months, -lag_months)
        )

    segments = (
        summarize(events, ["year_month", *MIX_COLUMNS], "row_events", "bookings")
        .unpivot(
            ["year_month", "row_events", "bookings"],
            list(MIX_COLUMNS),
            "dimension",
            "segment",
        )
        .groupBy("year_month", "dimension", "segment")
        .agg(added_up("row_events"), added_up("bookings"))
    )
    return segments.withColumns(
        {
            "month_events": F.sum("row_events").over(build_lag_window(0, "dimension")),
            "earlier_month_events": F.sum("row_events").over(
                build_lag_window(12, "dimension")
            ),
            "earlier_events": F.sum("row_events").over(
                build_lag_window(12, "dimension", "segment")
            ),
            "earlier_bookings": F.sum("bookings").over(
                build_lag_window(12, "dimension", "segment")
            ),
        }
    ).selectExpr(
        "year_month",
        "dimension",
        "segment",
        "row_events",
        "row_events / month_events AS row_share",
        "bookings / row_events AS booking_row_rate",
        "row_events / month_events - coalesce(earlier_events, 0) / earlier_month_events AS share_change",
        "bookings / row_events - earlier_bookings / earlier_events AS rate_change",
    )
