"""User-level marts: profiles, booking frequency and cohort retention."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staymart.functions.measures import (
    added_up,
    get_measure_dependencies,
    measure,
    total,
)
from staymart.operators.aggregates import count_distinct_by_key, summarize
from staymart.operators.colocation import apply_per_group

COHORT_GRAIN = ("cohort_month", "months_since_first_booking")

# Event columns required by `user_360` and its sessionization.
PROFILE_INPUTS = (
    "user_id",
    "event_ts",
    "event_date",
    "event_date_key",
    "date_key",
    "destination_id",
    "hotel_market_id",
    "lead_days",
    "stay_nights",
    "is_mobile",
    "is_package",
    "is_booking",
    "booking_value_proxy",
    "cnt",
    "distance_filled",
)

# Users with this many bookings or more fall into the last frequency bucket.
_MAX_FREQUENCY_BUCKET = 4


def _count_sessions_per_user(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy("user_id").agg(
        F.count("*").alias("sessions"),
        F.count_if("has_booking").alias("booking_sessions"),
    )


def user_360(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Build one profile per user. Recency is relative to the latest event date across all users."""
    avg_measures = (
        "avg_valid_lead_days",
        "avg_valid_stay_nights",
        "avg_distance_filled",
    )
    share_measures = ("package_booking_share", "mobile_row_share")
    totals, _ = get_measure_dependencies(
        ["weighted_events", "booking_value_proxy_total", *share_measures, *avg_measures]
    )
    activity_aggs = (
        *map(total, totals),
        F.expr("min(event_date) AS first_seen_date"),
        F.expr("max(event_date) AS last_seen_date"),
        F.expr("min(if(is_booking = 1, event_date, NULL)) AS first_booking_date"),
        F.expr("max(if(is_booking = 1, event_date, NULL)) AS last_booking_date"),
    )
    distinct_count_exprs = {
        "active_days": "date_key",
        "active_months": "date_key div 100",
        "distinct_destinations": "destination_id",
        "distinct_hotel_markets": "hotel_market_id",
    }

    def build_profiles(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("user_id")
            .agg(*activity_aggs)
            .join(
                count_distinct_by_key(df, ["user_id"], distinct_count_exprs), "user_id"
            )
        )

    return (
        apply_per_group(events, "user_id", build_profiles)
        .join(_count_sessions_per_user(sessions), "user_id")
        .withColumn("observation_end_date", events.agg(F.max("event_date")).scalar())
        .select(
            "user_id",
            "first_seen_date",
            "last_seen_date",
            "active_days",
            "active_months",
            "row_events",
            "weighted_events",
            "bookings",
            "first_booking_date",
            "last_booking_date",
            "booking_value_proxy_total",
            measure("avg_booking_value_proxy_per_booking").alias(
                "avg_booking_value_proxy"
            ),
            "package_bookings",
            measure("package_booking_share"),
            measure("mobile_row_share").alias("mobile_event_share"),
            "distinct_destinations",
            "distinct_hotel_markets",
            *map(measure, avg_measures),
            "sessions",
            "booking_sessions",
            F.expr(
                "bigint(datediff(observation_end_date, last_booking_date)) AS days_since_last_booking"
            ),
            F.expr("bookings / active_months AS booking_frequency"),
            F.expr("sessions / active_months AS session_frequency"),
            "observation_end_date",
        )
    )


def build_user_booking_stats(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute only the `user_360` columns used by `booking_frequency`, which need no distances or market ids."""
    return (
        summarize(
            events,
            ["user_id", "year_month"],
            "bookings",
            "package_bookings",
            "booking_value_proxy_total",
        )
        .groupBy("user_id")
        .agg(
            F.count("*").alias("active_months"),
            *map(
                added_up, ("bookings", "package_bookings", "booking_value_proxy_total")
            ),
        )
        .select("*", measure("package_booking_share"))
        .join(_count_sessions_per_user(sessions), "user_id")
    )


def _user_share() -> Column:
    """Return each row's share of all users.

    The unpartitioned window is safe: n bookings yield fewer than sqrt(2n) + 1 distinct booking counts.
    """
    return (F.col("users") / F.sum("users").over(Window.partitionBy())).alias(
        "user_share"
    )


def booking_frequency(users: DataFrame) -> DataFrame:
    """Bucket users by booking count and average the user metrics within each bucket."""
    metric_cols = (
        "sessions",
        "active_months",
        "booking_value_proxy_total",
        "package_booking_share",
    )
    averages = {
        f"avg_{metric.removesuffix('_total')}": F.avg(metric) for metric in metric_cols
    }
    return (
        users.groupBy(F.expr(f"int(least(bookings, {_MAX_FREQUENCY_BUCKET})) AS band"))
        .agg(
            F.count("*").alias("users"),
            *(average.alias(name) for name, average in averages.items()),
        )
        .select(
            F.expr(
                f"if(band = {_MAX_FREQUENCY_BUCKET}, '{_MAX_FREQUENCY_BUCKET}_plus', string(band)) AS booking_count_bucket"
            ),
            F.col("band").alias("booking_count_bucket_order"),
            "users",
            _user_share(),
            *averages,
        )
    )


def booking_frequency_exact(users: DataFrame) -> DataFrame:
    """Count users by their exact number of bookings."""
    return (
        users.groupBy("bookings")
        .agg(F.count("*").alias("users"))
        .select("*", _user_share())
    )


def retention_cohort(events: DataFrame) -> DataFrame:
    """Compute retention by first booking month and calendar months elapsed, omitting months with no bookings."""
    bookings = events.filter("is_booking = 1").withColumn(
        "month", F.trunc("event_date", "month")
    )
    # In both windows, each partition has at most one row per calendar month.
    cohorts = (
        summarize(
            bookings, ["user_id", "month"], "bookings", "booking_value_proxy_total"
        )
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
        .withColumn(
            "months_since_first_booking",
            F.months_between("month", "cohort_month").cast("bigint"),
        )
        .groupBy(*COHORT_GRAIN)
        .agg(
            F.count("*").alias("returned_bookers"),
            added_up("bookings"),
            added_up("booking_value_proxy_total"),
        )
        .withColumn(
            "cohort_users",
            F.max("returned_bookers").over(Window.partitionBy("cohort_month")),
        )
    )
    return cohorts.selectExpr(
        *COHORT_GRAIN,
        "cohort_users",
        "returned_bookers",
        "returned_bookers / cohort_users AS booking_retention_rate",
        "bookings",
        "booking_value_proxy_total",
    )
