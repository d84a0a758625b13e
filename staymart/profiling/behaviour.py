"""User behaviour profiles of the raw log: searches and bookings by time, destination and lead time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staymart.core.staging import conform_train
from staymart.functions.measures import percent
from staymart.functions.trips import bucketize
from staymart.operators.aggregates import summarize, top_n_per_group
from staymart.operators.frames import join_null_safe
from staymart.operators.quantiles import approx_quantiles

# Dimensions used for concentration metrics and for product segmentation.
CONCENTRATION_COLUMNS = (
    "srch_destination_id",
    "hotel_market",
    "hotel_cluster",
    "channel",
)
SEGMENT_COLUMNS = (
    "is_mobile",
    "is_package",
    "channel",
    "posa_continent",
    "hotel_continent",
)

# Fine-grained lead time buckets (days from search to check-in), mapped to their inclusive lower bounds.
LEAD_BUCKETS = {
    "0": 0,
    "1-3": 1,
    "4-7": 4,
    "8-14": 8,
    "15-30": 15,
    "31-60": 31,
    "61-120": 61,
    "121+": 121,
}

_VOLUME_MEASURES = (
    "row_events AS row_count",
    "weighted_events AS events",
    "weighted_bookings AS booking_events",
)


def _booking_event_rate() -> Column:
    return percent("booking_events", "events").alias("booking_event_rate_pct")


def _herfindahl_index() -> Column:
    return F.expr("try_divide(sum(pow(events, 2)), pow(sum(events), 2)) AS hhi")


def _quantiles(column: str, alias_template: str, *percentiles: int) -> list[Column]:
    return approx_quantiles(
        column,
        {
            alias_template.format(f"p{percentile}"): percentile / 100
            for percentile in percentiles
        },
    )


def multiplicity_by_outcome(train: DataFrame) -> DataFrame:
    """Summarize the distribution of `cnt` for clicks, bookings and rows with a null `is_booking`."""
    return train.groupBy("is_booking").agg(
        F.count("*").alias("row_count"),
        F.expr("coalesce(sum(cnt), 0) AS weighted_events"),
        F.avg("cnt").alias("mean_cnt"),
        F.min("cnt").alias("min_cnt"),
        F.max("cnt").alias("max_cnt"),
        *_quantiles("cnt", "{}_cnt", 50, 95, 99),
    )


def multiplicity_by_segment(train: DataFrame, heavy_threshold: int = 10) -> DataFrame:
    """Profile `cnt` by segment, including the share of rows at or above `heavy_threshold`, which skew weighted metrics."""
    is_heavy = F.col("cnt") >= heavy_threshold
    return (
        conform_train(train)
        .withColumn("month", F.expr("100L * year(event_date) + month(event_date)"))
        .unpivot(
            "cnt",
            ["channel", "is_mobile", "is_package", "month"],
            "dimension",
            "segment",
        )
        .groupBy("dimension", "segment")
        .agg(
            F.count("cnt").alias("row_count"),
            F.avg("cnt").alias("mean_cnt"),
            F.max("cnt").alias("max_cnt"),
            percent(F.expr("count_if(cnt > 1)"), F.count("cnt")).alias(
                "multi_event_row_pct"
            ),
            percent(F.count_if(is_heavy), F.count("cnt")).alias("heavy_row_pct"),
            percent(
                F.sum(F.when(is_heavy, F.col("cnt")).otherwise(0)), F.sum("cnt")
            ).alias("heavy_event_pct"),
        )
    )


def monthly_concentration(train: DataFrame) -> DataFrame:
    """Compute the top value's event share and the Herfindahl-Hirschman index per month and dimension."""
    df = conform_train(train).withColumn("month", F.trunc("event_date", "month"))
    unpivoted = df.unpivot(
        ["month", "cnt"], list(CONCENTRATION_COLUMNS), "dimension", "value"
    )
    return (
        summarize(
            unpivoted, ["month", "dimension", "value"], "weighted_events AS events"
        )
        .groupBy("month", "dimension")
        .agg(
            F.count("*").alias("value_count"),
            F.sum("events").alias("events"),
            percent(F.max("events"), F.sum("events")).alias("top_share_pct"),
            _herfindahl_index(),
        )
    )


def concentration(train: DataFrame, top_n: int = 15) -> DataFrame:
    """Return each dimension's `top_n` values by events, with the Herfindahl-Hirschman index over all its values."""
    unpivoted = train.unpivot("cnt", list(CONCENTRATION_COLUMNS), "dimension", "value")
    value_totals = summarize(
        unpivoted, ["dimension", "value"], "weighted_events AS events"
    )
    dimension_totals = value_totals.groupBy("dimension").agg(
        F.sum("events").alias("all_events"), _herfindahl_index()
    )
    top_values = top_n_per_group(
        value_totals,
        ["dimension"],
        [F.desc("events"), F.asc_nulls_last("value")],
        top_n,
    )
    cumulative_events = F.sum("events").over(
        Window.partitionBy("dimension").orderBy("position")
    )
    return top_values.join(dimension_totals, "dimension").select(
        "dimension",
        "position",
        "value",
        "events",
        percent("events", "all_events").alias("event_share_pct"),
        percent(cumulative_events, "all_events").alias("cumulative_share_pct"),
        "hhi",
    )


def segment_rates(train: DataFrame, min_rows: int = 1000) -> DataFrame:
    """Compute row-level and event-weighted booking rates for each product segment with at least `min_rows` rows."""
    return (
        train.unpivot(
            ["cnt", "is_booking"], list(SEGMENT_COLUMNS), "dimension", "segment"
        )
        .groupBy("dimension", "segment")
        .agg(
            F.count("*").alias("row_count"),
            F.expr("coalesce(sum(cnt), 0) AS events"),
            F.expr("100 * avg(is_booking) AS booking_row_rate_pct"),
            F.expr("coalesce(sum(if(is_booking = 1, cnt, 0)), 0) AS booking_events"),
        )
        .filter(F.col("row_count") >= min_rows)
        .select(
            "dimension",
            "segment",
            "row_count",
            "events",
            "booking_row_rate_pct",
            _booking_event_rate(),
        )
    )


def monthly_activity(train: DataFrame) -> DataFrame:
    """Aggregate activity, weighted booking rate and user counts by month; rows without a timestamp get a null month."""
    df = conform_train(train).withColumn("month", F.trunc("event_date", "month"))
    return summarize(
        df, ["month"], *_VOLUME_MEASURES, "active_users", "bookers"
    ).select(
        "month",
        "row_count",
        "events",
        "booking_events",
        _booking_event_rate(),
        "active_users",
        "bookers",
    )


def lead_and_stay_quantiles(train: DataFrame) -> DataFrame:
    """Return one row of approximate lead time and stay length quantiles, over rows where both are non-negative."""
    return (
        conform_train(train)
        .selectExpr(
            "datediff(checkin_date, event_date) AS lead",
            "datediff(checkout_date, checkin_date) AS stay",
        )
        .selectExpr(
            *(
                f"if(lead >= 0 AND stay >= 0, {column}, NULL) AS {column}"
                for column in ("lead", "stay")
            )
        )
        .agg(
            F.count("lead").alias("row_count"),
            *_quantiles("lead", "lead_{}", 10, 50, 90, 99),
            *_quantiles("stay", "stay_{}", 10, 50, 90, 99),
        )
    )


def booking_rate_by_lead_bucket(train: DataFrame) -> DataFrame:
    """Compute the weighted booking rate by lead time bucket; a check-in before the search is `invalid`."""
    df = (
        conform_train(train)
        .withColumn("lead", F.datediff("checkin_date", "event_date"))
        .withColumn(
            "lead_bucket",
            F.when(F.col("lead") < 0, "invalid").otherwise(
                bucketize("lead", LEAD_BUCKETS)
            ),
        )
        .filter("lead IS NOT NULL")
    )
    return summarize(df, ["lead_bucket"], *_VOLUME_MEASURES).select(
        "lead_bucket", "row_count", "events", _booking_event_rate()
    )


def user_frequency(train: DataFrame) -> DataFrame:
    """Return a one-row summary of how often users return, book and revisit destinations."""
    df = conform_train(train).filter("user_id IS NOT NULL")
    active_days = df.groupBy("user_id").agg(
        F.count_distinct("event_date").alias("active_days")
    )
    users = (
        summarize(df, ["user_id", "srch_destination_id"], *_VOLUME_MEASURES)
        .groupBy("user_id")
        .agg(
            F.sum("events").alias("events"),
            F.sum("booking_events").alias("booking_events"),
            F.count("srch_destination_id").alias("destinations"),
            F.expr(
                "count(if(events > 1, srch_destination_id, NULL)) AS repeated_destinations"
            ),
            F.expr(
                "count(if(booking_events > 0, srch_destination_id, NULL)) AS booked_destinations"
            ),
        )
        .join(active_days, "user_id")
    )
    measures = ("active_days", "events", "booking_events", "destinations")
    return users.agg(
        F.count("*").alias("users"),
        F.expr("count_if(booking_events > 0) AS users_with_booking"),
        F.expr("count_if(active_days = 1) AS single_day_users"),
        percent(F.expr("count_if(repeated_destinations > 0)"), F.count("*")).alias(
            "repeat_destination_pct"
        ),
        percent(F.expr("count_if(booked_destinations > 1)"), F.count("*")).alias(
            "multi_booked_destination_pct"
        ),
        *(
            quantile
            for name in measures
            for quantile in _quantiles(name, name + "_{}", 50, 90)
        ),
    )


def top_destinations(
    train: DataFrame, top_n: int = 30, min_events: int = 1000
) -> DataFrame:
    """Return the `top_n` destinations by events. Distinct users and clusters are counted only for these."""
    key = ["srch_destination_id"]
    volumes = summarize(train, key, *_VOLUME_MEASURES).filter(
        F.col("events") >= min_events
    )
    sort_order = [F.desc("events"), F.asc_nulls_last("srch_destination_id")]
    top_volumes = top_n_per_group(
        volumes.orderBy(*sort_order).limit(top_n), [], sort_order, top_n
    )
    return (
        join_null_safe(train, F.broadcast(top_volumes), key)
        .groupBy("position", *volumes.columns)
        .agg(
            F.count_distinct("user_id").alias("users"),
            F.count_distinct("hotel_cluster").alias("hotel_clusters"),
        )
        .select(
            "position",
            *volumes.columns,
            _booking_event_rate(),
            "users",
            "hotel_clusters",
        )
    )
