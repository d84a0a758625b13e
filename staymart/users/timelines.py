"""Per-user timeline metrics: event bursts, inactivity gaps and booking intervals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staymart.functions.dates import epoch_seconds


def timeline_gaps(events: DataFrame) -> DataFrame:
    """Return one row of timeline metrics per user.

    Events are aggregated by second, then by day, then by user. A window partition therefore holds at most
    one row per second of a day or per calendar day, regardless of how many events the user has.
    """
    prior_days_window = (
        Window.partitionBy("user_id")
        .orderBy("event_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    booking_date = F.expr("if(bookings > 0, event_date, NULL)")
    users = (
        _aggregate_user_days(events)
        .withColumns(
            {
                "pause": F.col("first_second")
                - F.max("last_second").over(prior_days_window),
                "wait": F.datediff(
                    booking_date, F.max(booking_date).over(prior_days_window)
                ),
            }
        )
        .groupBy("user_id")
        .agg(
            F.expr("sum(events) AS row_events"),
            F.expr("count(*) AS active_days"),
            F.expr("sum(tied_events) AS tied_events"),
            F.expr("max(burst) AS largest_burst"),
            F.expr(
                "max(greatest(gap, pause, if(tied_events > 0, 0L, NULL))) AS max_gap_seconds"
            ),
            F.expr("sum(bookings) AS bookings"),
            F.expr(
                "if(sum(bookings) > 1, coalesce(sum(wait), 0) / (sum(bookings) - 1), NULL)"
            ).alias("avg_days_between_bookings"),
            F.expr("sort_array(collect_list(wait)) AS waits"),
        )
        .withColumn("median_days_between_bookings", _median_booking_interval())
        .drop("waits")
    )
    return users.join(_count_repeat_cluster_bookings(events), "user_id", "left").fillna(
        0, ["repeat_cluster_bookings"]
    )


def _aggregate_user_days(events: DataFrame) -> DataFrame:
    """Aggregate to one row per user and active day, including the longest intraday `gap`."""
    intraday_window = Window.partitionBy("user_id", "event_date").orderBy("second")
    return (
        events.groupBy(
            "user_id", "event_date", epoch_seconds("event_ts").alias("second")
        )
        .agg(
            F.expr("count(*) AS events"), F.expr("count_if(is_booking = 1) AS bookings")
        )
        .withColumn("gap", F.col("second") - F.lag("second").over(intraday_window))
        .groupBy("user_id", "event_date")
        .agg(
            F.expr("sum(events) AS events"),
            F.expr("sum(events - 1) AS tied_events"),
            F.expr("max(events) AS burst"),
            F.expr("sum(bookings) AS bookings"),
            F.expr("max(gap) AS gap"),
            F.expr("min(second) AS first_second"),
            F.expr("max(second) AS last_second"),
        )
    )


def _median_booking_interval() -> Column:
    """Return the median of the `bookings - 1` intervals between bookings, in days.

    `waits` holds only the nonzero intervals between consecutive booking dates; the rest are zero.
    """
    num_intervals = F.col("bookings") - 1
    num_zeros = num_intervals - F.size("waits")

    def get_interval(rank: Column) -> Column:
        return F.when(
            rank >= num_zeros, F.get("waits", (rank - num_zeros).try_cast("int"))
        ).otherwise(0)

    median_rank = (num_intervals - 1) / 2
    return F.when(
        num_intervals > 0,
        (get_interval(F.floor(median_rank)) + get_interval(F.ceil(median_rank))) / 2,
    )


def _count_repeat_cluster_bookings(events: DataFrame) -> DataFrame:
    return (
        events.filter("is_booking = 1 AND hotel_cluster_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            F.expr(
                "count(*) - count(DISTINCT hotel_cluster_id) AS repeat_cluster_bookings"
            )
        )
    )
