"""Dashboard views of the marts for retention and repeat bookings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staymart.functions.measures import added_up


def compute_retention_curve(cohorts: DataFrame) -> DataFrame:
    """Compute retention by months since first booking, over the cohorts with bookings at that month offset."""
    return (
        cohorts.groupBy("months_since_first_booking")
        .agg(*map(added_up, ("cohort_users", "returned_bookers", "bookings")))
        .selectExpr("*", "returned_bookers / cohort_users AS retention_rate")
    )


def compute_cohort_milestones(
    cohorts: DataFrame, month_offsets: Sequence[int] = (1, 3, 6)
) -> DataFrame:
    """Return each cohort's size and its non-cumulative retention rate at each of the given month offsets."""
    return cohorts.groupBy("cohort_month", "cohort_users").agg(
        *(
            F.expr(
                f"max(if(months_since_first_booking = {month}, booking_retention_rate, NULL)) AS retention_{month}"
            )
            for month in month_offsets
        )
    )


def compute_repeat_booking_funnel(
    booking_frequency: DataFrame, last_step: int = 20
) -> DataFrame:
    """Count users by number of bookings, capped at `last_step`, with the conversion rate to the next step."""
    # The unpartitioned windows are safe because there is only one row per funnel step.
    cumulative_window = Window.orderBy(F.desc("bookings"))
    return (
        booking_frequency.groupBy(
            F.least("bookings", F.lit(last_step)).alias("bookings")
        )
        .agg(added_up("users"))
        .withColumn("users_with_at_least", F.sum("users").over(cumulative_window))
        .withColumn("all_users", F.sum("users").over(Window.partitionBy()))
        .selectExpr(
            "bookings",
            f"bookings = {last_step} AS is_open_ended",
            "users",
            "users / all_users AS user_share",
            "users_with_at_least",
            f"if(bookings < {last_step}, users_with_at_least - users, NULL) / users_with_at_least AS next_booking_rate",
        )
    )
