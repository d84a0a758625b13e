"""Approximate distinct user and booker counts for overlapping groups, using HyperLogLog sketches.

Distinct counts are not additive, but sketches are mergeable. Sketches are built once at the finest grain
and then unioned for each coarser group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from staymart.functions.measures import added_up, total
from staymart.sources.scratch import materialize

# 2^14 registers give a standard error of 0.8% and near-exact counts for small groups.
_HLL_PRECISION = 14
_SKETCH_EXPRESSIONS = {
    "active_users": "user_id",
    "bookers": "if(is_booking = 1, user_id, NULL)",
}

WINDOWS_DAYS = (30, 90, 365)
ROLLUP_COLUMNS = ("year_month", "channel", "is_mobile", "hotel_country")


def _sketch_aggregates() -> list[Column]:
    return [
        F.hll_sketch_agg(F.expr(expr), _HLL_PRECISION).alias(name)
        for name, expr in _SKETCH_EXPRESSIONS.items()
    ]


def audience_cube(
    events: DataFrame, dimensions: Sequence[str] = ROLLUP_COLUMNS
) -> DataFrame:
    """Compute event volume and estimated audience size for every subset of `dimensions`.

    `rolled_up` is the grouping ID, with a bit set for each omitted dimension.
    """
    return (
        events.groupBy(*dimensions)
        .agg(total("row_events"), total("bookings"), *_sketch_aggregates())
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            added_up("row_events"),
            added_up("bookings"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in _SKETCH_EXPRESSIONS
            ),
        )
        .select(
            "rolled_up", *dimensions, "row_events", "bookings", *_SKETCH_EXPRESSIONS
        )
    )


def trailing_audience(
    events: DataFrame, windows_days: Sequence[int] = WINDOWS_DAYS
) -> DataFrame:
    """Compute event volume and estimated audience size for trailing windows ending on each day in the event range.

    Dates are bucketed into blocks of the window length. Each window is a prefix of one block plus a suffix of
    the previous one, so two cumulative sketch unions cover all windows, instead of one union per day per window.
    """
    daily_df = materialize(
        events.groupBy(F.col("event_date").alias("full_date")).agg(
            total("row_events"), *_sketch_aggregates()
        )
    )
    # Start the date spine one window early so that the first block is complete.
    date_spine = (
        daily_df.selectExpr("min(full_date) AS first_day", "max(full_date) AS last_day")
        .withColumn("window_days", F.explode(F.lit(list(windows_days))))
        .withColumn(
            "full_date", F.expr("explode(sequence(first_day - window_days, last_day))")
        )
        .join(daily_df, "full_date", "left")
    )
    block_window = Window.partitionBy(
        "window_days", F.expr("unix_date(full_date) div window_days")
    )
    prefix_window = block_window.orderBy("full_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    suffix_window = block_window.orderBy(F.desc("full_date")).rowsBetween(
        Window.unboundedPreceding, -1
    )

    def aggregate_over(window: WindowSpec) -> DataFrame:
        sketches = {
            name: F.hll_union_agg(name).over(window) for name in _SKETCH_EXPRESSIONS
        }
        return date_spine.withColumns(
            {"row_events": F.sum("row_events").over(window), **sketches}
        )

    return (
        aggregate_over(prefix_window)
        .unionByName(
            aggregate_over(suffix_window).withColumn(
                "full_date", F.date_add("full_date", "window_days")
            )
        )
        .filter("full_date BETWEEN first_day AND last_day")
        .groupBy("full_date", "window_days")
        .agg(
            added_up("row_events"),
            *(_merged_estimate(name).alias(name) for name in _SKETCH_EXPRESSIONS),
        )
    )


def _merged_estimate(sketch_col: str) -> Column:
    # A union over no sketches yields an empty sketch at default precision. Skip it so it can't lower the precision.
    return F.hll_sketch_estimate(
        F.hll_union_agg(F.when(F.col("row_events") > 0, F.col(sketch_col)))
    )
