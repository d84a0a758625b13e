"""Reconcile totals across marts that aggregate the same events at different grains."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.operators.frames import literal_table, union_all


class MartTotal(NamedTuple):
    """The sum of a mart column, or the mart's row count if no column is given."""

    mart: str
    column: str | None = None


_TOTAL_ROWS = MartTotal("mart_product_daily", "row_events")
_TOTAL_BOOKINGS = MartTotal("mart_product_daily", "bookings")
_TOTAL_USERS = MartTotal("mart_user_360")

# Maps each published check name to the two totals that must be equal.
RECONCILIATION_CHECKS = {
    "product_vs_channel_row_events": (
        _TOTAL_ROWS,
        MartTotal("mart_channel_platform", "row_events"),
    ),
    "product_vs_channel_bookings": (
        _TOTAL_BOOKINGS,
        MartTotal("mart_channel_platform", "bookings"),
    ),
    "product_vs_destination_row_events": (
        _TOTAL_ROWS,
        MartTotal("mart_destination_performance", "row_events"),
    ),
    "product_vs_destination_bookings": (
        _TOTAL_BOOKINGS,
        MartTotal("mart_destination_performance", "bookings"),
    ),
    "product_vs_origin_row_events": (
        _TOTAL_ROWS,
        MartTotal("mart_origin_destination", "row_events"),
    ),
    "product_vs_origin_bookings": (
        _TOTAL_BOOKINGS,
        MartTotal("mart_origin_destination", "bookings"),
    ),
    "product_vs_calendar_events": (
        _TOTAL_ROWS,
        MartTotal("mart_travel_calendar_daily", "events_on_date"),
    ),
    "product_vs_calendar_bookings": (
        _TOTAL_BOOKINGS,
        MartTotal("mart_travel_calendar_daily", "bookings_made_on_date"),
    ),
    "product_vs_quality_rows": (
        _TOTAL_ROWS,
        MartTotal("mart_data_quality_daily", "rows"),
    ),
    "user360_vs_product_bookings": (
        MartTotal("mart_user_360", "bookings"),
        _TOTAL_BOOKINGS,
    ),
    "user360_vs_booking_frequency_users": (
        _TOTAL_USERS,
        MartTotal("mart_booking_frequency", "users"),
    ),
    "user360_vs_booking_frequency_exact_users": (
        _TOTAL_USERS,
        MartTotal("mart_booking_frequency_exact", "users"),
    ),
}
RECONCILED_MARTS = tuple(
    dict.fromkeys(
        total.mart for pair in RECONCILIATION_CHECKS.values() for total in pair
    )
)


def reconcile(spark: SparkSession, marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per reconciliation check. A missing mart or column gives a null total and fails the check."""
    placeholder_df = literal_table(
        spark,
        [(name, None, None) for name in RECONCILIATION_CHECKS],
        "check_name string, left_value bigint, right_value bigint",
    )
    return (
        union_all(
            [
                placeholder_df,
                *(
                    _compute_mart_totals(name, marts[name])
                    for name in RECONCILED_MARTS
                    if name in marts
                ),
            ]
        )
        .groupBy("check_name")
        .agg(
            F.max("left_value").alias("left_value"),
            F.max("right_value").alias("right_value"),
        )
        .selectExpr(
            "*",
            "left_value - right_value AS delta",
            "(left_value = right_value) IS TRUE AS passed",
        )
    )


def _compute_mart_totals(mart_name: str, mart_df: DataFrame) -> DataFrame:
    """Compute the mart's totals for every check that references it, in a single pass."""

    def build_total_expr(total: MartTotal) -> str:
        if total.mart != mart_name or total.column not in (None, *mart_df.columns):
            return "bigint(NULL)"
        return (
            f"bigint(coalesce(sum(`{total.column}`), 0))"
            if total.column
            else "count(*)"
        )

    check_structs = (
        f"struct('{check_name}' AS check_name, {build_total_expr(left)} AS left_value, {build_total_expr(right)} AS right_value)"
        for check_name, (left, right) in RECONCILIATION_CHECKS.items()
        if mart_name in (left.mart, right.mart)
    )
    return mart_df.agg(
        F.expr(f"array({', '.join(check_structs)})").alias("sides")
    ).select(F.inline("sides"))
