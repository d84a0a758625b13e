"""Declarative charts, each defined by a mart, an axis, metrics and a grouping column."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.operators.frames import union_with_label


class Chart(NamedTuple):
    """Chart definition with one series per metric and `group_by` value.

    Metrics use the registry's `function__column` format. Without an `axis`, each series is a single point.
    `top` limits the chart to the top N points by the first metric.
    """

    mart: str
    axis: str | None
    metrics: Sequence[str]
    group_by: str | None = None
    top: int | None = None


OVERVIEW_CHARTS = {
    "bookings_by_day": Chart("mart_product_daily", "date_key", ["sum__bookings"]),
    "conversion_by_day": Chart(
        "mart_product_daily", "date_key", ["avg__booking_row_rate"]
    ),
    "bookings_by_channel": Chart("mart_channel_platform", "channel", ["sum__bookings"]),
    "top_destinations": Chart(
        "mart_destination_performance", "destination_id", ["sum__bookings"], top=100
    ),
}


def get_required_marts(charts: Mapping[str, Chart] = OVERVIEW_CHARTS) -> list[str]:
    return sorted({chart.mart for chart in charts.values()})


def build_overview_points(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per overview chart and axis value."""
    points = {
        name: build_chart_points(marts[chart.mart], chart)
        for name, chart in OVERVIEW_CHARTS.items()
    }
    return union_with_label(points, "chart").select("chart", "axis_value", "value")


def build_chart_points(mart: DataFrame, chart: Chart) -> DataFrame:
    """Return one row per `group_value`, `axis_value` (both strings) and `metric`, using a single aggregation."""
    group_keys = {"group_value": chart.group_by, "axis_value": chart.axis}
    agg_exprs = [
        F.call_function(*metric.split("__", 1)).cast("double").alias(metric)
        for metric in chart.metrics
    ]
    points = mart.groupBy(*filter(None, group_keys.values())).agg(*agg_exprs)
    if chart.top:
        tiebreakers = map(F.asc_nulls_last, filter(None, group_keys.values()))
        points = points.orderBy(F.desc(chart.metrics[0]), *tiebreakers).limit(chart.top)
    labels = (
        (F.col(column) if column else F.lit("all")).cast("string").alias(name)
        for name, column in group_keys.items()
    )
    return points.select(*labels, *chart.metrics).unpivot(
        list(group_keys), None, "metric", "value"
    )
