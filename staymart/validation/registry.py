"""Validate the manually maintained registry of marts and metrics, and evaluate its metrics.

Metric names have the form `function__column`. All names must match exactly.
"""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from staymart.dashboards.charts import Chart, build_chart_points
from staymart.marts.catalog import MARTS
from staymart.operators.frames import literal_table, union_all

# Aggregate functions supported in metric definitions.
METRIC_FUNCTIONS = ("sum", "avg", "min", "max", "count")


def parse_metric_definitions(registry_df: DataFrame) -> DataFrame:
    """Return one row per mart and distinct metric, with its `function` and `column_name` (null if malformed)."""
    return (
        registry_df.select(
            "mart_name",
            F.explode(F.array_distinct(F.array_compact("metrics"))).alias("metric"),
        )
        .withColumn("parts", F.split("metric", "__", 2))
        .selectExpr(
            "*",
            "if(size(parts) = 2, parts[0], NULL) AS function",
            "get(parts, 1) AS column_name",
        )
        .drop("parts")
    )


def check_registry(registry_df: DataFrame, marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return the status of every mart, time column and metric, validated against the actual schemas of `marts`."""
    known_marts_df = literal_table(
        registry_df.sparkSession,
        [(name, True) for name in MARTS],
        "mart_name string, is_known boolean",
    )
    mart_status_df = (
        registry_df.selectExpr("mart_name", "true AS is_registered")
        .join(known_marts_df, "mart_name", "full")
        .selectExpr(
            "mart_name",
            "'mart' AS kind",
            "mart_name AS item",
            "if(is_known, if(is_registered, 'ok', 'not_registered'), 'unknown_mart') AS status",
        )
    )
    return mart_status_df.unionByName(
        _resolve_entries(registry_df, marts).select(*mart_status_df.columns)
    )


def _resolve_entries(
    registry_df: DataFrame, marts: Mapping[str, DataFrame]
) -> DataFrame:
    """Resolve each known mart's time column and metrics against its schema and assign each a status."""
    columns_df = literal_table(
        registry_df.sparkSession,
        [
            (name, field.name, isinstance(field.dataType, NumericType))
            for name in marts
            for field in marts[name].schema
        ],
        "mart_name string, column_name string, is_numeric boolean",
    )
    registry_df = registry_df.filter(F.col("mart_name").isin(*MARTS))
    time_columns_df = registry_df.filter("time_column <> ''").selectExpr(
        "mart_name",
        "'time_column' AS kind",
        "time_column AS item",
        "time_column AS column_name",
    )
    metrics_df = (
        parse_metric_definitions(registry_df)
        .withColumnRenamed("metric", "item")
        .withColumn("kind", F.lit("metric"))
    )
    status = (
        F.when(F.col("column_name").isNull(), "malformed")
        .when(~F.col("function").isin(*METRIC_FUNCTIONS), "unsupported_function")
        .when(F.col("is_numeric").isNull(), "missing_column")
        .otherwise("ok")
    )
    entries_df = union_all([time_columns_df, metrics_df])
    return entries_df.join(columns_df, ["mart_name", "column_name"], "left").withColumn(
        "status", status
    )


def evaluate_metrics(
    registry_df: DataFrame, marts: Mapping[str, DataFrame]
) -> DataFrame:
    """Evaluate every valid metric over its whole mart (period `all`) and per value of the mart's time column."""
    base_charts = list(_iter_registered_charts(registry_df, marts))
    charts = [
        *(chart._replace(axis=None) for chart in base_charts),
        *(chart for chart in base_charts if chart.axis),
    ]
    return _build_series(registry_df.sparkSession, charts, marts).select(
        "mart_name", "metric", "period", "value"
    )


def build_grouped_series(
    registry_df: DataFrame, marts: Mapping[str, DataFrame]
) -> DataFrame:
    """Build time series of valid metrics for marts with a composite key, grouped by each non-time key column."""
    charts = [
        chart._replace(group_by=column)
        for chart in _iter_registered_charts(registry_df, marts)
        for column in MARTS[chart.mart].grain
        if len(MARTS[chart.mart].grain) > 1 and column != chart.axis
    ]
    return _build_series(registry_df.sparkSession, charts, marts)


def _iter_registered_charts(
    registry_df: DataFrame, marts: Mapping[str, DataFrame]
) -> Iterator[Chart]:
    """Yield a chart for each mart with valid metrics, using its time column as the axis if that is also valid."""
    # Safe to collect: at most one row per mart, column and function, regardless of registry size.
    valid_entries = (
        _resolve_entries(registry_df, marts)
        .filter(
            "status = 'ok' AND (kind = 'time_column' OR function = 'count' OR is_numeric)"
        )
        .collect()
    )
    time_columns = {
        row.mart_name: row.item for row in valid_entries if row.kind == "time_column"
    }
    for name in marts:
        if metrics := sorted(
            row.item
            for row in valid_entries
            if (row.mart_name, row.kind) == (name, "metric")
        ):
            yield Chart(name, time_columns.get(name), metrics)


def _build_series(
    spark: SparkSession, charts: list[Chart], marts: Mapping[str, DataFrame]
) -> DataFrame:
    def build_points(chart: Chart) -> DataFrame:
        mart_df = (
            marts[chart.mart].dropna(subset=[chart.axis])
            if chart.axis
            else marts[chart.mart]
        )
        labels = {"mart_name": F.lit(chart.mart), "group_column": F.lit(chart.group_by)}
        return (
            build_chart_points(mart_df, chart)
            .withColumns(labels)
            .withColumnRenamed("axis_value", "period")
        )

    schema = "mart_name string, group_column string, group_value string, period string, metric string, value double"
    return union_all([literal_table(spark, [], schema), *map(build_points, charts)])
