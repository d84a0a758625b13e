"""Volume and data quality profiles of the raw log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymart.core.staging import conform_train
from staymart.functions.dates import in_calendar
from staymart.functions.measures import added_up, percent
from staymart.functions.quality import QUALITY_RULES
from staymart.operators.columns import profile_columns
from staymart.schema import FEATURE_COLUMNS, LOG_COLUMNS
from staymart.sources.scratch import materialize

_DATE_QUALITY_RULES = {
    name: QUALITY_RULES[f"q_{name}"]
    for name in (
        "missing_checkin",
        "missing_checkout",
        "checkin_before_event",
        "checkout_before_checkin",
        "same_day_stay",
    )
}


def volume_summary(train: DataFrame) -> DataFrame:
    """Return a one-row summary of rows, weighted events, clicks, bookings, duplicates and bookers without clicks."""
    breakdown = {
        "booking_rows": "sum(if(is_booking = 1, copies, 0))",
        "click_rows": "sum(if(is_booking = 0, copies, 0))",
        "weighted_events": "sum(copies * cnt)",
        "booking_events": "sum(if(is_booking = 1, copies * cnt, 0))",
        "click_events": "sum(if(is_booking = 0, copies * cnt, 0))",
        "multi_event_rows": "sum(if(cnt > 1, copies, 0))",
    }
    totals = {"row_count": "sum(copies)", "distinct_rows": "count(*)", **breakdown}
    return (
        train.groupBy(*LOG_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .groupBy("user_id")
        .agg(*(F.expr(sql).alias(name) for name, sql in totals.items()))
        .agg(
            *map(added_up, totals),
            F.count("user_id").alias("users"),
            F.expr(
                "count(if(booking_rows > 0 AND click_rows = 0, user_id, NULL)) AS bookers_without_click"
            ),
        )
        .select(
            "row_count",
            "distinct_rows",
            F.expr("row_count - distinct_rows AS duplicate_rows"),
            "users",
            "bookers_without_click",
            *breakdown,
            percent("booking_rows", "row_count").alias("booking_row_rate_pct"),
            percent("booking_events", "weighted_events").alias(
                "booking_event_rate_pct"
            ),
        )
    )


def column_profile(table: DataFrame) -> DataFrame:
    """Profile the missing values, cardinality and numeric range of each column."""
    return profile_columns({"table": table}).select(
        "column_name",
        "row_count",
        F.col("null_count").alias("missing_count"),
        percent("null_count", "row_count").alias("missing_pct"),
        "distinct_count",
        "min_value",
        "max_value",
    )


def date_quality(train: DataFrame) -> DataFrame:
    """Return one row with counts of missing, inconsistent and out-of-range dates, and each date's min and max."""
    stay_columns = {"checkin": "checkin_date", "checkout": "checkout_date"}
    return conform_train(train).agg(
        F.count("*").alias("row_count"),
        *(
            F.expr(f"count_if({rule}) AS {name}")
            for name, rule in _DATE_QUALITY_RULES.items()
        ),
        *(
            F.count_if(~in_calendar(column)).alias(f"outside_range_{name}")
            for name, column in stay_columns.items()
        ),
        *(
            F.expr(f"{agg_func}({column}) AS {agg_func}_{name}")
            for name, column in {"event_ts": "event_ts", **stay_columns}.items()
            for agg_func in ("min", "max")
        ),
    )


def value_distributions(train: DataFrame) -> DataFrame:
    """Compute full histograms of `cnt`, check-in year and check-out year."""
    attributes = {
        "cnt": F.col("cnt"),
        "checkin_year": F.year("checkin_date").cast("bigint"),
        "checkout_year": F.year("checkout_date").cast("bigint"),
    }
    bins = (
        conform_train(train)
        .withColumns(attributes)
        .unpivot([], list(attributes), "attribute", "value")
        .dropna()
        .groupBy("attribute", "value")
        .agg(F.count("*").alias("row_count"))
    )
    attribute_totals = bins.groupBy("attribute").agg(
        F.sum("row_count").alias("counted_rows")
    )
    # Safe to broadcast: one row per attribute.
    return bins.join(F.broadcast(attribute_totals), "attribute").select(
        *bins.columns, percent("row_count", "counted_rows").alias("row_pct")
    )


def destination_coverage(train: DataFrame, destinations: DataFrame) -> DataFrame:
    """Return one row with the feature table's coverage of searched destinations, and unused and incomplete ID counts."""
    search_totals = (
        train.filter("srch_destination_id IS NOT NULL")
        .groupBy("srch_destination_id")
        .agg(
            F.lit(1).alias("ids"),
            F.sum("cnt").alias("events"),
            F.expr("count_if(is_booking = 1) AS bookings"),
        )
    )
    feature_status = destinations.selectExpr(
        "srch_destination_id",
        f"exists(array({', '.join(FEATURE_COLUMNS)}), value -> value IS NULL) AS is_incomplete",
    )

    def compute_coverage(measure: str) -> Column:
        return percent(
            F.expr(f"sum(if(is_incomplete IS NULL, 0, coalesce({measure}, 0)))"),
            F.sum(measure),
        )

    return search_totals.join(feature_status, "srch_destination_id", "full").agg(
        F.count("ids").alias("train_destination_ids"),
        F.expr(
            "count_if(ids IS NOT NULL AND is_incomplete IS NOT NULL) AS covered_ids"
        ),
        F.expr("count_if(is_incomplete IS NULL) AS missing_ids"),
        compute_coverage("ids").alias("coverage_pct"),
        compute_coverage("events").alias("event_coverage_pct"),
        compute_coverage("bookings").alias("booking_coverage_pct"),
        F.expr("count_if(ids IS NULL) AS unused_ids"),
        F.count_if("is_incomplete").alias("incomplete_ids"),
    )


def find_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Return destinations with duplicate feature vectors, which a model cannot distinguish."""
    groups = vectors.groupBy("features").agg(
        F.min("destination_id").alias("lowest_twin_id"),
        F.count("*").alias("twin_count"),
    )
    return vectors.join(materialize(groups.filter("twin_count > 1")), "features").drop(
        "features"
    )


def compare_runs(previous_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare control totals of `previous_df` before and after appending `new_df`, in a single pass over both."""
    row_conditions = {
        "rows": "true",
        "click_rows": "is_booking = 0",
        "booking_rows": "is_booking = 1",
        "missing_distance": QUALITY_RULES["distance_is_missing"],
        **_DATE_QUALITY_RULES,
    }
    totals = {
        "distinct_rows": "count(*)",
        "weighted_events": "sum(copies * cnt)",
        **{
            name: f"sum(if({condition}, copies, 0))"
            for name, condition in row_conditions.items()
        },
    }
    runs = ("previous", "current")
    run_metrics = (
        previous_df.selectExpr(*LOG_COLUMNS, "true AS was_there")
        .unionByName(new_df.selectExpr(*LOG_COLUMNS, "false AS was_there"))
        .groupBy(*LOG_COLUMNS)
        .agg(F.count_if("was_there").alias("previous"), F.count("*").alias("current"))
        .transform(conform_train)
        .selectExpr(
            "*", "stack(2, 'previous', previous, 'current', current) AS (run, copies)"
        )
        .filter("copies > 0")
        .groupBy("run", "user_id")
        .agg(*(F.expr(sql).alias(name) for name, sql in totals.items()))
        .groupBy("run")
        .agg(*map(added_up, totals), F.count("user_id").alias("users"))
    )

    def build_comparison_expr(metric: str) -> str:
        values = (
            f"coalesce(max(if(run = '{run}', {metric}, NULL)), 0) AS {run}_value"
            for run in runs
        )
        return f"struct('{metric}' AS metric, {', '.join(values)})"

    return (
        run_metrics.selectExpr(
            f"array({', '.join(map(build_comparison_expr, run_metrics.columns[1:]))}) AS metrics"
        )
        .select(F.inline("metrics"))
        .selectExpr(
            "*",
            "current_value - previous_value AS delta",
            "current_value = previous_value AS is_match",
        )
    )
