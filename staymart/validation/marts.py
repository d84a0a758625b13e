"""Validate each mart's grain, value ranges and logical constraints, and build a column catalogue."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from staymart.marts.catalog import MARTS, Mart
from staymart.operators.columns import profile_columns
from staymart.operators.frames import literal_table, union_all
from staymart.operators.keys import count_key_violations

VIOLATION_COLUMNS = (
    "duplicate_grain_groups",
    "null_grain_rows",
    "bad_rate_values",
    "negative_count_values",
    "constraint_violations",
)
_GRAIN_VIOLATION_ALIASES = {
    "null_key_rows": "null_grain_rows",
    "duplicate_key_groups": "duplicate_grain_groups",
    "duplicate_key_rows": "duplicate_grain_rows",
}

# Match columns by name so that the same checks apply to marts read from CSV.
_RATE_COLUMN_PATTERN = re.compile(r".*_(rate|share)")
_COUNT_COLUMN_PATTERN = re.compile(
    r"(?!avg_|booking_value_|.*_per_)(.*_)?(rows|events|users|bookers|bookings|sessions|checkins|checkouts)(_.*)?"
)


def check_marts(
    spark: SparkSession,
    marts: Mapping[str, DataFrame],
    mart_names: Iterable[str] = MARTS,
) -> DataFrame:
    """Return one row per requested mart with its VIOLATION_COLUMNS counts and a `passed` flag.

    A mart that is missing or lacks a required column fails with a `problem` message and null counts.
    """
    schema_errors = {
        name: _find_schema_error(marts.get(name), MARTS[name]) for name in mart_names
    }
    error_rows = [(name, error) for name, error in schema_errors.items() if error]
    null_metrics = dict.fromkeys(
        ("row_count", "duplicate_grain_rows", *VIOLATION_COLUMNS),
        F.lit(None).cast("bigint"),
    )
    errors_df = literal_table(
        spark, error_rows, "mart_name string, problem string"
    ).withColumns(null_metrics)
    violation_dfs = (
        _count_violations(marts[name], MARTS[name]).withColumn("mart_name", F.lit(name))
        for name, error in schema_errors.items()
        if not error
    )
    return union_all([errors_df, *violation_dfs]).selectExpr(
        "*", f"({' + '.join(VIOLATION_COLUMNS)} = 0) IS TRUE AS passed"
    )


def _find_schema_error(df: DataFrame | None, mart: Mart) -> str | None:
    if df is None:
        return "mart is missing"
    missing_columns = [
        name
        for name in (*mart.grain, *(mart.part_of_whole or ()))
        if name not in df.columns
    ]
    return (
        f"columns are missing: {', '.join(missing_columns)}"
        if missing_columns
        else None
    )


def _count_violations(df: DataFrame, mart: Mart) -> DataFrame:
    def build_count_expr(pattern: re.Pattern, condition: str) -> str:
        columns = filter(pattern.fullmatch, df.columns)
        return (
            " + ".join(
                f"if(try_cast(`{name}` AS double) {condition}, 1, 0)"
                for name in columns
            )
            or "0"
        )

    return count_key_violations(
        df,
        mart.grain,
        bad_rate_values=build_count_expr(_RATE_COLUMN_PATTERN, "NOT BETWEEN 0 AND 1"),
        negative_count_values=build_count_expr(_COUNT_COLUMN_PATTERN, "< 0"),
        constraint_violations=(
            "if({} > {}, 1, 0)".format(*mart.part_of_whole)
            if mart.part_of_whole
            else "0"
        ),
    ).withColumnsRenamed(_GRAIN_VIOLATION_ALIASES)


def build_column_catalogue(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Profile every mart column. Distinct counts are skipped for doubles, whose last digits vary between runs."""
    grain_columns = [
        f"{name}.{column}" for name in marts for column in MARTS[name].grain
    ]
    return profile_columns(marts, lambda field: field.dataType != DoubleType()).select(
        F.col("table_name").alias("mart_name"),
        "column_name",
        "data_type",
        "row_count",
        "null_count",
        F.try_divide("null_count", "row_count").alias("null_share"),
        "distinct_count",
        F.concat_ws(".", "table_name", "column_name")
        .isin(grain_columns)
        .alias("is_grain_key"),
    )
