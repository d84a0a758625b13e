"""Pre-load checks on a table of raw CSV lines (`file_name`, `line_no`, `dataset`, `line`)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymart.functions.csv_fields import field_count, split_fields, try_cast_field
from staymart.ingest.csv_files import DATASETS
from staymart.schema import TRAIN


def split_by_field_count(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split non-header lines into (valid, malformed) by whether their field count matches the dataset's schema."""
    expected_counts = ", ".join(
        f"'{dataset}', {len(schema)}L" for dataset, (_, schema) in DATASETS.items()
    )
    counts_df = lines.filter(
        (F.col("line_no") > 1) & F.col("dataset").isin(*DATASETS)
    ).select(
        "file_name",
        "line_no",
        "dataset",
        field_count(F.col("line")).alias("field_count"),
        F.expr(f"map({expected_counts})[dataset] AS expected_fields"),
        "line",
    )
    return counts_df.filter("field_count <=> expected_fields"), counts_df.filter(
        "NOT field_count <=> expected_fields"
    )


def compute_repeat_booker_shares(lines: DataFrame) -> DataFrame:
    """Return a one-row summary of repeat bookers in the train files, skipping lines with the wrong field count."""

    def parse_field(name: str) -> Column:
        text = F.when(F.col("is_whole"), F.col("fields")[TRAIN.names.index(name)])
        return try_cast_field(text, TRAIN[name].dataType).alias(name)

    return (
        lines.filter("dataset = 'train' AND line_no > 1")
        .select(split_fields(F.col("line")).alias("fields"))
        .withColumn("is_whole", F.size("fields") == len(TRAIN))
        .select("is_whole", parse_field("user_id"), parse_field("is_booking"))
        .groupBy("is_whole", "user_id")
        .agg(
            F.count("*").alias("line_count"),
            F.expr("count_if(is_booking = 1) AS bookings"),
        )
        .selectExpr(
            "coalesce(sum(if(is_whole, line_count, 0)), 0) AS processed_rows",
            "coalesce(sum(if(is_whole, 0, line_count)), 0) AS malformed_rows",
            "count(user_id) AS users",
            "count(if(bookings > 0, user_id, NULL)) AS bookers",
            "count(if(bookings > 1, user_id, NULL)) AS repeat_bookers",
        )
        .selectExpr(
            "*",
            "try_divide(repeat_bookers, users) AS repeat_share_of_users",
            "try_divide(repeat_bookers, bookers) AS repeat_share_of_bookers",
        )
    )
