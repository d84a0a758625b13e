"""CSV line checks and export jobs for a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from staymart.ingest.exports import export_location_codes
from staymart.ingest.line_checks import (
    compute_repeat_booker_shares,
    split_by_field_count,
)
from staymart.sources.raw import RawTables
from staymart.sources.warehouse import RAW, Warehouse


def quarantine_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write lines with the wrong field count to a separate quarantine table and return them."""
    valid_df, malformed_df = split_by_field_count(RawTables(spark, data_dir).csv_lines)
    tables = Warehouse.scratch(spark).write_all(
        RAW, {"lines_accepted": valid_df, "lines_quarantine": malformed_df}
    )
    return tables["lines_quarantine"]


def repeat_bookers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of users who booked more than once, directly from the raw train CSV lines."""
    return compute_repeat_booker_shares(RawTables(spark, data_dir).csv_lines)


def export_location_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the location and channel codes of the test log, and return their distinct combinations."""
    extracts = export_location_codes(
        RawTables(spark, data_dir).test, Warehouse.scratch(spark)
    )
    return extracts["location_code_combinations"]
