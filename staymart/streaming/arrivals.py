"""Append-only streaming jobs for CSV ingestion and distance imputation."""

from pyspark.sql import DataFrame, SparkSession

from staymart.core.distance import apply_imputation_lookup, build_imputation_lookup
from staymart.core.events import CORE_COLUMN_MAPPING
from staymart.ingest.csv_files import read_lines, sorted_out
from staymart.operators.aggregates import summarize
from staymart.runtime import run_concurrently
from staymart.schema import TRAIN
from staymart.sources.scratch import materialized
from staymart.sources.tables import Table
from staymart.streaming.job import DEFAULT_BATCH_BYTES, StreamJob, create_landing_reader


def line_stream(
    spark: SparkSession, landing: str, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataFrame:
    """Stream raw lines from the CSV files arriving in `landing`."""
    return read_lines(create_landing_reader(spark, batch_bytes), landing)


class CsvLoadJob(StreamJob):
    """Ingests a `line_stream` of train files using the batch ingestion rules, recording each row's source file."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.rows = Table(spark, f"{folder}/rows")
        self.quarantine = Table(spark, f"{folder}/quarantine")

    def read(self) -> DataFrame:
        return self.rows.read()

    def file_report(self) -> DataFrame:
        """Return loaded and quarantined row counts per source file, with control totals for the loaded rows."""
        load_stats = summarize(
            self.read().withColumnsRenamed(CORE_COLUMN_MAPPING),
            ["source_file"],
            "row_events AS loaded_rows",
            "weighted_events",
            "bookings",
            "missing_distance_rows",
        )
        quarantine_stats = summarize(
            self.quarantine.read(), ["source_file"], "row_events AS quarantined_rows"
        )
        return quarantine_stats.join(load_stats, "source_file", "full").fillna(0)

    def _take_batch(self, batch_df: DataFrame, label: str) -> None:
        def append_once(table: Table, df: DataFrame) -> None:
            if not table.has(label):
                table.append(df, label)

        with sorted_out(batch_df, TRAIN) as (valid_df, invalid_df):
            run_concurrently(
                self.spark,
                lambda: append_once(self.rows, valid_df),
                lambda: append_once(self.quarantine, invalid_df),
            )


class DistanceFillJob(StreamJob):
    """Imputes missing distances in incoming log rows from a stored table of medians, which it never updates."""

    def __init__(self, spark: SparkSession, folder: str, medians: DataFrame):
        super().__init__(spark, folder)
        self.medians = medians
        self.rows = Table(spark, f"{folder}/rows")

    def read(self) -> DataFrame:
        """Return the rows after imputation, with the core layer's column names."""
        return self.rows.read()

    def _take_batch(self, batch_df: DataFrame, label: str) -> None:
        if not self.rows.has(label):
            events = batch_df.withColumnsRenamed(CORE_COLUMN_MAPPING)
            with materialized(
                build_imputation_lookup(events, self.medians)
            ) as lookup_df:
                self.rows.append(apply_imputation_lookup(events, lookup_df), label)
