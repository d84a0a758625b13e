"""Readers for the raw input tables in a data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from staymart import schema
from staymart.errors import MissingInputError
from staymart.sources.tables import find_table

RAW_SCHEMAS = {
    "train_log": schema.TRAIN,
    "test_log": schema.TEST,
    "train_late": schema.DELIVERIES,
    "destinations": schema.DESTINATIONS,
    "csv_lines": schema.CSV_LINES,
    "mart_registry": schema.REGISTRY,
}


@dataclass(frozen=True)
class RawTables:
    """Reader for a directory of `<name>.parquet` tables or the raw layer of a warehouse.

    Set `with_late_rows` to include all late-arriving rows in the train log.
    """

    spark: SparkSession
    folder: str
    with_late_rows: bool = False

    @property
    def train(self) -> DataFrame:
        return self.read("train_log")

    @property
    def test(self) -> DataFrame:
        return self.read("test_log")

    @property
    def deliveries(self) -> DataFrame:
        return self.read("train_late")

    @property
    def destinations(self) -> DataFrame:
        return self.read("destinations")

    @property
    def csv_lines(self) -> DataFrame:
        return self.read("csv_lines")

    @property
    def registry(self) -> DataFrame:
        return self.read("mart_registry")

    def read(self, name: str) -> DataFrame:
        return self.require(name)[name]

    def require(self, *names: str) -> dict[str, DataFrame]:
        """Read the named tables. Raise MissingInputError listing all missing tables, or else all missing columns."""
        tables = {
            name: find_table(self.spark, self.folder, name, RAW_SCHEMAS[name])
            for name in names
        }
        if missing := [name for name, table in tables.items() if table is None]:
            raise MissingInputError(f"raw tables missing from {self.folder}", missing)
        if missing := [
            column for name in names for column in self._missing_columns(name)
        ]:
            raise MissingInputError(f"columns missing from {self.folder}", missing)
        if self.with_late_rows and "train_log" in tables:
            tables["train_log"] = tables["train_log"].unionByName(
                self.deliveries.select(*schema.LOG_COLUMNS)
            )
        return tables

    def _missing_columns(self, name: str) -> list[str]:
        """Return the schema columns missing from the table's files, which Spark would silently read as nulls."""
        actual_columns = find_table(self.spark, self.folder, name).columns
        return [
            f"{name}.{column}"
            for column in RAW_SCHEMAS[name].names
            if column not in actual_columns
        ]
