"""Warehouse of versioned tables, organized into one folder per layer."""

import time
import uuid
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from staymart.errors import MissingInputError, StaleInputError, WarehouseError
from staymart.runtime import map_concurrently
from staymart.sources.files import Location
from staymart.sources.scratch import ScratchFolder
from staymart.sources.tables import Table

RAW = "raw"
STAGING = "staging"
CORE = "core"
MART = "marts"
SERVING = "serving"
REPORTS = "reports"
TABLE_LAYERS = (RAW, STAGING, CORE, MART, SERVING)


@dataclass(frozen=True)
class Warehouse:
    """A collection of tables stored under `<root>/<layer>/<name>`.

    Writing a table registers it as the temp view `<layer>_<name>`. If `database` is set, a persistent view is
    also created in the catalog, so dashboards and other applications always see the latest version.

    Only the last two versions of a table written by one run are retained. Versions from earlier runs are never
    deleted; `superseded_folders` lists them.
    """

    spark: SparkSession
    root: str
    database: str | None = None
    build_id: str = ""
    _tables: dict[tuple[str, str, str], Table] = field(
        default_factory=dict, repr=False, compare=False
    )

    def __post_init__(self) -> None:
        if self.database and not self.database.isidentifier():
            raise ValueError(
                f"a database name holds only letters, digits and underscores: {self.database!r}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty temporary warehouse that lasts for the lifetime of the application."""
        return cls(spark, ScratchFolder(spark).path)

    def new_build(self) -> "Warehouse":
        """Return a copy of this warehouse that labels all its writes with a new build ID."""
        return replace(self, build_id=f"{time.time_ns()}-{uuid.uuid4().hex[:6]}")

    def on_build_of(self, **names_by_layer: Collection[str]) -> "Warehouse":
        """Return a copy of this warehouse that labels all its writes with the build ID of the given tables.

        Raises an error listing any that are missing, or stale relative to the event fact table or to each other.
        """
        self.require(**names_by_layer)
        build_ids = {
            f"{layer}.{name}": self.build_of(layer, name)
            for layer, names in names_by_layer.items()
            for name in names
        }
        latest_build_id = self.build_of(CORE, "fct_event") or max(
            build_ids.values(), default=""
        )
        if stale_tables := [
            name for name, build_id in build_ids.items() if build_id != latest_build_id
        ]:
            raise StaleInputError(stale_tables)
        return replace(self, build_id=latest_build_id)

    def build_of(self, layer: str, name: str) -> str | None:
        """Return the build ID of the table's latest version, or None if it has never been written."""
        versions = self.table(layer, name).versions()
        return versions[-1].label if versions else None

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def table(self, layer: str, name: str) -> Table:
        return self._table(layer, name, "parquet")

    def report(self, name: str, file_format: str) -> Table:
        """Return a CSV or JSON report table for consumers outside Spark."""
        return self._table(REPORTS, name, file_format)

    def read(self, layer: str, name: str) -> DataFrame:
        return self.table(layer, name).read()

    def write(self, layer: str, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite and register the table, and return the written rows."""
        table = self.table(layer, name)
        table.replace(rows, self.build_id)
        written_df = self.register(layer, name)
        table.discard_own_leftovers()
        return written_df

    def write_all(
        self, layer: str, tables: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Write several independent tables concurrently."""
        return map_concurrently(
            self.spark, tables, lambda name: self.write(layer, name, tables[name])
        )

    def register(
        self, layer: str, name: str, file_format: str = "parquet"
    ) -> DataFrame:
        """Create or replace the views over the table's current data, and return that data."""
        table = self._table(layer, name, file_format)
        versions = table.current_versions()
        current_df = table.read_versions(versions)
        current_df.createOrReplaceTempView(f"{layer}_{name}")
        if self.database:
            scans = (
                f"SELECT * FROM {file_format}.`{version.path.replace('`', '``')}`"
                for version in versions
            )
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self.database}.{layer}_{name} AS {' UNION ALL '.join(scans)}"
            )
        return current_df

    def names(self, layer: str) -> list[str]:
        """List the names of the layer's committed tables."""
        folders = (
            path.rpartition("/")[2]
            for path in Location(self.spark, self.path(layer)).glob("*")
        )
        return [name for name in folders if self.table(layer, name).exists()]

    def superseded_folders(self) -> list[str]:
        """List the folders of superseded versions and failed writes. Expire them only when no job or query runs."""
        layers = (
            Location(self.spark, self.path(layer)) for layer in (*TABLE_LAYERS, REPORTS)
        )
        tables = (
            Table(self.spark, path) for layer in layers for path in layer.glob("*")
        )
        return [folder for table in tables for folder in table.unused_folders()]

    def missing(self, layer: str, names: Iterable[str]) -> list[str]:
        return [name for name in names if not self.table(layer, name).exists()]

    def require(self, **names_by_layer: Iterable[str]) -> None:
        """Raise `MissingInputError` listing any of the given tables that have not been written."""
        missing_tables = [
            f"{layer}.{name}"
            for layer, names in names_by_layer.items()
            for name in self.missing(layer, names)
        ]
        if missing_tables:
            raise MissingInputError(f"tables missing from {self.root}", missing_tables)

    def common_build(self, layer: str, names: Collection[str]) -> str:
        """Return the build ID shared by the tables, or raise if an incomplete build overwrote only some of them."""
        self.require(**{layer: names})
        build_ids = {self.build_of(layer, name) for name in names}
        if len(build_ids) > 1:
            raise WarehouseError(
                f"the last build of the {layer} layer did not finish; run it again"
            )
        return build_ids.pop()

    def _table(self, layer: str, name: str, file_format: str) -> Table:
        """Return the cached `Table`. Instances are reused because each one tracks the folders it created."""
        table = Table(self.spark, self.path(layer, name), file_format)
        return self._tables.setdefault((layer, name, file_format), table)
