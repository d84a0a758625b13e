"""Generate the warehouse documentation: table catalogue, data dictionary and lineage."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from staymart.marts.catalog import MARTS
from staymart.operators.frames import literal_table
from staymart.plans.core_layer import RAW_INPUTS, TABLE_KEYS
from staymart.plans.glossary import describe_column
from staymart.plans.lineage import TABLE_LINEAGE
from staymart.runtime import map_concurrently
from staymart.sessions.facts import SESSION_TABLE_KEYS
from staymart.sources.raw import RawTables
from staymart.sources.warehouse import (
    CORE,
    MART,
    RAW,
    SERVING,
    STAGING,
    TABLE_LAYERS,
    Warehouse,
)

_KEYS_BY_TABLE = {
    **TABLE_KEYS[STAGING],
    **TABLE_KEYS[CORE],
    **SESSION_TABLE_KEYS,
    **{name: mart.grain for name, mart in MARTS.items()},
}
_COLUMNS_SCHEMA = (
    "layer string, table_name string, row_count bigint, size_bytes bigint, grain string, upstream_tables string,"
    " position int, column_name string, data_type string, is_key boolean, is_nullable boolean, description string"
)
_TABLES_SCHEMA = (
    "table_name string, layer string, row_count bigint, grain string, description string, upstream_tables string,"
    " location string"
)


class _TableMetadata(NamedTuple):
    """Metadata for a stored table. Collecting it reads only file footers."""

    layer: str
    name: str
    rows: DataFrame
    row_count: int
    size_bytes: int | None
    location: str

    @property
    def grain(self) -> str | None:
        return TABLE_LINEAGE[self.name].grain if self.name in TABLE_LINEAGE else None

    @property
    def sources(self) -> Mapping[str, str]:
        if self.layer == SERVING and self.name in MARTS:
            return {self.name: "publish with plain types"}
        return TABLE_LINEAGE[self.name].sources if self.name in TABLE_LINEAGE else {}

    @property
    def upstream(self) -> str:
        return ",".join(sorted(self.sources))


def write_dictionary(warehouse: Warehouse) -> DataFrame:
    """Write the data dictionary as CSV, with one row per column of every stored table."""
    return _write_columns(warehouse, _read_table_metadata(warehouse, TABLE_LAYERS))


def document_warehouse(raw: RawTables, warehouse: Warehouse) -> DataFrame:
    """Write catalogue, data dictionary and lineage CSVs for the raw through mart layers; return the catalogue."""
    tables = [
        _TableMetadata(RAW, name, df, df.count(), None, raw.folder)
        for name, df in raw.require(*RAW_INPUTS).items()
    ]
    tables += _read_table_metadata(warehouse, (STAGING, CORE, MART))
    _write_columns(warehouse, tables)
    tables = [table for table in tables if table.name in TABLE_LINEAGE]
    edges = [
        (source, table.name, transformation)
        for table in tables
        for source, transformation in table.sources.items()
    ]
    lineage = literal_table(
        warehouse.spark,
        edges,
        "source_table string, target_table string, processing string",
    )
    warehouse.report("lineage", "csv").replace(lineage)

    def to_catalogue_row(table: _TableMetadata) -> tuple:
        lineage_fields = (
            table.grain,
            TABLE_LINEAGE[table.name].description,
            table.upstream,
        )
        return table.name, table.layer, table.row_count, *lineage_fields, table.location

    catalogue = literal_table(
        warehouse.spark, map(to_catalogue_row, tables), _TABLES_SCHEMA
    )
    return warehouse.report("table_catalogue", "csv").replace(catalogue)


def _read_table_metadata(
    warehouse: Warehouse, layers: tuple[str, ...]
) -> list[_TableMetadata]:
    def inspect_table(qualified_name: str) -> _TableMetadata:
        layer, name = qualified_name.split(".")
        table = warehouse.table(layer, name)
        df = table.read()
        return _TableMetadata(
            layer, name, df, df.count(), table.size_bytes(), table.location.path
        )

    qualified_names = [
        f"{layer}.{name}" for layer in layers for name in warehouse.names(layer)
    ]
    return list(
        map_concurrently(warehouse.spark, qualified_names, inspect_table).values()
    )


def _write_columns(warehouse: Warehouse, tables: list[_TableMetadata]) -> DataFrame:
    """Write the data dictionary for the given tables.

    File schemas mark every column nullable, so a column is reported as non-nullable only if the build checks it for nulls.
    """
    non_null_columns = {
        (layer, name, key[0])
        for layer, layer_keys in TABLE_KEYS.items()
        for name, key in layer_keys.items()
    }
    rows = []
    for table in tables:
        table_fields = (
            table.layer,
            table.name,
            table.row_count,
            table.size_bytes,
            table.grain,
            table.upstream,
        )
        for position, (column, data_type) in enumerate(table.rows.dtypes, start=1):
            constraint_flags = (
                column in _KEYS_BY_TABLE.get(table.name, ()),
                (table.layer, table.name, column) not in non_null_columns,
            )
            rows.append(
                (
                    *table_fields,
                    position,
                    column,
                    data_type,
                    *constraint_flags,
                    describe_column(column),
                )
            )
    return warehouse.report("data_dictionary", "csv").replace(
        literal_table(warehouse.spark, rows, _COLUMNS_SCHEMA)
    )
