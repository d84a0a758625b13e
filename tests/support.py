"""Shared test helpers: synthetic log rows, DuckDB reference queries and table comparison."""

import math
import shutil
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staymart import schema
from staymart.marts.catalog import MARTS
from staymart.operators.skew import HOT_GROUP_ROWS_SETTING
from staymart.plans.core_layer import build_core_layer
from staymart.plans.manifest import Manifest
from staymart.plans.mart_layer import build_marts_only
from staymart.queries import QUERIES
from staymart.sources.files import Location
from staymart.sources.raw import RAW_SCHEMAS, RawTables
from staymart.sources.warehouse import MART, Warehouse
from staymart.sql_specs import with_dependencies

# Force small datasets through the large-data code paths: skew handling, many range partitions and shuffle joins.
CLUSTER_LIKE_CONF = {
    HOT_GROUP_ROWS_SETTING: "20",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# A valid synthetic click event.
_DEFAULT_CLICK_ROW = {
    "date_time": "2014-03-10 12:00:00",
    "site_name": 2,
    "posa_continent": 3,
    "user_location_country": 66,
    "user_location_region": 348,
    "user_location_city": 4000,
    "orig_destination_distance": 100.0,
    "user_id": 1,
    "is_mobile": 0,
    "is_package": 0,
    "channel": 9,
    "srch_ci": "2014-04-01",
    "srch_co": "2014-04-03",
    "srch_adults_cnt": 2,
    "srch_children_cnt": 0,
    "srch_rm_cnt": 1,
    "srch_destination_id": 800,
    "srch_destination_type_id": 1,
    "is_booking": 0,
    "cnt": 1,
    "hotel_continent": 2,
    "hotel_country": 50,
    "hotel_market": 600,
    "hotel_cluster": 7,
}


def make_train_row(
    date_time: str | None = _DEFAULT_CLICK_ROW["date_time"], **overrides
) -> dict:
    return {**_DEFAULT_CLICK_ROW, "date_time": date_time, **overrides}


def make_test_row(row_id: int, **overrides) -> dict:
    """Build a test log row from the defaults and the given overrides."""
    dates = {
        "date_time": datetime(2015, 3, 10, 12),
        "srch_ci": "2015-04-01",
        "srch_co": date(2015, 4, 3),
    }
    return {**_DEFAULT_CLICK_ROW, "id": row_id, **dates, **overrides}


def rows_to_csv(rows: Iterable[Mapping]) -> str:
    """Serialize train rows to CSV text with a header."""
    lines = (
        ["" if row[name] is None else str(row[name]) for name in schema.LOG_COLUMNS]
        for row in rows
    )
    return "".join(",".join(fields) + "\n" for fields in (schema.LOG_COLUMNS, *lines))


def create_arrow_table(rows: Iterable[Mapping], spark_schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))


def create_df(
    spark: SparkSession,
    rows: Iterable[Mapping],
    spark_schema: StructType = schema.TRAIN,
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, spark_schema), spark_schema)


def write_raw_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every raw table to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, spark_schema in RAW_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), spark_schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def run_queries(request: pytest.FixtureRequest, data_dir: str) -> dict[str, Future]:
    """Run the query given by the `name` parameter of each selected test that uses the calling fixture.

    Spark planning dominates the runtime of small queries, so running them concurrently is much faster. Queries
    that start by building the same core layer or the same marts share one cached build.
    """
    spark = request.getfixturevalue("spark")
    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]

    def run_query(name: str) -> pa.Table:
        return QUERIES[name](spark, data_dir).toArrow()

    cached_build_core = _cache_build(
        build_core_layer, lambda warehouse: Manifest.read(warehouse, "build_core")
    )
    cached_build_marts = _cache_build(
        build_marts_only,
        lambda warehouse: {name: warehouse.read(MART, name) for name in MARTS},
    )
    with (
        patch.multiple(
            "staymart.plans.queries",
            build_core_layer=cached_build_core,
            build_marts_only=cached_build_marts,
        ),
        patch("staymart.plans.release.build_core_layer", cached_build_core),
        ThreadPoolExecutor(6) as pool,
    ):
        return {name: pool.submit(run_query, name) for name in names}


def _cache_build(
    build: Callable, read_result: Callable[[Warehouse], object]
) -> Callable:
    """Wrap `build` so that it runs once and its output is copied into each empty target warehouse.

    The cache is only valid for a single raw data directory. Calls with extra settings bypass it.
    """
    lock, cache = threading.Lock(), []

    def cached_build(raw: RawTables, warehouse: Warehouse, *settings):
        if settings:
            return build(raw, warehouse, *settings)
        with lock:
            if not cache:
                scratch_warehouse = Warehouse.scratch(raw.spark)
                build(raw, scratch_warehouse)
                cache.append(scratch_warehouse)
        shutil.copytree(
            urlparse(cache[0].root).path,
            urlparse(warehouse.root).path,
            dirs_exist_ok=True,
        )
        return read_result(warehouse)

    return cached_build


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in RAW_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def run_reference_sql(data_dir: str, sql: str) -> list[tuple]:
    """Run `sql` in DuckDB and return its rows. It may reference the library's SQL statements by name."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(with_dependencies(sql)).fetchall()


def to_sorted_tuples(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, rounding doubles in the sort key."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    table = table.select(columns) if columns else table
    double_mask = [pa.types.is_floating(field.type) for field in table.schema]

    def sort_key(row: Sequence) -> list:
        exact = [value for value, is_double in zip(row, double_mask) if not is_double]
        rounded = [
            value and float(f"{value:.9g}")
            for value, is_double in zip(row, double_mask)
            if is_double
        ]
        return [(value is not None, value) for value in exact + rounded]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    columns, expected_columns = (
        [f"{f.name} {f.type}" for f in table.schema] for table in (actual, expected)
    )
    assert (
        columns == expected_columns
    ), f"columns {columns} instead of {expected_columns}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for row, expected_row in zip(to_sorted_tuples(actual), to_sorted_tuples(expected)):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"


def assert_matches_sql(actual: DataFrame | pa.Table, data_dir: str, sql: str) -> None:
    with connect_duckdb(data_dir) as connection:
        assert_same_table(actual, connection.sql(sql).to_arrow_table())


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at_commit(version_path: str, after: bool = False) -> Iterator[None]:
    """Raise `SimulatedCrash` just before or after committing the table version whose path contains `version_path`."""
    original_write_text = Location.write_text

    def write_or_crash(location: Location, text: str) -> None:
        is_target = version_path in location.path and location.path.endswith(
            "_COMMITTED"
        )
        if after or not is_target:
            original_write_text(location, text)
        if is_target:
            raise SimulatedCrash(location.path)

    with patch.object(Location, "write_text", write_or_crash):
        yield
