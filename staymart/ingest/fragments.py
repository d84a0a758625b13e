"""Assemble the train table from fragments in multiple file formats."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from staymart.core.staging import conform_train
from staymart.errors import MissingInputError, WarehouseError
from staymart.operators.frames import union_all
from staymart.runtime import map_concurrently
from staymart.schema import TRAIN
from staymart.sources.files import Location
from staymart.sources.tables import LOSSLESS_CSV_READ_OPTIONS
from staymart.sources.warehouse import RAW, Warehouse

_FORMATS = {".parquet": "parquet", ".csv": "csv", ".csv.gz": "csv"}

# Fail on any malformed record, and validate CSV headers against the declared schema.
_CSV_OPTIONS = LOSSLESS_CSV_READ_OPTIONS | {"enforceSchema": False, "mode": "FAILFAST"}


def read_fragments(
    spark: SparkSession, paths: Sequence[str], multiline: bool = False
) -> DataFrame:
    """Read and union the given files or directories, inferring each format from the extension.

    Raises `MissingInputError` listing every fragment that is missing, has no data files or lacks a column.
    `multiline` allows line breaks in quoted CSV fields, but limits parallelism to one task per file.
    """
    formats = {
        path: next((fmt for ext, fmt in _FORMATS.items() if path.endswith(ext)), None)
        for path in paths
    }
    if unsupported_paths := [path for path, fmt in formats.items() if fmt is None]:
        raise ValueError(
            f"fragments must end in {', '.join(_FORMATS)}: {', '.join(unsupported_paths)}"
        )
    errors = map_concurrently(
        spark, paths, lambda path: _get_fragment_error(spark, path, formats[path])
    )
    if incomplete := [f"{path} ({error})" for path, error in errors.items() if error]:
        raise MissingInputError("fragments are incomplete", incomplete)
    if not paths:
        raise ValueError("no fragments were given")
    options = {"parquet": {}, "csv": {**_CSV_OPTIONS, "multiLine": multiline}}
    return union_all(
        spark.read.load(
            [path for path in paths if formats[path] == fmt], fmt, TRAIN, **options[fmt]
        )
        for fmt in sorted(set(formats.values()))
    )


def _get_fragment_error(spark: SparkSession, path: str, file_format: str) -> str | None:
    """Return why a fragment is incomplete, or None. Even a fragment with no rows must have a header or footer."""
    if not Location(spark, path).exists():
        return "missing"
    files = spark.read.load(path, file_format, TRAIN).inputFiles()
    if not any(Location(spark, unquote(file)).size_bytes() for file in files):
        return "no data file"
    actual_columns = (
        spark.read.parquet(path).columns if file_format == "parquet" else TRAIN.names
    )
    missing_columns = [name for name in TRAIN.names if name not in actual_columns]
    return f"lacks {' '.join(missing_columns)}" if missing_columns else None


def assemble_train(
    warehouse: Warehouse,
    paths: Sequence[str],
    expected_rows: int | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Write the fragments as the raw train table and return its control totals.

    If `expected_rows` (the row count reported by the sender) is given, the table is replaced only if it matches.
    """

    def validate_row_count(written_df: DataFrame) -> None:
        if (
            expected_rows is not None
            and (row_count := written_df.count()) != expected_rows
        ):
            raise WarehouseError(
                f"the fragments hold {row_count} rows instead of {expected_rows}"
            )

    warehouse.table(RAW, "train_log").replace(
        read_fragments(warehouse.spark, paths, multiline), audit=validate_row_count
    )
    return compute_control_totals(warehouse.register(RAW, "train_log"))


def compute_control_totals(train: DataFrame) -> DataFrame:
    """Return one row of control totals for reconciling two copies of a train log."""
    return conform_train(train).selectExpr(
        "count(*) AS row_count",
        "count(DISTINCT user_id) AS users",
        "coalesce(sum(cnt), 0) AS weighted_events",
        "count_if(is_booking = 1) AS booking_rows",
        "count_if(orig_destination_distance IS NULL) AS missing_distance_rows",
        "min(event_ts) AS min_event_ts",
        "max(event_ts) AS max_event_ts",
    )
