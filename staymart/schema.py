"""Explicit schemas for the raw tables. This library never uses schema inference for their types."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Train log columns, in file order. Each row represents `cnt` similar events.
LOG_COLUMNS = (
    "date_time",
    "site_name",
    "posa_continent",
    "user_location_country",
    "user_location_region",
    "user_location_city",
    "orig_destination_distance",
    "user_id",
    "is_mobile",
    "is_package",
    "channel",
    "srch_ci",
    "srch_co",
    "srch_adults_cnt",
    "srch_children_cnt",
    "srch_rm_cnt",
    "srch_destination_id",
    "srch_destination_type_id",
    "is_booking",
    "cnt",
    "hotel_continent",
    "hotel_country",
    "hotel_market",
    "hotel_cluster",
)
OUTCOME_COLUMNS = ("is_booking", "cnt", "hotel_cluster")
FEATURE_COLUMNS = tuple(f"d{number}" for number in range(1, 150))


def _table(*columns: str, **type_overrides: DataType) -> StructType:
    """Build a schema whose columns are LongType unless specified in `type_overrides`."""
    return StructType(
        [StructField(name, type_overrides.get(name, LongType())) for name in columns]
    )


TRAIN = _table(
    *LOG_COLUMNS,
    date_time=StringType(),
    orig_destination_distance=DoubleType(),
    srch_ci=StringType(),
    srch_co=StringType(),
)
TEST = _table(
    "id",
    *(name for name in LOG_COLUMNS if name not in OUTCOME_COLUMNS),
    date_time=TimestampNTZType(),
    orig_destination_distance=DoubleType(),
    srch_ci=StringType(),
    srch_co=DateType(),
)
DELIVERIES = StructType(
    [
        *TRAIN.fields,
        StructField("source_file", StringType()),
        StructField("loaded_at", TimestampNTZType()),
    ]
)
DESTINATIONS = _table(
    "srch_destination_id",
    *FEATURE_COLUMNS,
    **dict.fromkeys(FEATURE_COLUMNS, DoubleType()),
)
CSV_LINES = _table(
    "file_name",
    "line_no",
    "dataset",
    "line",
    file_name=StringType(),
    dataset=StringType(),
    line=StringType(),
)
REGISTRY = StructType(
    [
        StructField("mart_name", StringType()),
        StructField("grain", StringType()),
        StructField("time_column", StringType()),
        StructField("metrics", ArrayType(StringType())),
    ]
)
