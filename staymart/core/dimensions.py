"""Dimension tables of the star schema."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.core.events import DATE_ROLES
from staymart.functions.dates import date_key, in_calendar, year_month
from staymart.operators.frames import join_null_safe
from staymart.operators.numbering import number_rows_by_group

# Dayparts span six hours each, starting at midnight; seasons span three months each, starting in December.
DAYPARTS = ("night", "morning", "afternoon", "evening")
SEASONS = ("winter", "spring", "summer", "autumn")


@dataclass(frozen=True)
class CompositeDimension:
    """A dimension with a composite natural key, for codes that don't form a strict hierarchy.

    Null is a valid key value. Surrogate keys run 1..n in natural key order, nulls first, so they depend
    only on which code combinations occur.
    """

    key: str
    codes: tuple[str, ...]
    attributes: tuple[str, ...] = ()
    member_if: str = "true"

    def build(self, events: DataFrame) -> DataFrame:
        """Build and materialize the dimension from `events`, assigning surrogate keys."""
        return build_dimension_members(events, [self])[0]

    def resolve(self, events: DataFrame, dim_df: DataFrame) -> DataFrame:
        """Look up each event's surrogate key. Spark broadcasts `dim_df` only if it is small enough on disk."""
        return join_null_safe(
            events, dim_df.select(self.key, *self.codes), self.codes, "left"
        )


USER_LOCATION = CompositeDimension(
    "user_location_id", ("user_country", "user_region", "user_city")
)
PLATFORM = CompositeDimension("platform_id", ("site_name", "posa_continent"))
HOTEL_MARKET = CompositeDimension(
    "hotel_market_id",
    ("hotel_market", "hotel_country", "hotel_continent"),
    member_if="hotel_market IS NOT NULL",
)
SEARCH_PARAMS = CompositeDimension(
    "search_params_id",
    ("adults_cnt", "children_cnt", "room_cnt", "stay_nights"),
    ("party_size", "has_children"),
)
COMPOSITE_DIMENSIONS = {
    "dim_user_location": USER_LOCATION,
    "dim_platform": PLATFORM,
    "dim_hotel_market": HOTEL_MARKET,
    "dim_search_params": SEARCH_PARAMS,
}

# Dimensions that use the log's natural key as their id.
CODE_DIMENSIONS = {
    "dim_user": "user_id",
    "dim_destination_type": "destination_type_id",
    "dim_hotel_cluster": "hotel_cluster_id",
}


def build_dimension_members(
    events: DataFrame, dimensions: Sequence[CompositeDimension]
) -> list[DataFrame]:
    """Build the given composite dimensions from `events` with one scan, one sort and one materialized table."""
    if not dimensions:
        return []
    grouping_sets = [[*dim.codes, *dim.attributes] for dim in dimensions]
    columns = [name for names in grouping_sets for name in names]
    # The dimensions share no code columns, so any one of them identifies a row's grouping set.
    dim_index = sum(
        index * (1 - F.grouping(names[0])) for index, names in enumerate(grouping_sets)
    )
    is_member = " OR ".join(
        f"kind = {index} AND {dim.member_if}" for index, dim in enumerate(dimensions)
    )
    members = (
        events.groupingSets(grouping_sets, *columns)
        .agg(dim_index.alias("kind"))
        .filter(is_member)
    )
    numbered = number_rows_by_group(members, "kind", columns, "member_id")
    return [
        numbered.filter(F.col("kind") == index).select(
            F.col("member_id").alias(dim.key), *grouping_sets[index]
        )
        for index, dim in enumerate(dimensions)
    ]


def build_code_dimension(events: DataFrame, key_col: str) -> DataFrame:
    """Build a dimension from the distinct non-null values of `key_col`."""
    return events.select(key_col).dropna().distinct()


def build_hour_dimension(spark: SparkSession) -> DataFrame:
    """Build the hour dimension: 24 rows, each with its daypart."""
    hour = F.col("id")
    return spark.range(24, numPartitions=1).select(
        hour.alias("hour_key"),
        hour.cast("int").alias("hour"),
        F.lit(list(DAYPARTS))[F.floor(hour / 6)].alias("daypart"),
    )


def build_date_dimension(df: DataFrame) -> DataFrame:
    """Build a gapless date dimension spanning the event, check-in and check-out dates within the project's calendar."""
    valid_dates = [F.when(in_calendar(day), F.col(day)) for day in DATE_ROLES]
    days = df.agg(
        F.sequence(F.min(F.least(*valid_dates)), F.max(F.greatest(*valid_dates))).alias(
            "days"
        )
    )
    day = F.col("full_date")
    return days.select(F.explode("days").alias("full_date")).select(
        date_key("full_date").alias("date_key"),
        day,
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.date_format(day, "yyyy-QQQ").alias("year_quarter"),
        F.month(day).alias("month"),
        F.date_format(day, "MMMM").alias("month_name"),
        year_month("full_date").alias("year_month"),
        F.weekofyear(day).alias("iso_week"),
        F.dayofmonth(day).alias("day_of_month"),
        F.dayofyear(day).alias("day_of_year"),
        (F.weekday(day) + 1).alias("day_of_week"),
        F.date_format(day, "EEEE").alias("day_name"),
        (F.weekday(day) >= 5).alias("is_weekend"),
        F.lit(list(SEASONS))[F.floor(F.month(day) % 12 / 3)].alias("season"),
    )


def destinations(events: DataFrame, features: DataFrame) -> DataFrame:
    """Return every destination in `events` or `features`, using the highest type id when types conflict."""
    searched_destinations = (
        events.filter("destination_id IS NOT NULL")
        .groupBy("destination_id")
        .agg(F.max("destination_type_id").alias("destination_type_id"))
    )
    return searched_destinations.join(features, "destination_id", "full")


def build_natural_key_dimensions(
    events: DataFrame, features: DataFrame
) -> dict[str, DataFrame]:
    """Build the dimensions that need no surrogate key, keyed by table name."""
    return {
        "dim_date": build_date_dimension(events),
        "dim_hour": build_hour_dimension(events.sparkSession),
        "dim_destination": destinations(events, features),
        **{
            name: build_code_dimension(events, key_col)
            for name, key_col in CODE_DIMENSIONS.items()
        },
    }
