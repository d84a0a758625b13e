"""Search-to-booking conversion by channel, device, trip segment, destination and market."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staymart.core.dimensions import HOTEL_MARKET
from staymart.functions.measures import added_up, measure
from staymart.marts.monthly import MIN_BOOKINGS, MIN_ROW_EVENTS, TRIP_GRAIN
from staymart.operators.aggregates import (
    summarize,
    summarize_grouping_sets,
    top_n_per_group,
)
from staymart.operators.numbering import number_rows, running_totals

# Named grouping sets used by the charts.
CHANNEL_GROUPING_SETS = {
    "channel": ("channel",),
    "device": ("is_mobile",),
    "channel_device": ("channel", "is_mobile"),
    "month_device": ("year_month", "is_mobile"),
}
TRIP_GROUPING_SETS = {
    "lead": ("lead_time_bucket",),
    "stay": ("stay_length_bucket",),
    "party": ("party_segment",),
    "package": ("is_package",),
    "lead_stay": ("lead_time_bucket", "stay_length_bucket"),
    "month_party": ("year_month", "party_segment"),
}
_RATES = ("booking_row_rate", "booking_weighted_event_rate")
_MIN_VOLUME_PREDICATE = f"row_events >= {MIN_ROW_EVENTS} AND bookings >= {MIN_BOOKINGS}"


def aggregate_by_channel_and_device(events: DataFrame) -> DataFrame:
    """Compute volume, conversion and share of total bookings for each of the CHANNEL_GROUPING_SETS."""
    measures = (
        "row_events",
        "weighted_events",
        "bookings",
        "booking_value_proxy_total",
        *_RATES,
    )
    booking_share = F.try_divide(
        "bookings", F.sum("bookings").over(Window.partitionBy("cut"))
    )
    return summarize_grouping_sets(events, CHANNEL_GROUPING_SETS, *measures).select(
        "cut",
        "year_month",
        "channel",
        "is_mobile",
        *measures,
        booking_share.alias("booking_share"),
    )


def aggregate_by_trip_segment(events: DataFrame) -> DataFrame:
    """Compute volume and conversion of valid trips for each of the TRIP_GROUPING_SETS."""
    measures = ("weighted_events", "bookings", "weighted_bookings", *_RATES)
    return summarize_grouping_sets(
        events.filter("valid_trip"), TRIP_GROUPING_SETS, "row_events", *measures
    ).selectExpr("cut", *TRIP_GRAIN, "is_package", "row_events AS events", *measures)


def rank_destinations(
    events: DataFrame, top_n: int = 20, min_rows_for_conversion: int = 1000
) -> DataFrame:
    """Return the `top_n` destinations by bookings and by conversion, excluding low-volume month/market groups."""
    grain = [
        "year_month",
        "destination_id",
        "hotel_market",
        "market_country",
        "market_continent",
    ]
    destinations = (
        summarize(
            events.filter("destination_id IS NOT NULL"), grain, "row_events", "bookings"
        )
        .filter(_MIN_VOLUME_PREDICATE)
        .groupBy("destination_id")
        .agg(added_up("row_events"), added_up("bookings"))
        .withColumn("conversion", measure("booking_row_rate"))
    )
    candidates = destinations.selectExpr(
        "*",
        "stack(2, 'bookings', double(bookings), 'conversion', conversion) AS (ranking, score)",
    ).filter(f"ranking = 'bookings' OR row_events >= {min_rows_for_conversion}")
    ranked = top_n_per_group(
        candidates, ["ranking"], [F.desc("score"), "destination_id"], top_n
    )
    return ranked.select("ranking", "position", *destinations.columns)


def rank_markets(events: DataFrame, markets: DataFrame) -> DataFrame:
    """Rank all hotel markets by volume, and those meeting the minimum volume also by ascending conversion."""
    additive_measures = (
        "row_events",
        "weighted_events",
        "bookings",
        "weighted_bookings",
    )
    market_metrics = summarize(
        events.filter(HOTEL_MARKET.member_if),
        HOTEL_MARKET.codes,
        *additive_measures,
        "booking_weighted_event_rate AS weighted_conversion",
    )
    ranked_by_volume = number_rows(
        HOTEL_MARKET.resolve(market_metrics, markets),
        [F.desc("weighted_events"), "hotel_market_id"],
        "volume_position",
    )
    is_rankable = F.expr(f"{_MIN_VOLUME_PREDICATE} AND weighted_conversion IS NOT NULL")
    ranked = running_totals(
        ranked_by_volume,
        ["weighted_conversion", "hotel_market_id"],
        {"place": is_rankable.cast("int")},
    )
    return ranked.select(
        "hotel_market_id",
        "hotel_market",
        "hotel_country",
        *additive_measures,
        "weighted_conversion",
        "volume_position",
        F.when(is_rankable, F.col("place")).alias("low_conversion_position"),
    )
