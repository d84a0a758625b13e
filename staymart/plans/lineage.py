"""Table-level lineage: the grain, description and upstream sources of each warehouse table."""

from collections.abc import Mapping
from typing import NamedTuple


class TableLineage(NamedTuple):
    """A table's grain, its description, and the transformation applied to each source table."""

    grain: str
    description: str
    sources: Mapping[str, str]


_COMBINATION_DIM_SOURCES = {"stg_interaction": "number the distinct combinations"}
_CODE_DIM_SOURCES = {"stg_interaction": "list the distinct codes"}
_EVENT_MART_SOURCES = {"fct_event": "aggregate the eligible events"}
_TRIP_MART_SOURCES = {
    "fct_event": "aggregate the eligible events of valid trips",
    "dim_search_params": "label the party",
}
_USER_MART_SOURCES = {"mart_user_360": "group the users by their bookings"}
_KEY_LOOKUP_SOURCES = dict.fromkeys(
    ["dim_user_location", "dim_platform", "dim_hotel_market", "dim_search_params"],
    "look up the id",
)

TABLE_LINEAGE = {
    "train_log": TableLineage(
        "a logged click or booking", "The log with outcomes, as it was delivered.", {}
    ),
    "test_log": TableLineage(
        "a logged search", "The later log without outcomes, as it was delivered.", {}
    ),
    "destinations": TableLineage(
        "a destination",
        "The latent features of destinations, as they were delivered.",
        {},
    ),
    "stg_interaction": TableLineage(
        "a row of either log",
        "Every raw row with its faults marked, to audit what the core layer keeps.",
        dict.fromkeys(["train_log", "test_log"], "type, number and flag every row"),
    ),
    "stg_destinations": TableLineage(
        "a destination",
        "The latent features with their source and load time.",
        {"destinations": "rename the key"},
    ),
    "dim_date": TableLineage(
        "a day",
        "The gapless calendar of events and stays.",
        {"stg_interaction": "span all accepted dates"},
    ),
    "dim_hour": TableLineage(
        "an hour of the day", "The hours with their part of the day.", {}
    ),
    "dim_user": TableLineage(
        "a user", "Everyone who occurs in either log.", _CODE_DIM_SOURCES
    ),
    "dim_destination_type": TableLineage(
        "a type of destination", "The types that were searched for.", _CODE_DIM_SOURCES
    ),
    "dim_hotel_cluster": TableLineage(
        "a group of similar hotels",
        "The groups that were clicked or booked.",
        _CODE_DIM_SOURCES,
    ),
    "dim_user_location": TableLineage(
        "a country, region and city", "Where users were.", _COMBINATION_DIM_SOURCES
    ),
    "dim_platform": TableLineage(
        "a site and its continent", "The points of sale.", _COMBINATION_DIM_SOURCES
    ),
    "dim_hotel_market": TableLineage(
        "a market, country and continent", "Where hotels are.", _COMBINATION_DIM_SOURCES
    ),
    "dim_search_params": TableLineage(
        "a party, its rooms and its nights",
        "What kinds of stay were asked for.",
        _COMBINATION_DIM_SOURCES,
    ),
    "dim_destination": TableLineage(
        "a destination",
        "All destinations that were searched for or have features.",
        {
            "stg_interaction": "take each destination's highest type",
            "stg_destinations": "attach the features",
        },
    ),
    "ref_distance_stats": TableLineage(
        "an origin and a target at one level",
        "The medians from which unknown distances are filled.",
        {
            "stg_interaction": "take the median of the known distances, and test it on a hold-out"
        },
    ),
    "fct_event": TableLineage(
        "a distinct log row",
        "The events with dimension keys, trip features and filled distances.",
        {
            "stg_interaction": "keep the first of each group of duplicates",
            "ref_distance_stats": "fill distances",
        }
        | _KEY_LOOKUP_SOURCES,
    ),
    "fct_booking": TableLineage(
        "a booking",
        "The bookings, apart from all clicks.",
        {"fct_event": "keep the bookings"},
    ),
    "event_session_map": TableLineage(
        "an eligible event",
        "The session of each event.",
        {"fct_event": "cut each user's events at long pauses"},
    ),
    "fct_session": TableLineage(
        "a session",
        "Each visit's timing, activity and outcome.",
        {"fct_event": "aggregate the events of a session"},
    ),
    "mart_product_daily": TableLineage(
        "an event day",
        "Audience, traffic and conversion over time.",
        _EVENT_MART_SOURCES,
    ),
    "mart_session_daily": TableLineage(
        "a day on which sessions start",
        "How long visits are and how they end.",
        {"fct_session": "aggregate by day"},
    ),
    "mart_travel_calendar_daily": TableLineage(
        "a calendar day",
        "When people book, arrive and leave.",
        _EVENT_MART_SOURCES | {"dim_date": "add the days without activity"},
    ),
    "mart_channel_platform": TableLineage(
        "a month, channel, platform and device",
        "Which sources of traffic convert.",
        _EVENT_MART_SOURCES,
    ),
    "mart_destination_performance": TableLineage(
        "a month, destination and market",
        "Demand and conversion by place, with marks for enough volume.",
        _EVENT_MART_SOURCES,
    ),
    "mart_user_360": TableLineage(
        "a user",
        "Each user's whole activity and bookings.",
        _EVENT_MART_SOURCES | {"fct_session": "count each user's sessions"},
    ),
    "mart_origin_destination": TableLineage(
        "a month, user country and hotel country",
        "The flows of travel between countries.",
        _EVENT_MART_SOURCES
        | dict.fromkeys(
            ["dim_user_location", "dim_hotel_market"], "look up the country"
        ),
    ),
    "mart_trip_profile": TableLineage(
        "a month, lead time, stay and party",
        "Which kinds of trip convert.",
        _TRIP_MART_SOURCES,
    ),
    "mart_retention_cohort": TableLineage(
        "a cohort and a month since its first booking",
        "How many bookers come back.",
        _EVENT_MART_SOURCES,
    ),
    "mart_booking_frequency": TableLineage(
        "a band of booking counts",
        "How rare and frequent bookers differ.",
        _USER_MART_SOURCES,
    ),
    "mart_data_quality_daily": TableLineage(
        "an event day", "How much of each day's data is doubtful.", _EVENT_MART_SOURCES
    ),
    "mart_distance_quality": TableLineage(
        "a level and a least support",
        "How well group medians predict held-out distances.",
        {
            "stg_interaction": "compare held-out distances with the medians of the others"
        },
    ),
    "mart_package_profile": TableLineage(
        "a month, offer, kind of trip, channel and device",
        "How packages convert against hotels alone.",
        _TRIP_MART_SOURCES,
    ),
    "mart_booking_frequency_exact": TableLineage(
        "a number of bookings", "How many users booked that often.", _USER_MART_SOURCES
    ),
}
