"""Build events (deduplicated log rows with derived trip features) and filter them by eligibility.

An event is *eligible* for sessions, marts and models if it comes from the train log, has a non-null
`user_id` and falls within the project's calendar range.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymart.core.staging import (
    conform_logs,
    conform_train,
    group_duplicates,
    assign_row_ids,
    with_quality_flags,
)
from staymart.functions.dates import (
    CALENDAR_START_DATE,
    CALENDAR_END_DATE,
    date_key,
    in_calendar,
    year_month,
)
from staymart.functions.trips import (
    LEAD_TIME_BUCKETS,
    STAY_LENGTH_BUCKETS,
    bucketize,
    party_segment,
)
from staymart.operators.frames import literal_table
from staymart.schema import TEST

# Maps source log columns to their core layer names.
CORE_COLUMN_MAPPING = {
    "user_location_country": "user_country",
    "user_location_region": "user_region",
    "user_location_city": "user_city",
    "orig_destination_distance": "distance_raw",
    "srch_adults_cnt": "adults_cnt",
    "srch_children_cnt": "children_cnt",
    "srch_rm_cnt": "room_cnt",
    "srch_destination_id": "destination_id",
    "srch_destination_type_id": "destination_type_id",
    "hotel_cluster": "hotel_cluster_id",
}

# A feature is null if its inputs are missing or inconsistent.
_TRIP_FEATURES = (
    "if(NOT q_extreme_future_date AND checkin_date >= event_date,"
    " bigint(datediff(checkin_date, event_date)), NULL) AS lead_days",
    "if(NOT q_extreme_future_date AND checkout_date > checkin_date,"
    " bigint(datediff(checkout_date, checkin_date)), NULL) AS stay_nights",
    "try_add(adults_cnt, children_cnt) AS party_size",
    "children_cnt > 0 AS has_children",
    "CASE is_booking WHEN 0 THEN 0L WHEN 1 THEN if(is_package = 1, 2L, 1L) END AS booking_value_proxy",
)
_VALIDITY_FLAGS = (
    "lead_days IS NOT NULL AS valid_for_lead_time",
    "stay_nights IS NOT NULL AS valid_for_stay_length",
    "(adults_cnt > 0 AND room_cnt > 0 AND party_size > 0) IS TRUE AS valid_for_party_metrics",
)
ELIGIBILITY_PREDICATE = (
    "source_dataset = 'train' AND user_id IS NOT NULL AND event_date_key IS NOT NULL"
)
DATE_ROLES = ("event_date", "checkin_date", "checkout_date")


def to_events(deduplicated_df: DataFrame) -> DataFrame:
    """Convert conformed, deduplicated log rows to events."""
    date_keys = {
        f"{date_col}_key": F.when(in_calendar(date_col), date_key(date_col))
        for date_col in DATE_ROLES
    }
    return (
        with_quality_flags(deduplicated_df)
        .withColumnsRenamed(CORE_COLUMN_MAPPING)
        .withColumns(date_keys)
        .selectExpr("*", "bigint(hour(event_ts)) AS event_hour_key", *_TRIP_FEATURES)
        .selectExpr("*", *_VALIDITY_FLAGS)
    )


def extract_events(numbered_df: DataFrame) -> DataFrame:
    """Deduplicate the output of `assign_row_ids` and convert it to events."""
    return to_events(numbered_df.filter("duplicate_rank = 1"))


def build_events_with_ids(train: DataFrame, test: DataFrame) -> DataFrame:
    """Build events from the train and test logs, with `event_id` and `source_row_id`."""
    return extract_events(assign_row_ids(train, test))


def build_eligible_events_with_ids(train: DataFrame) -> DataFrame:
    """Build eligible events with their `source_row_id`, which does not depend on the test log."""
    return filter_eligible(
        build_events_with_ids(
            train, literal_table(train.sparkSession, [], TEST.toDDL())
        )
    ).drop("event_id")


def build_deduplicated_events(train: DataFrame, test: DataFrame) -> DataFrame:
    """Build events from the train and test logs, skipping id assignment to avoid a sort."""
    return to_events(group_duplicates(conform_logs(train, test)))


def union_logs_with_core_names(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union both logs with core column names, for queries that are unaffected by duplicates."""
    return conform_logs(train, test).withColumnsRenamed(CORE_COLUMN_MAPPING)


def get_eligible_rows(train: DataFrame) -> DataFrame:
    """Return the conformed train rows that are eligible, including duplicates."""
    # Parseable timestamp strings sort chronologically, so the date range filter can be pushed down to the file scan.
    date_filter = f"date_time >= '{CALENDAR_START_DATE}' AND date_time < '{CALENDAR_END_DATE + timedelta(days=1)}'"
    return conform_train(train).filter(
        f"user_id IS NOT NULL AND {date_filter} AND event_ts IS NOT NULL"
    )


def eligible_events(train: DataFrame) -> DataFrame:
    """Build eligible, labelled events directly from the train log, without ids or imputed distances."""
    return with_labels(to_events(group_duplicates(get_eligible_rows(train))))


def filter_eligible(events: DataFrame) -> DataFrame:
    return events.filter(ELIGIBILITY_PREDICATE)


def get_time_label_columns() -> dict[str, Column]:
    """Return the label columns derived from event time, lead time and stay length."""
    return {
        "date_key": F.col("event_date_key"),
        "year_month": year_month("event_ts"),
        "lead_time_bucket": bucketize("lead_days", LEAD_TIME_BUCKETS),
        "stay_length_bucket": bucketize("stay_nights", STAY_LENGTH_BUCKETS),
    }


def with_labels(events: DataFrame) -> DataFrame:
    """Add time, market geography and trip segment labels to events."""
    return events.withColumns(
        {
            **get_time_label_columns(),
            "market_country": F.expr("if(hotel_market IS NULL, NULL, hotel_country)"),
            "market_continent": F.expr(
                "if(hotel_market IS NULL, NULL, hotel_continent)"
            ),
            "party_segment": party_segment(),
            "valid_trip": F.expr(
                "valid_for_lead_time AND valid_for_stay_length AND valid_for_party_metrics"
            ),
        }
    )
