"""The event-to-session map and the session fact table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staymart.operators.aggregates import count_distinct_by_key
from staymart.operators.colocation import apply_per_group
from staymart.operators.sessionize import (
    MergeableMeasure,
    attach_sessions,
    build_session_aggregates,
)
from staymart.sessions.rule import (
    GAP_SECONDS,
    RULE_VERSION,
    STANDARD_MEASURES,
    with_derived_measures,
)

SESSION_TABLE_KEYS = {
    "event_session_map": ("event_id", "session_rule_version"),
    "fct_session": ("session_id",),
}

_SESSION_KEYS = ["user_id", "first_event_id"]
_CONTEXT_COLUMNS = ("channel", "platform_id", "destination_id", "is_mobile")
_DISTINCT_COUNT_COLUMNS = {
    "distinct_destination_count": "destination_id",
    "distinct_hotel_market_count": "hotel_market_id",
    "distinct_search_params_count": "search_params_id",
}

# Columns of a sessionized event required to build the map and the fact table.
SESSION_EVENT_COLUMNS = tuple(
    dict.fromkeys(
        [
            *_SESSION_KEYS,
            "event_id",
            "event_ts",
            "cnt",
            "is_booking",
            "is_package",
            *_CONTEXT_COLUMNS,
            *_DISTINCT_COUNT_COLUMNS.values(),
        ]
    )
)


def assign_sessions(events: DataFrame) -> DataFrame:
    """Add `first_event_id` to each event: the session's minimum event id, which late-arriving events never change."""
    return attach_sessions(
        events, GAP_SECONDS, {"first_event_id": MergeableMeasure("min", "event_id")}
    )


def _session_id_columns() -> list[Column]:
    natural_key = F.concat_ws("|", F.lit(RULE_VERSION), F.lit("train"), *_SESSION_KEYS)
    return [
        F.md5(natural_key).alias("session_id"),
        F.lit(RULE_VERSION).alias("session_rule_version"),
    ]


def build_session_map(session_events: DataFrame) -> DataFrame:
    """Return one row per event with a deterministic session id that is stable across rebuilds."""
    return session_events.select("event_id", *_session_id_columns())


def build_session_fact(
    session_events: DataFrame, ids_rise_with_time: bool = True
) -> DataFrame:
    """Return one row per session with timing, activity, bookings, and the first and last non-null context values.

    In a full build `event_id` alone orders a session's events, which avoids a sort. Late-arriving events break this.
    """
    sort_key = "event_id" if ids_rise_with_time else "struct(event_ts, event_id)"
    context_aggs = {
        f"{prefix}_{name}": F.expr(
            f"{agg_func}({name}, if({name} IS NULL, NULL, {sort_key}))"
        )
        for name in _CONTEXT_COLUMNS
        for prefix, agg_func in (("first", "min_by"), ("last", "max_by"))
    }
    session_aggs = [
        *build_session_aggregates(STANDARD_MEASURES),
        *(agg.alias(name) for name, agg in context_aggs.items()),
    ]

    def aggregate_with_join(events: DataFrame) -> DataFrame:
        return (
            events.groupBy(*_SESSION_KEYS)
            .agg(*session_aggs)
            .join(
                count_distinct_by_key(events, _SESSION_KEYS, _DISTINCT_COUNT_COLUMNS),
                _SESSION_KEYS,
            )
        )

    def aggregate_with_window(events: DataFrame) -> DataFrame:
        window = Window.partitionBy(*_SESSION_KEYS)
        ranks = {
            name: F.dense_rank().over(window.orderBy(F.asc_nulls_last(column)))
            for name, column in _DISTINCT_COUNT_COLUMNS.items()
        }
        distinct_counts = (
            F.expr(f"max(if({column} IS NULL, 0L, {name})) AS {name}")
            for name, column in _DISTINCT_COUNT_COLUMNS.items()
        )
        return (
            events.withColumns(ranks)
            .groupBy(*_SESSION_KEYS)
            .agg(*session_aggs, *distinct_counts)
        )

    return with_derived_measures(
        apply_per_group(
            session_events, "user_id", aggregate_with_join, aggregate_with_window
        )
    ).select(
        *_session_id_columns(),
        "user_id",
        F.lit("train").alias("source_dataset"),
        "session_start_ts",
        "session_end_ts",
        "session_date_key",
        "session_start_hour_key",
        "session_duration_seconds",
        "row_count",
        "weighted_event_count",
        *_DISTINCT_COUNT_COLUMNS,
        "has_booking",
        "booking_row_count",
        "first_booking_ts",
        "time_to_first_booking_seconds",
        "booking_value_proxy_total",
        "package_booking_count",
        *context_aggs,
    )


def totals_from_fact(session_fact: DataFrame) -> DataFrame:
    """Adapt a stored session fact table for use in place of the output of `session_totals`."""
    return session_fact.selectExpr(
        "*", "distinct_destination_count > 1 AS has_several_destinations"
    )
