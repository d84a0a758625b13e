"""Data quality checks that stored sessions cover every eligible event exactly once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staymart.operators.aggregates import summarize
from staymart.operators.frames import combine_summaries, union_all
from staymart.operators.quantiles import Quantile, exact_quantiles
from staymart.sessions.facts import SESSION_TABLE_KEYS

VIOLATION_COLUMNS = (
    "duplicate_map_keys",
    "orphan_events",
    "multi_user_sessions",
    "negative_durations",
    "start_after_end",
    "row_mismatch",
    "weighted_mismatch",
    "booking_mismatch",
)
_DURATION_QUANTILES = {
    f"p{percent}_duration_seconds": Quantile(percent / 100, "count")
    for percent in (50, 90, 99)
}
_BLOCK_BITS = 16


def check_sessions(
    events: DataFrame, session_map: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Return a one-row report with session size and duration statistics, VIOLATION_COLUMNS and a `passed` flag."""
    metrics = combine_summaries(
        summarize(
            events, [], "row_events AS eligible_events", "weighted_events", "bookings"
        ),
        _count_map_violations(events, session_map),
        _compute_session_stats(sessions),
        _duration_quantiles(sessions),
    )
    return metrics.selectExpr(
        "*",
        "abs(session_rows - eligible_events) AS row_mismatch",
        "abs(session_weight - weighted_events) AS weighted_mismatch",
        "abs(session_bookings - bookings) AS booking_mismatch",
    ).selectExpr(
        "eligible_events",
        "map_rows",
        "sessions",
        "users",
        "booking_sessions",
        "one_row_sessions",
        "max_duration_seconds",
        *_DURATION_QUANTILES,
        *VIOLATION_COLUMNS,
        f"{' + '.join(VIOLATION_COLUMNS)} = 0 AND map_rows = eligible_events AS passed",
    )


def _count_map_violations(events: DataFrame, session_map: DataFrame) -> DataFrame:
    """Count map rows, duplicate keys, orphans and multi-user sessions with one shuffle of the map and events.

    Both inputs are partitioned by blocks of consecutive event ids. This keeps most of a session's events
    co-located, so partial aggregation reduces them to one row before the shuffle by session.
    """
    map_keys = SESSION_TABLE_KEYS["event_session_map"]
    map_rows = session_map.selectExpr(*map_keys, "session_id", "true AS in_map")
    event_rows = events.filter("event_id IS NOT NULL").selectExpr(
        "event_id", "user_id", "false AS in_map"
    )
    key_window = Window.partitionBy(
        "event_id", "block", "in_map", *map_keys[1:]
    ).orderBy("session_id")
    event_aggs = {
        "events": F.count_if(~F.col("in_map")),
        "users": F.count("user_id"),
        "lowest_user": F.min("user_id"),
        "highest_user": F.max("user_id"),
    }
    return (
        union_all([map_rows, event_rows])
        .withColumn("block", F.shiftright("event_id", _BLOCK_BITS))
        .repartition("block")
        .withColumn("copy", F.row_number().over(key_window))
        .withColumns(
            {
                name: agg.over(Window.partitionBy("event_id", "block"))
                for name, agg in event_aggs.items()
            }
        )
        .filter("in_map")
        .groupBy("session_id")
        .agg(
            F.expr("count(*) AS members"),
            F.expr("count_if(copy = 2) AS repeated_keys"),
            F.expr("sum(greatest(events, 1) - users) AS orphans"),
            F.expr("min(lowest_user) < max(highest_user) AS is_shared"),
        )
        .selectExpr(
            "coalesce(sum(members), 0) AS map_rows",
            "coalesce(sum(repeated_keys), 0) AS duplicate_map_keys",
            "coalesce(sum(orphans), 0) AS orphan_events",
            "count_if(is_shared) AS multi_user_sessions",
        )
    )


def _compute_session_stats(sessions: DataFrame) -> DataFrame:
    return sessions.selectExpr(
        "count(*) AS sessions",
        "count(DISTINCT user_id) AS users",
        "count_if(has_booking) AS booking_sessions",
        "count_if(row_count = 1) AS one_row_sessions",
        "max(session_duration_seconds) AS max_duration_seconds",
        "count_if(session_duration_seconds < 0) AS negative_durations",
        "count_if(session_start_ts > session_end_ts) AS start_after_end",
        "coalesce(sum(row_count), 0) AS session_rows",
        "coalesce(sum(weighted_event_count), 0) AS session_weight",
        "coalesce(sum(booking_row_count), 0) AS session_bookings",
    )


def _duration_quantiles(sessions: DataFrame) -> DataFrame:
    histogram = (
        sessions.groupBy("session_rule_version", "session_duration_seconds")
        .count()
        .dropna()
    )
    quantiles = exact_quantiles(
        histogram,
        ["session_rule_version"],
        "session_duration_seconds",
        _DURATION_QUANTILES,
    )
    return quantiles.select(*_DURATION_QUANTILES)
