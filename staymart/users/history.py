"""Point-in-time user history features, computed as of just before each event."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staymart.functions.dates import days_between
from staymart.operators.frames import union_all
from staymart.operators.sessionize import sessionize
from staymart.operators.skew import split_hot_groups
from staymart.sessions.rule import GAP_SECONDS

_COUNT_COLUMNS = (
    "prior_events",
    "prior_sessions",
    "prior_destinations",
    "prior_bookings",
)
_RECENCY_COLUMNS = {
    "days_since_last_event": "last_event_date",
    "days_since_last_booking": "last_booking_date",
}
HISTORY_COLUMNS = (*_COUNT_COLUMNS, "prior_destination_bookings", *_RECENCY_COLUMNS)
_BOOKING_FLAG_SQL = "if(is_booking = 1, 1L, 0)"


def with_history(events: DataFrame) -> DataFrame:
    """Add `HISTORY_COLUMNS` to each eligible event, computed from the user's strictly earlier events.

    To prevent data leakage, events in the same second exclude each other and a session counts from its start.
    `events` is scanned more than once, so it should be cheap to recompute.
    """
    regular_df, hot_df = split_hot_groups(
        events.dropna(subset=["user_id", "event_ts"]), ["user_id"]
    )
    regular_df = _with_regular_user_history(regular_df)
    return (
        regular_df
        if hot_df is None
        else regular_df.unionByName(_with_hot_user_history(hot_df))
    )


def _with_regular_user_history(events: DataFrame) -> DataFrame:
    """Add history columns using window functions that share a single shuffle by user."""
    by_user, by_destination = (
        f"PARTITION BY {keys} ORDER BY event_ts"
        for keys in ("user_id", "user_id, destination_id")
    )
    prior_frame = (
        "RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '0.000001' SECOND PRECEDING"
    )
    continues_session = (
        f"event_ts <= lag(event_ts) OVER ({by_user}) + INTERVAL '{GAP_SECONDS}' SECOND"
    )
    count_specs = {
        "prior_events": ("true", by_user),
        "prior_sessions": ("_opens_session", by_user),
        "prior_destinations": ("_first_visit AND destination_id IS NOT NULL", by_user),
        "prior_bookings": ("is_booking = 1", by_user),
        "prior_destination_bookings": (
            "is_booking = 1 AND destination_id IS NOT NULL",
            by_destination,
        ),
    }
    counts = {
        name: F.expr(f"count_if({condition}) OVER ({window} {prior_frame})")
        for name, (condition, window) in count_specs.items()
    }
    return (
        events.repartition("user_id")
        .withColumn("_first_visit", F.expr(f"row_number() OVER ({by_destination}) = 1"))
        .withColumn(
            "prior_destination_bookings", counts.pop("prior_destination_bookings")
        )
        .selectExpr(
            "*",
            f"({continues_session}) IS NOT TRUE AS _opens_session",
            f"max(event_date) OVER ({by_user} {prior_frame}) AS last_event_date",
            f"max(if(is_booking = 1, event_date, NULL)) OVER ({by_user} {prior_frame}) AS last_booking_date",
        )
        .withColumns(
            counts
            | {
                name: days_between(date_col, "event_date")
                for name, date_col in _RECENCY_COLUMNS.items()
            }
        )
        .select(*events.columns, *HISTORY_COLUMNS)
    )


def _with_hot_user_history(events: DataFrame) -> DataFrame:
    """Compute history per second for skewed users and join it back, so no task holds all of a user's events."""
    sessions = sessionize(events, GAP_SECONDS, {})
    increments = [
        events.selectExpr(
            "user_id",
            "event_ts",
            "1L AS prior_events",
            f"{_BOOKING_FLAG_SQL} AS prior_bookings",
            "event_date AS last_event_date",
            "if(is_booking = 1, event_date, NULL) AS last_booking_date",
        ),
        sessions.selectExpr(
            "user_id", "session_start_ts AS event_ts", "1L AS prior_sessions"
        ),
        events.filter("destination_id IS NOT NULL")
        .groupBy("user_id", "destination_id")
        .agg(F.min("event_ts").alias("event_ts"), F.lit(1).alias("prior_destinations")),
    ]
    user_history = _aggregate_prior_rows(
        union_all(increments),
        ["user_id"],
        _COUNT_COLUMNS,
        list(_RECENCY_COLUMNS.values()),
    )
    visits = events.selectExpr(
        "user_id",
        "destination_id",
        "event_ts",
        f"{_BOOKING_FLAG_SQL} AS prior_destination_bookings",
    )
    destination_history = _aggregate_prior_rows(
        visits.dropna(), ["user_id", "destination_id"], ["prior_destination_bookings"]
    )
    return (
        events.join(user_history, ["user_id", "event_ts"])
        .join(destination_history, ["user_id", "destination_id", "event_ts"], "left")
        .fillna(0, ["prior_destination_bookings"])
        .withColumns(
            {
                name: days_between(date_col, "event_date")
                for name, date_col in _RECENCY_COLUMNS.items()
            }
        )
        .select(*events.columns, *HISTORY_COLUMNS)
    )


def _aggregate_prior_rows(
    df: DataFrame,
    keys: list[str],
    sum_cols: Sequence[str],
    max_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute running sums and maxima for each key and `event_ts` over that key's strictly earlier rows.

    One window spans the seconds in a day and another spans calendar days, so neither grows with a key's row count.
    """
    agg_funcs = dict.fromkeys(sum_cols, F.sum) | dict.fromkeys(max_cols, F.max)
    agg_exprs = [func(name).alias(name) for name, func in agg_funcs.items()]
    per_second_df = df.groupBy(
        *keys, F.to_date("event_ts").alias("day"), "event_ts"
    ).agg(*agg_exprs)
    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    intraday_window = (
        Window.partitionBy(*keys, "day")
        .orderBy("event_ts")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_df = per_second_df.groupBy(*keys, "day").agg(*agg_exprs)
    # Carry the prior days' aggregates into each day as a row with a null timestamp, which sorts first.
    carryover_df = daily_df.withColumns(
        {name: func(name).over(prior_days_window) for name, func in agg_funcs.items()}
    )
    return (
        union_all([per_second_df, carryover_df])
        .withColumns(
            {name: func(name).over(intraday_window) for name, func in agg_funcs.items()}
        )
        .filter("event_ts IS NOT NULL")
        .fillna(0, list(sum_cols))
        .drop("day")
    )
