"""Sessionization by inactivity gap that scales to any number of events per user.

Time is divided into slots no longer than the inactivity gap, so a user's events in one slot always share a
session. Events are pre-aggregated per slot across all tasks, and the slots are then merged into sessions.
A per-user window therefore holds at most one row per time slot (17,520 a year at 30 minutes), regardless
of the user's event count.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staymart.functions.dates import epoch_seconds
from staymart.operators.colocation import apply_per_group


class MergeableMeasure(NamedTuple):
    """A session measure: `function` (sum, min or max) over the SQL expression `term` of each event."""

    function: str
    term: str


Measures = Mapping[str, MergeableMeasure]

TIME_SPAN_MEASURES = {
    "session_start_ts": MergeableMeasure("min", "event_ts"),
    "session_end_ts": MergeableMeasure("max", "event_ts"),
}


def build_session_aggregates(measures: Measures) -> list[Column]:
    """Build aggregates that compute the time span and measures from events."""
    return [
        F.expr(f"{function}({term}) AS {name}")
        for name, (function, term) in (TIME_SPAN_MEASURES | measures).items()
    ]


def merged(measures: Measures) -> list[Column]:
    """Build aggregates that merge partially aggregated time spans and measures."""
    return build_session_aggregates(
        {
            name: MergeableMeasure(function, name)
            for name, (function, _) in (TIME_SPAN_MEASURES | measures).items()
        }
    )


def _time_slot(slot_seconds: int) -> Column:
    return F.floor(epoch_seconds("event_ts") / slot_seconds).alias("_slot")


def aggregate_time_slots(
    events: DataFrame, slot_seconds: int, measures: Measures
) -> DataFrame:
    """Aggregate events to one row per user and non-empty time slot."""
    return events.groupBy("user_id", _time_slot(slot_seconds)).agg(
        *build_session_aggregates(measures)
    )


def interval_group_number(
    keys: Sequence[str], start: str, end: str, max_gap: Column
) -> Column:
    """Number groups of intervals that overlap or are at most `max_gap` apart (gaps and islands), from 1 per key."""
    window = Window.partitionBy(*keys).orderBy(start)
    previous_max_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_group = F.when(F.col(start) <= previous_max_end + max_gap, 0).otherwise(1)
    return F.sum(is_new_group).over(window)


def session_number(
    gap_seconds: int, span: Sequence[str] = tuple(TIME_SPAN_MEASURES)
) -> Column:
    """Return the per-user session number for a time slot or any other activity interval."""
    return interval_group_number(
        ["user_id"], *span, F.expr(f"INTERVAL '{gap_seconds}' SECOND")
    )


def sessionize(events: DataFrame, gap_seconds: int, measures: Measures) -> DataFrame:
    """Return one row per session. A session ends when the user's next event is more than `gap_seconds` later."""

    def build_sessions(df: DataFrame) -> DataFrame:
        slots_df = aggregate_time_slots(df, gap_seconds, measures).withColumn(
            "session_no", session_number(gap_seconds)
        )
        return slots_df.groupBy("user_id", "session_no").agg(*merged(measures))

    return apply_per_group(events, "user_id", build_sessions)


def sessionize_at_gaps(
    events: DataFrame, gaps_minutes: Sequence[int], measures: Measures
) -> DataFrame:
    """Return one row per inactivity gap (`gap_minutes`) and session, using a single pass over the events."""
    session_numbers = {str(gap): session_number(60 * gap) for gap in gaps_minutes}

    def build_sessions(df: DataFrame) -> DataFrame:
        slots_df = aggregate_time_slots(df, 60 * min(gaps_minutes), measures)
        return (
            slots_df.withColumns(session_numbers)
            .select(*slots_df.columns, F.expr(_stack_session_numbers_sql(gaps_minutes)))
            .groupBy("user_id", "gap_minutes", "session_no")
            .agg(*merged(measures))
        )

    return apply_per_group(events, "user_id", build_sessions)


def _stack_session_numbers_sql(gaps_minutes: Sequence[int]) -> str:
    pairs = ", ".join(f"{gap}, `{gap}`" for gap in gaps_minutes)
    return f"stack({len(gaps_minutes)}, {pairs}) AS (gap_minutes, session_no)"


def attach_sessions(
    events: DataFrame, gap_seconds: int, measures: Measures
) -> DataFrame:
    """Enrich each event with its `session_no` and the session-level time span and measures."""
    session_window = Window.partitionBy("user_id", "session_no")
    all_measures = TIME_SPAN_MEASURES | measures

    def attach_via_slots(df: DataFrame) -> DataFrame:
        session_columns = {
            name: F.expr(f"{function}({name})").over(session_window)
            for name, (function, _) in all_measures.items()
        }
        slots_df = aggregate_time_slots(df, gap_seconds, measures).withColumn(
            "session_no", session_number(gap_seconds)
        )
        slotted_events_df = df.select("*", _time_slot(gap_seconds))
        return slotted_events_df.join(
            slots_df.withColumns(session_columns), ["user_id", "_slot"]
        ).drop("_slot")

    def attach_via_window(df: DataFrame) -> DataFrame:
        session_columns = {
            name: F.expr(f"{function}({term})").over(session_window)
            for name, (function, term) in all_measures.items()
        }
        session_no = session_number(gap_seconds, span=("event_ts", "event_ts"))
        return (
            df.dropna(subset=["user_id", "event_ts"])
            .withColumn("session_no", session_no)
            .withColumns(session_columns)
        )

    return apply_per_group(events, "user_id", attach_via_slots, attach_via_window)
