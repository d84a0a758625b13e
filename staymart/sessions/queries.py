"""Session tables and reports computed directly from a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from staymart.core.events import eligible_events, build_events_with_ids, filter_eligible
from staymart.core.facts import build_composite_dimensions, with_dimension_keys
from staymart.core.staging import conform_train
from staymart.sessions import facts
from staymart.sessions.checks import check_sessions
from staymart.sessions.funnel import booking_funnel
from staymart.sessions.intent import split_by_intent
from staymart.sessions.sensitivity import compare_gaps, explore_gaps
from staymart.sources.raw import RawTables
from staymart.sources.scratch import materialize
from staymart.sources.warehouse import Warehouse


def _load_all_events(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    return build_events_with_ids(raw.train, raw.test)


def _materialize_session_events(events: DataFrame) -> DataFrame:
    dimensions = build_composite_dimensions(
        events, ["dim_platform", "dim_hotel_market", "dim_search_params"]
    )
    session_events = with_dimension_keys(
        facts.assign_sessions(filter_eligible(events)), dimensions
    )
    return materialize(
        session_events.select(*facts.SESSION_EVENT_COLUMNS), compact=True
    )


def event_session_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every eligible event to its deterministic, versioned session id."""
    return facts.build_session_map(
        facts.assign_sessions(filter_eligible(_load_all_events(spark, data_dir)))
    )


def fct_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the session fact table with timing, activity, bookings, and entry and exit context."""
    return facts.build_session_fact(
        _materialize_session_events(_load_all_events(spark, data_dir))
    )


def session_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that sessions cover every eligible event exactly once, and report their size and duration."""
    events = _load_all_events(spark, data_dir)
    session_events = _materialize_session_events(events)
    sessions = materialize(facts.build_session_fact(session_events), compact=True)
    return check_sessions(
        filter_eligible(events), facts.build_session_map(session_events), sessions
    )


def session_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session statistics for four inactivity gaps and write them as CSV."""
    comparison = compare_gaps(eligible_events(RawTables(spark, data_dir).train))
    return (
        Warehouse.scratch(spark)
        .report("session_sensitivity", "csv")
        .replace(comparison)
    )


def eda_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize raw log sessions for four inactivity gaps, including booking sessions with no logged click."""
    return explore_gaps(conform_train(RawTables(spark, data_dir).train))


def session_booking_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly click-to-booking funnel for sessions."""
    return booking_funnel(eligible_events(RawTables(spark, data_dir).train))


def intent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sessions wherever the destination, stay dates or travellers change."""
    return split_by_intent(eligible_events(RawTables(spark, data_dir).train))
