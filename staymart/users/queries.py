"""User analytics queries that run directly on a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from staymart.core.events import eligible_events, build_eligible_events_with_ids
from staymart.sources.raw import RawTables
from staymart.sources.warehouse import CORE, Warehouse
from staymart.users.audience import audience_cube, trailing_audience
from staymart.users.history import HISTORY_COLUMNS, with_history
from staymart.users.sampling import summarize_user_histories, sample_users
from staymart.users.segments import recency_frequency_segments
from staymart.users.timelines import timeline_gaps


def _load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return eligible_events(RawTables(spark, data_dir).train)


def user_timeline_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's same-second bursts, longest inactivity gap, booking intervals and repeat cluster bookings."""
    return timeline_gaps(_load_events(spark, data_dir))


def user_rf_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment users by booking recency and frequency quintiles."""
    return recency_frequency_segments(_load_events(spark, data_dir))


def user_history_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with the user's recency and frequency features as of just before that event."""
    events = with_history(
        build_eligible_events_with_ids(RawTables(spark, data_dir).train)
    )
    return events.select(
        "source_row_id", "user_id", "event_ts", "is_booking", *HISTORY_COLUMNS
    )


def sample_user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all events for a deterministic 5% sample of users and return a per-user summary."""
    sample_df = Warehouse.scratch(spark).write(
        CORE, "user_sample", sample_users(_load_events(spark, data_dir))
    )
    return summarize_user_histories(sample_df)


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and bookers over trailing windows of 30, 90 and 365 days."""
    return trailing_audience(_load_events(spark, data_dir))


def approx_user_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and bookers for every grouping set of month, channel, device and hotel country."""
    return audience_cube(_load_events(spark, data_dir))
