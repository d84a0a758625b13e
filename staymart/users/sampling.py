"""User-level sampling that keeps sessions and histories intact."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.functions.measures import total

_HASH_BUCKETS = 1_000_000


def sample_users(events: DataFrame, fraction: float = 0.05) -> DataFrame:
    """Return all events for approximately `fraction` of the users.

    Selection depends only on a hash of the user ID, so it is deterministic across runs and a larger sample
    is a superset of every smaller one.
    """
    return events.filter(
        F.pmod(F.xxhash64("user_id"), F.lit(_HASH_BUCKETS))
        < round(fraction * _HASH_BUCKETS)
    )


def summarize_user_histories(events: DataFrame) -> DataFrame:
    """Return event totals and the first and last event timestamps for each user."""
    return events.groupBy("user_id").agg(
        *map(total, ("row_events", "weighted_events", "bookings")),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
    )
