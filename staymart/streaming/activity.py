"""Streaming jobs that maintain daily metrics, user state and sessions from out-of-order events.

Late rows must not be dropped, so Spark's state store would have to retain the whole log indefinitely. These jobs
avoid it: each micro-batch is deduplicated against stored events for the same dates, and only new events are applied.
"""

from pyspark.sql import DataFrame, SparkSession

from staymart.incremental.daily import DAILY_MEASURES, DailyMetrics
from staymart.incremental.ledger import EventLedger
from staymart.incremental.sessions import SessionStore
from staymart.incremental.users import UserStateStore
from staymart.streaming.job import StreamJob


class _LedgerJob(StreamJob):
    """Records each micro-batch in an event ledger, then incrementally updates a derived table from it."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        derived: DailyMetrics | SessionStore | UserStateStore,
    ):
        super().__init__(spark, folder)
        self.ledger = EventLedger(spark, f"{folder}/events")
        self.derived = derived

    def _take_batch(self, batch_df: DataFrame, label: str) -> None:
        # Replays are idempotent without a label: the ledger deduplicates events and the table tracks its progress.
        self.ledger.record(batch_df)
        self.derived.catch_up(self.ledger)


class DailyFiguresJob(_LedgerJob):
    """Maintains daily product metrics with exact user counts."""

    def __init__(self, spark: SparkSession, folder: str):
        measures = (*DAILY_MEASURES, "missing_distance_share")
        super().__init__(spark, folder, DailyMetrics(spark, f"{folder}/rows", measures))

    def read(self) -> DataFrame:
        return self.derived.read().drop("added_events", "refreshed")


class UserStateJob(_LedgerJob):
    """Maintains each user's cumulative activity and cohort."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, UserStateStore(spark, f"{folder}/rows"))

    def read(self) -> DataFrame:
        return self.derived.read()


class SessionsJob(_LedgerJob):
    """Maintains sessions that late-arriving events can still extend or merge.

    Spark's `session_window` emits a session only after the watermark finalizes it. These sessions are never
    finalized, so each micro-batch is merged into the stored sessions instead.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, SessionStore(spark, f"{folder}/rows"))

    def read(self) -> DataFrame:
        return self.derived.read().drop("late_rows", "earlier_sessions", "change")
