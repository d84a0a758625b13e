"""Daily product metrics, recomputed only for days with new events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from staymart.core.events import CORE_COLUMN_MAPPING
from staymart.incremental.ledger import EventLedger
from staymart.operators.aggregates import summarize
from staymart.sources.tables import KeyedTable

DAILY_MEASURES = (
    "row_events",
    "weighted_events",
    "bookings",
    "active_users",
    "bookers",
    "booking_row_rate",
)


class DailyMetrics:
    """One row per event date. Distinct user counts are not additive, so affected days are recomputed in full."""

    def __init__(
        self, spark: SparkSession, path: str, measures: Sequence[str] = DAILY_MEASURES
    ):
        self.table = KeyedTable(spark, path, ["date_key"])
        self.measures = measures

    def read(self) -> DataFrame:
        return self.table.read()

    def catch_up(self, ledger: EventLedger) -> None:
        """Upsert the metrics for days that have unprocessed events in the ledger."""
        if pending := ledger.pending_for(self.table):
            new_events, label = pending
            events = (
                ledger.on_days_of(new_events) if self.table.exists() else new_events
            )
            events = events.withColumnsRenamed(CORE_COLUMN_MAPPING)
            daily_metrics = summarize(
                events, ["date_key"], *self.measures, "late_rows AS added_events"
            )
            self.table.upsert(
                daily_metrics.selectExpr("*", "added_events > 0 AS refreshed"), label
            )
