"""Incremental sessionization: new events extend, merge or create stored sessions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.incremental.ledger import EventLedger
from staymart.operators.frames import union_all
from staymart.operators.sessionize import (
    TIME_SPAN_MEASURES,
    MergeableMeasure,
    aggregate_time_slots,
    merged,
    session_number,
    sessionize,
)
from staymart.sessions.rule import FIRST_BOOKING_MEASURES, GAP_SECONDS, VOLUME_MEASURES
from staymart.sources.scratch import materialized
from staymart.sources.tables import KeyedTable

SESSION_KEY = ("user_id", "session_start_ts")
_MEASURES = VOLUME_MEASURES | FIRST_BOOKING_MEASURES
# Rows added to a session since the initial load, and how many sessions from that load it contains.
_HISTORY_MEASURES = {
    "late_rows": MergeableMeasure("sum", "1L"),
    "earlier_sessions": MergeableMeasure("sum", "0L"),
}
_COLUMNS = ("user_id", *TIME_SPAN_MEASURES, *_MEASURES, *_HISTORY_MEASURES)
_MONTH_RANGE_MULTIPLIER = 10**6


class SessionStore:
    """One row per session, keyed by user and start time.

    New events can extend or merge sessions but never split them, so a merge uses the stored aggregates without
    rereading historical events. Sessions are partitioned by start and end month, and a merge reads only the
    partitions whose month range is within the inactivity gap of a new event, however early that range starts.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, SESSION_KEY, partition_by="months")

    def read(self) -> DataFrame:
        """Return the sessions with a `change` column describing how each has changed since the initial load."""
        change_type = (
            F.when(F.col("late_rows") == 0, "unchanged")
            .when(F.col("earlier_sessions") == 0, "new")
            .when(F.col("earlier_sessions") == 1, "extended")
            .otherwise("joined")
        )
        return self.table.read().drop("months").withColumn("change", change_type)

    def catch_up(self, ledger: EventLedger) -> None:
        """Merge the ledger events that this table has not processed yet."""
        if pending := ledger.pending_for(self.table):
            self.merge(*pending)

    def merge(self, new_events: DataFrame, label: str) -> None:
        """Merge new events, rewriting only the affected sessions. The events must not have been merged before."""
        if not self.table.exists():
            initial_df = (
                sessionize(new_events, GAP_SECONDS, _MEASURES)
                .drop("session_no")
                .withColumn("months", _month_range_key())
            )
            self.table.replace(
                initial_df.selectExpr("*", "0L AS late_rows", "1L AS earlier_sessions"),
                label,
            )
            return
        with materialized(
            aggregate_time_slots(
                new_events, GAP_SECONDS, _MEASURES | _HISTORY_MEASURES
            ).select(*_COLUMNS)
        ) as new_slots:
            existing_df = self.table.read(self._partitions_near(new_slots)).join(
                new_slots, "user_id", "left_semi"
            )
            with materialized(
                _merge_affected_sessions(union_all([new_slots, existing_df]))
            ) as updates_df:
                replaced_keys = updates_df.select("user_id", F.inline("replaced"))
                self.table.upsert(
                    updates_df.select(*_COLUMNS, _month_range_key().alias("months")),
                    label,
                    removed=replaced_keys,
                )

    def _partitions_near(self, new_slots: DataFrame) -> set[int]:
        """Return the partitions that may contain a session within the inactivity gap of a new time slot."""
        gap = F.expr(f"INTERVAL '{GAP_SECONDS}' SECOND")
        month_bounds = F.array(
            _month_key(F.col("session_start_ts") - gap),
            _month_key(F.col("session_end_ts") + gap),
        )
        months = [
            month
            for (month,) in new_slots.select(F.explode(month_bounds))
            .distinct()
            .collect()
        ]
        ranges = {
            partition: divmod(partition, _MONTH_RANGE_MULTIPLIER)
            for partition in self.table.partitions()
        }
        return {
            partition
            for partition, (start, end) in ranges.items()
            if any(start <= month <= end for month in months)
        }


def _month_key(timestamp: Column) -> Column:
    return F.year(timestamp).cast("bigint") * 100 + F.month(timestamp)


def _month_range_key() -> Column:
    """Encode a session's start and end months as an integer yyyyMMyyyyMM partition key."""
    return _month_key(F.col("session_start_ts")) * _MONTH_RANGE_MULTIPLIER + _month_key(
        F.col("session_end_ts")
    )


def _merge_affected_sessions(intervals: DataFrame) -> DataFrame:
    """Merge stored sessions with new time slots (null `months`). A user has at most one of each per slot."""
    return (
        intervals.withColumn("session_no", session_number(GAP_SECONDS))
        .groupBy("user_id", "session_no")
        .agg(
            *merged(_MEASURES | _HISTORY_MEASURES),
            F.expr("any(months IS NULL) AS is_touched"),
            F.expr(
                "collect_list(struct(session_start_ts, months)) FILTER (WHERE months IS NOT NULL) AS replaced"
            ),
        )
        .filter("is_touched")
    )
