"""Per-user state, updated incrementally from new events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.incremental.ledger import EventLedger
from staymart.operators.sessionize import MergeableMeasure
from staymart.sources.scratch import materialized
from staymart.sources.tables import KeyedTable

_MEASURES = {
    "first_event_ts": MergeableMeasure("min", "event_ts"),
    "last_event_ts": MergeableMeasure("max", "event_ts"),
    "row_events": MergeableMeasure("sum", "1L"),
    "weighted_events": MergeableMeasure("sum", "coalesce(cnt, 0)"),
    "bookings": MergeableMeasure("sum", "if(is_booking = 1, 1L, 0)"),
    "cohort_month": MergeableMeasure(
        "min", "if(is_booking = 1, trunc(date(event_ts), 'month'), NULL)"
    ),
    "last_booking_ts": MergeableMeasure("max", "if(is_booking = 1, event_ts, NULL)"),
}


class UserStateStore:
    """One row per user, aggregating all their events. State size is bounded by the days in the project calendar."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, ["user_id"])

    def read(self) -> DataFrame:
        first_event_col, last_event_col, *other_cols = _MEASURES
        active_days = F.size("days").cast("bigint").alias("active_days")
        return self.table.read().select(
            "user_id", first_event_col, last_event_col, active_days, *other_cols
        )

    def catch_up(self, ledger: EventLedger) -> None:
        """Upsert the state of users who have unprocessed events in the ledger."""
        if not (pending := ledger.pending_for(self.table)):
            return
        new_events, label = pending
        agg_exprs = (
            F.expr(f"{agg_func}({expr}) AS {name}")
            for name, (agg_func, expr) in _MEASURES.items()
        )
        user_deltas = new_events.groupBy("user_id").agg(
            *agg_exprs, F.collect_set("date_key").alias("days")
        )
        if not self.table.exists():
            self.table.replace(user_deltas, label)
            return
        merge_exprs = [
            F.expr(f"{agg_func}({name}) AS {name}")
            for name, (agg_func, _) in _MEASURES.items()
        ]
        distinct_days = F.array_distinct(F.flatten(F.collect_list("days"))).alias(
            "days"
        )
        with materialized(user_deltas) as incoming_df:
            states = incoming_df.unionByName(
                self.table.read().join(incoming_df, "user_id", "left_semi")
            )
            self.table.upsert(
                states.groupBy("user_id").agg(*merge_exprs, distinct_days), label
            )
