"""Append-only ledger of all eligible events, used to update derived tables incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.core.events import get_eligible_rows
from staymart.core.staging import DEDUP_KEY
from staymart.functions.dates import date_key
from staymart.operators.frames import union_all
from staymart.operators.repeats import (
    find_duplicate_fingerprints,
    split_duplicate_candidates,
)
from staymart.sources.scratch import materialized
from staymart.sources.tables import Table


class EventLedger:
    """Deduplicated eligible events, partitioned by month. Events added after the initial load are marked `is_late`.

    Events are written here before they are applied to a derived table. A job interrupted between the two steps
    loses no data, because `pending_for` returns the events that the table has not processed yet.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, partition_by="month_key")

    def record(self, raw_df: DataFrame) -> None:
        """Deduplicate the eligible events in raw train rows and append those not already in the ledger."""
        is_late = self.table.exists()
        events = get_eligible_rows(raw_df).select(
            *DEDUP_KEY, date_key("event_ts").alias("date_key")
        )
        output_columns = (
            *DEDUP_KEY,
            f"{is_late} AS is_late",
            "date_key",
            "date_key div 100 AS month_key",
        )
        with materialized(events, compact=True) as incoming_df:
            combined_df = incoming_df.selectExpr("*", "false AS is_known")
            if is_late:
                combined_df = combined_df.unionByName(
                    self.on_days_of(incoming_df).selectExpr(
                        *incoming_df.columns, "true AS is_known"
                    )
                )
            with materialized(
                find_duplicate_fingerprints(combined_df, DEDUP_KEY)
            ) as duplicate_fingerprints:
                unique_df, candidates_df = split_duplicate_candidates(
                    combined_df, DEDUP_KEY, duplicate_fingerprints
                )
                deduplicated_df = candidates_df.groupBy(*incoming_df.columns).agg(
                    F.expr("any(is_known) AS is_known")
                )
                new_event_dfs = [
                    df.filter("NOT is_known") for df in (unique_df, deduplicated_df)
                ]
                if not (is_late and all(df.isEmpty() for df in new_event_dfs)):
                    self.table.append(
                        union_all(new_event_dfs).selectExpr(*output_columns)
                    )

    def on_days_of(self, events: DataFrame) -> DataFrame:
        """Return the stored events for the dates in `events`, reading only the matching month partitions."""
        date_keys = [
            row.date_key for row in events.select("date_key").distinct().collect()
        ]
        return self.table.read({key // 100 for key in date_keys}).filter(
            F.col("date_key").isin(date_keys)
        )

    def pending_for(self, derived_table: Table) -> tuple[DataFrame, str] | None:
        """Return the events not yet applied to `derived_table` and the commit label to use, or None if up to date."""
        last_applied = max(
            (
                int(version.label)
                for version in derived_table.versions()
                if version.label
            ),
            default=0,
        )
        pending = [
            version
            for version in self.table.versions()
            if version.number > last_applied
        ]
        return (
            (self.table.read_versions(pending), str(pending[-1].number))
            if pending
            else None
        )
