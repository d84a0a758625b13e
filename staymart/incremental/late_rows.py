"""Merge late-arriving deliveries into the stored tables."""

from pyspark.sql import DataFrame

from staymart.incremental.counted_log import DeduplicatedLog
from staymart.incremental.daily import DailyMetrics
from staymart.incremental.ledger import EventLedger
from staymart.incremental.sessions import SessionStore
from staymart.sources.raw import RawTables


def apply_incremental_updates(
    raw: RawTables, ledger: EventLedger, *derived_tables: DailyMetrics | SessionStore
) -> None:
    """Run the initial load of the train log if needed, then apply the late deliveries."""

    def refresh_derived_tables() -> None:
        for table in derived_tables:
            table.catch_up(ledger)

    if not ledger.table.exists():
        ledger.record(raw.train)
    refresh_derived_tables()
    ledger.record(raw.deliveries)
    refresh_derived_tables()


def merge_deliveries(raw: RawTables, base_dir: str) -> DataFrame:
    """Update the log, sessions and daily metrics under `base_dir`, and return merge statistics per delivery."""
    spark = raw.spark
    ledger = EventLedger(spark, f"{base_dir}/events")
    apply_incremental_updates(
        raw,
        ledger,
        SessionStore(spark, f"{base_dir}/sessions"),
        DailyMetrics(spark, f"{base_dir}/days"),
    )
    log = DeduplicatedLog(spark, f"{base_dir}/log")
    log.start(raw.train)
    log.merge(raw.deliveries)
    return log.history()
