"""Incremental jobs for a directory of raw tables. Each loads the train log, then applies the late deliveries."""

from pyspark.sql import DataFrame, SparkSession

from staymart.incremental.counted_log import DeduplicatedLog
from staymart.incremental.daily import DailyMetrics
from staymart.incremental.late_rows import apply_incremental_updates
from staymart.incremental.ledger import EventLedger
from staymart.incremental.sessions import SessionStore
from staymart.sources.raw import RawTables
from staymart.sources.scratch import ScratchFolder


def _refresh_and_read(
    derived_table: DailyMetrics | SessionStore, raw: RawTables
) -> DataFrame:
    apply_incremental_updates(
        raw, EventLedger(raw.spark, ScratchFolder(raw.spark).path), derived_table
    )
    return derived_table.read()


def merge_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each late delivery into the deduplicated log and return its merge statistics."""
    raw = RawTables(spark, data_dir)
    log = DeduplicatedLog(spark, ScratchFolder(spark).path)
    log.start(raw.train)
    log.merge(raw.deliveries)
    return log.history()


def merge_late_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend, merge or create sessions from late events and return all stored sessions."""
    sessions = SessionStore(spark, ScratchFolder(spark).path)
    return _refresh_and_read(sessions, RawTables(spark, data_dir)).drop(
        "first_booking_ts"
    )


def refresh_daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the days with late events and return all stored daily metrics."""
    return _refresh_and_read(
        DailyMetrics(spark, ScratchFolder(spark).path), RawTables(spark, data_dir)
    )
