"""Incremental merges of late data must match a full build regardless of ordering, replays or crashes."""

import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrameReader

from staymart.incremental.counted_log import DeduplicatedLog
from staymart.incremental.daily import DailyMetrics
from staymart.incremental.late_rows import merge_deliveries
from staymart.incremental.ledger import EventLedger
from staymart.incremental.sessions import SessionStore
from staymart.schema import DELIVERIES, LOG_COLUMNS
from staymart.sources.raw import RawTables
from staymart.sql_specs import get_spec_sql
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_same_table,
    create_df,
    stop_at_commit,
    make_train_row,
    to_sorted_tuples,
)


@pytest.mark.parametrize("table", ["sessions", "log"])
def test_merge_resumes_after_crash_and_is_idempotent(spark, odd_dir, tmp_path, table):
    raw = RawTables(spark, odd_dir)
    with pytest.raises(SimulatedCrash), stop_at_commit(f"/{table}/v000000002"):
        merge_deliveries(raw, str(tmp_path))
    merge_deliveries(raw, str(tmp_path))
    paths_before = set(tmp_path.rglob("*"))
    history_df = merge_deliveries(raw, str(tmp_path))

    assert set(tmp_path.rglob("*")) == paths_before
    assert_matches_sql(history_df, odd_dir, get_spec_sql("merge_late_events"))
    expected_df = (
        raw.train.union(raw.deliveries.select(*LOG_COLUMNS))
        .groupBy(*LOG_COLUMNS)
        .count()
    )
    log_df = DeduplicatedLog(spark, f"{tmp_path}/log").read()
    assert_same_table(
        log_df.select(*LOG_COLUMNS, "copies"),
        expected_df.withColumnRenamed("count", "copies"),
    )
    sessions_df = (
        SessionStore(spark, f"{tmp_path}/sessions").read().drop("first_booking_ts")
    )
    assert_matches_sql(sessions_df, odd_dir, get_spec_sql("merge_late_sessions"))
    assert_matches_sql(
        DailyMetrics(spark, f"{tmp_path}/days").read(),
        odd_dir,
        get_spec_sql("refresh_daily_mart"),
    )


def test_results_are_independent_of_delivery_order_and_batching(
    spark, odd_dir, tmp_path
):
    raw = RawTables(spark, odd_dir)
    ledger = EventLedger(spark, f"{tmp_path}/events")
    sessions = SessionStore(spark, f"{tmp_path}/sessions")
    daily_metrics = DailyMetrics(spark, f"{tmp_path}/days")
    for batch_df in (
        raw.train,
        *(raw.deliveries.filter(f"day(loaded_at) = {day}") for day in (9, 1, 9, 8)),
    ):
        ledger.record(batch_df)
        sessions.catch_up(ledger)
        daily_metrics.catch_up(ledger)
    assert_matches_sql(
        sessions.read().drop("first_booking_ts"),
        odd_dir,
        get_spec_sql("merge_late_sessions"),
    )
    assert_matches_sql(
        daily_metrics.read(), odd_dir, get_spec_sql("refresh_daily_mart")
    )


def test_only_affected_sessions_and_days_are_written(spark, tmp_path):
    ledger = EventLedger(spark, f"{tmp_path}/events")
    sessions = SessionStore(spark, f"{tmp_path}/sessions")
    daily_metrics = DailyMetrics(spark, f"{tmp_path}/days")
    initial_rows = [
        make_train_row(f"2014-03-{time}:00")
        for time in ("10 10:00", "10 11:00", "11 10:00", "12 10:00")
    ]
    late_rows = [
        make_train_row(f"2014-{time}:00")
        for time in ("03-10 10:30", "03-11 09:30", "03-12 10:00", "04-01 10:00")
    ]
    for rows in (initial_rows, late_rows):
        ledger.record(create_df(spark, rows))
        sessions.catch_up(ledger)
        daily_metrics.catch_up(ledger)

    assert to_sorted_tuples(
        sessions.read(), "session_start_ts", "row_count", "change"
    ) == [
        (datetime(2014, 3, 10, 10), 3, "joined"),
        (datetime(2014, 3, 11, 9, 30), 2, "extended"),
        (datetime(2014, 3, 12, 10), 1, "unchanged"),
        (datetime(2014, 4, 1, 10), 1, "new"),
    ]
    session_changes_df, daily_changes_df = (
        table.read_versions(table.versions()[-1:])
        for table in (sessions.table, daily_metrics.table)
    )
    assert session_changes_df.filter("day(session_start_ts) = 12").isEmpty()
    assert to_sorted_tuples(daily_changes_df, "date_key") == [
        (20140310,),
        (20140311,),
        (20140401,),
    ]


@pytest.fixture
def partitions_read(monkeypatch) -> set[int]:
    """Record the partitions whose paths are passed to DataFrameReader.load during the test."""
    partitions = set()
    original_load = DataFrameReader.load

    def load_spy(reader, path=None, *args, **options):
        partitions.update(
            map(int, re.findall(r"(?:month_key|months)=(\d+)", str(path)))
        )
        return original_load(reader, path, *args, **options)

    monkeypatch.setattr(DataFrameReader, "load", load_spy)
    return partitions


def test_single_month_merge_does_not_read_or_rewrite_other_partitions(
    spark, tmp_path, partitions_read
):
    log = DeduplicatedLog(spark, str(tmp_path))
    log.start(
        create_df(
            spark,
            [
                make_train_row(time)
                for time in ("2014-02-10 12:00:00", "2014-03-10 12:00:00", "unreadable")
            ],
        )
    )
    initial_partitions = set(tmp_path.glob("v*/month_key=*"))
    partitions_read.clear()
    deliveries = [
        make_train_row(user_id=day % 2, loaded_at=datetime(2015, 1, day))
        for day in range(1, 21)
    ]
    log.merge(create_df(spark, deliveries, DELIVERIES))

    assert partitions_read == {201403}
    assert {
        path.name for path in set(tmp_path.glob("v*/month_key=*")) - initial_partitions
    } == {"month_key=201403"}
    assert [version.kind for version in log.table.versions()].count("fold") == 1
    assert to_sorted_tuples(log.read(), "copies") == [(1,), (1,), (10,), (11,)]
    partitions_read.clear()
    assert (
        to_sorted_tuples(log.history())[-1] == (datetime(2015, 1, 20), 1, 0, 1, 4, 23)
        and not partitions_read
    )


def test_session_merge_prunes_partitions_without_missing_long_sessions(
    spark, tmp_path, partitions_read
):
    ledger = EventLedger(spark, f"{tmp_path}/events")
    sessions = SessionStore(spark, f"{tmp_path}/sessions")
    jan_to_mar_times = [
        datetime(2014, 3, 31, 23, 30) - timedelta(minutes=30 * step)
        for step in range(3000)
    ]
    for times in (
        [*jan_to_mar_times, datetime(2013, 5, 1), datetime(2014, 9, 1)],
        [datetime(2014, 4, 1)],
    ):
        partitions_read.clear()
        ledger.record(create_df(spark, [make_train_row(str(time)) for time in times]))
        sessions.catch_up(ledger)
    assert partitions_read == {201404, 201401_201403, 201401_201404}
    assert to_sorted_tuples(sessions.read(), "row_count", "change") == [
        (1, "unchanged"),
        (1, "unchanged"),
        (3001, "extended"),
    ]
