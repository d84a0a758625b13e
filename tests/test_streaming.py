"""Tests that streaming results match batch results despite out-of-order rows and mid-batch crashes."""

import os
import time
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from staymart import schema
from staymart.core.distance import (
    impute_missing_distances,
    compute_group_medians,
    from_published_medians,
)
from staymart.core.events import CORE_COLUMN_MAPPING, build_deduplicated_events
from staymart.operators.frames import literal_table
from staymart.queries import QUERIES
from staymart.sources.raw import RawTables
from staymart.streaming.activity import DailyFiguresJob, SessionsJob, UserStateJob
from staymart.streaming.arrivals import CsvLoadJob, DistanceFillJob, line_stream
from staymart.streaming.job import StreamJob, log_stream
from tests.odd_data import generate_edge_case_tables
from tests.support import (
    create_arrow_table,
    assert_same_table,
    rows_to_csv,
    stop_at_commit,
    make_train_row,
    to_sorted_tuples,
)


@pytest.fixture
def landing(tmp_path) -> Path:
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


def write_landing_files(landing: Path, table_name: str, table_schema) -> None:
    rows = generate_edge_case_tables()[table_name]
    for part in range(4):
        pq.write_table(
            create_arrow_table(rows[part::4], table_schema), landing / f"{part}.parquet"
        )


def run_with_simulated_crashes(
    job: StreamJob, create_stream: Callable[[], DataFrame]
) -> None:
    """Crash the job once before a micro-batch table commit and once after one, then run it to completion."""
    for version, after_commit in ((2, False), (3, True)):
        with pytest.raises(StreamingQueryException), stop_at_commit(
            f"/rows/v{version:09d}", after_commit
        ):
            job.catch_up(create_stream())
    job.catch_up(create_stream())


BATCH_RESULTS = {
    DailyFiguresJob: "mart_product_daily JOIN mart_data_quality_daily USING (date_key, weighted_events)",
    SessionsJob: "fct_session",
    UserStateJob: """mart_user_360 JOIN (
        SELECT user_id, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts,
            min(date_trunc('month', if(booked, event_date, NULL)))::DATE AS cohort_month,
            max(if(booked, event_ts, NULL)) AS last_booking_ts
        FROM eligible_events GROUP BY user_id
    ) USING (user_id)""",
}


def test_running_job_ingests_files_as_they_arrive(spark, tmp_path, landing):
    job = SessionsJob(spark, str(tmp_path / "job"))
    query = job.start(
        log_stream(spark, str(landing)), processingTime="100 milliseconds"
    )
    try:
        for event_times, row_counts in (
            (("10:00", "11:00"), [(1,), (1,)]),
            (("10:30", "11:00"), [(3,)]),
        ):
            staged_file = tmp_path / f"{len(row_counts)}.parquet"
            pq.write_table(
                create_arrow_table(
                    [
                        make_train_row(f"2014-03-10 {event_time}:00")
                        for event_time in event_times
                    ],
                    schema.TRAIN,
                ),
                staged_file,
            )
            staged_file.rename(landing / staged_file.name)
            query.processAllAvailable()
            assert to_sorted_tuples(job.read(), "row_count") == row_counts
            assert query.lastProgress.stateOperators == []
    finally:
        query.stop()


@pytest.mark.parametrize(
    "job_type, rows",
    [
        (DailyFiguresJob, "sum(row_events)"),
        (UserStateJob, "sum(row_events)"),
        (SessionsJob, "sum(row_count)"),
        (DistanceFillJob, "count(*)"),
        (CsvLoadJob, "count(*)"),
    ],
)
def test_file_with_year_old_mtime_is_ingested_exactly_once(
    spark, tmp_path, landing, job_type, rows
):
    medians_schema = "level int, origin_id bigint, target_id bigint, median_distance double, observations bigint"
    empty_medians = literal_table(spark, [], medians_schema)
    job = job_type(
        spark, str(tmp_path / "job"), *[empty_medians] * (job_type is DistanceFillJob)
    )
    for user_id, days_old in enumerate((0, 365)):
        file = landing / f"arrival-{user_id}"
        if job_type is CsvLoadJob:
            file.write_text(rows_to_csv([make_train_row(user_id=user_id)]))
        else:
            pq.write_table(
                create_arrow_table([make_train_row(user_id=user_id)], schema.TRAIN),
                file,
            )
        os.utime(file, (time.time() - days_old * 86_400,) * 2)
        job.catch_up(
            (line_stream if job_type is CsvLoadJob else log_stream)(spark, str(landing))
        )
    assert job.read().selectExpr(rows).first()[0] == 2


def test_distances_are_imputed_from_published_medians(
    spark, odd_dir, tmp_path, landing
):
    write_landing_files(landing, "train_late", schema.DELIVERIES)
    published_medians = QUERIES["ref_distance_stats"](spark, odd_dir)
    job = DistanceFillJob(
        spark, str(tmp_path / "job"), from_published_medians(published_medians)
    )
    run_with_simulated_crashes(
        job, lambda: log_stream(spark, str(landing), schema.DELIVERIES, batch_bytes=1)
    )
    raw = RawTables(spark, odd_dir)
    medians = compute_group_medians(build_deduplicated_events(raw.train, raw.test))
    assert_same_table(
        job.read(),
        impute_missing_distances(
            raw.deliveries.withColumnsRenamed(CORE_COLUMN_MAPPING), medians
        ),
    )
    assert not job.read().filter("distance_is_imputed").isEmpty()


def test_each_csv_file_is_loaded_exactly_once(spark, tmp_path, landing):
    # Synthetic files, each with duplicate lines, a line with a type mismatch and an empty line.
    for part in range(1, 5):
        rows = [make_train_row(cnt=2, is_booking=1)] * part
        rows += [
            make_train_row(cnt="many"),
            make_train_row(orig_destination_distance=None),
        ]
        (landing / f"{part}.csv").write_text(rows_to_csv(rows) + "\n")
    job = CsvLoadJob(spark, str(tmp_path / "job"))
    run_with_simulated_crashes(
        job, lambda: line_stream(spark, str(landing), batch_bytes=1)
    )
    report_columns = (
        "source_file",
        "loaded_rows",
        "quarantined_rows",
        "weighted_events",
        "bookings",
        "missing_distance_rows",
    )
    assert [
        (Path(file).name, *counts)
        for file, *counts in to_sorted_tuples(job.file_report(), *report_columns)
    ] == [(f"{part}.csv", part + 1, 2, 2 * part + 1, part, 1) for part in range(1, 5)]
