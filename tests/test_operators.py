"""Validate the generic operators against brute-force references on skewed data."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from staymart.operators.aggregates import count_distinct_by_key, summarize
from staymart.operators.frames import join_null_safe, literal_table
from staymart.operators.keys import count_key_violations, build_key_report
from staymart.operators.numbering import number_rows, running_totals, add_running_totals
from staymart.operators.quantiles import Quantile, exact_quantiles
from staymart.operators.sessionize import (
    MergeableMeasure,
    aggregate_time_slots,
    attach_sessions,
    sessionize,
    sessionize_at_gaps,
)
from staymart.operators.skew import replicate_rows, split_hot_groups
from staymart.runtime import default_settings
from staymart.sources.scratch import materialize
from tests.support import to_sorted_tuples

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

ROW_COUNT_AGG = {"row_count": MergeableMeasure("sum", "1L")}


@pytest.fixture
def skewed() -> list[tuple]:
    """Return (key, value, weight) rows with two hot keys, one of them null, and many tied values."""
    rng = random.Random(1)
    keys = [0] * 700 + [None] * 500 + [rng.randrange(1, 200) for _ in range(800)]
    return [
        (key, rng.choice((5.0, rng.uniform(0, 10))), rng.randrange(3)) for key in keys
    ]


def table(spark, rows):
    return literal_table(spark, rows, "key bigint, value double, weight bigint")


def get_max_partition_size(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_split_hot_groups_keeps_groups_intact(spark, skewed):
    regular_df, hot_df = split_hot_groups(table(spark, skewed), ["key"])
    assert Counter(row.key for row in hot_df.collect()) == {0: 700, None: 500}
    assert regular_df.count() == 800


def test_uniform_keys_have_no_hot_groups(spark):
    _, hot_df = split_hot_groups(
        spark.range(5000).selectExpr("id % 100 AS key"), ["key"]
    )
    assert hot_df is None


def test_running_totals_follow_sort_order(spark):
    rows = [(n, float(-n), n % 3) for n in random.Random(2).sample(range(5000), 1000)]
    totals_df = running_totals(
        table(spark, rows),
        [F.desc("value")],
        {"total": F.col("weight"), "place": F.lit(1)},
    )
    rows.sort()
    expected = zip(
        (key for key, _, _ in rows),
        accumulate(weight for _, _, weight in rows),
        range(1, 1001),
    )
    assert to_sorted_tuples(totals_df, "key", "total", "place") == list(expected)


def test_running_totals_accumulate_across_arrow_batches(spark):
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        totals_df = running_totals(
            spark.range(1000), ["id"], {"total": F.col("id") * 2**40}
        )
    assert to_sorted_tuples(totals_df) == [
        (n, n * (n + 1) * 2**39) for n in range(1000)
    ]


def test_tied_rows_are_numbered_consecutively_across_tasks(spark):
    numbered_df = number_rows(
        spark.range(4000, numPartitions=8).selectExpr("id div 5000 AS key"),
        ["key"],
        "place",
    )
    assert to_sorted_tuples(numbered_df, "place") == [
        (row_number,) for row_number in range(1, 4001)
    ]
    assert len(numbered_df.inputFiles()) > 4


def test_running_totals_reset_per_group(spark, skewed):
    rows = [
        (key, float(index), weight) for index, (key, _, weight) in enumerate(skewed)
    ]
    totals_by_key, expected = Counter(), []
    for key, value, weight in rows:
        totals_by_key[key] += weight
        expected.append((value, key, totals_by_key[key]))
    result = add_running_totals(
        table(spark, rows), ["key"], ["value"], ["weight"]
    ).collect()
    assert sorted((row.value, row.key, row.weight_so_far) for row in result) == expected
    assert {(row.key, row.weight_total) for row in result} == set(totals_by_key.items())


def test_exact_quantiles_match_numpy(spark, skewed):
    probabilities = {"low": 0.0, "median": 0.5, "p90": 0.9, "high": 1.0}
    quantiles = {
        name: Quantile(probability, "weight")
        for name, probability in probabilities.items()
    }
    values_by_key = defaultdict(list)
    for key, value, weight in skewed:
        values_by_key[key] += [value] * weight
    result = exact_quantiles(
        table(spark, skewed), ["key"], "value", quantiles
    ).collect()
    assert len(result) == len(values_by_key)
    for row in result:
        values = values_by_key[row.key]
        expected = (
            np.quantile(values, list(probabilities.values())).tolist()
            if values
            else [None] * len(probabilities)
        )
        assert [row[name] for name in probabilities] == pytest.approx(expected)
        assert row.weight == len(values)


def test_row_replication_is_distributed_across_tasks(spark):
    counts = {1: 1, 2: 20, 3: 21, 4: 3000}
    replicated_df = replicate_rows(
        literal_table(spark, counts.items(), "key bigint, copies bigint"),
        "copies",
        "copy",
    )
    assert to_sorted_tuples(replicated_df, "key", "copy") == [
        (key, copy) for key, count in counts.items() for copy in range(count)
    ]
    assert get_max_partition_size(replicated_df) < 1000


def brute_force_sessions(events: list[tuple], gap_seconds: int) -> list[tuple]:
    sessions = []
    for user, time in sorted(events):
        if (
            sessions
            and sessions[-1][0] == user
            and (time - sessions[-1][2]).total_seconds() <= gap_seconds
        ):
            sessions[-1] = (user, sessions[-1][1], time, sessions[-1][3] + 1)
        else:
            sessions.append((user, time, time, 1))
    return sessions


@pytest.fixture
def events() -> list[tuple]:
    """Return events with gaps at and around the session timeouts, spanning the Unix epoch and DST transitions."""
    rng = random.Random(3)
    starts = (
        datetime(1969, 12, 31, 20),
        datetime(2014, 3, 9),
        datetime(2014, 11, 2, 0, 0, 1),
    )
    return [
        (user, start + timedelta(seconds=offset))
        for user, start in enumerate(starts)
        for offset in accumulate(
            rng.choices((0, 1, 899, 900, 901, 1799, 1800, 1801, 3600, 3601), k=300)
        )
    ]


def test_sessionization_matches_brute_force(spark, events):
    events_df = literal_table(spark, events, "user_id bigint, event_ts timestamp_ntz")
    columns = ("user_id", "session_start_ts", "session_end_ts", "row_count")
    assert to_sorted_tuples(
        sessionize(events_df, 1800, ROW_COUNT_AGG), *columns
    ) == brute_force_sessions(events, 1800)
    assert to_sorted_tuples(
        sessionize_at_gaps(events_df, [15, 60], ROW_COUNT_AGG), "gap_minutes", *columns
    ) == [
        (gap, *session)
        for gap in (15, 60)
        for session in brute_force_sessions(events, 60 * gap)
    ]
    assert to_sorted_tuples(
        attach_sessions(events_df, 1800, ROW_COUNT_AGG), *columns
    ) == [
        session
        for session in brute_force_sessions(events, 1800)
        for _ in range(session[3])
    ]


def test_hot_user_is_preaggregated_to_one_row_per_time_slot(spark):
    hot_user_df = spark.range(864_000).selectExpr(
        "1L AS user_id",
        "TIMESTAMP_NTZ '2014-01-01 00:00:00' + make_dt_interval(0, 0, 0, id div 10) AS event_ts",
    )
    assert aggregate_time_slots(hot_user_df, 1800, ROW_COUNT_AGG).count() == 48
    assert to_sorted_tuples(
        sessionize(hot_user_df, 1800, ROW_COUNT_AGG), "row_count"
    ) == [(864_000,)]


def test_summarize_counts_distinct_users_and_avoids_division_by_zero(spark):
    rows = [
        ("a", 1, 1, 2),
        ("a", 1, 1, None),
        ("a", 2, 0, 6),
        ("a", None, 1, 0),
        ("b", 1, None, None),
    ]
    events_df = literal_table(
        spark, rows, "grain string, user_id bigint, is_booking bigint, cnt bigint"
    )
    summary_df = summarize(
        events_df,
        ["grain"],
        "active_users AS users",
        "bookers",
        "booking_weighted_event_rate",
    )
    assert summary_df.columns == [
        "grain",
        "users",
        "bookers",
        "booking_weighted_event_rate",
    ]
    assert to_sorted_tuples(summary_df) == [("a", 2, 1, 0.25), ("b", 1, 0, None)]


def test_distinct_counts_ignore_nulls_but_keep_their_keys(spark):
    df = literal_table(
        spark,
        [(1, 5, 5), (1, 5, 6), (1, None, 7), (2, None, None)],
        "key bigint, a bigint, b bigint",
    )
    assert to_sorted_tuples(
        count_distinct_by_key(df, ["key"], {"a_count": "a", "b_count": "b"})
    ) == [(1, 1, 3), (2, 0, 0)]


def test_null_safe_join_matches_null_but_not_zero(spark):
    left_df = literal_table(spark, [(None,), (0,)], "key bigint")
    right_df = literal_table(spark, [(None, "found")], "key bigint, mark string")
    assert to_sorted_tuples(join_null_safe(left_df, right_df, ["key"], "left")) == [
        (None, "found"),
        (0, None),
    ]


def test_counts_key_violations(spark):
    df = literal_table(
        spark,
        [(1, 1), (1, None), (1, None), (1, None), (None, 2)],
        "a bigint, b bigint",
    )
    assert to_sorted_tuples(count_key_violations(df, ["a", "b"])) == [(5, 4, 1, 3)]
    assert (
        count_key_violations(df, ["a", "b"], required=["a"]).first().null_key_rows == 1
    )


def test_key_report_shuffles_blocks_of_ids_but_counts_each_id(spark, capsys):
    ids_df = literal_table(
        spark,
        [(key,) for key in (None, None, -9, -1, -1, 0, 1, 1, 1, 7, 7, 8)],
        "key bigint",
    )
    report_df = build_key_report({"ids": materialize(ids_df), "empty": ids_df.limit(0)})
    report_df.explain()
    assert "shiftright" in capsys.readouterr().out
    assert to_sorted_tuples(report_df) == [
        ("empty", 0, 0, 0, True),
        ("ids", 12, 2, 4, False),
    ]


def test_key_report_counts_per_key_only_when_duplicates_are_possible(spark, capsys):
    report_df = build_key_report(
        {"ids": spark.range(-200, 200).selectExpr("nullif(id, 7) AS id")}
    )
    report_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert to_sorted_tuples(report_df) == [("ids", 400, 1, 0, False)]
    # The hash skips nulls, so these two keys collide.
    colliding_df = literal_table(
        spark,
        [(1, 5, None, 3), (1, None, 5, 3)],
        "a bigint, b bigint, c bigint, id bigint",
    )
    assert to_sorted_tuples(build_key_report({"lookalikes": colliding_df})) == [
        ("lookalikes", 2, 0, 0, True)
    ]
