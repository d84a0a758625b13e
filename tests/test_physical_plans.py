"""Tests for physical plan properties that matter on a cluster but are not visible in small query results."""

import re

import pytest
from pyspark.sql import functions as F

from staymart import schema
from staymart.core.dimensions import USER_LOCATION
from staymart.core.distance import (
    apply_imputation_lookup,
    impute_missing_distances,
    compute_group_medians,
)
from staymart.core.events import build_deduplicated_events, eligible_events
from staymart.core.facts import (
    build_composite_dimensions,
    get_eligible_events_from_fact,
)
from staymart.ingest.csv_files import parse_lines
from staymart.marts.daily import product_daily
from staymart.operators.sessionize import attach_sessions
from staymart.plans import mart_layer
from staymart.queries import QUERIES
from staymart.runtime import default_settings
from staymart.sources.raw import RawTables
from staymart.sources.scratch import materialize
from staymart.sources.warehouse import Warehouse
from staymart.users.history import with_history
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_same_table,
    create_df,
    make_train_row,
)


@pytest.fixture
def plan(capsys):
    def capture_plan(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def count_plan_nodes(plan_text: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) \w*{node_name}", plan_text, re.MULTILINE))


def test_eligibility_and_booking_filters_are_pushed_down(spark, data_dir, plan):
    pushed_filters = re.search(
        r"PushedFilters: .*", plan(QUERIES["mart_retention_cohort"](spark, data_dir))
    )[0]
    assert all(
        predicate in pushed_filters
        for predicate in (
            "IsNotNull(user_id)",
            "LessThan(date_time,2017",
            "EqualTo(is_booking,1)",
        )
    )


def test_profiling_query_prunes_unused_columns(spark, data_dir, plan):
    assert "ReadSchema: struct<is_booking:bigint,cnt:bigint>" in plan(
        QUERIES["eda_cnt_by_outcome"](spark, data_dir)
    )


def test_trip_filter_does_not_reparse_dates(spark, data_dir, plan):
    assert (
        plan(QUERIES["mart_package_profile"](spark, data_dir)).count("RLIKE(srch_ci")
        == 1
    )


def test_four_session_timeouts_share_one_scan_and_one_shuffle_by_user(
    spark, data_dir, plan
):
    plan_text = plan(QUERIES["eda_session_summary"](spark, data_dir))
    assert count_plan_nodes(plan_text, "Scan parquet") == 1
    assert len(re.findall(r"hashpartitioning\(user_id#\d+L, \d+\)", plan_text)) == 1


def test_top_n_limit_is_applied_before_shuffle(spark, data_dir, plan):
    assert re.search(
        r"row_number\(\), 15, Partial",
        plan(QUERIES["eda_concentration"](spark, data_dir)),
    )


def test_mart_skips_unused_dimension_joins_and_does_not_expand_events(
    spark, odd_dir, plan
):
    raw = RawTables(spark, odd_dir)
    fact = QUERIES["fct_event"](spark, odd_dir)
    assert not any(
        count_plan_nodes(plan(fact), name)
        for name in ("Cartesian", "NestedLoop", "EvalPython", "Window")
    )
    events = get_eligible_events_from_fact(
        materialize(fact),
        build_composite_dimensions(build_deduplicated_events(raw.train, raw.test)),
    )
    plan_text = plan(product_daily(events))
    assert (
        count_plan_nodes(plan_text, "Join"),
        count_plan_nodes(plan_text, "Expand"),
        count_plan_nodes(plan_text, "Exchange"),
    ) == (0, 0, 2)


def test_observed_distances_bypass_imputation_join(spark, as_on_a_cluster, plan):
    events = materialize(
        spark.range(9).selectExpr(
            "id AS user_city", "if(id < 3, NULL, 1D) AS distance_raw"
        )
    )
    lookup = materialize(
        events.selectExpr(
            "user_city", "0 AS level", "2D AS median_distance", "5L AS observations"
        )
    )
    join_branch, bypass_branch = (
        plan(apply_imputation_lookup(events, lookup), "simple")
        .split("Union")[1]
        .rsplit("+- Project", 1)
    )
    assert "SortMergeJoin" in join_branch and "isnull(distance_raw" in join_branch
    assert "Exchange" not in bypass_branch and "isnotnull(distance_raw" in bypass_branch


def test_codegen_for_widest_stages_stays_under_jit_method_size_limit(
    spark, odd_dir, plan
):
    widest_dfs = (
        QUERIES["fct_event"](spark, odd_dir),
        parse_lines(RawTables(spark, odd_dir).csv_lines, schema.TRAIN),
    )
    with default_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for df in widest_dfs:
            assert (
                max(
                    map(
                        int, re.findall(r"maxMethodCodeSize:(\d+)", plan(df, "codegen"))
                    )
                )
                < 8000
            )


@pytest.mark.parametrize(
    "join", ["dimension_id", "dimension_codes", "distance", "session"]
)
def test_skewed_join_key_is_split_when_lookup_is_too_large_to_broadcast(spark, join):
    # Two thirds of the events have the same user, timestamp and city.
    base_df = create_df(spark, [make_train_row()]).withColumn(
        "cnt", F.expr("explode(sequence(1L, 60000L))")
    )
    skewed_key = F.expr("if(cnt % 3 > 0, 0, cnt)")
    distance = F.expr("if(cnt % 7 > 0, NULL, 5D)")
    train = base_df.withColumns(
        {
            "user_id": skewed_key,
            "user_location_city": skewed_key,
            "orig_destination_distance": distance,
        }
    )
    events = materialize(
        build_deduplicated_events(train, create_df(spark, [], schema.TEST)).repartition(
            8
        )
    )
    locations = USER_LOCATION.build(events)
    keyed_events = USER_LOCATION.resolve(events, locations).drop(*USER_LOCATION.codes)
    joined = {
        "dimension_id": lambda: keyed_events,
        "dimension_codes": lambda: get_eligible_events_from_fact(
            materialize(keyed_events), {"dim_user_location": locations}
        ),
        "distance": lambda: impute_missing_distances(
            events, compute_group_medians(events)
        ),
        "session": lambda: attach_sessions(events, 1800, {}),
    }[join]()
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with default_settings(spark, settings):
        partition_ids = joined.withColumn("task", F.spark_partition_id()).toArrow()[
            "task"
        ]
    assert len(partition_ids) == 60_000
    assert max(partition_ids.value_counts().field("counts").to_pylist()) < 15_000


def test_mart_inputs_are_zstd_compressed(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(
        mart_layer, "write_marts", lambda warehouse, names, **inputs: inputs
    )
    inputs = mart_layer.build_marts_only(
        RawTables(spark, odd_dir), Warehouse.scratch(spark), ["mart_session_daily"]
    )
    for name in ("events", "sessions"):
        assert {path.split(".")[-2] for path in inputs[name].inputFiles()} == {"zstd"}


def test_session_checks_read_zstd_compressed_tables(spark, odd_dir):
    assert {
        path.split(".")[-2]
        for path in QUERIES["session_checks"](spark, odd_dir).inputFiles()
    } == {"zstd"}


def test_user_history_uses_one_shuffle_unless_users_are_skewed(spark, odd_dir, plan):
    columns = ("user_id", "event_ts", "event_date", "destination_id", "is_booking")
    events = materialize(
        eligible_events(RawTables(spark, odd_dir).train).select(*columns)
    )
    baseline = with_history(events)
    assert (
        count_plan_nodes(plan(baseline), "Exchange"),
        count_plan_nodes(plan(baseline), "Join"),
    ) == (1, 0)
    with default_settings(spark, CLUSTER_LIKE_CONF):
        with_skew_handling = with_history(events)
        assert count_plan_nodes(plan(with_skew_handling), "Join") == 2
        assert_same_table(with_skew_handling, baseline)


def test_distances_are_sorted_by_group_before_median_shuffle(spark, odd_dir, plan):
    raw = RawTables(spark, odd_dir)
    medians = compute_group_medians(
        materialize(build_deduplicated_events(raw.train, raw.test))
    )
    _, before_shuffle = plan(medians, "simple").split("Exchange")
    assert re.search(
        r"Sort \[destination_id.*user_region.*user_city.*distance_raw", before_shuffle
    )


def test_events_are_sorted_by_join_key_before_imputation_shuffle(
    spark, as_on_a_cluster, plan
):
    events = materialize(
        spark.range(9).selectExpr("id AS user_city", "double(NULL) AS distance_raw")
    )
    lookup = materialize(
        events.selectExpr(
            "user_city", "0 AS level", "2D AS median_distance", "5L AS observations"
        )
    )
    before_shuffle = plan(apply_imputation_lookup(events, lookup), "simple").split(
        "Exchange"
    )[1]
    assert "Sort [user_city" in before_shuffle
