"""Tests that bucketing events by user produces the same sessions and marts without another shuffle by user."""

import re

import pytest
from pyspark.sql import functions as F

from staymart.core.events import eligible_events
from staymart.marts.monthly import package_profile, trip_profile
from staymart.operators.colocation import bucket_by_key, apply_per_group
from staymart.plans import mart_layer, queries
from staymart.runtime import default_settings
from staymart.sessions.facts import assign_sessions, build_session_fact
from staymart.sessions.rule import session_totals
from staymart.sources.raw import RawTables
from staymart.sources.scratch import ScratchFolder, materialize
from staymart.sources.warehouse import Warehouse
from tests.support import CLUSTER_LIKE_CONF, assert_same_table, to_sorted_tuples


@pytest.fixture(scope="module")
def events(spark, odd_dir):
    id_exprs = (
        "monotonically_increasing_id() AS event_id",
        "hotel_market AS hotel_market_id",
    )
    code_exprs = ("site_name AS platform_id", "stay_nights AS search_params_id")
    return materialize(
        eligible_events(RawTables(spark, odd_dir).train).selectExpr(
            "*", *id_exprs, *code_exprs
        )
    )


@pytest.fixture(scope="module")
def bucketed(spark, events):
    return mart_layer.bucket_by_user(
        events, events.columns, ScratchFolder(spark), events
    )


@pytest.fixture(scope="module")
def with_hot_users(spark, events):
    with default_settings(spark, CLUSTER_LIKE_CONF):
        return mart_layer.bucket_by_user(
            events, events.columns, ScratchFolder(spark), events
        )


@pytest.fixture
def shuffles_users(capsys):
    def has_user_shuffle(df) -> bool:
        df.explain()
        return bool(re.search(r"hashpartitioning\(.*user_id", capsys.readouterr().out))

    return has_user_shuffle


@pytest.mark.parametrize("build", [session_totals, trip_profile, package_profile])
def test_per_user_transforms_avoid_user_shuffle_when_bucketed(
    events, bucketed, with_hot_users, shuffles_users, build
):
    expected_df = build(events)
    assert shuffles_users(expected_df) and not shuffles_users(build(bucketed))
    for input_df in (bucketed, with_hot_users):
        assert_same_table(build(input_df).select(*expected_df.columns), expected_df)


def test_bucketing_splits_hot_key_and_leaves_catalog_unchanged(spark, as_on_a_cluster):
    skewed_df = spark.range(9000, numPartitions=16).selectExpr(
        "if(id % 3 > 0, NULL, id % 300) AS key", "id"
    )
    tables_before = to_sorted_tuples(spark.sql("SHOW TABLES"))
    bucketed_df = bucket_by_key(
        skewed_df,
        "key",
        "id",
        ScratchFolder(spark),
        skewed_df,
        {"twice": F.col("id") * 2},
    )
    assert to_sorted_tuples(spark.sql("SHOW TABLES")) == tables_before
    assert len([path for path in bucketed_df.inputFiles() if "_hot=true" in path]) > 1
    totals_df = apply_per_group(
        bucketed_df,
        "key",
        lambda df: df.groupBy("key").agg(F.sum("twice").alias("total")),
    )
    assert to_sorted_tuples(totals_df, "key", "total") == to_sorted_tuples(
        skewed_df.groupBy("key").agg(F.sum("id") * 2)
    )


@pytest.mark.parametrize("ids_rise_with_time", [True, False])
def test_session_fact_avoids_user_shuffle_when_bucketed(
    events, bucketed, with_hot_users, shuffles_users, ids_rise_with_time
):
    def build_fact(df):
        return build_session_fact(assign_sessions(df), ids_rise_with_time)

    with default_settings(events.sparkSession, CLUSTER_LIKE_CONF):
        assert not shuffles_users(build_fact(bucketed))
    for input_df in (bucketed, with_hot_users):
        assert_same_table(build_fact(input_df), build_fact(events))


def test_marts_built_from_raw_logs_reuse_user_bucketing(
    spark, odd_dir, monkeypatch, shuffles_users
):
    monkeypatch.setattr(
        mart_layer, "write_marts", lambda warehouse, names, **inputs: inputs
    )
    inputs = mart_layer.build_marts_only(
        RawTables(spark, odd_dir), Warehouse.scratch(spark), ["mart_trip_profile"]
    )
    assert not shuffles_users(trip_profile(inputs["events"]))


def test_user_mart_for_extra_marts_reuses_user_bucketing(
    spark, odd_dir, monkeypatch, shuffles_users
):
    shuffle_flags = []

    def write_marts_spy(warehouse, names, **inputs):
        shuffle_flags.append(shuffles_users(inputs["sessions"]))
        return mart_layer.write_marts(warehouse, names, **inputs)

    monkeypatch.setattr(queries, "write_marts", write_marts_spy)
    queries.build_extra_marts(spark, odd_dir)
    assert shuffle_flags == [False]
