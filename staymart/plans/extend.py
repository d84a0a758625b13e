"""Incrementally load late-arriving events into the star schema, preserving all existing IDs.

New events are assigned IDs during staging. Each later step appends only missing rows, and the event fact table
is written last, so the job is idempotent and can resume after an interruption.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.core import checks, dimensions, distance, facts, staging
from staymart.core.events import DATE_ROLES, to_events
from staymart.errors import WarehouseError
from staymart.operators.frames import join_null_safe, union_all
from staymart.operators.keys import build_key_report
from staymart.operators.numbering import number_rows
from staymart.operators.repeats import (
    find_duplicate_fingerprints,
    split_duplicate_candidates,
)
from staymart.plans.core_layer import TABLE_KEYS
from staymart.plans.manifest import Manifest
from staymart.runtime import map_concurrently
from staymart.sources.scratch import materialize
from staymart.sources.warehouse import CORE, STAGING, Warehouse

LATE_EVENTS_TABLE = "stg_late_event"


def extend_core_layer(deliveries: DataFrame, warehouse: Warehouse) -> Manifest:
    """Append new events and dimension members from `deliveries` to the core layer, then validate the new rows.

    Missing distances are imputed from the stored medians. Appending any event makes the sessions and marts stale.
    """
    warehouse.require(staging=["stg_interaction"], core=TABLE_KEYS[CORE])
    base_build_id = warehouse.build_of(STAGING, "stg_interaction")
    if any(
        get_base_build_id(warehouse.build_of(CORE, name)) != base_build_id
        for name in TABLE_KEYS[CORE]
    ):
        raise WarehouseError(
            "the last build of the core layer did not finish; run it again"
        )
    staged_events = _stage_new_events(deliveries, warehouse, base_build_id)
    high_water_mark = _get_max_value(warehouse.read(CORE, "fct_event"), "event_id")
    # Late events come from neither the train nor the test log, so they have no source row ID.
    events = to_events(
        staged_events.filter(F.col("event_id") > high_water_mark)
    ).selectExpr("*", "bigint(NULL) AS source_row_id")
    if (max_staged_id := _get_max_value(staged_events, "event_id")) > high_water_mark:
        _append_events(events, warehouse, f"{base_build_id}.{max_staged_id}")
    tables = {name: warehouse.register(CORE, name) for name in TABLE_KEYS[CORE]}
    tables |= {
        name: tables[name].filter(F.col("event_id") > high_water_mark)
        for name in ("fct_event", "fct_booking")
    }
    return Manifest.write(
        warehouse,
        "extend_core",
        build_id=warehouse.build_of(CORE, "fct_event"),
        tables=build_key_report(
            {name: tables[name].select(*key) for name, key in TABLE_KEYS[CORE].items()}
        ),
        integrity=checks.check_fact_integrity(tables, events),
    )


def get_base_build_id(build_id: str) -> str:
    """Return the ID of the original full build, without the `.<max event ID>` suffix that incremental loads add."""
    return build_id.partition(".")[0]


def _stage_new_events(
    deliveries: DataFrame, warehouse: Warehouse, base_build_id: str
) -> DataFrame:
    """Deduplicate the deliveries, assign IDs to new rows and stage them; return all late events for this build."""
    table = warehouse.table(STAGING, LATE_EVENTS_TABLE)
    is_same_build = warehouse.build_of(STAGING, LATE_EVENTS_TABLE) == base_build_id
    interactions = warehouse.read(STAGING, "stg_interaction")
    existing_dfs = [
        interactions.withColumnsRenamed(
            {"raw_srch_ci": "srch_ci", "raw_srch_co": "srch_co"}
        )
    ]
    max_event_id = _get_max_value(warehouse.read(CORE, "fct_event"), "event_id")
    if is_same_build:
        existing_dfs.append(table.read())
        max_event_id = max(max_event_id, _get_max_value(table.read(), "event_id"))
    new_df = materialize(
        filter_new_rows(
            materialize(staging.deduplicate_deliveries(deliveries)), *existing_dfs
        )
    )
    if not (is_same_build and new_df.isEmpty()):
        numbered_df = number_rows(
            new_df, ["loaded_at", *staging.get_train_sort_order()], "event_id"
        )
        (table.append if is_same_build else table.replace)(
            _add_offset(numbered_df, "event_id", max_event_id), base_build_id
        )
    return table.read()


def filter_new_rows(incoming_df: DataFrame, *existing_dfs: DataFrame) -> DataFrame:
    """Return the incoming rows whose deduplication key matches no existing row.

    Existing rows are shuffled in full only if their fingerprint marks them as duplicate candidates.
    """
    dedup_key = staging.DEDUP_KEY
    all_keys = union_all(
        [
            incoming_df.select(*dedup_key),
            *(df.selectExpr(*dedup_key, "true AS is_earlier") for df in existing_dfs),
        ]
    )
    _, candidates = split_duplicate_candidates(
        all_keys,
        dedup_key,
        materialize(find_duplicate_fingerprints(all_keys, dedup_key)),
    )
    matched_keys = join_null_safe(
        candidates.filter("is_earlier").select(*dedup_key),
        incoming_df,
        dedup_key,
        "left_semi",
    ).distinct()
    return join_null_safe(incoming_df, matched_keys, dedup_key, "left_anti")


def _append_events(events: DataFrame, warehouse: Warehouse, build_id: str) -> None:
    """Append dimension and fact rows under one build ID so that downstream jobs can detect an incomplete load."""
    core_tables = {
        name: warehouse.read(CORE, name)
        for name in (*TABLE_KEYS[CORE], "distance_validation")
    }

    def append_dimension_rows(name: str) -> DataFrame:
        warehouse.table(CORE, name).append(
            _find_new_dimension_rows(events, name, core_tables), build_id
        )
        return warehouse.read(CORE, name)

    updated_dims = map_concurrently(
        warehouse.spark,
        [
            name
            for name in core_tables
            if name.startswith("dim_") and name != "dim_hour"
        ],
        append_dimension_rows,
    )
    medians = distance.from_published_medians(core_tables["ref_distance_stats"])
    validation = core_tables["distance_validation"]
    composite_dims = {
        name: updated_dims[name] for name in dimensions.COMPOSITE_DIMENSIONS
    }
    lookups = facts.Lookups(
        composite_dims,
        medians,
        validation,
        materialize(distance.build_imputation_lookup(events, medians)),
    )
    event_fact = materialize(facts.build_event_fact(events, lookups))
    bookings = facts.build_booking_fact(event_fact).filter(
        F.col("booking_id") > _get_max_value(core_tables["fct_booking"], "booking_id")
    )
    for name, df in {
        "distance_validation": validation.limit(0),
        "fct_booking": bookings,
        "fct_event": event_fact,
    }.items():
        warehouse.table(CORE, name).append(df, build_id)


def _find_new_dimension_rows(
    events: DataFrame, name: str, core_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the rows missing from the named dimension.

    For composite dimensions, surrogate keys continue from the current maximum in delivery order.
    """
    existing_df, (key,) = core_tables[name], TABLE_KEYS[CORE][name]
    if composite_dim := dimensions.COMPOSITE_DIMENSIONS.get(name):
        incoming_members = (
            events.filter(composite_dim.member_if)
            .groupBy(*existing_df.columns[1:])
            .agg(F.min("loaded_at").alias("since"))
        )
        new_members = materialize(
            join_null_safe(
                incoming_members, existing_df, composite_dim.codes, "left_anti"
            )
        )
        numbered_df = number_rows(new_members, ["since", *composite_dim.codes], key)
        return _add_offset(numbered_df, key, _get_max_value(existing_df, key)).select(
            *existing_df.columns
        )
    if name == "dim_date":
        existing_dates = existing_df.selectExpr("full_date AS event_date")
        required_df = dimensions.build_date_dimension(
            union_all([events.select(*DATE_ROLES), existing_dates])
        )
    elif name == "dim_destination":
        required_df = dimensions.destinations(
            events, existing_df.drop("destination_type_id").limit(0)
        )
    else:
        required_df = dimensions.build_code_dimension(events, key)
    return required_df.join(existing_df.select(key), key, "left_anti")


def _get_max_value(df: DataFrame, column: str) -> int:
    return df.agg(F.max(column)).first()[0] or 0


def _add_offset(df: DataFrame, column: str, offset: int) -> DataFrame:
    return df.withColumn(column, F.col(column) + offset)
