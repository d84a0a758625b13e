"""Jobs that build the session tables and marts."""

import json
from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.core.dimensions import build_date_dimension
from staymart.core.distance import validate_medians
from staymart.core.events import (
    build_events_with_ids,
    filter_eligible,
    get_time_label_columns,
    with_labels,
)
from staymart.core.facts import Lookups, get_eligible_events_from_fact
from staymart.core.shortcut import build_imputed_events
from staymart.core.staging import conform_logs
from staymart.marts.catalog import (
    EVENT_INPUTS,
    EXTRA_MARTS,
    LOOKUP_INPUTS,
    MAIN_MARTS,
    MARTS,
)
from staymart.marts.daily import SESSION_DAILY_INPUTS
from staymart.operators.colocation import bucket_by_key
from staymart.operators.frames import union_with_label, literal_table
from staymart.plans.extend import get_base_build_id
from staymart.plans.manifest import Manifest
from staymart.runtime import run_concurrently, map_concurrently
from staymart.sessions import facts
from staymart.sessions.buckets import BUILT, REUSED, SessionBuckets
from staymart.sessions.checks import check_sessions
from staymart.sessions.rule import RULE_VERSION, session_totals
from staymart.sessions.sensitivity import compare_gaps
from staymart.sources.raw import RawTables
from staymart.sources.scratch import ScratchFolder, materialize
from staymart.sources.warehouse import CORE, MART, Warehouse

EVENT_TABLES = (
    "fct_event",
    "dim_user_location",
    "dim_hotel_market",
    "dim_search_params",
)
_MAIN_INPUTS = (*EVENT_TABLES, "dim_date", "distance_validation")
_BOOKING_COLUMNS = ("bookings", "booking_row_count", "bookings_made_on_date")


def read_core_events(warehouse: Warehouse) -> DataFrame:
    """Read the eligible, labelled events from the core layer."""
    warehouse.common_build(CORE, EVENT_TABLES)
    tables = {name: warehouse.read(CORE, name) for name in EVENT_TABLES}
    return get_eligible_events_from_fact(tables.pop("fct_event"), tables)


def bucket_by_user(
    events: DataFrame,
    columns: Iterable[str],
    folder: ScratchFolder,
    sizing_df: DataFrame,
) -> DataFrame:
    """Write `columns` of labelled events bucketed by user, so sessions, profiles and user counts share one shuffle."""
    columns = dict.fromkeys(columns)
    derivable = get_time_label_columns() | {
        "event_date": F.col("event_ts").cast("date")
    }
    derived = {name: derivable[name] for name in columns if name in derivable}
    return bucket_by_key(
        events.select(*columns).drop(*derived),
        "user_id",
        "event_ts",
        folder,
        sizing_df,
        derived,
    )


def write_marts(
    warehouse: Warehouse, names: Collection[str], **inputs: DataFrame
) -> dict[str, DataFrame]:
    """Write the named marts in dependency order: those that need only `inputs`, then their downstream marts."""

    def write_mart(name: str) -> DataFrame:
        mart = MARTS[name]
        return warehouse.write(
            MART, name, mart.build(*(inputs[source] for source in mart.inputs))
        )

    upstream = [name for name in names if inputs.keys() >= set(MARTS[name].inputs)]
    inputs |= map_concurrently(warehouse.spark, upstream, write_mart)
    inputs |= map_concurrently(
        warehouse.spark, [name for name in names if name not in upstream], write_mart
    )
    return {name: inputs[name] for name in names}


def build_main_marts(warehouse: Warehouse) -> Manifest:
    """Build the twelve main marts from the core layer, and the two session tables if they are missing or stale."""
    warehouse.common_build(CORE, _MAIN_INPUTS)
    warehouse = warehouse.on_build_of(core=_MAIN_INPUTS)
    core_events = read_core_events(warehouse)
    with ScratchFolder(warehouse.spark) as folder:
        events = bucket_by_user(
            core_events,
            [*EVENT_INPUTS, *LOOKUP_INPUTS, "event_id", "search_params_id"],
            folder,
            core_events,
        )
        session_action = _ensure_sessions(events, warehouse)
        sessions = {
            name: warehouse.register(CORE, name) for name in facts.SESSION_TABLE_KEYS
        }
        inputs = {
            "events": events,
            "sessions": facts.totals_from_fact(sessions["fct_session"]),
            "calendar": warehouse.read(CORE, "dim_date"),
            "distance_validation": warehouse.read(CORE, "distance_validation"),
        }
        marts, session_checks = run_concurrently(
            warehouse.spark,
            lambda: write_marts(warehouse, MAIN_MARTS, **inputs),
            lambda: materialize(
                check_sessions(
                    core_events, sessions["event_session_map"], sessions["fct_session"]
                )
            ),
        )
    return Manifest.write(
        warehouse,
        "build_analytics",
        core_build_id=warehouse.build_id,
        session_rule_version=RULE_VERSION,
        session_action=session_action,
        tables=_count_bookings(sessions, CORE).unionByName(
            _count_bookings(marts, MART)
        ),
        sessions=session_checks,
    )


def _ensure_sessions(events: DataFrame, warehouse: Warehouse) -> str:
    """Write the session tables and sensitivity report if incomplete or stale. Return BUILT or REUSED."""
    signature_table = warehouse.report("session_signature", "json")
    sensitivity = warehouse.report("session_sensitivity", "csv")
    tables = [
        sensitivity,
        *(warehouse.table(CORE, name) for name in facts.SESSION_TABLE_KEYS),
    ]

    def compute_signature() -> str:
        """Serialize the rule version, build ID and table versions, plus table sizes to detect missing files."""
        states = [
            table.exists() and (table.versions()[-1].number, table.size_bytes())
            for table in tables
        ]
        return json.dumps([RULE_VERSION, warehouse.build_id, states])

    if (
        signature_table.exists()
        and signature_table.read().first().signature == compute_signature()
    ):
        return REUSED
    spark = warehouse.spark
    run_concurrently(
        spark,
        lambda: _write_sessions(events, warehouse),
        lambda: sensitivity.replace(compare_gaps(events)),
    )
    signature_table.replace(
        literal_table(spark, [(compute_signature(),)], "signature string")
    )
    return BUILT


def _write_sessions(events: DataFrame, warehouse: Warehouse) -> None:
    sessionized = facts.assign_sessions(events)
    fact = facts.build_session_fact(
        sessionized,
        ids_rise_with_time=warehouse.build_id == get_base_build_id(warehouse.build_id),
    )
    warehouse.write_all(
        CORE,
        {
            "event_session_map": facts.build_session_map(sessionized),
            "fct_session": fact,
        },
    )


def _count_bookings(tables: Mapping[str, DataFrame], layer: str) -> DataFrame:
    def compute_totals(table: DataFrame) -> DataFrame:
        sum_exprs = [
            f"coalesce(sum({name}), 0)"
            for name in _BOOKING_COLUMNS
            if name in table.columns
        ]
        bookings_expr = sum_exprs[0] if sum_exprs else "bigint(NULL)"
        return table.selectExpr(
            f"'{layer}' AS layer",
            "count(*) AS row_count",
            f"{bookings_expr} AS booking_total",
        )

    return union_with_label(
        {name: compute_totals(table) for name, table in tables.items()}, "table_name"
    )


def build_supplementary_marts(warehouse: Warehouse) -> Manifest:
    """Add the package profile and exact booking frequency marts to an existing warehouse."""
    warehouse = warehouse.on_build_of(core=EVENT_TABLES, marts=["mart_user_360"])
    marts = write_marts(
        warehouse,
        EXTRA_MARTS,
        events=read_core_events(warehouse),
        mart_user_360=warehouse.read(MART, "mart_user_360"),
    )
    booking_exprs = {
        "mart_package_profile": "bookings",
        "mart_booking_frequency_exact": "bookings * users",
    }
    counts = {
        name: mart.selectExpr(
            "count(*) AS row_count",
            "coalesce(sum(users), 0) AS users_total",
            f"coalesce(sum({booking_exprs[name]}), 0) AS booking_total",
            f"'{', '.join(MARTS[name].grain)}' AS grain",
        )
        for name, mart in marts.items()
    }
    return Manifest.write(
        warehouse, "build_extra_marts", tables=union_with_label(counts, "table_name")
    )


def ensure_session_buckets(warehouse: Warehouse) -> str:
    """Keep the bucketed session events in sync with `fct_event`, using its current version as the build stamp."""
    build_stamp = warehouse.table(CORE, "fct_event").current_versions()[-1].path
    buckets = SessionBuckets(warehouse.spark, warehouse.path(CORE, "session_buckets"))
    return buckets.ensure(
        filter_eligible(warehouse.read(CORE, "fct_event")), build_stamp
    )


def build_marts_only(
    raw: RawTables, warehouse: Warehouse, names: Collection[str] = MARTS
) -> dict[str, DataFrame]:
    """Build marts directly from the raw logs without writing the staging, core or session tables."""
    dimension_names = ["dim_platform", "dim_hotel_market"]
    inputs = {"calendar": build_date_dimension(conform_logs(raw.train, raw.test))}
    # Event IDs are only needed for holdout validation.
    if any("distance_validation" in MARTS[name].inputs for name in names):
        events_with_ids = build_events_with_ids(raw.train, raw.test)
        lookups = Lookups.of(events_with_ids, dimensions=dimension_names)
        inputs["distance_validation"] = validate_medians(lookups.holdout)
        events = with_labels(lookups.apply(filter_eligible(events_with_ids)))
    else:
        events = build_imputed_events(raw, *EVENT_INPUTS, dimensions=dimension_names)
    events = bucket_by_user(
        events, [*EVENT_INPUTS, *LOOKUP_INPUTS], ScratchFolder(raw.spark), raw.train
    )
    sessions = materialize(
        session_totals(events).select(*SESSION_DAILY_INPUTS), compact=True
    )
    return write_marts(
        warehouse.new_build(), names, events=events, sessions=sessions, **inputs
    )
