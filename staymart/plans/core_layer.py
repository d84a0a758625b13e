"""Build the staging layer and the star schema from the raw logs."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.core import checks, dimensions, distance, facts, staging
from staymart.core.events import extract_events
from staymart.errors import MissingInputError
from staymart.operators.frames import union_with_label, literal_table
from staymart.operators.keys import build_key_report
from staymart.plans.lineage import TABLE_LINEAGE
from staymart.plans.manifest import Manifest, compute_sections, utc_now
from staymart.runtime import run_concurrently
from staymart.sources.raw import RawTables
from staymart.sources.warehouse import CORE, STAGING, Warehouse

RAW_INPUTS = ("train_log", "test_log", "destinations")

# Primary key columns by layer and table. Only the first key column must be non-null.
TABLE_KEYS = {
    STAGING: {
        "stg_interaction": ("source_dataset", "source_row_id"),
        "stg_destinations": ("destination_id",),
    },
    CORE: {
        "dim_date": ("date_key",),
        "dim_hour": ("hour_key",),
        "dim_destination": ("destination_id",),
        **{name: (code,) for name, code in dimensions.CODE_DIMENSIONS.items()},
        **{
            name: (dimension.key,)
            for name, dimension in dimensions.COMPOSITE_DIMENSIONS.items()
        },
        "ref_distance_stats": distance.PUBLISHED_KEY,
        "fct_event": ("event_id",),
        "fct_booking": ("booking_id",),
    },
}


def build_core_layer(raw: RawTables, warehouse: Warehouse) -> Manifest:
    """Write the staging and core tables, then validate the written data."""
    train, test, destinations = _load_sources(raw)
    # Surrogate keys change between builds, so downstream jobs need a build ID to verify that facts and dimensions match.
    warehouse = warehouse.new_build()
    numbered_logs = staging.assign_row_ids(train, test)
    events = extract_events(numbered_logs)
    features = staging.stage_destinations(destinations)
    lookups, natural_key_dims, staging_tables = run_concurrently(
        raw.spark,
        lambda: facts.Lookups.of(events),
        lambda: warehouse.write_all(
            CORE, dimensions.build_natural_key_dimensions(events, features)
        ),
        lambda: warehouse.write_all(
            STAGING, _build_staging_tables(raw.folder, numbered_logs, features)
        ),
    )
    interactions = staging_tables["stg_interaction"]

    def write_and_check_star_schema() -> (
        tuple[dict[str, DataFrame], dict[str, pa.Table]]
    ):
        tables = natural_key_dims | _write_star_schema(events, lookups, warehouse)
        return tables, compute_sections(
            raw.spark,
            integrity=checks.check_fact_integrity(tables, events),
            row_accounting=checks.reconcile_row_counts(
                staging.conform_logs(train, test), interactions, tables["fct_event"]
            ),
            distance_coverage=checks.compute_distance_coverage(tables["fct_event"]),
        )

    def check_sources() -> dict[str, pa.Table]:
        mapping_violations = checks.count_mapping_violations(events)
        return compute_sections(
            raw.spark,
            mapping_stability=mapping_violations,
            quality=checks.count_quality_flags(interactions),
        )

    # Holdout validation has few groups and leaves cores idle, so run the independent checks concurrently with it.
    (star_tables, star_checks), source_checks, median_tables = run_concurrently(
        raw.spark,
        write_and_check_star_schema,
        check_sources,
        lambda: _write_medians(lookups, warehouse),
    )
    return Manifest.write(
        warehouse,
        "build_core",
        build_id=warehouse.build_id,
        source=raw.folder,
        minimum_support=distance.MIN_SUPPORT,
        holdout_modulus=distance.HOLDOUT_MODULUS,
        tables=_check_keys(staging_tables | star_tables | median_tables),
        **star_checks,
        **source_checks,
        used_levels=_build_fallback_levels(raw.spark),
        holdout=median_tables["distance_validation"],
        layout=_describe_tables(raw.spark),
    )


def extract_manifest_metrics(manifest: Manifest) -> DataFrame:
    """Return a core manifest's metrics as `section`, `item`, `measure` and `value` columns for comparing builds."""

    def unpivot_metrics(df: DataFrame, item_expr: str, *measures: str) -> DataFrame:
        aggregates = (
            F.sum(F.col(name).cast("double")).alias(name) for name in measures
        )
        return (
            df.groupBy(F.expr(item_expr).alias("item"))
            .agg(*aggregates)
            .unpivot("item", list(measures), "measure", "value")
        )

    section = manifest.section
    applies_to_both_logs = F.col("mapping").isin(
        [name for name, mapping in checks.MAPPINGS.items() if not mapping.train_only]
    )
    settings = ("minimum_support", "holdout_modulus")
    coverage = manifest.table.select(*settings, F.inline("distance_coverage"))
    holdout = section("holdout")
    metrics_by_section = {
        "table": unpivot_metrics(
            section("tables"),
            "table_name",
            "row_count",
            "null_pk",
            "duplicate_pk_groups",
        ),
        "quality": unpivot_metrics(section("quality"), "flag", "flagged_rows"),
        "duplicates": unpivot_metrics(
            section("row_accounting"),
            "'all'",
            "duplicates_flagged",
            "duplicates_removed",
        ),
        "mapping": unpivot_metrics(
            section("mapping_stability").filter(applies_to_both_logs),
            "mapping",
            "violations",
        ),
        "integrity": unpivot_metrics(section("integrity"), "check_name", "violations"),
        "distance": unpivot_metrics(
            coverage,
            "'all'",
            "raw_missing_rows",
            "imputed_rows",
            "final_missing_rows",
            *settings,
        ),
        "used_level": unpivot_metrics(
            section("used_levels"), "level", "fallback_order"
        ),
        "holdout": unpivot_metrics(
            holdout, "imputation_level || ':' || min_support", *holdout.columns[2:]
        ),
    }
    return union_with_label(metrics_by_section, "section")


def _load_sources(raw: RawTables) -> list[DataFrame]:
    tables = raw.require(*RAW_INPUTS)
    if empty_logs := [
        name for name in ("train_log", "test_log") if tables[name].isEmpty()
    ]:
        raise MissingInputError("logs are empty", empty_logs)
    return list(tables.values())


def _build_staging_tables(
    folder: str, numbered_logs: DataFrame, features: DataFrame
) -> dict[str, DataFrame]:
    loaded_at = F.lit(utc_now()).cast("timestamp_ntz")
    log_file = F.concat(F.lit(f"{folder}/"), "source_dataset", F.lit("_log"))
    return {
        "stg_interaction": staging.stage_interactions(numbered_logs).withColumns(
            {"source_file": log_file, "loaded_at": loaded_at}
        ),
        "stg_destinations": features.withColumns(
            {"source_file": F.lit(f"{folder}/destinations"), "loaded_at": loaded_at}
        ),
    }


def _write_star_schema(
    events: DataFrame, lookups: facts.Lookups, warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Write both fact tables and the composite dimensions."""

    def write_facts() -> dict[str, DataFrame]:
        event_fact = warehouse.write(
            CORE, "fct_event", facts.build_event_fact(events, lookups)
        )
        return {
            "fct_event": event_fact,
            "fct_booking": warehouse.write(
                CORE, "fct_booking", facts.build_booking_fact(event_fact)
            ),
        }

    fact_tables, composite_dims = run_concurrently(
        warehouse.spark, write_facts, lambda: warehouse.write_all(CORE, lookups.members)
    )
    return fact_tables | composite_dims


def _write_medians(
    lookups: facts.Lookups, warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Write the distance medians and their holdout error metrics."""
    validation = warehouse.write(
        CORE, "distance_validation", distance.validate_medians(lookups.holdout)
    )
    distance_stats = warehouse.write(
        CORE,
        "ref_distance_stats",
        distance.to_published_medians(lookups.medians, validation),
    )
    return {"distance_validation": validation, "ref_distance_stats": distance_stats}


def _check_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    key_dfs = {
        name: tables[name].select(*key)
        for layer_keys in TABLE_KEYS.values()
        for name, key in layer_keys.items()
    }
    layer = (
        F.when(F.col("table_name").isin(*TABLE_KEYS[STAGING]), STAGING)
        .otherwise(CORE)
        .alias("layer")
    )
    return build_key_report(key_dfs).select(
        "table_name", layer, "row_count", "null_pk", "duplicate_pk_groups", "passed"
    )


def _build_fallback_levels(spark: SparkSession) -> DataFrame:
    names = (level.name for level in distance.APPLIED_LEVELS)
    return literal_table(
        spark, enumerate(names, start=1), "fallback_order int, level string"
    )


def _describe_tables(spark: SparkSession) -> DataFrame:
    """Return the grain, primary key and upstream tables of each table."""
    rows = (
        (name, TABLE_LINEAGE[name].grain, key, sorted(TABLE_LINEAGE[name].sources))
        for layer_keys in TABLE_KEYS.values()
        for name, key in layer_keys.items()
    )
    return literal_table(
        spark,
        rows,
        "table_name string, grain string, key array<string>, sources array<string>",
    )
