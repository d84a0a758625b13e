"""Staging and core tables computed directly from a raw data directory, without a warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.core import checks, dimensions, distance, facts, staging
from staymart.core.events import (
    to_events,
    build_deduplicated_events,
    extract_events,
    union_logs_with_core_names,
    build_events_with_ids,
    filter_eligible,
    with_labels,
)
from staymart.core.hierarchy import compare_hierarchies
from staymart.operators.frames import union_with_label
from staymart.runtime import run_concurrently
from staymart.sources.raw import RawTables
from staymart.sources.scratch import materialize


def _read_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    raw = RawTables(spark, data_dir)
    return raw.train, raw.test


def _load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_events_with_ids(*_read_logs(spark, data_dir))


def stg_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all train and test rows with typed columns, row IDs and duplicate markers."""
    staged = staging.stage_interactions(
        staging.assign_row_ids(*_read_logs(spark, data_dir))
    )
    return staged.select(*staging.INTERACTION_COLUMNS)


def stg_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data quality flags for every train and test row."""
    staged = staging.stage_interactions(
        staging.assign_row_ids(*_read_logs(spark, data_dir))
    )
    return staged.select("source_dataset", "source_row_id", *staging.QUALITY_COLUMNS)


def stg_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged rows and flagged bookings per dataset and quality flag."""
    duplicate_groups = staging.group_duplicates(
        staging.conform_logs(*_read_logs(spark, data_dir))
    )
    return checks.count_quality_flags_by_dataset(
        staging.with_quality_flags(duplicate_groups)
    )


def mapping_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which codes uniquely determine their parent codes; those that don't require a composite dimension."""
    return checks.count_mapping_violations(
        union_logs_with_core_names(*_read_logs(spark, data_dir))
    )


def row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts from the raw logs through to the marts."""
    logs = _read_logs(spark, data_dir)
    numbered = staging.assign_row_ids(*logs)
    staged = staging.stage_interactions(numbered)
    return checks.reconcile_row_counts(
        staging.conform_logs(*logs), staged, extract_events(numbered)
    ).drop("passed")


def core_clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated events with their IDs and trip features."""
    return _load_events(spark, data_dir).select(
        "event_id",
        "source_dataset",
        "source_row_id",
        "event_ts",
        "user_id",
        "valid_for_lead_time",
        "valid_for_stay_length",
        "valid_for_party_metrics",
        "lead_days",
        "stay_nights",
        "party_size",
        "has_children",
        "booking_value_proxy",
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a contiguous date dimension for event, check-in and check-out dates."""
    return dimensions.build_date_dimension(
        staging.conform_logs(*_read_logs(spark, data_dir))
    )


def dim_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every destination in the logs or the feature table, with its type and latent features."""
    raw = RawTables(spark, data_dir)
    return dimensions.destinations(
        union_logs_with_core_names(raw.train, raw.test),
        staging.stage_destinations(raw.destinations),
    )


def core_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the members of the eight code dimensions into one long-format table."""
    events = to_events(
        staging.conform_logs(*_read_logs(spark, data_dir)).withColumn(
            "duplicate_group_size", F.lit(1)
        )
    )
    dimension_tables = {}
    for name, members in facts.build_composite_dimensions(events).items():
        dimension = dimensions.COMPOSITE_DIMENSIONS[name]
        value_exprs = (
            f"{column} AS value_{index}"
            for index, column in enumerate(dimension.codes, start=1)
        )
        dimension_tables[name] = members.selectExpr(
            f"{dimension.key} AS member_id", *value_exprs
        )
    for name, column in dimensions.CODE_DIMENSIONS.items():
        dimension_tables[name] = dimensions.build_code_dimension(events, column).toDF(
            "member_id"
        )
    dimension_tables["dim_hour"] = dimensions.build_hour_dimension(spark).selectExpr(
        "hour_key AS member_id", "daypart"
    )
    return union_with_label(dimension_tables, "dimension")


def ref_distance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median distance per group at all seven levels, with each level's holdout error."""
    events = _load_events(spark, data_dir)
    medians = materialize(distance.compute_group_medians_with_holdout(events))
    errors = distance.materialize_errors(
        distance.compute_holdout_errors(events, medians)
    )
    return distance.to_published_medians(medians, distance.validate_medians(errors))


def approx_distance_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median distances for groups with sufficient support, avoiding a per-group sort."""
    return distance.compute_approx_group_medians(
        build_deduplicated_events(*_read_logs(spark, data_dir))
    )


def impute_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's distance and its provenance, imputing nulls from medians with sufficient support."""
    events = _load_events(spark, data_dir)
    lookups = facts.Lookups.of(events, distance.APPLIED_LEVELS, dimensions=())
    return lookups.apply(events).select("event_id", *distance.DISTANCE_COLUMNS)


def distance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how many distances were missing, were imputed at each level, and remain null."""
    events = materialize(
        build_deduplicated_events(*_read_logs(spark, data_dir)).select(
            "distance_raw", *distance.get_grouping_columns()
        )
    )
    return checks.compute_distance_coverage(
        distance.impute_missing_distances(
            events, distance.compute_group_medians(events)
        )
    )


def select_imputation_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate fallback levels and support thresholds for distance imputation, and flag the best."""
    return compare_hierarchies(_load_events(spark, data_dir))


def fct_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the event fact table with dimension keys, trip features, imputed distances and quality flags."""
    events = _load_events(spark, data_dir)
    return facts.build_event_fact(
        events, facts.Lookups.of(events, distance.APPLIED_LEVELS)
    )


def fct_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the booking fact table."""
    events = _load_events(spark, data_dir)
    imputed_bookings, dimension_tables = run_concurrently(
        spark,
        lambda: distance.impute_missing_distances(
            events.filter("is_booking = 1"), distance.compute_group_medians(events)
        ),
        lambda: facts.build_composite_dimensions(events),
    )
    return facts.build_booking_fact(
        facts.with_dimension_keys(imputed_bookings, dimension_tables)
    )


def core_integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the event fact has no orphan foreign keys and exactly one row per event."""
    events = _load_events(spark, data_dir)
    lookups = facts.Lookups.of(events, distance.APPLIED_LEVELS)
    event_fact = materialize(
        facts.build_event_fact(events, lookups).select(*checks.FOREIGN_KEYS)
    )
    features = staging.stage_destinations(RawTables(spark, data_dir).destinations)
    tables = {
        "fct_event": event_fact,
        **lookups.members,
        **dimensions.build_natural_key_dimensions(events, features),
    }
    return checks.check_fact_integrity(tables, events)


def train_event_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eligible events enriched with month, geography and trip segment."""
    return with_labels(filter_eligible(_load_events(spark, data_dir))).selectExpr(
        "event_id",
        "user_id",
        "event_ts",
        "year_month",
        "user_country",
        "market_country AS hotel_country",
        "lead_days",
        "stay_nights",
        "lead_time_bucket",
        "stay_length_bucket",
        "party_segment",
        "valid_trip",
    )
