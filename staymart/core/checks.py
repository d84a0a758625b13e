"""Data quality checks and reconciliation metrics for the staging and core layers."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.core.distance import APPLIED_LEVELS
from staymart.core.events import ELIGIBILITY_PREDICATE
from staymart.functions.measures import added_up, percent
from staymart.functions.quality import QUALITY_RULES
from staymart.operators.frames import fill_missing_keys, union_with_label, union_all

# Maps each foreign key in the event fact table to the dimension table and column it references.
FOREIGN_KEYS = {
    "user_id": ("dim_user", "user_id"),
    "user_location_id": ("dim_user_location", "user_location_id"),
    "platform_id": ("dim_platform", "platform_id"),
    "destination_id": ("dim_destination", "destination_id"),
    "hotel_market_id": ("dim_hotel_market", "hotel_market_id"),
    "hotel_cluster_id": ("dim_hotel_cluster", "hotel_cluster_id"),
    "search_params_id": ("dim_search_params", "search_params_id"),
    "event_date_key": ("dim_date", "date_key"),
    "event_hour_key": ("dim_hour", "hour_key"),
    "checkin_date_key": ("dim_date", "date_key"),
    "checkout_date_key": ("dim_date", "date_key"),
}


class CodeMapping(NamedTuple):
    """An expected functional dependency from a code to up to three parent codes."""

    key: str
    targets: tuple[str, ...]
    null_is_a_target: bool = False
    train_only: bool = False


# Candidate code hierarchies, keyed by the name used in the report.
MAPPINGS = {
    "user_location": CodeMapping(
        "user_id", ("user_country", "user_region", "user_city"), null_is_a_target=True
    ),
    "market_geography": CodeMapping(
        "hotel_market", ("hotel_country", "hotel_continent"), null_is_a_target=True
    ),
    "site_continent": CodeMapping("site_name", ("posa_continent",)),
    "destination_type": CodeMapping("destination_id", ("destination_type_id",)),
    "market_country": CodeMapping("hotel_market", ("hotel_country",), train_only=True),
    "country_continent": CodeMapping(
        "hotel_country", ("hotel_continent",), train_only=True
    ),
    "city_parents": CodeMapping(
        "user_city", ("user_country", "user_region"), train_only=True
    ),
}
_TARGET_COLUMNS = ("target_1", "target_2", "target_3")


def count_mapping_violations(df: DataFrame) -> DataFrame:
    """Count the distinct keys in each mapping and those that map to more than one target.

    A key is a violation if any target column has multiple values, which min, max and count are enough
    to detect. This lets all mappings share a single scan and a single shuffle of one row per key.
    """

    def build_stack_row(index: int, mapping: CodeMapping) -> str:
        padding = ["0L"] * (len(_TARGET_COLUMNS) - len(mapping.targets))
        row_filter = "source_dataset = 'train'" if mapping.train_only else "true"
        return ", ".join(
            [
                str(index),
                row_filter,
                str(mapping.null_is_a_target),
                mapping.key,
                *mapping.targets,
                *padding,
            ]
        )

    stack_args = ", ".join(
        build_stack_row(index, mapping)
        for index, mapping in enumerate(MAPPINGS.values())
    )
    violation_sql = " OR ".join(
        f"min({target}) < max({target}) OR (null_is_a_target AND count({target}) NOT IN (0, count(*)))"
        for target in _TARGET_COLUMNS
    )
    report = (
        df.selectExpr(
            f"stack({len(MAPPINGS)}, {stack_args}) AS (claim, applies, null_is_a_target, key, {', '.join(_TARGET_COLUMNS)})"
        )
        .filter("applies")
        .groupBy("claim", "null_is_a_target", "key")
        .agg(F.expr(violation_sql).alias("violated"))
        .groupBy(F.lit(list(MAPPINGS))[F.col("claim")].alias("mapping"))
        .agg(
            F.count("*").alias("key_count"), F.count_if("violated").alias("violations")
        )
    )
    return fill_missing_keys(report, "mapping", MAPPINGS, ["key_count", "violations"])


def count_quality_flags_by_dataset(flagged_groups: DataFrame) -> DataFrame:
    """Count flagged raw rows, and the bookings among them, per source dataset and quality flag."""

    def raw_count_sql(condition: str) -> str:
        return f"sum(if({condition}, duplicate_group_size, 0))"

    flag_structs = ", ".join(
        f"struct('{flag}' AS flag, {raw_count_sql(flag)} AS flagged_rows,"
        f" {raw_count_sql(f'{flag} AND is_booking = 1')} AS flagged_booking_rows)"
        for flag in QUALITY_RULES
    )
    return (
        flagged_groups.groupBy("source_dataset")
        .agg(
            F.sum("duplicate_group_size").alias("total_rows"),
            F.expr(f"array({flag_structs}) AS flags"),
        )
        .select("source_dataset", "total_rows", F.inline("flags"))
        .withColumn("flagged_pct", percent("flagged_rows", "total_rows"))
        .select(
            "source_dataset",
            "flag",
            "total_rows",
            "flagged_rows",
            "flagged_pct",
            "flagged_booking_rows",
        )
    )


def count_quality_flags(staging_df: DataFrame) -> DataFrame:
    """Count flagged staging rows for each quality flag."""
    counts = staging_df.agg(*(F.count_if(flag).alias(flag) for flag in QUALITY_RULES))
    return counts.unpivot([], list(QUALITY_RULES), "flag", "flagged_rows")


def reconcile_row_counts(
    raw_df: DataFrame, staging_df: DataFrame, events: DataFrame
) -> DataFrame:
    """Reconcile raw, staging, event and eligible row counts per source dataset, counting each layer independently.

    `passed` is true if the staging count matches the raw count and the event count equals staging minus duplicates.
    """
    layers = {
        "raw": raw_df.select("source_dataset"),
        "staging": staging_df.select(
            "source_dataset", "q_exact_duplicate", "duplicate_rank"
        ),
        "core": events.selectExpr(
            "source_dataset", f"{ELIGIBILITY_PREDICATE} AS is_eligible"
        ),
    }
    counts = (
        union_with_label(layers, "layer")
        .groupBy("source_dataset")
        .agg(
            *(
                F.expr(f"count_if(layer = '{layer}') AS {layer}_rows")
                for layer in layers
            ),
            F.expr("count_if(q_exact_duplicate) AS duplicates_flagged"),
            F.expr("count_if(duplicate_rank > 1) AS duplicates_removed"),
            F.expr("count_if(is_eligible) AS eligible_rows"),
        )
    )
    return fill_missing_keys(
        counts, "source_dataset", ["train", "test"], counts.columns[1:]
    ).select(
        "source_dataset",
        "raw_rows",
        "staging_rows",
        "duplicates_flagged",
        "duplicates_removed",
        percent("duplicates_removed", "raw_rows").alias("removed_pct"),
        "core_rows",
        "eligible_rows",
        F.expr(
            "staging_rows = raw_rows AND core_rows = staging_rows - duplicates_removed AS passed"
        ),
    )


def check_fact_integrity(
    tables: Mapping[str, DataFrame], events: DataFrame
) -> DataFrame:
    """Check `tables["fct_event"]` for orphaned foreign keys and verify that its row count matches `events`.

    Fact and dimension rows are counted per key value before being compared, so hot keys cause no skew.
    """
    fact = tables["fct_event"]
    check_names = [*FOREIGN_KEYS, "fanout"]
    # The fanout check compares row counts by giving all fact rows and events the same constant key.
    fk_values = fact.selectExpr(
        f"posexplode(array({', '.join(FOREIGN_KEYS)}, 0L)) AS (check_no, value)"
    )
    # Pre-aggregate to avoid passing a dozen rows per event into the union.
    fk_counts = (
        fk_values.dropna().groupBy("check_no", "value").agg(F.count("*").alias("uses"))
    )
    key_dfs = [
        *(tables[table].select(column) for table, column in FOREIGN_KEYS.values()),
        events.selectExpr("0L"),
    ]
    reference_dfs = (
        key_df.toDF("value").selectExpr(
            f"{index} AS check_no", "value", "1L AS members"
        )
        for index, key_df in enumerate(key_dfs)
    )
    placeholders = fact.sparkSession.range(
        len(check_names), numPartitions=1
    ).selectExpr("int(id) AS check_no")
    return (
        union_all([fk_counts, *reference_dfs, placeholders])
        .groupBy("check_no", "value")
        .agg(added_up("uses"), added_up("members"))
        .groupBy(F.lit(check_names)[F.col("check_no")].alias("check_name"))
        .agg(
            F.sum("uses").alias("checked_rows"),
            F.sum("members").alias("reference_rows"),
            F.expr("sum(if(members = 0, uses, 0)) AS orphans"),
        )
        .withColumn(
            "violations",
            F.expr(
                "if(check_name = 'fanout', abs(checked_rows - reference_rows), orphans)"
            ),
        )
        .selectExpr(
            "check_name",
            "checked_rows",
            "reference_rows",
            "violations",
            "violations = 0 AS passed",
        )
    )


def compute_distance_coverage(imputed_df: DataFrame) -> DataFrame:
    """Return a one-row summary of distances originally missing, imputed at each level and still missing."""
    counts = imputed_df.selectExpr(
        "count(*) AS total_rows",
        "count_if(distance_was_missing) AS raw_missing_rows",
        "count_if(distance_is_imputed) AS imputed_rows",
        "count_if(distance_filled IS NULL) AS final_missing_rows",
        *(
            f"count_if(distance_imputation_level = '{level.name}') AS {level.name}_rows"
            for level in APPLIED_LEVELS
        ),
    )
    return counts.withColumns(
        {
            "raw_missing_pct": percent("raw_missing_rows", "total_rows"),
            "imputed_pct": percent("imputed_rows", "total_rows"),
            "final_coverage_pct": percent(
                F.expr("total_rows - final_missing_rows"), "total_rows"
            ),
        }
    )
