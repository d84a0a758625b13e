"""Impute missing user-to-hotel distances with the median of events that share an origin and a target."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymart.functions.measures import percent
from staymart.operators.frames import sort_for_compression, join_null_safe, union_all
from staymart.operators.quantiles import Quantile, approx_quantiles, exact_quantiles
from staymart.sources.scratch import materialize


class ImputationLevel(NamedTuple):
    """A grouping granularity for imputation, defined by an origin column and a target column."""

    name: str
    origin: str
    target: str


# Candidate levels, finest first. The country levels are evaluated, but are too coarse to use for imputation.
LEVELS = (
    ImputationLevel("city_destination", "user_city", "destination_id"),
    ImputationLevel("city_market", "user_city", "hotel_market"),
    ImputationLevel("region_destination", "user_region", "destination_id"),
    ImputationLevel("region_market", "user_region", "hotel_market"),
    ImputationLevel("country_destination", "user_country", "destination_id"),
    ImputationLevel("country_market", "user_country", "hotel_market"),
    ImputationLevel("country_hotel_country", "user_country", "hotel_country"),
)
APPLIED_LEVELS = LEVELS[:4]

# A median needs at least MIN_SUPPORT observations to be used; validation evaluates each of SUPPORT_THRESHOLDS.
MIN_SUPPORT = 5
SUPPORT_THRESHOLDS = (1, 3, 5, 10, 20, 50, 100)
HOLDOUT_MODULUS = 10
HOLDOUT_PREDICATE = f"source_row_id % {HOLDOUT_MODULUS} = 0"

GROUP_KEY = ("level", "origin_id", "target_id")
DISTANCE_COLUMNS = (
    "distance_raw",
    "distance_filled",
    "distance_was_missing",
    "distance_is_imputed",
    "distance_imputation_level",
    "distance_imputation_support",
    "distance_imputation_mae",
)
_IMPUTATION_COLUMNS = ("level", "median_distance", "observations")
_ERROR_METRICS = ("coverage_pct", "mae", "median_absolute_error", "p90_absolute_error")

# Maps event columns to their names in the published statistics table.
_PUBLISHED_CODES = {
    "user_city": "origin_city",
    "user_region": "origin_region",
    "user_country": "origin_country",
    "destination_id": "destination_id",
    "hotel_market": "hotel_market",
    "hotel_country": "hotel_country",
}
PUBLISHED_KEY = ("imputation_level", *_PUBLISHED_CODES.values())


def get_grouping_columns(
    levels: Sequence[ImputationLevel] = APPLIED_LEVELS,
) -> list[str]:
    """Return the distinct event columns that `levels` group by."""
    return list(
        dict.fromkeys(
            column for level in levels for column in (level.origin, level.target)
        )
    )


def decode_level_name() -> Column:
    """Decode `level` to its name. Levels are encoded as indexes into LEVELS for shuffling."""
    return F.elt(F.col("level") + 1, *(F.lit(level.name) for level in LEVELS)).alias(
        "imputation_level"
    )


def _explode_groups_sql(levels: Sequence[ImputationLevel]) -> str:
    """Build a `stack` expression that emits a row's group key at each level."""
    stack_args = ", ".join(
        f"{LEVELS.index(level)}, {level.origin}, {level.target}" for level in levels
    )
    return f"stack({len(levels)}, {stack_args}) AS ({', '.join(GROUP_KEY)})"


def known_distances(
    events: DataFrame, levels: Sequence[ImputationLevel], *carried: str
) -> DataFrame:
    """Explode events with a non-null distance into one row per level, passing through the `carried` expressions."""
    return events.filter("distance_raw IS NOT NULL").selectExpr(
        _explode_groups_sql(levels), "distance_raw", *carried
    )


def _compute_medians(
    events: DataFrame,
    levels: Sequence[ImputationLevel],
    quantiles: Mapping[str, Quantile],
    *weights: str,
) -> DataFrame:
    def explode_levels(df: DataFrame) -> DataFrame:
        return known_distances(df, levels, *weights).dropna(subset=GROUP_KEY)

    # This sort order keeps each group's rows contiguous for as many levels as possible.
    sort_cols = [
        levels[0].target,
        *dict.fromkeys(level.origin for level in reversed(levels)),
    ]
    sorted_df = sort_for_compression(
        events.filter("distance_raw IS NOT NULL"), [*sort_cols, "distance_raw"]
    )
    return exact_quantiles(
        explode_levels(events),
        GROUP_KEY,
        "distance_raw",
        quantiles,
        presorted=explode_levels(sorted_df),
    )


def compute_group_medians(
    events: DataFrame, levels: Sequence[ImputationLevel] = APPLIED_LEVELS
) -> DataFrame:
    """Compute the number of `observations` and the exact `median_distance` for each group."""
    return _compute_medians(
        events,
        levels,
        {"median_distance": Quantile(0.5, "observations")},
        "1 AS observations",
    )


def compute_group_medians_with_holdout(
    events: DataFrame, levels: Sequence[ImputationLevel] = LEVELS
) -> DataFrame:
    """Compute group medians and, in the same sort, an `estimate` and `support` that exclude holdout events."""
    quantiles = {
        "median_distance": Quantile(0.5, "observations"),
        "estimate": Quantile(0.5, "support"),
    }
    return _compute_medians(
        events,
        levels,
        quantiles,
        "1 AS observations",
        f"if({HOLDOUT_PREDICATE}, 0, 1) AS support",
    )


def compute_approx_group_medians(events: DataFrame) -> DataFrame:
    """Approximate the medians of groups that meet MIN_SUPPORT, for all levels, using sketches instead of a sort."""
    return (
        known_distances(events, LEVELS)
        .dropna(subset=GROUP_KEY)
        .groupBy(*GROUP_KEY)
        .agg(
            F.count("*").alias("observations"),
            *approx_quantiles("distance_raw", {"median_distance": 0.5}),
        )
        .filter(F.col("observations") >= MIN_SUPPORT)
        .select(
            decode_level_name(),
            "origin_id",
            "target_id",
            "observations",
            "median_distance",
        )
    )


def compute_holdout_errors(
    events: DataFrame, medians: DataFrame, levels: Sequence[ImputationLevel] = LEVELS
) -> DataFrame:
    """Compute `support` and absolute `error` per holdout event and level. Both are 0 if there is no estimate."""
    return (
        known_distances(events.filter(HOLDOUT_PREDICATE), levels, "event_id")
        .join(
            medians.filter("support > 0").select(*GROUP_KEY, "estimate", "support"),
            list(GROUP_KEY),
            "left",
        )
        .selectExpr(
            "event_id",
            "distance_raw",
            "level",
            "coalesce(support, 0) AS support",
            "coalesce(abs(distance_raw - estimate), 0) AS error",
        )
    )


def materialize_errors(errors: DataFrame) -> DataFrame:
    """Materialize the holdout error columns needed by `validate_medians` and `compute_mae_by_level`."""
    return materialize(errors.select("level", "support", "error"), compact=True)


def validate_medians(errors: DataFrame) -> DataFrame:
    """Compute holdout coverage and error metrics per level and support threshold.

    Each threshold is a 0/1 weight on the same rows, so each level's errors are ranked only once.
    `errors` is scanned more than once, so materialize it first, e.g. with `materialize_errors`.
    """
    weighted = errors.select("level", "support", "error").selectExpr(
        "*",
        *(
            f"int(support >= {threshold}) AS covered_{threshold}"
            for threshold in SUPPORT_THRESHOLDS
        ),
    )
    quantiles, means = {}, []
    for threshold in SUPPORT_THRESHOLDS:
        quantiles[f"median_{threshold}"] = Quantile(0.5, f"covered_{threshold}")
        quantiles[f"p90_{threshold}"] = Quantile(0.9, f"covered_{threshold}")
        means += [
            F.expr(
                f"avg(if(support >= {threshold}, {metric}, NULL)) AS {metric}_{threshold}"
            )
            for metric in ("error", "support")
        ]
    level_stats = exact_quantiles(
        weighted,
        ["level"],
        "error",
        quantiles,
        F.count("*").alias("holdout_rows"),
        *means,
    )
    threshold_structs = [
        F.struct(
            F.lit(threshold).alias("min_support"),
            F.col("holdout_rows"),
            F.col(f"covered_{threshold}").alias("covered_rows"),
            percent(f"covered_{threshold}", "holdout_rows").alias("coverage_pct"),
            F.col(f"error_{threshold}").alias("mae"),
            F.col(f"median_{threshold}").alias("median_absolute_error"),
            F.col(f"p90_{threshold}").alias("p90_absolute_error"),
            F.col(f"support_{threshold}").alias("average_support"),
        )
        for threshold in SUPPORT_THRESHOLDS
    ]
    return level_stats.select(
        decode_level_name(), F.inline(F.array(*threshold_structs))
    )


def to_published_medians(medians: DataFrame, validation: DataFrame) -> DataFrame:
    """Convert medians to the published schema, adding each level's holdout metrics at MIN_SUPPORT."""

    def extract_code(column: str) -> Column:
        origin_levels = [
            index for index, level in enumerate(LEVELS) if level.origin == column
        ]
        target_levels = [
            index for index, level in enumerate(LEVELS) if level.target == column
        ]
        return F.when(
            F.col("level").isin(origin_levels or target_levels),
            F.col("origin_id" if origin_levels else "target_id"),
        )

    errors = validation.filter(F.col("min_support") == MIN_SUPPORT).select(
        "imputation_level",
        *(F.col(name).alias(f"validation_{name}") for name in _ERROR_METRICS),
    )
    published = medians.select(
        decode_level_name(),
        *(
            extract_code(column).alias(name)
            for column, name in _PUBLISHED_CODES.items()
        ),
        "median_distance",
        "observations",
        F.lit(MIN_SUPPORT).cast("bigint").alias("minimum_support"),
    )
    # Safe to broadcast: `errors` has one row per level.
    return published.join(F.broadcast(errors), "imputation_level", "left")


def from_published_medians(published: DataFrame) -> DataFrame:
    """Invert `to_published_medians` so that new rows can be imputed from a stored table."""

    def build_case_sql(values: Sequence[object]) -> str:
        branches = (
            f"WHEN '{level.name}' THEN {value}" for level, value in zip(LEVELS, values)
        )
        return f"CASE imputation_level {' '.join(branches)} END"

    return published.selectExpr(
        f"{build_case_sql(range(len(LEVELS)))} AS level",
        f"{build_case_sql([_PUBLISHED_CODES[level.origin] for level in LEVELS])} AS origin_id",
        f"{build_case_sql([_PUBLISHED_CODES[level.target] for level in LEVELS])} AS target_id",
        "median_distance",
        "observations",
    )


def build_imputation_lookup(
    events: DataFrame,
    medians: DataFrame,
    levels: Sequence[ImputationLevel] = APPLIED_LEVELS,
    min_support: int = MIN_SUPPORT,
) -> DataFrame:
    """Map each key combination with a missing distance to the median of the first level that meets `min_support`.

    The fallback is resolved per key combination rather than per event, so the events need only one join.
    """
    key_cols = get_grouping_columns(levels)
    priority = F.array_position(
        F.lit([LEVELS.index(level) for level in levels]), F.col("level")
    )
    return (
        events.filter("distance_raw IS NULL")
        .select(*key_cols)
        .distinct()
        .selectExpr(*key_cols, _explode_groups_sql(levels))
        .join(medians.filter(F.col("observations") >= min_support), list(GROUP_KEY))
        .groupBy(*key_cols)
        .agg(*(F.min_by(name, priority).alias(name) for name in _IMPUTATION_COLUMNS))
    )


def apply_imputation_lookup(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """Impute missing distances from `build_imputation_lookup`, keeping the raw value and adding provenance columns.

    The lookup grows with the data and may be too large to broadcast, so events with a distance bypass the join.
    """
    join_keys = [name for name in lookup.columns if name not in _IMPUTATION_COLUMNS]
    flagged = events.selectExpr("*", "distance_raw IS NULL AS distance_was_missing")
    joined = join_null_safe(
        sort_for_compression(flagged.filter("distance_was_missing"), join_keys),
        lookup,
        join_keys,
        "left",
    )
    return union_all([joined, flagged.filter("NOT distance_was_missing")]).select(
        *flagged.columns,
        F.coalesce("distance_raw", "median_distance").alias("distance_filled"),
        F.col("level").isNotNull().alias("distance_is_imputed"),
        F.when(F.col("distance_was_missing"), decode_level_name())
        .otherwise("observed")
        .alias("distance_imputation_level"),
        F.col("observations").alias("distance_imputation_support"),
    )


def impute_missing_distances(
    events: DataFrame,
    medians: DataFrame,
    levels: Sequence[ImputationLevel] = APPLIED_LEVELS,
    min_support: int = MIN_SUPPORT,
) -> DataFrame:
    """Build and apply the imputation lookup, materializing it so Spark can decide by size whether to broadcast it."""
    # Without the rebalance, freshly aggregated medians give the join no exchange in which to split skewed partitions.
    lookup = build_imputation_lookup(
        events, medians.hint("rebalance"), levels, min_support
    )
    return apply_imputation_lookup(events, materialize(lookup))


def compute_mae_by_level(errors: DataFrame) -> DataFrame:
    """Compute only the `mae` of APPLIED_LEVELS at MIN_SUPPORT, avoiding the sort in `validate_medians`."""
    return (
        errors.filter(
            F.col("level").isin([LEVELS.index(level) for level in APPLIED_LEVELS])
        )
        .filter(F.col("support") >= MIN_SUPPORT)
        .groupBy(decode_level_name())
        .agg(F.lit(MIN_SUPPORT).alias("min_support"), F.avg("error").alias("mae"))
    )


def with_expected_error(imputed_df: DataFrame, validation: DataFrame) -> DataFrame:
    """Add the imputation level's holdout MAE to each row with an imputed distance."""
    errors = validation.filter(F.col("min_support") == MIN_SUPPORT).selectExpr(
        "imputation_level AS distance_imputation_level",
        "mae AS distance_imputation_mae",
    )
    # Safe to broadcast: `errors` has one row per level.
    return imputed_df.join(F.broadcast(errors), "distance_imputation_level", "left")
