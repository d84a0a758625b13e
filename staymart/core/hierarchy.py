"""Select the fallback levels and minimum support for distance imputation using holdout validation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from staymart.core.distance import (
    LEVELS,
    SUPPORT_THRESHOLDS,
    ImputationLevel,
    compute_group_medians_with_holdout,
    compute_holdout_errors,
    decode_level_name,
    validate_medians,
)
from staymart.functions.measures import percent
from staymart.operators.frames import literal_table
from staymart.sources.scratch import materialize

_LEVEL_INDEX = {level.name: index for index, level in enumerate(LEVELS)}
_CANDIDATE_KEY = ["min_support", "imputation_level"]


def compare_hierarchies(
    events: DataFrame, max_error_ratio: float = 0.1, coverage_tolerance_pct: float = 5.0
) -> DataFrame:
    """Return one row per support threshold and level, with `is_selected` marking the best hierarchy.

    At each threshold, a level qualifies if its p90 absolute error is within `error_limit`, defined as
    `max_error_ratio` times the mean distance. Qualifying levels are assigned a `priority` by MAE. Each fallback
    chain is then evaluated end to end, because later levels only impute the harder events that earlier ones miss.
    The most accurate chain within `coverage_tolerance_pct` percentage points of the best coverage is selected.
    """
    errors = materialize(
        compute_holdout_errors(
            events, materialize(compute_group_medians_with_holdout(events))
        )
    )
    validation = materialize(validate_medians(errors))
    error_limit = max_error_ratio * (
        errors.agg(F.avg(F.abs("distance_raw"))).first()[0] or 0.0
    )
    chains = _build_fallback_chains(validation.collect(), error_limit)
    priorities = literal_table(
        events.sparkSession,
        [
            (min_support, name, priority)
            for min_support, chain in chains.items()
            for priority, name in enumerate(chain, start=1)
        ],
        "min_support int, imputation_level string, priority int",
    )
    chain_window = Window.partitionBy("min_support")
    report = (
        validation.join(priorities, _CANDIDATE_KEY, "left")
        .join(_evaluate_fallback_chains(errors, chains), _CANDIDATE_KEY, "left")
        .fillna(0, ["filled_rows"])
        .select(
            *_CANDIDATE_KEY,
            "priority",
            "coverage_pct",
            "mae",
            "p90_absolute_error",
            F.lit(error_limit).alias("error_limit"),
            percent("filled_rows", "holdout_rows").alias("filled_pct"),
            F.try_divide("error_total", "filled_rows").alias("filled_mae"),
            F.try_divide("error_total", "distance_total").alias(
                "filled_relative_error"
            ),
            percent(F.sum("filled_rows").over(chain_window), "holdout_rows").alias(
                "hierarchy_coverage_pct"
            ),
            F.try_divide(
                F.sum("error_total").over(chain_window),
                F.sum("filled_rows").over(chain_window),
            ).alias("hierarchy_mae"),
        )
    )
    # An unpartitioned window is safe here: the report has only one row per threshold and level.
    global_window = Window.partitionBy()
    coverage = F.col("hierarchy_coverage_pct")
    ranking_key = F.expr(
        "if(covers_enough AND hierarchy_mae IS NOT NULL, struct(hierarchy_mae, -min_support), NULL)"
    )
    return (
        report.withColumn(
            "covers_enough",
            coverage >= F.max(coverage).over(global_window) - coverage_tolerance_pct,
        )
        .withColumn("chosen", F.min_by("min_support", ranking_key).over(global_window))
        .selectExpr(
            *report.columns,
            "min_support <=> chosen AND priority IS NOT NULL AS is_selected",
        )
    )


def get_selected_hierarchy(
    report: DataFrame,
) -> tuple[list[ImputationLevel], int | None]:
    """Return the selected levels in priority order and their minimum support, for `impute_missing_distances`."""
    selected = sorted(
        report.filter("is_selected").collect(), key=lambda row: row.priority
    )
    return [LEVELS[_LEVEL_INDEX[row.imputation_level]] for row in selected], (
        selected[0].min_support if selected else None
    )


def _build_fallback_chains(
    validation_rows: Sequence[Row], error_limit: float
) -> dict[int, list[str]]:
    candidates = sorted(
        (
            row
            for row in validation_rows
            if row.covered_rows and row.p90_absolute_error <= error_limit
        ),
        key=lambda row: (row.mae, _LEVEL_INDEX[row.imputation_level]),
    )
    return {
        threshold: [
            row.imputation_level for row in candidates if row.min_support == threshold
        ]
        for threshold in SUPPORT_THRESHOLDS
    }


def _evaluate_fallback_chains(
    errors: DataFrame, chains: Mapping[int, Sequence[str]]
) -> DataFrame:
    """Count the holdout events imputed by each level of each threshold's chain, and sum their errors."""
    event_errors = errors.groupBy("event_id", "distance_raw").agg(
        *(
            F.expr(f"max(if(level = {index}, {metric}, NULL)) AS {metric}_{index}")
            for index in _LEVEL_INDEX.values()
            for metric in ("support", "error")
        )
    )

    def build_level_expr(min_support: int) -> str:
        indexes = (_LEVEL_INDEX[name] for name in chains[min_support])
        return f"coalesce({''.join(f'if(support_{index} >= {min_support}, {index}, NULL), ' for index in indexes)}int(NULL))"

    stack_args = ", ".join(
        f"{min_support}, {build_level_expr(min_support)}" for min_support in chains
    )
    error = F.array(*(f"error_{index}" for index in _LEVEL_INDEX.values()))[
        F.col("level")
    ]
    return (
        event_errors.selectExpr(
            "*", f"stack({len(chains)}, {stack_args}) AS (min_support, level)"
        )
        .filter("level IS NOT NULL")
        .groupBy("min_support", decode_level_name())
        .agg(
            F.count("*").alias("filled_rows"),
            F.sum(error).alias("error_total"),
            F.sum(F.abs("distance_raw")).alias("distance_total"),
        )
    )
