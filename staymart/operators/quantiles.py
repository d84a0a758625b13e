"""Exact and approximate per-group quantiles for groups of any size."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymart.operators.frames import join_null_safe
from staymart.operators.numbering import add_running_totals, add_small_group_totals
from staymart.operators.skew import in_hot_group
from staymart.runtime import shuffle_partitions
from staymart.sources.scratch import materialize

# Approximate quantiles have a relative rank error of at most 1 / APPROXIMATION_ACCURACY.
APPROXIMATION_ACCURACY = 2000

# Histogram bins have a relative width of about 1 / _BIN_RESOLUTION.
_BIN_RESOLUTION = 128


class Quantile(NamedTuple):
    """A weighted quantile. The `weight` column holds each row's observation count, which may be 0."""

    fraction: float
    weight: str


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, Quantile],
    *extra_aggs: Column,
    presorted: DataFrame | None = None,
) -> DataFrame:
    """Compute exact per-group quantiles of the non-null `value_column`, with linear interpolation.

    Values are sorted and selected by rank, which avoids holding a group in memory as Spark's `percentile`
    does. Quantiles with different weights share one sort. The result also includes each weight's total
    under the weight's name, and `extra_aggs`.

    `presorted` may supply the same rows in an order that compresses better. Only the shuffle pass reads it.
    """
    weights = _weight_columns(quantiles)
    bound_aggs = _bounding_value_aggregates(value_column, quantiles)

    def aggregate_bounds(ranked_df: DataFrame, *aggregates: Column) -> DataFrame:
        bounds = (bound.alias(name) for name, bound in bound_aggs.items())
        return ranked_df.groupBy(*keys).agg(
            *_sum_weights(weights), *bounds, *aggregates
        )

    is_hot = in_hot_group(df, keys, shuffle_partitions(df.sparkSession))
    shuffle_input_df = df if presorted is None else presorted
    regular_df = (
        shuffle_input_df if is_hot is None else shuffle_input_df.filter(~is_hot)
    )
    bounds_df = aggregate_bounds(
        add_small_group_totals(regular_df, keys, [value_column], weights), *extra_aggs
    )
    if is_hot is not None:
        hot_df = df.filter(is_hot)
        hot_bounds_df = aggregate_bounds(
            add_running_totals(
                _compress_with_histogram(hot_df, keys, value_column, quantiles),
                keys,
                [value_column],
                weights,
            )
        )
        bounds_df = bounds_df.unionByName(
            join_null_safe(hot_bounds_df, hot_df.groupBy(*keys).agg(*extra_aggs), keys)
            if extra_aggs
            else hot_bounds_df
        )
    interpolated = {
        name: _interpolate_quantile(name, quantile)
        for name, quantile in quantiles.items()
    }
    return bounds_df.withColumns(interpolated).drop(*bound_aggs)


def _weight_columns(quantiles: Mapping[str, Quantile]) -> list[str]:
    return list(dict.fromkeys(quantile.weight for quantile in quantiles.values()))


def _sum_weights(weights: Sequence[str]) -> list[Column]:
    return [F.sum(weight).alias(weight) for weight in weights]


def _bounding_value_aggregates(
    value_column: str, quantiles: Mapping[str, Quantile]
) -> dict[str, Column]:
    """Build aggregates over ranked rows that select the values at the floor and ceiling of each quantile's rank."""
    return {
        f"_{rounding}_{name}": F.expr(
            f"min(if({weight}_so_far > {rounding}({fraction}D * ({weight}_total - 1)), {value_column}, NULL))"
        )
        for name, (fraction, weight) in quantiles.items()
        for rounding in ("floor", "ceil")
    }


def _compress_with_histogram(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, Quantile],
) -> DataFrame:
    """Reduce a few large groups to a small table that preserves the requested quantiles exactly.

    A histogram identifies the bins containing the target ranks. Those bins keep their values; every other bin is
    collapsed to one row with its total weight, which preserves the ranks.
    """
    weights = _weight_columns(quantiles)
    bin_keys = [*keys, "_bin"]
    binned_df = df.withColumn(
        "_bin",
        F.expr(
            f"rint(signum({value_column}) * log1p(abs(double({value_column}))) * {_BIN_RESOLUTION})"
        ),
    )
    histogram_df = materialize(
        binned_df.groupBy(*bin_keys).agg(
            F.min(value_column).alias(value_column), *_sum_weights(weights)
        )
    )
    # Safe to broadcast: at most two rows per hot group and quantile.
    target_bins_df = F.broadcast(
        add_small_group_totals(histogram_df, keys, ["_bin"], weights)
        .groupBy(*keys)
        .agg(
            F.array(*_bounding_value_aggregates("_bin", quantiles).values()).alias(
                "_bins"
            )
        )
        .select(*keys, F.explode("_bins").alias("_bin"))
    )
    target_values_df = (
        join_null_safe(binned_df, target_bins_df, bin_keys, "left_semi")
        .groupBy(*keys, value_column)
        .agg(*_sum_weights(weights))
    )
    return materialize(
        target_values_df.unionByName(
            join_null_safe(histogram_df, target_bins_df, bin_keys, "left_anti").drop(
                "_bin"
            )
        )
    )


def _interpolate_quantile(name: str, quantile: Quantile) -> Column:
    """Interpolate linearly between the values at the floor and ceiling ranks. Return null if the total weight is 0."""
    lower, upper = f"_floor_{name}", f"_ceil_{name}"
    rank_fraction = f"({quantile.fraction}D * ({quantile.weight} - 1) % 1)"
    interpolated = f"if({lower} = {upper}, {lower}, {lower} * (1 - {rank_fraction}) + {upper} * {rank_fraction})"
    return F.expr(f"if({quantile.weight} > 0, {interpolated}, NULL)")


def approx_quantiles(
    value_column: str | Column, fractions: Mapping[str, float]
) -> list[Column]:
    """Build aggregates for several approximate quantiles of one column. They share a sketch of bounded size."""
    estimates = F.percentile_approx(
        value_column, list(fractions.values()), APPROXIMATION_ACCURACY
    )
    return [
        estimates[index].cast("double").alias(name)
        for index, name in enumerate(fractions)
    ]
