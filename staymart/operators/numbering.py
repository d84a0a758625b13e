"""Gapless row numbers and running totals, without sending a table or a large group to one task.

One shuffle range-partitions and sorts the rows. Totals are computed within each partition and materialized
to fix the partition boundaries. Each partition is then offset by the total of the preceding partitions.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staymart.operators.frames import join_null_safe
from staymart.operators.skew import split_hot_groups
from staymart.sources.scratch import materialize

SortOrder = Sequence[str | Column]

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 2**33


def number_rows(rows: DataFrame, order: SortOrder, output_column: str) -> DataFrame:
    """Number the rows 1..n in `order`."""
    local_row_number = F.monotonically_increasing_id() % _IDS_PER_PARTITION + 1
    return _add_partition_offsets(
        _range_partition_and_sort(rows, order).withColumn(
            output_column, local_row_number
        ),
        [output_column],
    )


def number_rows_by_group(
    rows: DataFrame, group_column: str, order: SortOrder, output_column: str
) -> DataFrame:
    """Number the rows 1..n in `order` for each value of `group_column`, a small integer. All groups share one sort."""
    sorted_df = _range_partition_and_sort(rows, [group_column, *order])
    materialized_df = materialize(
        sorted_df.withColumn(
            output_column, F.monotonically_increasing_id() % _IDS_PER_PARTITION
        )
    )
    # Groups are contiguous after sorting, so this collects fewer rows than the number of groups plus partitions.
    segments = sorted(
        materialized_df.groupBy(group_column, "_range")
        .agg(F.min(output_column), F.count("*"))
        .collect()
    )
    group_counts, offsets = Counter(), {}
    for group_id, partition_id, first_index, row_count in segments:
        offsets[group_id + partition_id] = group_counts[group_id] + 1 - first_index
        group_counts[group_id] += row_count
    offsets_sql = ", ".join(
        f"{offsets.get(segment_id, 0)}L"
        for segment_id in range(max(offsets, default=0) + 1)
    )
    return materialized_df.withColumn(
        output_column,
        F.expr(f"{output_column} + get(array({offsets_sql}), {group_column} + _range)"),
    ).drop("_range")


def running_totals(
    rows: DataFrame,
    order: SortOrder,
    weights: Mapping[str, Column],
    finish: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Add an inclusive cumulative sum for each weight. Weights must be non-null, non-negative integers.

    A window over the partitions would shuffle the full rows again; with the Arrow UDF, only the weights leave the JVM.
    `finish` derives or drops columns row by row, after the shuffle and before the write. It must not use the sums.
    """
    names = list(weights)

    @F.arrow_udf(", ".join(f"{name} bigint" for name in names))
    def compute_cumulative_sums(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_totals = 0
        for batch in batches:
            sums = previous_totals + np.cumsum(
                [column.to_numpy() for column in batch.flatten()], axis=1
            )
            previous_totals = sums[:, -1:]
            yield pa.StructArray.from_arrays(list(sums), names)

    weight_struct = F.struct(
        *(weight.cast("bigint").alias(name) for name, weight in weights.items())
    )
    summed_df = _range_partition_and_sort(rows, order).withColumn(
        "_sums", compute_cumulative_sums.asNondeterministic()(weight_struct)
    )
    return _add_partition_offsets(
        summed_df.select(*rows.columns, "_range", "_sums.*").transform(finish), names
    )


def _range_partition_and_sort(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition and sort by `order`. Ties are ordered arbitrarily, and large runs of ties span partitions."""
    return (
        rows.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order, "_origin")
        .sortWithinPartitions(*order)
        .select(*rows.columns, F.spark_partition_id().alias("_range"))
    )


def _add_partition_offsets(
    partitioned_df: DataFrame, total_columns: Sequence[str]
) -> DataFrame:
    """Convert the per-partition running totals in `total_columns` to global running totals."""
    materialized_df = materialize(partitioned_df, compact=True)
    partition_totals = (
        materialized_df.groupBy("_range")
        .agg(*(F.max(name).alias(name) for name in total_columns))
        .collect()
    )

    def get_partition_offset(name: str) -> Column:
        totals = {row["_range"]: row[name] for row in partition_totals}
        offsets = accumulate(
            (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
        )
        return F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]")

    return materialized_df.withColumns(
        {name: F.col(name) + get_partition_offset(name) for name in total_columns}
    ).drop("_range")


def add_running_totals(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, weights: Sequence[str]
) -> DataFrame:
    """Add `<weight>_so_far` and `<weight>_total` within each group, for each weight column.

    Regular groups use a window. Hot groups are sorted by key and summed across partitions by `running_totals`.
    `rows` is read more than once, so it should be cheap to compute.
    """
    regular_df, hot_df = split_hot_groups(rows, keys)
    regular_df = add_small_group_totals(regular_df, keys, order, weights)
    return (
        regular_df
        if hot_df is None
        else regular_df.unionByName(_add_hot_group_totals(hot_df, keys, order, weights))
    )


def add_small_group_totals(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, weights: Sequence[str]
) -> DataFrame:
    """Add the same columns as `add_running_totals`, for groups known to fit in one task."""
    # Lead with a hash: sorting is fastest when the first column distinguishes rows, which a low-cardinality key doesn't.
    window = Window.partitionBy("_group", *keys).orderBy(*order)
    frames = {
        "so_far": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    sums = {
        f"{weight}_{suffix}": F.sum(weight).over(frame)
        for weight in weights
        for suffix, frame in frames.items()
    }
    return (
        rows.repartition(*keys)
        .withColumn("_group", F.xxhash64(*keys))
        .withColumns(sums)
        .drop("_group")
    )


def _add_hot_group_totals(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, weights: Sequence[str]
) -> DataFrame:
    cumulative_df = running_totals(
        rows, [*keys, *order], {f"{weight}_so_far": F.col(weight) for weight in weights}
    )
    group_totals_df = cumulative_df.groupBy(*keys).agg(
        *(
            F.expr(f"min({weight}_so_far - {weight}) AS {weight}_before")
            for weight in weights
        ),
        *(F.expr(f"sum({weight}) AS {weight}_total") for weight in weights),
    )
    # Safe to broadcast: one row per hot group, and at most twice as many hot groups as shuffle partitions.
    return (
        join_null_safe(cumulative_df, F.broadcast(group_totals_df), keys)
        .withColumns(
            {
                f"{weight}_so_far": F.expr(f"{weight}_so_far - {weight}_before")
                for weight in weights
            }
        )
        .drop(*(f"{weight}_before" for weight in weights))
    )
