"""Grouped measures, distinct counts, rollups and top-N queries."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staymart.functions.measures import (
    DISTINCT_USER_COUNTS,
    added_up,
    get_measure_dependencies,
    measure,
    total,
)
from staymart.operators.colocation import apply_per_group


def summarize(events: DataFrame, grain: Sequence[str], *measures: str) -> DataFrame:
    """Aggregate events by `grain`, computing each measure given as `name` or `name AS alias`.

    Distinct user counts come from a pre-aggregation by grain and user. This counts users and bookers exactly
    from one copy of the events, whereas two `count(DISTINCT)` aggregates would shuffle three copies.
    """
    aliases = [
        (name, alias or name)
        for name, _, alias in (spec.partition(" AS ") for spec in measures)
    ]
    totals, user_measures = get_measure_dependencies(name for name, _ in aliases)
    if user_measures:
        per_user_df = apply_per_group(
            events,
            "user_id",
            lambda df: df.groupBy(*grain, "user_id").agg(*map(total, totals)),
        )
        user_counts = (
            F.expr(
                f"count(if({DISTINCT_USER_COUNTS[name]} > 0, user_id, NULL)) AS {name}"
            )
            for name in user_measures
        )
        summary_df = per_user_df.groupBy(*grain).agg(
            *map(added_up, totals), *user_counts
        )
    else:
        summary_df = events.groupBy(*grain).agg(*map(total, totals))
    return summary_df.select(
        *grain, *(measure(name).alias(alias) for name, alias in aliases)
    )


def count_distinct_by_key(
    df: DataFrame, keys: Sequence[str], expressions: Mapping[str, str]
) -> DataFrame:
    """Compute exact per-key counts of the distinct non-null values of several integer expressions.

    Values are deduplicated as narrow (key, expression, value) rows, which distributes a hot key across
    all tasks and avoids holding a set of values in memory for any key.
    """
    values = F.expr(f"array({', '.join(expressions.values())})")
    distinct_df = df.select(
        *keys, F.posexplode(values).alias("_index", "_code")
    ).distinct()
    counts = (
        F.expr(f"count(if(_index = {index}, _code, NULL)) AS {name}")
        for index, name in enumerate(expressions)
    )
    return distinct_df.groupBy(*keys).agg(*counts)


def summarize_grouping_sets(
    events: DataFrame, grouping_sets: Mapping[str, Sequence[str]], *measures: str
) -> DataFrame:
    """Compute totals and ratios for each grouping set, labelled in `cut`. Columns outside a set are null.

    Events are pre-aggregated once by all grouping columns, so only the aggregated rows are expanded per set.
    """
    columns = list(
        dict.fromkeys(
            column for grouping in grouping_sets.values() for column in grouping
        )
    )
    totals, _ = get_measure_dependencies(measures)
    name_by_grouping_id = F.create_map(
        *(
            F.lit(item)
            for name, grouping in grouping_sets.items()
            for item in (_grouping_id(columns, grouping), name)
        )
    )
    return (
        summarize(events, columns, *totals)
        .groupingSets([list(grouping) for grouping in grouping_sets.values()], *columns)
        .agg(
            name_by_grouping_id[F.grouping_id().cast("int")].alias("cut"),
            *map(added_up, totals),
        )
        .select("cut", *columns, *map(measure, measures))
    )


def _grouping_id(columns: Sequence[str], grouping: Sequence[str]) -> int:
    return sum(
        1 << bit
        for bit, column in enumerate(reversed(columns))
        if column not in grouping
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group, numbered from 1 in `position`.

    Spark also applies the `row_number` limit before the shuffle, so each task shuffles at most `limit` rows
    per group, regardless of group size.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= limit)
