"""Column-level data profiling."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType, StructField

from staymart.operators.frames import literal_table, union_all

_CELL_FIELDS = ("id", "absent", "whole", "real", "text")


def profile_columns(
    tables: Mapping[str, DataFrame],
    has_exact_values: Callable[[StructField], bool] = lambda field: True,
) -> DataFrame:
    """Report the type, row count, null count, exact distinct count and numeric range of each table's columns.

    Columns that fail `has_exact_values` get only row and null counts. Each table is scanned once and unpivoted
    into a shared aggregation by column and value, so no set of values is held in memory.
    """
    column_metadata, unpivoted_dfs = [], []
    for table_name, df in tables.items():
        stack_args = []
        for field in df.schema:
            stack_args.append(
                _typed_cell_sql(len(column_metadata), field, has_exact_values(field))
            )
            column_metadata.append(
                (
                    len(column_metadata),
                    table_name,
                    field.name,
                    field.dataType.simpleString(),
                    has_exact_values(field),
                )
            )
        unpivoted_dfs.append(
            df.selectExpr(f"stack({len(stack_args)}, {', '.join(stack_args)})").toDF(
                *_CELL_FIELDS
            )
        )
    stats_df = (
        union_all(unpivoted_dfs)
        .groupBy(*_CELL_FIELDS)
        .count()
        .groupBy("id")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(if(absent, count, 0)) AS null_count"),
            F.expr("count_if(NOT absent) AS distinct_count"),
            F.expr("min(coalesce(real, whole)) AS min_value"),
            F.expr("max(coalesce(real, whole)) AS max_value"),
        )
    )
    metadata_df = literal_table(
        stats_df.sparkSession,
        column_metadata,
        "id int, table_name string, column_name string, data_type string, exact boolean",
    )
    return (
        metadata_df.join(stats_df, "id", "left")
        .fillna(0, ["row_count", "null_count", "distinct_count"])
        .withColumn("distinct_count", F.expr("if(exact, distinct_count, NULL)"))
        .drop("id", "exact")
    )


def _typed_cell_sql(column_id: int, field: StructField, keep_value: bool) -> str:
    """Build a column's `stack` arguments, casting its value losslessly to the bigint, double or string field."""
    type_classes = {"bigint": IntegralType, "double": FractionalType, "string": object}
    target_type = next(
        name
        for name, type_class in type_classes.items()
        if isinstance(field.dataType, type_class)
    )
    values = (
        (
            f"{name}(`{field.name}`)"
            if keep_value and name == target_type
            else f"{name}(NULL)"
        )
        for name in type_classes
    )
    return f"{column_id}, `{field.name}` IS NULL, {', '.join(values)}"
