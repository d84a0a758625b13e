"""Helpers for building and combining DataFrames."""

import uuid
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def literal_table(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    """Create a small DataFrame from local rows. Passing them as Arrow keeps Python workers out of the plan."""
    schema = StructType.fromDDL(ddl)
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union DataFrames by column name, prepending each one's name as `label_column`."""
    return union_all(
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row."""
    union_df = union_all(summaries)
    return union_df.selectExpr(
        *(f"first({name}, true) AS {name}" for name in union_df.columns)
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on null-safe equality, keeping only the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in join_keys}
    right = right.toDF(*(right_aliases.get(name, name) for name in right.columns))
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items())
    )
    return left.join(right, join_condition, how).drop(*right_aliases.values())


def fill_missing_keys(
    report_df: DataFrame, key: str, values: Iterable, count_columns: Sequence[str]
) -> DataFrame:
    """Return a report row for each expected `key` value. Added rows have 0 in `count_columns` and null elsewhere."""
    key_type = report_df.schema[key].dataType.simpleString()
    expected_df = literal_table(
        report_df.sparkSession, [(value,) for value in values], f"{key} {key_type}"
    )
    return expected_df.join(report_df, key, "left").fillna(0, list(count_columns))


def code_boundary(rows: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without changing the rows.

    Spark fuses a chain of operators into one method, and the JVM does not JIT-compile methods over 8000 bytes,
    so a long chain over wide rows runs several times slower than its two halves. An observed metric splits
    the chain without a shuffle or a write, but also blocks predicate pushdown.
    """
    return rows.observe(f"rows_{uuid.uuid4().hex}", F.count("*"))


def sort_for_compression(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort rows within partitions to improve shuffle compression.

    Shuffle data is compressed a few hundred rows at a time, and similar rows are further apart in higher-volume
    logs. The boundary stops the optimizer from eliminating the sort as redundant.
    """
    return code_boundary(rows.sortWithinPartitions(*order))
