"""Bucket rows by key so that downstream operations on that key share one shuffle.

Each regular group is stored in a single bucket, so Spark can aggregate and window by the key without a shuffle.
Hot groups are stored separately across many files and are shuffled by each operation.
"""

import math
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.operators.frames import sort_for_compression, union_all
from staymart.operators.skew import get_hot_group_threshold, in_hot_group
from staymart.runtime import default_settings
from staymart.sources.scratch import COMPACT_WRITE_OPTIONS, ScratchFolder

Transform = Callable[[DataFrame], DataFrame]

_ROWS_PER_BUCKET = 500_000

# Rows expand to ten times their on-disk size in a sort, so default-sized splits would spill.
_SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "32m"}


def bucket_by_key(
    df: DataFrame,
    key: str,
    sort_column: str,
    folder: ScratchFolder,
    sizing_df: DataFrame,
    derived_columns: Mapping[str, Column],
) -> DataFrame:
    """Write `df` to `folder` bucketed by the bigint column `key`, and return it with a marker for `apply_per_group`.

    `df` is evaluated once. Sizes are estimated from `sizing_df`, which should be cheap to read and have a similar key
    distribution; they affect only where rows are stored. `derived_columns` are added after the shuffle.
    """
    spark = df.sparkSession
    num_buckets = _estimate_bucket_count(sizing_df)
    is_hot = in_hot_group(sizing_df, [key], num_buckets)
    salted_key = F.when(F.col("_hot"), F.xxhash64(key, "_origin")).otherwise(F.col(key))
    partitioned_df = (
        sort_for_compression(df, [key, sort_column])
        .withColumns(
            {
                "_hot": F.lit(False) if is_hot is None else is_hot,
                "_origin": F.spark_partition_id(),
            }
        )
        .repartition(num_buckets, salted_key)
        .drop("_origin")
        .withColumns(dict(derived_columns))
    )
    with _temporary_table_name(spark) as table_name, default_settings(
        spark, _SMALL_SPLIT_SETTINGS
    ):
        writer = (
            partitioned_df.write.partitionBy("_hot")
            .bucketBy(num_buckets, key)
            .sortBy(key, sort_column)
        )
        writer.saveAsTable(
            table_name, "parquet", path=f"{folder}/rows", **COMPACT_WRITE_OPTIONS
        )

    regular_folder = folder / "rows/_hot=false"
    hot_folder = folder / "rows/_hot=true"
    regular_folder.make_folder()
    hot_folder.make_folder()
    hot_df = spark.read.schema(partitioned_df.drop("_hot").schema).parquet(
        hot_folder.path
    )
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({hot_df.schema.toDDL()}) USING parquet"
            f" CLUSTERED BY ({key}) INTO {num_buckets} BUCKETS LOCATION {{folder}}",
            folder=regular_folder.path,
        )
        bucketed_df = spark.table(table_name)
    return _union_with_marker(
        key, bucketed_df, hot_df.limit(0) if is_hot is None else hot_df
    )


def apply_per_group(
    df: DataFrame,
    key: str,
    transform: Transform,
    bucketed_transform: Transform | None = None,
) -> DataFrame:
    """Apply `transform`, which must process each `key` independently and return no rows for empty input.

    For output of `bucket_by_key`, bucketed and hot rows are transformed separately so the buckets need no shuffle,
    and the marker is preserved for downstream operations. `bucketed_transform` is an equivalent fast path for
    groups known to fit in one task.
    """
    marker = _marker_column_name(key)
    if marker not in df.columns:
        return transform(df)
    bucketed_df, hot_df = (
        df.filter(condition).drop(marker)
        for condition in (F.col(marker), ~F.col(marker))
    )
    return _union_with_marker(
        key, (bucketed_transform or transform)(bucketed_df), transform(hot_df)
    )


def _marker_column_name(key: str) -> str:
    return f"_bucketed_by_{key}"


def _union_with_marker(
    key: str, bucketed_df: DataFrame, hot_df: DataFrame
) -> DataFrame:
    """Union the inputs with a literal marker column, so filtering on it prunes the other branch from the plan."""
    return union_all(
        [
            bucketed_df.withColumn(_marker_column_name(key), F.lit(True)),
            hot_df.withColumn(_marker_column_name(key), F.lit(False)),
        ]
    )


def _estimate_bucket_count(df: DataFrame) -> int:
    """Choose enough buckets for each to fit in task memory, as a multiple of the core count unless `df` is small."""
    spark = df.sparkSession
    row_count = max(df.count(), 1)
    cores = spark.sparkContext.defaultParallelism
    return min(
        cores * math.ceil(row_count / (cores * _ROWS_PER_BUCKET)),
        math.ceil(row_count / get_hot_group_threshold(spark)),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit. Its files and existing DataFrames stay usable."""
    table_name = f"staymart_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
