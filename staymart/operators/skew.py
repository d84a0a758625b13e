"""Handle data skew by detecting groups too large for one task and distributing their work."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.runtime import shuffle_partitions

HOT_GROUP_ROWS_SETTING = "spark.staymart.hotGroupRows"
_DEFAULT_HOT_GROUP_ROWS = 100_000
_SAMPLES_PER_HOT_GROUP = 100


def get_hot_group_threshold(spark: SparkSession) -> int:
    """Return the row count up to which a group is always processed by a single task."""
    return int(spark.conf.get(HOT_GROUP_ROWS_SETTING, str(_DEFAULT_HOT_GROUP_ROWS)))


def split_hot_groups(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into regular groups and hot groups (None if no group is hot).

    A group is hot if it holds more than `spark.staymart.hotGroupRows` rows and more than half of an
    average shuffle partition, so there are at most twice as many hot groups as partitions. Sizes are
    estimated from a sample, which affects only classification: every row appears in exactly one output.
    """
    is_hot = in_hot_group(df, keys, shuffle_partitions(df.sparkSession))
    return (df, None) if is_hot is None else (df.filter(~is_hot), df.filter(is_hot))


def in_hot_group(
    df: DataFrame, keys: Sequence[str], num_partitions: int
) -> Column | None:
    """Return a predicate matching rows in hot groups for the given partition count, or None if no group is hot."""
    min_rows = get_hot_group_threshold(df.sparkSession)
    max_groups = 2 * num_partitions
    fraction = min(1.0, _SAMPLES_PER_HOT_GROUP / min_rows)
    fingerprint = F.xxhash64(*keys)
    largest_groups = (
        df.sample(fraction, seed=0)
        .select(fingerprint.alias("fingerprint"))
        .rollup("fingerprint")
        .count()
        .filter(F.col("count") > min_rows * fraction)
        .orderBy(F.desc("count"), F.asc_nulls_first("fingerprint"))
        .take(max_groups + 1)
    )
    sample_counts = dict(largest_groups)
    sample_size = sample_counts.pop(None, 0)
    hot_fingerprints = [
        key_hash
        for key_hash, count in sample_counts.items()
        if count * max_groups > sample_size
    ]
    return fingerprint.isin(hot_fingerprints) if hot_fingerprints else None


def replicate_rows(df: DataFrame, count_column: str, index_column: str) -> DataFrame:
    """Replicate each row `count_column` times (at least once), numbering the copies from 0 in `index_column`.

    Large counts are first split into chunks, which are exploded in parallel across tasks.
    """
    chunk_size = get_hot_group_threshold(df.sparkSession)
    low_fanout_df = df.filter(f"{count_column} <= {chunk_size}").withColumn(
        "_first", F.lit(0).cast("bigint")
    )
    high_fanout_df = (
        df.filter(f"{count_column} > {chunk_size}")
        .withColumn(
            "_first",
            F.expr(f"explode(sequence(0L, {count_column} - 1, {chunk_size}L))"),
        )
        .repartition(shuffle_partitions(df.sparkSession), "_first", count_column)
    )
    copy_index = F.expr(
        f"explode(sequence(_first, least(_first + {chunk_size}, {count_column}) - 1))"
    )
    return (
        low_fanout_df.unionByName(high_fanout_df)
        .withColumn(index_column, copy_index)
        .drop("_first")
    )
