"""Primary key uniqueness and null checks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.operators.frames import literal_table, union_all

_BLOCK_BITS = 3
_REPORT_SCHEMA = (
    "table_name string, row_count bigint, null_pk bigint, duplicate_pk_groups bigint"
)


def count_key_violations(
    df: DataFrame, key: Sequence[str], required: Sequence[str] = (), **extra_sums: str
) -> DataFrame:
    """Return one row with `row_count`, `null_key_rows`, `duplicate_key_groups` and `duplicate_key_rows`.

    Nulls compare equal. A key counts as null if any `required` column is null (by default, any key column).
    Each of `extra_sums` is an integer SQL expression that is summed over all rows in the same pass.
    """
    has_null = " OR ".join(f"{name} IS NULL" for name in required or key)
    return (
        df.groupBy(*key)
        .agg(
            F.count("*").alias("_rows"),
            *(F.expr(f"sum({sql}) AS {name}") for name, sql in extra_sums.items()),
        )
        .selectExpr(
            "coalesce(sum(_rows), 0) AS row_count",
            f"coalesce(sum(if({has_null}, _rows, 0)), 0) AS null_key_rows",
            "count_if(_rows > 1) AS duplicate_key_groups",
            "coalesce(sum(if(_rows > 1, _rows, 0)), 0) AS duplicate_key_rows",
            *(f"coalesce(sum({name}), 0) AS {name}" for name in extra_sums),
        )
    )


def build_key_report(key_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Report `row_count`, `null_pk` and `duplicate_pk_groups` for each table, given only its key columns.

    Only the first key column must be non-null, and the last must be an integer. Exact duplicate counts are computed
    only for tables where `_precheck_keys` cannot rule out duplicates.
    """
    precheck_df = _precheck_keys(key_dfs)
    stats = {name: (0, 0, False) for name in key_dfs} | {
        name: values for name, *values in precheck_df.collect()
    }
    unique_stats = [
        (name, rows, nulls, 0)
        for name, (rows, nulls, may_have_duplicates) in stats.items()
        if not may_have_duplicates
    ]
    report_df = literal_table(precheck_df.sparkSession, unique_stats, _REPORT_SCHEMA)
    if candidate_dfs := {
        name: key_dfs[name]
        for name, (_, _, may_have_duplicates) in stats.items()
        if may_have_duplicates
    }:
        report_df = report_df.unionByName(_compute_key_stats(candidate_dfs))
    return report_df.withColumn("passed", F.expr("null_pk + duplicate_pk_groups = 0"))


def _precheck_keys(key_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return each non-empty table's name, row count, null key count and whether it may have duplicate keys.

    Each key sets one bit in a bitmap covering 64 consecutive ids. Equal keys set the same bit, so keys are unique
    if every bitmap has as many set bits as rows.
    """

    def to_bitmap_entries(table_index: int, key_df: DataFrame) -> DataFrame:
        *prefix_columns, id_column = key_df.columns
        return key_df.select(
            F.lit(table_index).alias("table_no"),
            F.xxhash64(*prefix_columns, F.shiftright(id_column, 6)).alias("word"),
            F.expr(f"shiftleft(1L, int(coalesce({id_column} & 63, 0))) AS bit"),
            F.isnull(key_df.columns[0]).alias("is_null"),
        )

    return (
        union_all(
            to_bitmap_entries(table_index, key_df)
            for table_index, key_df in enumerate(key_dfs.values())
        )
        .groupBy("table_no", "word")
        .agg(
            F.count("*").alias("rows"),
            F.count_if("is_null").alias("null_keys"),
            F.bit_or("bit").alias("bits"),
        )
        .groupBy(F.lit(list(key_dfs))[F.col("table_no")])
        .agg(F.sum("rows"), F.sum("null_keys"), F.expr("any(rows > bit_count(bits))"))
    )


def _compute_key_stats(key_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact counts for `build_key_report` in one aggregation across all tables.

    Each key is normalized to its last column plus one string for the other columns. Consecutive ids are counted in
    the same row, so a table sorted by id shuffles only a fraction of its rows.
    """

    def normalize_keys(table_index: int, key_df: DataFrame) -> DataFrame:
        *prefix_columns, id_column = key_df.columns
        prefix_sql = (
            f"string(struct({', '.join(prefix_columns)}))"
            if prefix_columns
            else "string(NULL)"
        )
        return key_df.selectExpr(
            f"{table_index} AS table_no",
            f"{id_column} AS id",
            f"{prefix_sql} AS others",
            f"{key_df.columns[0]} IS NULL AS is_null",
        )

    normalized_dfs = [
        normalize_keys(table_index, key_df)
        for table_index, key_df in enumerate(key_dfs.values())
    ]
    placeholder_df = (
        normalized_dfs[0]
        .sparkSession.range(len(key_dfs), numPartitions=1)
        .selectExpr("int(id) AS table_no")
    )
    block_size = 2**_BLOCK_BITS
    # Null ids are grouped into a separate block.
    counts = [
        f"count_if(is_null IS NOT NULL AND coalesce(id & {block_size - 1}, 0) = {offset})"
        for offset in range(block_size)
    ]
    return (
        union_all([*normalized_dfs, placeholder_df])
        .groupBy("table_no", F.shiftright("id", _BLOCK_BITS), "others", "is_null")
        .agg(
            F.count("is_null").alias("rows"),
            sum(F.expr(f"int({count} > 1)") for count in counts).alias("repeated"),
        )
        .groupBy(F.lit(list(key_dfs))[F.col("table_no")].alias("table_name"))
        .agg(
            F.expr("sum(rows) AS row_count"),
            F.expr("sum(if(is_null, rows, 0)) AS null_pk"),
            F.expr("sum(repeated) AS duplicate_pk_groups"),
        )
    )
