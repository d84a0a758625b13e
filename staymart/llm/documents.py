"""Helpers for projecting documents to narrow keyed tables and joining results back.

Ids may be null or duplicated, so a document's key combines its id with a hash of its text.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staymart.runtime import default_settings
from staymart.sources.scratch import materialize, materialized

DOCUMENT_KEY = ("doc_id", "text_hash")
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def select_key_and_text(documents: DataFrame) -> DataFrame:
    """Select the `DOCUMENT_KEY` columns and `text`, replacing null text with an empty string."""
    return documents.select(
        *_key_columns(), F.coalesce("text", F.lit("")).alias("text")
    )


def get_corpus_sort_order() -> list[Column]:
    """Return the sort columns for keyed rows: ascending id with nulls last, then text hash to break ties."""
    return [F.isnull("doc_id").alias("lacks_id"), *map(F.col, DOCUMENT_KEY)]


def checkpoint_and_clean_shuffles(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared checkpoint directory and clean up the upstream shuffle files."""
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows)


@contextmanager
def stored_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint `rows` like `checkpoint_and_clean_shuffles`, and delete the checkpoint when the context exits."""
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF), materialized(
        rows
    ) as checkpointed:
        yield checkpointed


def get_unique_column_name(rows: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it no longer collides with a column of `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a column."""
    temp_col = get_unique_column_name(rows, "_fields")
    rows = rows.withColumn(temp_col, struct)
    return rows.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in rows.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def join_results(
    documents: DataFrame, results: DataFrame, output_col: str
) -> DataFrame:
    """Left-join `results`, which must be unique by `DOCUMENT_KEY`, to `documents` as the struct `output_col`.

    Both sides are shuffled for this join alone, so adaptive query execution can split skewed keys.
    """
    key_col = get_unique_column_name(documents, f"{output_col}_key")
    results = results.select(
        F.struct(*DOCUMENT_KEY).alias(key_col),
        F.struct(*results.columns).alias(output_col),
    )
    return documents.join(
        results, F.struct(*_key_columns()) == F.col(key_col), "left"
    ).drop(key_col)


def select_and_deduplicate(documents: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return the documents whose `DOCUMENT_KEY` is in `selected_keys`, keeping one row per key.

    Each task deduplicates locally before the shuffle, so heavily duplicated rows do not cause skew.
    """
    key_col = get_unique_column_name(documents, "_key")
    rank_col = get_unique_column_name(documents, "_copy")
    tiebreaker = F.struct("*").dropFields("text").cast("string")
    # With exactly the same type on both sides, the join can reuse the window's shuffle.
    key_type = "struct<doc_id bigint, text_hash bigint>"
    return (
        documents.withColumns(
            {key_col: F.struct(*_key_columns()).cast(key_type), rank_col: tiebreaker}
        )
        .withColumn(
            rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
        )
        .filter(F.col(rank_col) == 1)
        .join(
            selected_keys.select(F.struct(*DOCUMENT_KEY).cast(key_type).alias(key_col)),
            key_col,
            "left_semi",
        )
        .drop(key_col, rank_col)
    )


def _key_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ]
