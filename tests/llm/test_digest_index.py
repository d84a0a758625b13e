"""Test exact deduplication within a batch and against earlier batches."""

import hashlib
from collections import Counter

import pytest

from staymart.llm.digest_index import DigestIndex
from staymart.llm.documents import select_and_deduplicate
from staymart.llm.queries import exact_dedup
from tests.llm.corpus import (
    row_multiset,
    documents,
    edge_case_documents,
    run_reference_sql,
)
from tests.support import assert_same_table

DECISION_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_batches_are_deduplicated_against_the_stored_index(spark, tmp_path):
    first_df = documents(
        spark,
        [
            (3, "a b"),
            (2, "a\tb"),
            (1, "ab"),
            (4, "A b"),
            (None, "a\nb"),
            (5, "a\u00a0b"),
        ],
    )
    second_df = documents(spark, [(0, "a    b"), (7, "new"), (7, "new"), (6, "n e w")])
    expected_first = [
        (3, 2, 4, False),
        (2, 2, 4, True),
        (1, 2, 4, False),
        (None, 2, 4, False),
    ]
    expected_first += [(4, 4, 1, True), (5, 5, 1, True)]
    expected_second = [
        (0, 2, 1, False),
        (7, 6, 3, False),
        (7, 6, 3, False),
        (6, 6, 3, True),
    ]
    index_dir = str(tmp_path / "index")
    assert row_multiset(
        DigestIndex(spark, index_dir, buckets=3).deduplicate(first_df, "one"),
        *DECISION_COLUMNS
    ) == Counter(expected_first)

    reopened_index = DigestIndex(spark, index_dir, buckets=99)
    assert reopened_index.buckets == 3
    for _ in range(2):
        assert row_multiset(
            reopened_index.deduplicate(second_df, "two"), *DECISION_COLUMNS
        ) == Counter(expected_second)
    assert spark.read.parquet(reopened_index.entries.path).count() == 4

    compacted_index = reopened_index.compact(str(tmp_path / "compacted"), buckets=2)
    assert len(compacted_index.entries.glob("*.parquet")) <= 2
    assert (
        not compacted_index.deduplicate(first_df.union(second_df), "three")
        .filter("kept")
        .collect()
    )
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("digest_index")
    ]
    with pytest.raises(FileExistsError):
        reopened_index.compact(index_dir)


def test_anti_join_does_not_shuffle_or_sort_index(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=4)
    index.deduplicate(documents(spark, [(1, "a"), (2, "b")]), "one")
    with index.as_table() as index_table:
        unseen_df = index.unseen(
            spark.range(9).selectExpr("binary(string(id)) AS digest"), index_table
        )
        plan = unseen_df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == plan.count("Sort [") == 1


def test_handles_edge_case_documents(spark, tmp_path, as_on_a_cluster):
    rows = edge_case_documents()
    docs_df = documents(spark, rows, "digest", "kept", "row", "_copy")
    decisions_df = DigestIndex(spark, str(tmp_path)).deduplicate(docs_df, "odd")
    normalized_rows = [
        (doc_id, b"".join((text or "").encode().split())) for doc_id, text in rows
    ]
    group_sizes = Counter(text for _, text in normalized_rows)
    expected = Counter(
        (doc_id, group_sizes[text], hashlib.sha256(text).hexdigest())
        for doc_id, text in normalized_rows
    )
    assert row_multiset(decisions_df, "doc_id", "group_size", "text_sha256") == expected
    assert row_multiset(
        decisions_df.filter("kept AND group_size > 1"), "doc_id"
    ) == Counter([(9003,), (9007,)])
    deduplicated_df = select_and_deduplicate(docs_df, decisions_df.filter("kept"))
    assert (
        deduplicated_df.columns == docs_df.columns
        and deduplicated_df.count() == len(group_sizes)
    )


def test_select_and_deduplicate_shuffles_documents_once(spark, as_on_a_cluster):
    selected_df = spark.range(9).selectExpr(
        "nullif(id, 0) AS doc_id", "nullif(id, 1) AS text_hash"
    )
    deduplicated_df = select_and_deduplicate(
        spark.range(9).selectExpr("id AS doc_id", "string(id) AS text"), selected_df
    )
    assert (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == 2
    )


def test_handles_empty_input(spark, tmp_path):
    assert (
        DigestIndex(spark, str(tmp_path))
        .deduplicate(documents(spark, []), "empty")
        .collect()
        == []
    )


def test_query_matches_reference_sql(spark, data_dir):
    assert_same_table(
        exact_dedup(spark, data_dir), run_reference_sql(data_dir, "exact_dedup")
    )
