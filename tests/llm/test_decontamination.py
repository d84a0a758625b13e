"""Test benchmark decontamination against a brute-force comparison of every window with every item."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from staymart.llm.decontamination import (
    BenchmarkWindowIndex,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from staymart.llm.queries import benchmark_decontamination
from staymart.operators.frames import literal_table
from tests.llm.corpus import (
    row_multiset,
    documents,
    edge_case_documents,
    random_text,
    run_reference_sql,
)
from tests.support import assert_same_table

# Synthetic benchmark items: long, short and overlapping texts, texts with no words, and duplicate and null ids.
BENCHMARK_ITEMS = [
    (10, random_text(1, 30)),
    (9, random_text(1, 12).upper()),
    (9, random_text(2, 10)),
    (2, "It's 42"),
    (3, "ONE"),
    (4, " ?! "),
    (5, None),
    (None, random_text(3, 15)),
    (6, "Äö straße"),
]
CONTAMINATED_DOCS = [
    (1, f"Before: {random_text(1, 30).replace(' ', ', ')}; after."),
    (2, random_text(1, 9)),
    (3, f"{random_text(2, 10)} between {random_text(3, 11)} end"),
    (4, "äö straße, Äö STRAßE"),
]


def make_benchmark(spark, items=BENCHMARK_ITEMS):
    return literal_table(spark, items, "item_id bigint, text string")


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def brute_force(text):
    words = split_words(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item_text)) for item_id, item_text in BENCHMARK_ITEMS
    ):
        length = min(10, len(item_words))
        windows = (
            [
                item_words[start : start + length]
                for start in range(len(item_words) - length + 1)
            ]
            if item_words
            else []
        )
        for start in range(len(words)):
            if words[start : start + length] in windows:
                matched_positions.update(range(start, start + length))
                item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        ",".join(sorted(map(str, item_ids - {None}))),
    )


@pytest.mark.parametrize("max_broadcast_bytes", [2**20, 150])
def test_single_and_multi_pass_results_match_brute_force(spark, max_broadcast_bytes):
    rows = edge_case_documents() + CONTAMINATED_DOCS
    docs_df = documents(spark, rows, "n_hit", "_found")
    result_df = find_contamination(
        docs_df, make_benchmark(spark), max_broadcast_bytes=max_broadcast_bytes
    )
    expected = Counter((doc_id, *brute_force(text), "extra") for doc_id, text in rows)
    assert (
        row_multiset(
            result_df,
            "doc_id",
            "n_words",
            "n_hit",
            F.array_join("item_ids", ","),
            "_found",
        )
        == expected
    )
    assert (1, 32, 30, "10,9", "extra") in expected


def test_hash_collisions_do_not_cause_false_matches():
    index = BenchmarkWindowIndex([("1", b"a b c")], 10)
    index.marks[:] = True
    assert list(index.occurrences(b"c b a b c".split())) == [(2, 5, b"a b c")]


def test_removes_contaminated_spans_and_documents(spark):
    docs_df = documents(spark, [*CONTAMINATED_DOCS, (5, None)], "n_hit", "document")
    redacted_df = remove_contaminated_spans(docs_df, make_benchmark(spark))
    expected_texts = {
        1: "Before: ; after.",
        2: random_text(1, 9),
        3: " between  end",
        4: "äö straße, ",
        5: None,
    }
    assert row_multiset(redacted_df, "doc_id", "text", "n_hit") == Counter(
        (*row, "extra") for row in expected_texts.items()
    )
    clean_df = drop_contaminated(docs_df, make_benchmark(spark))
    assert clean_df.columns == redacted_df.columns == docs_df.columns and row_multiset(
        clean_df, "doc_id"
    ) == Counter([(2,), (5,)])


def test_handles_empty_input(spark):
    assert (
        find_contamination(documents(spark, []), make_benchmark(spark)).collect() == []
    )
    assert drop_contaminated(
        documents(spark, CONTAMINATED_DOCS), make_benchmark(spark, [])
    ).count() == len(CONTAMINATED_DOCS)


def test_query_matches_reference_sql_without_shuffle(spark, data_dir):
    result_df = benchmark_decontamination(spark, data_dir)
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()
    assert_same_table(
        result_df, run_reference_sql(data_dir, "benchmark_decontamination")
    )
