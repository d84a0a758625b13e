"""Tests for substring deduplication against a brute-force count of every word window."""

import random
import re
from collections import Counter

import pytest

from staymart.llm.queries import substring_dedup
from staymart.llm.substrings import DifferenceCover, remove_repeated_spans
from tests.llm.corpus import (
    row_multiset,
    documents,
    edge_case_documents,
    random_text,
    run_reference_sql,
)
from tests.support import assert_same_table

RESULT_COLUMNS = ("doc_id", "n_words", "n_removed", "kept_text")


def brute_force_substring_dedup(rows, length: int) -> Counter:
    tokenized = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    windows = [
        [
            " ".join(words[start : start + length])
            for start in range(len(words) - length + 1)
        ]
        for words in tokenized
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = Counter()
    for (doc_id, _), words, doc_windows in zip(rows, tokenized, windows):
        removed = {
            start + offset
            for start, window in enumerate(doc_windows)
            if counts[window] > 1
            for offset in range(length)
        }
        results[
            doc_id,
            len(words),
            len(removed),
            " ".join(w for i, w in enumerate(words) if i not in removed),
        ] += 1
    return results


def test_detects_window_length_match_at_every_offset(spark, as_on_a_cluster):
    rows = []
    for offset_a in range(21):
        for offset_b in range(21):
            for length in (34, 35):
                doc_id = len(rows)
                passage = random_text(-doc_id - 1 - 10**6, length)
                rows.append(
                    (doc_id, f"{'a ' * offset_a}{passage} {'b ' * (offset_b % 3)}")
                )
                rows.append(
                    (doc_id + 1, f"{'c ' * offset_b}{passage}\n{'d ' * offset_a}")
                )
    expected = brute_force_substring_dedup(rows, 35)
    assert Counter(n_removed for _, _, n_removed, _ in expected) == {
        0: len(rows) // 2,
        35: len(rows) // 2,
    }
    assert (
        row_multiset(remove_repeated_spans(documents(spark, rows)), *RESULT_COLUMNS)
        == expected
    )


@pytest.mark.parametrize("length", [1, 5, 12])
def test_matches_brute_force_on_small_vocabulary(spark, length):
    rng = random.Random(length)
    rows = [
        (doc_id, random_text(doc_id, rng.randrange(60), {1: 900, 5: 5, 12: 2}[length]))
        for doc_id in range(60)
    ]
    assert row_multiset(
        remove_repeated_spans(documents(spark, rows), length), *RESULT_COLUMNS
    ) == brute_force_substring_dedup(rows, length)


def test_handles_edge_cases_and_repeats_within_and_across_documents(spark):
    rows = edge_case_documents() + [
        (doc_id, f"{random_text(doc_id, doc_id)} {random_text(500, 50)} end{doc_id}")
        for doc_id in range(90)
    ]
    rows += [(100, "la " * 36), (101, "lo " * 35)]
    rows += [
        (
            102,
            f"{random_text(501, 40)} Between {random_text(501, 40).replace(' ', '  ')}",
        )
    ]
    rows += [(103, random_text(501, 40).upper()), (None, random_text(9010, 40))]
    result_df = remove_repeated_spans(
        documents(spark, rows, "n_words", "_marks", "_fields", "anchors", "text_hash")
    )
    expected = Counter(
        {
            (*row, "extra", "extra"): count
            for row, count in brute_force_substring_dedup(rows, 35).items()
        }
    )
    assert row_multiset(result_df, *RESULT_COLUMNS, "_marks", "`odd.name`") == expected
    assert result_df.filter("doc_id = 102").first().removed_spans == [[0, 40], [41, 81]]


def test_empty_input(spark):
    assert not row_multiset(
        remove_repeated_spans(documents(spark, [])), *RESULT_COLUMNS
    )


def test_difference_covers_are_validated_and_sparse():
    assert all(
        DifferenceCover.for_window(length).period <= length for length in range(1, 130)
    )
    assert len(DifferenceCover.for_window(35).positions(2100)) == 500
    with pytest.raises(ValueError):
        DifferenceCover(7, (0, 1, 2))


def test_query_matches_reference_on_realistic_documents(spark, data_dir):
    assert_same_table(
        substring_dedup(spark, data_dir), run_reference_sql(data_dir, "substring_dedup")
    )
