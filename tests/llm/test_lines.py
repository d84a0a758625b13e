"""Test line deduplication against a brute-force comparison of every line with all earlier lines."""

import random
from collections import Counter

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from staymart.llm.edit_distance import (
    character_parities,
    projection_keys,
    within_edit_distance,
)
from staymart.llm.lines import remove_repeated_lines
from staymart.llm.lookups import materialize_lookup
from staymart.llm.queries import line_dedup
from staymart.operators.frames import literal_table
from tests.llm.corpus import (
    row_multiset,
    documents,
    edge_case_documents,
    run_reference_sql,
)
from tests.support import assert_same_table

RESULT_COLUMNS = ("doc_id", "n_lines", "n_removed", "n_near", "kept_text")


def apply_random_edits(
    rng: random.Random, text: str, num_edits: int, alphabet: str
) -> str:
    for _ in range(num_edits):
        position = rng.choice([0, len(text), *[rng.randint(0, len(text))] * 6])
        num_inserted, num_deleted = rng.choice([(1, 0), (0, 1), (1, 1)])
        text = (
            text[:position]
            + num_inserted * rng.choice(alphabet)
            + text[position + num_deleted :]
        )
    return text


def brute_force(rows, max_edits: int, min_length: int) -> Counter:
    """Compute the expected results for rows given in corpus order.

    DuckDB measures edit distance in bytes, so near-duplicate lines must be ASCII.
    """
    distinct_lines = list(
        dict.fromkeys(line for _, text in rows for line in (text or "").split("\n"))
    )
    with duckdb.connect() as connection:
        connection.register(
            "lines",
            pa.table({"place": range(len(distinct_lines)), "line": distinct_lines}),
        )
        matches = connection.sql(
            f"""SELECT b.line FROM lines a JOIN lines b ON a.place < b.place
                WHERE CASE WHEN least(length(a.line), length(b.line)) >= {min_length}
                            AND abs(length(a.line) - length(b.line)) <= {max_edits}
                           THEN levenshtein(a.line, b.line) <= {max_edits} END"""
        )
        near_duplicates = {line for (line,) in matches.fetchall()}
    seen, results = set(), {}
    for doc_id, text in dict.fromkeys(rows):
        lines = (text or "").split("\n")
        kept_lines = []
        near_duplicate_count = 0
        for line in lines:
            near_duplicate_count += line in near_duplicates and line not in seen
            if not line.strip(" \t\v\f\r") or not (
                line in near_duplicates or line in seen
            ):
                kept_lines.append(line)
            seen.add(line)
        results[doc_id, text] = (
            doc_id,
            len(lines),
            len(lines) - len(kept_lines),
            near_duplicate_count,
            "\n".join(kept_lines),
        )
    return Counter(results[row] for row in rows)


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5])
def test_banded_distance_and_signatures_agree_with_levenshtein(spark, max_edits):
    rng = random.Random(max_edits)
    pairs = [("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", 1)]
    for alphabet in ["ab", "abcdefgh é😀"] * 1000:
        text = "".join(rng.choices(alphabet, k=rng.choice([0, 1, 2, 5, 9, 70])))
        pairs.append(
            (
                text,
                apply_random_edits(rng, text, rng.randrange(max_edits + 4), alphabet),
                len(pairs) % 5,
            )
        )
    a, b, kept = F.col("a"), F.col("b"), F.col("kept")
    results = row_multiset(
        literal_table(spark, pairs, "a string, b string, kept int"),
        F.levenshtein(a, b) <= max_edits,
        within_edit_distance(a, b, max_edits),
        F.bit_count(character_parities(a).bitwiseXOR(character_parities(b)))
        <= 2 * max_edits,
        F.arrays_overlap(
            projection_keys(a, kept, max_edits), projection_keys(b, kept, max_edits)
        ),
    )
    assert {row for row in results if row[0] or row[1]} == {(True, True, True, True)}
    assert (False, False, False, False) in results


@pytest.mark.parametrize(
    ("max_edits", "min_length", "crowded_lines"), [(1, 2, 64), (2, 30, 1), (3, 12, 8)]
)
def test_near_duplicate_removal_matches_brute_force_across_line_lengths(
    spark, max_edits, min_length, crowded_lines
):
    rng = random.Random(max_edits)
    lines = []
    for length in [*range(1, 66), *[46] * 3]:
        alphabet = rng.choice(["ab", "abcdefghij 0123"])
        line = "".join(rng.choices(alphabet.replace(" ", ""), k=length))
        variants = range(40 if length == 46 else 7)
        lines += [
            line,
            *(
                apply_random_edits(rng, line, rng.randint(1, max_edits + 1), "abx0")
                for _ in variants
            ),
        ]
    rng.shuffle(lines)
    rows = [
        (start, "\n".join(lines[start : start + 9]))
        for start in range(0, len(lines), 9)
    ]
    result_df = remove_repeated_lines(
        documents(spark, rows), max_edits, min_length, crowded_lines
    )
    assert row_multiset(result_df, *RESULT_COLUMNS) == brute_force(
        rows, max_edits, min_length
    )


def test_handles_edge_case_documents_and_shared_footer(spark, as_on_a_cluster):
    footer = "All rights reserved by the made-up publisher"
    rows = [
        (doc_id, f"page {doc_id}\n\n{footer}\n\n{footer}.") for doc_id in range(40)
    ] + edge_case_documents()
    rows += [(9900, "x" * 69_999 + "y"), (None, footer)]
    rows.sort(key=lambda row: (row[0] is None, row[0] or 0))
    result_df = remove_repeated_lines(
        documents(spark, rows, "n_lines", "line", "_lines", "_numbers", "found")
    )
    expected = brute_force(rows, 2, 30)
    assert row_multiset(result_df, *RESULT_COLUMNS, "_lines") == Counter(
        {(*row, "extra"): count for row, count in expected.items()}
    )
    assert {
        (0, 5, 1, 1, f"page 0\n\n{footer}\n"),
        (1, 5, 2, 0, "page 1\n\n"),
        (9900, 1, 1, 1, ""),
    } <= expected.keys()


def test_handles_empty_input(spark):
    assert not row_multiset(
        remove_repeated_lines(documents(spark, [])), *RESULT_COLUMNS
    )


def test_query_matches_reference_sql_without_python_udfs_or_cross_joins(
    spark, data_dir
):
    result_df = line_dedup(spark, data_dir)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )
    assert_same_table(result_df, run_reference_sql(data_dir, "line_dedup"))


def test_lookup_is_broadcast_only_within_row_limit(spark):
    for max_rows, join_strategy in ((9, "BroadcastHashJoin"), (8, "ShuffledHashJoin")):
        joined_df = spark.range(20).join(
            materialize_lookup(spark.range(9), max_rows), "id"
        )
        assert (
            join_strategy in joined_df._jdf.queryExecution().executedPlan().toString()
            and joined_df.count() == 9
        )
