"""Tests for SimHash fingerprints, the trie join and connected components against brute-force references."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from staymart.llm import hamming_trie
from staymart.llm.components import connected_components
from staymart.llm.documents import select_and_deduplicate
from staymart.llm.hamming_trie import (
    get_block_starts,
    compute_error_budgets,
    find_trie_components,
)
from staymart.llm.queries import read_table, simhash_near_dedup
from staymart.llm.simhash import find_hamming_edges, find_near_duplicate_groups
from staymart.operators.frames import literal_table
from tests.llm.corpus import row_multiset, documents, edge_case_documents, random_text


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def reference_simhash_groups(fingerprints, max_distance: int) -> dict:
    edges = (
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    return reference_connected_components(fingerprints, edges)


def expected_groups(rows) -> list[tuple]:
    fingerprints = [reference_simhash(text) for _, text in rows]
    roots = reference_simhash_groups(fingerprints, 4)
    doc_roots = sorted(
        (
            (doc_id, roots[fp])
            for (doc_id, _), fp in zip(rows, fingerprints)
            if doc_id is not None
        ),
        reverse=True,
    )
    min_doc_ids = {root: doc_id for doc_id, root in doc_roots}
    return [
        (doc_id, fp, min_doc_ids.get(roots[fp]))
        for (doc_id, _), fp in zip(rows, fingerprints)
    ]


def generate_clustered_fingerprints(seed: int, count: int) -> list[int]:
    """Generate fingerprints, most within a small Hamming distance of a previously generated one."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1, 2**63]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(range(64), rng.choice([1, 3, 4, 4, 5, 5, 6, 32]))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return sorted(set(fingerprints))


@pytest.mark.parametrize("distance", [0, 1, 4, 7])
def test_trie_components_match_brute_force(distance, monkeypatch):
    monkeypatch.setattr(hamming_trie, "_PAIRS_AT_ONCE", 200)
    fingerprints = generate_clustered_fingerprints(distance, 400)
    root_indices = find_trie_components(
        np.array(fingerprints, np.uint64), np.full(64, distance)
    )
    assert {
        fp: fingerprints[i] for fp, i in zip(fingerprints, root_indices)
    } == reference_simhash_groups(fingerprints, distance)


@settings(deadline=None, database=None)
@given(st.sets(st.integers(0, 63), max_size=6), st.integers(0, 2))
def test_every_error_pattern_fits_budget_of_some_rotation(error_bits, slack):
    distance = len(error_bits) + slack
    pattern = np.isin(np.arange(64), list(error_bits))
    assert any(
        (
            np.roll(pattern, -rotation).cumsum()
            <= compute_error_budgets(distance, rotation)
        ).all()
        for rotation in get_block_starts(distance)
    )


@pytest.mark.parametrize("tile_leaves", [10**6, 40])
def test_edges_are_sparse_and_preserve_components_with_and_without_tiling(
    spark, tile_leaves
):
    dense_cluster = [7 << 40 | low_bits for low_bits in range(256)]
    fingerprints = (
        np.array(generate_clustered_fingerprints(1, 500) + dense_cluster, np.uint64)
        .view(np.int64)
        .tolist()
    )
    edges = find_hamming_edges(
        literal_table(spark, zip(fingerprints), "fingerprint bigint"), 4, tile_leaves
    ).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_simhash_groups(fingerprints, 4)
    assert len(set(edges)) < 5 * len(fingerprints)


def test_connected_components_on_chain_and_star_graphs(spark, as_on_a_cluster):
    chain = random.Random(2).sample(range(-50, 50), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((700, leaf) for leaf in range(100, 400)),
        (900, 900),
        (801, 800),
        (800, 801),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        literal_table(spark, edges, "a bigint, b bigint")
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_groups_edge_case_documents_and_near_duplicates(spark):
    rows = edge_case_documents() + [
        (doc_id, f"{random_text(doc_id % 3, 900)} tail{doc_id}") for doc_id in range(12)
    ]
    docs_df = documents(spark, rows, "fingerprint", "component", "_key")
    groups_df = find_near_duplicate_groups(docs_df)
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in groups_df.collect()
    ]
    assert Counter(actual) == Counter(expected_groups(rows))
    assert {root for doc_id, _, root in actual if doc_id in range(12)} == {0, 1, 2}
    deduplicated_df = select_and_deduplicate(docs_df, groups_df.filter("is_first"))
    assert deduplicated_df.columns == docs_df.columns
    assert deduplicated_df.count() == len(
        set(reference_simhash_groups([fp for _, fp, _ in actual], 4).values())
    )


def test_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_query_matches_reference_on_realistic_documents(spark, data_dir):
    rows = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    expected = Counter(
        (doc_id, f"{fp:016x}", root) for doc_id, fp, root in expected_groups(rows)
    )
    assert (
        row_multiset(
            simhash_near_dedup(spark, data_dir), "doc_id", "fingerprint", "component_id"
        )
        == expected
    )
