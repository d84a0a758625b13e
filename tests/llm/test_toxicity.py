"""Tests for block-max search against brute force, and for toxicity scores on held-out labels."""

import math
from collections import Counter

import numpy as np
import pytest

from staymart.llm.block_max import BlockMaxIndex
from staymart.llm.queries import (
    fit_on_train_split,
    is_held_out,
    read_table,
    toxicity_scores,
)
from staymart.llm.toxicity import ToxicitySettings, fit_toxicity
from staymart.operators.frames import literal_table
from tests.llm.corpus import row_multiset, documents, edge_case_documents, random_text

# Placeholder toxic terms. Every fourth synthetic document contains two.
TOXIC_WORDS = ["grobble", "snarf", "zonk"]
ROWS = [
    (
        n,
        f"{random_text(n, 30, 100)} {'' if n % 4 else f'{TOXIC_WORDS[n % 3]}, {TOXIC_WORDS[n // 3 % 3]}!'}",
    )
    for n in range(160)
]
LABELS = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in ROWS]


def create_labels_df(spark, rows=LABELS):
    return literal_table(spark, rows, "doc_id bigint, toxic int")


@pytest.mark.parametrize("count", [1, 7, 900])
def test_index_returns_exact_nearest_neighbours_including_ties(count):
    rng = np.random.default_rng(count)
    dense = rng.integers(1, 4, (600, 40)) * (rng.random((600, 40)) < 0.08) / 4
    vectors = [(np.flatnonzero(row), row[row > 0]) for row in dense]
    index = BlockMaxIndex(vectors, 40, block_size=8)
    for row, query in zip(dense[:100], vectors):
        scores = dense @ row
        top_k = np.argsort(-scores, kind="stable")[
            : min(count, np.count_nonzero(scores))
        ]
        assert [array.tolist() for array in index.nearest(query, count)] == [
            top_k.tolist(),
            scores[top_k].tolist(),
        ]


def test_index_prunes_blocks_below_top_k_threshold():
    index = BlockMaxIndex(
        [(np.array([0]), np.array([weight])) for weight in np.linspace(0.1, 1, 3200)], 1
    )
    index.weights[:3000] = 99
    assert index.nearest((np.array([0]), np.array([1.0])), 2)[0].tolist() == [
        3199,
        3198,
    ]


def test_handles_edge_case_documents_and_labels(spark):
    rows = [*ROWS, *edge_case_documents(), (500, f"{random_text(0, 50_000)} ZONK")]
    docs_df = documents(spark, rows, "score", "toxic", "document")
    model = fit_toxicity(
        docs_df,
        create_labels_df(
            spark, [*LABELS, *LABELS[:9], (None, 1), (9005, None), (9001, 0), (777, 1)]
        ),
    )
    assert model.vocabulary == TOXIC_WORDS
    doc_freq = sum("zonk" in (text or "").lower() for _, text in rows)
    assert model.idf[2] == pytest.approx(1 + math.log((1 + len(rows)) / (1 + doc_freq)))

    scored = model.score(docs_df).collect()
    toxic_ids = {doc_id for doc_id, label in LABELS if label} | {500}
    assert len(scored) == len(rows) and all(0 < row.score < 1 for row in scored)
    assert {row.doc_id for row in scored if row.score >= 0.3} == toxic_ids
    (long_doc,) = (row for row in scored if row.doc_id == 500)
    assert (
        long_doc.terms == ["zonk"]
        and long_doc.neighbours[0].toxic
        and long_doc.neighbours[0].cosine == pytest.approx(1)
    )
    non_toxic_rows = Counter((*row, "extra") for row in rows if row[0] not in toxic_ids)
    assert (
        row_multiset(model.drop_toxic(docs_df, 0.3), "doc_id", "text", "score")
        == non_toxic_rows
    )


def test_training_sample_respects_size_limits(spark):
    model = fit_toxicity(
        documents(spark, ROWS),
        create_labels_df(spark),
        ToxicitySettings(max_examples=120, max_postings=30),
    )
    assert len(model.doc_ids) < 120 and 25 < len(model.index.weights) <= 30


def test_training_excludes_held_out_labels(spark):
    docs_df = documents(spark, ROWS)
    model = fit_on_train_split(docs_df, create_labels_df(spark).filter(is_held_out()))
    assert row_multiset(model.score(docs_df), "score") == {(0.0,): len(ROWS)}


def test_empty_input(spark):
    assert (
        fit_toxicity(documents(spark, []), create_labels_df(spark))
        .score(documents(spark, []))
        .collect()
        == []
    )


def test_held_out_accuracy_and_calibration(spark, large_data_dir):
    scores_df = toxicity_scores(spark, large_data_dir).join(
        read_table(spark, large_data_dir, "labels"), "doc_id"
    )
    held_out = (
        scores_df.filter("held_out").select("score", "predicted", "toxic").toArrow()
    )
    score, predicted, toxic = (column.to_numpy() for column in held_out.columns)
    assert predicted[toxic == 1].mean() > 0.85 and predicted[toxic == 0].mean() < 0.02
    assert (
        abs(score.mean() - toxic.mean()) < 0.02 and ((score - toxic) ** 2).mean() < 0.02
    )
