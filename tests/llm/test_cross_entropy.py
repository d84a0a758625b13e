"""Test cross-entropy difference scores against brute-force leave-one-out n-gram models."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from staymart.llm.cross_entropy import Smoothing, cross_entropy_difference
from staymart.llm.ngram_counts import plan_shard_levels
from staymart.llm.queries import lm_scoring, read_table
from staymart.operators.frames import literal_table
from tests.llm.corpus import documents, edge_case_documents, random_text
from tests.support import assert_same_table


def token_ngrams(text: str | None, order: int) -> list[list[tuple]]:
    """Return each token's (history, token) pairs, one per history length."""
    tokens = ["start", *(text or "").encode().lower().split(), "end"]
    return [
        [
            ((length, *tokens[max(0, position - length) : position]), tokens[position])
            for length in range(order)
        ]
        for position in range(1, len(tokens))
    ]


def brute_force(rows, target_flags, order: int, smoothing: Smoothing):
    doc_ngrams = [token_ngrams(text, order) for _, text in rows]
    doc_counts = [
        Counter(
            key for ngrams in tokens for ngram in ngrams for key in (ngram, ngram[0])
        )
        for tokens in doc_ngrams
    ]
    vocab_size = len({ngrams[0][1] for tokens in doc_ngrams for ngrams in tokens})
    target_counts = Counter()
    background_counts = Counter()
    for counts, in_target in zip(doc_counts, target_flags):
        background_counts.update(counts)
        target_counts.update(counts if in_target else {})
    for (doc_id, _), tokens, counts, in_target in zip(
        rows, doc_ngrams, doc_counts, target_flags
    ):
        target_size = target_counts[0,] - in_target * len(tokens)
        entropies = []
        for model, in_model in ((target_counts, in_target), (background_counts, True)):
            scale = target_size / max(1, model[0,] - in_model * len(tokens))
            bits = 0
            for ngrams in tokens:
                likelihood = 1 / vocab_size
                for ngram in ngrams:
                    prior = (
                        smoothing.history_prior
                        if ngram[0][0]
                        else smoothing.word_prior * vocab_size
                    )
                    ngram_count, history_count = (
                        scale * (model[key] - in_model * counts[key])
                        for key in (ngram, ngram[0])
                    )
                    likelihood = (ngram_count + prior * likelihood) / (
                        history_count + prior
                    )
                bits -= math.log2(likelihood)
            entropies.append(bits / len(tokens))
        yield doc_id, in_target, len(tokens), *entropies, entropies[0] - entropies[1]


@pytest.mark.parametrize(
    ("order", "block_bytes", "fan_out"),
    [(1, 2**22, 1024), (2, 400, 1024), (3, 3000, 1024), (2, 400, 3), (3, 3000, 4)],
)
def test_scores_are_independent_of_block_size_sharding_and_fan_out(
    spark, order, block_bytes, fan_out
):
    rows = edge_case_documents() + [
        (doc_id, random_text(doc_id % 50, 30, 6 if doc_id % 2 else 20))
        for doc_id in range(60)
    ]
    smoothing = Smoothing(0.3, 4.0)
    docs_df = documents(spark, rows, "score", "in_target", "block")
    shard_options = {
        "block_bytes": block_bytes,
        "shard_ngrams": 3000,
        "fan_out": fan_out,
    }
    scores_df = cross_entropy_difference(
        docs_df, F.col("doc_id") % 2 == 1, order, smoothing, **shard_options
    )
    expected = brute_force(
        rows, [(doc_id or 0) % 2 == 1 for doc_id, _ in rows], order, smoothing
    )
    assert_same_table(
        scores_df, literal_table(spark, expected, scores_df.schema.toDDL())
    )


def test_adds_shard_levels_only_when_fan_out_is_exceeded():
    assert [plan_shard_levels(num_shards, 1024) for num_shards in (1, 1024, 1025)] == [
        [1],
        [1024],
        [33, 1089],
    ]
    assert plan_shard_levels(16_000_000, 1024) == [252, 252**2, 252**3]


def test_unlabelled_documents_similar_to_target_score_lower(spark):
    def generate_text(doc_id: int) -> str:
        return " ".join(
            sorted(random_text(doc_id, 40, 30).split(), reverse=doc_id % 2 == 0)
        )

    docs_df = documents(
        spark, [(doc_id, generate_text(doc_id)) for doc_id in range(200)]
    )
    scores = (
        cross_entropy_difference(docs_df, F.col("doc_id") % 4 == 0)
        .filter("NOT in_target")
        .collect()
    )
    assert all((row.score < 0) == (row.doc_id % 2 == 0) for row in scores)


def test_handles_empty_target_and_empty_input(spark):
    scores_df = cross_entropy_difference(
        documents(spark, [(1, "a b"), (2, None)]), F.lit(None).cast("boolean")
    )
    assert [row.score for row in scores_df.collect()] == [0, 0]
    assert cross_entropy_difference(documents(spark, []), F.lit(True)).collect() == []
    assert (
        cross_entropy_difference(documents(spark, []), F.lit(True), fan_out=3).collect()
        == []
    )


def test_query_scores_high_quality_documents_lower(spark, data_dir):
    scores_df = lm_scoring(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id", "left"
    )
    stats_by_quality = {
        row.quality: row
        for row in scores_df.groupBy("quality")
        .agg(F.median("score"), F.count("*"))
        .collect()
    }
    assert stats_by_quality[1][1] < stats_by_quality[0][1]
    assert (
        sum(row[2] for row in stats_by_quality.values())
        == read_table(spark, data_dir, "documents").count()
    )
