"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

A target n-gram model is estimated from in-domain documents, and a background model from all documents. To ensure that
they differ only in training data, both use the same order, smoothing and vocabulary (every word in the corpus), and
background counts are scaled to the target's size. No sampling or pruning is applied. Words and n-grams are identified
by 64-bit hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymart.llm import ngram_counts
from staymart.llm.documents import checkpoint_and_clean_shuffles
from staymart.llm.ngram_counts import pack, pack_sorted, unpack, unpack_sorted
from staymart.llm.spans import HASH_BASES, hash_words
from staymart.llm.tasks import (
    to_list_array,
    lengths_to_offsets,
    slice_batches,
    to_utf8_bytes,
)
from staymart.runtime import shuffle_partitions

# Words are never empty, so the empty string is a safe end-of-document token.
_END_TOKEN = b""
_BLOCK_SCHEMA = "doc_ids array<bigint>, in_target array<boolean>, lengths array<bigint>, words binary, codes binary"
_SCORES_SCHEMA = "doc_id bigint, in_target boolean, n_tokens bigint, target_entropy double, background_entropy double, score double"


@dataclass(frozen=True)
class Smoothing:
    """Pseudocounts: `word_prior` per word, and `history_prior` per history, distributed by the lower-order model."""

    word_prior: float = 0.5
    history_prior: float = 200.0


def cross_entropy_difference(
    documents: DataFrame,
    in_target: Column,
    order: int = 2,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = 2**22,
    shard_ngrams: int = 2**20,
    fan_out: int = 2**10,
) -> DataFrame:
    """Score each document by the difference between its target and background cross-entropies.

    Returns one row per document with only `doc_id`, `in_target`, `n_tokens`, `target_entropy`, `background_entropy`
    (both in bits per token) and `score` (target minus background; lower is more in-domain). Text is split on ASCII
    whitespace, A-Z is lowercased and an end token is appended; null or empty text has only the end token. Scoring is
    leave-one-out, so a row gains no advantage from being in the target, although duplicate texts and rows still count.
    A null `in_target` is treated as false. If the target is empty, all scores are 0.

    A task processes `block_bytes` of text (or one longer document) or about `shard_ngrams` n-grams at a time. Each
    block or shard exchanges counts with at most about `fan_out` others. These three settings do not affect scores.
    """
    if order < 1 or min(smoothing.word_prior, smoothing.history_prior) <= 0:
        raise ValueError("the order and both priors must be positive")
    if fan_out < 2:
        raise ValueError("the fan-out must be at least 2")
    flagged = documents.select(
        F.col("doc_id").cast("bigint"), "text", F.coalesce(in_target, F.lit(False))
    )
    blocks = checkpoint_and_clean_shuffles(
        _build_blocks(flagged.toDF("doc_id", "text", "in_target"), block_bytes)
    )
    sizes = blocks.selectExpr("inline(arrays_zip(lengths, in_target))")
    token_counts = [
        count or 0
        for count in sizes.selectExpr(
            "sum(if(in_target, lengths, 0))", "sum(lengths)"
        ).first()
    ]
    num_shards = max(
        math.ceil(token_counts[1] / shard_ngrams),
        shuffle_partitions(documents.sparkSession),
    )
    levels = ngram_counts.plan_shard_levels(num_shards, fan_out)

    def emit_count_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                block = _Block(batch.slice(row_index, 1))
                for n, (keys, codes) in enumerate(block.ngrams(order), 1):
                    counts = np.column_stack(
                        [np.bincount(codes, weights) for weights in block.membership]
                    )
                    yield ngram_counts.build_count_requests(
                        block.id, n, keys, counts.astype(np.int64), levels[0]
                    )

    responses = ngram_counts.resolve_count_requests(
        blocks.mapInArrow(emit_count_requests, ngram_counts.REQUEST_SCHEMA), levels
    )
    vocab_size = responses.filter("order = 1").agg(F.sum("distinct")).first()[0]
    model_params = _ModelParams(order, smoothing, vocab_size, token_counts)

    def score_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        return model_params.score(_Block(block), block_responses)

    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("sender"))
        .applyInArrow(score_block, _SCORES_SCHEMA)
    )


def _build_blocks(documents: DataFrame, block_bytes: int) -> DataFrame:
    """Build one row per document block, dictionary-encoding tokens as `codes` into the sorted distinct `words`."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", block_bytes):
            tokens = [
                hash_words([*text.lower().split(), _END_TOKEN])
                for text in to_utf8_bytes(batch["text"])
            ]
            words, codes = np.unique(np.concatenate(tokens), return_inverse=True)
            columns = {
                "doc_ids": batch["doc_id"],
                "in_target": batch["in_target"],
                "lengths": list(map(len, tokens)),
            }
            list_columns = {
                name: to_list_array(values, [len(batch)])
                for name, values in columns.items()
            }
            yield pa.record_batch(
                list_columns | {"words": [pack_sorted(words)], "codes": [pack(codes)]}
            )

    return documents.mapInArrow(tokenize, _BLOCK_SCHEMA).withColumn(
        "block", F.monotonically_increasing_id()
    )


class _Block:
    """A deserialized row from `_build_blocks`."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        self.id = row["block"][0].as_py()
        self.doc_ids = row["doc_ids"][0].values
        self.in_target = row["in_target"][0].values
        self.lengths = row["lengths"][0].values.to_numpy()
        self.offsets = lengths_to_offsets(self.lengths)
        self.words = unpack_sorted(row["words"][0].as_py())
        self.codes = unpack(row["codes"][0].as_py()).view(np.int64)
        # Per-token membership masks for the target and background models.
        self.membership = [
            self.per_token(np.asarray(self.in_target)),
            np.ones(len(self.codes), bool),
        ]

    def per_token(self, doc_values: np.ndarray) -> np.ndarray:
        return np.repeat(doc_values, self.lengths)

    def ngrams(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n up to `order`, yield the sorted distinct n-grams and the index of the one ending at each token."""
        keys, codes = self.words, self.codes
        yield keys, codes
        for _ in range(1, order):
            histories = np.roll(keys[codes], 1)
            histories[self.offsets[:-1]] = 0
            keys, codes = np.unique(
                histories * np.uint64(HASH_BASES[0]) + self.words[self.codes],
                return_inverse=True,
            )
            yield keys, codes

    def own_counts(self, codes: np.ndarray) -> np.ndarray:
        """Return the within-document count of each token's n-gram."""
        doc_ngram_keys = self.per_token(np.arange(len(self.lengths))) << 32 | codes
        _, inverse, counts = np.unique(
            doc_ngram_keys, return_inverse=True, return_counts=True
        )
        return counts[inverse]


@dataclass(frozen=True)
class _ModelParams:
    """Parameters of both models, excluding n-gram counts. `tokens` holds the target and background token totals."""

    order: int
    smoothing: Smoothing
    vocabulary: int
    tokens: list[int]

    def score(self, block: _Block, responses: pa.Table) -> pa.Table:
        counts = [[], []]
        for n, (_, codes) in enumerate(block.ngrams(self.order), 1):
            global_counts = ngram_counts.extract_global_counts(responses, n).reshape(
                -1, 2
            )
            in_doc_counts = block.own_counts(codes)
            for model_idx, is_member in enumerate(block.membership):
                counts[model_idx].append(
                    global_counts[codes, model_idx] - in_doc_counts * is_member
                )
        target_entropy, background_entropy = (
            np.add.reduceat(
                self._losses(block, model_idx, counts[model_idx]), block.offsets[:-1]
            )
            / block.lengths
            for model_idx in range(2)
        )
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "in_target": block.in_target,
                "n_tokens": block.lengths,
                "target_entropy": target_entropy,
                "background_entropy": background_entropy,
                "score": target_entropy - background_entropy,
            }
        )

    def _losses(
        self, block: _Block, model_idx: int, counts: list[np.ndarray]
    ) -> np.ndarray:
        """Return each token's negative log-likelihood in bits, given its leave-one-out n-gram counts for each order."""
        word_prior = self.smoothing.word_prior
        history_prior = self.smoothing.history_prior
        target_size, training_size = (
            self.tokens[i] - block.per_token(block.lengths) * block.membership[i]
            for i in (0, model_idx)
        )
        scale = target_size / np.maximum(training_size, 1)
        likelihood = (scale * counts[0] + word_prior) / (
            target_size + word_prior * self.vocabulary
        )
        for lower_order, higher_order in zip(counts, counts[1:]):
            history_counts = np.roll(lower_order, 1)
            # Each document has one start and one end, so the start history count equals the end token count.
            history_counts[block.offsets[:-1]] = counts[0][block.offsets[1:] - 1]
            likelihood = (scale * higher_order + history_prior * likelihood) / (
                scale * history_counts + history_prior
            )
        return -np.log2(likelihood)
