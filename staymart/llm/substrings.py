"""Exact substring deduplication: remove repeated word sequences from the corpus using difference-cover anchors.

A difference cover is a set of residues such that any two positions can be shifted onto it by a common offset of less
than one period. Two equal windows therefore always contain an equal anchor (a short span starting on the cover) at
the same offset, so only anchors need to be hashed and counted. Shared anchors are then extended. If all occurrences
of an anchor have the same context (the span covered by its windows), that context is a duplicate and needs no further
checks. Otherwise, at match boundaries, the windows around the anchor are compared individually.

Occurrences are counted per hash and never joined pairwise, so the cost stays linear in the word count even for a
passage that appears in a third of all documents. Spans are considered equal if two 64-bit hashes match.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.llm.documents import (
    DOCUMENT_KEY,
    select_key_and_text,
    get_unique_column_name,
    checkpoint_and_clean_shuffles,
    stored_briefly,
    with_struct_fields,
    join_results,
)
from staymart.llm.spans import (
    HASH_BASES,
    SpanHasher,
    spans_to_mask,
    mask_to_spans,
    hash_words,
)
from staymart.llm.tasks import make_batched_udf, slice_batches, to_utf8_bytes

_DEDUP_RESULT_SCHEMA = "n_words bigint, n_removed bigint, removed_spans array<array<bigint>>, kept_text string"
_DEDUP_RESULT_ARROW_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": pa.list_(pa.list_(pa.int64())),
        "kept_text": pa.string(),
    }
)

# Span positions within a single text, plus two hashes per span.
HashedSpans = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class DifferenceCover:
    """A set of residues whose pairwise differences cover every value modulo `period`."""

    period: int
    residues: tuple[int, ...]

    def __post_init__(self):
        if (
            len({(a - b) % self.period for a in self.residues for b in self.residues})
            < self.period
        ):
            raise ValueError(
                f"{self.residues} is no difference cover modulo {self.period}"
            )

    @classmethod
    def for_window(cls, window_words: int) -> "DifferenceCover":
        """Return the sparsest known cover whose anchors span over a third of the window, to limit chance matches."""
        # Perfect difference sets, keyed by period.
        known_covers = {
            1: (0,),
            3: (0, 1),
            7: (0, 1, 3),
            13: (0, 1, 3, 9),
            21: (0, 1, 4, 14, 16),
            31: (0, 1, 3, 8, 12, 18),
            57: (0, 1, 3, 13, 32, 36, 43, 52),
            73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
        }
        period = max(
            period for period in known_covers if period <= max(1, 2 * window_words // 3)
        )
        return cls(period, known_covers[period])

    def positions(self, count: int) -> np.ndarray:
        """Return the positions in `[0, count)` that lie on the cover."""
        positions = np.add.outer(
            np.arange(0, count, self.period), np.mod(self.residues, self.period)
        ).ravel()
        return positions[positions < count]


def remove_repeated_spans(
    documents: DataFrame, window_words: int = 35, cover: DifferenceCover | None = None
) -> DataFrame:
    """Remove all words covered by a repeated window and add the result to each document as new columns.

    A window is `window_words` consecutive words, split on ASCII whitespace and compared without normalization. It is
    repeated if the same sequence starts anywhere else in the input, including the same document or a duplicate row.
    Every occurrence is removed, so no tie-breaking is needed. Nothing is removed from texts shorter than a window,
    including null and empty texts. The new columns are `n_words`, `n_removed`, `removed_spans` (`[start, stop)` word
    offsets) and `kept_text` (the remaining words, joined by single spaces).
    """
    windows = _Windows(window_words, cover or DifferenceCover.for_window(window_words))
    with stored_briefly(
        _hash_spans(select_key_and_text(documents), windows.anchors)
    ) as anchors:
        shared_anchors = checkpoint_and_clean_shuffles(_find_shared_anchors(anchors))
    matches_col = get_unique_column_name(documents, "_marks")
    documents_with_matches = join_results(
        documents,
        _with_repeated_windows(shared_anchors, documents, windows),
        matches_col,
    )
    remove_spans_udf = make_batched_udf(windows.remainders, _DEDUP_RESULT_SCHEMA)
    udf_input = F.struct(
        "text",
        F.col(matches_col).repeated_contexts,
        F.col(matches_col).repeated_windows,
    )
    return with_struct_fields(documents_with_matches, remove_spans_udf(udf_input)).drop(
        matches_col
    )


def _find_shared_anchors(anchors: DataFrame) -> DataFrame:
    """Collect the positions of each document's anchors that also occur elsewhere.

    Anchors with the same context in every occurrence go in `repeated_contexts`; the rest, at match boundaries, go in
    `edges`.
    """
    duplicate_keys = checkpoint_and_clean_shuffles(
        anchors.groupBy("key")
        .agg(
            F.count("*").alias("occurrences"),
            (F.min("check") == F.max("check")).alias("same_context"),
        )
        .filter("occurrences > 1")
        .drop("occurrences")
    )
    return (
        anchors.join(duplicate_keys, "key")
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.expr(
                "collect_set(position) FILTER (WHERE same_context) AS repeated_contexts"
            ),
            F.expr("collect_set(position) FILTER (WHERE NOT same_context) AS edges"),
        )
    )


def _with_repeated_windows(
    shared_anchors: DataFrame, documents: DataFrame, windows: "_Windows"
) -> DataFrame:
    """Extend the boundary anchors in `edges` and collect the start offsets of each document's `repeated_windows`."""
    boundary_documents = (
        join_results(documents.select("doc_id", "text"), shared_anchors, "anchors")
        .filter(F.size("anchors.edges") > 0)
        .select("anchors.doc_id", "anchors.text_hash", "text", "anchors.edges")
    )
    candidates = _hash_spans(boundary_documents, windows.around, "edges")
    join_key = F.struct("key", "check")
    duplicate_keys = (
        candidates.groupBy("key", "check")
        .count()
        .filter("count > 1")
        .select(join_key.alias("window"))
    )
    return (
        candidates.join(duplicate_keys, join_key == F.col("window"), "left_semi")
        .unionByName(shared_anchors, allowMissingColumns=True)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.first("repeated_contexts", ignorenulls=True).alias("repeated_contexts"),
            F.collect_set("position").alias("repeated_windows"),
        )
    )


def _hash_spans(
    texts: DataFrame, hash_text: Callable[..., HashedSpans], *arg_cols: str
) -> DataFrame:
    """Call `hash_text` with each row's text and `arg_cols` values, and return one row per resulting span."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            inputs = [
                to_utf8_bytes(batch["text"]),
                *(batch[name].to_pylist() for name in arg_cols),
            ]
            positions, keys, checksums = zip(*map(hash_text, *inputs))
            row_indices = np.repeat(np.arange(len(batch)), list(map(len, positions)))
            spans = {"position": positions, "key": keys, "check": checksums}
            yield pa.record_batch(
                {name: batch[name].take(row_indices) for name in DOCUMENT_KEY}
                | {
                    name: np.concatenate(arrays).view(np.int64)
                    for name, arrays in spans.items()
                }
            )

    return texts.mapInArrow(
        hash_batches,
        "doc_id bigint, text_hash bigint, position bigint, key bigint, check bigint",
    )


class _Windows:
    """Locates and hashes the anchors, contexts and windows of a text, and removes repeated spans."""

    def __init__(self, length: int, cover: DifferenceCover):
        if cover.period > length:
            raise ValueError("a window must hold at least one period of the cover")
        self.length = length
        self.cover = cover
        self.reach = cover.period - 1

    def contexts(
        self, anchors: np.ndarray, word_count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and stop of each anchor's context: the union of all windows containing it."""
        anchors = np.asarray(anchors, np.int64)
        return np.maximum(anchors - self.reach, 0), np.minimum(
            anchors + self.length, word_count
        )

    def anchors(self, text: bytes) -> HashedSpans:
        """Return each anchor's position, hash and context hash."""
        words = text.split()
        anchor_length = self.length - self.reach
        anchors = self.cover.positions(
            len(words) - anchor_length + 1 if len(words) >= self.length else 0
        )
        word_hashes = hash_words(words)
        starts, stops = self.contexts(anchors, len(words))
        context_hashes = SpanHasher(word_hashes, HASH_BASES[1]).spans(starts, stops) + (
            anchors - starts
        ).view(np.uint64)
        return (
            anchors,
            SpanHasher(word_hashes).spans(anchors, anchors + anchor_length),
            context_hashes,
        )

    def around(self, text: bytes, anchors: list[int]) -> HashedSpans:
        """Return the position and two independent hashes of each window containing any of `anchors`."""
        word_hashes = hash_words(text.split())
        context_starts, context_stops = self.contexts(anchors, len(word_hashes))
        starts = np.flatnonzero(
            spans_to_mask(
                context_starts, context_stops - self.length + 1, len(word_hashes)
            )
        )
        return starts, *(
            SpanHasher(word_hashes, base).spans(starts, starts + self.length)
            for base in HASH_BASES
        )

    def remainders(self, rows: pa.StructArray) -> pa.StructArray:
        """Remove the given anchor contexts and windows from each text; return removal stats and the remaining text."""
        results = []
        for text, anchors, window_starts in zip(
            to_utf8_bytes(rows.field(0)),
            rows.field(1).to_pylist(),
            rows.field(2).to_pylist(),
        ):
            remaining_words = words = text.split()
            removed_spans = []
            if anchors or window_starts:
                removal_mask = spans_to_mask(
                    *self.contexts(anchors, len(words)), len(words)
                )
                removal_mask |= spans_to_mask(
                    window_starts, np.add(window_starts, self.length), len(words)
                )
                remaining_words = list(compress(words, (~removal_mask).tolist()))
                removed_spans = mask_to_spans(removal_mask).tolist()
            results.append(
                (
                    len(words),
                    len(words) - len(remaining_words),
                    removed_spans,
                    b" ".join(remaining_words).decode(errors="replace"),
                )
            )
        return pa.array(results, _DEDUP_RESULT_ARROW_TYPE)
