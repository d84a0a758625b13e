"""Detect and remove benchmark contamination in training documents.

Normalised benchmark n-grams are broadcast as a hash set, so the corpus is never shuffled. Each task scans its
documents with a sliding window and verifies every hash match word by word, so hash collisions cannot cause false
positives.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymart.llm.documents import (
    get_unique_column_name,
    checkpoint_and_clean_shuffles,
    with_struct_fields,
)
from staymart.llm.spans import SpanHasher, spans_to_mask, mask_to_spans, hash_words
from staymart.llm.tasks import make_batched_udf, cache_per_worker, to_utf8_bytes
from staymart.operators.numbering import running_totals

# A word is a sequence of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_NORMALISATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(bytes([byte])) else ord(" ") for byte in range(256)
).lower()
_CONTAMINATION_SCHEMA = "n_words bigint, n_hit bigint, hit_spans array<array<bigint>>, item_ids array<string>"
_CONTAMINATION_ARROW_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "hit_spans": pa.list_(pa.list_(pa.int64())),
        "item_ids": pa.list_(pa.string()),
    }
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    max_broadcast_bytes: int = 2**22,
) -> DataFrame:
    """Annotate each document with the spans and item IDs of matching `benchmark` (`item_id`, `text`) windows.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter. Case (A-Z) and
    ASCII punctuation are ignored. The added columns are `n_words`, `n_hit` (number of words in matching windows),
    `hit_spans` (their merged `[start, stop)` word ranges) and `item_ids` (distinct, sorted as strings).

    Null and empty texts in either table have no words. Items with a null ID still match but are not listed.
    Each broadcast holds at most `max_broadcast_bytes` of benchmark text plus one item; a larger benchmark is split
    into batches, each requiring one pass over the documents.
    """
    if window_words < 1:
        raise ValueError("a window has at least one word")
    result_col = get_unique_column_name(documents, "_found")
    annotated = documents.withColumn(
        result_col, F.lit(None).cast(f"struct<{_CONTAMINATION_SCHEMA}>")
    )
    for batch_idx, items in enumerate(
        _iter_benchmark_batches(benchmark, max_broadcast_bytes)
    ):
        get_index = cache_per_worker(
            documents.sparkSession, partial(BenchmarkWindowIndex, items, window_words)
        )
        scan_udf = make_batched_udf(
            lambda rows, get_index=get_index: _scan(rows, get_index()),
            _CONTAMINATION_SCHEMA,
        )
        annotated = (
            checkpoint_and_clean_shuffles(annotated) if batch_idx else annotated
        ).withColumn(result_col, scan_udf(F.struct("text", result_col)))
    return with_struct_fields(annotated, F.col(result_col)).drop(result_col)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **settings
) -> DataFrame:
    """Drop documents that contain a benchmark window, leaving the rest unchanged. See `find_contamination`."""
    return (
        _scan_for_contamination(documents, benchmark, settings)
        .filter("n_hit = 0")
        .select("document.*")
    )


def remove_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, **settings
) -> DataFrame:
    """Remove contaminated spans from `text`, preserving all rows, other columns and null texts."""
    clean_text = F.when(
        F.col("n_hit") > 0, _remove_spans(F.struct("text", "hit_spans"))
    ).otherwise(F.col("text"))
    annotated = _scan_for_contamination(documents, benchmark, settings)
    return annotated.select(
        F.col("document").withField("text", clean_text).alias("document")
    ).select("document.*")


def normalise_and_tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALISATION_TABLE).split()


class BenchmarkWindowIndex:
    """Index of benchmark windows: a hash bitmap for prefiltering, and a window-to-items map for exact matching."""

    def __init__(self, items: Iterable[tuple[str | None, bytes]], window_words: int):
        self.items_of = defaultdict(list)
        self.lengths = set()
        hashes = [np.empty(0, np.uint64)]
        for item_id, text in items:
            words = normalise_and_tokenize(text)
            if length := min(window_words, len(words)):
                self.lengths.add(length)
                hashes.append(SpanHasher(hash_words(words)).windows(length))
                for start in range(len(words) - length + 1):
                    self.items_of[b" ".join(words[start : start + length])].append(
                        item_id
                    )
        # Cap the load factor at 1/32 so that few false positives need verification.
        slot_bits = max(20, len(self.items_of).bit_length() + 5)
        self.shift = 64 - slot_bits
        self.marks = np.zeros(2**slot_bits, bool)
        self.marks[np.concatenate(hashes) >> self.shift] = True

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, int, bytes]]:
        """Yield the start, stop and text of every span of `words` that matches a benchmark window."""
        hasher = SpanHasher(hash_words(words))
        for length in self.lengths:
            slots = (hasher.windows(length) >> self.shift).view(np.int64)
            for start in np.flatnonzero(self.marks[slots]).tolist():
                if (
                    window := b" ".join(words[start : start + length])
                ) in self.items_of:
                    yield start, start + length, window


def _iter_benchmark_batches(
    benchmark: DataFrame, max_bytes: int
) -> Iterator[list[tuple[str | None, bytes]]]:
    """Collect benchmark items to the driver, yielding one size-bounded batch at a time."""
    items = benchmark.selectExpr(
        "cast(item_id AS string)", "cast(text AS binary)"
    ).filter("length(text) > 0")
    total_bytes = items.agg(F.sum(F.length("text"))).first()[0] or 0
    batches = [items]
    if total_bytes > max_bytes:
        with_offsets = running_totals(items, ["item_id"], {"end": F.length("text")})
        batch_indices = range(math.ceil(total_bytes / max_bytes))
        batches = [
            with_offsets.filter(f"(end - 1) DIV {max_bytes} = {batch_idx}")
            for batch_idx in batch_indices
        ]
    for batch in batches:
        yield [(item.item_id, bytes(item.text)) for item in batch.collect()]


def _scan(rows: pa.StructArray, index: BenchmarkWindowIndex) -> pa.StructArray:
    """Scan (text, previous result) rows for contamination, merging new matches with those from earlier passes."""
    results = []
    for text, previous in zip(to_utf8_bytes(rows.field(0)), rows.field(1).to_pylist()):
        words = normalise_and_tokenize(text)
        spans, item_ids = (
            (previous["hit_spans"], set(previous["item_ids"]))
            if previous
            else ([], set())
        )
        matched_windows = set()
        for start, stop, window in index.occurrences(words):
            spans.append([start, stop])
            matched_windows.add(window)
        item_ids.update(*(index.items_of[window] for window in matched_windows))
        if spans:
            spans = mask_to_spans(spans_to_mask(*zip(*spans), len(words))).tolist()
        results.append(
            (
                len(words),
                sum(stop - start for start, stop in spans),
                spans,
                sorted(item_ids - {None}),
            )
        )
    return pa.array(results, _CONTAMINATION_ARROW_TYPE)


def _scan_for_contamination(
    documents: DataFrame, benchmark: DataFrame, settings: dict
) -> DataFrame:
    """Run `find_contamination`, preserving each original row in a `document` struct column."""
    return find_contamination(
        documents.select("text", F.struct("*").alias("document")), benchmark, **settings
    )


def _remove_spans(text_and_spans: Column) -> Column:
    def remove_from_text(text: bytes, spans: list[list[int]]) -> bytes:
        words = list(_WORD_PATTERN.finditer(text)) if spans else []
        offsets = [
            0,
            *(
                pos
                for start, stop in spans
                for pos in (words[start].start(), words[stop - 1].end())
            ),
            None,
        ]
        return b"".join(
            text[start:stop] for start, stop in zip(offsets[::2], offsets[1::2])
        )

    def remove_from_batch(rows: pa.StructArray) -> pa.Array:
        return pa.array(
            map(
                remove_from_text,
                to_utf8_bytes(rows.field(0)),
                rows.field(1).to_pylist(),
            ),
            pa.binary(),
        )

    return make_batched_udf(remove_from_batch, "binary")(text_and_spans).cast("string")
