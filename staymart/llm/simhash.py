"""Near-duplicate detection using SimHash fingerprints and a binary trie self-join.

Only distinct fingerprints are joined, so exact duplicates add no join cost. Each rotation of the fingerprints has a
trie that allows no mismatches in its first block of bits (see `compute_error_budgets`). The subtries below that block
are therefore independent and are distributed across Spark tasks. Each task returns a spanning forest of its matches
rather than all pairs.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymart.llm.components import connected_components
from staymart.llm.documents import (
    DOCUMENT_KEY,
    get_corpus_sort_order,
    select_key_and_text,
    checkpoint_and_clean_shuffles,
)
from staymart.llm.hamming_trie import (
    FINGERPRINT_BITS,
    get_block_starts,
    compute_error_budgets,
    find_trie_components,
)
from staymart.llm.tasks import make_batched_udf, slice_batches, to_utf8_bytes

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    leaves_per_tile: int = 500_000,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance `max_distance`.

    Returns one row per document, with only `doc_id`, `text_hash`, `fingerprint` (64 bits as a bigint),
    `component_id` (the group's minimum id; null if it has none) and `is_first` (true for the group's representative
    document, including its duplicate rows). Use `select_and_deduplicate` to apply the result to the documents.
    Texts with no words have fingerprint zero, which is matched like any other value.
    """
    fingerprint = simhash(F.col("text"), shingle_words).alias("fingerprint")
    fingerprints = checkpoint_and_clean_shuffles(
        select_key_and_text(documents).select(*DOCUMENT_KEY, fingerprint)
    )
    components = connected_components(
        find_hamming_edges(fingerprints, max_distance, leaves_per_tile)
    )
    members = fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = checkpoint_and_clean_shuffles(
        members.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    representatives = checkpoint_and_clean_shuffles(
        members.groupBy("component").agg(
            F.min(F.struct(*get_corpus_sort_order())).alias("first")
        )
    )
    return members.join(representatives, "component").select(
        *DOCUMENT_KEY,
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        (F.struct(*get_corpus_sort_order()) == F.col("first")).alias("is_first"),
    )


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute the SimHash fingerprint: the bits set in more than half of the XXH64 hashes of a text's word shingles.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than `shingle_words` is a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def compute_fingerprint(content: bytes) -> int:
        words = content.lower().split()
        shingles = zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        )
        bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
        num_shingles = 0
        while hashes := [
            xxhash.xxh64_digest(b" ".join(shingle), _SEED)
            for shingle in islice(shingles, _SHINGLE_BATCH_SIZE)
        ]:
            bit_counts += (
                np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8))
                .reshape(-1, FINGERPRINT_BITS)
                .sum(0, np.uint16)
            )
            num_shingles += len(hashes)
        return int.from_bytes(
            np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
        )

    return make_batched_udf(
        lambda texts: pa.array(
            map(compute_fingerprint, to_utf8_bytes(texts)), pa.int64()
        ),
        "bigint",
    )(text)


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, leaves_per_tile: int = 500_000
) -> DataFrame:
    """Return edges (`a`, `b`) between values of `fingerprint`.

    The edges give the same connected components as linking every pair within Hamming distance `max_distance`.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}")

    def join_subtries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "paths", leaves_per_tile):
            rotations = batch["rotation"].to_numpy()
            for rotation in np.unique(rotations).tolist():
                leaves = np.unique(
                    batch["paths"]
                    .filter(rotations == rotation)
                    .flatten()
                    .to_numpy()
                    .view(np.uint64)
                )
                component_roots = find_trie_components(
                    leaves, compute_error_budgets(max_distance, rotation)
                )
                unrotated = (
                    leaves >> rotation | leaves << -rotation % FINGERPRINT_BITS
                ).view(np.int64)
                non_root_mask = component_roots != np.arange(len(component_roots))
                yield pa.record_batch(
                    {
                        "a": unrotated[non_root_mask],
                        "b": unrotated[component_roots[non_root_mask]],
                    }
                )

    tiles = _build_subtrie_tiles(
        fingerprints.select("fingerprint").distinct(), max_distance, leaves_per_tile
    )
    # A retried task may produce a different spanning forest. Checkpoint so a shuffle cannot mix output from two attempts.
    return checkpoint_and_clean_shuffles(
        tiles.mapInArrow(join_subtries, "a bigint, b bigint")
    )


def _build_subtrie_tiles(
    distinct_fingerprints: DataFrame, max_distance: int, leaves_per_tile: int
) -> DataFrame:
    """Group the `paths` (rotated fingerprints) that must be compared, per `rotation`.

    A subtrie with more than `leaves_per_tile` leaves is salted into tiles of about that size, compared pairwise.
    """
    leaves = (
        distinct_fingerprints.withColumn(
            "rotation", F.explode(F.lit(get_block_starts(max_distance)))
        )
        .selectExpr(
            "rotation",
            "shiftleft(fingerprint, rotation) | shiftrightunsigned(fingerprint, -rotation) AS path",
        )
        .withColumn(
            "root",
            F.shiftrightunsigned(
                "path", FINGERPRINT_BITS - FINGERPRINT_BITS // (max_distance + 1)
            ),
        )
    )
    tile_counts = leaves.groupBy("rotation", "root").agg(
        F.ceil(F.count("*") / leaves_per_tile).alias("tiles")
    )
    tile = F.pmod(F.xxhash64("path"), "tiles")
    other_tile = F.col("other")
    return (
        leaves.join(
            checkpoint_and_clean_shuffles(tile_counts.filter("tiles > 1")),
            ["rotation", "root"],
            "left",
        )
        .fillna(1, ["tiles"])
        .withColumn("other", F.explode(F.expr("sequence(0L, tiles - 1)")))
        .groupBy(
            "rotation", "root", F.least(tile, other_tile), F.greatest(tile, other_tile)
        )
        .agg(F.collect_list("path").alias("paths"))
        .filter(F.size("paths") > 1)
        .select("rotation", "paths")
    )
