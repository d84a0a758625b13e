"""Corpus preprocessing pipeline: toxicity filtering, exact and near deduplication, decontamination and tokenization.

Each stage takes the SparkSession, the previous stage's output and the input table directory. Every stage except the
last filters rows without modifying them. Null text is treated as empty, so at most one empty document is retained.
All stages accept empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from staymart.llm.decontamination import drop_contaminated
from staymart.llm.digest_index import DigestIndex
from staymart.llm.documents import select_and_deduplicate, checkpoint_and_clean_shuffles
from staymart.llm.queries import (
    TOXICITY_THRESHOLD,
    encode_with_digests,
    fit_on_train_split,
    read_table,
)
from staymart.llm.simhash import find_near_duplicate_groups
from staymart.sources.scratch import ScratchFolder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the `labels` table."""
    return fit_on_train_split(docs, read_table(spark, sf_dir, "labels")).drop_toxic(
        docs, TOXICITY_THRESHOLD
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences."""
    dedup_results = DigestIndex(spark, ScratchFolder(spark).path).deduplicate(
        docs, batch="documents"
    )
    return select_and_deduplicate(docs, dedup_results.filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the document with the smallest id in each group."""
    return select_and_deduplicate(
        docs,
        find_near_duplicate_groups(docs, shingle_words=4, max_distance=4).filter(
            "is_first"
        ),
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a 10-word n-gram with the `benchmark` table."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window_words=10
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids, with digests of the ids and of the decoded text."""
    return encode_with_digests(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_and_clean_shuffles(stage(spark, docs, sf_dir))
    return docs
