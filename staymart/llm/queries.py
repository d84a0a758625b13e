"""Run the corpus operators on a folder of tables with production parameters, replacing long outputs with digests."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.errors import MissingInputError
from staymart.llm.bpe import BpeTokenizer
from staymart.llm.chat import build_prefix_examples, parse_examples
from staymart.llm.chunks import get_tokenizer_path
from staymart.llm.cross_entropy import cross_entropy_difference
from staymart.llm.decontamination import find_contamination
from staymart.llm.digest_index import DigestIndex
from staymart.llm.documents import with_struct_fields
from staymart.llm.lines import remove_repeated_lines
from staymart.llm.lookups import materialize_lookup
from staymart.llm.simhash import find_near_duplicate_groups
from staymart.llm.substrings import remove_repeated_spans
from staymart.llm.tasks import make_batched_udf, to_utf8_bytes, get_value_sizes
from staymart.llm.token_files import read_token_files, write_token_files
from staymart.llm.toxicity import ToxicityModel, fit_toxicity
from staymart.sources.scratch import ScratchFolder
from staymart.sources.tables import find_table

TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    table = find_table(spark, folder, name)
    if table is None:
        raise MissingInputError(f"tables missing from {folder}", [name])
    return table


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash over 4-word shingles and its near-duplicate group (Hamming distance <= 4)."""
    groups = find_near_duplicate_groups(
        read_table(spark, folder, "documents"), shingle_words=4, max_distance=4
    )
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 35-word spans and return each document's word counts and a digest of its remaining text."""
    deduplicated = remove_repeated_spans(
        read_table(spark, folder, "documents"), window_words=35
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, supporting evidence, and whether its label was held out of training."""
    documents = read_table(spark, folder, "documents")
    scored = fit_on_train_split(documents, read_table(spark, folder, "labels")).score(
        documents
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted,
        "terms",
        "neighbours",
    )


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarize the matching benchmark items."""
    documents, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark, window_words=10).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return encode_with_digests(read_table(spark, folder, "documents")).drop("token_ids")


def lm_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score documents by bigram cross-entropy difference, using those labelled high quality as the target corpus."""
    high_quality = (
        read_table(spark, folder, "labels")
        .filter("quality = 1")
        .select("doc_id", F.lit(True).alias("is_good"))
    )
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    labelled = documents.join(
        materialize_lookup(high_quality.distinct()), "doc_id", "left"
    )
    return cross_entropy_difference(labelled, in_target=F.col("is_good"), order=2)


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that are within 2 edits of an earlier line in the corpus."""
    deduplicated = remove_repeated_lines(
        read_table(spark, folder, "documents"), max_edits=2
    )
    return deduplicated.select("doc_id", "n_lines", "n_removed", "n_near", "kept_text")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as binary token files and read back each document's offset, length and checksum."""
    output_path = f"{ScratchFolder(spark)}/tokens"
    write_token_files(
        read_table(spark, folder, "documents"),
        output_path,
        get_tokenizer_path(TOKENIZER),
        EOS_TOKEN_ID,
    )
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", F.crc32("id_bytes").alias("ids_crc32")
    )


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the corpus as the first batch of a new digest index, and report which documents are kept."""
    index = DigestIndex(spark, ScratchFolder(spark).path)
    return index.deduplicate(
        read_table(spark, folder, "documents"), batch="documents"
    ).drop("text_hash")


def is_held_out() -> Column:
    """Return true for the 25% of ids whose labels are held out to evaluate the toxicity model."""
    return F.expr("crc32(string(doc_id)) % 4 <=> 2")


def fit_on_train_split(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    return fit_toxicity(documents, labels.filter(~is_held_out()))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations as prefix examples and compute digests of their turns and the text used in the loss."""

    def format_turn(turn: Column) -> Column:
        return F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))

    return parse_examples(build_prefix_examples(conversations)).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", format_turn), ""), 256).alias(
            "turns_sha256"
        ),
        F.length("trained_text").cast("bigint").alias("loss_chars"),
        F.sha2("trained_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def encode_with_digests(documents: DataFrame) -> DataFrame:
    """Return `doc_id`, `token_ids`, `n_tokens`, and the SHA-256 of the ids (little-endian uint32) and decoded text."""
    tokenizer = BpeTokenizer(documents.sparkSession, get_tokenizer_path(TOKENIZER))

    def compute_digests(token_ids: pa.ListArray) -> pa.StructArray:
        fields = {
            "token_ids": token_ids,
            "n_tokens": get_value_sizes(token_ids).astype("int64"),
            "ids_sha256": [
                hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                for ids in token_ids
            ],
            "decoded_sha256": [
                hashlib.sha256(text).hexdigest()
                for text in to_utf8_bytes(tokenizer.codec().decode(token_ids))
            ],
        }
        return pa.record_batch(fields).to_struct_array()

    digest_udf = make_batched_udf(
        compute_digests,
        "token_ids array<int>, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    )
    return with_struct_fields(
        documents.select("doc_id", "text"), digest_udf(tokenizer.encode("text"))
    ).drop("text")
