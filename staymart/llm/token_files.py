"""Read and write a tokenized corpus as binary files of patched frame-of-reference (PFOR) blocks, sorted by doc id.

The output directory contains `shards/` and `manifest.json`, which is written last. Documents are range-partitioned
and sorted by id, and each partition is written as a sequence of shard files with this layout:

    header      `HEADER_DTYPE`
    documents   one `DOCUMENT_DTYPE` record per document
    token ids   concatenated across these documents and encoded with `pfor.pack`
    `END_MARK`

A shard's `start` is its token offset within its partition. The manifest stores the token count of each partition, so
a reader can compute every document's global offset without a shuffle.
"""

import json
from array import array
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staymart.errors import MissingInputError, WarehouseError
from staymart.llm import pfor
from staymart.llm.chunks import (
    ChunkEncoder,
    make_plain_word_predicate,
    read_tokenizer_definition,
)
from staymart.llm.documents import get_corpus_sort_order, select_key_and_text
from staymart.llm.tasks import (
    lengths_to_offsets,
    cache_per_worker,
    slice_batches,
    get_value_sizes,
)
from staymart.sources.files import Location

MAGIC, END_MARK = b"PFORIDS1", b"PFOREND1"
HEADER_DTYPE = np.dtype(
    [
        ("magic", "S8"),
        ("range", "<u4"),
        ("documents", "<u4"),
        ("start", "<i8"),
        ("tokens", "<i8"),
    ]
)
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("lacks_id", "?"), ("tokens", "<u4")])


def write_token_files(
    documents: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    percentile: float = 90,
    shard_tokens: int = 2**21,
) -> dict:
    """Tokenize each text with the `tokenizers` library, append `end_id`, write the shards and return the manifest.

    `output_dir` must not exist. Documents are sorted by ascending id, nulls last, with ties broken by text hash.
    All rows are written, including duplicates; other columns are dropped. A null or empty text is encoded as just
    `end_id`. A shard is closed once it reaches `shard_tokens` tokens, but documents are never split across shards.
    Empty input produces a manifest with no shards.
    """
    spark = documents.sparkSession
    if not 0 <= percentile <= 100 or not 0 <= end_id < 2**31:
        raise ValueError(
            "the percentile must be from 0 to 100, and the end id a 32-bit integer that is not negative"
        )
    if Location(spark, output_dir).exists():
        raise FileExistsError(output_dir)
    get_encoder = cache_per_worker(
        spark, partial(library_encoder, read_tokenizer_definition(tokenizer_path))
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", shard_tokens):
            yield batch.drop_columns("text").append_column(
                "ids", get_encoder()(batch["text"])
            )

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for batch in _coalesce_batches(encode_batches(batches), shard_tokens):
            content = _serialize_shard(batch, token_offset, end_id, percentile)
            token_offset += Shard(content).header["tokens"]
            yield pa.record_batch({"content": [content]})

    shards = (
        select_key_and_text(documents)
        .withColumn("origin", F.spark_partition_id())
        .repartitionByRange(*get_corpus_sort_order(), "origin")
        .sortWithinPartitions(*get_corpus_sort_order())
        .select("doc_id", "text", F.spark_partition_id().alias("range"))
        .mapInArrow(serialize_partition, "content binary")
    )
    # The text writer copies bytes verbatim. With one row per file, it produces raw binary files on any file system
    # Spark supports and commits only one attempt per task.
    writer = shards.select(F.col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(f"{output_dir}/shards", compression="none", lineSep=END_MARK.decode())
    manifest = _collect_shard_stats(spark, output_dir) | {"end_id": end_id}
    (Location(spark, output_dir) / "manifest.json").write_text(json.dumps(manifest))
    return manifest


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each stored document's `doc_id`, `start` (global token offset), `n_tokens` and `id_bytes`.

    `id_bytes` holds the token ids, including the end id, as little-endian 32-bit integers. Raises an error if the
    write did not complete or a shard is missing.
    """
    manifest_location = Location(spark, input_dir) / "manifest.json"
    if not manifest_location.exists():
        raise MissingInputError("token files were never completed", [input_dir])
    manifest = json.loads(manifest_location.read_text())
    shard_files = _read_shard_files(spark, input_dir)
    if (num_shards := shard_files.count()) != manifest["shards"]:
        raise WarehouseError(
            f"{input_dir} has {num_shards} shards instead of {manifest['shards']}"
        )
    partition_offsets = lengths_to_offsets(manifest["range_tokens"])

    def decode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _parse_shards(batches):
            buffers = [
                None,
                pa.py_buffer((4 * shard.offsets).astype(np.int32)),
                pa.py_buffer(shard.ids()),
            ]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        shard.documents["doc_id"].copy(),
                        mask=shard.documents["lacks_id"].copy(),
                    ),
                    "start": partition_offsets[shard.header["range"]]
                    + shard.header["start"]
                    + shard.offsets[:-1],
                    "n_tokens": np.diff(shard.offsets),
                    "id_bytes": pa.Array.from_buffers(
                        pa.binary(), len(shard.documents), buffers
                    ),
                }
            )

    return shard_files.mapInArrow(
        decode_shards, "doc_id bigint, start bigint, n_tokens bigint, id_bytes binary"
    )


class Shard:
    """A parsed shard file. Does not require Spark, so a training loop can read documents from a memory-mapped file."""

    def __init__(self, content: bytes | memoryview):
        content = memoryview(content).cast("B")
        if content[: len(MAGIC)] != MAGIC:
            raise ValueError("not a shard of token ids")
        self.header = np.frombuffer(content, HEADER_DTYPE, 1)[0]
        self.documents = np.frombuffer(
            content, DOCUMENT_DTYPE, self.header["documents"], HEADER_DTYPE.itemsize
        )
        self.offsets = lengths_to_offsets(self.documents["tokens"])
        self.packed = content[HEADER_DTYPE.itemsize + self.documents.nbytes :]

    def ids(self, doc_index: int | None = None) -> np.ndarray:
        """Return the token ids of the document at `doc_index` in the shard, or of all documents if omitted."""
        start, stop = self.offsets[
            [0, -1] if doc_index is None else [doc_index, doc_index + 1]
        ].tolist()
        return pfor.unpack(self.packed, start, stop)


def library_encoder(definition: str) -> ChunkEncoder:
    """Create an encoder backed by the `tokenizers` library that adds no special tokens."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer_config = json.loads(definition)
    is_plain_word = make_plain_word_predicate(tokenizer_config)
    tokenize_word = tokenizer.model.tokenize

    def encode_chunk(chunk: str) -> list[int]:
        if is_plain_word(chunk):
            return [token.id for token in tokenize_word(chunk)]
        return tokenizer.encode(chunk, add_special_tokens=False).ids

    # Encode chunks one at a time to use a single core per task; the library's batch API spawns threads on all cores.
    return ChunkEncoder(
        tokenizer_config,
        lambda chunks: [array("i", encode_chunk(chunk)).tobytes() for chunk in chunks],
    )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they contain at least `target_tokens` tokens."""
    buffered_batches, buffered_tokens = [], 0
    for batch in batches:
        buffered_batches.append(batch)
        buffered_tokens += len(batch) + len(batch["ids"].flatten())
        if buffered_tokens >= target_tokens:
            yield pa.concat_batches(buffered_batches)
            buffered_batches, buffered_tokens = [], 0
    if buffered_batches:
        yield pa.concat_batches(buffered_batches)


def _serialize_shard(
    batch: pa.RecordBatch, token_offset: int, end_id: int, percentile: float
) -> bytes:
    lengths = get_value_sizes(batch["ids"])
    token_ids = np.insert(batch["ids"].flatten().to_numpy(), np.cumsum(lengths), end_id)
    documents = np.zeros(len(batch), DOCUMENT_DTYPE)
    documents["doc_id"], documents["lacks_id"] = (
        batch["doc_id"].fill_null(0),
        batch["doc_id"].is_null(),
    )
    documents["tokens"] = lengths + 1
    header = np.array(
        (MAGIC, batch["range"][0].as_py(), len(batch), token_offset, len(token_ids)),
        HEADER_DTYPE,
    )
    return header.tobytes() + documents.tobytes() + pfor.pack(token_ids, percentile)


def _read_shard_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .load(f"{base_dir}/shards")
        .filter("length > 0")
        .select("content")
    )


def _parse_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    for batch in batches:
        for file in batch["content"]:
            content = file.as_py()
            if not content.endswith(END_MARK):
                raise ValueError("a shard of token ids is cut short")
            yield Shard(content)


def _collect_shard_stats(spark: SparkSession, base_dir: str) -> dict:
    """Aggregate shard, document and token counts from the committed files. Collects one row per range partition."""

    def read_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _parse_shards(batches):
            yield pa.record_batch(
                {
                    name: [int(shard.header[name])]
                    for name in ("range", "documents", "tokens")
                }
            )

    partition_stats = (
        _read_shard_files(spark, base_dir)
        .mapInArrow(read_headers, "range bigint, documents bigint, tokens bigint")
        .groupBy("range")
        .agg(
            F.count("*").alias("shards"),
            F.sum("documents").alias("documents"),
            F.sum("tokens").alias("tokens"),
        )
        .collect()
    )
    token_counts = {row.range: row.tokens for row in partition_stats}
    return {
        "shards": sum(row.shards for row in partition_stats),
        "documents": sum(row.documents for row in partition_stats),
        "range_tokens": [
            token_counts.get(partition_id, 0)
            for partition_id in range(max(token_counts, default=-1) + 1)
        ],
    }
