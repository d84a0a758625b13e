"""Byte-level BPE encoding and decoding as column functions, for tokenizers in the `tokenizers` JSON format.

The library handles Unicode normalization and pre-tokenization. This module implements merging and decoding.
"""

import json
import re
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from staymart.llm.chunks import (
    ID_TYPE,
    ChunkEncoder,
    make_plain_word_predicate,
    read_tokenizer_definition,
    get_component_steps,
)
from staymart.llm.merges import MergeTable, build_byte_symbols
from staymart.llm.tasks import (
    to_list_array,
    make_batched_udf,
    cache_per_worker,
    get_value_sizes,
)


class BpeTokenizer:
    """BPE tokenizer loaded from `path` that matches the output of the `tokenizers` library. Requires no shuffle."""

    def __init__(self, spark: SparkSession, path: str):
        definition = read_tokenizer_definition(path)
        _validate_tokenizer(json.loads(definition))
        self.codec: Callable[[], BpeCodec] = cache_per_worker(
            spark, partial(BpeCodec, definition)
        )

    def encode(self, text: Column | str) -> Column:
        """Encode each full text as an `array<int>` of token IDs. Null or empty text yields an empty array.

        Special tokens are not added, but any that appear in the text are encoded to their IDs.
        """
        return make_batched_udf(lambda texts: self.codec().encode(texts), "array<int>")(
            text
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token IDs, keeping special tokens and skipping null or unknown IDs. A null array yields empty text."""
        return make_batched_udf(
            lambda id_lists: self.codec().decode(id_lists), "string"
        )(ids)


class BpeCodec:
    """Worker-side BPE encoder and decoder for Arrow arrays."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self.merges = MergeTable(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )
        preprocessor = Tokenizer.from_str(
            json.dumps(config | {"model": model | {"vocab": {}, "merges": []}})
        )
        self.normalize = (
            preprocessor.normalizer.normalize_str if config["normalizer"] else str
        )
        self.find_words = preprocessor.pre_tokenizer.pre_tokenize_str
        self.is_plain_word = make_plain_word_predicate(config)
        self.added_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self.added_ids, key=len, reverse=True)
        self.added_token = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self.encode = ChunkEncoder(config, self._encode_chunks)

        # A byte-level decoder maps tokens back to bytes; without one, the literal tokens are joined with spaces.
        symbol_to_byte = (
            {symbol: bytes([byte]) for byte, symbol in enumerate(build_byte_symbols())}
            if config["decoder"]
            else {}
        )
        self.separator = b"" if config["decoder"] else b" "
        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | self.added_ids).items()
        }
        token_bytes = [None] * (max(id_to_token) + 1)
        for token_id, token in id_to_token.items():
            is_byte_level = all(symbol in symbol_to_byte for symbol in token)
            token_bytes[token_id] = (
                b"".join(map(symbol_to_byte.get, token))
                if is_byte_level
                else token.encode()
            )
        self.spellings = pa.array(token_bytes, pa.binary())

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self.spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.spellings)))
        )
        lengths = get_value_sizes(id_lists)
        if tokens.null_count:
            row_indices = np.repeat(np.arange(len(id_lists)), lengths)[
                tokens.is_valid()
            ]
            tokens = tokens.drop_null()
            lengths = np.bincount(row_indices, minlength=len(id_lists))
        joined = pc.binary_join(to_list_array(tokens, lengths), self.separator)
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        words = []
        added_positions = []
        added_ids = []
        chunk_ends = [(0, 0)]
        for chunk in chunks:
            for i, part in enumerate(self.added_token.split(chunk)):
                if i % 2:
                    added_positions.append(len(words))
                    added_ids.append(self.added_ids[part])
                elif self.is_plain_word(part):
                    words.append(part)
                elif part:
                    words += [
                        word
                        for word, _ in self.find_words(self.normalize(part))
                        if word
                    ]
            chunk_ends.append((len(words), len(added_ids)))
        ids, offsets = self.merges.encode(words)
        packed = (
            np.insert(ids, offsets[added_positions], added_ids)
            .astype(ID_TYPE)
            .tobytes()
        )
        word_counts, added_counts = np.array(chunk_ends).T
        byte_offsets = (
            (offsets[word_counts] + added_counts) * ID_TYPE.itemsize
        ).tolist()
        return [
            packed[start:stop] for start, stop in zip(byte_offsets, byte_offsets[1:])
        ]


def _validate_tokenizer(config: dict) -> None:
    model = config["model"]
    unsupported_flags = [
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if config["normalizer"] else []),
    ]
    requirements = {
        "a BPE model": model.get("type") == "BPE",
        "plain merges": not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ),
        "a byte-level pre-tokenizer": any(
            step["type"] == "ByteLevel"
            for step in get_component_steps(config["pre_tokenizer"])
        ),
        "a byte-level decoder or none": not config["decoder"]
        or config["decoder"]["type"] == "ByteLevel",
        "literal added tokens": not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        ),
    }
    if unmet := [name for name, is_met in requirements.items() if not is_met]:
        raise ValueError(f"the tokenizer must have {' and '.join(unmet)}")
