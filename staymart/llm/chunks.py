"""Chunked tokenization with caching, so each worker encodes a frequent word only once.

A chunk is a substring whose encoding does not depend on the surrounding text.
"""

import json
import os
import re
from collections.abc import Callable
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staymart.llm.tasks import (
    to_list_array,
    lengths_to_offsets,
    to_utf8_bytes,
    get_value_sizes,
)

ID_TYPE = np.dtype("<i4")

# Pre-tokenization regex used by tokenizers that discard whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_BEFORE_WHITESPACE = re.compile(rb"(?<=[!-~])(?=\s)")
_CHUNKS_PER_CALL = 2**13
_ENTRY_BYTES = 128


def get_tokenizer_path(name: str) -> str:
    """Return the path to `name` in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_tokenizer_definition(path: str) -> str:
    """Read a tokenizer's JSON definition with truncation and padding disabled. Executors do not need the file."""
    return json.dumps(
        json.loads(Path(path).read_bytes()) | {"truncation": None, "padding": None}
    )


def get_component_steps(component: dict | None) -> list[dict]:
    """Return the steps of a normalizer or pre-tokenizer, which may be None, a single step or a sequence."""
    if component is None:
        return []
    return component.get("normalizers", component.get("pretokenizers", [component]))


def make_chunk_splitter(config: dict) -> Callable[[pa.Array], pa.ListArray]:
    """Return a function that splits texts into chunks. Unrecognized tokenizers fall back to one chunk per text."""
    if _splits_into_words(config):
        return pc.ascii_split_whitespace
    keeps_whitespace = _get_byte_level_settings(
        get_component_steps(config["pre_tokenizer"])
    ) == [("ByteLevel", True, False)]
    can_split = (
        keeps_whitespace
        and not config["normalizer"]
        and _has_plain_added_tokens(config)
    )
    split = _BEFORE_WHITESPACE.split if can_split else lambda text: [text]
    return lambda texts: pa.array(
        map(split, to_utf8_bytes(texts)), pa.list_(pa.binary())
    )


def make_plain_word_predicate(config: dict) -> Callable[[str], object]:
    """Return a predicate for single-word chunks that normalization and pre-tokenization leave unchanged."""
    return re.compile("[a-z]+" if _splits_into_words(config) else "(?!)").fullmatch


class ChunkEncoder:
    """Encodes texts using a function that maps chunks to token IDs, packed as `ID_TYPE` bytes.

    Caches the first chunks seen, which include all frequent ones, up to roughly `max_cache_bytes`.
    """

    def __init__(
        self,
        config: dict,
        encode: Callable[[list[str]], list[bytes]],
        max_cache_bytes: int = 2**27,
    ):
        self.split = make_chunk_splitter(config)
        self.encode_chunks = encode
        self.room = max_cache_bytes
        self.known: dict[bytes, bytes] = {}

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        chunked = self.split(texts)
        chunks = chunked.flatten().cast(pa.binary()).dictionary_encode()
        encoded = self._encoded(
            chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        lengths = (
            np.fromiter(map(len, encoded), np.int64, len(encoded)) // ID_TYPE.itemsize
        )
        ids = to_list_array(np.frombuffer(b"".join(encoded), ID_TYPE), lengths).take(
            chunks.indices
        )
        return pa.ListArray.from_arrays(
            ids.offsets.take(lengths_to_offsets(get_value_sizes(chunked))), ids.values
        )

    def _encoded(self, unique_chunks: list[bytes]) -> list[bytes]:
        encoded = list(map(self.known.get, unique_chunks))
        for cache_misses in batched(
            [i for i, ids in enumerate(encoded) if ids is None], _CHUNKS_PER_CALL
        ):
            new_encodings = self.encode_chunks(
                [unique_chunks[i].decode(errors="replace") for i in cache_misses]
            )
            for i, ids in zip(cache_misses, new_encodings):
                encoded[i] = ids
                if (
                    entry_size := _ENTRY_BYTES + len(unique_chunks[i]) + len(ids)
                ) <= self.room:
                    self.known[unique_chunks[i]] = ids
                    self.room -= entry_size
        return encoded


def _splits_into_words(config: dict) -> bool:
    """Return whether the tokenizer discards whitespace and encodes each whitespace-delimited chunk independently."""
    pre_tokenizers = get_component_steps(config["pre_tokenizer"])
    return (
        pre_tokenizers[:1] == [_WORD_SPLIT]
        and _get_byte_level_settings(pre_tokenizers[1:])
        == [("ByteLevel", False, False)]
        and all(
            step in _LOCAL_NORMALIZERS
            for step in get_component_steps(config["normalizer"])
        )
        and _has_plain_added_tokens(config)
    )


def _get_byte_level_settings(steps: list[dict]) -> list[tuple]:
    return [
        (step["type"], step.get("use_regex", True), step.get("add_prefix_space"))
        for step in steps
    ]


def _has_plain_added_tokens(config: dict) -> bool:
    """Return True if no added token contains or strips whitespace, or could match inside a word."""
    tokens = config["added_tokens"]
    return not any(
        token["lstrip"] or token["rstrip"] or re.search(r"\s|^\w+$", token["content"])
        for token in tokens
    )
