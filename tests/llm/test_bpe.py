"""Test BPE encoding and decoding against the `tokenizers` library."""

import hashlib
import json
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from staymart.llm.bpe import BpeTokenizer, BpeCodec
from staymart.llm.chunks import (
    ChunkEncoder,
    read_tokenizer_definition,
    get_tokenizer_path,
)
from staymart.llm.queries import TOKENIZER, bpe_round_trip, read_table
from staymart.llm.token_files import library_encoder
from tests.llm.corpus import row_multiset, documents, edge_case_documents

TOKENIZERS = [TOKENIZER, "byte_bpe_50k.json"]
EDGE_CASE_FRAGMENTS = [
    *"aeht'sdlm. \n\t\u00a0\u2003\x85\x1c1!<>|/wİΣß\u0301😀",
    "  ",
    "aaa",
]
EDGE_CASE_FRAGMENTS += ["</w>", "<|endoftext|>", "<|startoftext|>"]
TEXTS = st.lists(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=30
    ).map("".join),
    max_size=5,
)


@cache
def both(name: str) -> tuple[BpeCodec, Tokenizer, ChunkEncoder]:
    definition = read_tokenizer_definition(get_tokenizer_path(name))
    return (
        BpeCodec(definition),
        Tokenizer.from_str(definition),
        library_encoder(definition),
    )


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return both(name)[1].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(deadline=None, database=None, max_examples=300)
@given(texts=TEXTS)
def test_encode_and_decode_match_reference_for_arbitrary_text(name, texts):
    codec, reference, chunk_encoder = both(name)
    ids = codec.encode(pa.array(texts, pa.string()))
    expected = [reference_token_ids(name, text) for text in texts]
    assert (
        ids.to_pylist()
        == chunk_encoder(pa.array(texts, pa.string())).to_pylist()
        == expected
    )
    assert codec.decode(ids).to_pylist() == [
        reference.decode(token_ids, skip_special_tokens=False) for token_ids in expected
    ]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_decode_matches_reference_for_arbitrary_ids(name):
    codec, reference, _ = both(name)
    ids = np.random.default_rng(0).integers(0, [300, 60_000] * 200).tolist()
    decoded = codec.decode(
        pa.array([ids, None, [], [None, -1]], pa.list_(pa.int32()))
    ).to_pylist()
    assert decoded == [reference.decode(ids, skip_special_tokens=False), "", "", ""]


def test_forced_cuts_match_byte_pairs_absent_from_all_tokens():
    codec, reference, _ = both(TOKENIZER)
    tokens = [
        token.removesuffix("</w>")
        for token in reference.get_vocab(with_added_tokens=False)
    ]
    vocab_byte_pairs = {pair for token in tokens for pair in zip(token, token[1:])}
    word = "theqxjzvqing#~a"
    cuts = codec.merges.forced_cuts(np.array(list(map(ord, word)))).tolist()
    assert cuts == [pair not in vocab_byte_pairs for pair in zip(word, word[1:])] + [
        True
    ]
    assert 1 < sum(cuts) < len(word)


def test_full_cache_does_not_change_results():
    definition = json.loads(read_tokenizer_definition(get_tokenizer_path(TOKENIZER)))
    encoder = ChunkEncoder(
        definition,
        lambda chunks: [np.int32(len(chunk)).tobytes() for chunk in chunks],
        300,
    )
    assert encoder(pa.array(["a bb a"])).to_pylist() == [[1, 2, 1]]
    assert encoder(pa.array(["ccc a", None, "dddd bb"])).to_pylist() == [
        [3, 1],
        [],
        [4, 2],
    ]
    assert encoder.known.keys() == {b"a", b"bb"}


@pytest.mark.parametrize("name", TOKENIZERS)
def test_handles_edge_case_documents(spark, name):
    bpe = BpeTokenizer(spark, get_tokenizer_path(name))
    encoded_df = documents(spark, edge_case_documents(), "ids").withColumn(
        "ids", bpe.encode("text")
    )
    rows = encoded_df.withColumn("decoded", bpe.decode("ids")).collect()
    assert len(rows) == len(edge_case_documents())
    for row in rows:
        assert row.ids == reference_token_ids(name, row.text)
        assert row.decoded == both(name)[1].decode(row.ids, skip_special_tokens=False)
    assert documents(spark, []).select(bpe.decode(bpe.encode("text"))).collect() == []


def test_rejects_tokenizer_with_dropout(spark, tmp_path):
    definition = json.loads(read_tokenizer_definition(get_tokenizer_path(TOKENIZER)))
    definition["model"]["dropout"] = 0.1
    (tmp_path / "tokenizer.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="plain merges"):
        BpeTokenizer(spark, str(tmp_path / "tokenizer.json"))


def test_query_matches_reference_on_realistic_documents(spark, data_dir):
    expected = Counter()
    for row in read_table(spark, data_dir, "documents").collect():
        ids = reference_token_ids(TOKENIZER, row.text)
        payloads = (
            np.array(ids, "<u4").tobytes(),
            both(TOKENIZER)[1].decode(ids, skip_special_tokens=False).encode(),
        )
        expected[
            row.doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        ] += 1
    assert (
        row_multiset(
            bpe_round_trip(spark, data_dir),
            "doc_id",
            "n_tokens",
            "ids_sha256",
            "decoded_sha256",
        )
        == expected
    )
