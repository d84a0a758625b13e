"""Round-trip tests for patched frame-of-reference (PFOR) blocks and token files."""

import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from staymart.errors import MissingInputError, WarehouseError
from staymart.llm import pfor
from staymart.llm.chunks import get_tokenizer_path
from staymart.llm.queries import TOKENIZER, read_table, token_files
from staymart.llm.token_files import (
    END_MARK,
    Shard,
    read_token_files,
    write_token_files,
)
from tests.llm.corpus import row_multiset, documents, edge_case_documents, random_text


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER))
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    ).tobytes()


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.integers(0, 700),
    st.integers(0, 32),
    st.integers(0, 32),
    st.sampled_from([0, 50, 90, 100]),
    st.data(),
)
def test_pfor_round_trips_any_slice(
    count, typical_bits, outlier_bits, percentile, data
):
    rng = np.random.default_rng(count)
    values = rng.integers(
        0, 2 ** np.where(rng.random(count) < 0.08, outlier_bits, typical_bits)
    )
    packed = pfor.pack(values, percentile)
    start = data.draw(st.integers(0, count))
    stop = data.draw(st.integers(start, count))
    assert pfor.unpack(packed, 0, count).tolist() == values.tolist()
    assert pfor.unpack(packed, start, stop).tolist() == values[start:stop].tolist()


def test_pfor_block_bit_width_excludes_outliers():
    values = 1_000_000 + np.arange(pfor.BLOCK) % 8
    values[[5, 77]] += 2000
    packed = pfor.pack(values)
    (entry,) = np.frombuffer(packed, pfor.DIRECTORY_ENTRY, 1)
    assert entry.tolist() == (11, 1_000_000, 3, 2, 2)
    assert len(packed) == 11 + 3 * pfor.BLOCK // 8 + 2 * 2 and list(packed[-4:]) == [
        5,
        250,
        77,
        250,
    ]


def test_edge_case_documents_round_trip_in_order_across_shards(
    spark, tmp_path, encode, as_on_a_cluster
):
    rows = edge_case_documents() + [
        (doc_id, random_text(doc_id, 80)) for doc_id in range(60)
    ]
    output_dir = str(tmp_path / "tokens")
    docs_df = documents(spark, rows, "range", "origin", "ids")
    manifest = write_token_files(
        docs_df, output_dir, get_tokenizer_path(TOKENIZER), end_id=1, shard_tokens=1000
    )
    actual = read_token_files(spark, output_dir).orderBy("start").collect()
    assert Counter((row.doc_id, bytes(row.id_bytes)) for row in actual) == Counter(
        (i, encode(text)) for i, text in rows
    )
    assert [row.doc_id for row in actual] == sorted(
        doc_id for doc_id, _ in rows if doc_id is not None
    ) + [None] * 3
    assert [row.start for row in actual[1:]] == [
        row.start + len(row.id_bytes) // 4 for row in actual[:-1]
    ]

    shard_files = sorted((tmp_path / "tokens" / "shards").glob("part-*"))
    assert len(shard_files) == manifest["shards"] > len(manifest["range_tokens"]) > 1
    assert shard_files[0].read_bytes().endswith(END_MARK)
    assert Shard(shard_files[0].read_bytes()).ids(1).tobytes() == encode(
        random_text(0, 80)
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, output_dir, get_tokenizer_path(TOKENIZER), end_id=1)
    shard_files[1].unlink()
    with pytest.raises(WarehouseError, match="shards instead of"):
        read_token_files(spark, output_dir)


def test_empty_input_and_missing_manifest(spark, tmp_path):
    with pytest.raises(MissingInputError):
        read_token_files(spark, str(tmp_path))
    write_token_files(
        documents(spark, []),
        f"{tmp_path}/tokens",
        get_tokenizer_path(TOKENIZER),
        end_id=1,
    )
    assert read_token_files(spark, f"{tmp_path}/tokens").collect() == []


def test_query_matches_reference_on_realistic_documents(spark, data_dir, encode):
    expected, start = Counter(), 0
    for row in read_table(spark, data_dir, "documents").orderBy("doc_id").collect():
        id_bytes = encode(row.text)
        expected[row.doc_id, start, len(id_bytes) // 4, zlib.crc32(id_bytes)] += 1
        start += len(id_bytes) // 4
    assert (
        row_multiset(
            token_files(spark, data_dir), "doc_id", "start", "n_tokens", "ids_crc32"
        )
        == expected
    )
