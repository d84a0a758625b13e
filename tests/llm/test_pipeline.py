"""Test the corpus pipeline on synthetic documents, with one injected case per stage."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from staymart.llm.chunks import get_tokenizer_path
from staymart.llm.documents import checkpoint_and_clean_shuffles
from staymart.llm.queries import TOKENIZER
from tests.llm.corpus import documents, edge_case_documents, random_text

LEAKED_TEXT = random_text(700, 12)
# "grobble" is a placeholder for a toxic word.
TOXIC_DOCS = [(doc_id, f"{random_text(doc_id, 40)} grobble") for doc_id in range(12)]
CLEAN_DOCS = [(doc_id, random_text(doc_id, 40)) for doc_id in range(20, 80)]
INJECTED_DOCS = [
    (100, random_text(100, 900)),
    (101, random_text(100, 900) + " "),
    (102, random_text(100, 900) + " more"),
    (103, f"{random_text(103, 50)} {LEAKED_TEXT}"),
]


def write_tables(output_dir: Path, labelled_docs) -> str:
    doc_ids = pa.array([doc_id for doc_id, _ in labelled_docs], pa.int64())
    toxic_labels = pa.array(
        [int(row in TOXIC_DOCS) for row in labelled_docs], pa.int32()
    )
    pq.write_table(
        pa.table({"doc_id": doc_ids, "toxic": toxic_labels}),
        output_dir / "labels.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [LEAKED_TEXT]}),
        output_dir / "benchmark.parquet",
    )
    return str(output_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    input_dir = write_tables(tmp_path, TOXIC_DOCS + CLEAN_DOCS)
    docs_df = documents(
        spark,
        TOXIC_DOCS + CLEAN_DOCS + INJECTED_DOCS + edge_case_documents(),
        "score",
        "kept",
        "fingerprint",
        "n_tokens",
    )
    rows, removed_ids_by_stage = docs_df.collect(), []
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        docs_df = checkpoint_and_clean_shuffles(stage(spark, docs_df, input_dir))
        output_rows = docs_df.collect()
        for row in output_rows:
            rows.remove(row)
        removed_ids_by_stage.append(sorted((row.doc_id for row in rows), key=str))
        rows = output_rows
    assert removed_ids_by_stage == [
        sorted(range(12), key=str),
        [100, 9001, 9002, 9007, None],
        [102, 2**63 - 1],
        [103],
    ]

    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER))
    expected = [
        (row.doc_id, tokenizer.encode(row.text, add_special_tokens=False).ids)
        for row in rows
    ]
    encoded = [
        (row.doc_id, row.token_ids)
        for row in encode(spark, docs_df, input_dir).collect()
    ]
    assert sorted(encoded, key=str) == sorted(expected, key=str)


def test_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        corpus_pipeline.run(spark, write_tables(tmp_path, []))
        .select("doc_id", "token_ids")
        .collect()
        == []
    )
