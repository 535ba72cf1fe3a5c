"""Tests for each corpus pipeline stage. All texts, including the toxic word, are synthetic."""

from __future__ import annotations

import pyarrow as pa
import pytest

import corpus_pipeline
from claimstrata.llm.bpe import load_tokenizer
from claimstrata.llm.queries import VOCABULARY_FILE
from claimstrata.operators.frames import create_local_frame
from claimstrata.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_unchanged,
    collect_sorted_by_id,
    documents,
    random_text,
    with_clashing_columns,
    write_corpus,
)


@pytest.fixture
def corpus(spark, tmp_path):
    def write(docs, labels=(), items=()):
        return write_corpus(
            tmp_path,
            documents=docs,
            labels=create_local_frame(spark, labels, "doc_id long, toxic int"),
            benchmark=create_local_frame(spark, items, "item_id long, text string"),
        )

    return write


def test_each_stage_removes_only_expected_documents(spark, corpus):
    item = random_text(500, 30)
    original = random_text(501, 3_000)
    texts = [
        f"Subscribe now\n{random_text(n, 80)}{' grunk' * (n < 30)}"
        for n in range(1, 101)
    ]
    texts += [
        original,
        original,
        f"{original} too",
        f"{random_text(502, 99)} {item}",
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(
        spark, texts, lang=["en", None] * len(texts), n_chars=[None] * len(texts)
    )
    bad_id_docs = documents(
        spark, ["again", "again", "no id"], doc_id=[200, 200, None], source=[None] * 3
    )
    docs = with_clashing_columns(
        docs.union(bad_id_docs), "score", "n_lines", "leaks", "contaminated"
    )
    data_dir = corpus(
        docs, [(n, int(n < 29)) for n in range(5, 90)], [(0, item), (1, None)]
    )

    expected_ids = {row["doc_id"] for row in collect_sorted_by_id(docs)}
    expected_dtypes = docs.dtypes
    removed_ids_by_stage = [set(range(29)), set(), {101, 102, 105, 106}, {103}]
    for (_, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        docs = materialize(stage(spark, docs, data_dir))
        rows, expected_ids = collect_sorted_by_id(docs), expected_ids - removed_ids
        assert {
            row["doc_id"] for row in rows
        } == expected_ids and docs.dtypes == expected_dtypes
    assert len(rows) == len(expected_ids) and rows[1]["text"] == random_text(30, 80)
    assert all(
        row["n_chars"] == len(row["text"]) for row in rows if row["text"] is not None
    )
    assert_clashing_columns_unchanged(rows)

    expected_tokens = load_tokenizer(VOCABULARY_FILE).encode(
        pa.array([row["text"] or "" for row in rows])
    )
    tokenized_rows = collect_sorted_by_id(
        corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    )
    assert [row["ids"] for row in tokenized_rows] == expected_tokens.to_pylist()


def test_empty_corpus_returns_empty_result(spark, corpus):
    result = corpus_pipeline.run(spark, corpus(documents(spark, [])))
    assert result.isEmpty() and "ids" in result.columns
