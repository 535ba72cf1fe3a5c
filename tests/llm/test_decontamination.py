"""Tests for BM25 retrieval and benchmark leak detection. All benchmark items are synthetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from claimstrata.llm import bm25, decontamination, queries
from claimstrata.llm.decontamination import (
    ItemIndex,
    LeakRules,
    find_leaks,
    split_items,
)
from claimstrata.operators.frames import create_local_frame
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_unchanged,
    collect_sorted_by_id,
    documents,
    random_text,
    sample_rows,
    with_clashing_columns,
)
from tests.support import physical_plan, collect_sorted, sample_dir

ITEMS_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize(
    ("block", "threshold"), [(1, 0.41), (4, 0.11), (16, 0.41), (16, 0.93)]
)
def test_block_max_wand_matches_exhaustive_scoring(monkeypatch, block, threshold):
    monkeypatch.setattr(bm25, "BLOCK_POSTINGS", block)
    rng = np.random.default_rng(block)
    vocab_size = 200
    entries = [rng.zipf(1.3, rng.integers(1, 25)) % vocab_size for _ in range(120)]
    query_terms = rng.zipf(1.3, (4_500, 15)) % vocab_size

    term_freq = np.array(
        [np.bincount(entry, minlength=vocab_size) for entry in entries]
    )
    doc_freq = (term_freq > 0).sum(axis=0)
    lengths = term_freq.sum(axis=1, keepdims=True)
    idf = np.log(1 + (len(entries) - doc_freq + 0.5) / (doc_freq + 0.5))
    weights = (
        idf
        * term_freq
        * 2.2
        / (term_freq + 1.2 * (0.25 + 0.75 * lengths / lengths.mean()))
    )
    term_mask = np.array(
        [np.bincount(query, minlength=vocab_size) > 0 for query in query_terms]
    )
    scores = term_mask @ weights.T / weights.sum(axis=1)

    query_ids = np.repeat(np.arange(len(query_terms)), query_terms.shape[1])
    hits = sorted(
        bm25.Bm25Index(entries, vocab_size, threshold).search(
            query_ids, query_terms.ravel()
        )
    )
    assert [list(hit[:2]) for hit in hits] == np.argwhere(scores >= threshold).tolist()
    assert np.allclose([hit[2] for hit in hits], scores[scores >= threshold], atol=1e-5)


@pytest.mark.parametrize("words", [6, 14, 64, 65, 300])
def test_detects_items_across_passage_boundaries(words):
    items = {
        "item_id": range(30),
        "question": [random_text(n, words - 2) for n in range(30)],
    }
    items["answer"] = [f"number {n}" for n in range(30)]
    index = ItemIndex(pa.table(items), LeakRules())
    leaked_text = f"{items['question'][7]} number 7"
    texts = [
        f"{random_text(99, n)} {leaked_text} {random_text(98, 70 - n)}"
        for n in range(70)
    ]
    for (leak,) in index.leaks(pa.array(texts)).to_pylist():
        assert (leak["item_id"], leak["question_overlap"], leak["answer_overlap"]) == (
            7,
            1,
            1,
        )


@pytest.mark.parametrize("index_bytes", [10**6, 5_000])
def test_detects_leaks_and_rejects_false_positives(spark, monkeypatch, index_bytes):
    monkeypatch.setattr(decontamination, "BYTES_PER_INDEX", index_bytes)
    items = [(n, random_text(n, 30), random_text(100 + n, 8)) for n in range(1, 30)]
    items += [
        items[0],
        (50, None, None),
        (51, "abc", "bcd"),
        (52, random_text(52, 9), None),
    ]
    question = items[0][1].split()
    answer = items[0][2].split()
    edited = [
        "changed" if n % 9 == 4 else word for n, word in enumerate(question + answer)
    ]
    leaks_by_text = {
        ",\n".join(question + answer).upper(): [1],
        " ".join(edited): [1],
        " ".join(question): [1],
        f"{EDGE_CASE_TEXTS[-1]} {items[1][1]}? {items[1][2]} {random_text(52, 9)}": [
            2,
            52,
        ],
        " ".join(answer): [],
        " ".join(sorted(question + answer)): [],
        " ".join(question[:12]): [],
    }
    docs = documents(spark, [*leaks_by_text, *leaks_by_text, *EDGE_CASE_TEXTS])
    rows = collect_sorted_by_id(
        find_leaks(
            with_clashing_columns(docs, "leaks"),
            create_local_frame(spark, items, ITEMS_SCHEMA),
        )
    )
    expected = [
        *leaks_by_text.values(),
        *leaks_by_text.values(),
        *[[]] * len(EDGE_CASE_TEXTS),
    ]
    assert [[leak["item_id"] for leak in row["leaks"]] for row in rows] == expected
    assert [row["contaminated"] for row in rows] == list(map(bool, expected))
    assert_clashing_columns_unchanged(rows)


def test_splits_items_into_question_and_answer(spark):
    texts = [(1, "Who?\nWhy? Because."), (2, "a b\nc d e f"), (3, None), (4, "a")]
    items = split_items(create_local_frame(spark, texts, "item_id long, text string"))
    expected = [("Who?\nWhy?", " Because."), ("a b c d", "e f"), ("", ""), ("a", "")]
    assert [row[1:] for row in collect_sorted(items)] == expected


def test_handles_empty_items_or_documents(spark):
    docs = documents(spark, ["a text"])
    items = create_local_frame(spark, [(None, "q", "a")], ITEMS_SCHEMA)
    assert collect_sorted(find_leaks(docs, items.limit(0)), "contaminated") == [
        (False,)
    ]
    assert find_leaks(docs.limit(0), items).isEmpty()


def test_sample_corpus_leaks_match_substring_search(spark):
    items = sorted(
        (item["item_id"], item["text"]) for item in sample_rows("sf0.01", "benchmark")
    )
    expected = [
        (doc["doc_id"], [item_id for item_id, text in items if text in doc["text"]])
        for doc in sample_rows("sf0.01", "documents")
    ]
    leaks_df = queries.benchmark_leaks(spark, sample_dir("sf0.01"))
    assert any(item_ids for _, item_ids in expected)
    assert collect_sorted(leaks_df, "doc_id", "item_ids") == sorted(expected)
    assert physical_plan(leaks_df).count("ArrowEvalPython") == 1
