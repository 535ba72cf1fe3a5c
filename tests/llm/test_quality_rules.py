"""Test quality rule counts against a Python reference, and filtering by likelihood ratio."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from claimstrata.llm import queries
from claimstrata.llm.quality_rules import apply_quality_rules, fit_log_ratios
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_unchanged,
    collect_sorted_by_id,
    documents,
    random_text,
    sample_rows,
    with_clashing_columns,
)
from tests.support import physical_plan, sample_dir

WORD_PATTERN = re.compile(r"[^ \t-\r]+")


def counted(text):
    words = WORD_PATTERN.findall(text := text or "")
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 50 or 2 * n_repeat_words > len(words),
    }


def test_counts_match_reference_for_edge_cases_and_boundaries(spark):
    rng = random.Random(0)
    repeated_text = " ".join([f"w{n}" for n in range(15)] * 2)
    boundary_texts = [
        random_text(1, 49),
        random_text(1, 50),
        f"{repeated_text} {random_text(2, 30)}",
        f"{repeated_text} {random_text(2, 29)}",
    ]
    texts = boundary_texts + EDGE_CASE_TEXTS * 2
    texts += ["".join(rng.choices("ab  \n", k=rng.randrange(150))) for _ in range(200)]
    docs = with_clashing_columns(documents(spark, texts), "kept", "n_words")
    rows = collect_sorted_by_id(apply_quality_rules(docs, [0.0], min_log_ratio=0.0))
    assert [{name: row[name] for name in counted("")} for row in rows] == list(
        map(counted, texts)
    )
    assert [row["kept"] for row in rows[:6]] == [False, True, True, False, False, False]
    assert_clashing_columns_unchanged(rows)


def test_log_ratios_match_manual_calculation(spark):
    trusted_docs = documents(spark, ["a b"])
    raw_docs = documents(spark, ["a b", "c!", None])
    rows = collect_sorted_by_id(
        apply_quality_rules(raw_docs, fit_log_ratios(raw_docs, trusted_docs))
    )
    # Each text has four n-grams unique to it, and the trusted corpus is half the raw corpus's size.
    expected = [math.log((1 + 1) / (0.5 + 1)), math.log((0 + 1) / (0.5 + 1)), 0]
    assert [row["log_ratio"] for row in rows] == pytest.approx(expected, abs=1e-6)


def test_empty_corpus_yields_zero_log_ratios(spark):
    empty_docs = documents(spark, [])
    docs = documents(spark, ["a b"])
    assert not any(fit_log_ratios(docs, empty_docs) + fit_log_ratios(empty_docs, docs))
    assert apply_quality_rules(
        empty_docs, fit_log_ratios(empty_docs, empty_docs)
    ).isEmpty()


def test_sample_corpus_filtering_matches_quality_labels(spark):
    quality_df = queries.quality_verdicts(spark, sample_dir("sf0.01"))
    rows_by_id = {row["doc_id"]: row for row in collect_sorted_by_id(quality_df)}
    assert not re.search("Python|Arrow|Exchange", physical_plan(quality_df))
    for doc in sample_rows("sf0.01", "documents"):
        assert counted(doc["text"]).items() <= rows_by_id[doc["doc_id"]].items()
    predictions = {
        doc_id: row["kept"]
        for doc_id, row in rows_by_id.items()
        if not row["base_failed"]
    }
    labels = {
        label["doc_id"]: label["quality"] for label in sample_rows("sf0.01", "labels")
    }
    assert all(
        is_kept == labels[doc_id]
        for doc_id, is_kept in predictions.items()
        if doc_id in labels
    )
    unlabelled = [
        is_kept for doc_id, is_kept in predictions.items() if doc_id not in labels
    ]
    assert 0.85 < sum(unlabelled) / len(unlabelled) < 0.95
