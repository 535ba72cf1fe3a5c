"""Tests for language identification, with code lengths checked against a reference PPM coder."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from claimstrata.llm import ppm, queries
from claimstrata.llm.language import fit_languages, identify_language
from claimstrata.llm.ppm import SYMBOL_BITS, iter_byte_ngrams
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_unchanged,
    collect_sorted_by_id,
    documents,
    random_text,
    sample_rows,
    with_clashing_columns,
)
from tests.support import collect_sorted, sample_dir


def contexts(text, order):
    """Yield each byte with its preceding contexts, longest first."""
    symbols = [None] * order + list(text.encode())
    for pos in range(order, len(symbols)):
        yield symbols[pos], [
            tuple(symbols[pos - size : pos]) for size in range(order, -1, -1)
        ]


def code_length(train_texts, text, order):
    context_counts, bits = defaultdict(Counter), 0
    for byte, byte_contexts in (
        pair for train_text in train_texts for pair in contexts(train_text, order)
    ):
        for context in byte_contexts:
            context_counts[context][byte] += 1
    for byte, byte_contexts in contexts(text, order):
        excluded = set()
        for counts in filter(None, map(context_counts.get, byte_contexts)):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= math.log2((counts[byte] or len(counts)) / total)
            if byte in counts:
                break
            excluded.update(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference(spark, monkeypatch, order):
    monkeypatch.setattr(ppm, "BLOCK_BYTES", 4 + order)
    train_texts = [random_text(1, 200, "abcé"), "abracadabra", "abracadabra", "", "a"]
    texts = ["", "a", "abra", "", "zebra\0 😀", random_text(2, 50, "abcdé"), ""]
    models = fit_languages(documents(spark, train_texts), order, grams_per_shard=300)
    assert (models.shards > 1) == (order > 0)
    (actual,) = sum(
        models.shard(n).code_lengths(pa.array(texts)) for n in range(models.shards)
    )
    assert actual.tolist() == pytest.approx(
        [code_length(train_texts, text, order) for text in texts]
    )


def test_sharded_model_predictions_match_reference(spark):
    train_texts = {"a": random_text(1, 300, "abcde"), "b": random_text(2, 300, "abcdé")}
    models = fit_languages(
        documents(spark, list(train_texts.values()), lang=list(train_texts))
    )
    texts = ["a", "bad cab", "é 😀", random_text(3, 40, "abcde"), "12", None]
    docs = with_clashing_columns(documents(spark, texts), "lengths")
    rows = collect_sorted_by_id(identify_language(docs, replace(models, shards=3)))
    for text, row in zip(texts[:4], rows):
        bits = {
            lang: code_length([train_text], text, models.order)
            for lang, train_text in train_texts.items()
        }
        best_lang = min(bits, key=bits.get)
        score = 1 / sum(
            2 ** (bits[best_lang] - lang_bits) for lang_bits in bits.values()
        )
        assert row["lang_pred"] == best_lang
        assert (row["code_bits"], row["score"]) == pytest.approx(
            (bits[best_lang], score)
        )
    assert [(row["lang_pred"], row["code_bits"]) for row in rows[4:]] == [
        ("und", None)
    ] * 2
    assert_clashing_columns_unchanged(rows)


def test_next_byte_probabilities_sum_to_one(spark):
    (tree,) = fit_languages(documents(spark, [random_text(1, 500)])).shard(0).trees
    for ngram in next(iter_byte_ngrams(pa.array([random_text(2, 20)]), 3))[0]:
        candidate_ngrams = (ngram >> SYMBOL_BITS << SYMBOL_BITS) + np.arange(1, 257)
        assert np.exp2(-tree.bits(candidate_ngrams)).sum() == pytest.approx(1)


def test_handles_edge_case_texts_ties_and_missing_labels(spark):
    latin = random_text(1, 500)
    greek = random_text(2, 500, "αβγδεζηθικλ")
    train_docs = documents(
        spark, [latin, latin, greek, None, "zz"], lang=["b", "a", "el", "x", None]
    )
    models = fit_languages(with_clashing_columns(train_docs, "gram"))
    assert models.languages == ["a", "b", "el"]
    texts = [
        "12 + 3!",
        random_text(3, 5, "αβγδεζηθικλ"),
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1],
    ]
    rows = collect_sorted_by_id(
        identify_language(
            with_clashing_columns(documents(spark, texts), "score"), models
        )
    )
    predictions = [(row["lang_pred"], round(row["score"], 6)) for row in rows]
    assert predictions[:5] == [
        ("und", 0),
        ("el", 1),
        ("und", 0),
        ("und", 0),
        ("und", 0),
    ]
    assert predictions[-2:] == [("a", 0.5)] * 2
    assert_clashing_columns_unchanged(rows)


def test_handles_empty_training_set_and_empty_input(spark):
    models = fit_languages(documents(spark, []))
    predictions_df = identify_language(documents(spark, ["text"]), models)
    assert collect_sorted(predictions_df, "lang_pred", "score", "code_bits") == [
        ("und", 0, None)
    ]
    assert identify_language(documents(spark, []), models).isEmpty()


def test_held_out_accuracy_meets_threshold(spark):
    labels = {doc["doc_id"]: doc["lang"] for doc in sample_rows("sf0.01", "documents")}
    rows = collect_sorted_by_id(
        queries.predicted_languages(spark, sample_dir("sf0.01"))
    )
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert (
        len(rows) == len(labels)
        and len(is_correct) > 100
        and np.mean(is_correct) >= 0.98
    )
