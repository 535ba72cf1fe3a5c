"""Tests for the toxicity and quality classifiers. The toxic words and spam are synthetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from claimstrata.llm import passage_attention, queries, text_cnn, toxicity
from claimstrata.llm.passage_attention import (
    AttentionNetwork,
    AttentionSettings,
    extract_passage_features,
)
from claimstrata.llm.quality_classifier import fit_quality, score_quality
from claimstrata.llm.text_cnn import CnnSettings, TextCnn
from claimstrata.llm.training import Examples, SampleLimits, sample_examples
from claimstrata.operators.frames import create_local_frame
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_unchanged,
    collect_sorted_by_id,
    documents,
    random_text,
    sample_rows,
    with_clashing_columns,
    write_corpus,
)
from tests.support import collect_sorted, sample_dir

LABELS_SCHEMA = "doc_id long, label int"
SPAM_TEXT = " ".join(["BUY$$$ | NOW!!"] * 21)


def make_labelled_texts(marker, count=120, words=60):
    """Generate examples in which every second text has ``marker`` in the middle and label 1."""
    texts = [
        f"{random_text(n, words)} {marker * (n % 2)} {random_text(n + 999, words)}"
        for n in range(count)
    ]
    return Examples(pa.array(texts), np.arange(count) % 2)


def assert_gradient(predict, labels, weights, gradient):
    """Check the mean cross-entropy gradient against finite differences in a random direction."""
    direction = np.random.default_rng(1).normal(size=weights.shape)
    losses = []
    for step in (1e-7, -1e-7):
        weights += step * direction
        losses.append(-np.log(np.where(labels, predict(), 1 - predict())).mean())
        weights -= step * direction
    assert (losses[0] - losses[1]) / 2e-7 == pytest.approx(
        (gradient * direction).sum(), rel=1e-3
    )


def test_convolution_gradients():
    examples = make_labelled_texts("grunk", 6, 20)
    rng = np.random.default_rng(0)
    network = TextCnn.fit(examples, CnnSettings(buckets=64, steps=0))
    network.embeddings = rng.normal(0, 0.1, network.embeddings.shape)
    network.weights = {
        name: rng.normal(0, 0.3, w.shape) for name, w in network.weights.items()
    }
    network.taps[:] = True
    dense_grads, row_indices, row_grads = network.gradients(
        *network.embedding_rows(examples.texts), examples.labels
    )
    embedding_grads = np.zeros_like(network.embeddings)
    np.add.at(embedding_grads, row_indices, row_grads)
    pairs = [
        (network.embeddings, embedding_grads),
        *((network.weights[n], dense_grads[n]) for n in dense_grads),
    ]
    for pair in pairs:
        assert_gradient(
            lambda: network.scores(examples.texts).to_numpy(), examples.labels, *pair
        )


def test_attention_gradients():
    examples = make_labelled_texts(SPAM_TEXT, 6)
    network = AttentionNetwork.fit(examples, AttentionSettings(steps=5))
    bags = extract_passage_features(examples.texts, 64)
    for name, gradient in network.gradients(*bags, examples.labels).items():
        weights = network.weights[name]
        assert_gradient(
            lambda: network.forward(*bags).scores, examples.labels, weights, gradient
        )


def test_wide_filters_learn_word_order():
    texts = [
        f"{random_text(n, 6)} {('away go', 'go away')[n % 2]} {random_text(-n, 6)}"
        for n in range(600)
    ]
    labels = np.arange(600) % 2
    network = TextCnn.fit(Examples(pa.array(texts[:500]), labels[:500]))
    assert (
        (network.scores(pa.array(texts[500:])).to_numpy() > 0.5) == labels[500:]
    ).mean() > 0.95


def test_scores_are_independent_of_block_size_and_batching(monkeypatch):
    examples = make_labelled_texts("grunk", 20)
    network = TextCnn.fit(examples, CnnSettings(steps=20))
    texts = pa.array(["", *examples.texts.to_pylist(), "grunk"])
    unbatched_scores = [
        network.scores(texts[n : n + 1])[0].as_py() for n in range(len(texts))
    ]
    monkeypatch.setattr(text_cnn, "BLOCK_WORDS", 7)
    assert network.scores(texts).to_pylist() == pytest.approx(
        unbatched_scores, rel=1e-4
    )


def test_passage_features_are_independent_of_block_size(monkeypatch):
    texts = pa.array(["", random_text(1, 700), " ", SPAM_TEXT, ""])
    features, offsets = extract_passage_features(texts, 64)
    monkeypatch.setattr(passage_attention, "BLOCK_PASSAGES", 2)
    assert offsets.tolist() == [0, 1, 12, 13, 14, 15]
    assert np.array_equal(extract_passage_features(texts, 64)[0], features)


def test_sample_is_bounded_untruncated_and_independent_of_row_order(spark):
    texts = [*(f"{n:03} {'x' * 96}" for n in range(100)), "y" * 5_000]
    labels = [(n, n % 2) for n in range(300)] + [(0, None), (2, 7), (None, 1)]
    docs = documents(spark, texts)
    labels = create_local_frame(spark, labels, LABELS_SCHEMA)
    sample = sample_examples(docs, labels, SampleLimits(documents=60, text_bytes=1_000))
    assert sorted(sample.labels) == [0] * 10 + [1] * 10
    assert [
        texts.index(text) % 2 for text in sample.texts.to_pylist()
    ] == sample.labels.tolist()
    assert (
        sample_examples(docs.repartition(3), labels, SampleLimits(60, 1_000)).texts
        == sample.texts
    )
    assert len(sample_examples(docs, labels, SampleLimits(documents=4)).labels) == 8


def test_calibrates_language_thresholds_weighted_by_sample_size(spark):
    scored = [
        ("high", 0.9, 1),
        ("high", 0.695, 0),
        ("low", 0.105, 1),
        ("low", 0.01, 0),
    ] * 90
    scored += [("rare", 0.9, 1), ("rare", 0.695, 0)] * 10 + [("clean", 0.5, 0)]
    scored += [("clear", 1.0, 1), ("clear", 0.0, 0)]
    df = create_local_frame(spark, scored, "lang string, score double, label int")
    expected = {"high": 0.66, "low": 0.12, "rare": 0.5, "clean": 0.3, "clear": 0.3}
    assert dict(toxicity.calibrate_thresholds(df).collect()) == pytest.approx(expected)


def make_labelled_edge_cases(spark, examples, labels, last_text):
    texts = [*examples.texts.to_pylist(), *EDGE_CASE_TEXTS, last_text]
    docs = documents(spark, texts, lang=["en", None] * len(texts))
    docs_with_duplicate = docs.union(docs.filter(f"doc_id = {len(texts) - 1}"))
    labels_df = create_local_frame(
        spark, list(enumerate(labels.tolist())), LABELS_SCHEMA
    )
    return with_clashing_columns(docs_with_duplicate, "score"), labels_df


def test_detects_single_toxic_word_at_end_of_long_text(spark):
    examples = make_labelled_texts("grunk")
    docs, labels = make_labelled_edge_cases(
        spark, examples, examples.labels, EDGE_CASE_TEXTS[-1] + " GRUNK!"
    )
    rows = collect_sorted_by_id(toxicity.judge_toxicity(docs, labels))[
        len(examples.labels) :
    ]
    assert [row["rejected"] for row in rows] == [False] * len(EDGE_CASE_TEXTS) + [
        True,
        True,
    ]
    assert rows[0]["score"] == rows[1]["score"] and all(
        0 <= row["score"] <= 1 for row in rows
    )
    assert_clashing_columns_unchanged(rows)


def test_spam_passage_has_highest_attention_weight(spark):
    examples = make_labelled_texts(SPAM_TEXT, words=192)
    text_with_spam = f"{random_text(-1, 320)} {SPAM_TEXT}"
    docs, labels = make_labelled_edge_cases(
        spark, examples, 1 - examples.labels, text_with_spam
    )
    rows = collect_sorted_by_id(score_quality(docs, fit_quality(docs, labels)))[
        len(examples.labels) :
    ]
    assert all(sum(row["attention"]) == pytest.approx(1) for row in rows)
    assert rows[0]["score"] == rows[1]["score"] and rows[-1] == rows[-2]
    assert rows[-1]["score"] < 0.5 < rows[-3]["score"]
    assert np.argmax(rows[-1]["attention"]) == 5 and len(rows[-3]["attention"]) == 1_407
    assert_clashing_columns_unchanged(rows)


def test_handles_empty_labels_and_documents(spark):
    docs = documents(spark, ["some text"])
    labels = create_local_frame(spark, [], LABELS_SCHEMA)
    assert collect_sorted(
        toxicity.judge_toxicity(docs, labels), "threshold", "rejected"
    ) == [(0.3, False)]
    network = fit_quality(docs.limit(0), labels)
    assert collect_sorted(score_quality(docs, network), "score") == [(0.5,)]
    assert score_quality(docs.limit(0), network).isEmpty()
    assert toxicity.judge_toxicity(docs.limit(0), labels).isEmpty()


QUERIES = {"toxic": queries.toxicity_scores, "quality": queries.quality_scores}


@pytest.mark.parametrize(("name", "least_f1"), [("toxic", 0.88), ("quality", 0.99)])
def test_held_out_f1_meets_minimum(spark, name, least_f1):
    rows = {
        row["doc_id"]: row
        for row in collect_sorted_by_id(QUERIES[name](spark, sample_dir("sf0.1")))
    }
    held_out = [
        label
        for label in sample_rows("sf0.1", "labels")
        if rows[label["doc_id"]]["held_out"]
    ]
    y_true, y_pred = np.array(
        [(x[name], rows[x["doc_id"]]["predicted"]) for x in held_out]
    ).T
    assert 2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum()) >= least_f1


@pytest.mark.parametrize("name", QUERIES)
def test_scores_ignore_held_out_labels_language_and_source(spark, tmp_path, name):
    baseline = collect_sorted(
        QUERIES[name](spark, sample_dir("sf0.001")), "doc_id", "held_out", "score"
    )
    held_out_ids = {doc_id for doc_id, is_held_out, _ in baseline if is_held_out}
    labels = sample_rows("sf0.001", "labels")
    for label in labels:
        label[name] ^= label["doc_id"] in held_out_ids
    docs = [
        doc | {"lang": "xx", "source": "s"}
        for doc in sample_rows("sf0.001", "documents")
    ]
    modified_dir = write_corpus(
        tmp_path,
        documents=pa.Table.from_pylist(docs),
        labels=pa.Table.from_pylist(labels),
    )
    assert (
        collect_sorted(
            QUERIES[name](spark, modified_dir), "doc_id", "held_out", "score"
        )
        == baseline
    )
