"""Shared training utilities for the neural classifiers: size-limited sampling and an optimiser."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, octet_length, when, xxhash64

from claimstrata.llm.columns import sanitized_text
from claimstrata.operators.frames import union_all

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class SampleLimits:
    """Per-label limits on a training sample: document count and total bytes of untruncated text."""

    documents: int = 4_000
    text_bytes: int = 8 * 2**20


@dataclass(frozen=True)
class Examples:
    """Deduplicated, untruncated texts with 0/1 labels, in an order determined only by the data."""

    texts: pa.Array
    labels: np.ndarray


def to_binary_labels(labels: DataFrame) -> DataFrame:
    """Return the maximum ``label`` per ``doc_id``, ignoring values other than 0 and 1."""
    valid_labels = labels.select("doc_id", col("label").try_cast("int")).filter(
        "label IN (0, 1)"
    )
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def sample_examples(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> Examples:
    """Collect a pseudo-random sample of the documents in ``labels`` (``doc_id``, ``label``).

    Ids are sampled first, so only the sampled texts are shuffled or collected.
    """
    matched = to_binary_labels(labels).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = union_all(
        matched.filter(col("label") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(limits.documents)
        for label in (0, 1)
    )
    texts = (
        docs.select("doc_id", sanitized_text().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .select("label", "text")
        .distinct()
        .withColumn("size", octet_length("text"))
    )
    eligible_size = when(col("size") <= limits.text_bytes, col("size"))
    window = Window.partitionBy("label").orderBy(xxhash64("text"))
    with_totals = texts.withColumn(
        "total", greatest("size", F.sum(eligible_size).over(window))
    )
    sample = (
        with_totals.filter(col("total") <= limits.text_bytes)
        .select("label", "text", xxhash64("text", "label").alias("draw"))
        .toArrow()
        .sort_by("draw")
    )
    return Examples(sample["text"].combine_chunks(), sample["label"].to_numpy())


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def minibatches(
    rng: np.random.Generator, n_examples: int, batch_size: int, steps: int
) -> Iterator[np.ndarray]:
    """Yield the example indices for each training step, or nothing if there are no examples."""
    for _ in range(steps if n_examples else 0):
        yield rng.choice(n_examples, min(batch_size, n_examples), replace=False)


class Adam:
    """Adam with decoupled weight decay (AdamW). Updates ``weights`` in place."""

    def __init__(
        self, weights: Weights, learning_rate: float, weight_decay: float = 0.0
    ):
        self._weights = weights
        self._rate = learning_rate
        self._decay = weight_decay
        self._means = {name: np.zeros_like(param) for name, param in weights.items()}
        self._squares = {name: np.zeros_like(param) for name, param in weights.items()}
        self._steps = 0

    def step(self, gradients: Weights) -> None:
        """Apply one optimisation step to each weight array named in ``gradients``."""
        self._steps += 1
        for name, grad in gradients.items():
            m = self._means[name]
            v = self._squares[name]
            param = self._weights[name]
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            denom = np.sqrt(v / (1 - 0.999**self._steps)) + 1e-8
            param -= self._rate * (
                m / (1 - 0.9**self._steps) / denom + self._decay * param
            )
