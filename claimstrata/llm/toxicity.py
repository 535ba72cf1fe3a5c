"""Score documents for toxicity with a CNN and reject them using per-language thresholds.

A score depends only on the text. Model accuracy varies by language, so the rejection threshold is
calibrated for each language on held-out labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    try_divide,
)

from claimstrata.llm.columns import sanitized_text
from claimstrata.llm.corpus import keep_ids, with_lookup_column
from claimstrata.llm.tasks import sliced_udf
from claimstrata.llm.text_cnn import CnnSettings, TextCnn
from claimstrata.llm.training import SampleLimits, to_binary_labels, sample_examples

DEFAULT_THRESHOLD = 0.3
CALIBRATION_FOLDS = 8
SCORE_STEPS = 100
PRIOR_POSITIVES = 10


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    settings: CnnSettings = CnnSettings(),
) -> TextCnn:
    """Train on a sample of the documents in ``labels`` (``doc_id``, ``label``), up to ``limits``.

    Null labels are ignored. A model trained without any labels gives every text a low score.
    """
    return TextCnn.fit(sample_examples(docs, labels, limits), settings)


def score_toxicity(docs: DataFrame, model: TextCnn) -> DataFrame:
    """Add a ``score`` from 0 to 1 without a shuffle. Null and empty texts get the same score."""
    score_udf = sliced_udf(docs.sparkSession, TextCnn.scores, model, "double")
    return docs.withColumn("score", score_udf(sanitized_text()))


def calibrate_thresholds(
    scored: DataFrame, default: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute a ``threshold`` per ``lang`` from all (``lang``, ``score``, ``label``) rows.

    Picks the threshold that maximises F1, breaking ties by proximity to ``default``, then shrinks
    it towards ``default``. Languages with fewer toxic examples get more shrinkage.
    """
    score_bin = floor(col("score") * SCORE_STEPS).alias("step")
    histogram = scored.groupBy("lang", score_bin).agg(
        F.sum("label").alias("toxic"), count("*").alias("documents")
    )
    in_bin = (col("cut") == col("step")).cast("int")
    dense_histogram = (
        histogram.withColumn("cut", explode(sequence(lit(0), lit(SCORE_STEPS))))
        .groupBy("lang", "cut")
        .agg(
            *(F.sum(in_bin * col(name)).alias(name) for name in ("toxic", "documents"))
        )
    )
    lang_window = Window.partitionBy("lang")
    cutoff_window = lang_window.orderBy(desc("cut"))
    positives = F.sum("toxic").over(lang_window)
    true_pos = F.sum("toxic").over(cutoff_window)
    pred_pos = F.sum("documents").over(cutoff_window)
    f1 = try_divide(2 * true_pos, pred_pos + positives)
    f1_curve = dense_histogram.select(
        "lang",
        (col("cut") / SCORE_STEPS).alias("cut"),
        positives.alias("toxic"),
        f1.alias("f1"),
    )
    best_cutoff = max_by("cut", struct("f1", -F.abs(col("cut") - default), "cut"))
    weight = F.max("toxic") / (F.max("toxic") + PRIOR_POSITIVES)
    threshold = default + weight * (best_cutoff - default)
    return f1_curve.filter("cut > 0").groupBy("lang").agg(threshold.alias("threshold"))


def judge_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    default_threshold: float = DEFAULT_THRESHOLD,
    limits: SampleLimits = SampleLimits(),
    settings: CnnSettings = CnnSettings(),
) -> DataFrame:
    """Add ``score``, the ``threshold`` for each ``lang``, and ``rejected`` (score >= threshold).

    One in eight labelled documents is held out from training, and the whole holdout set is used for
    calibration. A null or uncalibrated language falls back to ``default_threshold``. Rows without
    an id are classified like any other.
    """
    is_holdout = pmod(F.hash("doc_id"), lit(CALIBRATION_FOLDS)) == 0
    model = fit_toxicity(docs, labels.filter(~is_holdout), limits, settings)
    holdout = labels.filter(is_holdout)
    predictions = score_toxicity(keep_ids(docs, holdout), model).select(
        "doc_id", "lang", "score"
    )
    thresholds = calibrate_thresholds(
        predictions.join(to_binary_labels(holdout), "doc_id"), default_threshold
    )
    scored = score_toxicity(
        with_lookup_column(docs, "lang", thresholds, "threshold"), model
    )
    threshold = coalesce("threshold", lit(default_threshold))
    return scored.withColumns(
        {"threshold": threshold, "rejected": col("score") >= threshold}
    )
