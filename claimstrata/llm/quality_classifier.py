"""Score the quality of documents from their passages, weighted by learned attention."""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimstrata.llm.columns import sanitized_text, with_struct_fields
from claimstrata.llm.passage_attention import AttentionNetwork, AttentionSettings
from claimstrata.llm.tasks import sliced_udf
from claimstrata.llm.training import SampleLimits, sample_examples


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    settings: AttentionSettings = AttentionSettings(),
) -> AttentionNetwork:
    """Train on documents sampled from ``labels`` (``doc_id``, ``label``), capped by ``limits``.

    Null labels are ignored. A network trained without any labels scores every text 0.5.
    """
    return AttentionNetwork.fit(sample_examples(docs, labels, limits), settings)


def score_quality(docs: DataFrame, network: AttentionNetwork) -> DataFrame:
    """Add ``score`` (0 to 1) and ``attention`` (passage weights, in order, summing to 1).

    Requires no shuffle. A null or blank text is scored as one blank passage.
    """
    result_type = "struct<score: double, attention: array<float>>"
    score_udf = sliced_udf(
        docs.sparkSession, AttentionNetwork.assess, network, result_type
    )
    return with_struct_fields(docs, score_udf(sanitized_text()))
