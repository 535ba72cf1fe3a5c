"""Queries that run each operator with production parameters on a corpus directory's full tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, format_string, lit, nvl, sha2, size

from claimstrata.llm.boilerplate import remove_boilerplate
from claimstrata.llm.bpe import encode_texts, load_tokenizer
from claimstrata.llm.corpus import in_fold, keep_ids, read_table
from claimstrata.llm.decontamination import find_leaks, split_items
from claimstrata.llm.language import fit_languages, identify_language
from claimstrata.llm.quality_classifier import fit_quality, score_quality
from claimstrata.llm.quality_rules import apply_quality_rules, fit_log_ratios
from claimstrata.llm.simhash import find_near_duplicate_groups
from claimstrata.llm.toxicity import DEFAULT_THRESHOLD, judge_toxicity

VOCABULARY_FILE = "word_bpe_49k.json"

# Reference DuckDB query that the tests compare texts_without_boilerplate against.
TEXTS_WITHOUT_BOILERPLATE_SQL = """
WITH lines AS (
    SELECT *, trim(line, concat(' ', chr(9), chr(13))) AS content
    FROM documents, unnest(string_split(text, chr(10))) WITH ORDINALITY own(line, line_no)
), boilerplate AS (
    SELECT source, content, true AS goes
    FROM lines JOIN (SELECT source, count(*) AS pages FROM documents GROUP BY ALL) USING (source)
    WHERE content <> '' GROUP BY source, content, pages
    HAVING count(DISTINCT doc_id) >= 3 AND count(DISTINCT doc_id) / pages > 0.02
), cleaned AS (
    SELECT doc_id, count(*) AS n_lines, count(goes) AS n_removed_lines,
        coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (WHERE goes IS NULL), '') AS text
    FROM lines LEFT JOIN boilerplate USING (source, content) GROUP BY doc_id
)
SELECT doc_id, source, cleaned.text, coalesce(n_lines, 0) AS n_lines,
    coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
"""


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    return labels.select("doc_id", col(label_col).alias("label"))


def _predicted_label(threshold: float) -> Column:
    return (col("score") >= threshold).cast("int").alias("predicted")


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines repeated across a source's documents and count the removals per document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return remove_boilerplate(docs, host="source")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rule metrics and results per document, using ``quality = 1`` as the trusted set."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    trusted = keep_ids(
        docs, read_table(spark, data_dir, "labels").filter("quality = 1")
    )
    results = apply_quality_rules(docs, fit_log_ratios(docs, trusted))
    return results.select(*results.drop("text", "log_ratio").columns, "log_ratio")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, holding out a quarter of the labels from training.

    ``predicted`` uses a global threshold, while ``rejected`` uses a per-language threshold.
    """
    held_out = in_fold(2, 4)
    labels = _read_training_labels(spark, data_dir, "toxic", held_out)
    return judge_toxicity(read_table(spark, data_dir, "documents"), labels).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        _predicted_label(DEFAULT_THRESHOLD),
        "threshold",
        "rejected",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    network = fit_quality(
        docs, _read_training_labels(spark, data_dir, "quality", held_out)
    )
    return score_quality(docs, network).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        _predicted_label(0.5),
        size("attention").alias("n_passages"),
        array_max("attention").alias("top_attention"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return encode_texts(
        docs, load_tokenizer(VOCABULARY_FILE), ["packed_ids", "decoded"]
    ).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a fifth of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    return identify_language(docs, fit_languages(docs.filter(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "code_bits"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked item ids and maximum overlap scores."""
    items = split_items(read_table(spark, data_dir, "benchmark"))
    metrics = ("score", "question_overlap", "answer_overlap")
    return find_leaks(read_table(spark, data_dir, "documents"), items).select(
        "doc_id",
        "contaminated",
        col("leaks.item_id").alias("item_ids"),
        *(nvl(array_max(f"leaks.{name}"), lit(0.0)).alias(name) for name in metrics),
    )
