"""Convert a directory's ``documents`` table into token ids for training.

The stages filter toxic documents, strip boilerplate lines, remove near-duplicates, drop documents
contaminated with benchmark items, and tokenize the rest. Each takes ``(spark, docs, sf_dir)``,
where ``sf_dir`` also contains ``labels`` and ``benchmark``, and processes all of ``docs``.

Every stage except the last preserves its input columns, regardless of their names. Null text is
treated as empty, rows with null or duplicate ids are evaluated on their text like any other row,
and every stage accepts empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2

from claimstrata.llm.boilerplate import remove_boilerplate
from claimstrata.llm.bpe import encode_texts, load_tokenizer
from claimstrata.llm.columns import beside
from claimstrata.llm.corpus import read_table
from claimstrata.llm.decontamination import find_leaks, split_items
from claimstrata.llm.queries import VOCABULARY_FILE
from claimstrata.llm.simhash import drop_near_duplicates
from claimstrata.llm.toxicity import judge_toxicity
from claimstrata.sources.scratch import ScratchFolder, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose toxicity score is at or above the threshold for their language."""
    labels = read_table(spark, sf_dir, "labels").selectExpr("doc_id", "toxic AS label")
    scored = judge_toxicity(beside(docs, "doc_id", "lang", "text"), labels)
    return scored.filter("NOT rejected").select("doc.*")


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated within a ``source`` and recompute ``n_chars``, keeping all rows."""
    cleaned = remove_boilerplate(beside(docs, "source", "text"), host="source")
    doc_with_text = col("doc").withField("text", col("text"))
    doc_with_length = doc_with_text.withField("n_chars", length("text").cast("long"))
    return cleaned.select(doc_with_length.alias("doc")).select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicates, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows contaminated with a benchmark item."""
    items = split_items(read_table(spark, sf_dir, "benchmark"))
    return (
        find_leaks(beside(docs, "text"), items)
        .filter("NOT contaminated")
        .select("doc.*")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``ids`` and SHA-256 digests of the ids and decoded text."""
    outputs = ["ids", "packed_ids", "decoded"]
    return encode_texts(docs, load_tokenizer(VOCABULARY_FILE), outputs).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Each result is written as Parquet under ``spark.checkpoint.dir`` and read back, so losing an
    executor does not recompute earlier stages. At most two copies of the corpus exist at a time.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for _, stage in STAGES:
        checkpoint = ScratchFolder(spark)
        with scratch_scope():
            docs = checkpoint.keep(stage(spark, docs, sf_dir))
        if previous_checkpoint:
            previous_checkpoint.discard()
        previous_checkpoint = checkpoint
    return docs
