"""Identify a text's language as the one whose PPM model compresses it best.

The context trees hold every n-gram of the training texts, so they grow with the corpus and are
stored in a table. A byte's code length depends only on the tree's trunk (contexts shorter than two
symbols) and the branch selected by the two preceding symbols. Branches are therefore partitioned
into shards that fit in a task, and a text's code length is exactly the sum over all shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    array_repeat,
    coalesce,
    col,
    count_if,
    expr,
    get,
    lit,
    struct,
    try_divide,
    zip_with,
)

from claimstrata.llm.columns import (
    let,
    unique_column_name,
    sanitized_text,
    with_struct_fields,
)
from claimstrata.llm.corpus import apply_in_passes
from claimstrata.llm.ppm import MAX_ORDER, ContextTree, iter_byte_ngrams, suffix_mask
from claimstrata.llm.tasks import prepare_tasks, sliced_udf
from claimstrata.sources.scratch import materialize

UNDETERMINED = "und"
NGRAM_ORDER = 3
GRAMS_PER_SHARD = 4_000_000
GRAMS_PER_FLUSH = 2**19

_IN_TRUNK = f"gram <= {suffix_mask(2)}"
_MIXING_PRIME = 1_000_003


def _assign_shards[Grams: (np.ndarray, Column)](grams: Grams, num_shards: int) -> Grams:
    """Return the shard id of each n-gram's branch, computed identically in Spark and numpy."""
    branch = grams % (suffix_mask(3) + 1) - grams % (suffix_mask(1) + 1)
    return branch % _MIXING_PRIME % num_shards


@dataclass(frozen=True)
class Shard:
    """The trunk and a subset of the branches of each language's tree, ordered by language."""

    order: int
    number: int
    shards: int
    trees: list[ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length of this shard's bytes as a (language, text) matrix of bits."""
        lengths = np.zeros((len(self.trees), len(texts)))
        for grams, text_idx, offsets in iter_byte_ngrams(texts, self.order):
            encoded = pa.array(grams).dictionary_encode()
            unique_grams = encoded.dictionary.to_numpy()
            inverse = encoded.indices.to_numpy().astype(np.intp)
            in_shard = _assign_shards(unique_grams, self.shards) == self.number
            bits = np.zeros(len(unique_grams))
            for row, tree in zip(lengths, self.trees):
                bits[in_shard] = tree.bits(unique_grams[in_shard])
                row[text_idx] += np.add.reduceat(bits[inverse], offsets)
        return lengths

    def measure(self, texts: pa.Array) -> pa.Array:
        """Return each text's code length per language, or null if the text has no letters."""
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(self.trees)
        no_letters = pc.invert(pc.match_substring_regex(texts, r"\pL"))
        return pa.ListArray.from_arrays(
            offsets, self.code_lengths(texts).T.ravel(), mask=no_letters
        )


@dataclass(frozen=True)
class LanguageModels:
    """Materialized output of :func:`count_contexts`, with its sorted languages and shard count."""

    order: int
    counts: DataFrame
    languages: list[str]
    shards: int

    def shard(self, shard_id: int) -> Shard:
        """Collect one shard's counts and build a context tree for each language."""
        in_shard = expr(_IN_TRUNK) | (
            _assign_shards(col("gram"), self.shards) == shard_id
        )
        shard_counts = self.counts.filter(in_shard).toArrow()
        by_language = (
            shard_counts.filter(pc.equal(shard_counts["lang"], lang))
            for lang in self.languages
        )
        trees = [
            ContextTree(table["gram"].to_numpy(), table["count"].to_numpy())
            for table in by_language
        ]
        return Shard(self.order, shard_id, self.shards, trees)


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count a partition's longest n-grams, flushing partial counts whenever the buffer fills."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        groups = pa.concat_tables(tables).group_by(["lang", "gram"], use_threads=False)
        return groups.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )

    buffer: list[pa.Table] = []
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for block, *_ in iter_byte_ngrams(texts, order):
                grams, counts = pa.array(block).value_counts().flatten()
                langs = pa.repeat(language, len(grams))
                buffer.append(pa.table({"lang": langs, "gram": grams, "count": counts}))
                if sum(map(len, buffer)) > GRAMS_PER_FLUSH:
                    buffer = [merge_counts(buffer)]
                    if len(buffer[0]) > GRAMS_PER_FLUSH // 2:
                        yield from buffer.pop().to_batches()
    if buffer:
        yield from merge_counts(buffer).to_batches()


def count_contexts(docs: DataFrame, order: int = NGRAM_ORDER) -> DataFrame:
    """Return ``lang``, ``gram`` and ``count`` for all n-grams of 1 to ``order + 1`` bytes."""
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be between 0 and {MAX_ORDER}")
    prepare_tasks(docs.sparkSession)
    labelled = docs.select(
        col("lang").cast("string"), sanitized_text().alias("text")
    ).dropna()
    longest_ngrams = labelled.mapInArrow(
        partial(_count_ngrams, order), "lang string, gram long, count long"
    )
    suffixes = ", ".join(
        f"gram & {suffix_mask(length + 1)}L" for length in range(order + 1)
    )
    return (
        longest_ngrams.selectExpr(
            "lang", f"explode(array({suffixes})) AS gram", "count"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )


def fit_languages(
    docs: DataFrame, order: int = NGRAM_ORDER, grams_per_shard: int = GRAMS_PER_SHARD
) -> LanguageModels:
    """Fit one PPM model per language, ignoring rows with a null ``text`` or ``lang``.

    No n-gram is pruned. Each shard holds about ``grams_per_shard`` branch n-grams, plus at most
    66,048 trunk n-grams per language. Shard size affects memory use and the number of passes, but
    not the code lengths.
    """
    counts = materialize(count_contexts(docs, order))
    branch_gram_counts = dict(
        counts.groupBy("lang").agg(count_if(~expr(_IN_TRUNK))).collect()
    )
    num_shards = math.ceil(sum(branch_gram_counts.values()) / grams_per_shard) or 1
    return LanguageModels(order, counts, sorted(branch_gram_counts), num_shards)


def identify_language(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, its posterior ``score`` under equal priors, and its ``code_bits``.

    Ties are broken by language name, ascending. If a text is null or has no letters, or no language
    was fitted, the result is ``und`` with score 0 and null bits. Makes one pass over the documents
    per shard, without a shuffle.
    """
    col_name = unique_column_name(docs, "lengths")
    lengths = col(col_name)

    def add_shard_lengths(df: DataFrame, shard_id: int) -> DataFrame:
        shard_udf = sliced_udf(
            docs.sparkSession, Shard.measure, models.shard(shard_id), "array<double>"
        )
        return df.withColumn(
            col_name, zip_with(lengths, shard_udf(sanitized_text()), lambda a, b: a + b)
        )

    def build_prediction(min_bits: Column) -> Column:
        best_idx = array_position(lengths, min_bits).cast("int") - 1
        best_lang = get(lit(models.languages).cast("array<string>"), best_idx)
        normalizer = aggregate(
            lengths, lit(0.0), lambda acc, bits: acc + 2 ** (min_bits - bits)
        )
        return struct(
            coalesce(best_lang, lit(UNDETERMINED)).alias("lang_pred"),
            coalesce(try_divide(lit(1.0), normalizer), lit(0.0)).alias("score"),
            min_bits.alias("code_bits"),
        )

    initial = docs.withColumn(col_name, array_repeat(lit(0.0), len(models.languages)))
    scored = apply_in_passes(initial, models.shards, add_shard_lengths)
    return with_struct_fields(scored, let(array_min(lengths), build_prediction)).drop(
        col_name
    )
