"""Detect benchmark contamination in training documents.

Each document passage queries a BM25 index of the benchmark items. Candidates that reach the score
threshold are verified by the n-gram overlap of their question and answer with the text around that
passage. Matching ignores case, punctuation and line breaks. The index is sent to the executors, so
the documents are never shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    concat,
    length,
    lit,
    make_valid_utf8,
    nvl,
    octet_length,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    substr,
    when,
    xxhash64,
)

from claimstrata.llm.bm25 import Bm25Index
from claimstrata.llm.columns import sanitized_text
from claimstrata.llm.corpus import apply_in_passes
from claimstrata.llm.tasks import sliced_udf
from claimstrata.llm.words import (
    Words,
    sizes_to_offsets,
    distinct,
    find_indices,
    expand_runs,
)

BYTES_PER_INDEX = 16 * 2**20

_LEAK_METRICS = ("score", "question_overlap", "answer_overlap")


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for retrieving candidate items and classifying them as leaked.

    Passages have ``passage_words`` words and overlap by half; longer items are indexed in chunks of
    at most that size. ``min_score`` is a fraction of a chunk's BM25 score against its own text.

    The overlap of a question or answer is the fraction of its words covered by n-grams of length
    ``gram_words`` that also occur in the document. An item is leaked if both reach ``min_overlap``,
    or if either reaches ``min_lone_overlap`` with at least ``min_lone_words`` matched words. In
    both cases, at least ``min_words`` words must match in total.
    """

    passage_words: int = 64
    min_score: float = 0.4
    gram_words: int = 3
    min_overlap: float = 0.5
    min_lone_overlap: float = 0.8
    min_lone_words: int = 10
    min_words: int = 5

    def leaked(self, match_counts: list[int], sizes: list[int]) -> bool:
        """Check for a leak given the matched and total word counts of the question and answer."""
        parts = list(zip(match_counts, sizes))
        both_match = all(
            n_matched >= self.min_overlap * size for n_matched, size in parts
        )
        either_matches = any(
            n >= max(self.min_lone_overlap * s, self.min_lone_words) for n, s in parts
        )
        return sum(match_counts) >= self.min_words and (both_match or either_matches)


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split each benchmark item's ``text`` into ``question`` and ``answer``, keeping ``item_id``.

    The question ends at the last question mark. If there is none, the item is treated as a
    completion task whose answer is the last third of its words.
    """
    text = sanitized_text()
    words = regexp_extract_all(text, lit(r"\S+"), 0)
    prompt_len = ceil(F.size(words) * 2 / 3).cast("int")
    question_match = regexp_extract(text, r"(?s)^.*\?", 0)
    question = when(question_match != "", question_match).otherwise(
        array_join(F.slice(words, 1, prompt_len), " ")
    )
    answer = when(
        question_match != "", substr(text, length(question_match) + 1)
    ).otherwise(array_join(F.slice(words, prompt_len + 1, F.size(words)), " "))
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def _ngrams(terms: list[int], size: int) -> zip:
    return zip(*(terms[offset:] for offset in range(size)))


def _count_matched_words(part: list[int], region: list[int], ngram_size: int) -> int:
    size = min(ngram_size, len(part))
    region_ngrams = set(_ngrams(region, size))
    starts = [
        start
        for start, ngram in enumerate(_ngrams(part, size))
        if ngram in region_ngrams
    ]
    return len({start + offset for start in starts for offset in range(size)})


class ItemIndex:
    """Tokenized benchmark items and a BM25 index over their chunks."""

    def __init__(self, items: pa.Table, rules: LeakRules):
        self._rules = rules
        self._ids = items["item_id"].combine_chunks()
        parts = [
            Words.normalised(items[name].combine_chunks())
            for name in ("question", "answer")
        ]
        self._vocabulary = distinct(np.concatenate([words.hashes() for words in parts]))
        self._parts = [(self._terms(words), words.bounds) for words in parts]
        chunks, self._item_of_piece = [], []
        for item in range(len(items)):
            if len(terms := np.concatenate(self._item_terms(item))):
                item_chunks = np.array_split(
                    terms, math.ceil(len(terms) / rules.passage_words)
                )
                chunks += item_chunks
                self._item_of_piece += [item] * len(item_chunks)
        self._index = Bm25Index(chunks, len(self._vocabulary), rules.min_score)

    def _terms(self, words: Words) -> np.ndarray:
        return find_indices(self._vocabulary, words.hashes())

    def _item_terms(self, item: int) -> list[np.ndarray]:
        return [
            terms[offsets[item] : offsets[item + 1]] for terms, offsets in self._parts
        ]

    def _retrieve(
        self, terms: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[int, int, int, float]]:
        """Return sorted BM25 hits as (document index, item index, passage word offset, score)."""
        stride = math.ceil(self._rules.passage_words / 2)
        sizes = np.diff(offsets)
        n_passages = np.maximum(-(-sizes // stride) - 1, 1)
        doc_idx, word_pos = (column[terms >= 0] for column in expand_runs(sizes))
        passage_idx = np.clip(
            word_pos // stride - np.array([[0], [1]]), 0, n_passages[doc_idx] - 1
        )
        query_ids = (sizes_to_offsets(n_passages)[doc_idx] + passage_idx).ravel()
        hits = self._index.search(query_ids, np.tile(terms[terms >= 0], 2))
        passage_doc, passage_pos = (
            column.tolist() for column in expand_runs(n_passages)
        )
        return sorted(
            (
                passage_doc[passage],
                self._item_of_piece[chunk],
                passage_pos[passage] * stride,
                score,
            )
            for passage, chunk, score in hits
        )

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the leaked items for each text, with the metrics of each item's best match."""
        words = Words.normalised(texts)
        terms, rules = self._terms(words), self._rules

        # Bucket hits into item-sized ranges so that nearby hits are verified as one region.
        regions = defaultdict(list)
        for doc_idx, item, start, score in self._retrieve(terms, words.bounds):
            size = sum(map(len, self._item_terms(item)))
            regions[doc_idx, item, start // size * size, size].append(score)

        best_matches: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for (doc_idx, item, start, size), scores in regions.items():
            doc_terms = terms[words.bounds[doc_idx] : words.bounds[doc_idx + 1]]
            region = doc_terms[
                max(start - size, 0) : start + 2 * size + rules.passage_words
            ].tolist()
            parts = [part.tolist() for part in self._item_terms(item)]
            match_counts = [
                _count_matched_words(part, region, rules.gram_words) for part in parts
            ]
            if rules.leaked(match_counts, [len(part) for part in parts]):
                overlaps = [
                    count / len(part) if part else None
                    for count, part in zip(match_counts, parts)
                ]
                match = (sum(match_counts), min(max(scores), 1.0), *overlaps)
                best_matches[doc_idx][item] = max(
                    best_matches[doc_idx].get(item, match), match
                )

        fields = [
            ("item_id", self._ids.type),
            *((name, pa.float64()) for name in _LEAK_METRICS),
        ]
        rows = [
            [(self._ids[i].as_py(), *match[1:]) for i, match in matches.items()]
            for matches in best_matches
        ]
        return pa.array(rows, pa.list_(pa.struct(fields)))


def find_leaks(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Add ``leaks`` (the id, score and overlaps of each leaked item) and a ``contaminated`` flag.

    ``items`` has ``item_id``, ``question`` and ``answer`` columns and is deduplicated first. A null
    or blank question or answer has a null overlap and need not match. Items without words never
    match. Null and empty texts are never flagged, and nothing is flagged if ``items`` is empty.

    Each index holds up to about ``BYTES_PER_INDEX`` bytes of items. Larger benchmarks are sharded,
    with one pass over the documents per shard, so that no task needs more than one index.
    """
    parts = (make_valid_utf8(nvl(n, lit(""))).alias(n) for n in ("question", "answer"))
    deduped_df = items.select("item_id", *parts).distinct()
    total_bytes = deduped_df.select(
        F.sum(octet_length(concat("question", "answer")) + 1)
    ).first()[0]
    n_shards = math.ceil((total_bytes or 1) / BYTES_PER_INDEX)
    metric_fields = ", ".join(f"{name}: double" for name in _LEAK_METRICS)
    result_type = f"array<struct<item_id: {deduped_df.dtypes[0][1]}, {metric_fields}>>"

    def search_shard(df: DataFrame, shard: int) -> DataFrame:
        shard_df = deduped_df.filter(
            pmod(xxhash64(*deduped_df.columns), lit(n_shards)) == shard
        )
        index = ItemIndex(shard_df.toArrow(), rules)
        search_udf = sliced_udf(docs.sparkSession, ItemIndex.leaks, index, result_type)
        return df.withColumn(
            "leaks", sort_array(concat("leaks", search_udf(sanitized_text())))
        )

    result_df = apply_in_passes(
        docs.withColumn("leaks", array().cast(result_type)), n_shards, search_shard
    )
    return result_df.withColumn("contaminated", F.size("leaks") > 0)
