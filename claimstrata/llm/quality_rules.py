"""Filter documents by heuristic rules and by their similarity to trusted versus raw text.

Similarity is the log-likelihood ratio of a document's hashed unigrams and bigrams under two
multinomials, as in importance resampling (Xie et al., 2023), but with a fixed threshold instead of
random sampling. Only built-in Spark functions are used, and no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    flatten,
    get,
    greatest,
    length,
    lit,
    ln,
    pmod,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from claimstrata.llm.columns import let, sanitized_text, with_struct_fields

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
BUCKETS = 10_000
SMOOTHING = 1.0
MIN_LOG_RATIO = -0.2

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = "[#*$%&|<>]"
_WORD_OR_PUNCTUATION = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]+"


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements whose ``key`` is not unique. Elements must sort by that key first."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda x, i: key(x).isin(
                key(get(sorted_values, i - 1)), key(get(sorted_values, i + 1))
            ),
        )

    return let(sort_array(values), keep_adjacent_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Sorting makes duplicates adjacent. For speed, trigrams are first sorted as longs that pack hash
    and position, and only those with a duplicate hash are then sorted by their words.
    """

    def get_trigram(pos: Column) -> list[Column]:
        return [get(words, pos), get(words, pos + 1), get(words, pos + 2)]

    def unpack_trigram(packed: Column) -> Column:
        pos = packed.bitwiseAND(2**31 - 1).cast("int")
        return struct(concat_ws(" ", *get_trigram(pos)).alias("words"), pos.alias("at"))

    # The last two trigrams are incomplete, so they cannot have duplicates.
    hashed = transform(
        words, lambda _, pos: shiftleft(xxhash64(*get_trigram(pos)), 31) + pos
    )
    candidates = transform(
        _filter_duplicates_by_key(hashed, lambda packed: shiftright(packed, 31)),
        unpack_trigram,
    )
    starts = _filter_duplicates_by_key(
        candidates, lambda candidate: candidate["words"]
    )["at"]
    covered = flatten(transform(starts, lambda pos: array(pos, pos + 1, pos + 2)))
    return size(array_distinct(covered))


def _compute_text_metrics(text: Column) -> Column:
    def build_metrics(words: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_dup_lines": let(
                lines, lambda arr: size(arr) - size(array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(regexp_extract_all(text, lit(_WORD), 0), build_metrics)


def with_base_rules(docs: DataFrame) -> DataFrame:
    """Add the heuristic rule metrics and a ``base_failed`` flag for short or repetitive texts.

    Words are split on ASCII whitespace. The metrics are ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier one) and
    ``n_repeat_words`` (words covered by a repeated trigram). A null or empty text gets all zeros
    and fails.
    """
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    return with_struct_fields(
        docs, let(sanitized_text(), _compute_text_metrics)
    ).withColumn("base_failed", failed)


def _tokenize() -> Column:
    """Split the text into words and runs of punctuation, preserving case."""
    return regexp_extract_all(sanitized_text(), lit(_WORD_OR_PUNCTUATION), 0)


def _ngram_buckets(
    tokens: Column, token: Column, pos: Column, num_buckets: int
) -> list[Column]:
    """Return the hash buckets of a token and of its bigram with the next token or end of text."""
    next_token = coalesce(get(tokens, pos + 1), lit(" "))
    return [
        pmod(gram, lit(num_buckets))
        for gram in (F.hash(token), F.hash(token, next_token))
    ]


def fit_log_ratios(
    raw: DataFrame,
    trusted: DataFrame,
    num_buckets: int = BUCKETS,
    smoothing: float = SMOOTHING,
) -> list[float]:
    """Estimate ``ln(p_trusted / p_raw)`` for each hash bucket from all texts in both tables.

    Both multinomials are smoothed with the same uniform mixture weight, equivalent to ``smoothing``
    trusted n-grams per bucket. A small trusted set gives log ratios near 0; an empty one gives 0.
    """

    def explode_buckets(docs: DataFrame, is_trusted: bool) -> DataFrame:
        tokens = docs.select(_tokenize().alias("tokens")).select(
            "*", posexplode_outer("tokens")
        )
        buckets = array(
            *_ngram_buckets(*map(col, ("tokens", "col", "pos")), num_buckets)
        )
        exploded = tokens.filter("pos IS NOT NULL").select(
            explode(buckets).alias("bucket")
        )
        return exploded.withColumn("is_trusted", lit(is_trusted))

    counts = (
        explode_buckets(raw, False)
        .union(explode_buckets(trusted, True))
        .groupBy("bucket")
        .agg(
            expr("count_if(is_trusted) AS trusted"),
            expr("count_if(NOT is_trusted) AS raw"),
        )
    )
    global_window = Window.partitionBy(lit(0))
    scale = try_divide(
        F.sum("trusted").over(global_window), F.sum("raw").over(global_window)
    )
    log_ratio = ln((col("trusted") + smoothing) / (col("raw") * scale + smoothing))
    log_ratio_by_bucket = dict(
        counts.select("bucket", coalesce(log_ratio, lit(0.0))).collect()
    )
    return [log_ratio_by_bucket.get(bucket, 0.0) for bucket in range(num_buckets)]


def apply_quality_rules(
    docs: DataFrame, log_ratios: Sequence[float], min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Add the columns of :func:`with_base_rules`, ``log_ratio`` and the ``kept`` flag.

    ``log_ratio`` is the mean over all n-grams of the text, or 0 if it has none. Text that is
    equally likely under both multinomials scores 0, so the default threshold leaves a margin for
    noise. The threshold is inclusive.
    """
    # Use one string that Spark constant-folds into an array, instead of one literal per bucket.
    lookup_table = split(lit(",".join(f"{r:.6f}" for r in log_ratios)), ",").cast(
        "array<double>"
    )

    def compute_mean_log_ratio(tokens: Column) -> Column:
        def score_token(token: Column, pos: Column) -> Column:
            unigram, bigram = _ngram_buckets(tokens, token, pos, len(log_ratios))
            return get(lookup_table, unigram) + get(lookup_table, bigram)

        total = aggregate(
            transform(tokens, score_token), lit(0.0), lambda acc, x: acc + x
        )
        return struct((total / greatest(2 * size(tokens), lit(1))).alias("log_ratio"))

    scored = with_struct_fields(
        with_base_rules(docs), let(_tokenize(), compute_mean_log_ratio)
    )
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("log_ratio") >= min_log_ratio)
    )
