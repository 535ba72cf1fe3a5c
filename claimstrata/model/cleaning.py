"""Deduplicate, cast and validate raw rows for the silver layer.

All rows with an incomplete key are rejected. The rest are deduplicated to the first row per key,
ordered by the raw columns from left to right, ascending with nulls last. Only that row is
validated, and no duplicate replaces it if it fails. Every raw row therefore has exactly one
outcome: it is loaded to silver, quarantined, or dropped as a duplicate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from claimstrata.functions.hashing import fingerprint, row_hash, sort_key
from claimstrata.model.feeds import Feed
from claimstrata.operators.bloom import KeyBloomFilter
from claimstrata.operators.dedup import least_per_key
from claimstrata.operators.joins import spark_will_broadcast
from claimstrata.sources.layouts import columns_of

ROW_HASH = "_row_hash"
REASON = "_rejection_reason"
SOURCE = "_source_table"
FINGERPRINT = "_fingerprint"

NULL_KEY = "null key"
IS_VALID = f"{REASON} IS NULL"
IS_REJECTED = f"{REASON} IS NOT NULL"

# A second scan pays off when deduplication needs over this many columns beyond those requested.
WIDE_COLUMN_MARGIN = 50
# Rows with more columns than this take dozens of times their on-disk size when a task sorts them.
WIDE_COLUMN_THRESHOLD = 100


def has_key(feed: Feed) -> str:
    """Return a SQL predicate that checks that all identifying columns of a raw row are non-null."""
    return (
        " AND ".join(f"{feed.typed(name)} IS NOT NULL" for name in feed.required)
        or "true"
    )


def _overflow_condition(feed: Feed) -> str:
    numeric_types = dict.fromkeys(
        dtype for dtype in feed.layout.values() if dtype.whole_digits
    )
    return " OR ".join(
        dtype.any_oversized(*columns_of(feed.layout, dtype)) for dtype in numeric_types
    )


def _rejection_reason(feed: Feed) -> str:
    """Return a SQL expression for a raw row's first rejection reason, null if the row is valid."""
    reasons = {NULL_KEY: f"NOT ({has_key(feed)})"}
    if feed.strict_dates:
        reasons["unreadable date"] = " OR ".join(
            dtype.unreadable(name)
            for name, dtype in feed.layout.items()
            if dtype.sql_type == "date"
        )
    reasons["amount out of range"] = _overflow_condition(feed)
    reasons[feed.rule.reason] = feed.rule.breached(feed.typed)
    branches = (
        f"WHEN {condition} THEN '{reason}'" for reason, condition in reasons.items()
    )
    return f"CASE {' '.join(branches)} END"


def get_required_raw_columns(feed: Feed, columns: Sequence[str] = ()) -> list[str]:
    """Return the raw columns needed for validation and the given silver columns (default: all).

    Duplicates are compared left to right. Columns after the last one in use only break ties
    between rows that produce the same output, so they need not be read or shuffled.
    """
    names = list(feed.layout)
    if not columns:
        return names
    used = {
        feed.raw_name(name) for name in (*columns, *feed.required, *feed.rule.columns)
    }
    used.update(name for name, dtype in feed.layout.items() if dtype.whole_digits)
    used.update(feed.hashed if ROW_HASH in columns else ())
    return names[: max(index for index, name in enumerate(names) if name in used) + 1]


def _select_keyed_rows(
    feed: Feed, staged_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Select the required raw columns of keyed rows, plus the typed key as ``_key_<name>``."""
    key_exprs = (f"{feed.typed(name)} AS _key_{name}" for name in feed.key)
    return staged_df.filter(has_key(feed)).selectExpr(
        *get_required_raw_columns(feed, columns), *key_exprs
    )


def build_key_filter(
    feed: Feed, raw_df: DataFrame, probe: Sequence[str] = ()
) -> KeyBloomFilter:
    """Build a Bloom filter from the typed keys of raw rows."""
    return KeyBloomFilter(
        raw_df.selectExpr(*(f"{feed.typed(name)} AS {name}" for name in feed.key)),
        probe,
    )


def is_wide(feed: Feed, columns: Sequence[str] = ()) -> bool:
    """Return whether too many columns are required for a task to sort all the rows it scans."""
    return len(get_required_raw_columns(feed, columns)) > WIDE_COLUMN_THRESHOLD


def _build_duplicate_key_filter(feed: Feed, staged_df: DataFrame) -> KeyBloomFilter:
    """Build a Bloom filter of duplicate keys, scanning only the key columns."""
    key_hash = f"xxhash64({', '.join(map(feed.typed, feed.key))})"
    counts_df = (
        staged_df.filter(has_key(feed))
        .selectExpr(f"{key_hash} AS _key")
        .groupBy("_key")
        .count()
    )
    return KeyBloomFilter(
        counts_df.filter("count > 1").select("_key"), probe=[key_hash]
    )


def _keep_first_per_key(
    feed: Feed, staged_df: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Keep each key's first row in sort order, pre-shuffling wide rows to spread hot keys."""
    df = _select_keyed_rows(feed, staged_df, columns)
    key_columns = [f"_key_{name}" for name in feed.key]
    if is_wide(feed, columns):
        salted_df = df.withColumn("_origin", spark_partition_id()).repartition(
            *key_columns, "_origin"
        )
        df = salted_df.drop("_origin")
    return least_per_key(df, key_columns, get_required_raw_columns(feed, columns))


def deduplicate_by_key(
    feed: Feed, staged_df: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Return one raw row per key, or every row if the feed has no key.

    Wide rows are sorted and shuffled only if their key may have duplicates.
    """
    if not feed.key:
        return staged_df
    if not is_wide(feed, columns):
        return _keep_first_per_key(feed, staged_df, columns)
    duplicate_filter = _build_duplicate_key_filter(feed, staged_df)
    unique_df = _select_keyed_rows(feed, duplicate_filter.others(staged_df), columns)
    return unique_df.union(
        _keep_first_per_key(feed, duplicate_filter.passing(staged_df), columns)
    )


def with_rejection_reason(
    feed: Feed, raw_df: DataFrame, columns: Sequence[str] = (), kept: Sequence[str] = ()
) -> DataFrame:
    """Cast raw rows and add ``_rejection_reason``; ``kept`` columns pass through unchanged.

    Without ``columns``, the result has all the columns that silver and quarantine store, including
    a fingerprint that identifies rejected rows and the rows of feeds without a key.
    """
    fingerprint_expr = fingerprint(feed.layout)
    derived = {
        ROW_HASH: row_hash(feed.hashed),
        SOURCE: f"'{feed.source_label}'",
        FINGERPRINT: (
            f"IF({IS_REJECTED}, {fingerprint_expr}, NULL)"
            if feed.key
            else fingerprint_expr
        ),
    }
    # Reuse the deduplication shuffle key so that a later join on it can skip its own shuffle.
    overrides = {
        name: f"_key_{name}" for name in feed.key if f"_key_{name}" in raw_df.columns
    } | derived
    projection = (
        f"{overrides.get(name) or feed.typed(name)} AS {name}"
        for name in columns or [*feed.columns, *derived]
    )
    validated_df = raw_df.selectExpr("*", f"{_rejection_reason(feed)} AS {REASON}")
    return validated_df.selectExpr(*projection, REASON, *kept)


def _union_null_key_rows(
    feed: Feed, keyed_df: DataFrame, staged_df: DataFrame
) -> DataFrame:
    """Append the staged rows with null keys. They bypass the shuffle to avoid partition skew."""
    raw_columns = [name for name in keyed_df.columns if name in feed.layout]
    null_key_df = staged_df.filter(f"NOT ({has_key(feed)})")
    return keyed_df.selectExpr(*raw_columns).union(null_key_df.selectExpr(*raw_columns))


def validate_staged_rows(
    feed: Feed, staged_df: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Return all rows for silver or quarantine, with their rejection reason (null if valid)."""
    candidates_df = _union_null_key_rows(
        feed, deduplicate_by_key(feed, staged_df, columns), staged_df
    )
    return with_rejection_reason(feed, candidates_df, columns)


def clean(feed: Feed, staged_df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Return the valid rows for silver with the given columns (default: all, plus the row hash)."""
    if (
        feed.key
        and columns
        and len(get_required_raw_columns(feed, columns))
        > len(columns) + WIDE_COLUMN_MARGIN
    ):
        validated_df = _validate_projected_rows(feed, staged_df, columns)
    else:
        output_columns = columns or [*feed.columns, ROW_HASH]
        validated_df = with_rejection_reason(
            feed, deduplicate_by_key(feed, staged_df, columns), output_columns
        )
    return validated_df.filter(IS_VALID).drop(REASON)


def _validate_projected_rows(
    feed: Feed, staged_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Validate and deduplicate a narrow projection without shuffling all wide rows.

    Rows are cast and validated before the shuffle. A key-only scan finds the duplicate keys, and
    only rows that match a Bloom filter of those keys carry a sort key. The filter is probed
    directly after the scan, since each added column would copy a wide row.
    """
    keyed_df = staged_df.filter(has_key(feed))
    duplicate_filter = _build_duplicate_key_filter(feed, staged_df)
    order_expr = f"IF(_copied, {sort_key(get_required_raw_columns(feed, columns))}, NULL) AS _order"
    flagged_df = duplicate_filter.marking(keyed_df, "_copied").selectExpr(
        "*", order_expr
    )
    validated_df = with_rejection_reason(
        feed, flagged_df, list(dict.fromkeys([*feed.key, *columns])), ["_order"]
    )
    return least_per_key(validated_df, feed.key, ["_order"]).select(*columns, REASON)


def find_invalid_rows(feed: Feed, staged_df: DataFrame) -> DataFrame:
    """Return all raw rows that fail validation, before deduplication."""
    return staged_df.filter(f"{_rejection_reason(feed)} IS NOT NULL")


def rejects(feed: Feed, invalid_df: DataFrame, valid_df: DataFrame) -> DataFrame:
    """Return the rows to quarantine, given the valid rows of the same delivery.

    If a key is in ``valid_df``, its invalid rows are just discarded duplicates; otherwise the first
    in sort order is quarantined. This shuffles only the few invalid rows and the valid keys that
    may match them, rather than the whole delivery.
    """
    if not spark_will_broadcast(valid_df.select(*feed.key)):
        valid_df = build_key_filter(feed, invalid_df).passing(valid_df)
    valid_keys_df = valid_df.selectExpr(
        *(f"{name} AS _key_{name}" for name in feed.key)
    )
    rejected_df = _keep_first_per_key(feed, invalid_df).join(
        valid_keys_df, valid_keys_df.columns, "anti"
    )
    return with_rejection_reason(
        feed, _union_null_key_rows(feed, rejected_df, invalid_df)
    )


def validate_failing_keys(
    feed: Feed, invalid_df: DataFrame, staged_df: DataFrame
) -> DataFrame:
    """Return all rows to quarantine, plus a few valid ones, before the delivery is in silver.

    Only a key with an invalid row can be rejected, so other keys need not be deduplicated.
    """
    invalid_key_filter = build_key_filter(
        feed, invalid_df, probe=list(map(feed.typed, feed.key))
    )
    deduplicated_df = _keep_first_per_key(feed, invalid_key_filter.passing(staged_df))
    return with_rejection_reason(
        feed, _union_null_key_rows(feed, deduplicated_df, invalid_df)
    )
