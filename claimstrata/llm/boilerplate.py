"""Remove boilerplate lines repeated across a site's pages, such as menus, footers and notices.

Frequency is relative to the site, so a small site's footer is removed, while a sentence quoted on
a few pages of a large site is kept. Counting shuffles only line hashes, not the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    lower,
    pmod,
    regexp_replace,
    split,
    struct,
    transform,
    try_parse_url,
    xxhash64,
)

from claimstrata.llm.columns import let, unique_column_name, with_struct_fields
from claimstrata.llm.corpus import with_lookup_column
from claimstrata.operators.joins import lookup_join
from claimstrata.sources.scratch import materialize

MAX_RATIO = 0.02
MIN_PAGES = 3

_TRIM_CHARS = " \t\r"


def url_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL without a leading ``www.``, or null if there is none."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(_TRIM_CHARS))


def find_boilerplate_lines(
    pages_df: DataFrame,
    host: Column | str,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Return ``host``, ``line_hash``, ``pages`` and ``ratio`` for each boilerplate line.

    A line qualifies if it appears on more than ``max_ratio`` of a host's pages and on at least
    ``min_pages``; without that minimum, every line of a single-page site would qualify. Every row
    counts as a page, including duplicates and rows without text. Lines are trimmed before
    comparison and counted once per page; blank lines never qualify.
    """
    host_pages_df = (
        pages_df.select(host, "text").toDF("host", "text").filter("host IS NOT NULL")
    )
    page_counts_df = materialize(
        host_pages_df.groupBy("host").agg(count("*").alias("host_pages"))
    )
    lines = array_remove(transform(split("text", "\n"), _trim_line), "")
    hashes = array_distinct(transform(lines, lambda line: xxhash64(line)))
    repeated_lines_df = materialize(
        host_pages_df.select("host", explode(hashes).alias("line_hash"))
        .groupBy("host", "line_hash")
        .agg(count("*").alias("pages"))
        .filter(col("pages") >= min_pages)
    )
    return (
        lookup_join(
            repeated_lines_df, page_counts_df, ["host"], spread_by=["line_hash"]
        )
        .selectExpr("host", "line_hash", "pages", "pages / host_pages AS ratio")
        .filter(col("ratio") > max_ratio)
    )


def _build_host_hash_sets(boilerplate_df: DataFrame) -> DataFrame:
    """Group each host's line hashes into ``buckets`` so that a lookup scans only one bucket.

    Regardless of page count, a host's number of boilerplate lines is bounded by its mean lines
    per page divided by the ratio threshold.
    """
    num_buckets = "int(ceil(sqrt(size(hashes))))"
    bucket = f"filter(hashes, member -> pmod(member, {num_buckets}) = number)"
    return (
        boilerplate_df.groupBy("host")
        .agg(collect_list("line_hash").alias("hashes"))
        .selectExpr(
            "host",
            f"transform(sequence(0, {num_buckets} - 1), number -> {bucket}) AS buckets",
        )
    )


def remove_boilerplate(
    pages_df: DataFrame,
    host: Column | str,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove boilerplate lines from ``text`` and add ``n_lines`` and ``n_removed_lines``.

    Lines are identified by :func:`find_boilerplate_lines`. No rows are dropped: a page that is all
    boilerplate becomes empty. Null text stays null with zero lines, and pages with a null host are
    unchanged. Text is shuffled only if the boilerplate lookup table is too large to broadcast, in
    which case large hosts are salted.
    """
    hash_sets_df = _build_host_hash_sets(
        find_boilerplate_lines(pages_df, host, max_ratio, min_pages)
    )
    buckets_name = unique_column_name(pages_df, "buckets")
    buckets = col(buckets_name)

    def should_keep_line(line: Column) -> Column:
        line_hash = xxhash64(_trim_line(line))
        bucket = get(buckets, pmod(line_hash, array_size(buckets)).cast("int"))
        return ~coalesce(array_contains(bucket, line_hash), lit(False))

    def build_result(retained_lines: Column) -> Column:
        num_lines = coalesce(array_size(split("text", "\n")), lit(0)).cast("long")
        return struct(
            array_join(retained_lines, "\n").alias("text"),
            num_lines.alias("n_lines"),
            (num_lines - coalesce(array_size(retained_lines), lit(0))).alias(
                "n_removed_lines"
            ),
        )

    result = let(F.filter(split("text", "\n"), should_keep_line), build_result)
    return with_struct_fields(
        with_lookup_column(pages_df, host, hash_sets_df, buckets_name), result
    ).drop(buckets_name)
