"""Deduplicate rows by key deterministically, regardless of input order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def least_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, sorting by ``order_by`` ascending with nulls last.

    Spark runs a ``row_number() = 1`` filter as a group limit on both sides of the shuffle
    (``WindowGroupLimit ... Partial`` in the plan), so every map task emits at most one row per
    key. Even a key with billions of duplicates is reduced before the shuffle.
    """
    ordering = ", ".join(f"{column} NULLS LAST" for column in order_by)
    row_number = (
        f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {ordering})"
    )
    return (
        df.selectExpr("*", f"{row_number} AS _copy_no")
        .filter("_copy_no = 1")
        .drop("_copy_no")
    )
