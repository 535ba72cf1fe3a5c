"""Check the constraints that a database would enforce and Parquet does not."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, xxhash64
from pyspark.sql.types import IntegralType

from claimstrata.operators.frames import union_all


class ConstraintViolation(Exception):
    """Raised when rows violate a declared constraint. The write is not committed."""


class ConstraintReport(NamedTuple):
    """A table's row count and its violation count for each constraint type."""

    row_count: int = 0
    duplicate_keys: int = 0
    orphan_rows: int = 0
    incomplete_rows: int = 0
    forbidden_rows: int = 0

    def enforce(self, table_name: str) -> ConstraintReport:
        """Raise :class:`ConstraintViolation` if any constraint is violated."""
        violations = [
            f"{count} {kind}"
            for kind, count in zip(self._fields[1:], self[1:])
            if count
        ]
        if violations:
            raise ConstraintViolation(f"{table_name}: {', '.join(violations)}")
        return self


def duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the values of ``key`` that occur more than once, with their ``count``."""
    return df.groupBy(*key).count().filter("count > 1")


def find_suspected_duplicates(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Run a cheap duplicate check that returns rows if ``key`` repeats, with rare false positives.

    A single integer key is packed into 64-bit bitmaps, so consecutive values shuffle very little
    data. Other keys are compared by hash.
    """
    if len(key) == 1 and isinstance(df.schema[key[0]].dataType, IntegralType):
        key_expr = f"bigint({key[0]})"
        set_bits = f"bit_count(bit_or(shiftleft(1L, int({key_expr} & 63))))"
        buckets = df.groupBy(expr(f"{key_expr} >> 6"))
        return buckets.agg(expr(f"count(*) - nvl({set_bits}, 1) AS surplus")).filter(
            "surplus > 0"
        )
    return duplicate_keys(df.select(xxhash64(*key).alias("hashed")), ["hashed"])


def find_orphans(df: DataFrame, column: str, parent_keys: DataFrame) -> DataFrame:
    """Return the non-null values of ``column`` missing from ``parent_keys``, with their ``count``.

    ``parent_keys`` must have a single column. Aggregating first reduces a hot key to one row
    before the join.
    """
    counts = df.filter(col(column).isNotNull()).groupBy(column).count()
    # An anti join would be pushed below the aggregation and shuffle every row.
    joined = counts.join(
        parent_keys.toDF(column).withColumn("_known", lit(True)), column, "left"
    )
    return joined.filter("_known IS NULL").drop("_known")


def check_constraints(
    df: DataFrame,
    unique: Sequence[Sequence[str]] = (),
    required: Sequence[str] = (),
    forbidden: Sequence[str] = (),
    references: Mapping[str, DataFrame] | None = None,
) -> ConstraintReport:
    """Check all constraints in one Spark action, then count duplicate keys if any are suspected.

    ``forbidden`` lists SQL predicates that no row may match. ``references`` maps each foreign key
    column to its valid values; a row counts as an orphan once per foreign key it violates.
    """

    def flag_any(conditions: Sequence[str]) -> str:
        return f"IF({' OR '.join(conditions) or 'false'}, 1, 0)"

    row_flags = df.selectExpr(
        "1 AS row_count",
        f"{flag_any([f'{name} IS NULL' for name in required])} AS incomplete_rows",
        f"{flag_any([f'({condition})' for condition in forbidden])} AS forbidden_rows",
    )
    duplicates = [
        find_suspected_duplicates(df, key).selectExpr("1 AS duplicate_keys")
        for key in unique
    ]
    orphans = [
        find_orphans(df, column, parent_keys).selectExpr("count AS orphan_rows")
        for column, parent_keys in (references or {}).items()
    ]
    counts = union_all([row_flags, *duplicates, *orphans])
    totals = counts.selectExpr(
        *(f"coalesce(sum({name}), 0) {name}" for name in counts.columns)
    )
    report = ConstraintReport(**totals.first().asDict())
    if not report.duplicate_keys:
        return report
    exact_count = sum(duplicate_keys(df, key).count() for key in unique)
    return report._replace(duplicate_keys=exact_count)
