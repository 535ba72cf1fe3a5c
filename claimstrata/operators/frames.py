"""Small helpers for combining, reshaping and counting DataFrames."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, xxhash64
from pyspark.sql.types import StructType

REPEATS_PER_CHUNK = 100_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_local_frame(
    spark: SparkSession, rows: Sequence[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it starts no Python worker."""
    schema = StructType.fromDDL(ddl)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute ``row_count`` per ``table_name`` in a single stage, including empty tables."""
    spark = next(iter(tables.values())).sparkSession
    zeros = create_local_frame(
        spark, [(name, 0) for name in tables], "table_name string, weight int"
    )
    ones = (
        df.select(lit(name).alias("table_name"), lit(1).alias("weight"))
        for name, df in tables.items()
    )
    return (
        union_all([zeros, *ones])
        .groupBy("table_name")
        .agg(F.sum("weight").alias("row_count"))
    )


def pack_numbered_columns(rows: DataFrame) -> DataFrame:
    """Combine each group of columns ``x_1`` to ``x_n`` into one array ``x``, preserving nulls."""
    groups: dict[str, list[str]] = {}
    for name in rows.columns:
        groups.setdefault(re.sub(r"_\d+$", "", name), []).append(name)
    return rows.selectExpr(
        *(
            prefix if names == [prefix] else f"array({', '.join(names)}) AS {prefix}"
            for prefix, names in groups.items()
        )
    )


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` (must be positive) times, splitting large counts over tasks."""
    chunks = rows.selectExpr(
        "*", f"explode(sequence(1, {count_col}, {REPEATS_PER_CHUNK})) AS _from"
    )
    indices = expr(
        f"sequence(_from, least({count_col}, _from + {REPEATS_PER_CHUNK - 1}))"
    )
    repartitioned = chunks.repartition(xxhash64(*chunks.columns))
    return repartitioned.withColumn("_from", explode(indices)).drop("_from")


def diff_by_key(
    old: DataFrame, new: DataFrame, key: Sequence[str], compare_cols: Sequence[str]
) -> DataFrame:
    """Return the keys that are missing from one side or differ in ``compare_cols``.

    The structs ``old`` and ``new`` hold the full rows, and are null where the key is missing.
    """
    old = old.selectExpr(*key, "struct(*) AS old")
    new = new.selectExpr(*key, "struct(*) AS new")
    comparisons = ", ".join(
        f"old.{name} <=> new.{name}" for name in (*key, *compare_cols)
    )
    return old.join(new, list(key), "full").filter(
        f"array_contains(array({comparisons}), false)"
    )
