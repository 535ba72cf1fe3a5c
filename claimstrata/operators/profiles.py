"""Per-column statistics for wide tables of string columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from claimstrata.operators.frames import create_local_frame, union_all

# Spark disables whole-stage codegen for schemas with more than 100 columns.
COLUMNS_PER_SCAN = 48


def profile_columns(
    tables: Mapping[str, DataFrame], metrics: Mapping[str, str]
) -> DataFrame:
    """Sum each SQL expression in ``metrics`` per ``table_name`` and ``column_name``.

    Expressions refer to the cell as ``value``. Cells are aggregated map-side by column position,
    so only one row per column and task is shuffled. Columns of empty tables report zeros.
    """
    column_info: list[tuple[int, str, str]] = []
    agg_exprs = [F.expr(f"sum({expr}) AS {name}") for name, expr in metrics.items()]
    chunk_stats = []
    for table_name, table in tables.items():
        columns = table.columns
        for start in range(0, len(columns), COLUMNS_PER_SCAN):
            chunk = columns[start : start + COLUMNS_PER_SCAN]
            cells = table.selectExpr(
                f"posexplode(array({', '.join(chunk)})) AS (place, value)"
            )
            stats = cells.groupBy("place").agg(*agg_exprs)
            chunk_stats.append(
                stats.withColumn("place", col("place") + len(column_info))
            )
            column_info += [
                (i, table_name, name) for i, name in enumerate(chunk, len(column_info))
            ]
    spark = chunk_stats[0].sparkSession
    columns_df = create_local_frame(
        spark, column_info, "place int, table_name string, column_name string"
    )
    return (
        columns_df.join(union_all(chunk_stats), "place", "left").drop("place").fillna(0)
    )
