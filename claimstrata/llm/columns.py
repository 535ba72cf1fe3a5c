"""Column expression helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode_outer,
    lit,
    make_valid_utf8,
    struct,
    transform,
)


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if a lambda references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def beside(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` and nest the full row in a ``doc`` struct to avoid name collisions."""
    return docs.select(*columns, struct("*").alias("doc"))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a column, evaluating the struct only once."""
    tmp_col = unique_column_name(df, "result")
    struct_df = df.withColumn(tmp_col, explode_outer(array(struct_col)))
    fields = struct_df.schema[tmp_col].dataType.names
    return struct_df.withColumns({field: col(tmp_col)[field] for field in fields}).drop(
        tmp_col
    )


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate
