"""Order-dependent operators that avoid processing a whole table or group in a single task.

A window function moves all rows of a group into one task. These operators instead split the sorted
rows into equal-sized range partitions, regardless of group boundaries, and then propagate the small
amount of state each partition needs across partition boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from claimstrata.sources.scratch import materialize

Order = Sequence[Column | str]

NEIGHBOUR_BLOCK_ROWS = 1_000

# monotonically_increasing_id() stores a row's position within its partition in the low 33 bits.
_POSITION_MASK = 2**33 - 1


def _range_partition(rows: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition and sort ``rows``, adding partition ID ``_range`` and index ``_position``.

    Spark picks the range bounds by sampling, so the result is materialized: every downstream step
    and retry must see the same boundaries. Rows with equal sort keys are salted with their source
    partition ID, so that even a very large group of exact duplicates is split.
    """
    return materialize(
        rows.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .drop("_origin")
        .withColumns(
            {
                "_range": spark_partition_id(),
                "_position": monotonically_increasing_id().bitwiseAND(_POSITION_MASK),
            }
        )
    )


def number_rows(
    rows: DataFrame, order_by: Order, name: str, start: int = 1
) -> DataFrame:
    """Add column ``name`` with deterministic, gapless row numbers from ``start`` in sort order."""
    sorted_df = _range_partition(rows, order_by)
    # Collects only one count per shuffle partition, at any table size. Skipped for one partition.
    sizes = (
        dict(sorted_df.groupBy("_range").count().collect())
        if sorted_df.inputFiles()[1:]
        else {}
    )
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=start
    )
    row_number_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_range] + _position"
    )
    return sorted_df.withColumn(name, expr(row_number_sql)).drop("_range", "_position")


def continue_numbering(
    new_rows: DataFrame, existing_rows: DataFrame, order_by: Order, name: str
) -> DataFrame:
    """Number ``new_rows``, starting after the maximum of column ``name`` in ``existing_rows``."""
    max_number = existing_rows.agg(F.max(name)).first()[0] or 0
    return number_rows(new_rows, order_by, name, start=max_number + 1)


def with_adjacent_rows(
    rows: DataFrame, group_by: Sequence[str], order_by: Order, carried: Sequence[str]
) -> DataFrame:
    """Add ``previous`` and ``next`` struct columns: ``lag`` and ``lead`` for groups of any size.

    Each holds the ``carried`` columns of the adjacent row in the same group, or null at the group
    boundary. Rows are numbered and split into fixed-size blocks, and each block's boundary rows
    are replicated to the adjacent block.
    """
    block_size = NEIGHBOUR_BLOCK_ROWS
    block_ids_sql = (
        f"sequence((_number - 1) div {block_size}, (_number + 1) div {block_size})"
    )
    window = Window.partitionBy("_block").orderBy("_number")
    group_key = struct(*group_by)
    values = struct(*carried)

    def get_adjacent_values(shift_fn) -> Column:
        return when(
            shift_fn(group_key).over(window) == group_key, shift_fn(values).over(window)
        )

    return (
        number_rows(rows, [*group_by, *order_by], "_number")
        .withColumn("_block", explode(expr(block_ids_sql)))
        .withColumns(
            {"previous": get_adjacent_values(lag), "next": get_adjacent_values(lead)}
        )
        .filter(f"_block = _number div {block_size}")
        .drop("_number", "_block")
    )


def with_running_totals(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, under each name in ``measures``.

    The grouping columns and measures must be non-null. Summing ``lit(1)`` gives a rank.
    """
    sorted_df = _range_partition(
        rows.withColumns(dict(measures)), [*group_by, *order_by]
    )
    partition_keys = [*group_by, "_range"]
    frame = (Window.unboundedPreceding, Window.currentRow)
    offset_window = Window.partitionBy(*group_by).orderBy("_range").rowsBetween(*frame)
    local_window = (
        Window.partitionBy(*partition_keys).orderBy("_position").rowsBetween(*frame)
    )
    offsets_df = (
        sorted_df.groupBy(*partition_keys)
        .agg(*(F.sum(c).alias(c) for c in measures))
        .select(
            *partition_keys,
            *(
                (F.sum(c).over(offset_window) - col(c)).alias(f"_in{c}")
                for c in measures
            ),
        )
    )
    return (
        sorted_df.join(offsets_df, partition_keys)
        .withColumns(
            {c: F.sum(c).over(local_window) + col(f"_in{c}") for c in measures}
        )
        .select(*rows.columns, *measures)
    )


def top_k(rows: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows with ``rank_no`` first. Each task emits only its local top k."""
    rank = row_number().over(Window.orderBy(*order_by))
    return rows.orderBy(*order_by).limit(k).select(rank.alias("rank_no"), "*")


def is_max(measure: Column) -> Column:
    """Flag every row tied for the maximum. Uses a global window; for small report tables only."""
    return coalesce(measure == F.max(measure).over(Window.partitionBy()), lit(False))
