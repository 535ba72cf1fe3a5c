"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from claimstrata.operators.bloom import KeyBloomFilter
from claimstrata.sources.scratch import materialize

# Salt buckets are hashed to shuffle partitions, so they must be much smaller than one to balance.
SPLITS_PER_PARTITION = 16
MIN_PIECE_ROWS = 2_000


def spark_will_broadcast(lookup: DataFrame) -> bool:
    """Return whether ``lookup`` is within the session's auto-broadcast join threshold."""
    limit = (
        lookup.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= limit
    )


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join ``rows`` to ``keys``. A Bloom filter drops most non-matches before any shuffle."""
    candidates = (
        rows if spark_will_broadcast(keys) else KeyBloomFilter(keys).passing(rows)
    )
    return candidates.join(keys, keys.columns, "semi")


class SkewedRows:
    """The large side of many-to-one joins on the join keys ``on``.

    ``spread_by`` names columns that vary within a key. Their hash is a deterministic salt, so a
    retried task sends each row to the same partition. ``census`` can replace ``rows`` for hot key
    detection if it has a similar key distribution and is cheaper to read. Detection only affects
    partition balance, never the result.
    """

    def __init__(
        self,
        rows: DataFrame,
        on: Sequence[str],
        spread_by: Sequence[str],
        census: DataFrame | None = None,
    ):
        self._rows = rows
        self._on = list(on)
        self._spread_by = spread_by
        self._census = rows if census is None else census

    def join(
        self, lookup: DataFrame, how: str = "inner", strategy: str | None = None
    ) -> DataFrame:
        """Join (inner, left, semi or anti) to a ``lookup`` that has few rows per key.

        A lookup small enough to broadcast needs no shuffle, so skew does not matter. Otherwise
        each hot key is split into salt buckets, and only its lookup rows are replicated, once per
        bucket. ``strategy`` is a join hint for the shuffle join.
        """
        rows, on = self._rows, self._on
        if spark_will_broadcast(lookup):
            return rows.join(lookup, on, how)
        if self._hot_keys is not None:
            on = [*on, "_salt"]
            num_buckets = coalesce("_pieces", lit(1))
            rows = self._salted(rows, pmod(xxhash64(*self._spread_by), num_buckets))
            lookup = self._salted(lookup, explode(sequence(lit(0), num_buckets - 1)))
        return rows.join(lookup.hint(strategy) if strategy else lookup, on, how).drop(
            "_salt"
        )

    @cached_property
    def _hot_keys(self) -> DataFrame | None:
        """The keys that need more than one salt bucket, with their bucket counts.

        Their number is bounded by the target bucket count, 16 per shuffle partition, so they are
        safe to broadcast at any data size.
        """
        num_partitions = int(
            self._rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        key_counts = self._census.groupBy(*self._on).count()
        target_size = F.sum("count") / (num_partitions * SPLITS_PER_PARTITION)
        bucket_size = key_counts.select(
            greatest(target_size, lit(MIN_PIECE_ROWS))
        ).scalar()
        hot_keys = materialize(
            key_counts.select(
                *(col(name).alias(f"_hot_{name}") for name in self._on),
                ceil(col("count") / bucket_size).alias("_pieces"),
            ).filter("_pieces > 1")
        )
        return None if hot_keys.isEmpty() else hot_keys

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        join_condition = [
            col(name).eqNullSafe(col(f"_hot_{name}")) for name in self._on
        ]
        joined = df.join(broadcast(self._hot_keys), join_condition, "left")
        return joined.select(*df.columns, salt.alias("_salt"))


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    census: DataFrame | None = None,
    strategy: str | None = None,
) -> DataFrame:
    """Perform a single skew-safe many-to-one join; see :class:`SkewedRows`."""
    return SkewedRows(rows, on, spread_by, census).join(lookup, how, strategy)
