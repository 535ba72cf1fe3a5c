"""Bloom filter for pruning a large table at scan time to rows that may match a set of keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

FILTER_WORDS = 2**22
BITS_PER_KEY = 2


def _bloom_address(key: Sequence[str]) -> tuple[str, str, str]:
    """Return SQL for a key's block index, word offset within the 64-word block, and bit mask."""
    key_hash = f"xxhash64({', '.join(key)})"
    word_index = f"pmod({key_hash}, {FILTER_WORDS})"
    bit_positions = (
        f"int(({key_hash} >> {32 + 6 * n}) & 63)" for n in range(BITS_PER_KEY)
    )
    mask = " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    return f"({word_index} >> 6)", f"int({word_index} & 63)", f"({mask})"


class KeyBloomFilter:
    """A blocked Bloom filter over all columns of ``keys_df``, stored as a table of non-zero words.

    It has at most ``FILTER_WORDS`` words regardless of the key count, so it is always broadcast.
    Each row packs up to 64 words, as one row per word would use several times the driver memory.
    More keys only raise the false positive rate: 1% at 14 million keys, 28% at 100 million.
    Rows are probed using the SQL expressions in ``probe``, which default to the key column names.
    """

    def __init__(self, keys_df: DataFrame, probe: Sequence[str] = ()):
        addresses_df = keys_df.selectExpr(*_bloom_address(keys_df.columns)).toDF(
            "_block", "place", "bits"
        )
        words_df = addresses_df.groupBy("_block", "place").agg(
            expr("bit_or(bits) AS word")
        )
        blocks_df = words_df.groupBy("_block").agg(
            expr("bit_or(shiftleft(1L, place)) AS _places"),
            expr("sort_array(collect_list(struct(place, word))).word AS _words"),
        )
        self._blocks = broadcast(blocks_df)

        block, offset, mask = _bloom_address(probe or keys_df.columns)
        word = f"get(_words, bit_count(_places & ~shiftleft(-1L, {offset})))"
        self._in_block = expr(f"{block} = _block")
        self._is_set = expr(
            f"IF(bit_get(_places, {offset}) = 1, (~{word} & {mask}) = 0, false)"
        )

    def marking(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a boolean column ``name``: true for all matching keys and for false positives."""
        joined_df = rows.join(self._blocks, self._in_block, "left")
        return joined_df.withColumn(name, self._is_set).drop(*self._blocks.columns)

    def passing(self, rows: DataFrame) -> DataFrame:
        """Return the rows that may match a key: those that :meth:`marking` flags as true."""
        return rows.join(self._blocks, self._in_block & self._is_set, "semi")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows that definitely match no key: the exact complement of :meth:`passing`."""
        return rows.join(self._blocks, self._in_block & self._is_set, "anti")
