"""Prediction by partial matching (PPM) code lengths, with method C escapes and full exclusion.

An n-gram is packed into one integer with nine bits per symbol, the last symbol in the lowest bits.
A symbol is a byte value plus one, or the start-of-text marker. Dropping the lowest symbol of an
n-gram gives its context, and dropping the highest symbol of a context gives its parent in the tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from claimstrata.llm.words import iter_blocks, utf8_bytes

SYMBOL_BITS = 9
MAX_ORDER = 6
BLOCK_BYTES = 2**20

_START_SYMBOL = 257


def suffix_mask(num_symbols: int) -> int:
    """Return the bitmask that selects the last ``num_symbols`` symbols of an n-gram."""
    return 2 ** (SYMBOL_BITS * num_symbols) - 1


def iter_byte_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the n-grams, text indices and text start offsets of each block of bytes.

    There is one n-gram per byte, made up of that byte and the ``order`` preceding symbols.
    """
    data, bounds = utf8_bytes(texts)
    for block, text_idx, offsets in iter_blocks(bounds, BLOCK_BYTES):
        context_start = max(block.start - order, 0)
        symbols = data[context_start : block.stop].astype(np.int16) + 1
        text_starts = (
            bounds[(context_start <= bounds) & (bounds < block.stop)] - context_start
        )
        grams = np.zeros(len(symbols), np.int64)
        for lag in range(order + 1):
            grams |= np.left_shift(symbols, SYMBOL_BITS * lag, dtype=np.int64)
            symbols = np.roll(symbols, 1)
            symbols[text_starts] = _START_SYMBOL
        yield grams[block.start - context_start :], text_idx, offsets


def _search_sorted(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's index in the sorted ``keys``, clipped to range, and a match mask."""
    idx = np.minimum(keys.searchsorted(queries), len(keys) - 1)
    return idx, keys[idx] == queries


@dataclass(frozen=True)
class _ContextLevel:
    """All contexts of one length, and the counts of the bytes that followed them."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    # Number of distinct bytes seen after each context, which is also method C's escape count.
    kinds: np.ndarray
    # Total count of those bytes in the parent context, where they are excluded after an escape.
    excluded: np.ndarray


class ContextTree:
    """Static PPM context statistics for one language."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        """Build the tree from n-gram counts, which must include every suffix of each n-gram."""
        sort_idx = np.argsort(grams)
        grams, counts = grams[sort_idx], counts[sort_idx]
        self._levels: list[_ContextLevel] = []
        for length in range(MAX_ORDER + 1):
            span = slice(
                *grams.searchsorted(
                    [suffix_mask(length), suffix_mask(length + 1)], "right"
                )
            )
            if span.start == span.stop:
                break
            contexts, starts, num_distinct = np.unique(
                grams[span] >> SYMBOL_BITS, return_index=True, return_counts=True
            )
            parent_counts = counts[
                grams.searchsorted(grams[span] & suffix_mask(length))
            ]
            excluded = (
                np.add.reduceat(parent_counts, starts) if length else num_distinct
            )
            totals = np.add.reduceat(counts[span], starts)
            self._levels.append(
                _ContextLevel(
                    grams[span], counts[span], contexts, totals, num_distinct, excluded
                )
            )

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length, in bits, of the last byte of each n-gram.

        Coding starts in the longest known context and escapes to shorter ones until one contains
        the byte. After the empty context, it falls back to a uniform over non-excluded bytes.
        """
        probs = np.ones(len(grams))
        excluded = np.zeros(len(grams), np.int64)
        uncoded = np.ones(len(grams), bool)
        for length, level in reversed(list(enumerate(self._levels))):
            active_idx = np.flatnonzero(uncoded)
            suffixes = grams[active_idx] & suffix_mask(length + 1)
            context_idx, context_found = _search_sorted(
                level.contexts, suffixes >> SYMBOL_BITS
            )
            active_idx = active_idx[context_found]
            context_idx = context_idx[context_found]
            gram_idx, gram_found = _search_sorted(level.grams, suffixes[context_found])
            escapes = level.kinds[context_idx]
            denominator = level.totals[context_idx] - excluded[active_idx] + escapes
            probs[active_idx] *= (
                np.where(gram_found, level.counts[gram_idx], escapes) / denominator
            )
            excluded[active_idx], uncoded[active_idx] = (
                level.excluded[context_idx],
                ~gram_found,
            )
        probs[uncoded] /= 256 - excluded[uncoded]
        return -np.log2(probs)
