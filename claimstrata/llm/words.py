"""Vectorised word tokenisation and hashing that operates directly on Arrow buffers."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_ALPHANUMERIC = np.array([byte > 127 or bytes([byte]).isalnum() for byte in range(256)])
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

# The increment and the two multipliers of SplitMix64.
_GAMMA, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_idx = np.repeat(np.arange(len(sizes)), sizes)
    return run_idx, np.arange(len(run_idx)) - sizes_to_offsets(sizes)[run_idx]


def iter_blocks(
    offsets: np.ndarray, size: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Split runs into blocks, yielding each block's slice, run indices and relative run starts."""
    for start in range(0, offsets[-1], size):
        stop = min(start + size, offsets[-1])
        local_offsets = np.clip(offsets, start, stop) - start
        run_idx = np.flatnonzero(np.diff(local_offsets))
        yield slice(start, stop), run_idx, local_offsets[run_idx]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order, using a single sort."""
    ordered = np.sort(values, axis=None)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def find_indices(value_set: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is not found."""
    return pc.index_in(pa.array(values), pa.array(value_set)).fill_null(-1).to_numpy()


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


@dataclass(frozen=True)
class Words:
    """Words as byte ranges of ``data``. Text ``i`` contains words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def verbatim(cls, texts: pa.Array) -> Words:
        """Split on ASCII whitespace, preserving case and punctuation."""
        return cls._runs(texts, _NOT_SPACE)

    @classmethod
    def normalised(cls, texts: pa.Array) -> Words:
        """Split into lowercase alphanumeric words, or characters for scripts without spaces."""
        texts = pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\pL\pN\pM\x00-\x7f]", " "
        )
        unspaced_regex = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"
        return cls._runs(
            pc.replace_substring_regex(texts, unspaced_regex, r" \0 "), _ALPHANUMERIC
        )

    @classmethod
    def _runs(cls, texts: pa.Array, is_word_byte: np.ndarray) -> Words:
        padded_texts = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        data, text_offsets = utf8_bytes(padded_texts)
        boundaries = np.flatnonzero(np.diff(is_word_byte[data], prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2]
        return cls(
            np.pad(data, (0, 8)),
            starts,
            ends - starts,
            starts.searchsorted(text_offsets),
        )

    def regrouped(self, offsets: np.ndarray) -> Words:
        """Regroup the words ``offsets[0]:offsets[-1]`` into texts delimited by ``offsets``."""
        span = slice(offsets[0], offsets[-1])
        return Words(
            self.data, self.starts[span], self.lengths[span], offsets - offsets[0]
        )

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each start offset as a little-endian integer."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        lane_counts = (self.lengths + 7) // 8
        word_idx, lane = expand_runs(lane_counts)
        values = self._read(
            self.starts[word_idx] + 8 * lane, self.lengths[word_idx] - 8 * lane
        )
        mixed = mix64(values + (lane + 1).astype(np.uint64) * _GAMMA)
        return np.add.reduceat(
            mixed, sizes_to_offsets(lane_counts)[:-1]
        ) + self.lengths.astype(np.uint64)

    def stem_hashes(self, sizes: tuple[int, ...]) -> list[np.ndarray]:
        """Hash each word's prefix for every prefix length in ``sizes`` (at most eight bytes)."""
        prefix = self._read(self.starts, self.lengths)
        salts = mix64(np.array(sizes, np.uint64))
        return [
            mix64((prefix & _LOW_BYTE_MASKS[size]) + salt)
            for size, salt in zip(sizes, salts)
        ]
