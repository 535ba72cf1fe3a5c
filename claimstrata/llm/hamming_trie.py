"""Task-local stage of the Hamming self-join, implemented as a pairwise traversal of trie nodes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

PAIRS_PER_STEP = 2**16


def union_groups(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place; ``roots`` maps each item to its set's minimum."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _smear_bits_right(values: np.ndarray) -> np.ndarray:
    """Set every bit below the most significant set bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | (values >> shift)
    return values


def _bisect_by_bit(
    keys: np.ndarray, low: np.ndarray, high: np.ndarray, bit: np.ndarray
):
    """Binary search each range for its first key with ``bit`` set; unset keys must come first."""
    while (low < high).any():
        middle = (low + high) // 2
        is_set = (keys[middle] & bit) != 0
        low = np.where(is_set, low, middle + 1)
        high = np.where(is_set, middle, high)
    return low


@dataclass(frozen=True)
class Tries:
    """Path-compressed binary tries, one for each run of ascending, distinct keys.

    A node covers the keys from ``first`` to ``last``, which differ only within the ``open_bits``
    mask. The mask is zero for leaves. Internal nodes have the children ``child`` and ``child + 1``.
    """

    first: np.ndarray
    last: np.ndarray
    open_bits: np.ndarray
    child: np.ndarray

    @classmethod
    def over(cls, keys: np.ndarray, offsets: np.ndarray) -> Tries:
        """Build the tries for all runs at once, level by level."""
        levels, n_nodes = [], 0
        first, last = offsets[:-1], offsets[1:] - 1
        while len(first):
            open_bits = _smear_bits_right(keys[first] ^ keys[last])
            is_internal = open_bits != 0
            n_nodes += len(first)
            levels.append(
                (first, last, open_bits, n_nodes + 2 * (np.cumsum(is_internal) - 1))
            )
            first = first[is_internal]
            last = last[is_internal]
            middle = _bisect_by_bit(
                keys, first, last, (open_bits[is_internal] >> 1) + 1
            )
            first = np.column_stack([first, middle]).ravel()
            last = np.column_stack([middle - 1, last]).ravel()
        return cls(*map(np.concatenate, zip(*levels)))


def link_close_keys(
    keys: np.ndarray, offsets: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return, for each key, the index of the smallest key in its connected component.

    Keys in the same run are linked if their Hamming distance is at most ``max_distance``.

    The traversal starts from the two children of every internal node. A node pair is pruned once
    the bits fixed in both nodes differ in more than ``max_distance`` positions, or once all their
    keys are already connected, which avoids quadratic cost on dense clusters. Otherwise the
    shallower node is expanded into its children. Batched depth-first traversal bounds memory use.
    """
    tries = Tries.over(keys, offsets)
    roots = np.arange(len(keys))
    root_run_ids = np.arange(len(keys))
    left_children = tries.child[tries.open_bits != 0]
    stack = [np.stack([left_children, left_children + 1])]
    while stack:
        pairs = stack.pop()
        if pairs.shape[1] > PAIRS_PER_STEP:
            stack.append(pairs[:, :-PAIRS_PER_STEP])
            pairs = pairs[:, -PAIRS_PER_STEP:]
        first = tries.first[pairs]
        open_bits = tries.open_bits[pairs]
        suffix_mask = open_bits[0] | open_bits[1]
        distances = np.bitwise_count((keys[first[0]] ^ keys[first[1]]) & ~suffix_mask)
        has_single_root = (root_run_ids[first] == root_run_ids[tries.last[pairs]]).all(
            axis=0
        )
        is_candidate = (distances <= max_distance) & ~(
            has_single_root & (roots[first[0]] == roots[first[1]])
        )

        if (is_leaf_match := is_candidate & (suffix_mask == 0)).any():
            union_groups(roots, *first[:, is_leaf_match])
            root_run_ids = np.cumsum(np.diff(roots, prepend=0) != 0)
        shallow_first = np.where(open_bits[0] >= open_bits[1], pairs, pairs[::-1])
        shallow, deep = shallow_first[:, is_candidate & ~is_leaf_match]
        if len(shallow):
            child = tries.child[shallow]
            stack.append(
                np.stack([np.concatenate([child, child + 1]), np.tile(deep, 2)])
            )
    return roots
