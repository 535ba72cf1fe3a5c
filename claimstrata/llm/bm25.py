"""A BM25 inverted index that evaluates query batches with block-max WAND (Ding and Suel, 2011).

Terms, entries and queries have zero-based integer IDs. Each entry's score is normalized by its
score against its own text, so one threshold works for both short and long entries.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from claimstrata.llm.words import sizes_to_offsets, distinct, expand_runs

K1 = 1.2
B = 0.75
BLOCK_POSTINGS = 16
# Maximum fraction of the threshold credited to an entry for its pruned, most common terms.
PRUNING_THRESHOLD_RATIO = 0.6

# A cursor packs (query, entry, posting) into one integer that sorts by query, then by entry.
_POSTING_BITS = 27
_ENTRY_BITS = 24
_QUERY_BITS = 12
_QUERY_SHIFT = _POSTING_BITS + _ENTRY_BITS
# Impacts are stored as fixed-point integers so that bounds and scores sum exactly.
_FIXED_POINT_SCALE = 2**24


class _PostingLists:
    """Concatenated posting lists, each terminated by a sentinel one past the last entry ID."""

    def __init__(
        self, keys: np.ndarray, impacts: np.ndarray, num_terms: int, num_entries: int
    ):
        """Build the posting lists from packed (term, entry) keys and their impacts."""
        self.size = num_entries
        keys = np.append(keys, np.arange(num_terms) << _ENTRY_BITS | num_entries)
        if num_entries >= 2 ** _ENTRY_BITS or len(keys) >= 2**_POSTING_BITS:
            raise ValueError("too many entries for one index")
        order = np.argsort(keys)
        self._keys = keys[order]
        self._impact = np.pad(impacts, (0, num_terms))[order]
        term, self._entry = np.divmod(self._keys, 2**_ENTRY_BITS)

        # Store list and block bounds per posting so that each takes a single lookup.
        list_lengths = np.bincount(term, minlength=num_terms)
        self._first = sizes_to_offsets(list_lengths)[:-1]
        self._list_max = np.maximum.reduceat(self._impact, self._first)[term]
        is_block_start = expand_runs(list_lengths)[1] % BLOCK_POSTINGS == 0
        block = np.cumsum(is_block_start) - 1
        block_starts = np.flatnonzero(is_block_start)
        self._block_max = np.maximum.reduceat(self._impact, block_starts)[block]
        self._block_last = np.maximum.reduceat(self._entry, block_starts)[block]

    def reaching(
        self, query: np.ndarray, term: np.ndarray, min_score: int
    ) -> np.ndarray:
        """Return query (row 0) and entry (row 1) pairs whose impacts sum to at least ``min_score``."""
        batch_ids = query >> _QUERY_BITS
        hits = [np.zeros((2, 0), np.int64)]
        for batch_id in distinct(batch_ids):
            batch = slice(*batch_ids.searchsorted([batch_id, batch_id + 1]))
            query_offset = batch_id << _QUERY_BITS
            cursors = self._cursors(
                query[batch] - query_offset, self._first[term[batch]]
            )
            while len(cursors):
                cursors, new_hits = self._advance(np.sort(cursors), min_score)
                hits.append(new_hits + [[query_offset], [0]])
        return np.concatenate(hits, axis=1)

    def _cursors(self, query: np.ndarray, posting: np.ndarray) -> np.ndarray:
        return query << _QUERY_SHIFT | self._entry[posting] << _POSTING_BITS | posting

    def _seek(self, posting: np.ndarray, entry: np.ndarray) -> np.ndarray:
        """Return the first posting at or after ``entry`` in each given posting's list."""
        return self._keys.searchsorted(
            self._keys[posting] - self._entry[posting] + entry
        )

    def _advance(
        self, cursors: np.ndarray, min_score: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run one WAND step per query and return the remaining cursors and (query, entry) hits."""
        posting = cursors & (2**_POSTING_BITS - 1)
        query_entry_keys = cursors >> _POSTING_BITS
        starts = np.flatnonzero(np.diff(cursors >> _QUERY_SHIFT, prepend=-1))
        ends = np.append(starts[1:], len(cursors))

        # The pivot is the first entry where the cumulative list upper bounds reach the threshold.
        cumulative_bound = sizes_to_offsets(self._list_max[posting])
        pivot = cumulative_bound.searchsorted(cumulative_bound[starts] + min_score) - 1
        has_pivot = pivot < ends
        is_active = np.repeat(has_pivot, ends - starts)
        starts = starts[has_pivot]
        ends = ends[has_pivot]
        pivot = pivot[has_pivot]
        query = cursors[pivot] >> _QUERY_SHIFT
        candidate = self._entry[posting[pivot]]
        pivot_end = query_entry_keys.searchsorted(query_entry_keys[pivot], "right")

        # The blocks that could contain the pivot give a tighter upper bound on its score.
        query_idx, offset = expand_runs(pivot_end - starts)
        cursor_idx = starts[query_idx] + offset
        group_starts = sizes_to_offsets(pivot_end - starts)[:-1]
        positions = self._seek(posting[cursor_idx], candidate[query_idx])
        can_match = (
            np.add.reduceat(self._block_max[positions], group_starts) >= min_score
        )

        # If that bound reaches the threshold, score the pivot and advance past it.
        score_idx = np.flatnonzero(
            can_match[query_idx] & (self._entry[positions] == candidate[query_idx])
        )
        score = np.bincount(
            query_idx[score_idx], self._impact[positions[score_idx]], len(query)
        ).astype(np.int64)
        positions[score_idx] += 1

        # Otherwise skip ahead: nothing can match until a block ends or the next cursor is reached.
        next_entry = self._entry[posting[np.minimum(pivot_end, len(cursors) - 1)]]
        skip_limit = np.where(pivot_end < ends, next_entry, self.size)
        skip_target = np.minimum(
            np.minimum.reduceat(self._block_last[positions], group_starts) + 1,
            skip_limit,
        )
        skip_idx = np.flatnonzero(~can_match[query_idx])
        positions[skip_idx] = self._seek(
            positions[skip_idx], skip_target[query_idx[skip_idx]]
        )

        cursors[cursor_idx] = self._cursors(query[query_idx], positions)
        is_active[cursor_idx] = self._entry[positions] < self.size
        return cursors[is_active], np.stack([query, candidate])[:, score >= min_score]


class Bm25Index:
    """An index that retrieves all entries scoring at least a positive ``threshold`` (no top-k limit).

    Passages are long queries, and the posting lists of their common terms would make WAND evaluate
    nearly every entry. Each entry's most common terms are therefore pruned from the lists and
    assumed to match. Entries that reach the remaining threshold are then rescored on all terms.
    """

    def __init__(self, entries: Sequence[np.ndarray], num_terms: int, threshold: float):
        """Index ``entries``, each a non-empty sequence of term IDs."""
        lengths = np.array([len(entry) for entry in entries], np.int64)
        entry_ids = expand_runs(lengths)[0]
        occurrences = entry_ids << 32 | np.concatenate([entry_ids[:0], *entries])
        keys, term_freq = np.unique(occurrences, return_counts=True)
        entry, term = np.divmod(keys, 2**32)
        idf = np.log((len(entries) + 1) / (np.bincount(term)[term] + 0.5))
        relative_length = lengths[entry] * len(entries) / len(entry_ids)
        weight = (
            idf
            * term_freq
            * (K1 + 1)
            / (term_freq + K1 * (1 - B + B * relative_length))
        )

        idf_order = np.lexsort((idf, entry))
        self._threshold = threshold
        self._bounds = sizes_to_offsets(np.bincount(entry))
        self._term = term[idf_order]
        self._share = (weight / np.bincount(entry, weight)[entry])[idf_order]

        # Normalized weights sum to 1 per entry, so subtracting the entry ID resets the running sum.
        is_indexed = (
            np.cumsum(self._share) - entry > PRUNING_THRESHOLD_RATIO * threshold
        )
        remaining_threshold = (
            threshold - np.bincount(entry, self._share * ~is_indexed)[entry]
        )
        impacts = (self._share / remaining_threshold * _FIXED_POINT_SCALE).astype(
            np.int64
        ) + 1
        posting_keys = self._term << _ENTRY_BITS | entry
        self._lists = _PostingLists(
            posting_keys[is_indexed], impacts[is_indexed], num_terms, len(entries)
        )

    def search(
        self, query: np.ndarray, term: np.ndarray
    ) -> list[tuple[int, int, float]]:
        """Return all (query, entry, score) hits for the deduplicated (query, term) pairs."""
        query_keys = distinct(query.astype(np.int64) << 32 | term)
        queries, entries = self._lists.reaching(
            *np.divmod(query_keys, 2**32), _FIXED_POINT_SCALE
        )
        candidate_idx, offset = expand_runs(np.diff(self._bounds)[entries])
        positions = self._bounds[entries][candidate_idx] + offset
        lookup_keys = queries[candidate_idx] << 32 | self._term[positions]
        matches = (
            query_keys.take(query_keys.searchsorted(lookup_keys), mode="clip")
            == lookup_keys
        )
        scores = np.bincount(
            candidate_idx, self._share[positions] * matches, len(entries)
        )
        is_hit = scores >= self._threshold
        return list(
            zip(
                queries[is_hit].tolist(),
                entries[is_hit].tolist(),
                scores[is_hit].tolist(),
            )
        )
