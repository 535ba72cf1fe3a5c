"""A deterministic automaton that accepts exactly the token sequences that BPE can produce.

The construction follows Berglund, Martens and van der Merwe (2024). It starts with one state that
loops on every base symbol, and applies one gadget per merge ``left + right``, in order:

1. For each arc labelled ``left``, add a sibling arc for the merged token to ``right``'s target.
2. Redirect the ``left`` arcs to a copy of their old target that has no arc for ``right``.

Each word then matches exactly one path, whose arc labels are its tokens.
"""

from __future__ import annotations

from array import array
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

SymbolSequence = tuple[int, ...]

ALPHABET_SIZE = 512


class _AutomatonBuilder:
    """Builds the automaton, storing each state as a delta from the state it was copied from."""

    def __init__(self, base_tokens: Sequence[int]):
        self.base_tokens = base_tokens
        # All arcs with the same label lead to the same state.
        self.target = dict.fromkeys(base_tokens, 0)
        # Token -> its children (merged tokens with it as the left operand), in merge order.
        self.beside: dict[int, list[int]] = {token: [] for token in base_tokens}
        # Merged token -> (parent token, index among the parent's children).
        self.put_beside: dict[int, tuple[int, int]] = {}
        # For each non-initial state: (source state, removed label, that label's child count at
        # copy time). Children added later get no arc from this state.
        self.copies: list[tuple[int, int, int]] = []

    def has_arc(self, state: int, label: int) -> bool:
        """Return whether ``state`` has an arc for ``label``, accounting for removed ancestors."""
        child_indices = {label: len(self.copies)}
        while label in self.put_beside:
            label, child_idx = self.put_beside[label]
            child_indices[label] = child_idx
        while state:
            state, removed_label, n_children = self.copies[state - 1]
            if (
                removed_label in child_indices
                and child_indices[removed_label] >= n_children
            ):
                return False
        return True

    def apply_gadget(self, left: int, right: int, merged: int) -> None:
        """Accept ``merged`` in place of ``left`` then ``right``, if any path has that pair."""
        if (
            left in self.target
            and right in self.target
            and self.has_arc(self.target[left], right)
        ):
            self.copies.append((self.target[left], right, len(self.beside[right])))
            self.put_beside[merged] = left, len(self.beside[left])
            self.beside[left].append(merged)
            self.beside[merged] = []
            self.target[merged] = self.target[right]
            self.target[left] = len(self.copies)

    def columns(self) -> tuple[dict[int, int], dict[int, int]]:
        """Assign columns to labels by preorder traversal, visiting the newest child first.

        Returns each label's column and the exclusive end column of its subtree.
        """
        column, subtree_end = {}, {}
        stack = [(token, False) for token in self.base_tokens]
        while stack:
            token, visited = stack.pop()
            if visited:
                subtree_end[token] = len(column)
            else:
                column[token] = len(column)
                stack += [
                    (token, True),
                    *((child, False) for child in self.beside[token]),
                ]
        return column, subtree_end

    def table(self) -> tuple[dict[int, int], dict[int, array]]:
        """Return the label columns and, per reachable state, the boundaries of ranges without arcs.

        With this column order each gadget clears one contiguous range of a row, so a transition
        table with billions of cells fits in a few megabytes. Unreachable tokens map to one extra
        column that is empty in every row.
        """
        column, subtree_end = self.columns()
        rows = {}
        for state in {0, *self.target.values()}:
            gaps, source_state = [], state
            while source_state:
                source_state, label, n_children = self.copies[source_state - 1]
                stop = (
                    column[self.beside[label][n_children - 1]]
                    if n_children
                    else subtree_end[label]
                )
                gaps.append((column[label], stop))
            rows[state] = boundaries = array("i")
            for start, stop in sorted(gaps):
                if boundaries and start <= boundaries[-1]:
                    boundaries[-1] = max(boundaries[-1], stop)
                else:
                    boundaries.extend((start, stop))
            boundaries.append(len(column))
        return column, rows


@dataclass(frozen=True)
class TokenAutomaton:
    """Compiled transition tables. Each state holds the sorted boundaries of ranges without arcs."""

    column: array
    target: list[array]
    length: array
    # Trie of the labels: its edges, and the longest label that is a prefix of each node's path.
    edges: dict[int, int]
    longest: array
    # For each token, the longest label that is a proper prefix of it, or -1.
    shorter: array

    @classmethod
    def compile(
        cls, symbols: Mapping[int, int], merges: Sequence[tuple[int, int, int]]
    ) -> TokenAutomaton:
        """Build the automaton from base token symbols and ``(left, right, merged)`` merge rules."""
        builder = _AutomatonBuilder(list(symbols))
        sequences: dict[int, SymbolSequence] = {
            token: (symbol,) for token, symbol in symbols.items()
        }
        for left, right, merged in merges:
            if left not in sequences or right not in sequences or merged in sequences:
                raise ValueError(
                    f"token {merged} must be merged once, from earlier tokens"
                )
            builder.apply_gadget(left, right, merged)
            sequences[merged] = sequences[left] + sequences[right]
        column, rows = builder.table()

        tokens = range(max(sequences) + 1)
        no_arcs = array("i", [0])
        edges = {}
        longest = array("i", [-1])
        shorter = array("i", [-1] * len(tokens))
        for token in sorted(builder.target, key=lambda token: len(sequences[token])):
            node = 0
            for symbol in sequences[token]:
                parent = node
                node = edges.setdefault(node * ALPHABET_SIZE + symbol, len(longest))
                if node == len(longest):
                    longest.append(longest[parent])
            shorter[token], longest[node] = longest[node], token
        return cls(
            array("i", (column.get(token, len(column)) for token in tokens)),
            [rows.get(builder.target.get(token), no_arcs) for token in tokens],
            array("i", (len(sequences.get(token, ())) for token in tokens)),
            edges,
            longest,
            shorter,
        )

    def path(self, word: Sequence[int]) -> list[int]:
        """Return the tokens on the unique path that matches ``word``.

        Uses greedy longest match with backtracking. Each prefix matches only one path, so no
        position is visited twice and the running time is linear in the word length.
        """
        column = self.column
        target = self.target
        edges = self.edges
        shorter = self.shorter
        tokens = []
        state = ()
        position = 0
        size = len(word)
        while position < size:
            node, lookahead = 0, position
            while lookahead < size and (
                child := edges.get(node * ALPHABET_SIZE + word[lookahead])
            ):
                node, lookahead = child, lookahead + 1
            token = self.longest[node]
            while token < 0 or bisect_right(state, column[token]) & 1:
                if token < 0:
                    token = tokens.pop()
                    position -= self.length[token]
                    state = target[tokens[-1]] if tokens else ()
                token = shorter[token]
            tokens.append(token)
            state = target[token]
            position = position + self.length[token]
        return tokens
