"""Vectorized byte-pair encoding using speculative tokenization and verification.

Greedy longest match proposes candidate tokens for each word. A token sequence is the correct
encoding if and only if every adjacent pair is compatible, meaning that encoding the pair's text
alone reproduces the pair (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). All
pairs are checked at once, and only the words that fail fall back to merging in rank order.
"""

import heapq
from functools import cached_property

import numpy as np
import pandas as pd

from milepost.llm.frames import lengths_to_offsets, concat_ranges

_NO_TOKEN = -1
# Words up to this length are merged as a vectorized batch; longer ones individually, in O(n log n).
_SHORT_WORD_LENGTH = 48


class MergeTable:
    """A tokenizer's BPE merge rules, given as (left, right, merged) rows in rank order."""

    def __init__(self, merges: np.ndarray, n_tokens: int):
        self._n_tokens = n_tokens
        self._n_merges = len(merges)
        self._left, self._right, self._merged = (
            merges.astype(np.int64).reshape(-1, 3).T.copy()
        )
        self._pairs = pd.Index(self._left * n_tokens + self._right)
        ranks = np.arange(self._n_merges)
        self._made_at = np.full(n_tokens, -1)
        self._made_at[self._merged] = ranks
        max_part_ranks = np.maximum(
            self._made_at[self._left], self._made_at[self._right]
        )
        if np.any(self._made_at[self._merged] != ranks) or np.any(
            max_part_ranks >= ranks
        ):
            raise ValueError(
                "Each token must be made by one merge, after the merges of its parts."
            )
        self._edges, self._token_after_edge = self._build_trie()

    def encode(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated non-empty words, returning the tokens and per-word token counts."""
        starts = lengths_to_offsets(lengths)[:-1]
        word_ids = np.repeat(np.arange(len(lengths)), lengths)
        tokens = self.propose(symbols, starts, (starts + lengths)[word_ids])

        positions = np.flatnonzero(tokens != _NO_TOKEN)
        same_word = word_ids[positions[:-1]] == word_ids[positions[1:]]
        left = positions[:-1][same_word]
        right = positions[1:][same_word]
        failed = np.unique(
            word_ids[left[~self.compatible(tokens[left], tokens[right])]]
        )

        tokens[concat_ranges(starts[failed], lengths[failed])] = _NO_TOKEN
        short_words = failed[lengths[failed] <= _SHORT_WORD_LENGTH]
        long_words = failed[lengths[failed] > _SHORT_WORD_LENGTH]
        self._merge_short_words(
            symbols, starts[short_words], lengths[short_words], tokens
        )
        for start, length in zip(starts[long_words], lengths[long_words]):
            merged = self._merge_long_word(symbols[start : start + length].tolist())
            tokens[start : start + length] = merged
        is_token = tokens != _NO_TOKEN
        return tokens[is_token], np.bincount(word_ids[is_token], minlength=len(lengths))

    def propose(
        self, symbols: np.ndarray, starts: np.ndarray, word_ends: np.ndarray
    ) -> np.ndarray:
        """Return the greedy longest-match tokens, each stored at the index of its first symbol."""
        longest = symbols.copy()
        ends = np.arange(1, len(symbols) + 1)
        positions = np.arange(len(symbols))
        nodes = symbols
        depth = 1
        while len(positions):
            active = positions + depth < word_ends[positions]
            positions = positions[active]
            nodes = nodes[active]
            edges = self._edges.get_indexer(
                nodes * self._n_tokens + symbols[positions + depth]
            )
            positions = positions[edges >= 0]
            edges = edges[edges >= 0]
            depth = depth + 1
            nodes = self._n_tokens + edges
            node_tokens = self._token_after_edge[edges]
            matched = positions[node_tokens != _NO_TOKEN]
            longest[matched], ends[matched] = (
                node_tokens[node_tokens != _NO_TOKEN],
                matched + depth,
            )

        tokens = np.full(len(symbols), _NO_TOKEN)
        positions = starts
        while len(positions):
            tokens[positions] = longest[positions]
            positions = ends[positions[ends[positions] < word_ends[positions]]]
        return tokens

    def compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray | None = None
    ) -> np.ndarray:
        """Return a mask of the token pairs with no merge across their boundary.

        If ``rank_limit`` is given, only merges with a lower rank are considered.

        The merges that produced the two tokens are undone in reverse order. At each step, the two
        subtokens at the boundary must not merge earlier than the merge that was just undone. Ties
        in rank go to the leftmost merge.
        """
        rank_limit = self._n_merges if rank_limit is None else rank_limit
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        while len(pending):
            would_merge = self._rank(left, right) < rank_limit
            is_compatible[pending[would_merge]] = False
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            active = ~would_merge & (np.maximum(left_rank, right_rank) >= 0)
            pending = pending[active]
            left = left[active]
            right = right[active]
            left_rank = left_rank[active]
            right_rank = right_rank[active]
            undo_left = left_rank > right_rank
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)
            left = np.where(undo_left, self._right[left_rank], left)
            right = np.where(undo_left, right, self._left[right_rank])
        return is_compatible

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or the number of merges if the pair has no merge rule."""
        ranks = self._pairs.get_indexer((left * self._n_tokens + right).ravel())
        return np.where(ranks < 0, self._n_merges, ranks).reshape(left.shape)

    def _build_trie(self) -> tuple[pd.Index, np.ndarray]:
        """Build a trie of the tokens that encode to themselves.

        Edge ``e`` leads to node ``n_tokens + e``.
        """
        is_valid = self.compatible(self._left, self._right, np.arange(self._n_merges))
        token_symbols = {
            symbol: [symbol] for symbol in np.flatnonzero(self._made_at < 0).tolist()
        }
        edges, token_by_edge = {}, {}
        merges = np.column_stack([self._left, self._right, self._merged])[is_valid]
        for left, right, token in merges.tolist():
            if left in token_symbols and right in token_symbols:
                node, *rest = token_symbols[token] = (
                    token_symbols[left] + token_symbols[right]
                )
                for symbol in rest:
                    edge = edges.setdefault(node * self._n_tokens + symbol, len(edges))
                    node = self._n_tokens + edge
                token_by_edge[edge] = token
        edge_tokens = [token_by_edge.get(edge, _NO_TOKEN) for edge in range(len(edges))]
        return pd.Index(list(edges), dtype=np.int64), np.array(edge_tokens, np.int64)

    def _merge_short_words(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        tokens: np.ndarray,
    ) -> None:
        """Merge words as matrix rows, dropping one column per step. Updates ``tokens`` in place."""
        max_width = lengths.max(initial=0)
        rows = np.empty((0, max_width), np.int64)
        row_starts = starts[:0]
        for width in range(max_width, 1, -1):
            columns = np.arange(width)
            new_starts = starts[lengths == width]
            rows = np.vstack([rows, symbols[new_starts[:, None] + columns]])
            row_starts = np.concatenate([row_starts, new_starts])
            ranks = self._rank(rows[:, :-1], rows[:, 1:])
            merge_cols = ranks.argmin(axis=1)
            min_ranks = ranks.min(axis=1)
            done = min_ranks == self._n_merges
            tokens[row_starts[done, None] + columns] = rows[done]
            rows = rows[~done]
            row_starts = row_starts[~done]
            merge_cols = merge_cols[~done]
            rows[np.arange(len(rows)), merge_cols] = self._merged[min_ranks[~done]]
            rows = rows[columns != merge_cols[:, None] + 1].reshape(-1, width - 1)
        tokens[row_starts] = rows.ravel()

    def _merge_long_word(self, tokens: list[int]) -> list[int]:
        """Merge one word using a min-heap of adjacent pairs.

        Each token is stored at the index of its first symbol.
        """
        length, heap = len(tokens), []
        prev_pos = list(range(-1, length))
        next_pos = list(range(1, length + 1))

        def get_pair_rank(pos: int) -> int | None:
            if pos < 0 or tokens[pos] == _NO_TOKEN or next_pos[pos] == length:
                return None
            return self._rank_of_pair.get(
                tokens[pos] * self._n_tokens + tokens[next_pos[pos]]
            )

        def push_candidate(pos: int) -> None:
            if (rank := get_pair_rank(pos)) is not None:
                heapq.heappush(heap, rank * length + pos)

        for pos in range(length):
            push_candidate(pos)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), length)
            if rank == get_pair_rank(pos):
                right_pos = next_pos[pos]
                tokens[pos], tokens[right_pos] = int(self._merged[rank]), _NO_TOKEN
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return tokens

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}
