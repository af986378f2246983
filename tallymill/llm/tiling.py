"""Greedy string tiling with Karp-Rabin hashes. See Wise, "Running Karp-Rabin Matching and Greedy String Tiling"."""

from collections import deque
from typing import NamedTuple

import numpy as np

from tallymill.llm.batches import lengths_to_offsets, permute_hashes

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)


class Tile(NamedTuple):
    item_start: int
    document_start: int
    length: int


def greedy_tiles(item: np.ndarray, document: np.ndarray, min_match: int) -> list[Tile]:
    """Find matching token spans in the item and document, longest first, using each token at most once.

    Ties are broken by the earliest start in the item, then in the document.
    """
    item_state = _TilingState(item)
    doc_state = _TilingState(document)
    tiles, length = [], min(len(item), len(document))
    while (
        length := _longest_match_length(item_state, doc_state, min_match, length)
    ) >= min_match:
        (item_starts, item_hashes), (doc_starts, doc_hashes) = item_state.free_windows(
            length
        ), doc_state.free_windows(length)
        is_shared = np.isin(doc_hashes, item_hashes)
        doc_starts_by_hash: dict[int, deque[int]] = {}
        for start, window_hash in zip(
            doc_starts[is_shared].tolist(), doc_hashes[is_shared].tolist()
        ):
            doc_starts_by_hash.setdefault(window_hash, deque()).append(start)
        for start, window_hash in zip(item_starts.tolist(), item_hashes.tolist()):
            if window_hash in doc_starts_by_hash and item_state.is_free(start, length):
                doc_start = doc_state.first_free(
                    doc_starts_by_hash[window_hash], item[start : start + length]
                )
                if doc_start is not None:
                    item_state.marked[start : start + length] = doc_state.marked[
                        doc_start : doc_start + length
                    ] = True
                    tiles.append(Tile(start, doc_start, length))
        length -= 1
    return tiles


class _TilingState:
    """A token sequence with a mask of tiled tokens and prefix sums for hashing any window in constant time."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.marked = np.zeros(len(tokens), bool)
        self._sums = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(
            permute_hashes(tokens.astype(np.uint64), 0) * _powers(_BASE, len(tokens)),
            out=self._sums[1:],
        )
        self._inverse_powers = _powers(_INVERSE_BASE, len(tokens))

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and hashes of all windows with no marked tokens."""
        cumulative_marks = lengths_to_offsets(self.marked)
        starts = np.flatnonzero(cumulative_marks[length:] == cumulative_marks[:-length])
        return (
            starts,
            (self._sums[starts + length] - self._sums[starts])
            * self._inverse_powers[starts],
        )

    def is_free(self, start: int, length: int) -> bool:
        """Return whether the window is unmarked. Checking its endpoints suffices, since no earlier tile is shorter."""
        return not (self.marked[start] or self.marked[start + length - 1])

    def first_free(self, starts: deque[int], pattern: np.ndarray) -> int | None:
        """Find the first unmarked window equal to ``pattern``, comparing tokens to rule out hash collisions."""
        length = len(pattern)
        while starts and not self.is_free(starts[0], length):
            starts.popleft()
        unmarked_starts = (start for start in starts if self.is_free(start, length))
        return next(
            (
                start
                for start in unmarked_starts
                if np.array_equal(self.tokens[start : start + length], pattern)
            ),
            None,
        )


def _longest_match_length(
    item_state: _TilingState, doc_state: _TilingState, min_length: int, max_length: int
) -> int:
    """Binary search for the longest unmarked windows with equal hashes. The result is below ``min_length`` if none."""
    best_length, length = min_length - 1, max_length
    while best_length < max_length:
        if np.isin(
            item_state.free_windows(length)[1], doc_state.free_windows(length)[1]
        ).any():
            best_length = length
        else:
            max_length = length - 1
        length = (
            (best_length + max_length + 1) // 2
            if best_length >= min_length
            else min_length
        )
    return best_length


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
