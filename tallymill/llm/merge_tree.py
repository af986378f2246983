"""Byte-pair encoding (BPE) merges using a segment tree.

Leaf ``i`` stores the rank of the pair starting at symbol ``i``, with ``i`` packed into the low bits. Each internal
node stores the minimum of its children, so the root identifies the leftmost pair with the lowest rank. A merge
updates three leaves and propagates each update to the root, so a word of n symbols takes O(n log n).
"""

from collections.abc import Mapping
from functools import cached_property

import numpy as np
import pandas as pd

from tallymill.llm.batches import Ragged, lengths_to_offsets, concat_ranges

GONE = -1

# Minimum number of words with the same tree height for vectorized merging to outweigh its overhead.
MIN_WORDS_IN_STEP = 32

_LEAVES_IN_STEP = 1 << 16
_POSITION_BITS = 32
_POSITION = (1 << _POSITION_BITS) - 1
_NO_PAIR = np.iinfo(np.int64).max


class Merges:
    """BPE merge table with rows of (left id, right id, merged id), ordered by rank."""

    def __init__(self, table: np.ndarray):
        self.merged = table[:, 2]
        self._pairs = pd.Index(table[:, 0] << 32 | table[:, 1])

    @cached_property
    def rank_of_pair(self) -> Mapping[int, int]:
        return dict(zip(self._pairs.tolist(), range(len(self._pairs))))

    def leaves(
        self, left: np.ndarray, right: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        ranks = self._pairs.get_indexer((left << 32 | right).ravel()).reshape(
            left.shape
        )
        return np.where(ranks < 0, _NO_PAIR, ranks << _POSITION_BITS | positions)


def merge_words(words: Ragged, merges: Merges) -> Ragged:
    """Apply merges to each word until no mergeable pair remains. Words are batched by tree height for vectorization."""
    symbols = words.values.astype(np.int64)
    lengths = words.lengths()
    heights = np.ceil(np.log2(np.maximum(lengths, 1))).astype(np.int64)
    for height in np.unique(heights[heights > 0]).tolist():
        word_indices = np.flatnonzero(heights == height)
        batch_size = max(MIN_WORDS_IN_STEP, _LEAVES_IN_STEP >> height)
        for batch in np.split(
            word_indices, range(batch_size, len(word_indices), batch_size)
        ):
            positions = concat_ranges(words.offsets[batch], lengths[batch])
            if len(batch) >= MIN_WORDS_IN_STEP:
                symbols[positions] = _merge_vectorized(
                    symbols[positions], lengths[batch], height, merges
                )
            else:
                symbols[positions] = np.concatenate(
                    [merge_word(words.row(i).tolist(), merges) for i in batch]
                )
    keep_mask = symbols != GONE
    return Ragged(
        symbols[keep_mask].astype(words.values.dtype),
        lengths_to_offsets(keep_mask)[words.offsets],
    )


def merge_word(symbols: list[int], merges: Merges) -> list[int]:
    """Apply merges to one word. Each merged token replaces its left symbol, and the right symbol is set to ``GONE``."""
    n_symbols = len(symbols)
    ranks = merges.rank_of_pair
    n_leaves = 1 << n_symbols.bit_length()
    symbols = [*symbols, GONE]
    next_pos = list(range(1, n_symbols + 2))
    prev_pos = list(range(-1, n_symbols))
    tree = [_NO_PAIR] * (2 * n_leaves)

    def compute_leaf(position: int) -> int:
        rank = ranks.get(symbols[position] << 32 | symbols[next_pos[position]])
        return _NO_PAIR if rank is None else rank << _POSITION_BITS | position

    def update(position: int) -> None:
        node = n_leaves + position
        value = compute_leaf(position)
        while node and tree[node] != value:
            tree[node] = value
            node, value = node >> 1, min(value, tree[node ^ 1])

    tree[n_leaves : n_leaves + n_symbols] = map(compute_leaf, range(n_symbols))
    for node in reversed(range(1, n_leaves)):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    while tree[1] != _NO_PAIR:
        left = tree[1] & _POSITION
        right = next_pos[left]
        symbols[left], symbols[right] = (
            int(merges.merged[tree[1] >> _POSITION_BITS]),
            GONE,
        )
        next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
        update(right)
        update(left)
        if left:
            update(prev_pos[left])
    return symbols[:-1]


def _merge_vectorized(
    content: np.ndarray, lengths: np.ndarray, height: int, merges: Merges
) -> np.ndarray:
    """Vectorized ``merge_word``: build one tree per word and apply every word's next merge in each iteration."""
    n_leaves, stride = 1 << height, 2 << height
    positions = np.arange(stride)
    symbol_mask = positions < lengths[:, None]
    symbols = np.full(symbol_mask.shape, GONE)
    symbols[symbol_mask] = content

    trees = np.empty(symbol_mask.shape, np.int64)
    trees[:, n_leaves:] = merges.leaves(
        symbols[:, :n_leaves], symbols[:, 1 : n_leaves + 1], positions[:n_leaves]
    )
    for width in (1 << level for level in reversed(range(height))):
        children = trees[:, 2 * width : 4 * width]
        trees[:, width : 2 * width] = np.minimum(children[:, ::2], children[:, 1::2])

    # The arrays are flat from here on, and ``offsets`` holds the start offset of each unfinished word.
    next_pos = np.tile(positions + 1, len(lengths))
    prev_pos = np.tile(np.maximum(positions - 1, 0), len(lengths))
    symbols = symbols.ravel()
    trees = trees.ravel()
    offsets = np.arange(len(lengths)) * stride
    while len(offsets := offsets[trees[offsets + 1] != _NO_PAIR]):
        roots = trees[offsets + 1]
        left = roots & _POSITION
        right = next_pos[offsets + left]
        successor = next_pos[offsets + right]
        symbols[offsets + left], symbols[offsets + right] = (
            merges.merged[roots >> _POSITION_BITS],
            GONE,
        )
        next_pos[offsets + left], prev_pos[offsets + successor] = successor, left

        changed = np.stack([prev_pos[offsets + left], left, right])
        pairs = offsets + changed[:2]
        trees[pairs + n_leaves] = merges.leaves(
            symbols[pairs], symbols[offsets + next_pos[pairs]], changed[:2]
        )
        trees[offsets + right + n_leaves] = _NO_PAIR
        nodes = changed + n_leaves
        for _ in range(height):
            nodes >>= 1
            children = offsets + 2 * nodes
            trees[offsets + nodes] = np.minimum(trees[children], trees[children + 1])
    return symbols[symbol_mask.ravel()]
