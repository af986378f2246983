"""Simple-8b encoding: each word packs as many integers as fit in 60 bits, with a 4-bit selector giving the count.

Lists are split into blocks of ``BLOCK_LENGTH`` values and every block starts a new word, so blocks can be
decoded independently. Values wider than 60 bits are escaped by storing their top four bits in a separate,
preceding word. The escape word uses selector 0, whose payload is otherwise always zero.
"""

import numpy as np

from tallymill.llm.batches import Ragged, lengths_to_offsets, concat_ranges

BLOCK_LENGTH = 1024

# Values per word and bits per value, indexed by selector.
SELECTOR_COUNTS = (240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
SELECTOR_WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)

_SINGLE_VALUE_SELECTOR = len(SELECTOR_COUNTS) - 1
_PAYLOAD_BITS = np.uint64(60)
_PAYLOAD_MASK = np.uint64(2**60 - 1)


def block_counts(lengths: np.ndarray) -> np.ndarray:
    return -(-lengths // BLOCK_LENGTH)


def encode(lists: Ragged) -> Ragged:
    """Encode lists of unsigned integers. Returns the packed words of each block, in input order."""
    counts = block_counts(lists.lengths())
    block_starts = (
        np.repeat(lists.offsets[:-1], counts)
        + concat_ranges(np.zeros_like(counts), counts) * BLOCK_LENGTH
    )
    block_bounds = np.append(block_starts, len(lists.values))
    selectors = _densest_selectors(lists.values, block_starts)
    word_starts = _word_starts(selectors, block_bounds)
    words = _pack(lists.values, word_starts, selectors[word_starts])

    top_bits = lists.values[word_starts].astype(np.uint64) >> _PAYLOAD_BITS
    escaped = np.flatnonzero(top_bits)
    block_offsets = np.searchsorted(word_starts, block_bounds)
    return Ragged(
        np.insert(words, escaped, top_bits[escaped]),
        block_offsets + np.searchsorted(escaped, block_offsets),
    )


def decode(words: np.ndarray) -> np.ndarray:
    """Decode complete blocks, vectorizing over all words that share a selector."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    is_escape = (selectors == 0) & (words != 0)
    offsets = lengths_to_offsets(
        np.where(is_escape, 0, np.array(SELECTOR_COUNTS)[selectors])
    )
    values = np.zeros(offsets[-1], np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        width = SELECTOR_WIDTHS[selector]
        word_indices = np.flatnonzero(selectors == selector)
        payloads = words[word_indices]
        word_starts = offsets[word_indices]
        for slot in range(SELECTOR_COUNTS[selector] if width else 0):
            values[word_starts + slot] = (
                payloads >> np.uint64(slot * width)
            ) & np.uint64(2**width - 1)
    values[offsets[:-1][is_escape]] |= words[is_escape] << _PAYLOAD_BITS
    return values


def _densest_selectors(values: np.ndarray, block_starts: np.ndarray) -> np.ndarray:
    """For each start position, return the selector that packs the most values without crossing a block boundary."""
    selectors = np.full(len(values), _SINGLE_VALUE_SELECTOR, np.uint8)
    is_block_start = np.zeros(len(values), bool)
    is_block_start[block_starts] = True
    block_ids = np.cumsum(is_block_start, dtype=np.int32)
    window_max = values
    for selector in reversed(range(_SINGLE_VALUE_SELECTOR)):
        count = SELECTOR_COUNTS[selector]
        step = SELECTOR_COUNTS[selector] - SELECTOR_COUNTS[selector + 1]
        window_max = np.maximum(window_max[:-step], window_max[step:])
        fits = (window_max < 2 ** SELECTOR_WIDTHS[selector]) & (
            block_ids[: len(window_max)] == block_ids[count - 1 :]
        )
        if not fits.any():
            break
        # If a selector fits, so does every selector that packs fewer values.
        selectors[: len(fits)] -= fits
    return selectors


def _word_starts(selectors: np.ndarray, block_bounds: np.ndarray) -> np.ndarray:
    """Return the position of each word's first value, advancing all blocks in lockstep one word at a time."""
    steps = np.array(SELECTOR_COUNTS)
    is_word_start = np.zeros(len(selectors), bool)
    positions = block_bounds[:-1]
    ends = block_bounds[1:]
    while len(positions):
        is_word_start[positions] = True
        positions = positions + steps[selectors[positions]]
        active = positions < ends
        positions, ends = positions[active], ends[active]
    return np.flatnonzero(is_word_start)


def _pack(
    values: np.ndarray, word_starts: np.ndarray, selectors: np.ndarray
) -> np.ndarray:
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors)):
        width = SELECTOR_WIDTHS[selector]
        word_indices = np.flatnonzero(selectors == selector)
        positions = word_starts[word_indices]
        payloads = np.zeros(len(word_indices), np.uint64)
        for slot in range(SELECTOR_COUNTS[selector] if width else 0):
            payloads |= values[positions + slot].astype(np.uint64) << np.uint64(
                slot * width
            )
        words[word_indices] |= payloads & _PAYLOAD_MASK
    return words
