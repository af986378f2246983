"""Compact windows, based on Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale" (SIGMOD 2023).

In the Cartesian tree of a document's shingle hashes, each node is the minimum of the range its subtree spans.
Every passage that contains the node and lies within that range therefore has the node's hash as its MinHash,
so a single *window* represents all of them. Only nodes whose range can contain a full passage are needed.
For passages of ``width`` shingles, that is roughly ``2 / width`` of all nodes.
"""

from typing import NamedTuple

import numpy as np

from tallymill.llm.batches import permute_hashes

_POSITION_MASK = np.uint64(2**32 - 1)


class Windows(NamedTuple):
    """Parallel arrays of each window's document index, the position of its minimum, and its left and right extents."""

    owners: np.ndarray
    centres: np.ndarray
    before: np.ndarray
    after: np.ndarray


class Cells(NamedTuple):
    """Intervals of passage start positions (``firsts`` to ``lasts``, inclusive), each with one MinHash signature.

    ``centres`` holds the positions of the minima, with one row per hash function. The first row is the anchor
    used to align two cells with the same signature. Repetitive text can give a cell several such minima, in
    which case it has no anchor.
    """

    signatures: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray
    centres: np.ndarray
    is_anchored: np.ndarray


def build_compact_windows(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> Windows:
    """Build the windows spanning at least ``width`` hashes, where document ``i`` is ``hashes[starts[i]:ends[i]]``.

    The first document must start at 0. Hashes are compared by their upper 32 bits, with ties broken by
    leftmost position.
    """
    sort_keys = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    minima = _sliding_minimum(sort_keys, width)
    n_passages = np.maximum(ends - starts - width + 1, 0)
    run_lengths = np.column_stack(
        [n_passages, np.diff(starts, append=len(hashes)).clip(n_passages) - n_passages]
    )
    minima = minima[
        np.repeat(np.tile([True, False], len(starts)), run_lengths.ravel())[
            : len(minima)
        ]
    ]

    # Nodes spanning at least ``width`` hashes form the top of the tree, since ancestors always span larger ranges.
    centres = (
        np.concatenate([minima[:1], minima[1:][minima[1:] != minima[:-1]]])
        & _POSITION_MASK
    ).astype(np.int64)
    doc_indices = np.searchsorted(starts, centres, "right") - 1
    left, right = _bounding_ancestors(sort_keys[centres])
    first = np.maximum(np.append(centres, -1)[left] + 1, starts[doc_indices])
    last = np.minimum(np.append(centres, len(hashes))[right], ends[doc_indices]) - 1
    return Windows(doc_indices, centres, centres - first, last - centres)


def join_band_windows(
    shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int, band: range
) -> Cells:
    """Compute the interval join of the compact windows for all hash functions in an LSH ``band``.

    Each hash function's windows partition a document's passage start positions into intervals. Where intervals
    from all functions overlap, the passages share the same MinHash for each function and thus the same signature.
    """
    join_sides = []
    for seed in band:
        hashes = permute_hashes(shingles, seed)
        _, centres, before, after = build_compact_windows(hashes, starts, ends, width)
        firsts, lasts = centres - np.minimum(before, width - 1), centres + np.minimum(
            after - width + 1, 0
        )
        join_sides.append((firsts, lasts, centres, hashes[centres].view(np.int64)))
    firsts = np.sort(np.concatenate([side[0] for side in join_sides]))
    firsts = firsts[np.diff(firsts, prepend=-1) > 0]
    overlaps = [np.searchsorted(side[0], firsts, "right") - 1 for side in join_sides]
    lasts, centres, minima = (
        np.stack([side[n][idx] for side, idx in zip(join_sides, overlaps)])
        for n in (1, 2, 3)
    )
    return _merge_adjacent_cells(minima.sum(axis=0), firsts, lasts.min(axis=0), centres)


def _merge_adjacent_cells(
    signatures: np.ndarray, firsts: np.ndarray, lasts: np.ndarray, centres: np.ndarray
) -> Cells:
    """Merge adjacent cells with the same signature, so a run of one repeated word does not yield a cell per word."""
    is_boundary = np.ones(len(firsts) + 1, bool)
    is_boundary[1:-1] = (signatures[1:] != signatures[:-1]) | (
        firsts[1:] != lasts[:-1] + 1
    )
    is_run_start = is_boundary[:-1]
    is_run_end = is_boundary[1:]
    is_anchored = centres[0, is_run_start] == centres[0, is_run_end]
    return Cells(
        signatures[is_run_start],
        firsts[is_run_start],
        lasts[is_run_end],
        centres[:, is_run_start],
        is_anchored,
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _bounding_ancestors(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ancestors (nearest smaller values) bounding each Cartesian subtree, or -1 if none."""
    reversed_indices = _previous_smaller(values[::-1])[::-1]
    return _previous_smaller(values), np.where(
        reversed_indices < 0, -1, len(values) - 1 - reversed_indices
    )


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    return (
        _find_last_at_most(
            np.concatenate([np.zeros(1, values.dtype), values]),
            np.arange(len(values)),
            values,
        )
        - 1
    )


def _find_last_at_most(
    values: np.ndarray, max_indices: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """For each query ``i``, find the last index at or before ``max_indices[i]`` whose value is at most ``limits[i]``.

    ``values[0]`` must be 0. Unresolved queries recurse on pairwise minima, so each pass halves the array
    regardless of tree shape.
    """
    indices = max_indices.copy()
    pending = np.flatnonzero(values[max_indices] > limits)
    if len(pending):
        limits = limits[pending]
        pair_starts = 2 * _find_last_at_most(
            np.minimum(values[:-1:2], values[1::2]),
            (max_indices[pending] - 1) >> 1,
            limits,
        )
        indices[pending] = pair_starts + (values[pair_starts + 1] <= limits)
    return indices
