"""Nearest codebook entry search using adaptive bounds, based on Drake and Hamerly, "Accelerated k-means with adaptive
distance bounds" (2012).

Each point tracks its b nearest entries (``n_bounds``) with sorted lower bounds on their distances, and one outer bound
for all other entries. When entries move, the bounds decrease by the distance moved. Only entries before the first
bound that still exceeds the distance to the point's assigned entry can have become nearer.

Bounds are conservatively rounded floats and are used only for pruning. The remaining candidates are compared using
exact integer distances, so the result is identical to a brute-force search.
"""

from typing import NamedTuple

import numpy as np

# Exceeds the combined rounding error of a square root, a subtraction and a cast to float32.
_MARGIN = 2.0**-20


class DistanceBounds(NamedTuple):
    """Per-point search state: ``entries``, nearest first, and their ``lower`` bounds in ascending order.

    Bound i applies to all entries except the first i + 1, so the last is the outer bound. ``checked`` is the number
    of tracked entries compared in the last search, or 0 if it required a full codebook scan.
    """

    entries: np.ndarray
    lower: np.ndarray
    checked: np.ndarray


def find_nearest_entries(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return each point's nearest entry in a fixed codebook. Ties go to the lower index."""
    return _pairwise_squared_distances(points, codebook).argmin(axis=1)


def search(points: np.ndarray, codebook: np.ndarray, n_bounds: int) -> DistanceBounds:
    """Find each point's ``n_bounds`` nearest entries by brute force. Ties for nearest go to the lower index."""
    distances = _pairwise_squared_distances(points, codebook)
    sort_keys = distances.copy()
    sort_keys[np.arange(len(points)), distances.argmin(axis=1)] -= 1
    order = np.argsort(sort_keys, axis=1)[:, : n_bounds + 1]
    lower = np.full((len(points), n_bounds), np.inf, np.float32)
    lower[:, : order.shape[1] - 1] = _to_lower_bound(
        np.sqrt(np.take_along_axis(distances, order[:, 1:], axis=1))
    )
    return DistanceBounds(order[:, :n_bounds], lower, np.zeros(len(points), np.int64))


def update(
    points: np.ndarray,
    bounds: DistanceBounds,
    prev_codebook: np.ndarray,
    codebook: np.ndarray,
    n_bounds: int,
) -> DistanceBounds:
    """Update the nearest entries after a move from ``prev_codebook`` to ``codebook``, keeping ``n_bounds`` per point."""
    drifts = _to_upper_bound(np.sqrt(squared_distances(prev_codebook, codebook)))
    bound_drifts = np.column_stack(
        [drifts[bounds.entries[:, 1:]], np.full(len(points), drifts.max())]
    )
    entries = bounds.entries.astype(np.int64)
    lower = _suffix_minimum(_to_lower_bound(np.maximum(bounds.lower - bound_drifts, 0)))
    upper = _to_upper_bound(np.sqrt(squared_distances(points, codebook[entries[:, 0]])))
    exceeds_upper = lower > upper[:, None]
    checked = np.where(exceeds_upper[:, -1], exceeds_upper.argmax(axis=1) + 1, 0)

    for count in np.unique(checked[checked > 1]).tolist():
        rows = np.flatnonzero(checked == count)
        candidates = entries[rows, :count]
        distances = squared_distances(points[rows, None], codebook[candidates])
        order = np.lexsort((candidates, distances))
        entries[rows, :count] = np.take_along_axis(candidates, order, axis=1)
        lower[rows, : count - 1] = _to_lower_bound(
            np.sqrt(np.take_along_axis(distances, order[:, 1:], axis=1))
        )

    # Truncating the lists leaves a valid outer bound. Extending them repeats it until the point's next full scan.
    indices = np.minimum(np.arange(n_bounds), entries.shape[1] - 1)
    entries = entries[:, indices]
    lower = _suffix_minimum(lower)[:, indices]
    needs_scan = checked == 0
    entries[needs_scan], lower[needs_scan], _ = search(
        points[needs_scan], codebook, n_bounds
    )
    return DistanceBounds(entries, lower, checked)


def adapt_bound_count(
    checked_counts: np.ndarray, min_bounds: int, max_bounds: int, quantile: float = 0.95
) -> int:
    """Return the smallest bound count that would have avoided a full scan for a ``quantile`` fraction of the points.

    If none would have, double the previous count. The result is clipped to ``min_bounds`` and ``max_bounds``.
    ``checked_counts`` is the histogram of ``DistanceBounds.checked``, from 0 to the previous bound count.
    """
    meets_target = np.cumsum(checked_counts[1:]) >= quantile * checked_counts.sum()
    return int(
        np.clip(
            meets_target.argmax() + 1 if meets_target.any() else 2 * len(meets_target),
            min(min_bounds, max_bounds),
            max_bounds,
        )
    )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    differences = left - right
    return np.einsum("...i,...i->...", differences, differences)


def _pairwise_squared_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    # Floating-point matrix multiplication is much faster, and exact as long as every partial sum is below 2**53.
    max_dot_product = (
        int(np.abs(points).max(initial=0))
        * int(np.abs(codebook).max())
        * codebook.shape[1]
    )
    dtype = np.float64 if max_dot_product < 2**53 else np.int64
    products = (points.astype(dtype) @ codebook.T.astype(dtype)).astype(np.int64)
    return (
        np.square(points).sum(axis=1, keepdims=True)
        + np.square(codebook).sum(axis=1)
        - 2 * products
    )


def _suffix_minimum(lower: np.ndarray) -> np.ndarray:
    return np.minimum.accumulate(lower[:, ::-1], axis=1)[:, ::-1]


def _to_lower_bound(distances: np.ndarray) -> np.ndarray:
    return (distances * (1 - _MARGIN)).astype(np.float32)


def _to_upper_bound(distances: np.ndarray) -> np.ndarray:
    return distances * (1 + _MARGIN)
