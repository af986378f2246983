"""Duplicate passage rules, and the batch-level matching and span removal that run within a task."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tallymill.llm.batches import (
    Ragged,
    chunk_by_size,
    is_ascii_whitespace,
    lengths_to_offsets,
    concat_ranges,
    runs,
    permute_hashes,
    rolling_hashes,
)

_POSITION_MASK = np.uint64(2**32 - 1)
_ROUNDING_TOLERANCE = 1e-6

# Words processed per chunk when evaluating shifts. Bounds memory usage when both texts are long.
_WORDS_PER_STEP = 256 * 1024


@dataclass(frozen=True)
class PassageRules:
    """Thresholds and LSH parameters for duplicate passage detection.

    A passage has at least ``min_words`` words. It duplicates another passage if its first and last shingles occur
    in that passage, and the multiset Jaccard similarity of their shingles is at least ``min_similarity``.

    Two passages are a candidate pair if they agree on all ``band_hashes`` hash functions in any of the ``bands``.
    A signature with more than ``few_holders`` occurrences is a hot bucket (a "crowd"). The longer ``crowd_bands``
    resolve most of a hot bucket cheaply, and an exact search handles the rest.
    """

    min_words: int = 50
    shingle_words: int = 5
    min_similarity: float = 0.8
    bands: int = 3
    band_hashes: int = 2
    few_holders: int = 5
    crowd_bands: int = 6
    crowd_band_hashes: int = 6

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words < self.min_words and 0 < self.min_similarity <= 1
        ):
            raise ValueError(
                "A passage must be longer than a shingle, and the similarity above 0 and at most 1."
            )
        if (
            min(
                self.bands,
                self.band_hashes,
                self.crowd_bands,
                self.crowd_band_hashes,
                self.few_holders - 1,
            )
            < 1
        ):
            raise ValueError(
                "Each search needs a band with a hash function, and few_holders must be at least 2."
            )

    @property
    def width(self) -> int:
        """Number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def min_shared(self) -> int:
        """Lower bound on the number of shingles shared by a passage and its duplicate."""
        return int(self.min_similarity * self.width)

    def functions(self, in_crowds: bool) -> list[range]:
        """Return each band's hash function indices, which are disjoint across all bands of both searches."""
        n_bands, band_size = (
            (self.crowd_bands, self.crowd_band_hashes)
            if in_crowds
            else (self.bands, self.band_hashes)
        )
        offset = self.bands * self.band_hashes * in_crowds
        return [
            range(start, start + band_size)
            for start in range(offset, offset + n_bands * band_size, band_size)
        ]


class Matches(NamedTuple):
    """Matched word ranges in the query texts, with the comparison index and similarity of each."""

    comparisons: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    similarities: np.ndarray


def find_exact_passages(
    queries: Ragged, refs: Ragged, anchors: np.ndarray, min_words: int
) -> Matches:
    """Find runs of at least ``min_words`` query words that exactly match the reference text.

    Each row of ``anchors`` is a candidate alignment: (comparison, start, end, shift).
    """
    comparisons, starts, ends, shifts = _merge_anchors(anchors)
    starts = np.maximum(starts, -shifts)
    ends = np.minimum(
        np.minimum(ends, queries.lengths()[comparisons]),
        refs.lengths()[comparisons] - shifts,
    )
    lengths = np.maximum(ends - starts, 0)
    query_pos = concat_ranges(starts + queries.offsets[comparisons], lengths)
    row_ids = np.repeat(comparisons, lengths)
    ref_pos = concat_ranges(starts + shifts + refs.offsets[comparisons], lengths)
    is_equal = queries.values[query_pos] == refs.values[ref_pos]
    row_ids, query_pos, _, lengths = _diagonal_runs(
        row_ids[is_equal], query_pos[is_equal], ref_pos[is_equal]
    )
    is_long = lengths >= min_words
    starts = (query_pos - queries.offsets[row_ids])[is_long]
    return Matches(
        row_ids[is_long], starts, starts + lengths[is_long], np.ones(len(starts))
    )


def find_similar_passages(
    queries: Ragged, refs: Ragged, shifts: np.ndarray, rules: PassageRules
) -> Matches:
    """Find all query passages that duplicate a reference passage, excluding those contained in another match.

    Extending a passage along a run of shared shingles never lowers its similarity, so only passages from the
    start of one run to the end of another are evaluated, using prefix sums. A match never spans an unmatched
    gap in the query that is as long as a minimum-length passage.
    """
    row_ids, query_pos, ref_pos, lengths = _diagonal_runs(
        *_pair_shared_shingles(queries, refs, shifts, rules.shingle_words)
    )
    is_chain_end = np.ones(len(query_pos), bool)
    is_chain_end[:-1] = (row_ids[1:] != row_ids[:-1]) | (
        query_pos[1:] - (query_pos + lengths)[:-1] >= rules.width
    )
    chain_ends = np.flatnonzero(is_chain_end)[lengths_to_offsets(is_chain_end)[:-1]] + 1
    prefix_sums = lengths_to_offsets(lengths)
    ends = np.zeros(len(query_pos), np.int64)
    similarities = np.zeros(len(query_pos))

    first = last = np.arange(len(query_pos))
    ref_start = ref_end = ref_pos
    while len(first):
        ref_start = np.minimum(ref_start, ref_pos[last])
        ref_end = np.maximum(ref_end, ref_pos[last] + lengths[last])
        shared = prefix_sums[last + 1] - prefix_sums[first]
        end = query_pos[last] + lengths[last]
        unshared = end - query_pos[first] - shared
        similarity = shared / (ref_end - ref_start + unshared)
        is_match = (similarity >= rules.min_similarity) & (
            shared + unshared >= rules.width
        )
        ends[first[is_match]], similarities[first[is_match]] = (
            end[is_match],
            similarity[is_match],
        )
        max_shared = prefix_sums[chain_ends[first]] - prefix_sums[first]
        active = (last + 1 < chain_ends[first]) & (
            max_shared / (max_shared + unshared) >= rules.min_similarity
        )
        first = first[active]
        last = last[active] + 1
        ref_start = ref_start[active]
        ref_end = ref_end[active]

    maximal = np.flatnonzero(np.diff(np.maximum.accumulate(ends), prepend=0))
    offsets = queries.offsets[row_ids[maximal]]
    ends = ends[maximal] - offsets + rules.shingle_words - 1
    return Matches(
        row_ids[maximal], query_pos[maximal] - offsets, ends, similarities[maximal]
    )


def redundant_shift_mask(
    query: np.ndarray, ref: np.ndarray, shifts: np.ndarray, rules: PassageRules
) -> np.ndarray:
    """Flag shifts that produce the same shingle pairing, and so the same passages, as the preceding shift.

    A shingle that occurs once in each text is paired identically under every shift, so only the rest are checked.
    """
    query_hashes, ref_hashes = (
        permute_hashes(rolling_hashes(words, rules.shingle_words), 0)
        for words in (query, ref)
    )
    hashes, counts = np.unique(
        np.concatenate([query_hashes, ref_hashes]), return_counts=True
    )
    query_pos, ref_pos = (
        np.flatnonzero(np.isin(side, hashes[counts > 2]))
        for side in (query_hashes, ref_hashes)
    )
    is_redundant = np.arange(len(shifts)) > 0
    ref_len = len(ref)
    if not len(ref_pos):
        return is_redundant
    for first, last in chunk_by_size(
        np.full(len(shifts) - 1, max(ref_len, len(query_pos))), _WORDS_PER_STEP
    ):
        n_shifts = last - first + 1
        offsets = ref_len * np.arange(last - first + 1)[:, None]
        expected = (
            (query_pos + shifts[first : last + 1, None]).clip(0, ref_len) + offsets
        ).ravel()
        starts = np.repeat(offsets, len(query_pos))
        pairings = np.full((n_shifts, len(query_pos)), -1)
        tiled_ref = (ref_pos + offsets).ravel(), np.tile(
            np.resize(ref_hashes, ref_len), n_shifts
        )
        paired, positions = _match_nearest_positions(
            np.tile(query_hashes[query_pos], n_shifts),
            expected,
            starts,
            starts + ref_len,
            *tiled_ref
        )
        pairings.ravel()[paired] = positions - starts[paired]
        is_redundant[first + 1 : last + 1] = (pairings[1:] == pairings[:-1]).all(axis=1)
    return is_redundant


def may_cover(
    is_uncovered: np.ndarray,
    is_shared: np.ndarray,
    rules: PassageRules,
    ref_bounds: tuple[np.ndarray, ...] | None = None,
) -> np.ndarray:
    """Check whether each reference text could match a query passage that contains an uncovered word.

    Each row of ``is_shared`` flags the query shingles found in one reference text. There are no false negatives.
    The reference side of a match contains at least the shared shingles. If ``ref_bounds`` gives the minimum and
    maximum reference position of each query shingle, its length is bounded by the distance between its endpoints
    instead. In both cases the test is a difference of prefix scores, so each end only needs to be compared with
    the best start that is far enough before it.
    """
    positions = np.arange(is_shared.shape[1])
    shared = np.cumsum(is_shared, axis=1)
    threshold = rules.min_similarity
    end_scores = shared - threshold * (positions + 1)
    start_scores = end_scores - (1 - threshold + _ROUNDING_TOLERANCE)
    if ref_bounds:
        end_scores = end_scores + threshold * (shared - ref_bounds[0])
        start_scores = start_scores + threshold * (shared - ref_bounds[1])
    return _has_qualifying_span(
        is_shared,
        start_scores,
        end_scores,
        _latest_starts(is_uncovered, positions, rules),
    )


def runs_may_cover(
    is_uncovered: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    is_shared: np.ndarray,
    rules: PassageRules,
) -> np.ndarray:
    """Like ``may_cover``, but with one column per run of query shingles, each shared entirely or not at all."""
    shared = np.cumsum(is_shared * (ends - starts), axis=1)
    threshold = rules.min_similarity
    start_scores = shared - (ends - starts + threshold * starts + _ROUNDING_TOLERANCE)
    end_scores = shared - threshold * ends
    max_starts = (
        np.searchsorted(starts, _latest_starts(is_uncovered, ends - 1, rules), "right")
        - 1
    )
    return _has_qualifying_span(is_shared, start_scores, end_scores, max_starts)


def _latest_starts(
    is_uncovered: np.ndarray, last_shingles: np.ndarray, rules: PassageRules
) -> np.ndarray:
    """For each end shingle, return the latest start of a passage that is long enough and has an uncovered word."""
    last_uncovered = np.maximum.accumulate(
        np.where(is_uncovered, np.arange(len(is_uncovered)), -1)
    )
    return np.minimum(
        last_shingles - rules.width + 1,
        last_uncovered[last_shingles + rules.shingle_words - 1],
    )


def _has_qualifying_span(
    is_shared: np.ndarray,
    start_scores: np.ndarray,
    end_scores: np.ndarray,
    max_starts: np.ndarray,
) -> np.ndarray:
    """Check each row for a shared end that scores at least as high as a shared start at or before ``max_starts``."""
    min_scores = np.minimum.accumulate(
        np.where(is_shared, start_scores, np.inf), axis=1
    ).take(max_starts, axis=1, mode="clip")
    return (is_shared & (max_starts >= 0) & (end_scores >= min_scores)).any(axis=1)


def _merge_anchors(anchors: np.ndarray) -> tuple[np.ndarray, ...]:
    """Merge overlapping anchors that have the same comparison and shift."""
    comparisons, starts, ends, shifts = anchors[np.lexsort(anchors.T[[1, 3, 0]])].T
    is_group_start = np.ones(len(starts), bool)
    is_group_start[1:] = (
        (np.diff(comparisons) != 0) | (np.diff(shifts) != 0) | (starts[1:] > ends[:-1])
    )
    group_starts = np.flatnonzero(is_group_start)
    return (
        comparisons[group_starts],
        starts[group_starts],
        np.maximum.reduceat(ends, group_starts),
        shifts[group_starts],
    )


def _pair_shared_shingles(
    queries: Ragged, refs: Ragged, shifts: np.ndarray, shingle_words: int
) -> list[np.ndarray]:
    """Pair equal shingles one-to-one, returning (comparison, query position, reference position) in query order.

    If a shingle occurs more than once, pair the occurrences whose offset is closest to the comparison's shift.
    """
    (query_pos, row_ids, query_hashes), (ref_pos, _, ref_hashes) = (
        _hash_shingles(side, shingle_words) for side in (queries, refs)
    )
    if not len(ref_pos):
        return [ref_pos] * 3
    starts = refs.offsets[row_ids]
    ends = refs.offsets[row_ids + 1]
    expected = np.clip(
        query_pos - queries.offsets[row_ids] + shifts[row_ids] + starts, starts, ends
    )
    paired, ref_pos = _match_nearest_positions(
        query_hashes[query_pos], expected, starts, ends, ref_pos, ref_hashes
    )
    return [row_ids[paired], query_pos[paired], ref_pos]


def _match_nearest_positions(
    query_hashes: np.ndarray,
    expected: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    ref_pos: np.ndarray,
    ref_hashes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Match each query hash to its occurrence in ``ref_pos`` that is nearest to the expected position.

    If several queries match the same position, only the closest is kept. Returns the matched query indices and
    their reference positions.
    """
    index = np.sort((ref_hashes[ref_pos] & ~_POSITION_MASK) | ref_pos.view(np.uint64))
    insertion_points = np.searchsorted(
        index, (query_hashes & ~_POSITION_MASK) | expected.view(np.uint64)
    )

    def probe_index(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pos = (index.take(entries, mode="clip") & _POSITION_MASK).view(np.int64)
        return pos, np.where(
            (ref_hashes[pos] == query_hashes) & (starts <= pos) & (pos < ends),
            abs(pos - expected),
            2**32,
        )

    (left, left_distance), (right, right_distance) = probe_index(
        insertion_points - 1
    ), probe_index(insertion_points)
    distance = np.minimum(left_distance, right_distance)
    paired = np.flatnonzero(distance < 2**32)
    ref_pos = np.where(left_distance < right_distance, left, right)[paired]
    ranks = (distance[paired] << 32) | paired
    min_ranks = np.full(len(ref_hashes), np.iinfo(np.int64).max)
    np.minimum.at(min_ranks, ref_pos, ranks)
    is_closest = min_ranks[ref_pos] == ranks
    return paired[is_closest], ref_pos[is_closest]


def _hash_shingles(
    words: Ragged, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each shingle's start position and row index, and the rolling hash at every position."""
    counts = np.maximum(words.lengths() - shingle_words + 1, 0)
    hashes = permute_hashes(rolling_hashes(words.values, shingle_words), 0)
    return (
        concat_ranges(words.offsets[:-1], counts),
        np.repeat(np.arange(len(counts)), counts),
        hashes,
    )


def _diagonal_runs(
    row_ids: np.ndarray, query_pos: np.ndarray, ref_pos: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the first pair and the length of each run of paired positions that is consecutive on both sides."""
    is_run_start = np.ones(len(query_pos), bool)
    is_run_start[1:] = (
        (np.diff(query_pos) != 1)
        | (np.diff(ref_pos) != 1)
        | (row_ids[1:] != row_ids[:-1])
    )
    run_starts = np.flatnonzero(is_run_start)
    return (
        row_ids[run_starts],
        query_pos[run_starts],
        ref_pos[run_starts],
        np.diff(run_starts, append=len(query_pos)),
    )


def coverage_depth(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Count the ranges that cover each of ``size`` positions."""
    return np.cumsum(
        np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    )[:size]


def remove_word_spans(text: bytes, spans: Iterable[tuple[int, int]]) -> bytes:
    """Remove sorted, disjoint word ranges from a text.

    The whitespace before or after a removed span is kept, whichever has more line breaks. Neither is kept if the
    span is at the start or end of the text.
    """
    starts, ends = runs(~is_ascii_whitespace(np.frombuffer(text, np.uint8)))
    pieces, position = [], 0
    for first, end in spans:
        if first:
            pieces.append(text[position : ends[first - 1]])
        if first and end < len(starts):
            separators = (
                text[ends[first - 1] : starts[first]],
                text[ends[end - 1] : starts[end]],
            )
            pieces.append(max(separators, key=lambda separator: separator.count(b"\n")))
        position = starts[end] if end < len(starts) else len(text)
    return b"".join([*pieces, text[position:]])
