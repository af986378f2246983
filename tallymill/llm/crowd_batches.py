"""Executor-side steps of the exact passage search in ``crowds``, operating on Arrow batches of text segments."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymill.llm.batches import (
    Ragged,
    split_batches_by_size,
    chunk_by_size,
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
)
from tallymill.llm.passage_matching import (
    PassageRules,
    coverage_depth,
    may_cover,
    redundant_shift_mask,
    runs_may_cover,
    find_similar_passages,
)
from tallymill.llm.rows import KEY_TYPE

# ``found`` holds the start and end offsets of the ranges already known to be duplicates.
_SEGMENT_COLUMNS = (
    f"stretch bigint, key {KEY_TYPE}, start int, words binary, found array<bigint>"
)

PACKED_COLUMNS = f"{_SEGMENT_COLUMNS}, own_circle bigint, pack bigint"
SHINGLE_COUNT_COLUMNS = "pack bigint, bucket bigint, tallies binary"

# ``asks`` holds the candidate groups to probe, in ascending order. ``runs`` holds the start, end and posting hash of
# each run of shingles seen in an earlier document. ``companies`` holds the posting hashes of all shared shingles.
MEMBER_COLUMNS = f"{_SEGMENT_COLUMNS}, circles array<bigint>, asks array<bigint>, companies array<int>, runs array<int>"
BLOCK_ASSIGNMENT_COLUMNS = "circle bigint, ask_block bigint, hold_block bigint, stretch bigint, is_asker boolean"
MATCH_COLUMNS = (
    f"key {KEY_TYPE}, start int, end int, source_id bigint, similarity double"
)

BLOCK_PAIR_KEYS = ["circle", "ask_block", "hold_block"]

# ``holders`` is a shingle's frequency. ``company`` is its posting hash: the sum of the hashes of the segments that
# contain it. A collision only causes an unnecessary comparison.
_SHINGLE_COUNT_DTYPE = np.dtype(
    [(name, np.int64) for name in ("shingle", "circle", "holders", "company")]
)

# Number of shingles processed at a time, sized so that repeated passes over them stay in the CPU cache.
_SHINGLES_PER_STEP = 64 * 1024

# Break-even point: comparing this many words costs about as much as pruning a source's redundant shifts.
_PRUNING_WORDS = 1024


def packed_rows(
    pack_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split sorted segments into packs, each identified by the ``number`` of its first segment."""
    for batch in split_batches_by_size(batches, "words", pack_bytes):
        yield batch.drop_columns("number").append_column(
            "pack", pa.repeat(batch["number"][0], len(batch))
        )


def tally_rows(rules: PassageRules, n_buckets: int, pack: pa.Table) -> pa.Table:
    """Count each distinct shingle in a pack and bucket the partial counts by shingle hash."""
    batch = _to_sorted_batch(pack)
    shingles = _hash_shingles(Ragged.from_bytes(batch["words"], np.uint32), rules)
    counts = np.empty(len(shingles.values), _SHINGLE_COUNT_DTYPE)
    counts["shingle"], counts["holders"] = shingles.values, 1
    counts["circle"] = np.repeat(batch["own_circle"].to_numpy(), shingles.lengths())
    counts["company"] = np.repeat(
        batch["stretch"].to_numpy().astype(np.uint32), shingles.lengths()
    )
    counts = _aggregate_shingle_counts(counts)[0]
    buckets = counts["shingle"] % n_buckets
    bucket_ids, sizes = np.unique(buckets, return_counts=True)
    bucketed = Ragged(
        counts.take(np.argsort(buckets, kind="stable")), lengths_to_offsets(sizes)
    )
    return pa.table(
        {
            "pack": pa.repeat(batch["pack"][0], len(bucket_ids)),
            "bucket": bucket_ids,
            "tallies": bucketed.to_bytes(),
        }
    )


def total_rows(bucket: pa.Table) -> pa.Table:
    """Sum a bucket's counts across packs and return, per pack, the totals of its shingles that occur at least twice."""
    bucket = bucket.sort_by("pack")
    counts = Ragged.from_bytes(bucket["tallies"].combine_chunks(), _SHINGLE_COUNT_DTYPE)
    totals, codes = _aggregate_shingle_counts(counts.values)
    is_shared = totals["holders"][codes] > 1
    shared = Ragged(
        totals.take(codes[is_shared]), lengths_to_offsets(is_shared)[counts.offsets]
    )
    return pa.table(
        {
            "pack": bucket["pack"],
            "bucket": bucket["bucket"],
            "tallies": shared.to_bytes(),
        }
    )


def build_member_rows(
    rules: PassageRules, pack: pa.Table, totals: pa.Table
) -> pa.Table:
    """Derive the candidate groups each segment belongs to and probes from the pack's shared-shingle ``totals``."""
    batch = _to_sorted_batch(pack)
    words = Ragged.from_bytes(batch["words"], np.uint32)
    matched_ranges = _to_ragged(batch["found"])
    totals = Ragged.from_bytes(
        totals["tallies"].combine_chunks(), _SHINGLE_COUNT_DTYPE
    ).values
    shared, starts, lengths = _find_shared_runs(_hash_shingles(words, rules), totals)
    members = np.flatnonzero(lengths.sums() >= rules.min_shared)
    sizes = words.lengths()
    list_columns = {"circles": [], "asks": [], "companies": [], "runs": []}
    for row, own_group in zip(members, batch["own_circle"].to_numpy()[members]):
        counts = shared.row(row)
        seen_earlier = counts["circle"] != own_group
        runs = np.column_stack(
            [starts.row(row), starts.row(row) + lengths.row(row), counts["company"]]
        )[seen_earlier]
        threshold = _probe_frequency_threshold(
            _uncovered_mask(matched_ranges.row(row), sizes[row]),
            *runs.T[:2],
            counts["holders"][seen_earlier],
            rules,
        )
        list_columns["circles"].append(np.unique(counts["circle"]))
        list_columns["asks"].append(
            np.unique(counts["circle"][seen_earlier & (counts["holders"] <= threshold)])
        )
        list_columns["companies"].append(np.unique(counts["company"].astype(np.int32)))
        list_columns["runs"].append(
            runs.ravel().astype(np.int32) if threshold else None
        )
    segment_columns = {
        name: batch[name].take(members)
        for name in ("stretch", "key", "start", "words", "found")
    }
    dtypes = pa.int64(), pa.int64(), pa.int32(), pa.int32()
    return pa.table(
        segment_columns
        | {
            name: pa.array(list_columns[name], pa.list_(dtype))
            for name, dtype in zip(list_columns, dtypes)
        }
    )


def screen(rules: PassageRules, meetings: pa.Table) -> pa.Table:
    """Return the block assignments of probes and sources that share enough runs to match an uncovered word."""
    batch = _to_sorted_batch(meetings, *BLOCK_PAIR_KEYS)
    matched_ranges, runs, posting_hashes = (
        _to_ragged(batch[name]) for name in ("found", "runs", "companies")
    )
    sizes = batch["n_words"].to_numpy()
    hash_counts = posting_hashes.lengths()
    keep_mask = np.zeros(len(batch), bool)
    for probe, candidates in _iter_candidate_sources(
        batch, np.flatnonzero(_changes(batch.select(BLOCK_PAIR_KEYS).columns)) + 1
    ):
        (starts, ends, probe_hashes), is_uncovered = runs.row(probe).reshape(
            -1, 3
        ).T, _uncovered_mask(matched_ranges.row(probe), sizes[probe])
        for start, end in chunk_by_size(
            np.maximum(hash_counts[candidates], len(probe_hashes)), _SHINGLES_PER_STEP
        ):
            sources = candidates[start:end][
                ~(keep_mask[candidates[start:end]] & keep_mask[probe])
            ]
            is_shared = _membership_matrix(
                probe_hashes, _take_lists(posting_hashes, sources)
            )
            rows = np.flatnonzero(is_shared @ (ends - starts) >= rules.min_shared)
            if len(rows):
                viable_sources = sources[
                    rows[
                        runs_may_cover(
                            is_uncovered, starts, ends, is_shared[rows], rules
                        )
                    ]
                ]
                keep_mask[viable_sources] = True
                keep_mask[probe] |= len(viable_sources) > 0
    return pa.table(
        batch.select([*BLOCK_PAIR_KEYS, "stretch", "is_asker"]).filter(keep_mask)
    )


def compare(rules: PassageRules, blocks: pa.Table) -> pa.Table:
    """Compare the words of each probe segment with those of its candidate sources in one block pair."""
    batch = _to_sorted_batch(blocks)
    words = Ragged.from_bytes(batch["words"], np.uint32)
    matched_ranges = _to_ragged(batch["found"])
    shingles = _hash_shingles(words, rules)
    sizes = words.lengths()
    matches = []
    shingles = shingles._replace(values=_factorize(shingles.values))

    for probe, candidates in _iter_candidate_sources(batch):
        is_uncovered = _uncovered_mask(matched_ranges.row(probe), sizes[probe])
        candidates = candidates[
            _count_shared_shingles(shingles, probe, candidates) >= rules.min_shared
        ]
        for start, end in chunk_by_size(
            np.maximum(sizes[candidates], sizes[probe]), _SHINGLES_PER_STEP
        ):
            matches += _find_new_matches(
                words, shingles, probe, candidates[start:end], is_uncovered, rules
            )

    fields = np.array(matches, np.float64).reshape(-1, 5).T
    probes, sources, starts, ends = fields[:4].astype(np.int64)
    segment_starts = batch["start"].to_numpy()[probes]
    return pa.table(
        {
            "key": batch["key"].take(probes),
            "start": (segment_starts + starts).astype(np.int32),
            "end": (segment_starts + ends).astype(np.int32),
            "source_id": batch["key"].field("doc_id").take(sources),
            "similarity": fields[4],
        }
    )


def _to_sorted_batch(segments: pa.Table, *leading_keys: str) -> pa.RecordBatch:
    """Return a single batch sorted by ``leading_keys``, then by document and start offset."""
    sort_keys = [*leading_keys, "key.doc_id", "key.digest", "start"]
    order = pc.sort_indices(
        segments.flatten(),
        [(name, "ascending") for name in sort_keys],
        null_placement="at_start",
    )
    (batch,) = segments.take(order).combine_chunks().to_batches()
    return batch


def _changes(columns: list[pa.Array]) -> np.ndarray:
    """Return whether each row after the first differs from the previous row. Nulls compare equal."""
    codes = [
        column.dictionary_encode(null_encoding="encode").indices.to_numpy()
        for column in columns
    ]
    return np.diff(codes, axis=1).any(axis=0)


def _iter_candidate_sources(
    batch: pa.RecordBatch, boundaries: Iterable[int] = ()
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe with its sources from earlier documents, skipping pairs handled by a group with a lower id.

    Each index in ``boundaries`` starts a new block pair.
    """
    groups = _to_ragged(batch["circles"])
    probe_groups = _to_ragged(batch["asks"])
    group_ids = batch["circle"].to_numpy()
    is_probe = batch["is_asker"].to_numpy(zero_copy_only=False)
    row_indices = _element_positions(groups)[0]
    doc_ranks = lengths_to_offsets(_changes(batch["key"].flatten()))
    for start, end in pairwise([0, *boundaries, len(batch)]):
        memberships = slice(groups.offsets[start], groups.offsets[end])
        is_lower = groups.values[memberships] < group_ids[start]
        lower_groups = groups.values[memberships][is_lower]
        members = row_indices[memberships][is_lower] - start
        for probe in start + np.flatnonzero(is_probe[start:end]):
            is_candidate = ~is_probe[start:end] & (
                doc_ranks[start:end] < doc_ranks[probe]
            )
            probed = probe_groups.row(probe)
            is_candidate[
                members[
                    probed.take(probed.searchsorted(lower_groups), mode="clip")
                    == lower_groups
                ]
            ] = False
            if is_candidate.any():
                yield probe, start + np.flatnonzero(is_candidate)


def _factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer codes, in order of first occurrence."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _aggregate_shingle_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum counts by shingle, keeping its first group id. Return the totals and each input row's index into them."""
    codes = _factorize(counts["shingle"])
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    totals = counts.compress(is_first)
    for name in ("holders", "company"):
        np.add.at(totals[name], codes[~is_first], counts[name][~is_first])
    return totals, codes


def _find_shared_runs(shingles: Ragged, totals: np.ndarray) -> list[Ragged]:
    """Find each segment's runs of shingles with equal ``totals``. Return the runs' totals, starts and lengths."""
    indices = (
        pc.index_in(pa.array(shingles.values), pa.array(totals["shingle"]))
        .fill_null(-1)
        .to_numpy()
    )
    (rows, positions), shared = (
        field[indices >= 0] for field in _element_positions(shingles)
    ), totals.take(indices[indices >= 0])
    is_run_start = (np.diff(rows, prepend=-1) != 0) | (
        np.diff(positions, prepend=-1) != 1
    )
    for name in ("circle", "holders", "company"):
        is_run_start[1:] |= shared[name][1:] != shared[name][:-1]
    run_starts = np.flatnonzero(is_run_start)
    offsets = np.searchsorted(rows[run_starts], np.arange(len(shingles.offsets)))
    return [
        Ragged(field, offsets)
        for field in (
            shared[run_starts],
            positions[run_starts],
            np.diff(run_starts, append=len(positions)),
        )
    ]


def _probe_frequency_threshold(
    is_uncovered: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    frequencies: np.ndarray,
    rules: PassageRules,
) -> int:
    """Return a low frequency threshold such that the runs above it cannot match an uncovered word on their own."""
    if (ends - starts).sum() < rules.min_shared or not is_uncovered.any():
        return 0
    threshold = 0
    while runs_may_cover(
        is_uncovered, starts, ends, frequencies[None] > threshold, rules
    )[0]:
        threshold = 2 * frequencies[frequencies > threshold].min()
    return threshold


def _membership_matrix(values: np.ndarray, lists: Ragged) -> np.ndarray:
    """Return a boolean matrix whose entry (i, j) is true if list i contains ``values[j]``."""
    sorted_values = np.sort(values)
    is_member = np.zeros((len(lists.offsets) - 1, len(values)), bool)
    positions = sorted_values.searchsorted(lists.values)
    hits = np.flatnonzero(sorted_values.take(positions, mode="clip") == lists.values)
    is_member[lists.owners(hits), positions[hits]] = True
    return is_member.take(sorted_values.searchsorted(values), axis=1)


def _find_new_matches(
    words: Ragged,
    shingles: Ragged,
    probe: int,
    sources: np.ndarray,
    is_uncovered: np.ndarray,
    rules: PassageRules,
) -> Iterator[tuple]:
    """Yield (probe, source, start, end, similarity) for each passage that covers new words.

    Updates ``is_uncovered`` in place as words are matched.
    """
    min_pos, max_pos, is_repeated = _locate_source_shingles(shingles, probe, sources)

    def filter_viable(rows: np.ndarray) -> np.ndarray:
        rows = rows[
            may_cover(
                is_uncovered, max_pos[rows] >= 0, rules, (min_pos[rows], max_pos[rows])
            )
        ]
        return (
            rows[may_cover(is_uncovered, max_pos[rows] >= 0, rules)]
            if len(rows)
            else rows
        )

    rows = filter_viable(np.arange(len(sources)))
    if not len(rows):
        return
    # The alignment of repeated shingles depends on the shift, so if any shingle repeats, try the shift of every run.
    is_shared = max_pos[rows] >= 0
    is_run_start = is_shared & np.diff(is_shared, prepend=False)
    is_ambiguous = (is_shared & (is_repeated | (min_pos[rows] != max_pos[rows]))).any(
        axis=1, keepdims=True
    )
    run_rows, run_starts = np.nonzero(
        is_run_start & (is_ambiguous | (np.cumsum(is_run_start, axis=1) == 1))
    )
    alignments = [
        np.column_stack(
            [rows[run_rows], positions[rows[run_rows], run_starts] - run_starts]
        )
        for positions in (min_pos, max_pos)
    ]
    alignments = np.unique(np.concatenate(alignments), axis=0)
    batch_size = 1
    max_batch_size = (
        1 + _SHINGLES_PER_STEP // words.lengths()[np.append(sources, probe)].max()
    )
    needs_pruning = (np.bincount(alignments[:, 0]) - 1) * len(
        is_uncovered
    ) > _PRUNING_WORDS

    while len(alignments):
        if len(
            to_prune := alignments[:batch_size, 0][
                needs_pruning[alignments[:batch_size, 0]]
            ]
        ):
            indices, needs_pruning[to_prune[0]] = (
                np.flatnonzero(alignments[:, 0] == to_prune[0]),
                False,
            )
            is_redundant = redundant_shift_mask(
                words.row(probe),
                words.row(sources[to_prune[0]]),
                alignments[indices, 1],
                rules,
            )
            alignments = np.delete(alignments, indices[is_redundant], axis=0)
            continue
        (rows, shifts), alignments, batch_size = (
            alignments[:batch_size].T,
            alignments[batch_size:],
            min(2 * batch_size, max_batch_size),
        )
        probe_words = _take_lists(words, np.full(len(rows), probe))
        source_words = _take_lists(words, sources[rows])
        matches = find_similar_passages(probe_words, source_words, shifts, rules)
        n_uncovered = is_uncovered.sum()
        for pair_index, start, end, similarity in zip(*matches):
            if is_uncovered[start:end].any():
                is_uncovered[start:end] = False
                yield probe, sources[rows[pair_index]], start, end, similarity
        if is_uncovered.sum() < n_uncovered:
            alignments = alignments[
                np.isin(alignments[:, 0], filter_viable(np.unique(alignments[:, 0])))
            ]


def _count_shared_shingles(
    shingles: Ragged, probe: int, sources: np.ndarray
) -> np.ndarray:
    """Count each source's shingles that also occur in the probe. Shingles must be zero-based integer codes."""
    source_shingles = _take_lists(shingles, sources)
    in_probe = np.zeros(len(shingles.values), bool)
    in_probe[shingles.row(probe)] = True
    return np.add.reduceat(
        in_probe[source_shingles.values], source_shingles.offsets[:-1], dtype=np.int32
    )


def _locate_source_shingles(
    shingles: Ragged, probe: int, sources: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each probe shingle's first and last position per source (or -1), and a mask of repeats in the probe."""
    probe_shingles = shingles.row(probe)
    source_shingles = _take_lists(shingles, sources)
    column_by_shingle = np.full(
        max(probe_shingles.max(), source_shingles.values.max()) + 1, -1, np.int32
    )
    column_by_shingle[probe_shingles] = np.arange(len(probe_shingles))
    (rows, positions), columns = (
        _element_positions(source_shingles),
        column_by_shingle[source_shingles.values],
    )
    flat_indices = (rows * len(probe_shingles) + columns)[columns >= 0]
    positions = positions[columns >= 0]
    min_pos, max_pos = (
        np.full((len(sources), len(probe_shingles)), value)
        for value in (len(source_shingles.values), -1)
    )
    np.minimum.at(min_pos.ravel(), flat_indices, positions)
    np.maximum.at(max_pos.ravel(), flat_indices, positions)
    probe_columns = column_by_shingle[probe_shingles]
    return (
        min_pos.take(probe_columns, axis=1),
        max_pos.take(probe_columns, axis=1),
        probe_columns != np.arange(len(probe_shingles)),
    )


def _hash_shingles(words: Ragged, rules: PassageRules) -> Ragged:
    counts = words.lengths() - rules.shingle_words + 1
    hashes = rolling_hashes(words.values, rules.shingle_words).view(np.int64)
    return Ragged(
        hashes[concat_ranges(words.offsets[:-1], counts)], lengths_to_offsets(counts)
    )


def _take_lists(lists: Ragged, rows: np.ndarray) -> Ragged:
    """Select a few lists like ``Ragged.take``, at a cost independent of the unselected lists."""
    lengths = lists.offsets[rows + 1] - lists.offsets[rows]
    return Ragged(
        lists.values.take(concat_ranges(lists.offsets[rows], lengths)),
        lengths_to_offsets(lengths),
    )


def _element_positions(lists: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's list index and its position within that list."""
    rows = np.repeat(np.arange(len(lists.offsets) - 1), lists.lengths())
    return rows, np.arange(len(rows)) - lists.offsets[rows]


def _to_ragged(column: pa.ListArray) -> Ragged:
    """Convert a list column to a ``Ragged``, treating nulls as empty lists."""
    values = column.flatten()
    return Ragged(
        values.to_numpy(zero_copy_only=False),
        lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy()),
    )


def _uncovered_mask(matched_ranges: np.ndarray, size: int) -> np.ndarray:
    return coverage_depth(matched_ranges[::2], matched_ranges[1::2], size) == 0
