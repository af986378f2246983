"""Executor-side steps of duplicate passage detection, operating on Arrow batches of documents."""

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymill.llm.batches import (
    Ragged,
    split_batches_by_size,
    chunk_by_size,
    lengths_to_offsets,
    concat_ranges,
    runs,
    permute_hashes,
    split_words,
    rolling_hashes,
)
from tallymill.llm.compact_windows import Cells, join_band_windows
from tallymill.llm.link_batches import CELL_DTYPE, partition_cells
from tallymill.llm.passage_matching import (
    Matches,
    PassageRules,
    coverage_depth,
    find_exact_passages,
    find_similar_passages,
)
from tallymill.llm.rows import KEY_TYPE
from tallymill.llm.word_hashes import word_hashes

PASSAGES_TYPE = (
    "array<struct<start: int, end: int, source_id: bigint, similarity: double>>"
)

# ``in_some`` and ``in_all`` hold the range bounds of passage starts that are crowded (have a high-frequency signature)
# in at least one band and in every band, respectively. ``words`` is null if there are none.
TEXT_COLUMNS = (
    f"key {KEY_TYPE}, passages {PASSAGES_TYPE}, words binary, in_some array<int>, in_all array<int>,"
    " stretches array<struct<start: int, words: binary>>"
)

# Words are scanned many times, so keep batches small enough to fit in the CPU cache.
_BATCH_BYTES = 256 * 1024


def hash_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
        words, offsets = split_words(batch["text"])
        yield pa.record_batch(
            {
                "key": batch["key"],
                "words": Ragged(word_hashes(words), offsets).to_bytes(),
            }
        )


def signature_rows(
    rules: PassageRules, in_crowds: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per cell, containing only its signature."""
    return (
        pa.record_batch({"signature": cells["signature"].copy()})
        for cells in _generate_cells(rules, in_crowds, batches)
    )


def cell_rows(
    rules: PassageRules,
    in_crowds: bool,
    n_buckets: int,
    hot_pieces: Mapping[int, int],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit all cells, packed into rows by signature bucket."""
    return partition_cells(
        n_buckets, hot_pieces, _generate_cells(rules, in_crowds, batches)
    )


def compare(
    rules: PassageRules, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify the candidates in ``offers``, add the matches to ``passages``, and list unresolved crowded starts."""
    for batch in split_batches_by_size(batches, "words", _BATCH_BYTES):
        words = Ragged.from_bytes(batch["words"], np.uint32)
        candidates = batch["offers"].flatten()
        doc_idx = batch["offers"].value_parent_indices().to_numpy()
        exact, similar = _verify_candidates(words, doc_idx, candidates, rules)
        known_passages = batch["passages"].flatten()
        source_idx = len(candidates) + np.arange(len(known_passages))
        previous = Matches(
            source_idx,
            *_known_ranges(batch, words),
            known_passages.field("similarity").to_numpy(),
        )
        source_ids = pa.concat_arrays(
            [candidates.field("source_id"), known_passages.field("source_id")]
        )
        passages = _merge_matches(
            words, _concat_matches([exact, similar, previous]), source_ids
        )

        crowded_bands = coverage_depth(
            *_to_batch_ranges(batch["crowded"], words), len(words.values)
        )
        segments = _extract_crowded_segments(
            words, crowded_bands > 0, _to_batch_ranges(batch["linked"], words), rules
        )
        crowded_bands[
            coverage_depth(
                exact.starts, exact.ends - rules.min_words + 1, len(crowded_bands)
            )
            > 0
        ] = 0
        in_some = _flags_to_ranges(crowded_bands > 0, words)
        in_all = _flags_to_ranges(crowded_bands == rules.bands, words)
        is_pending = in_some.value_lengths().to_numpy() > 0
        pending_words = batch["words"].take(
            pa.array(np.arange(len(batch)), mask=~is_pending)
        )
        columns = {
            "key": batch["key"],
            "passages": passages,
            "words": pending_words,
            "in_some": in_some,
            "in_all": in_all,
        }
        columns["stretches"] = segments
        yield pa.record_batch(columns).filter(
            is_pending | (passages.value_lengths().to_numpy() > 0)
        )


def _extract_crowded_segments(
    words: Ragged, is_crowded: np.ndarray, linked: np.ndarray, rules: PassageRules
) -> pa.ListArray:
    """Return the text segments needed to compare each document's crowded starts with all their candidates.

    Segments cover the crowded passages and any adjacent ``linked`` passages, plus the standard comparison margin.
    """
    n_words = len(words.values)
    starts, ends = runs(is_crowded | (coverage_depth(*linked, n_words) > 0))
    doc_idx, crowded_cumsum = words.owners(starts), lengths_to_offsets(is_crowded)
    starts = np.maximum(starts - rules.min_words, words.offsets[doc_idx])
    ends = np.minimum(ends - 1 + 2 * rules.min_words, words.offsets[doc_idx + 1])
    group_starts = np.flatnonzero(starts >= np.append(0, ends)[:-1])
    doc_idx, starts, ends = (
        doc_idx[group_starts],
        starts[group_starts],
        np.maximum.reduceat(ends, group_starts),
    )
    doc_idx, starts, ends = (
        field[crowded_cumsum[ends] > crowded_cumsum[starts]]
        for field in (doc_idx, starts, ends)
    )
    rel_starts = starts - words.offsets[doc_idx]
    fields = {
        "start": rel_starts.astype(np.int32),
        "words": words.slices(doc_idx, rel_starts, ends - starts).to_bytes(),
    }
    offsets = np.searchsorted(starts, words.offsets).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.record_batch(fields).to_struct_array())


def _generate_cells(
    rules: PassageRules, in_crowds: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Yield cells for entire documents, or only for their crowded starts if ``in_crowds`` is set.

    A cell whose signature comes from already matched words can be a candidate for other cells, but requests no
    candidates of its own.
    """
    for batch in split_batches_by_size(batches, "words", _BATCH_BYTES):
        words = Ragged.from_bytes(batch["words"], np.uint32)
        doc_ids, digests = batch["key"].flatten()
        keys = {
            "doc_id": doc_ids.fill_null(0),
            "has_id": doc_ids.is_valid(),
            "digest": digests,
        }
        for cells, is_wanted in (
            _crowd_cells(batch, words, rules) if in_crowds else _all_cells(words, rules)
        ):
            doc_idx = words.owners(cells.firsts)
            records = np.empty(len(cells.firsts), CELL_DTYPE)
            for name, values in keys.items():
                records[name] = values.to_numpy(zero_copy_only=False)[doc_idx]
            records["signature"], records["is_wanted"] = cells.signatures, is_wanted
            records["start"], records["starts"] = (
                cells.firsts - words.offsets[doc_idx],
                cells.lasts - cells.firsts + 1,
            )
            records["anchor"] = (
                np.where(cells.is_anchored, cells.centres[0], cells.firsts)
                - words.offsets[doc_idx]
            )
            records["is_anchored"] = cells.is_anchored
            yield records


def _all_cells(
    words: Ragged, rules: PassageRules
) -> Iterator[tuple[Cells, np.ndarray]]:
    return (
        (cells, np.ones(len(cells.firsts), bool))
        for cells in _band_cells(words, rules, in_crowds=False)
    )


def _band_cells(words: Ragged, rules: PassageRules, in_crowds: bool) -> Iterator[Cells]:
    shingles = rolling_hashes(words.values, rules.shingle_words)
    starts = words.offsets[:-1]
    ends = words.offsets[1:] - rules.shingle_words + 1
    return (
        join_band_windows(shingles, starts, ends, rules.width, band)
        for band in rules.functions(in_crowds)
    )


def _crowd_cells(
    batch: pa.RecordBatch, words: Ragged, rules: PassageRules
) -> Iterator[tuple[Cells, np.ndarray]]:
    is_unmatched = coverage_depth(*_known_ranges(batch, words), len(words.values)) == 0
    starts, ends = _to_batch_ranges(batch["in_some"], words)
    lengths = ends - starts + rules.min_words - 1
    positions = concat_ranges(starts, lengths)
    for cells in _band_cells(
        Ragged(words.values[positions], lengths_to_offsets(lengths)),
        rules,
        in_crowds=True,
    ):
        remapped = cells._replace(
            firsts=positions[cells.firsts],
            lasts=positions[cells.lasts],
            centres=positions[cells.centres],
        )
        yield remapped, is_unmatched[remapped.centres].any(axis=0)

    # An exact duplicate shares every band with its source, so it can only have been missed where all bands are crowded.
    starts, ends = _to_batch_ranges(batch["in_all"], words)
    positions = concat_ranges(starts, ends - starts)
    unmatched_cumsum = lengths_to_offsets(is_unmatched)
    signatures = permute_hashes(
        rolling_hashes(words.values, rules.min_words)[positions], 0
    ).view(np.int64)
    exact_cells = Cells(
        signatures, positions, positions, positions[None], np.ones(len(positions), bool)
    )
    yield exact_cells, unmatched_cumsum[positions + rules.min_words] > unmatched_cumsum[
        positions
    ]


def _verify_candidates(
    words: Ragged, doc_idx: np.ndarray, candidates: pa.StructArray, rules: PassageRules
) -> list[Matches]:
    """Verify candidates and return the exact and near-duplicate matches, with batch-relative positions."""
    empty = Matches(*np.empty((3, 0), np.int64), np.empty(0))
    all_exact, all_similar = [empty], [empty]
    for start, end in chunk_by_size(
        pc.binary_length(candidates.field("excerpt")).to_numpy(), _BATCH_BYTES
    ):
        chunk = candidates[start:end]
        query_starts, lengths, source_starts, _ = (
            field.to_numpy()
            for side in ("ours", "theirs")
            for field in chunk.field(side).flatten()
        )
        query_words = words.slices(doc_idx[start:end], query_starts, lengths)
        source_words = Ragged.from_bytes(chunk.field("excerpt"), np.uint32)
        pair_idx = chunk.field("anchors").value_parent_indices().to_numpy()[::3]
        origins = np.column_stack(
            [query_starts, query_starts, source_starts - query_starts]
        )[pair_idx]
        anchors = np.column_stack(
            [
                pair_idx,
                chunk.field("anchors").flatten().to_numpy().reshape(-1, 3) - origins,
            ]
        )
        exact = find_exact_passages(query_words, source_words, anchors, rules.min_words)

        fully_matched = exact.comparisons[
            exact.ends - exact.starts == query_words.lengths()[exact.comparisons]
        ]
        remaining = np.setdiff1d(np.arange(len(chunk)), fully_matched)
        shifts = anchors[np.searchsorted(pair_idx, remaining), 3]
        similar = find_similar_passages(
            query_words.take(remaining), source_words.take(remaining), shifts, rules
        )
        offsets = words.offsets[doc_idx[start:end]] + query_starts
        for results, matches, idx in (
            (all_exact, exact, exact.comparisons),
            (all_similar, similar, remaining[similar.comparisons]),
        ):
            results.append(
                Matches(
                    start + idx,
                    matches.starts + offsets[idx],
                    matches.ends + offsets[idx],
                    matches[3],
                )
            )
    return [_concat_matches(all_exact), _concat_matches(all_similar)]


def _concat_matches(matches: list[Matches]) -> Matches:
    return Matches(*map(np.concatenate, zip(*matches)))


def _merge_matches(
    words: Ragged, matches: Matches, source_ids: pa.Array
) -> pa.ListArray:
    """Merge overlapping or adjacent matches per document, keeping each range's minimum source id and similarity."""
    source_idx, starts, ends, similarities = (
        field[np.argsort(matches.starts)] for field in matches
    )
    doc_idx = words.owners(starts)
    running_max_end = np.maximum.accumulate(ends)
    group_starts = np.flatnonzero(
        (starts > np.append(-1, running_max_end)[:-1])
        | (np.diff(doc_idx, prepend=-1) > 0)
    )
    id_order = pc.sort_indices(source_ids).to_numpy()
    doc_offsets = words.offsets[doc_idx[group_starts]]
    fields = {
        "start": (starts[group_starts] - doc_offsets).astype(np.int32),
        "end": (np.maximum.reduceat(ends, group_starts) - doc_offsets).astype(np.int32),
        "source_id": source_ids.take(
            id_order[
                np.minimum.reduceat(np.argsort(id_order)[source_idx], group_starts)
            ]
        ),
        "similarity": np.minimum.reduceat(similarities, group_starts),
    }
    offsets = np.searchsorted(starts[group_starts], words.offsets).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.record_batch(fields).to_struct_array())


def _known_ranges(batch: pa.RecordBatch, words: Ragged) -> list[np.ndarray]:
    doc_offsets = words.offsets[batch["passages"].value_parent_indices().to_numpy()]
    return [
        batch["passages"].flatten().field(bound).to_numpy() + doc_offsets
        for bound in ("start", "end")
    ]


def _to_batch_ranges(ranges: pa.ListArray, words: Ragged) -> np.ndarray:
    """Convert per-document range bounds to batch-relative start and end positions."""
    return (
        (
            ranges.flatten().to_numpy()
            + words.offsets[ranges.value_parent_indices().to_numpy()]
        )
        .reshape(-1, 2)
        .T
    )


def _flags_to_ranges(flags: np.ndarray, words: Ragged) -> pa.ListArray:
    """Convert batch-level flags to per-document range bounds, reversing ``_to_batch_ranges``.

    Flags must never be set on a document's last word.
    """
    starts, ends = runs(flags)
    bounds = np.column_stack([starts, ends]) - words.offsets[words.owners(starts), None]
    offsets = 2 * np.searchsorted(starts, words.offsets)
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), bounds.ravel().astype(np.int32)
    )
