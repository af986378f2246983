"""Executor-side steps that group cells by signature and link them into candidate pairs.

A text has about one cell per four words, and most cells have a unique signature. Cells are therefore shuffled in
packed batches, with one row per *bucket* of signatures, and only those sharing a signature are expanded into rows.
"""

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa

from tallymill.llm.batches import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    permute_hashes,
)
from tallymill.llm.rows import KEY_TYPE

BUCKET_COLUMNS = "bucket int, cells binary"
LINK_COLUMNS = (
    f"key {KEY_TYPE}, anchor int, start int, starts int, is_wanted boolean, is_crowded boolean, hot_signature bigint,"
    f" partner struct<key: {KEY_TYPE}, anchor: int>"
)

# A cell covers ``starts`` start positions beginning at ``start``. If ``is_anchored`` is false, ``anchor`` is ``start``.
CELL_DTYPE = np.dtype(
    [(name, np.int64) for name in ("signature", "digest", "doc_id")]
    + [(name, bool) for name in ("has_id", "is_anchored", "is_wanted")]
    + [(name, np.int32) for name in ("starts", "start", "anchor")]
)

# Number of cells to buffer before partitioning them into buckets. Bounds per-task memory.
_CELLS_PER_PACK = 256 * 1024


def partition_cells(
    n_buckets: int, salt_counts: Mapping[int, int], chunks: Iterable[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Partition cells into buckets by signature, salting each hot one across ``salt_counts[signature]`` buckets."""
    hot_keys, n_salts = np.array(sorted(salt_counts.items()), np.int64).reshape(-1, 2).T
    for cells in _coalesce_parts(chunks):
        buckets = cells["signature"] % n_buckets
        is_hot = np.isin(cells["signature"], hot_keys)
        salted = cells[is_hot]
        salts = permute_hashes(
            (salted["digest"] + salted["doc_id"] + salted["start"]).view(np.uint64), 0
        ).view(np.int64)
        buckets[is_hot] = (
            buckets[is_hot]
            + salts % n_salts[hot_keys.searchsorted(salted["signature"])]
        ) % n_buckets
        order = np.argsort(buckets.astype(np.min_scalar_type(n_buckets)), kind="stable")
        offsets = _group_offsets(buckets[order])
        bucket_ids = buckets[order[offsets[:-1]]].astype(np.int32)
        bucket_cells = Ragged(cells.take(order), offsets)
        yield pa.record_batch({"bucket": bucket_ids, "cells": bucket_cells.to_bytes()})


def build_link_rows(
    max_frequency: int, hot_keys: list[int], bucket: pa.Table
) -> pa.Table:
    """Link each cell to all earlier cells with the same signature. The first cell links to itself.

    Cells with a crowded (hot or high-frequency) signature link only to the first cell.
    """
    cells = Ragged.from_bytes(bucket["cells"].combine_chunks(), CELL_DTYPE).values
    is_hot = np.isin(cells["signature"], np.array(hot_keys, np.int64))
    frequencies = _signature_frequencies(
        cells["signature"], np.where(cells["is_anchored"], 1, max_frequency)
    )
    shared = np.flatnonzero(is_hot | (frequencies > 1))
    sort_keys = "start", "anchor", "digest", "doc_id", "has_id", "signature"
    shared = shared[np.lexsort([cells[name][shared] for name in sort_keys])]
    cells, is_hot, is_crowded = (
        cells.take(shared),
        is_hot[shared],
        (is_hot | (frequencies > max_frequency))[shared],
    )

    offsets = _group_offsets(cells["signature"])
    group_starts = np.repeat(offsets[:-1], np.diff(offsets))
    rank_in_group = np.arange(len(cells)) - group_starts
    needs_links = cells["is_wanted"] | (is_hot & (rank_in_group == 0))
    link_counts = np.where(is_crowded, 1, np.maximum(rank_in_group, 1)) * needs_links
    cell_indices = np.repeat(np.arange(len(cells)), link_counts)
    query_cells = cells.take(cell_indices)
    partner_cells = cells.take(concat_ranges(group_starts, link_counts))
    return pa.table(
        {
            **_location_columns(query_cells),
            **{
                name: query_cells[name].copy()
                for name in ("start", "starts", "is_wanted")
            },
            "is_crowded": is_crowded[cell_indices],
            "hot_signature": pa.array(
                query_cells["signature"].copy(), mask=~is_hot[cell_indices]
            ),
            "partner": pa.record_batch(
                _location_columns(partner_cells)
            ).to_struct_array(),
        }
    )


def _coalesce_parts(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate chunks until they reach ``_CELLS_PER_PACK`` cells. Never yields an empty batch."""
    buffer, size = [], 0
    for chunk in chunks:
        buffer.append(chunk.view(np.uint8))
        size += len(chunk)
        if size >= _CELLS_PER_PACK:
            yield np.concatenate(buffer).view(CELL_DTYPE)
            buffer, size = [], 0
    if size:
        yield np.concatenate(buffer).view(CELL_DTYPE)


def _group_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def _signature_frequencies(signatures: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return, for each cell, the total weight of all cells with the same signature."""
    order = np.argsort(signatures)
    frequencies = np.empty_like(weights)
    groups = Ragged(weights[order], _group_offsets(signatures[order]))
    frequencies[order] = np.repeat(groups.sums(), groups.lengths())
    return frequencies


def _location_columns(cells: np.ndarray) -> dict[str, pa.Array]:
    key = {
        "doc_id": pa.array(cells["doc_id"].copy(), mask=~cells["has_id"]),
        "digest": cells["digest"].copy(),
    }
    return {
        "key": pa.record_batch(key).to_struct_array(),
        "anchor": pa.array(cells["anchor"].copy()),
    }
