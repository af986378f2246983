"""Compute exact counts of common terms per language and source in two passes over the texts.

The first pass computes document frequencies to select the vocabulary, from which executors build a sharded minimal
perfect hash. The second pass broadcasts the shards, looks up each term and counts it in a dense array indexed by
slot. This avoids tracking the long tail of rare terms per source, and counts are shuffled as packed arrays.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm import perfect_hash
from tallymill.llm.batches import (
    Ragged,
    split_batches_by_size,
    chunk_by_size,
    lengths_to_offsets,
    runs,
)
from tallymill.llm.perfect_hash import ABSENT, SHARD_COLUMNS, ShardedHash
from tallymill.llm.rows import store

TERMS_PER_SHARD = 1 << 14

# Approximate size limit per broadcast. A larger hash table is split into chunks, each needing its own counting pass.
MAX_BROADCAST_BYTES = 128 * 1024 * 1024

# Separates the language from the term in a key. It never occurs in a term, so keys are unambiguous.
SEPARATOR = b"\0"

_COUNT_COLUMNS = (
    "lang string, source string, shard int, slots binary, counts binary, total bigint"
)
_PENDING_BYTES = 32 * 1024 * 1024


class TermCounts(NamedTuple):
    """The materialized tables returned by ``count_terms``.

    ``shards``   the perfect hash: ``pilots`` and slot-ordered ``keys`` per ``shard``
    ``sizes``    the number of ``terms`` per ``lang`` and ``shard``
    ``counts``   packed counts (see ``unpacked``) and their ``total`` per non-empty ``lang``, ``source`` and ``shard``
    """

    shards: DataFrame
    sizes: DataFrame
    counts: DataFrame


def count_terms(texts: DataFrame, min_documents: int) -> TermCounts:
    """Count, per ``source``, the terms that occur in the ``text`` of at least ``min_documents`` rows of a ``lang``.

    A term is a run of ASCII letters, which are lowercased, and non-ASCII characters. All columns must be non-null.
    """
    frequencies = texts.select("lang", "text").sortWithinPartitions("lang")
    frequencies = frequencies.mapInArrow(
        _document_frequencies, "lang string, term binary, documents bigint"
    )
    total_frequencies = frequencies.groupBy("lang", "term").agg(
        F.sum("documents").alias("documents")
    )
    vocabulary = store(
        total_frequencies.filter(F.col("documents") >= min_documents).select(
            "lang", "term"
        )
    )

    n_shards = vocabulary.count() // TERMS_PER_SHARD + 1
    key = F.concat(F.col("lang").cast("binary"), F.lit(SEPARATOR), "term")
    keys = vocabulary.select(
        "lang", key.alias("key"), perfect_hash.shard_id(key, n_shards).alias("shard")
    )
    shards = store(
        keys.drop("lang").groupBy("shard").applyInArrow(_build_shard, SHARD_COLUMNS)
    )
    sizes = store(keys.groupBy("lang", "shard").agg(F.count("*").alias("terms")))

    sorted_texts = texts.sortWithinPartitions("lang", "source")
    partial_counts = []
    for shard_chunk in _split_for_broadcast(shards):
        lookup = texts.sparkSession.sparkContext.broadcast(
            tuple(ShardedHash.of(shard_chunk.toArrow(), n_shards))
        )
        partial_counts.append(
            store(
                sum_counts(
                    sorted_texts.mapInArrow(
                        partial(_count_by_slot, lookup), _COUNT_COLUMNS
                    )
                )
            )
        )
        lookup.destroy()
    counts = reduce(
        DataFrame.unionByName,
        partial_counts or [texts.sparkSession.createDataFrame([], _COUNT_COLUMNS)],
    )
    return TermCounts(shards, sizes, counts)


def sum_counts(counts: DataFrame) -> DataFrame:
    """Sum counts by ``lang``, ``source`` and ``shard``. Each task holds one shard's slots in memory at a time."""
    group_cols = ["lang", "source", "shard"]
    return (
        counts.repartition(*group_cols)
        .sortWithinPartitions(*group_cols)
        .mapInArrow(_sum_count_batches, _COUNT_COLUMNS)
    )


def unpacked(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Decode a packed row into its shard-local term slots, in ascending order, and their counts."""
    return np.frombuffer(row["slots"] or b"", np.int32), np.frombuffer(
        row["counts"] or b"", np.int64
    )


def _split_for_broadcast(shards: DataFrame) -> Iterator[DataFrame]:
    size_bytes = F.aggregate(
        "keys", F.lit(0).cast("bigint"), lambda acc, key: acc + F.length(key) + 8
    )
    shard_sizes = (
        shards.select("shard", size_bytes.alias("bytes")).toArrow().sort_by("shard")
    )
    shard_ids = shard_sizes["shard"].to_pylist()
    for start, end in chunk_by_size(
        shard_sizes["bytes"].to_numpy(), MAX_BROADCAST_BYTES
    ):
        yield shards.filter(
            F.col("shard").between(shard_ids[start], shard_ids[end - 1])
        )


def _terms(texts: pa.Array) -> tuple[pa.BinaryArray, Ragged]:
    """Tokenize and dictionary-encode a batch, returning the distinct terms and each text's term indexes."""
    content, offsets = Ragged.from_bytes(
        pc.binary_join_element_wise(pc.ascii_lower(texts.cast(pa.string())), "", " ")
    )
    in_term = (content > 0x7F) | (content - np.uint8(ord("a")) < 26)
    starts, ends = runs(in_term)
    encoded = (
        Ragged(content[in_term], lengths_to_offsets(ends - starts))
        .to_bytes()
        .dictionary_encode()
    )
    return encoded.dictionary, Ragged(
        encoded.indices.to_numpy(), np.searchsorted(starts, offsets)
    )


def _iter_runs(column: pa.Array) -> Iterator[tuple[str, int, int]]:
    encoded = pc.run_end_encode(column)
    bounds = pairwise([0, *encoded.run_ends.to_pylist()])
    return (
        (value, start, end)
        for value, (start, end) in zip(encoded.values.to_pylist(), bounds)
    )


def _split_by_language(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in split_batches_by_size(batches, "text"):
        yield from (
            (lang, batch[start:end]) for lang, start, end in _iter_runs(batch["lang"])
        )


def _document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate document frequencies within the task, flushing when the buffer exceeds ``_PENDING_BYTES``."""

    def aggregate_buffer(
        lang: str, buffer: list[pa.RecordBatch]
    ) -> list[pa.RecordBatch]:
        sums = (
            pa.Table.from_batches(buffer)
            .group_by("term", use_threads=False)
            .aggregate([("documents", "sum")])
        )
        columns = {
            "lang": pa.repeat(lang, len(sums)),
            "term": sums["term"],
            "documents": sums["documents_sum"],
        }
        return pa.table(columns).to_batches()

    for lang, lang_batches in groupby(
        _split_by_language(batches), lambda item: item[0]
    ):
        buffer = []
        for _, batch in lang_batches:
            if sum(buffered_batch.nbytes for buffered_batch in buffer) > _PENDING_BYTES:
                yield from aggregate_buffer(lang, buffer)
                buffer = []
            terms, indexes = _terms(batch["text"])
            doc_term_pairs = np.sort(
                np.repeat(np.arange(len(batch)) << 32, indexes.lengths())
                | indexes.values
            )
            doc_counts = np.bincount(
                doc_term_pairs[np.diff(doc_term_pairs, prepend=-1) > 0].astype(
                    np.int32
                ),
                minlength=len(terms),
            )
            buffer.append(pa.record_batch({"term": terms, "documents": doc_counts}))
        yield from aggregate_buffer(lang, buffer)


def _build_shard(keys: pa.Table) -> pa.Table:
    pilots, keys_by_slot = perfect_hash.build_perfect_hash(keys["key"].to_pylist())
    return pa.table(
        {
            "shard": keys["shard"][:1],
            "pilots": pa.array([pilots], pa.list_(pa.int32())),
            "keys": [keys_by_slot],
        }
    )


def _count_by_slot(
    lookup: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count terms by hash slot. Rows are sorted by language and source, so one dense array is reused across groups."""
    hash_table = ShardedHash(*lookup.value)

    def iter_group_slots() -> Iterator[tuple[tuple[str, str], np.ndarray]]:
        for lang, batch in _split_by_language(batches):
            terms, indexes = _terms(batch["text"])
            slots = hash_table.slots(
                pc.binary_join_element_wise(lang.encode(), terms, SEPARATOR)
            )[indexes.values]
            for source, start, end in _iter_runs(batch["source"]):
                source_slots = slots[indexes.offsets[start] : indexes.offsets[end]]
                yield (lang, source), source_slots[source_slots != ABSENT]

    dense_counts = np.zeros(len(hash_table.keys), np.int64)
    for group_key, slot_batches in groupby(iter_group_slots(), lambda item: item[0]):
        used_slots = []
        for _, slots in slot_batches:
            used_slots.append(slots[dense_counts[slots] == 0])
            np.add.at(dense_counts, slots, 1)
        slots = np.sort(np.concatenate(used_slots))
        slots = slots[np.diff(slots, prepend=-1) > 0]
        shard_ids = np.searchsorted(hash_table.first_slots, slots, "right") - 1
        yield _pack_counts(
            *group_key,
            shard_ids,
            slots - hash_table.first_slots[shard_ids],
            dense_counts[slots]
        )
        dense_counts[slots] = 0


def _sum_count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in split_batches_by_size(batches, "counts")
        for row in batch.to_pylist()
    )
    for (lang, source, shard), group_rows in groupby(
        rows, lambda row: (row["lang"], row["source"], row["shard"])
    ):
        dense_counts = np.zeros(0, np.int64)
        for slots, counts in map(unpacked, group_rows):
            if slots[-1] >= len(dense_counts):
                dense_counts = np.concatenate(
                    [dense_counts, np.zeros(slots[-1] + 1, np.int64)]
                )
            dense_counts[slots] += counts
        slots = np.flatnonzero(dense_counts)
        yield _pack_counts(
            lang, source, np.full(len(slots), shard), slots, dense_counts[slots]
        )


def _pack_counts(
    lang: str,
    source: str | None,
    shard_ids: np.ndarray,
    slots: np.ndarray,
    counts: np.ndarray,
) -> pa.RecordBatch:
    """Pack slots and counts into one row per shard. ``shard_ids`` gives each slot's shard and must be ascending."""
    shard_starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    offsets = np.append(shard_starts, len(slots))
    return pa.record_batch(
        {
            "lang": pa.array([lang] * len(shard_starts), pa.string()),
            "source": pa.array([source] * len(shard_starts), pa.string()),
            "shard": shard_ids[shard_starts].astype(np.int32),
            "slots": Ragged(slots.astype(np.int32), offsets).to_bytes(),
            "counts": Ragged(counts, offsets).to_bytes(),
            "total": Ragged(counts, offsets).sums(),
        }
    )
