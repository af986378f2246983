"""Near-duplicate documents by SimHash: fingerprint, meet in Golay-code buckets, verify, and connect.

Copies collapse to one fingerprint before any search. The buckets of ``golay`` miss no pair, so the groups
are exactly those that comparing all fingerprints would give.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm import golay
from tallymill.llm.batches import (
    Ragged,
    split_batches_by_size,
    concat_ranges,
    split_words,
)
from tallymill.llm.rows import (
    KEY_TYPE,
    join_findings,
    document_key,
    merge_columns,
    store,
    text_or_empty,
)
from tallymill.operators.components import connected_components
from tallymill.operators.skew import lookup_join, get_shuffle_partitions

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42

# A crowded bucket is cut into blocks of about this many fingerprints, and a task compares two blocks at a time.
BLOCK_SIZE = 512

# One fingerprint in so many is enough to tell which buckets are crowded. This affects the balance only.
SIZING_STRIDE = 16

# Up to this many distinct fingerprints, those that share a short key by chance fit into one block.
SHORT_KEYS_UP_TO = 100_000_000

# Up to this many fingerprints are tested for a close pair sooner than they are handed to Python.
_SCREENED_MEMBERS = 16

_SHINGLES_AT_ONCE = 1 << 18
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """For every row: doc_id, its 64-bit ``fingerprint``, and ``component_id``, the smallest id of its group.

    Shingles are runs of words, with A-Z lower-cased, joined by one space; a shorter text is one shingle. A
    bit of the fingerprint is set if it is set in the XXH64 of over half the shingles, so a tie gives 0.
    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and a group is all
    that links reach. Null and empty texts have fingerprint 0 and are linked like any other. Links go by
    text alone, so rows that share an id may be in different groups; a group with only null ids has a null
    ``component_id``. Other columns are ignored, and an empty table gives no rows.
    """
    members = _assign_components(documents, shingle_words, max_distance)
    component = F.coalesce("first", "key").doc_id
    return members.select("key.doc_id", "fingerprint", component.alias("component_id"))


def keep_one_of_each(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Exactly one row of each group of ``near_duplicates``, in the documents' own columns.

    It is the one with the smallest id, null ids last. Ties are broken by content, and of repeated rows one stays.
    """
    grouped = _assign_components(documents, shingle_words, max_distance).filter(
        F.col("first").isNotNull()
    )
    counts = (
        grouped.groupBy("key", "first")
        .count()
        .withColumn("is_first", F.col("key") == F.col("first"))
    )
    surplus = store(
        counts.filter(~F.col("is_first") | (F.col("count") > 1)).drop("count")
    )
    rows, found = join_findings(documents, surplus)
    single = rows.filter(found.isNull()).select(merge_columns(documents))
    if surplus.filter("is_first").isEmpty():
        return single
    row = F.struct(*merge_columns(documents))
    repeated = (
        rows.filter(found.is_first)
        .groupBy(found.first)
        .agg(F.min_by(row, F.to_json(row)).alias("row"))
    )
    return single.union(repeated.select("row.*"))


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Links ``a``, ``b`` that connect distinct fingerprints just as all pairs within ``max_distance`` would.

    Each comparison returns a spanning forest, not its pairs.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(
            f"The buckets find every pair only up to {golay.MAX_DISTANCE} differing bits."
        )
    needs_long_keys = fingerprints.count() > SHORT_KEYS_UP_TO
    keys_of = golay.bucket_keys if needs_long_keys else golay.short_bucket_keys
    sample = fingerprints.filter(
        F.pmod(F.hash("fingerprint"), F.lit(SIZING_STRIDE)) == 0
    )
    sizes = (
        _assign_buckets(sample, keys_of)
        .groupBy("bucket")
        .agg((F.count("*") * SIZING_STRIDE).alias("members"))
    )
    crowded = store(sizes.filter(F.col("members") > BLOCK_SIZE))
    spread = fingerprints.repartition(
        get_shuffle_partitions(fingerprints), "fingerprint"
    )
    members = lookup_join(
        _assign_buckets(spread, keys_of),
        crowded,
        ["bucket"],
        "left",
        fact_count="members",
    )

    blocks = F.coalesce(F.ceil(F.col("members") / BLOCK_SIZE), F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), blocks)
    placed = members.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    pair = F.least(own, F.col("other")) * blocks + F.greatest(own, F.col("other"))
    dealt = placed.select("bucket", pair.alias("pair"), "fingerprint").repartition(
        "bucket", "pair"
    )
    meetings = dealt.groupBy("bucket", "pair").agg(
        F.collect_list("fingerprint").alias("members")
    )

    promising = meetings.filter(_may_contain_pair(F.col("members"), max_distance))
    candidates = promising.select(F.sort_array("members").alias("members"))
    if needs_long_keys:
        # Close fingerprints share dozens of these buckets, so the same few meet again and again.
        candidates = candidates.distinct()
    return candidates.mapInArrow(
        partial(_verify_candidates, max_distance), "a bigint, b bigint"
    )


def compute_fingerprints(
    texts: pa.Array, shingle_words: int = SHINGLE_WORDS
) -> np.ndarray:
    """The unsigned fingerprints of a batch of texts."""
    words, first_words = split_words(pc.ascii_lower(texts))
    spaced = Ragged.from_bytes(pc.binary_join_element_wise(words, "", " "))
    content = spaced.values.tobytes()
    word_counts = np.diff(first_words)
    counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0
    )
    firsts = concat_ranges(first_words[:-1], counts)
    owners = np.repeat(np.arange(len(texts)), counts)

    votes = np.zeros((len(texts), 8, 8))
    for at in range(0, len(firsts), _SHINGLES_AT_ONCE):
        first = firsts[at : at + _SHINGLES_AT_ONCE]
        owner = owners[at : at + _SHINGLES_AT_ONCE]
        ends = (
            spaced.offsets[np.minimum(first + shingle_words, first_words[owner + 1])]
            - 1
        )
        bounds = zip(spaced.offsets[first].tolist(), ends.tolist())
        hashes = np.array(
            [xxhash.xxh64_intdigest(content[start:end], SEED) for start, end in bounds],
            "<u8",
        )
        # Counting the values of each byte of the hashes takes 8 passes instead of 64.
        rows = slice(owner[0], owner[-1] + 1)
        bins = (owner - owner[0]) * 256
        for place, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            votes[rows, place] += (
                np.bincount(bins + values, minlength=bins[-1] + 256).reshape(-1, 256)
                @ _BITS_OF_BYTE
            )
    majority = 2 * votes.reshape(-1, 64) > counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<u8").ravel()


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Every row's key and fingerprint. If it is not alone in its group, ``first`` is the group's first key."""
    texts = documents.select(document_key(), text_or_empty())
    prints = store(
        texts.mapInArrow(
            partial(_fingerprint_batches, shingle_words),
            f"key {KEY_TYPE}, fingerprint bigint",
        )
    )
    rank = F.struct(F.col("key.doc_id").isNull().alias("lacks_id"), "key")
    distinct = store(
        prints.groupBy("fingerprint").agg(
            F.min(rank).alias("rank"), F.count("*").alias("copies")
        )
    )

    labels = connected_components(
        link_fingerprints(distinct.select("fingerprint"), max_distance), store
    )
    labelled = lookup_join(
        distinct,
        labels.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
        "left",
    )
    accompanied = labelled.filter(
        F.col("component").isNotNull() | (F.col("copies") > 1)
    )
    grouped = accompanied.withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    firsts = store(grouped.groupBy("component").agg(F.min("rank").key.alias("first")))
    heads = store(
        lookup_join(grouped, firsts, ["component"]).select(
            "fingerprint", "copies", "first"
        )
    )
    return lookup_join(prints, heads, ["fingerprint"], "left", fact_count="copies")


def _assign_buckets(
    fingerprints: DataFrame, keys_of: Callable[[np.ndarray], Ragged]
) -> DataFrame:
    return fingerprints.mapInArrow(
        partial(_build_bucket_rows, keys_of), "bucket bigint, fingerprint bigint"
    )


def _may_contain_pair(members: Column, max_distance: int) -> Column:
    """False for a lone fingerprint, and for a few of which no two are close. Most meetings are by chance."""

    def has_neighbour(a: Column) -> Column:
        return F.exists(
            members, lambda b: (a < b) & (F.bit_count(a.bitwiseXOR(b)) <= max_distance)
        )

    return (F.size(members) > 1) & (
        (F.size(members) > _SCREENED_MEMBERS) | F.exists(members, has_neighbour)
    )


def _fingerprint_batches(
    shingle_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "text"):
        prints = compute_fingerprints(batch["text"], shingle_words)
        yield pa.record_batch(
            {"key": batch["key"], "fingerprint": prints.view(np.int64)}
        )


def _build_bucket_rows(
    keys_of: Callable[[np.ndarray], Ragged], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch["fingerprint"].to_numpy()
        keys = keys_of(prints)
        yield pa.record_batch(
            {"bucket": keys.values, "fingerprint": np.repeat(prints, keys.lengths())}
        )


def _verify_candidates(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        meetings = Ragged(
            batch["members"].values.to_numpy(), batch["members"].offsets.to_numpy()
        )
        roots = meetings.values.copy()
        for index, start in enumerate(meetings.offsets[:-1]):
            members = meetings.row(index)
            roots[start : start + len(members)] = members[
                _find_component_roots(members.view(np.uint64), max_distance)
            ]
        linked = roots != meetings.values
        yield pa.record_batch({"a": roots[linked], "b": meetings.values[linked]})


def _find_component_roots(members: np.ndarray, max_distance: int) -> np.ndarray:
    """For each fingerprint, the first of those that it reaches in steps of at most ``max_distance`` bits."""
    near = np.bitwise_count(members[:, None] ^ members) <= max_distance
    roots = np.arange(len(members))
    unreached = near.sum(axis=1) > 1
    while unreached.any():
        root = unreached.argmax()
        frontier = near[root]
        while (frontier := frontier & unreached).any():
            roots[frontier], unreached[frontier] = root, False
            frontier = near[frontier].any(axis=0)
    return roots
