"""Exact search for duplicate passages among the text *segments* around high-frequency signatures.

Finds the same words as comparing every segment (column ``stretch``) with the segments of all earlier documents.

1. Deduplicate the segments, keeping the first. Count their shingles, recording each shingle's first document and
   its *posting hash* (``company``), a hash of all segments that contain it. Counts are pre-aggregated within
   *packs* of segments before the shuffle.
2. Assign each segment to one *candidate group* (``circle``) for each of these first documents, so any two segments
   that share a shingle share a group.
3. Mark a segment as a *probe* (``is_asker``) only if earlier documents together contain enough of its shingles to
   match an uncovered word. It probes only the groups of its rarest shingles, without which no such match exists.
4. Split each group into blocks, and pair every block of probes with every block of members (the *sources*). Screen
   these block pairs by posting hash alone, which identifies the shingles two segments share using a single value
   for an entire copied passage.
5. Regroup the segments that share enough to match an uncovered word, and compare their words.

Only the work on block pairs is superlinear in the word count, scaling with a group's probes times its members.
Individual segment pairs are never shuffled.
"""

import math
from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm import crowd_batches
from tallymill.llm.crowd_batches import (
    MATCH_COLUMNS,
    BLOCK_PAIR_KEYS,
    MEMBER_COLUMNS,
    PACKED_COLUMNS,
    BLOCK_ASSIGNMENT_COLUMNS,
    SHINGLE_COUNT_COLUMNS,
)
from tallymill.llm.passage_matching import PassageRules
from tallymill.llm.rows import Store, store, temporary_store
from tallymill.operators.broadcast import broadcast_if_small
from tallymill.operators.skew import (
    PIECES_PER_PARTITION,
    lookup_join,
    get_shuffle_partitions,
)

# Block size limits in bytes of hashed words: large enough to justify a task, small enough to fit in one.
# Every block is compared, whatever its size.
MIN_BLOCK_BYTES = 256 * 1024
MAX_BLOCK_BYTES = 4 * 1024 * 1024

# Bytes of hashed words per pack and per shingle bucket. Both bound a task's memory use.
PACK_BYTES = 1024 * 1024
BUCKET_BYTES = 2 * 1024 * 1024

_WORD_BYTES = 4


def remaining_matches(
    stretches: DataFrame, found: DataFrame, rules: PassageRules, keep: Store = store
) -> DataFrame:
    """Return matches (``MATCH_COLUMNS``) covering words beyond each ``key``'s materialized ``passages`` in ``found``.

    Each segment in ``stretches`` has a document ``key``, a ``start`` offset in that document, and hashed ``words``.
    The result reads only from tables materialized with ``keep``.
    """
    with temporary_store() as temp_store:
        members = keep(
            _find_group_members(temp_store(_pack_segments(stretches, found)), rules)
        )
    with temporary_store() as temp_store:
        assignments = keep(
            _apply_per_group(
                _blocks(members, temp_store),
                ["room"],
                partial(crowd_batches.screen, rules),
                BLOCK_ASSIGNMENT_COLUMNS,
            )
        )
    blocks = members.drop("companies", "runs").join(
        broadcast_if_small(assignments), "stretch"
    )
    return _apply_per_group(
        blocks, BLOCK_PAIR_KEYS, partial(crowd_batches.compare, rules), MATCH_COLUMNS
    )


def _pack_segments(stretches: DataFrame, found: DataFrame) -> DataFrame:
    """Deduplicate and pack the segments as ``PACKED_COLUMNS``. Pack ids follow document order."""
    grouped = stretches.groupBy(F.xxhash64("words", "start").alias("stretch"))
    deduplicated = grouped.agg(
        F.min(F.struct("key", "start", "words")).alias("first")
    ).select("stretch", "first.*")

    def clip_to_segment(span: Column) -> Column:
        start = F.col("start")
        return F.array(
            F.greatest(span.start - start, F.lit(0)),
            F.least(span.end - start, _word_count()),
        )

    bounds = F.flatten(
        F.filter(
            F.transform("passages", clip_to_segment), lambda span: span[0] < span[1]
        )
    )
    columns = bounds.cast("array<bigint>").alias("found"), F.xxhash64("key").alias(
        "own_circle"
    )
    with_matches = deduplicated.join(broadcast_if_small(found), "key", "left").select(
        *deduplicated.columns, *columns
    )
    numbered = with_matches.orderBy("key", "start").withColumn(
        "number", F.monotonically_increasing_id()
    )
    return numbered.mapInArrow(
        partial(crowd_batches.packed_rows, PACK_BYTES), PACKED_COLUMNS
    )


def _find_group_members(packed: DataFrame, rules: PassageRules) -> DataFrame:
    """Return ``MEMBER_COLUMNS`` for the segments that share enough shingles to be part of a match.

    Pre-aggregation limits skew: a bucket receives at most one count per shingle per pack, however common the shingle.
    """

    def build_members(pack: pa.Table, totals: pa.Table) -> pa.Table:
        return crowd_batches.build_member_rows(rules, pack, totals)

    n_buckets = math.ceil(
        (packed.agg(F.sum(F.length("words"))).first()[0] or 1) / BUCKET_BYTES
    )
    partial_counts = _apply_per_group(
        packed,
        ["pack"],
        partial(crowd_batches.tally_rows, rules, n_buckets),
        SHINGLE_COUNT_COLUMNS,
    )
    totals = _apply_per_group(
        partial_counts, ["bucket"], crowd_batches.total_rows, SHINGLE_COUNT_COLUMNS
    )
    packs = packed.repartition(get_shuffle_partitions(packed), "pack").groupBy("pack")
    return packs.cogroup(totals.groupBy("pack")).applyInArrow(
        build_members, MEMBER_COLUMNS
    )


def _blocks(members: DataFrame, keep: Store) -> DataFrame:
    """Pair every probe block with every source block in each candidate group that has a probe.

    Splitting one side replicates the other, so groups are split only until no block pair exceeds one partition's
    share of the work. Most block pairs are tiny, so they are hashed into buckets (``room``) that each hold roughly
    as much as a maximum-size block.
    """
    memberships = (
        members.withColumn("n_words", _word_count())
        .drop("words")
        .withColumn("circle", F.explode("circles"))
    )
    is_probe = F.array_contains("asks", F.col("circle"))
    segment_bytes = _WORD_BYTES * F.col("n_words")
    sizes = memberships.groupBy("circle").agg(
        F.count("*").alias("seats"),
        F.sum(F.when(is_probe, segment_bytes)).alias("ask_bytes"),
        F.sum(segment_bytes).alias("hold_bytes"),
        F.max(F.when(is_probe, F.col("key"))).alias("last_asker"),
    )
    sizes = keep(sizes.filter(F.col("ask_bytes") > 0))
    total_cost = (
        sizes.agg(
            F.sum(F.col("ask_bytes").cast("double") * F.col("hold_bytes"))
        ).first()[0]
        or 0
    )
    block_bytes = min(
        max(math.sqrt(total_cost / get_shuffle_partitions(members)), MIN_BLOCK_BYTES),
        MAX_BLOCK_BYTES,
    )
    sizes = sizes.withColumns(
        {
            f"{side}_blocks": F.ceil(F.col(f"{side}_bytes") / block_bytes)
            for side in ("ask", "hold")
        }
    )
    replicated_bytes = (
        sizes.agg(
            F.sum(
                sizes.ask_bytes * sizes.hold_blocks
                + sizes.hold_bytes * sizes.ask_blocks
            )
        ).first()[0]
        or 0
    )
    n_buckets = max(
        replicated_bytes // MAX_BLOCK_BYTES,
        PIECES_PER_PARTITION * get_shuffle_partitions(members),
    )
    memberships = lookup_join(memberships, sizes, ["circle"], fact_count="seats")

    def assign_block_pairs(
        df: DataFrame, side: str, other_side: str, *list_columns: str
    ) -> DataFrame:
        assigned = df.withColumns(
            {
                f"{side}_block": F.pmod("stretch", f"{side}_blocks"),
                "is_asker": F.lit(side == "ask"),
            }
        )
        replicated = assigned.withColumn(
            f"{other_side}_block",
            F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1)),
        )
        return replicated.select(
            *BLOCK_PAIR_KEYS,
            "stretch",
            "is_asker",
            "key",
            "start",
            "n_words",
            *list_columns,
        )

    probes = assign_block_pairs(
        memberships.filter(is_probe), "ask", "hold", "found", "asks", "runs"
    )
    sources = assign_block_pairs(
        memberships.filter(F.col("key") < F.col("last_asker")),
        "hold",
        "ask",
        "circles",
        "companies",
    )
    bucket = F.pmod(F.xxhash64(*BLOCK_PAIR_KEYS), F.lit(n_buckets))
    return probes.unionByName(sources, allowMissingColumns=True).withColumn(
        "room", bucket
    )


def _apply_per_group(
    df: DataFrame,
    group_keys: list[str],
    step: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``step`` to each group.

    Group size is a poor predictor of cost, so an explicit partition count stops Spark from coalescing partitions.
    """

    def apply(group: pa.Table) -> pa.Table:
        return step(group)

    return (
        df.repartition(get_shuffle_partitions(df), *group_keys)
        .groupBy(*group_keys)
        .applyInArrow(apply, schema)
    )


def _word_count() -> Column:
    return (F.length("words") / _WORD_BYTES).cast("int")
