"""Joins, row numbering and row expansion that stay parallel when keys are skewed.

Aggregations need no skew handling, because Spark partially aggregates each key before the shuffle.
These operators are for the steps that must keep every row.
"""

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.operators.broadcast import is_small
from tallymill.operators.columns import column_named, unique_column_name
from tallymill.sources.scratch import materialize

JoinType = Literal["inner", "left", "left_semi"]

HOT_KEY_ROWS = 1_000
MIN_COPIES_PER_CHUNK = 1_000

# Splits are hash partitioned, so an even distribution needs several splits per partition.
PIECES_PER_PARTITION = 4
BUCKETS_PER_PIECE = 16

# A salted join replicates a lookup row for each split of a hot key, so splits must be large enough to justify it.
MIN_ROWS_PER_PIECE = 32


@dataclass(frozen=True)
class HotKeys:
    """Row counts, by key hash, of the keys that are too frequent to process in a single task.

    Hashing supports keys of any type and any number of columns, including nulls. A rare key whose hash
    collides with a hot key's is also split, which is harmless.
    """

    columns: tuple[str, ...]
    rows_by_hash: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.rows_by_hash)

    def condition(self) -> Column:
        return F.xxhash64(*self.columns).isin(*self.rows_by_hash)

    def pieces(self, max_splits: int) -> Column:
        """Return the number of splits for a row's key: proportional to its row count if it is hot, otherwise 1."""
        split_counts = [
            min(max_splits, math.ceil(count / MIN_ROWS_PER_PIECE))
            for count in self.rows_by_hash.values()
        ]
        splits_by_hash = F.map_from_arrays(
            F.lit(list(self.rows_by_hash)).cast("array<bigint>"), F.lit(split_counts)
        )
        return F.when(
            self.condition(), splits_by_hash[F.xxhash64(*self.columns)]
        ).otherwise(1)


def find_hot_keys(df: DataFrame, *columns: str, weight: str | None = None) -> HotKeys:
    """Find every key with over ``HOT_KEY_ROWS`` rows that would fill over a quarter of a shuffle partition.

    This gives at most four hot keys per partition. If ``df`` is already aggregated by key, ``weight``
    names its count column.

    Counting all keys would shuffle nearly as many rows as the join itself. Instead, the first pass counts
    rows in a few hash buckets per partition, and the second counts keys only in the buckets, if any, that are
    large enough to contain a hot key. Both passes read just the key columns.
    """
    key_hash = F.xxhash64(*columns)
    size = F.col("size")
    row_count = F.sum(F.col(weight) if weight else F.lit(1)).alias("size")
    n_splits = get_shuffle_partitions(df) * PIECES_PER_PARTITION
    bucket = F.pmod(key_hash, F.lit(BUCKETS_PER_PIECE * n_splits))
    bucket_sizes_df = df.groupBy(bucket.alias("bucket")).agg(row_count)
    large_buckets_agg = F.collect_list(
        F.when(size > HOT_KEY_ROWS, F.struct("bucket", size))
    )
    total_rows, large_buckets = bucket_sizes_df.agg(
        F.sum(size), large_buckets_agg
    ).first()
    threshold = max(HOT_KEY_ROWS, (total_rows or 0) // n_splits)
    candidates = [
        bucket_id for bucket_id, bucket_size in large_buckets if bucket_size > threshold
    ]
    if not candidates:
        return HotKeys(columns, {})
    hot_counts = (
        df.filter(bucket.isin(candidates))
        .groupBy(key_hash)
        .agg(row_count)
        .filter(size > threshold)
        .collect()
    )
    # Spark looks up keys in a map literal by linear scan, so put the most frequent key first.
    return HotKeys(columns, dict(sorted(hot_counts, key=lambda row: -row["size"])))


def salted_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: JoinType = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join facts to a lookup table with one row per key, salting hot keys to distribute them across tasks.

    Spark's adaptive skew handling does not apply when one side is aggregated on the join key, which
    is the usual case here. Hot keys are detected in ``facts_df``, unless the caller passes ``hot`` from a
    table that is cheaper to read. Falls back to a plain join if there are none.

    The salt is a hash of a row's values and its input partition ID, so duplicate rows are distributed too.
    Unlike a random salt, it stays the same when a task is retried.
    """
    if facts_df.select(*on).dtypes != lookup_df.select(*on).dtypes:
        raise TypeError(
            f"The keys {list(on)} need the same types on both sides to hash alike."
        )
    hot = find_hot_keys(facts_df, *on) if hot is None else hot
    if not hot:
        return facts_df.join(lookup_df, list(on), how)
    n_salts = hot.pieces(get_shuffle_partitions(facts_df) * PIECES_PER_PARTITION)
    salt_col = unique_column_name("salt", facts_df, lookup_df)
    hash_cols = [
        column_named(name)
        for name, dtype in facts_df.dtypes
        if not re.search(r"\bmap<|\bvariant\b", dtype)
    ]
    salted_df = facts_df.withColumn(
        salt_col, F.pmod(F.hash(F.spark_partition_id(), *hash_cols), n_salts)
    )
    replicated_df = lookup_df.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df, [*on, salt_col], how).drop(salt_col)


def lookup_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: JoinType = "inner",
    fact_count: str | None = None,
) -> DataFrame:
    """Join facts to a lookup table with one row per key: a broadcast join if it ``is_small``, otherwise a salted join.

    A lookup table derived from large tables only has an accurate size estimate after ``materialize``.
    If it has a fact count per key, pass that column as ``fact_count`` to avoid scanning the facts twice.
    """
    if is_small(lookup_df):
        return facts_df.join(F.broadcast(lookup_df), list(on), how)
    hot_keys = find_hot_keys(lookup_df, *on, weight=fact_count) if fact_count else None
    return salted_join(facts_df, lookup_df, on, how, hot_keys)


def repeat_rows(df: DataFrame, copies: str, index_col: str = "_copy") -> DataFrame:
    """Repeat each row ``copies`` times (at least once), with a 0-based index in ``index_col``.

    Large counts are split into chunks that are exploded by different tasks. The chunk size is about the
    square root of the count, which keeps the intermediate arrays small.
    """
    count = F.col(copies)
    chunk_size = F.greatest(F.ceil(F.sqrt(count)), F.lit(MIN_COPIES_PER_CHUNK))
    chunks_df = df.withColumn(
        "_first", F.explode(F.sequence(F.lit(0), count - 1, chunk_size))
    )
    indexes = F.sequence("_first", F.least(F.col("_first") + chunk_size, count) - 1)
    partitioned_df = chunks_df.repartition(
        get_shuffle_partitions(df), *chunks_df.columns
    )
    return partitioned_df.withColumn(index_col, F.explode(indexes)).drop(
        "_first", copies
    )


def number_rows(df: DataFrame, key: str, name: str) -> DataFrame:
    """Add a 1-based row number within each key, so that duplicate rows can be distinguished.

    Rows are ordered by all their columns, so the result does not depend on input order.
    """
    row_number = (
        F.row_number().over(Window.partitionBy(key).orderBy(*df.columns)).cast("bigint")
    )
    hot_keys = find_hot_keys(df, key)
    if not hot_keys:
        return df.withColumn(name, row_number)
    non_skewed_df = df.filter(~hot_keys.condition()).withColumn(name, row_number)
    return non_skewed_df.unionByName(
        _number_in_slices(df.filter(hot_keys.condition()), key, name)
    )


def _number_in_slices(df: DataFrame, key: str, name: str) -> DataFrame:
    """Number each hot key's rows within range partitions, then offset them by its row count in preceding partitions."""
    copies = F.col("_copies")
    counts_df = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    partitioned_df = counts_df.repartitionByRange(
        get_shuffle_partitions(df) * PIECES_PER_PARTITION, key, *df.columns
    )
    # Spark resamples range boundaries on every evaluation, so materialize the slices before using them twice.
    sliced_df = materialize(partitioned_df.withColumn("_slice", F.spark_partition_id()))

    # At most one row per hot key plus one per slice, regardless of table size.
    slice_sizes_df = sliced_df.groupBy(key, "_slice").agg(
        F.sum(copies).alias("_copies")
    )
    offsets_df = slice_sizes_df.select(
        F.col(key).alias("_key"),
        F.col("_slice").alias("_offset_slice"),
        (F.sum(copies).over(Window.partitionBy(key).orderBy("_slice")) - copies).alias(
            "_offset"
        ),
    )
    join_condition = F.col(key).eqNullSafe(F.col("_key")) & (
        F.col("_slice") == F.col("_offset_slice")
    )
    offset_in_slice = (
        F.sum(copies).over(Window.partitionBy(key, "_slice").orderBy(*df.columns))
        - copies
    )
    row_offsets_df = sliced_df.join(F.broadcast(offsets_df), join_condition).select(
        *df.columns, copies, (F.col("_offset") + offset_in_slice).alias("_earlier")
    )
    return repeat_rows(row_offsets_df, "_copies").select(
        *df.columns, (F.col("_earlier") + F.col("_copy") + 1).alias(name)
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
