"""Sharded minimal perfect hashing, based on Belazzougui, Botelho and Dietzfelbinger, "Hash, displace, and compress".

A key's hash selects a shard and a bucket within it. Each shard has as many buckets as keys. A bucket's *pilot* is
the seed of a second hash that maps all its keys to free slots. Singleton buckets are placed last and encode their
slot directly, so every slot is filled. Unknown keys also map to a slot, and are rejected by comparing them with
the key stored there.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import count, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh64_intdigest

from tallymill.llm.batches import lengths_to_offsets, to_string_list

SHARD_COLUMNS = "shard int, pilots array<int>, keys array<binary>"
ABSENT = -1

# Matches the seed of Spark's xxhash64, so that Spark and Python assign a key to the same shard.
_SEED = 42


def shard_id(key: Column, n_shards: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_shards)).cast("int")


def build_perfect_hash(keys: Sequence[bytes]) -> tuple[list[int], list[bytes]]:
    """Return one shard's pilots and its keys in slot order. Input keys must be distinct and may be in any order."""
    size, buckets = len(keys), defaultdict(list)
    for key in keys:
        buckets[(xxh64_intdigest(key, _SEED) >> 32) % size].append(key)
    pilots, keys_by_slot = [0] * size, [None] * size
    free_slots = (slot for slot in range(size) if keys_by_slot[slot] is None)
    for bucket, bucket_keys in sorted(
        buckets.items(), key=lambda item: (-len(item[1]), item[0])
    ):
        if len(bucket_keys) == 1:
            slots = [next(free_slots)]
            pilots[bucket] = ~slots[0]
        else:
            pilots[bucket], slots = _find_pilot(bucket_keys, keys_by_slot)
        for slot, key in zip(slots, bucket_keys):
            keys_by_slot[slot] = key
    return pilots, keys_by_slot


def _find_pilot(
    bucket_keys: list[bytes], keys_by_slot: list[bytes | None]
) -> tuple[int, list[int]]:
    if len(set(bucket_keys)) < len(bucket_keys):
        raise ValueError("The keys of a perfect hash must be distinct.")
    for pilot in count():
        slots = [
            xxh3_64_intdigest(key, pilot) % len(keys_by_slot) for key in bucket_keys
        ]
        if len(set(slots)) == len(slots) and all(
            keys_by_slot[slot] is None for slot in slots
        ):
            return pilot, slots


class ShardedHash(NamedTuple):
    """A subset of a perfect hash's shards, with slots numbered consecutively from 0. Omitted shards have no slots."""

    first_slots: np.ndarray
    pilots: np.ndarray
    keys: pa.BinaryArray

    @classmethod
    def of(cls, table: pa.Table, n_shards: int) -> "ShardedHash":
        """Build an instance from a table with the ``SHARD_COLUMNS`` schema."""
        table = table.sort_by("shard")
        sizes = np.zeros(n_shards, np.int64)
        sizes[table["shard"].to_numpy()] = pc.list_value_length(
            table["keys"]
        ).to_numpy()
        keys = pc.list_flatten(table["keys"]).combine_chunks().cast(pa.binary())
        return cls(
            lengths_to_offsets(sizes), pc.list_flatten(table["pilots"]).to_numpy(), keys
        )

    def slots(self, keys: pa.BinaryArray) -> np.ndarray:
        """Return each key's slot, or ``ABSENT`` if the key is not in the loaded shards."""
        hashes = np.fromiter(
            map(xxh64_intdigest, to_string_list(keys), repeat(_SEED)),
            np.uint64,
            len(keys),
        )
        shards = hashes.view(np.int64) % (len(self.first_slots) - 1)
        local_indices = np.flatnonzero(
            self.first_slots[shards + 1] > self.first_slots[shards]
        )
        lookup_keys = keys.take(local_indices)
        shard_offsets = self.first_slots[shards[local_indices]]
        sizes = (self.first_slots[shards[local_indices] + 1] - shard_offsets).view(
            np.uint64
        )

        pilots = self.pilots[
            shard_offsets + ((hashes[local_indices] >> 32) % sizes).view(np.int64)
        ]
        pilot_hashes = map(
            xxh3_64_intdigest, to_string_list(lookup_keys), pilots.clip(0).tolist()
        )
        displaced_slots = (
            np.fromiter(pilot_hashes, np.uint64, len(lookup_keys)) % sizes
        ).view(np.int64)
        candidate_slots = shard_offsets + np.where(pilots < 0, ~pilots, displaced_slots)
        is_match = pc.equal(self.keys.take(candidate_slots), lookup_keys).to_numpy(
            zero_copy_only=False
        )
        slots = np.full(len(keys), ABSENT)
        slots[local_indices[is_match]] = candidate_slots[is_match]
        return slots
