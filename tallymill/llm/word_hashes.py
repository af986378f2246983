"""Vectorized XXH32 hashing of words. For short words, this is several times faster than a lookup."""

import numpy as np
import pyarrow as pa
from xxhash import xxh32_intdigest

from tallymill.llm.batches import Ragged, to_string_list

_PRIME_1 = 2654435761
_PRIME_2 = 2246822519
_PRIME_3 = 3266489917
_PRIME_4 = 668265263
_PRIME_5 = 374761393

# XXH32 processes inputs of at least this length in stripes. Such words fall back to the xxhash library.
_STRIPE_BYTES = 16


def word_hashes(words: pa.Array) -> np.ndarray:
    """Return the XXH32 hash of each word's bytes, with seed 0."""
    content, offsets = Ragged.from_bytes(words)
    starts = offsets[:-1]
    lengths = np.diff(offsets).astype(np.uint32)
    # Read a little-endian 32-bit lane at every byte offset.
    lanes = np.ndarray(
        len(content) + 1, "<u4", np.append(content, np.zeros(4, np.uint8)), strides=1
    ).copy()

    hashes = lengths + _PRIME_5
    active_idx = np.flatnonzero(lengths >= 4)
    for byte_offset in range(0, _STRIPE_BYTES - 4, 4):
        hashes[active_idx] = (
            _rotate_left(
                hashes[active_idx] + lanes[starts[active_idx] + byte_offset] * _PRIME_3,
                17,
            )
            * _PRIME_4
        )
        active_idx = active_idx.compress(lengths[active_idx] >= byte_offset + 8)
    tail_lengths = lengths & 3
    tails = lanes[offsets[1:] - tail_lengths]
    for byte_offset in range(3):
        mixed = (
            _rotate_left(hashes + ((tails >> 8 * byte_offset) & 0xFF) * _PRIME_5, 11)
            * _PRIME_1
        )
        hashes += (mixed - hashes) * (tail_lengths > byte_offset)
    for bits, prime in ((15, _PRIME_2), (13, _PRIME_3)):
        hashes = (hashes ^ (hashes >> bits)) * prime
    hashes ^= hashes >> 16

    hashes[active_idx] = list(
        map(xxh32_intdigest, to_string_list(words.take(active_idx).cast(pa.binary())))
    )
    return hashes


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << bits) | (values >> (32 - bits))
