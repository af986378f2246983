"""Bucket keys for 64-bit fingerprints, such that any two within Hamming distance 4 share a key.

The (23, 12) Golay code is perfect: every 23-bit word is within distance 3 of exactly one of its 4096
codewords. That nearest codeword gives the word's *primary* index. A word and its 23 neighbours decode to either
one or six codewords, which give its *fuzzy* indices. Words at distance 1 have each other's primary index among
their fuzzy indices, and words at distance 2 share the primary index of a word between them.

A fingerprint is split into three segments, and four differing bits can be distributed in one of two ways:

* Some segment matches exactly. Then another differs in at most two bits, and the key combines the matching
  segment with a fuzzy index of the other.
* Every segment differs. Then two differ in one bit each and the third in at most two, and the key combines a
  fuzzy index of each segment, at least one of them primary.

This gives about a hundred keys per fingerprint, of 33 to 36 bits each. A single index would have only 12 bits,
so bucket sizes would grow with the corpus beyond a few thousand documents.

*Short* keys omit one index. They consist of the matching segment in the first case, and of an index of each of the
two segments that differ in one bit in the second. This gives about 19 keys per fingerprint, of 21 to 24 bits each.
"""

from itertools import combinations, permutations, product

import numpy as np

from tallymill.llm.batches import Ragged, lengths_to_offsets

MAX_DISTANCE = 4
SEGMENT_BITS = (22, 21, 21)
WORD_BITS, INDEX_BITS, CHECK_BITS = 23, 12, 11
FUZZY_INDICES = 6
NO_INDEX = -1

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b110001110101


def fuzzy_indices(words: np.ndarray) -> np.ndarray:
    """Return a row of codeword indices per word, primary first. Rows with one index are padded with ``NO_INDEX``."""
    corrections = _CORRECTIONS[_syndromes(words)]
    return np.where(
        corrections == NO_INDEX, NO_INDEX, (words[:, None] ^ corrections) >> CHECK_BITS
    )


def bucket_keys(fingerprints: np.ndarray) -> Ragged:
    """Return each fingerprint's bucket keys. The bits above the 36th encode the key kind."""
    segments = _split_segments(fingerprints)
    fuzzy = [fuzzy_indices(segment) for segment in segments]

    # NO_INDEX has all bits set, so any key built from it is negative.
    keys_by_kind = [
        segments[exact][:, None] << INDEX_BITS | fuzzy[other]
        for exact, other in permutations(range(3), 2)
    ]
    first, second, third = np.array(
        [combo for combo in product(range(FUZZY_INDICES), repeat=3) if 0 in combo]
    ).T
    keys_by_kind.append(
        fuzzy[0][:, first] << 2 * INDEX_BITS
        | fuzzy[1][:, second] << INDEX_BITS
        | fuzzy[2][:, third]
    )
    return _tag_keys_by_kind(keys_by_kind)


def short_bucket_keys(fingerprints: np.ndarray) -> Ragged:
    """Return each fingerprint's short keys. These also have no false negatives, but more false positives."""
    segments = _split_segments(fingerprints)
    fuzzy = [fuzzy_indices(segment) for segment in segments]

    keys_by_kind = [segment[:, None] for segment in segments]
    for first, second in combinations(range(3), 2):
        # Of two words at distance 1, exactly one has even parity. Its fingerprint uses the primary index of the
        # first segment, and the other fingerprint uses the primary index of the second.
        is_even = np.bitwise_count(segments[first])[:, None] % 2 == 0
        first_primary_keys = fuzzy[first][:, :1] << INDEX_BITS | fuzzy[second]
        second_primary_keys = fuzzy[first] << INDEX_BITS | fuzzy[second][:, :1]
        keys_by_kind.append(np.where(is_even, first_primary_keys, second_primary_keys))
    return _tag_keys_by_kind(keys_by_kind)


def _split_segments(fingerprints: np.ndarray) -> list[np.ndarray]:
    shifts = lengths_to_offsets(np.array(SEGMENT_BITS))
    return [
        (fingerprints.view(np.int64) >> shift) & (2**bits - 1)
        for shift, bits in zip(shifts, SEGMENT_BITS)
    ]


def _tag_keys_by_kind(keys_by_kind: list[np.ndarray]) -> Ragged:
    """Tag keys with their kind and concatenate them per fingerprint, dropping those built from ``NO_INDEX``."""
    keys = np.hstack(
        [keys | kind << 3 * INDEX_BITS for kind, keys in enumerate(keys_by_kind)]
    )
    return Ragged(keys[keys >= 0], lengths_to_offsets((keys >= 0).sum(axis=1)))


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's syndrome: its remainder modulo the generator polynomial."""
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        words = words ^ ((words >> bit) & 1) * (
            GENERATOR_POLYNOMIAL << (bit - CHECK_BITS)
        )
    return words


def _build_correction_table() -> np.ndarray:
    """Map each syndrome to XOR masks: first to the word's nearest codeword, then to others nearest its neighbours."""
    bit_masks = [1 << bit for bit in range(WORD_BITS)]
    error_patterns = np.array(
        [sum(bits) for weight in range(4) for bits in combinations(bit_masks, weight)]
    )
    coset_leaders = error_patterns[np.argsort(_syndromes(error_patterns))]
    neighbour_corrections = (
        coset_leaders[_syndromes(coset_leaders[:, None] ^ bit_masks)] ^ bit_masks
    )
    table = np.full((len(coset_leaders), FUZZY_INDICES), NO_INDEX)
    for syndrome, (primary, others) in enumerate(
        zip(coset_leaders.tolist(), neighbour_corrections.tolist())
    ):
        corrections = [primary, *sorted(set(others) - {primary})]
        table[syndrome, : len(corrections)] = corrections
    return table


_CORRECTIONS = _build_correction_table()
