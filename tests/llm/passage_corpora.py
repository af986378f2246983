"""Synthetic corpora of near-duplicate passages, and a brute-force reference for finding the duplicated words."""

import random

import numpy as np

from tests.llm.support import make_random_words

Family = dict[int, list[str]]


def make_variant_families(
    count: int, sizes: list[int], n_words: int = 150, rates: range = range(1, 6)
) -> list[Family]:
    """Generate families of variants keyed by document ID.

    Each variant replaces a percentage of the words in the original or in another variant. IDs are assigned
    randomly, so a text's closest match is rarely the first in its family.
    """
    rng, families = random.Random(count), []
    ids = iter(rng.sample(range(10**6), count * max(sizes)))
    for family_index in range(count):
        variants, is_tree = [
            make_random_words(family_index, n_words)
        ], rng.random() < 0.5
        for _ in range(sizes[family_index % len(sizes)] - 1):
            parent, rate = rng.choice(variants) if is_tree else variants[0], rng.choice(
                rates
            ) / 100
            variants.append(
                [
                    f"x{rng.getrandbits(40)}" if rng.random() < rate else word
                    for word in parent
                ]
            )
        families.append({next(ids): words for words in variants})
    return families


def make_templated_texts(count: int, n_words: int = 120) -> Family:
    """Generate texts from a template where every second word has two variants. All share shingles; few are similar."""
    rng = random.Random(count)
    template = make_random_words(0, n_words)
    return {
        n: [word + rng.choice("ab") * (i % 2) for i, word in enumerate(template)]
        for n in range(count)
    }


def find_repeated_word_positions(family: Family) -> dict[int, set[int]]:
    """Find near-duplicate word positions by comparing each span of 50+ words with that span in every earlier text."""
    positions_by_doc = {}
    for doc_id, words in family.items():
        is_repeated = np.zeros(len(words), bool)
        for other in (other for other_id, other in family.items() if other_id < doc_id):
            is_equal = np.array(words) == np.array(other)
            match_starts = np.flatnonzero(
                np.lib.stride_tricks.sliding_window_view(is_equal, 5).all(axis=1)
            )
            first, last = np.triu_indices(len(match_starts), 36)
            n_shared = last - first + 1
            n_shingles = match_starts[last] - match_starts[first] + 1
            is_similar = (n_shingles >= 46) & (
                n_shared / (2 * n_shingles - n_shared) >= 0.8
            )
            span_ends = np.zeros(len(words), int)
            np.maximum.at(
                span_ends,
                match_starts[first[is_similar]],
                match_starts[last[is_similar]] + 5,
            )
            is_repeated |= np.maximum.accumulate(span_ends) > np.arange(len(words))
        positions_by_doc[doc_id] = set(np.flatnonzero(is_repeated).tolist())
    return positions_by_doc
