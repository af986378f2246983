import random
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from tallymill.llm import golay, jobs, simhash
from tallymill.operators.components import connected_components
from tests.llm.support import (
    make_edge_case_rows,
    documents,
    sort_nulls_first,
    make_random_words,
)
from tests.support import make_df, measured, read_rows, collect_sorted


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, 1))
        if words
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def reference_near_duplicates(rows) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    groups = reference_components(
        range(len(rows)),
        [
            (a, b)
            for a, b in pairs
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
        ],
    )
    member_ids = [
        [rows[member][0] for member in groups[n] if rows[member][0] is not None]
        for n in range(len(rows))
    ]
    return sort_nulls_first(
        (doc_id, fingerprints[n], min(member_ids[n], default=None))
        for n, (doc_id, _) in enumerate(rows)
    )


def make_near_duplicate_chain(seed: int, count: int) -> list[str]:
    """Return a chain of texts, each one word different from the previous, so the first and last are dissimilar."""
    words, texts = make_random_words(seed, 400), []
    for n in range(count):
        words[n * 7 % 400] = f"edit{n}"
        texts.append(" ".join(words))
    return texts


def test_golay_code_is_perfect_and_yields_one_or_six_indices():
    indices = golay.fuzzy_indices(np.arange(2**golay.CHECK_BITS))
    assert np.bincount((indices != golay.NO_INDEX).sum(axis=1)).tolist() == [
        0,
        1 + 23 + 253,
        0,
        0,
        0,
        0,
        1771,
    ]


@pytest.mark.parametrize("keys_of", [golay.bucket_keys, golay.short_bucket_keys])
def test_fingerprints_within_hamming_distance_four_share_a_bucket_key(keys_of):
    rng = random.Random(1)
    segments = [range(0, 22), range(22, 43), range(43, 64)]
    for flip_counts in (
        flip_counts
        for flip_counts in product(range(5), repeat=3)
        if sum(flip_counts) <= 4
    ):
        masks = [
            sum(
                1 << b
                for bits, n in zip(segments, flip_counts)
                for b in rng.sample(bits, n)
            )
            for _ in range(400)
        ]
        fingerprints = np.array([rng.getrandbits(64) for _ in masks], np.uint64)
        keys, flipped_keys = keys_of(fingerprints), keys_of(
            fingerprints ^ np.array(masks, np.uint64)
        )
        assert all(
            set(keys.row(n).tolist()) & set(flipped_keys.row(n).tolist())
            for n in range(len(masks))
        ), flip_counts


def test_random_fingerprints_rarely_collide():
    keys = golay.bucket_keys(
        np.random.default_rng(1).integers(0, 2**64, 5_000, np.uint64)
    ).values
    assert len(keys) - len(np.unique(keys)) < 20


def test_random_collisions_fit_in_one_block_up_to_short_key_limit():
    count = 200_000
    keys = golay.short_bucket_keys(
        np.random.default_rng(1).integers(0, 2**64, count, np.uint64)
    ).values
    bucket_sizes = np.unique(keys, return_counts=True)[1]
    collision_rate = (bucket_sizes * (bucket_sizes - 1)).sum() / len(keys) / count
    assert collision_rate * simhash.SHORT_KEYS_UP_TO < simhash.BLOCK_SIZE / 2


def test_linking_shuffles_few_rows_per_fingerprint(spark):
    fingerprints_df = spark.range(5_000).selectExpr("xxhash64(id) AS fingerprint")
    with measured(spark) as metrics:
        assert simhash.link_fingerprints(fingerprints_df).collect() == []
    assert metrics["shuffled"] < 25 * 5_000


@pytest.mark.parametrize("max_distance", [0, 2, 4])
@pytest.mark.parametrize("long_keys", [False, True])
def test_linked_components_match_brute_force_for_clusters_and_isolated_pairs(
    spark, monkeypatch, long_keys, max_distance
):
    if long_keys:
        monkeypatch.setattr(simhash, "SHORT_KEYS_UP_TO", 0)
    rng, fingerprints = random.Random(4), {0, -1, -(2**63), 2**63 - 1}
    for cluster_size in [2] * 150 + [10, 30, 200]:
        centre = rng.getrandbits(64)
        masks = [
            sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
            for _ in range(cluster_size)
        ]
        fingerprints |= {(centre ^ mask) - 2**63 for mask in masks}
    fingerprints_df = make_df(
        spark, [(value,) for value in fingerprints], fingerprint="bigint"
    )
    expected_edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    assert reference_components(
        fingerprints,
        collect_sorted(simhash.link_fingerprints(fingerprints_df, max_distance)),
    ) == reference_components(fingerprints, expected_edges)


def test_connected_components_on_sorted_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = (
        [(n, n + 1) for n in range(25)]
        + [(-1, -n) for n in range(2, 60)]
        + [(900, 900), (901, 902), (902, 901)]
    )
    edges += [(rng.randrange(100, 180), rng.randrange(100, 180)) for _ in range(50)]
    labels = dict(
        collect_sorted(
            connected_components(make_df(spark, edges, a="bigint", b="bigint")),
            "node",
            "component",
        )
    )
    expected = {
        node: group
        for node, group in reference_components(sum(edges, ()), edges).items()
        if len(group) > 1
    }
    assert {
        node: {n for n in labels if labels[n] == labels[node]} for node in labels
    } == expected


@pytest.mark.parametrize("at_scale", [False, True])
def test_near_duplicate_groups_match_brute_force(spark, request, monkeypatch, at_scale):
    if at_scale:
        request.getfixturevalue("as_at_scale")
        monkeypatch.setattr(simhash, "BLOCK_SIZE", 3)
        monkeypatch.setattr(simhash, "SIZING_STRIDE", 2)
    tied_bits_text = "a b c d E"
    long_text = " ".join(make_random_words(5, 300_000))
    rows = make_edge_case_rows(
        *make_near_duplicate_chain(1, 40),
        *["Same TEXT five times over"] * 60,
        tied_bits_text,
        long_text,
    )
    actual = collect_sorted(simhash.find_near_duplicates(documents(spark, rows)))
    assert sort_nulls_first(
        (doc_id, fingerprint % 2**64, group) for doc_id, fingerprint, group in actual
    ) == reference_near_duplicates(rows)


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    original, near_duplicate = make_near_duplicate_chain(3, 2)
    rows = [
        (5, original),
        (None, original),
        (9, near_duplicate),
        (7, "twice"),
        (7, "twice"),
        (None, "no id"),
        (None, "NO ID"),
    ]
    docs_df = documents(spark, [*rows, (1, None), (2, ""), (1, "same id, other text")])
    deduped_df = simhash.keep_one_of_each(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    actual = collect_sorted(deduped_df.selectExpr("doc_id", "lower(text) AS text"))
    assert actual == [
        (None, "no id"),
        (1, None),
        (1, "same id, other text"),
        (5, original),
        (7, "twice"),
    ]


def test_empty_input_returns_no_rows_and_unsupported_distance_raises(spark):
    assert simhash.keep_one_of_each(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="up to 4"):
        simhash.link_fingerprints(spark.range(1).toDF("fingerprint"), 5)


def test_near_duplicate_groups_job_matches_reference(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_rows(data_dir / "sf0.01", "documents")
    ]
    expected = [
        (doc_id, f"{fingerprint:016x}", group)
        for doc_id, fingerprint, group in reference_near_duplicates(rows)
    ]
    assert (
        collect_sorted(jobs.near_duplicate_groups(spark, str(data_dir / "sf0.01")))
        == expected
    )
