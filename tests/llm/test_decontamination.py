import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm import decontamination, jobs
from tallymill.llm.decontamination import extract_terms
from tallymill.llm.tiling import greedy_tiles
from tests.llm.support import (
    make_edge_case_rows,
    documents,
    sort_nulls_first,
    make_random_words,
)
from tests.support import make_df, measured, read_rows, collect_sorted

TOKENS = st.lists(st.integers(0, 2), max_size=30)


def reference_tiles(
    item: list, document: list, min_match: int
) -> list[tuple[int, int, int]]:
    """Run brute-force greedy string tiling: repeatedly take the longest unmarked match, the earliest on ties."""
    item, document, tiles = list(item), list(document), []

    def get_match_length(i: int, j: int) -> int:
        length = 0
        while (
            i + length < len(item)
            and j + length < len(document)
            and item[i + length] == document[j + length]
        ):
            length += 1
        return length

    while True:
        starts = (
            (i, j)
            for i, item_token in enumerate(item)
            for j, doc_token in enumerate(document)
            if item_token == doc_token
        )
        matches = ((i, j, get_match_length(i, j)) for i, j in starts)
        i, j, length = max(matches, key=lambda tile: tile[2], default=(0, 0, 0))
        if length < min_match:
            return tiles
        item[i : i + length], document[j : j + length] = [object()] * length, [
            object()
        ] * length
        tiles.append((i, j, length))


@settings(max_examples=300, deadline=None, database=None)
@given(TOKENS, TOKENS, st.integers(1, 4))
def test_hash_based_tiling_matches_brute_force(item, document, min_match):
    tiles = greedy_tiles(
        np.array(item, np.uint32), np.array(document, np.uint32), min_match
    )
    assert tiles == reference_tiles(item, document, min_match)


@pytest.mark.parametrize("at_scale", [False, True])
def test_seed_join_matches_all_pairs_tiling(spark, request, monkeypatch, at_scale):
    """Most items share a prefix, which covers less than half of some items and more than half of others."""
    if at_scale:
        request.getfixturevalue("as_at_scale")
        monkeypatch.setattr(decontamination, "SIEVE_WORDS", 1)
    monkeypatch.setattr(decontamination, "COMMON_SEED_ITEMS", 3)
    rng = random.Random(1)
    common_prefix = "which of the following is the best answer".split()
    items = [
        common_prefix * (n % 4 > 0) + make_random_words(n, 3 + 2 * n) for n in range(12)
    ]
    texts = []
    for n in range(80):
        item = rng.choice(items)
        split_points = sorted(rng.choices(range(len(item)), k=3))
        segments = [
            item[start:end] + make_random_words(100 + n, 2)
            for start, end in zip([0, *split_points], [*split_points, None])
        ]
        texts.append(" ".join(sum(rng.sample(segments, rng.randint(1, 4)), [])))
    rows = make_edge_case_rows(*texts) + [(None, texts[0]), (11, texts[0])]

    def compute_expected_contamination(text: str | None) -> tuple:
        tilings = [
            sorted(reference_tiles(item, extract_terms(text or ""), 4))
            for item in items
        ]
        scored_items = [
            (sum(t[2] for t in tiles) / len(items[n]), -n, tiles)
            for n, tiles in enumerate(tilings)
        ]
        coverage, negated_item_id, tiles = max(scored_items)
        n_matched = sum(entry[0] >= 0.5 for entry in scored_items)
        return (
            (True, n_matched, -negated_item_id, coverage, tiles)
            if n_matched
            else (False, 0, None, None, None)
        )

    benchmark_df = make_df(
        spark,
        [(n, " ".join(item)) for n, item in enumerate(items)],
        item_id="bigint",
        text="string",
    )
    flagged_df = decontamination.flag_contaminated(documents(spark, rows), benchmark_df)
    expected = sort_nulls_first(
        (doc_id, *compute_expected_contamination(text)) for doc_id, text in rows
    )
    assert 20 < sum(row[1] for row in expected) < 70
    assert (
        collect_sorted(
            flagged_df,
            "doc_id",
            "contaminated",
            "n_items",
            "item_id",
            "coverage",
            "tiles",
        )
        == expected
    )


def test_prompt_shared_by_all_items_does_not_cause_join_explosion(spark):
    prompt = make_random_words(1, 12)
    shuffled_rows = {}
    quoting_rows = [
        (n, " ".join(make_random_words(1_000 + n, 20) + prompt[n % 8 :][:5]))
        for n in range(2_000)
    ]
    contaminated_rows = [
        (-1, " ".join(prompt[:6] + make_random_words(105, 8))),
        (-2, " ".join(prompt[5:] + prompt[:5])),
    ]
    for n_items in (40, 400):
        items = [
            (n, " ".join(prompt + make_random_words(100 + n, 8 + n % 2 * 7 * (n > 9))))
            for n in range(n_items)
        ]
        benchmark_df = make_df(spark, items, item_id="bigint", text="string")
        with measured(spark) as metrics:
            flagged_df = decontamination.flag_contaminated(
                documents(spark, quoting_rows + contaminated_rows), benchmark_df
            )
        assert collect_sorted(
            flagged_df.filter("contaminated"), "doc_id", "n_items"
        ) == [(-2, n_items // 2 + 5), (-1, 1)]
        shuffled_rows[n_items] = metrics["shuffled"]
    assert (
        shuffled_rows[400] - shuffled_rows[40] < 100 * 360
    ), "an item should cost its own seeds, not a row per document"


def test_drops_only_documents_with_reordered_reformatted_or_embedded_items(spark):
    sentences = [" ".join(make_random_words(seed, 6)) for seed in range(4)]
    item_text = ". ".join(sentences)
    items = [
        (1, item_text),
        (None, item_text),
        (2, None),
        (3, ""),
        (4, "too short"),
        (5, "la " * 9),
    ]
    rows = [
        (1, "!\n".join(reversed(sentences)).upper()),
        (2, " ".join([*make_random_words(9, 200_000), *sentences])),
        (3, "la " * 50_000),
        (4, f"{sentences[0]} is too short"),
        (5, None),
    ]
    benchmark_df = make_df(spark, items, item_id="bigint", text="string")
    docs_df = documents(spark, rows + rows[3:4])
    clean_df = decontamination.drop_contaminated(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes
    assert collect_sorted(clean_df, "doc_id", "text") == [rows[3], rows[3], rows[4]]


def test_handles_empty_documents_or_benchmark(spark):
    benchmark_df = make_df(spark, [(1, "a b c d e")], item_id="bigint", text="string")
    assert (
        decontamination.flag_contaminated(documents(spark, []), benchmark_df).collect()
        == []
    )
    assert (
        decontamination.drop_contaminated(
            documents(spark, [(1, "a b c d e")]), benchmark_df.limit(0)
        ).count()
        == 1
    )


def test_job_flags_only_sample_documents_containing_benchmark_items(spark, data_dir):
    source_dir = data_dir / "sf0.01"
    items = [
        " ".join(extract_terms(row["text"]))
        for row in read_rows(source_dir, "benchmark")
    ]
    texts = {
        row["doc_id"]: " ".join(extract_terms(row["text"]))
        for row in read_rows(source_dir, "documents")
    }
    expected = [
        (doc_id, any(item in text for item in items))
        for doc_id, text in sorted(texts.items())
    ]
    assert any(flag for _, flag in expected)
    assert (
        collect_sorted(
            jobs.contamination_report(spark, str(source_dir)), "doc_id", "contaminated"
        )
        == expected
    )
