import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from tallymill.llm import crowd_batches, crowds, jobs, substrings
from tallymill.llm.batches import Ragged, permute_hashes
from tallymill.llm.compact_windows import build_compact_windows, join_band_windows
from tallymill.llm.passage_batches import PASSAGES_TYPE, hash_words
from tallymill.llm.passage_matching import (
    PassageRules,
    may_cover,
    redundant_shift_mask,
    runs_may_cover,
    find_similar_passages,
    remove_word_spans,
)
from tallymill.llm.rows import KEY_TYPE, document_key, store
from tests.llm.passage_corpora import (
    Family,
    make_variant_families,
    make_templated_texts,
    find_repeated_word_positions,
)
from tests.llm.support import (
    make_edge_case_rows,
    documents,
    sort_nulls_first,
    make_random_words,
    split_on_whitespace,
)
from tests.support import measured, read_rows, collect_sorted


def reference_windows(
    values: list[int], first: int, last: int, width: int
) -> list[tuple[int, int, int]]:
    """Build compact windows by recursively splitting the range at its leftmost minimum."""
    if last - first + 1 < width:
        return []
    centre = min(range(first, last + 1), key=values.__getitem__)
    left = reference_windows(values, first, centre - 1, width)
    right = reference_windows(values, centre + 1, last, width)
    return [*left, (centre, centre - first, last - centre), *right]


def reference_duplicate_positions(
    texts: dict[int, str], length: int
) -> dict[int, set[int]]:
    """Map each doc_id to the word positions covered by n-grams of `length` words that also occur in a lower doc_id."""
    seen, positions = set(), {}
    for doc_id, words in sorted(
        (doc_id, split_on_whitespace(text)) for doc_id, text in texts.items()
    ):
        ngram_hashes = [
            hash(tuple(words[start : start + length]))
            for start in range(len(words) - length + 1)
        ]
        positions[doc_id] = {
            start + k
            for start, ngram_hash in enumerate(ngram_hashes)
            if ngram_hash in seen
            for k in range(length)
        }
        seen.update(ngram_hashes)
    return positions


def collect_removed_positions(flagged_df) -> dict[int, set[int]]:
    rows = flagged_df.select("doc_id", "passages").collect()
    return {
        row.doc_id: {
            pos for span in row.passages for pos in range(span.start, span.end)
        }
        for row in rows
    }


def compute_recall_and_precision(spark, families: list[Family]) -> tuple[float, float]:
    rows = [
        (doc_id, " ".join(words))
        for family in families
        for doc_id, words in family.items()
    ]
    actual = collect_removed_positions(
        substrings.flag_duplicate_passages(documents(spark, rows))
    )
    expected = {
        doc_id: positions
        for family in families
        for doc_id, positions in find_repeated_word_positions(family).items()
    }
    true_positives = sum(
        len(actual[doc_id] & positions) for doc_id, positions in expected.items()
    )
    return true_positives / sum(map(len, expected.values())), true_positives / sum(
        map(len, actual.values())
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 12), max_size=40), min_size=1, max_size=4),
    st.integers(2, 9),
)
def test_compact_windows_match_cartesian_tree_nodes_meeting_min_width(
    hash_lists, width
):
    hashes = Ragged.of(hash_lists, np.uint64)
    windows = build_compact_windows(
        hashes.values << np.uint64(32), hashes.offsets[:-1], hashes.offsets[1:], width
    )
    actual = zip(
        windows.owners,
        windows.centres - hashes.offsets[windows.owners],
        windows.before,
        windows.after,
    )
    trees = [
        reference_windows(values, 0, len(values) - 1, width) for values in hash_lists
    ]
    expected = [(n, *window) for n, tree in enumerate(trees) for window in tree]
    assert list(actual) == expected


@pytest.mark.parametrize("step", [1, -1])
def test_compact_windows_match_reference_for_deep_tree(step):
    values = [*range(200, 400), 7, *[300] * 150, 5, 3, *range(100, 250), 4][::step]
    windows = build_compact_windows(
        np.array(values, np.uint64) << np.uint64(32),
        np.array([0]),
        np.array([len(values)]),
        3,
    )
    assert list(zip(*windows[1:])) == reference_windows(values, 0, len(values) - 1, 3)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 12), min_size=9, max_size=40), min_size=1, max_size=4
    ),
    st.integers(2, 9),
)
def test_cells_assign_each_passage_its_minhash_signature(hash_lists, width):
    shingles, offsets = Ragged.of(hash_lists, np.uint64)
    cells = join_band_windows(shingles, offsets[:-1], offsets[1:], width, range(3))
    actual = [
        (start, signature)
        for signature, first, last in zip(*cells[:3])
        for start in range(first, last + 1)
    ]
    starts = [
        start
        for first, end in zip(offsets, offsets[1:])
        for start in range(first, end - width + 1)
    ]
    minhashes = np.array(
        [
            [
                permute_hashes(shingles[pos : pos + width], permutation).min()
                for permutation in range(3)
            ]
            for pos in starts
        ]
    )
    assert actual == list(zip(starts, minhashes.sum(axis=1).view(np.int64)))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.tuples(st.integers(0, 50), st.integers(1, 12)), max_size=7),
        min_size=1,
        max_size=3,
    )
)
def test_finds_all_similar_passages_with_insertions_deletions_and_swaps(doc_specs):
    rules = PassageRules(min_words=10, shingle_words=2, min_similarity=0.6)
    source_words = list(range(40))
    word_lists = [
        list(dict.fromkeys(n for pos, count in spec for n in range(pos, pos + count)))
        for spec in doc_specs
    ]
    paired_words = Ragged.of(word_lists, np.uint32), Ragged.of(
        [source_words] * len(word_lists), np.uint32
    )
    matches = find_similar_passages(
        *paired_words, np.zeros(len(word_lists), int), rules
    )

    expected = set()
    for pair_idx, query_words in enumerate(word_lists):
        shingles, source_shingles = list(zip(query_words, query_words[1:])), list(
            zip(source_words, source_words[1:])
        )
        shared_positions = [
            pos for pos, shingle in enumerate(shingles) if shingle in source_shingles
        ]
        for span in (
            shared_positions[first:end]
            for end in range(len(shared_positions) + 1)
            for first in range(end - 1)
        ):
            passage = set(shingles[span[0] : span[-1] + 1])
            source_positions = [shingles[pos][0] for pos in span]
            original = set(
                source_shingles[min(source_positions) : max(source_positions) + 1]
            )
            is_similar = (
                len(passage & original) / len(passage | original)
                >= rules.min_similarity
            )
            if is_similar and len(passage) >= rules.width >= np.diff(span).max():
                expected |= {(pair_idx, pos) for pos in range(span[0], span[-1] + 2)}
    assert {
        (pair_idx, pos)
        for pair_idx, start, end, _ in zip(*matches)
        for pos in range(start, end)
    } == expected


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.tuples(st.integers(0, 30), st.integers(1, 12)), max_size=7),
        max_size=6,
    ),
    st.randoms(),
)
def test_candidate_pruning_misses_no_duplicate_words(doc_specs, rng):
    rules = PassageRules(min_words=10, shingle_words=2, min_similarity=0.6)
    word_lists = [
        list(dict.fromkeys(n for pos, count in spec for n in range(pos, pos + count)))
        for spec in doc_specs
    ]
    word_lists = [
        list(range(40)),
        *(words for words in word_lists if len(words) >= rules.min_words),
    ]
    known_spans = [sorted(rng.sample(range(len(doc)), 2)) for doc in word_lists]
    words = Ragged.of(word_lists, np.uint32)
    rows = [
        {
            "key": {"doc_id": n, "digest": 0},
            "start": 0,
            "words": payload,
            "found": known_spans[n],
            "is_asker": is_query,
        }
        | {"circle": 1, "circles": [1], "asks": [1]}
        for n, payload in enumerate(words.to_bytes().to_pylist())
        for is_query in (False, True)
    ]
    matches = crowd_batches.compare(rules, pa.Table.from_pylist(rows[::-1])).to_pylist()
    for n, known_span in enumerate(known_spans):
        all_matches = find_similar_passages(
            words.take(np.full(n, n)), words.take(np.arange(n)), np.zeros(n, int), rules
        )
        expected = {
            pos
            for start, end in zip(all_matches.starts, all_matches.ends)
            for pos in range(start, end)
        }
        actual = {
            pos
            for row in matches
            if row["key"]["doc_id"] == n
            for pos in range(row["start"], row["end"])
        }
        assert actual <= expected <= actual | set(range(*known_span))


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.tuples(st.integers(0, 20), st.integers(4, 12)), min_size=2, max_size=6
        ),
        min_size=2,
    )
)
def test_shift_is_redundant_only_if_previous_shift_yields_same_passages(doc_specs):
    rules = PassageRules(min_words=6, shingle_words=2, min_similarity=0.6)
    shifts = np.arange(-70, 70)
    word_lists = [
        [n for pos, count in spec for n in range(pos, pos + count)]
        for spec in doc_specs[:2]
    ]
    query_words, source_words = (
        Ragged.of([words] * len(shifts), np.uint32) for words in word_lists
    )
    passages = [[] for _ in shifts]
    for shift_idx, *passage in zip(
        *find_similar_passages(query_words, source_words, shifts, rules)
    ):
        passages[shift_idx].append(passage)
    redundant_indices = np.flatnonzero(
        redundant_shift_mask(query_words.row(0), source_words.row(0), shifts, rules)
    )
    assert len(redundant_indices) and all(
        n and passages[n] == passages[n - 1] for n in redundant_indices
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 9), st.booleans(), st.booleans()),
        min_size=1,
        max_size=9,
    ),
    st.randoms(),
)
def test_run_level_bound_matches_shingle_level_bound(runs, rng):
    rules = PassageRules(min_words=10, shingle_words=3, min_similarity=0.6)
    lengths, is_shared, is_included = map(np.array, zip(*runs))
    ends = np.cumsum(lengths)
    run_mask = is_shared | is_included
    is_uncovered = np.arange(ends[-1] + 2) == rng.randrange(ends[-1] + 3)
    run_bound = runs_may_cover(
        is_uncovered,
        (ends - lengths)[run_mask],
        ends[run_mask],
        is_shared[None, run_mask],
        rules,
    )
    assert run_bound == may_cover(
        is_uncovered, np.repeat(is_shared, lengths)[None], rules
    )


@pytest.mark.parametrize("at_scale", [False, True])
def test_long_text_is_not_replicated_to_every_group_sharing_a_phrase(
    spark, request, at_scale
):
    """Four long synthetic texts quote five words from each of 40 originals, each of which has an edited copy."""
    if at_scale:
        request.getfixturevalue("as_at_scale")
    texts = {n: make_random_words(n, 60) for n in range(40)}
    texts |= {
        100
        + k: [
            w
            for n in range(40)
            for w in texts[n][:5] + make_random_words(100 + 40 * k + n, 250)
        ]
        for k in range(4)
    }
    texts |= {200 + n: [*texts[n][:20], "changed", *texts[n][21:]] for n in range(40)}
    keyed_df = documents(spark, [(n, " ".join(texts[n])) for n in texts]).select(
        document_key(), "text"
    )
    segments_df = store(
        keyed_df.mapInArrow(hash_words, f"key {KEY_TYPE}, words binary").withColumn(
            "start", F.lit(0)
        )
    )
    known_passages_df = store(
        spark.createDataFrame([], f"key {KEY_TYPE}, passages {PASSAGES_TYPE}")
    )
    with measured(spark) as metrics:
        matches_df = crowds.remaining_matches(
            segments_df, known_passages_df, PassageRules()
        )
        rows = collect_sorted(
            matches_df, "key.doc_id", "start", "end", "source_id", "similarity"
        )
    assert rows == [(200 + n, 0, 60, n, 51 / 61) for n in range(40)]
    assert metrics["shuffled_bytes"] < 60 * sum(map(len, texts.values()))


def test_word_hashes_match_xxh32_across_word_lengths():
    words = [
        (letters * 40)[:size]
        for size in range(1, 40)
        for letters in ("abcdefg", "\0", "é字\U0010ffff")
    ]
    texts = ["skipped", " ".join(words), None, "", " \n", *words]
    for batch in (
        pa.record_batch({"key": range(len(texts)), "text": texts})[row_slice]
        for row_slice in np.s_[1:, 2:5]
    ):
        hashed = pa.Table.from_batches(hash_words([batch]))["words"].to_pylist()
        expected = [
            [xxh32_intdigest(w) for w in (text or "").encode().split()]
            for text in batch["text"].to_pylist()
        ]
        assert [
            np.frombuffer(payload, np.uint32).tolist() for payload in hashed
        ] == expected


def test_unique_text_does_not_shuffle_one_row_per_cell(spark):
    """Only the last synthetic text has a duplicate passage, copied from the document with a null doc_id."""
    texts = {n or None: make_random_words(n, 2_000) for n in range(200)}
    texts[200] = texts[None][500:600]
    docs_df = documents(spark, [(n, " ".join(texts[n])) for n in texts])
    with measured(spark) as metrics:
        actual = collect_removed_positions(substrings.flag_duplicate_passages(docs_df))
    assert {n: positions for n, positions in actual.items() if positions} == {
        200: set(range(100))
    }
    assert metrics["shuffled"] < sum(map(len, texts.values())) / 20


def test_large_cluster_matches_brute_force_when_shingles_are_counted_in_many_batches(
    spark, monkeypatch
):
    """The variants are synthetic, and the first has a null doc_id."""
    monkeypatch.setattr(crowds, "PACK_BYTES", 2 * 1024)
    monkeypatch.setattr(crowds, "BUCKET_BYTES", 8 * 1024)
    rng = random.Random(2)
    original = make_random_words(2, 150)
    family = {
        n: [f"x{rng.randrange(3)}" if rng.random() < 0.03 else w for w in original]
        for n in range(150)
    }
    actual = collect_removed_positions(
        substrings.flag_duplicate_passages(
            documents(spark, [(n or None, " ".join(family[n])) for n in family])
        )
    )
    assert [
        n
        for n, positions in find_repeated_word_positions(family).items()
        if actual[n or None] != positions
    ] == []


@pytest.mark.parametrize(
    ("count", "sizes"), [(150, [2]), (20, [3, 8, 20]), (40, [4, 12, 30, 60])]
)
def test_edited_passage_recall_and_precision_against_brute_force(spark, count, sizes):
    recall, precision = compute_recall_and_precision(
        spark, make_variant_families(count, sizes)
    )
    assert recall >= 0.95 and precision == 1


@pytest.mark.parametrize("at_scale", [False, True])
def test_large_cluster_of_variants_matches_brute_force(
    spark, request, monkeypatch, at_scale
):
    """There are enough synthetic variants to overflow the signature buckets even with the long LSH bands."""
    if at_scale:
        request.getfixturevalue("as_at_scale")
        monkeypatch.setattr(crowds, "MAX_BLOCK_BYTES", 16 * 1024)
    rng = random.Random(1)
    original = make_random_words(1, 150)
    family = {
        n: [f"x{rng.randrange(3)}" if rng.random() < 0.03 else w for w in original]
        for n in range(300)
    }
    actual = collect_removed_positions(
        substrings.flag_duplicate_passages(
            documents(spark, [(n or None, " ".join(family[n])) for n in family])
        )
    )
    assert [
        n
        for n, positions in find_repeated_word_positions(family).items()
        if actual[n or None] != positions
    ] == []


def test_finds_edited_copies_in_templated_texts_without_quadratic_shuffle(spark):
    shuffled_rows_per_doc = []
    for count in (500, 2_000):
        texts, rng = make_templated_texts(count), random.Random(1)
        for n in range(50):
            original = texts[rng.randrange(count)]
            texts[count + n] = [
                "changed" if pos % 48 == 30 else word
                for pos, word in enumerate(original)
            ]
        with measured(spark) as metrics:
            actual = collect_removed_positions(
                substrings.flag_duplicate_passages(
                    documents(spark, [(n, " ".join(texts[n])) for n in texts])
                )
            )
        assert sum(len(actual[count + n]) for n in range(50)) >= 0.95 * 50 * 120
        shuffled_rows_per_doc.append(metrics["shuffled"] / len(texts))
    assert shuffled_rows_per_doc[1] < 1.25 * shuffled_rows_per_doc[0]


@pytest.mark.parametrize("at_scale", [False, True])
def test_finds_all_exact_duplicates_despite_false_positive_candidates(
    spark, request, monkeypatch, at_scale
):
    """With a three-word vocabulary, nearly every shingle occurs in the first few documents."""
    if at_scale:
        request.getfixturevalue("as_at_scale")
        monkeypatch.setattr(substrings, "PIECE_WORDS", 16)
    rng, word_lists = random.Random(1), []
    for n in range(70):
        words = rng.choices("abc", k=60) if n % 2 else make_random_words(n, 60)
        for _ in range(2 if word_lists else 0):
            source_words = rng.choice(word_lists)
            pos = rng.randrange(len(words))
            start = rng.randrange(len(source_words))
            words[pos:pos] = source_words[
                start : start + rng.choice([8, 11, 12, 13, 40])
            ]
        word_lists.append(words + ["z"] * rng.choice([0, 0, 11, 30]))
    texts = dict(zip(rng.sample(range(70), 70), map(" ".join, word_lists)))
    rules = PassageRules(min_words=12, shingle_words=3, min_similarity=1.0)
    actual = collect_removed_positions(
        substrings.flag_duplicate_passages(
            documents(spark, [*texts.items()] * (1 + at_scale)), rules
        )
    )
    expected = reference_duplicate_positions(texts, 12)
    assert [doc_id for doc_id in texts if not expected[doc_id] <= actual[doc_id]] == []
    assert sum(map(len, actual.values())) < 1.02 * sum(map(len, expected.values()))


def test_flags_lightly_edited_passages_but_not_heavily_edited_or_short_ones(spark):
    def apply_edits(words: list[str], interval: int) -> list[str]:
        edits = [["changed"], [], ["two", "more"]]
        return sum(
            (
                edits[pos // interval % 3] if pos % interval == 0 else [word]
                for pos, word in enumerate(words, 1)
            ),
            [],
        )

    rows = []
    for n in range(60):
        original = make_random_words(n, 130)
        variants = [
            original,
            apply_edits(original, 45),
            apply_edits(original, 12),
            original[60:109],
        ]
        rows += [
            (100 * k + n, " ".join(make_random_words(1_000 * k + 100 + n, 30) + words))
            for k, words in enumerate(variants)
        ]
    actual = collect_removed_positions(
        substrings.flag_duplicate_passages(documents(spark, rows))
    )
    assert (
        sum(
            len(actual[100 + n]) > 120 and min(actual[100 + n]) == 30 for n in range(60)
        )
        >= 57
    )
    assert [
        doc_id
        for doc_id, positions in actual.items()
        if positions and doc_id // 100 != 1
    ] == []


@pytest.mark.parametrize("at_scale", [False, True])
def test_finds_edited_passage_despite_earlier_non_matching_variants(
    spark, request, at_scale
):
    """Texts and edits are synthetic. In every other family, all of the original's shingles occur in earlier texts."""
    if at_scale:
        request.getfixturevalue("as_at_scale")
    rows = []
    for n in range(40):
        base = make_random_words(n, 60)
        original = [*base[:20], "changed", *base[21:]]
        near_duplicate = [*original[:40], "again", *original[41:]]
        variants = [base, original[10:30] if n % 2 else [], original, near_duplicate]
        for k, words in enumerate(variants):
            padding = make_random_words(1_000 * k + 100 + n, 60)
            rows.append((100 * k + n, " ".join(padding[:30] + words + padding[30:])))
    flagged_df = substrings.flag_duplicate_passages(documents(spark, rows)).filter(
        "n_removed_words > 0"
    )
    actual = {
        row.doc_id: list(map(tuple, row.passages)) for row in flagged_df.collect()
    }
    source_ids = {200 + n: n for n in range(40)} | {300 + n: 200 + n for n in range(40)}
    assert actual == {
        doc_id: [(30, 90, source_id, 51 / 61)]
        for doc_id, source_id in source_ids.items()
    }


def test_passage_removal_preserves_first_occurrence_edge_case_rows_and_schema(spark):
    passage = " ".join(make_random_words(1, 50))
    long_text = " ".join(make_random_words(2, 150_000))
    unchanged_rows = make_edge_case_rows() + [
        (None, f"{passage} first"),
        (30, long_text),
        (30, long_text),
        (31, " ".join(make_random_words(3, 60) * 2)),
    ]
    docs_df = documents(
        spark,
        unchanged_rows
        + [
            (40, f"Before. {passage}\n\nAfter."),
            (41, passage),
            (42, f"{long_text} end"),
        ],
    )
    deduped_df = substrings.remove_duplicate_passages(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = unchanged_rows + [(40, "Before.\n\nAfter."), (42, "end")]
    assert collect_sorted(deduped_df, "doc_id", "text", "n_chars") == sort_nulls_first(
        (*row, len(row[1] or "")) for row in expected
    )


@pytest.mark.parametrize(
    ("spans", "expected"),
    [
        ([(0, 1)], "b\nc  é "),
        ([(1, 2)], " a\nc  é "),
        ([(2, 4)], " a b"),
        ([(0, 1), (2, 3)], "b\né "),
    ],
)
def test_remove_word_spans_handles_surrounding_whitespace(spans, expected):
    assert remove_word_spans(" a b\nc  é ".encode(), spans).decode() == expected


@pytest.mark.parametrize("copies", [1, 2])
def test_intermediate_checkpoints_are_deleted_between_steps(spark, monkeypatch, copies):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing = set(checkpoint_dir.iterdir())
    original_search = crowds.remaining_matches
    checkpoint_counts = []

    def count_checkpoints_and_search(*args):
        checkpoint_counts.append(len(set(checkpoint_dir.iterdir()) - existing))
        return original_search(*args)

    monkeypatch.setattr(crowds, "remaining_matches", count_checkpoints_and_search)
    passage = " ".join(make_random_words(1, 60))
    deduped_df = substrings.remove_duplicate_passages(
        documents(spark, [(n, f"{passage} end{n}") for n in range(8)] * copies)
    )
    # Three checkpoints exist when the exact search starts: the two earlier search results and the passages they found.
    assert (
        checkpoint_counts == [3]
        and len(set(checkpoint_dir.iterdir()) - existing) == 1
        and existing <= set(checkpoint_dir.iterdir())
    )
    expected = [(0, f"{passage} end0"), *((n, f"end{n}") for n in range(1, 8))]
    assert collect_sorted(deduped_df, "doc_id", "text") == sorted(expected * copies)


def test_empty_input_returns_no_rows(spark):
    assert substrings.flag_duplicate_passages(documents(spark, [])).collect() == []


def test_repeated_passages_job_finds_all_exact_duplicates(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_rows(data_dir / "sf0.01", "documents")
    }
    actual = collect_removed_positions(
        jobs.repeated_passages(spark, str(data_dir / "sf0.01"))
    )
    exact_duplicates = reference_duplicate_positions(texts, 50)
    shared_shingles = reference_duplicate_positions(texts, 5)
    assert [
        doc_id for doc_id in texts if not exact_duplicates[doc_id] <= actual[doc_id]
    ] == []
    assert all(
        len(actual[doc_id] & shared_shingles[doc_id]) >= 0.8 * len(actual[doc_id])
        for doc_id in texts
    )
