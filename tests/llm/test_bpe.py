import json
import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallymill.llm import batches, bpe, jobs, merge_tree
from tallymill.llm.batches import ChunkedTokenizer, Ragged
from tallymill.llm.vocabularies import read_tokenizer, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    documents,
    sort_nulls_first,
    make_random_words,
)
from tests.support import get_query_plan, collect_sorted

TOKENIZER_FILES = [jobs.WORD_BPE, jobs.BYTE_BPE]


def load_reference_tokenizer(file: str) -> Tokenizer:
    return Tokenizer.from_file(str(resolve_tokenizer_path(file)))


def reference_bpe_merge(
    symbols: list[int], merge_table: list[tuple[int, int, int]]
) -> list[int]:
    ranks = {(left, right): rank for rank, (left, right, _) in enumerate(merge_table)}
    while candidates := [
        (ranks[pair], pos)
        for pos, pair in enumerate(zip(symbols, symbols[1:]))
        if pair in ranks
    ]:
        rank, pos = min(candidates)
        symbols = [*symbols[:pos], merge_table[rank][2], *symbols[pos + 2 :]]
    return symbols


@pytest.mark.parametrize("min_words_in_step", [1, 10**6])
def test_batched_and_single_word_merges_apply_leftmost_lowest_rank_first(
    monkeypatch, min_words_in_step
):
    """Ranks are shuffled, so a merge can create a pair with a lower rank than its own."""
    monkeypatch.setattr(merge_tree, "MIN_WORDS_IN_STEP", min_words_in_step)
    rng = random.Random(3)
    pairs = dict.fromkeys(
        (rng.randrange(2 + n // 6), rng.randrange(2 + n // 6)) for n in range(60)
    )
    merge_table = [(*pair, 2 + n) for n, pair in enumerate(pairs)]
    rng.shuffle(merge_table)
    words = [rng.choices([0, 1], k=rng.randrange(70)) for _ in range(400)] + [
        [0] * n for n in range(20)
    ]
    merged = merge_tree.merge_words(
        Ragged.of(words, np.uint32), merge_tree.Merges(np.array(merge_table))
    )
    assert [merged.row(n).tolist() for n in range(len(words))] == [
        reference_bpe_merge(word, merge_table) for word in words
    ]


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_encoding_matches_reference_even_when_cache_is_full(monkeypatch, file):
    monkeypatch.setattr(batches, "REMEMBERED_CHUNKS", 200)
    tokenizer = load_reference_tokenizer(file)
    encode = ChunkedTokenizer(bpe.ChunkEncoder(read_tokenizer(file)))
    fragments = st.sampled_from(
        [*sorted(set("".join(EDGE_CASE_TEXTS[1:]))), " ", " ", "'s", "<|endoftext|>"]
    )

    @settings(max_examples=150, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(fragments | st.text(max_size=2), max_size=30).map("".join),
            min_size=1,
        )
    )
    def assert_matches_reference(texts):
        ids = encode(pa.array(texts))
        assert [ids.row(n).tolist() for n in range(len(texts))] == [
            tokenizer.encode(text).ids for text in texts
        ]

    assert_matches_reference()


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_round_trip_matches_reference(spark, sample_texts, file):
    rows = make_edge_case_rows(
        *sample_texts[:60],
        "a" * 30_000,
        "".join(make_random_words(2, 4_000)),
        " ".join(make_random_words(3, 30_000)),
    )
    tokenizer = load_reference_tokenizer(file)
    expected = []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        packed_ids = np.array(ids, "<u4").tobytes()
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(packed_ids).hexdigest(),
                sha256(decoded.encode()).hexdigest(),
                packed_ids,
            )
        )
    result_df = bpe.encode_and_decode(documents(spark, rows), file)
    assert "Exchange" not in get_query_plan(result_df)
    assert collect_sorted(result_df) == sort_nulls_first(expected)


def test_byte_level_round_trip_is_lossless(spark):
    decoded_df = bpe.decode(
        bpe.encode(documents(spark, make_edge_case_rows()), jobs.BYTE_BPE),
        jobs.BYTE_BPE,
    )
    assert collect_sorted(decoded_df, "doc_id", "text") == sort_nulls_first(
        (doc_id, text or "") for doc_id, text in make_edge_case_rows()
    )


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_decoding_arbitrary_ids_matches_reference(spark, file):
    rng = random.Random(5)
    id_lists = [
        [rng.randrange(rng.choice([256, 60_000])) for _ in range(n)] for n in range(40)
    ]
    rows = [
        (n, np.array(ids, "<u4").tobytes() or None) for n, ids in enumerate(id_lists)
    ]
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "doc_id int, ids binary").coalesce(1), file
    )
    assert collect_sorted(decoded_df, "doc_id", "text") == list(
        enumerate(load_reference_tokenizer(file).decode_batch(id_lists, False))
    )


def test_empty_input_returns_no_rows(spark):
    assert bpe.encode_and_decode(documents(spark, []), jobs.WORD_BPE).collect() == []


def test_rejects_tokenizer_that_cannot_encode_words_independently(tmp_path):
    config = json.loads(read_tokenizer(jobs.BYTE_BPE))
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="each word on its own"):
        read_tokenizer(str(tmp_path / "prefixed.json"))
