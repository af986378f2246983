import random

import pytest
from sentencepiece import SentencePieceProcessor

from tallymill.llm import jobs, token_counts
from tallymill.llm.token_counts import (
    ForwardTrie,
    UnigramModel,
    count_tokens,
    aggregate_token_counts,
)
from tallymill.llm.vocabularies import resolve_tokenizer_path
from tests.llm.support import (
    make_edge_case_rows,
    documents,
    sort_nulls_first,
    make_random_words,
)
from tests.support import get_query_plan, collect_sorted


def viterbi_count(text: str, model: UnigramModel) -> int:
    """Count tokens in the best segmentation of the full text, without word splitting, a trie or other optimizations."""
    max_piece_len = max(map(len, model.scores))
    unknown_score = min(model.scores.values()) - token_counts.UNKNOWN_PENALTY
    best = [(0.0, 0)]
    for end in range(1, len(text) + 1):
        starts = [
            start
            for start in range(max(0, end - max_piece_len), end)
            if text[start:end] in model.scores
        ]
        candidates = [
            (best[start][0] + model.scores[text[start:end]], best[start][1] + 1)
            for start in starts
        ]
        if end - 1 not in starts:
            n_tokens = len(text[end - 1].encode()) if model.byte_fallback else 1
            candidates.append((best[-1][0] + unknown_score, best[-1][1] + n_tokens))
        best.append(max(candidates, key=lambda candidate: candidate[0]))
    return best[-1][1]


@pytest.mark.parametrize(
    ("nodes", "depth", "byte_fallback"), [(10**6, 256, True), (30, 3, False)]
)
def test_trie_matches_viterbi_with_tied_scores_and_size_limits(
    monkeypatch, nodes, depth, byte_fallback
):
    monkeypatch.setattr(token_counts, "MAX_TRIE_NODES", nodes)
    monkeypatch.setattr(token_counts, "MAX_TRIE_DEPTH", depth)
    rng = random.Random(1)
    pieces = ["".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(30)]
    model = UnigramModel(
        {piece: -float(rng.randint(1, 4)) for piece in pieces if piece != "c"},
        byte_fallback,
    )
    trie = ForwardTrie(model)
    words = ["".join(rng.choices("aabbcé", k=rng.randrange(14))) for _ in range(500)]
    assert list(map(trie.insert, words)) == [
        viterbi_count(word, model) for word in words
    ]


def test_shared_prefix_is_scored_once():
    trie = ForwardTrie(UnigramModel({"a": -1.0, "ab": -1.5}))
    assert [trie.insert(word) for word in ("abab", "abaa", "ab", "abab")] == [
        2,
        3,
        1,
        2,
    ]
    assert len(trie) == 5


def test_document_token_counts_match_full_text_viterbi(spark, sample_texts):
    model = UnigramModel.from_sentencepiece(jobs.PIECES)
    rows = make_edge_case_rows(
        *sample_texts[:15], "".join(make_random_words(1, 3_000)), " " * 100 + "x"
    )
    counts_df = count_tokens(documents(spark, rows), model)
    expected = [
        (doc_id, viterbi_count(" " + text.replace("▁", " "), model) if text else 0)
        for doc_id, text in rows
    ]
    assert "Exchange" not in get_query_plan(counts_df)
    assert collect_sorted(counts_df, "doc_id", "n_tokens") == sort_nulls_first(expected)
    counts = [count for _, count in expected]
    assert collect_sorted(aggregate_token_counts(counts_df, "source")) == [
        ("host", len(rows), sum(counts), max(counts))
    ]
    assert collect_sorted(
        aggregate_token_counts(count_tokens(documents(spark, []), model))
    ) == [(0, 0, None)]


def test_counts_text_exceeding_batch_size_and_long_word_without_truncation(spark):
    model = UnigramModel.from_sentencepiece(jobs.PIECES)
    line = " ".join(make_random_words(1, 500))
    long_word = "".join(make_random_words(2, 20_000))
    counts_df = count_tokens(
        documents(spark, [(1, " ".join([line] * 2_000)), (2, long_word)]), model
    )
    expected = [
        (1, 2_000 * viterbi_count(f" {line}", model)),
        (2, viterbi_count(f" {long_word}", model)),
    ]
    assert collect_sorted(counts_df, "doc_id", "n_tokens") == expected


def test_corpus_token_count_approximates_sentencepiece(spark, data_dir, sample_texts):
    expected_total = sum(
        map(
            len,
            SentencePieceProcessor(
                model_file=str(resolve_tokenizer_path(jobs.PIECES))
            ).encode(sample_texts),
        )
    )
    counts = collect_sorted(
        jobs.token_counts(spark, str(data_dir / "sf0.001")), "n_tokens"
    )
    assert sum(count for (count,) in counts) == pytest.approx(expected_total, rel=0.02)
