"""Count the tokens a unigram tokenizer would produce for each document, without materializing them.

A unigram model segments a word into the pieces with the highest total score. The best score of a prefix does not
depend on what follows it, so each task inserts its distinct words into a trie and runs the Viterbi forward pass once
per node. Words with a common prefix reuse that work, and a word's token count is stored at its terminal node.
"""

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.batches import (
    ChunkedTokenizer,
    Ragged,
    split_batches_by_size,
    to_string_list,
)
from tallymill.llm.rows import merge_columns, text_or_empty
from tallymill.llm.vocabularies import resolve_tokenizer_path

WORD_START = "\u2581"

# As in SentencePiece, an out-of-vocabulary character gets the minimum piece score minus this penalty.
UNKNOWN_PENALTY = 10.0

# Limits on trie memory usage. Exceeding them reduces prefix reuse but does not change the counts.
MAX_TRIE_NODES = 100_000
MAX_TRIE_DEPTH = 256


@dataclass(frozen=True)
class UnigramModel:
    """Log probabilities of vocabulary pieces, where a leading space marks the start of a word.

    An unknown character counts as one token per UTF-8 byte with ``byte_fallback``, and as a single token otherwise.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = True

    def __post_init__(self) -> None:
        if not self.scores or any(
            not piece or " " in piece.lstrip(" ") for piece in self.scores
        ):
            raise ValueError(
                "A unigram model needs pieces, and none may be empty or span two words."
            )

    @classmethod
    def from_sentencepiece(cls, file: str) -> "UnigramModel":
        """Load the vocabulary of a SentencePiece model. The model's text normalization is not applied.

        BPE models store ranks instead of probabilities, so their ranks are converted using Zipf's law.
        """
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=str(resolve_tokenizer_path(file)))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            i
            for i in range(model.vocab_size())
            if not any(is_special(i) for is_special in special_checks)
        ]
        scores = [model.get_score(i) for i in ids]
        if all(score.is_integer() for score in scores):
            harmonic_sum = sum(1 / rank for rank in range(1, len(ids) + 1))
            scores = [-math.log(rank * harmonic_sum) for rank in range(1, len(ids) + 1)]
        pieces = (model.id_to_piece(i).replace(WORD_START, " ") for i in ids)
        return cls(
            dict(zip(pieces, scores)),
            any(map(model.is_byte, range(model.vocab_size()))),
        )


def count_tokens(documents: DataFrame, model: UnigramModel) -> DataFrame:
    """Add ``n_tokens``, the token count of the best segmentation of each full ``text``. Requires no shuffle.

    As in SentencePiece, a space is prepended to each text. Null and empty texts have 0 tokens. Ties between
    segmentations are broken in favor of the longer last piece. All rows are preserved, empty input returns
    no rows, and an existing ``n_tokens`` column is replaced.
    """

    @F.arrow_udf("bigint")
    def count_tokens_udf(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _count_batch_tokens(model, texts)

    return documents.select(
        merge_columns(documents, n_tokens=count_tokens_udf(text_or_empty()))
    )


def aggregate_token_counts(token_counts: DataFrame, *group_cols: str) -> DataFrame:
    """Return the document count and the total and maximum token counts per group. Null keys form their own group."""
    return token_counts.groupBy(*group_cols).agg(
        F.count("*").alias("n_documents"),
        F.coalesce(F.sum("n_tokens"), F.lit(0)).alias("n_tokens"),
        F.max("n_tokens").alias("max_tokens"),
    )


class ForwardTrie:
    """A trie of words. Each node holds the score and the token count of its prefix's best segmentation."""

    def __init__(self, model: UnigramModel):
        self._byte_fallback = model.byte_fallback
        self._unknown_score = min(model.scores.values()) - UNKNOWN_PENALTY
        # Pieces ending at a node are found by scanning backwards until the text is not a suffix of any piece.
        suffix_scores = {
            piece[start:]: -math.inf
            for piece in model.scores
            for start in range(1, len(piece))
        }
        self._ending_scores = suffix_scores | dict(model.scores)
        self._nodes: dict[int, tuple[int, float, int]] = {}

    def __len__(self) -> int:
        return len(self._nodes)

    def insert(self, word: str) -> int:
        """Insert a word and return its token count. Only uncached prefixes are scored."""
        if len(self._nodes) > MAX_TRIE_NODES:
            self._nodes.clear()
        nodes = self._nodes
        parent = 0
        scores = [0.0]
        counts = [0]
        for depth, character in enumerate(word, 1):
            edge = parent << 21 | ord(character)
            node = nodes.get(edge)
            if node is None:
                node = (len(nodes) + 1, *self._forward(word, depth, scores, counts))
                if depth <= MAX_TRIE_DEPTH:
                    nodes[edge] = node
            parent, score, count = node
            scores.append(score)
            counts.append(count)
        return counts[-1]

    def _forward(
        self, word: str, end: int, scores: list[float], counts: list[int]
    ) -> tuple[float, int]:
        """Compute the best score and token count of ``word[:end]`` from those of its shorter prefixes."""
        get_score = self._ending_scores.get
        start = end - 1
        best_score = scores[start] + get_score(word[start], -math.inf)
        count = counts[start] + 1
        if best_score == -math.inf:
            best_score = scores[start] + self._unknown_score
            count += len(word[start].encode()) - 1 if self._byte_fallback else 0
        while (
            start and (score := get_score(word[(start := start - 1) : end])) is not None
        ):
            if scores[start] + score >= best_score:
                best_score = scores[start] + score
                count = counts[start] + 1
        return best_score, count


def _count_batch_tokens(
    model: UnigramModel, text_batches: Iterable[pa.Array]
) -> Iterator[pa.Array]:
    count_word_tokens = ChunkedTokenizer(
        partial(_terminal_counts, ForwardTrie(model)), spaces=b" ", marks=b""
    )
    for batch in split_batches_by_size(
        (pa.record_batch({"text": texts}) for texts in text_batches), "text"
    ):
        texts = pc.replace_substring(batch["text"], WORD_START, " ")
        prefixed_texts = pc.if_else(
            pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
        )
        yield pa.array(count_word_tokens(prefixed_texts).sums())


def _terminal_counts(trie: ForwardTrie, words: pa.Array) -> Ragged:
    """Return each word's token count. Words are inserted in sorted order to reuse prefixes before the trie fills."""
    order = pc.sort_indices(words).to_numpy()
    counts = np.empty(len(words), np.uint32)
    counts[order] = list(map(trie.insert, to_string_list(words.take(order))))
    return Ragged(counts, np.arange(len(words) + 1))
