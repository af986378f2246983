"""Byte-pair encoding (BPE) and decoding of a corpus, matching the output of the tokenizers library.

The library is used only for normalization and pre-tokenization, which depend on its Unicode tables. Merges are
applied by ``merge_tree``, once per distinct word in each task. Neither encoding nor decoding requires a shuffle.
"""

import json
import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.batches import (
    ChunkedTokenizer,
    Ragged,
    split_batches_by_size,
    lengths_to_offsets,
    to_string_list,
)
from tallymill.llm.merge_tree import GONE, Merges, merge_words
from tallymill.llm.rows import doc_id, text_or_empty
from tallymill.llm.vocabularies import load_tokenizer, read_tokenizer

_UNSUPPORTED_OPTIONS = (
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_ENCODED_COLUMNS = "doc_id bigint, n_tokens bigint, ids binary"
_DECODED_COLUMNS = f"{_ENCODED_COLUMNS}, text string"


def encode(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode each ``text`` in full. Return doc_id, n_tokens and ids (little-endian unsigned 32-bit integers).

    Each input row produces one output row regardless of its id, and other columns are ignored. Null or empty
    text has no tokens. Special tokens are not added, but those that appear literally in the text get their ids.
    Out-of-vocabulary characters are dropped, matching the library. Empty input produces no rows.
    """
    texts_df = documents.select(doc_id(), text_or_empty())
    return texts_df.mapInArrow(
        _make_encoder(read_tokenizer(tokenizer_file)), _ENCODED_COLUMNS
    )


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode ``ids`` to text, including special tokens. Return doc_id, n_tokens, ids and text.

    A byte-level decoder restores the bytes, replacing invalid UTF-8 with U+FFFD. If the tokenizer has no
    decoder, tokens are joined with spaces. Null ids decode to an empty string, and unknown ids are skipped.
    """
    return encoded.select(doc_id(), "ids").mapInArrow(
        _make_decoder(read_tokenizer(tokenizer_file)), _DECODED_COLUMNS
    )


def encode_and_decode(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Round-trip each document. Return doc_id, n_tokens, SHA-256 digests of the ids and decoded text, and ids."""
    definition = read_tokenizer(tokenizer_file)
    encoder = _make_encoder(definition)
    decoder = _make_decoder(definition)
    texts_df = documents.select(doc_id(), text_or_empty())
    decoded_df = texts_df.mapInArrow(
        lambda batches: decoder(encoder(batches)), _DECODED_COLUMNS
    )
    digests = F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias(
        "decoded_sha256"
    )
    return decoded_df.select("doc_id", "n_tokens", *digests, "ids")


class ChunkEncoder:
    """Encodes short text chunks by splitting them into words, mapping characters to ids and applying BPE merges."""

    def __init__(self, definition: str):
        tokenizer = load_tokenizer(definition)
        config = json.loads(definition)
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            "(" + ("|".join(map(re.escape, longest_first)) or "(?!)") + ")"
        )

        vocab = config["model"]["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        self._merges = Merges(
            np.array(
                [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int64
            ).reshape(-1, 3)
        )
        self._inner_ids = _ids_by_code_point(vocab, "")
        self._final_ids = _ids_by_code_point(
            vocab, config["model"]["end_of_word_suffix"] or ""
        )

    def __call__(self, chunks: pa.Array) -> Ragged:
        special_to_index = {
            token: index for index, token in enumerate(self._special_ids)
        }
        word_to_index: dict[str, int] = {}
        indices, offsets = [], [0]
        for chunk in to_string_list(chunks):
            for part in self._special.split(chunk):
                if part in special_to_index:
                    indices.append(special_to_index[part])
                else:
                    for word, _ in self._split(self._normalize(part)):
                        indices.append(
                            word_to_index.setdefault(
                                word, len(special_to_index) + len(word_to_index)
                            )
                        )
            offsets.append(len(indices))
        merged = merge_words(self._spell(list(word_to_index)), self._merges)
        lookup_table = Ragged(
            np.concatenate(
                [np.array(list(self._special_ids.values()), np.uint32), merged.values]
            ),
            np.concatenate(
                [
                    np.arange(len(special_to_index)),
                    merged.offsets + len(special_to_index),
                ]
            ),
        )
        return lookup_table.joined(
            Ragged(np.array(indices, np.int64), np.array(offsets))
        )

    def _spell(self, words: list[str]) -> Ragged:
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64, len(words)))
        symbols = self._inner_ids.take(code_points, mode="clip")
        last_char_indices = offsets[1:] - 1
        symbols[last_char_indices] = self._final_ids.take(
            code_points[last_char_indices], mode="clip"
        )
        in_vocab = symbols != GONE
        return Ragged(
            symbols[in_vocab].astype(np.uint32), lengths_to_offsets(in_vocab)[offsets]
        )


def _ids_by_code_point(vocab: dict[str, int], suffix: str) -> np.ndarray:
    """Map each code point to the id of its character plus ``suffix``. The last entry covers all larger code points."""
    char_ids = {
        ord(token[0]): token_id
        for token, token_id in vocab.items()
        if token and token[1:] == suffix
    }
    table = np.full(max(char_ids, default=0) + 2, GONE)
    table[list(char_ids)] = list(char_ids.values())
    return table


def _make_encoder(definition: str) -> Callable:
    config = json.loads(definition)
    is_supported = config["model"]["type"] == "BPE" and not any(
        map(config["model"].get, _UNSUPPORTED_OPTIONS)
    )
    if not is_supported or any(token["normalized"] for token in config["added_tokens"]):
        raise ValueError(
            f"The tokenizer must be BPE, without normalized added tokens or {_UNSUPPORTED_OPTIONS}."
        )
    return partial(_encode_batches, definition)


def _make_decoder(definition: str) -> Callable:
    decoder = json.loads(definition)["decoder"]
    if decoder and decoder["type"] != "ByteLevel":
        raise ValueError("The tokenizer must have a byte-level decoder or none.")
    return partial(_decode_batches, definition)


def _encode_batches(
    definition: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encode_texts = ChunkedTokenizer(ChunkEncoder(definition))
    for batch in split_batches_by_size(batches, "text"):
        ids = encode_texts(batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": ids.lengths(),
                "ids": ids.to_bytes(),
            }
        )


def _decode_batches(
    definition: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    config = json.loads(definition)
    decode_table = _build_decode_table(config)
    unknown_id = len(decode_table.offsets) - 2
    separator_length = 0 if config["decoder"] else 1
    for batch in split_batches_by_size(batches, "ids"):
        ids = Ragged.from_bytes(batch["ids"], "<u4")
        text_bytes = decode_table.joined(
            Ragged(np.minimum(ids.values, unknown_id), ids.offsets)
        ).to_bytes()
        texts = [
            content[separator_length:].decode(errors="replace")
            for content in to_string_list(text_bytes)
        ]
        columns = {
            "doc_id": batch["doc_id"],
            "n_tokens": ids.lengths(),
            "ids": batch["ids"],
            "text": texts,
        }
        yield pa.record_batch(columns)


def _build_decode_table(config: dict) -> Ragged:
    """Build a lookup table from token id to decoded bytes. A trailing empty entry covers all unknown ids."""
    tokens = {token_id: token for token, token_id in config["model"]["vocab"].items()}
    tokens |= {token["id"]: token["content"] for token in config["added_tokens"]}

    # A byte-level vocabulary maps visible Latin-1 bytes to themselves and remaps the rest to U+0100 onwards.
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    remapped = sorted(set(range(0x100)) - set(visible))
    char_to_byte = {chr(byte): byte for byte in visible} | {
        chr(0x100 + n): byte for n, byte in enumerate(remapped)
    }

    def decode_token(token: str) -> bytes:
        if not config["decoder"]:
            return b" " + token.encode()
        return (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )

    token_bytes = [
        decode_token(tokens[token_id]) if token_id in tokens else b""
        for token_id in range(max(tokens) + 2)
    ]
    return Ragged.from_bytes(pa.array(token_bytes, pa.binary()))
