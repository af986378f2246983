"""Tokenize documents, write binary token files in doc_id order for a training loader, and read them back.

A folder holds token files and ``manifest.parquet``, which lists each file with its offset in the token stream.
A token file is a sequence of little-endian 64-bit integers:

    header          MAGIC, document count, block count, and the number of leading documents with a null id
    ids             one per document
    lengths         token count per document
    block offsets   word offset of each block, followed by the end offset of the last block
    words           the tokens, packed by ``simple8b``

In DataFrames, a document's token ids are one binary value of little-endian unsigned integers, which
``numpy.frombuffer`` reads without a copy.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.llm import simple8b
from tallymill.llm.batches import (
    ChunkedTokenizer,
    Ragged,
    split_batches_by_size,
    chunk_start_mask,
    chunk_by_size,
    lengths_to_offsets,
    to_string_list,
)
from tallymill.llm.rows import doc_id, text_or_empty
from tallymill.llm.vocabularies import load_tokenizer, read_tokenizer
from tallymill.operators.skew import get_shuffle_partitions
from tallymill.sources.location import Location

MAGIC = int.from_bytes(b"TALLYS8B", "little")
MANIFEST = "manifest.parquet"
TOKENS_PER_FILE = 16 * 1024 * 1024

_HEADER_WORDS = 4
_TOKENS_PER_READ = 2 * 1024 * 1024
_BYTES_PER_CALL = 2048
_MIN_DOC_ID = -(2**63)


def write_texts(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> None:
    """Encode each ``text`` in full with the tokenizers library, append ``end_id``, and write as ``write_ids`` does.

    A null or empty text produces only ``end_id``.
    """
    tokenize = partial(_tokenize, read_tokenizer(tokenizer_file), end_id)
    _write_dataset(documents, text_or_empty(), tokenize, folder, "<u4", tokens_per_file)


def write_ids(
    tokens: DataFrame,
    folder: str,
    id_type: str = "<u4",
    tokens_per_file: int = TOKENS_PER_FILE,
) -> None:
    """Write each row's ``ids`` to a new folder in ascending doc_id order, with one task per shuffle partition.

    Null doc_ids sort first. Rows with duplicate doc_ids are all written, ordered by a hash of their content.
    Null ``ids`` are treated as empty, other columns are ignored, and empty input produces an empty manifest.

    Each task attempt writes uniquely named files. Spark commits the manifest last, and it lists only the files
    from successful attempts, so executor loss cannot drop or duplicate a document.
    """
    _write_dataset(tokens, F.col("ids"), iter, folder, id_type, tokens_per_file)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document in the folder: doc_id, start (offset in the token stream), n_tokens and ids."""
    manifest = spark.read.parquet(f"{folder}/{MANIFEST}")
    return manifest.repartition(get_shuffle_partitions(manifest)).mapInArrow(
        partial(_read_files, Location(spark, folder).uri()),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


class TokenFile:
    """Random-access reader for the documents in an open token file. Only the index is held in memory."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        magic, n_documents, n_blocks, n_null_ids = self._read(0, _HEADER_WORDS).tolist()
        if magic != MAGIC:
            raise ValueError("This is not a token file.")
        index = self._read(_HEADER_WORDS, 2 * n_documents + n_blocks + 1)
        doc_ids, self.lengths, self._block_offsets = np.split(
            index, [n_documents, 2 * n_documents]
        )
        self.doc_ids = pa.array(doc_ids, mask=np.arange(n_documents) < n_null_ids)
        self._first_blocks = lengths_to_offsets(simple8b.block_counts(self.lengths))
        self._first_word = _HEADER_WORDS + len(index)

    def documents(self, start: int, end: int) -> Ragged:
        """Return the tokens of the documents at positions ``[start, end)``, reading only their blocks."""
        start_word, end_word = self._block_offsets[
            self._first_blocks[[start, end]]
        ].tolist()
        words = self._read(self._first_word + start_word, end_word - start_word).view(
            "<u8"
        )
        tokens = Ragged(
            simple8b.decode(words), lengths_to_offsets(self.lengths[start:end])
        )
        if len(tokens.values) != tokens.offsets[-1]:
            raise ValueError(
                "The token file is damaged: its words do not hold the tokens that its index lists."
            )
        return tokens

    def _read(self, word_offset: int, n_words: int) -> np.ndarray:
        return np.frombuffer(
            self._file.read_at(8 * n_words, 8 * word_offset), "<i8", n_words
        )


def _write_dataset(
    df: DataFrame,
    content: Column,
    to_ids: Callable,
    folder: str,
    id_type: str,
    tokens_per_file: int,
) -> None:
    """Write the token files and manifest. Ids are packed before the shuffle, in the Python worker running ``to_ids``."""
    target = Location(df.sparkSession, folder)
    if Location(df.sparkSession, f"{folder}/{MANIFEST}/*.parquet").matching_names():
        raise FileExistsError(f"{target.uri()} already holds token files.")
    target.create_folder()

    bounds = _compute_partition_bounds(df)
    digest = F.hash(content).cast("bigint") + 2**31
    packed_df = df.select(doc_id(), digest.alias("digest"), content).mapInArrow(
        lambda batches: _pack_batches(bounds, id_type, to_ids(batches)),
        "shard int, doc_id bigint, digest bigint, n_tokens bigint, block_sizes binary, words binary",
    )
    sorted_df = packed_df.repartitionById(
        len(bounds) + 1, "shard"
    ).sortWithinPartitions("doc_id", "digest", "words")
    files_df = sorted_df.mapInArrow(
        partial(_write_shard, target.uri(), tokens_per_file),
        "shard int, part int, file string, n_documents bigint, n_tokens bigint",
    )
    # The unpartitioned window has one row per file: only a few million small rows for a 100 TB corpus.
    start = F.sum("n_tokens").over(Window.orderBy("shard", "part")) - F.col("n_tokens")
    manifest = files_df.select(
        "file",
        start.alias("start"),
        "n_documents",
        "n_tokens",
        F.lit(id_type).alias("id_type"),
    )
    manifest.write.mode("append").parquet(f"{folder}/{MANIFEST}")


def _compute_partition_bounds(df: DataFrame) -> np.ndarray:
    """Return doc_id bounds for evenly sized partitions. Spark's range partitioning would tokenize everything twice."""
    n_shards = get_shuffle_partitions(df)
    probabilities = [shard / n_shards for shard in range(n_shards)]
    quantiles = F.percentile_approx(
        F.coalesce(doc_id(), F.lit(_MIN_DOC_ID)),
        probabilities,
        max(10_000, 10 * n_shards),
    )
    return np.array(df.agg(quantiles).first()[0] or [], np.int64)[1:]


def _tokenize(
    definition: str, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer = load_tokenizer(definition)
    config = json.loads(definition)
    preserves_bytes = (
        config["normalizer"] is None
        and (config["pre_tokenizer"] or {}).get("type") == "ByteLevel"
    )
    if preserves_bytes:
        token_bytes = np.array(
            [
                len(tokenizer.id_to_token(i) or "")
                for i in range(tokenizer.get_vocab_size())
            ]
        )
        for token in config["added_tokens"]:
            token_bytes[token["id"]] = len(token["content"].encode())
        encode = ChunkedTokenizer(partial(_encode_concatenated, tokenizer, token_bytes))
    else:
        encode = ChunkedTokenizer(partial(_encode_each, tokenizer))
    for batch in split_batches_by_size(batches, "text"):
        ids = encode(batch["text"])
        ids_with_eos = Ragged(
            np.insert(ids.values, ids.offsets[1:], end_id),
            ids.offsets + np.arange(len(batch) + 1),
        )
        yield batch.drop_columns("text").append_column("ids", ids_with_eos.to_bytes())


def _encode_each(tokenizer, texts: pa.Array) -> Ragged:
    encodings = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        for text in to_string_list(texts)
    )
    return Ragged.of([encoding.ids for encoding in encodings], np.uint32)


def _encode_concatenated(
    tokenizer, token_bytes: np.ndarray, chunks: pa.Array
) -> Ragged:
    """Encode multiple chunks per call, which halves the cost, then split the tokens into chunks by byte offset."""
    content, chunk_offsets = Ragged.from_bytes(chunks)
    inner_offsets = chunk_offsets[1:-1]
    is_call_start = ~chunk_start_mask(content)[inner_offsets] | (
        np.diff(chunk_offsets[:-1] // _BYTES_PER_CALL) > 0
    )
    call_inputs = Ragged(
        content,
        np.concatenate(
            [chunk_offsets[:1], inner_offsets[is_call_start], chunk_offsets[-1:]]
        ),
    )
    ids = _encode_each(tokenizer, call_inputs.to_bytes().cast(pa.string())).values
    byte_offsets = lengths_to_offsets(token_bytes[ids])
    if byte_offsets[-1] != len(content):
        return _encode_each(tokenizer, chunks)
    return Ragged(ids, np.searchsorted(byte_offsets, chunk_offsets))


def _pack_batches(
    bounds: np.ndarray, id_type: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "ids"):
        # A skewed doc_id that spans several partitions is spread across them by digest, preserving the sort order.
        doc_ids = pc.fill_null(batch["doc_id"], _MIN_DOC_ID).to_numpy()
        min_shards = np.searchsorted(bounds, doc_ids, "left")
        max_shards = np.searchsorted(bounds, doc_ids, "right")
        shards = min_shards + (
            (batch["digest"].to_numpy() * (max_shards - min_shards + 1)) >> 32
        )

        tokens = Ragged.from_bytes(batch["ids"], id_type)
        blocks = simple8b.encode(tokens)
        first_blocks = lengths_to_offsets(simple8b.block_counts(tokens.lengths()))
        yield pa.record_batch(
            {
                "shard": shards.astype(np.int32),
                "doc_id": batch["doc_id"],
                "digest": batch["digest"],
                "n_tokens": tokens.lengths(),
                "block_sizes": Ragged(
                    blocks.lengths().astype(np.uint16), first_blocks
                ).to_bytes(),
                "words": Ragged(blocks.values, blocks.offsets[first_blocks]).to_bytes(),
            }
        )


def _write_shard(
    folder: str, tokens_per_file: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    attempt_id = uuid.uuid4().hex
    for part, table in enumerate(_split_into_files(batches, tokens_per_file)):
        shard = table["shard"][0].as_py()
        file_name = f"tokens-{shard:06}-{part:04}-{attempt_id}.s8b"
        _write_file(f"{folder}/{file_name}", table)
        yield pa.record_batch(
            {
                "shard": np.int32([shard]),
                "part": np.int32([part]),
                "file": [file_name],
                "n_documents": [len(table)],
                "n_tokens": [pc.sum(table["n_tokens"]).as_py()],
            }
        )


def _split_into_files(
    batches: Iterable[pa.RecordBatch], tokens_per_file: int
) -> Iterator[pa.Table]:
    """Regroup rows into tables of about ``tokens_per_file`` tokens. A document is never split."""
    buffer, buffered_tokens = [], 0
    for batch in batches:
        sizes = batch["n_tokens"].to_numpy() + 1
        for start, end in chunk_by_size(sizes, max(1, tokens_per_file // 8)):
            buffer.append(batch.slice(start, end - start))
            buffered_tokens += sizes[start:end].sum()
            if buffered_tokens >= tokens_per_file:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_tokens = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _write_file(uri: str, table: pa.Table) -> None:
    block_sizes = Ragged.from_bytes(
        table["block_sizes"].combine_chunks(), np.uint16
    ).values
    header = [MAGIC, len(table), len(block_sizes), table["doc_id"].null_count]
    index = [
        header,
        pc.fill_null(table["doc_id"], 0).to_numpy(),
        table["n_tokens"].to_numpy(),
        lengths_to_offsets(block_sizes),
    ]
    fs, path = _resolve_file_system(uri)
    with fs.open_output_stream(path) as output:
        output.write(np.concatenate(index).astype("<i8"))
        for words in table["words"].chunks:
            output.write(Ragged.from_bytes(words).values)


def _read_files(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in (row for batch in batches for row in batch.to_pylist()):
        fs, path = _resolve_file_system(f"{folder}/{entry['file']}")
        with fs.open_input_file(path) as source:
            token_file = TokenFile(source)
            stream_offsets = entry["start"] + lengths_to_offsets(token_file.lengths)
            for start, end in chunk_by_size(token_file.lengths + 1, _TOKENS_PER_READ):
                tokens = token_file.documents(start, end)
                yield pa.record_batch(
                    {
                        "doc_id": token_file.doc_ids[start:end],
                        "start": stream_offsets[start:end],
                        "n_tokens": tokens.lengths(),
                        "ids": Ragged(
                            tokens.values.astype(entry["id_type"]), tokens.offsets
                        ).to_bytes(),
                    }
                )


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop URI, which is not percent-encoded and uses ``s3a`` for S3."""
    return FileSystem.from_uri(quote(uri, safe="/:@").replace("s3a://", "s3://", 1))
