"""Shared task-level utilities: size-bounded batches, ragged arrays, and cached tokenization."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A task's arrays use a few tens of times this much memory, regardless of partition size.
BATCH_BYTES = 4 * 1024 * 1024
REMEMBERED_CHUNKS = 1_000_000
REMEMBERED_BYTES = 16 * 1024 * 1024

SPACES, MARKS = b" \t\n\r", b",.!?;:"

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Ragged(NamedTuple):
    """A ragged numeric array backed by a flat buffer. Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, rows: Sequence[Sequence[int]], dtype: type) -> "Ragged":
        offsets = lengths_to_offsets(np.fromiter(map(len, rows), np.int64, len(rows)))
        return cls(np.fromiter(chain.from_iterable(rows), dtype, offsets[-1]), offsets)

    @classmethod
    def from_bytes(cls, column: pa.Array, dtype: type | str = np.uint8) -> "Ragged":
        """View a string or binary column as a ragged array. Nulls become empty rows."""
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        _, byte_offsets, data = column.buffers()
        byte_offsets = np.frombuffer(
            byte_offsets, np.int64, len(column) + 1, 8 * column.offset
        )
        itemsize = np.dtype(dtype).itemsize
        if ((byte_offsets - byte_offsets[0]) % itemsize).any():
            raise ValueError(
                f"A value does not hold a whole number of {itemsize}-byte integers."
            )
        content = np.frombuffer(data or b"", np.uint8)[
            byte_offsets[0] : byte_offsets[-1]
        ]
        return cls(content.view(dtype), (byte_offsets - byte_offsets[0]) // itemsize)

    def to_bytes(self) -> pa.Array:
        """Convert the rows to an Arrow binary column."""
        byte_offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(byte_offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(byte_offsets) - 1, buffers
        ).cast(pa.binary())

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each of the given positions in ``values``."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def take(self, indices: np.ndarray) -> "Ragged":
        return Ragged.from_bytes(self.to_bytes().take(indices), self.values.dtype)

    def slices(
        self, indices: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> "Ragged":
        """Return a slice of each selected row, truncated at the end of that row."""
        lengths = np.minimum(lengths, self.lengths()[indices] - starts).clip(0)
        return Ragged(
            self.values[concat_ranges(self.offsets[indices] + starts, lengths)],
            lengths_to_offsets(lengths),
        )

    def sums(self) -> np.ndarray:
        return np.diff(lengths_to_offsets(self.values)[self.offsets])

    def joined(self, indices: "Ragged") -> "Ragged":
        """Gather and concatenate the rows referenced by each list in ``indices``."""
        gathered = self.take(indices.values)
        return Ragged(gathered.values, gathered.offsets[indices.offsets])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive index ranges. Each totals less than ``limit``, excluding its last item."""
    group_ids = lengths_to_offsets(sizes)[:-1] // limit
    return pairwise(
        [*np.flatnonzero(np.diff(group_ids, prepend=-1)).tolist(), len(sizes)]
    )


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty batches with about ``limit`` bytes of ``column`` each. Oversized values are not split."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy()
        for start, end in chunk_by_size(sizes, limit):
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace. Return the flattened words and each text's offset into them."""
    splits = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = splits.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    return words if is_word.all() else words.filter(is_word), lengths_to_offsets(
        is_word
    )[splits.offsets.to_numpy()]


def is_ascii_whitespace(content: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (content == 0x20) | ((content >= 0x09) & (content <= 0x0D))


def to_string_list(column: pa.Array) -> list:
    """Convert a string or binary column to a list. Equivalent to ``to_pylist``, but several times faster."""
    return column.to_numpy(zero_copy_only=False).tolist()


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``width`` values by repeatedly doubling the window size."""
    if len(values) < width:
        return np.empty(0, np.uint64)
    hashes = values.astype(np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = permute_hashes(hashes[:-step], current_width) + hashes[step:]
        current_width = current_width + step
    return hashes


def permute_hashes(values: np.ndarray, seed: int) -> np.ndarray:
    """Apply a pseudorandom permutation of the 64-bit integers, selected by ``seed``."""
    mixed = values ^ np.uint64(xxhash.xxh64_intdigest(b"", seed))
    for _ in range(2):
        mixed *= _ODD_MULTIPLIER
        mixed ^= mixed >> np.uint64(32)
    return mixed


def chunk_start_mask(
    content: np.ndarray, spaces: bytes = SPACES, marks: bytes = MARKS
) -> np.ndarray:
    """Flag the UTF-8 bytes that start a chunk: ``spaces`` after a visible character, ``marks`` after a-z or A-Z."""
    is_start = np.zeros(len(content) + 1, bool)
    is_punctuation = np.zeros(len(content) + 1, bool)
    for mask, delimiters in ((is_start, spaces), (is_punctuation, marks)):
        for delimiter in delimiters:
            mask[:-1] |= content == delimiter
    ends_visible = (content > 0x20) & (content != 0x7F)
    # All non-ASCII whitespace is encoded as C2 xx, or E1 to E3 xx xx.
    ends_visible[1:] &= content[:-1] != 0xC2
    ends_visible[2:] &= (content[:-2] < 0xE1) | (content[:-2] > 0xE3)
    is_start[1:] &= ends_visible
    is_punctuation[1:] &= ((content | 0x20) >= ord("a")) & (
        (content | 0x20) <= ord("z")
    )
    return is_start | is_punctuation


class ChunkedTokenizer:
    """Caching tokenizer wrapper that tokenizes each distinct chunk once rather than at every occurrence.

    A chunk is roughly one word with its leading whitespace. The tokenizer must never produce a token that
    crosses a ``chunk_start_mask`` boundary. Results are cached across batches up to a fixed size. Entries are
    never evicted: frequent words tend to appear early, so the earliest entries are the most useful.
    """

    def __init__(
        self,
        tokenize: Callable[[pa.Array], Ragged],
        spaces: bytes = SPACES,
        marks: bytes = MARKS,
    ):
        self._tokenize = tokenize
        self._spaces = spaces
        self._marks = marks
        self._chunks = self._results = pa.array([], pa.binary())

    def __call__(self, texts: pa.Array) -> Ragged:
        """Return the tokenizer's 32-bit output for each text, concatenated in chunk order."""
        content, text_offsets = Ragged.from_bytes(texts)
        is_start = chunk_start_mask(content, self._spaces, self._marks)
        is_start[text_offsets] = True
        starts = np.flatnonzero(is_start)

        n_cached = len(self._chunks)
        encoded = pc.dictionary_encode(
            pa.concat_arrays([self._chunks, Ragged(content, starts).to_bytes()])
        )
        new_results = self._tokenize(encoded.dictionary[n_cached:].cast(pa.string()))
        results = pa.concat_arrays([self._results, new_results.to_bytes()])
        if (
            len(results) <= REMEMBERED_CHUNKS
            and encoded.dictionary.nbytes <= REMEMBERED_BYTES
        ):
            self._chunks, self._results = encoded.dictionary, results
        chunk_indices = Ragged(
            encoded.indices.to_numpy()[n_cached:], np.searchsorted(starts, text_offsets)
        )
        return Ragged.from_bytes(results, np.uint32).joined(chunk_indices)
