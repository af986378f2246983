"""Language identification using multinomial naive Bayes over hashed character n-grams.

Each task counts the n-grams in its labelled texts, and Spark aggregates the partial counts. The model is a single
log-probability matrix whose size depends on the feature settings and number of languages, not on the corpus size.
It is broadcast, and each batch is scored by multiplying its sparse count matrix by the weights. No text is shuffled.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm.batches import Ragged, split_batches_by_size, lengths_to_offsets
from tallymill.llm.rows import merge_columns, sanitize_text
from tallymill.operators.columns import unique_column_name

UNDETERMINED = "und"

# Maximum model size (buckets x languages), which corresponds to a 128 MB broadcast.
MAX_MODEL_CELLS = 1 << 25

# Log probabilities are quantized to multiples of this unit, so sums are exact and independent of batching.
_LOG_UNIT = 2.0**-20

# Chunk size in characters for hashing and counting n-grams, regardless of text length.
_CHARACTERS_AT_ONCE = 1 << 14

_SPACE = np.uint32(ord(" "))
_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramFeatures:
    """Character n-grams of length 1 to ``longest``, hashed into ``2 ** bucket_bits`` buckets.

    Text is lowercased and padded with spaces. Each run of whitespace, digits and ASCII symbols collapses to one space.
    """

    longest: int = 4
    bucket_bits: int = 17

    def __post_init__(self) -> None:
        if self.longest < 1 or not 1 <= self.bucket_bits <= 24:
            raise ValueError(
                "N-grams need at least one character, and bucket_bits must be from 1 to 24."
            )

    @property
    def buckets(self) -> int:
        return 1 << self.bucket_bits

    def sparse_counts(
        self, texts: Ragged
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the text-by-bucket count matrix as sorted (rows, columns, values) chunks of partial counts."""
        for start in range(0, len(texts.values), _CHARACTERS_AT_ONCE):
            characters = texts.values[
                start : start + _CHARACTERS_AT_ONCE + self.longest - 1
            ]
            lengths = np.diff(texts.offsets.clip(start, start + len(characters)))
            row_offsets = np.repeat(
                np.arange(len(lengths)) << self.bucket_bits, lengths
            )
            hashes = np.zeros(len(characters) + 1, np.uint32)
            cells = []
            for shift in range(min(self.longest, len(characters))):
                hashes = (
                    hashes[:-1] ^ (hashes[:-1] >> 15) ^ characters[shift:]
                ) * _MULTIPLIER
                count = min(len(hashes), _CHARACTERS_AT_ONCE)
                in_same_text = row_offsets[:count] == row_offsets[shift : shift + count]
                cells.append(
                    (row_offsets[:count] | hashes[:count] >> (32 - self.bucket_bits))[
                        in_same_text
                    ]
                )
            min_dtype = np.min_scalar_type(row_offsets[-1] + self.buckets)
            unique_cells, counts = np.unique(
                np.concatenate(cells).astype(min_dtype), return_counts=True
            )
            unique_cells = unique_cells.astype(np.int64)
            yield unique_cells >> self.bucket_bits, unique_cells & (
                self.buckets - 1
            ), counts


class LanguageModel(NamedTuple):
    """Naive Bayes model. ``weights`` has one row per bucket, a final row of priors, and one column per language."""

    features: NgramFeatures
    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language and its posterior probability for each text."""
        characters = _normalize_texts(texts)
        is_scorable = (characters.lengths() > 0) & bool(self.languages)
        label_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if is_scorable.any():
            logits = np.tile(self.weights[-1].astype(np.int64), (len(texts), 1))
            for rows, buckets, counts in self.features.sparse_counts(characters):
                starts = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
                logits[rows[starts]] += np.add.reduceat(
                    self.weights.take(buckets, axis=0) * counts[:, None], starts
                )
            logits = logits[is_scorable]
            label_indices[is_scorable] = logits.argmax(axis=1)
            scores[is_scorable] = 1 / np.exp(
                (logits - logits.max(axis=1, keepdims=True)) * _LOG_UNIT
            ).sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(label_indices)
        return pa.record_batch({"lang_pred": labels, "score": scores}).to_struct_array()

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet table, with one row per language."""
        weights = pa.array(
            [column.astype("<i4").tobytes() for column in self.weights.T], pa.binary()
        )
        df = spark.createDataFrame(
            pa.table(
                {"lang": pa.array(self.languages, pa.string()), "weights": weights}
            )
        )
        df.withColumns(
            {name: F.lit(value) for name, value in vars(self.features).items()}
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        rows = sorted(spark.read.parquet(path).collect())
        features = (
            NgramFeatures(rows[0].longest, rows[0].bucket_bits)
            if rows
            else NgramFeatures()
        )
        weights = np.frombuffer(b"".join(row.weights for row in rows), "<i4").reshape(
            -1, features.buckets + 1
        )
        return cls(
            features, [row.lang for row in rows], np.ascontiguousarray(weights.T)
        )


def train(
    labelled_df: DataFrame,
    features: NgramFeatures = NgramFeatures(),
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train a model on the full ``text`` of every row with a non-null ``lang``. Other columns are ignored.

    Null texts and texts without letters are skipped, and rows are not deduplicated. Empty buckets get zero weight,
    so unseen n-grams do not bias predictions. Empty input produces a model with no languages.
    """
    texts = labelled_df.filter(F.col("lang").isNotNull()).select(
        sanitize_text("lang"), sanitize_text()
    )
    limit = MAX_MODEL_CELLS // features.buckets
    languages = sorted(
        row.lang for row in texts.select("lang").distinct().take(limit + 1)
    )
    if len(languages) > limit:
        raise ValueError(
            f"A model of {features.buckets} buckets holds at most {limit} languages; lower bucket_bits."
        )
    partial_counts = texts.mapInArrow(
        partial(_count_ngrams, features, languages), "cell bigint, count bigint"
    )
    total_counts = (
        partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros((features.buckets + 1, len(languages)))
    counts.flat[total_counts["cell"].to_numpy()] = total_counts["count"].to_numpy()

    has_documents = counts[-1] > 0
    ngram_counts = counts[:-1, has_documents]
    doc_counts = counts[-1, has_documents]
    is_seen = ngram_counts.any(axis=1, keepdims=True)
    log_probs = (
        np.log(
            (ngram_counts + smoothing)
            / (ngram_counts.sum(axis=0) + smoothing * is_seen.sum())
        )
        * is_seen
    )
    weights = np.rint(
        np.vstack([log_probs, np.log(doc_counts / doc_counts.sum())]) / _LOG_UNIT
    )
    trained_languages = [
        language for language, has_texts in zip(languages, has_documents) if has_texts
    ]
    return LanguageModel(
        features, trained_languages, np.ascontiguousarray(weights, np.int32)
    )


def predict_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its posterior ``score`` to every row, based only on the row's full ``text``.

    Null texts and texts without letters get ``und`` and a score of 0, as does every text if the model has no
    languages. Ties resolve to the first language in code-point order. Existing columns with these names are
    overwritten, duplicate rows get identical results, and empty input returns no rows. Invalid UTF-8 bytes are
    decoded as U+FFFD, as in training.
    """
    # Broadcast only arrays: executors cannot unpickle this package's classes unless they have a copy of the package.
    broadcast_weights = documents.sparkSession.sparkContext.broadcast(model.weights)
    metadata = model[:2]

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        batches = split_batches_by_size([pa.record_batch({"text": texts})], "text")
        local_model = LanguageModel(*metadata, broadcast_weights.value)
        return pa.concat_arrays(
            [local_model.predict(batch["text"]) for batch in batches]
        )

    temp_col = unique_column_name("prediction", documents)
    output_cols = {field: F.col(temp_col)[field] for field in ("lang_pred", "score")}
    return documents.withColumn(temp_col, predict(sanitize_text())).select(
        merge_columns(documents, **output_cols)
    )


def _normalize_texts(texts: pa.Array) -> Ragged:
    """Return normalized code points for n-gram extraction. Texts without letters become empty rows."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts.cast(pa.string())), "", " "
    )
    offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    code_points = np.frombuffer(
        Ragged.from_bytes(padded).values.tobytes().decode().encode("utf-32-le"),
        np.uint32,
    )
    is_letter = (code_points | _SPACE) - np.uint32(ord("a")) < 26
    is_separator = ~is_letter
    non_ascii_indices = np.flatnonzero(code_points > 0x7F)
    non_ascii_chars = code_points[non_ascii_indices].view("U1")
    is_letter[non_ascii_indices] = np.strings.isalpha(non_ascii_chars)
    is_separator[non_ascii_indices] = np.strings.isspace(
        non_ascii_chars
    ) | np.strings.isdigit(non_ascii_chars)

    keep_mask = ~(is_separator & np.roll(is_separator, 1))
    keep_mask[offsets[:-1]] = True
    keep_mask &= np.repeat(
        np.logical_or.reduceat(is_letter, offsets[:-1]), np.diff(offsets)
    )
    lengths = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    return Ragged(
        np.where(is_separator, _SPACE, code_points)[keep_mask],
        lengths_to_offsets(lengths),
    )


def _count_ngrams(
    features: NgramFeatures, languages: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's counts, keyed by flat index into the model matrix. The last row holds document counts."""
    totals = np.zeros((features.buckets + 1) * len(languages), np.int64)
    for batch in split_batches_by_size(batches, "text"):
        characters = _normalize_texts(batch["text"])
        labels = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
        np.add.at(
            totals,
            features.buckets * len(languages) + labels[characters.lengths() > 0],
            1,
        )
        for rows, buckets, counts in features.sparse_counts(characters):
            np.add.at(totals, buckets * len(languages) + labels[rows], counts)
    cells = np.flatnonzero(totals)
    yield pa.record_batch({"cell": cells, "count": totals[cells]})
