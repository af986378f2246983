"""Product quantization of embeddings to one byte per subvector, trained on all vectors in exact integer arithmetic.

Each k-means iteration is a single pass that does not shuffle vectors. It checkpoints every subvector with its
``distance_bounds``, so the next iteration can resume from them even after executor loss. Only per-centroid sums
are shuffled and collected to the driver.
"""

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.llm import distance_bounds
from tallymill.llm.batches import Ragged, split_batches_by_size, lengths_to_offsets
from tallymill.llm.distance_bounds import DistanceBounds
from tallymill.operators.columns import column_named
from tallymill.sources.scratch import IterationCheckpoint, materialize

_STATE_COLUMNS = "points binary, entries binary, lower binary, checked binary, code binary, error bigint"
_STATE_TYPES = {"entries": np.uint8, "lower": np.float32, "checked": np.uint8}
_ROWS_AT_ONCE = 1024

# Number of hash buckets for ids. The per-bucket minimums give an upper bound on the ids that seed the codebooks.
_ID_BUCKETS = 1024


@dataclass(frozen=True)
class QuantizationSettings:
    """Settings for quantizing vectors as ``parts`` subvectors, each with a codebook of ``entries`` centroids.

    A component x is converted to floor(``scale`` * x). The number of distance bounds kept per subvector starts at
    ``bounds`` and adapts between ``min_bounds`` and ``max_bounds``. This trades disk space for fewer distance
    computations and never changes the codes.
    """

    parts: int = 4
    entries: int = 256
    rounds: int = 4
    scale: int = 1024
    bounds: int = 8
    min_bounds: int = 2
    max_bounds: int = 16

    def __post_init__(self) -> None:
        if not (
            self.parts >= 1
            and 1 <= self.entries <= 256
            and self.rounds >= 0
            and self.scale >= 1
        ):
            raise ValueError(
                "A code needs at least one part, 1 to 256 entries per part, and a scale of 1 or more."
            )
        if not 1 <= self.min_bounds <= self.bounds <= self.max_bounds <= 255:
            raise ValueError(
                "It must hold that 1 <= min_bounds <= bounds <= max_bounds <= 255."
            )


class Codebooks(NamedTuple):
    """Fixed-point centroids in units of 1 / ``scale``. ``entries`` is indexed by subvector, centroid and component."""

    entries: np.ndarray
    scale: int

    def sha256(self) -> str:
        """Return a fingerprint of the codebooks. Codes are only valid with the codebooks that produced them."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def encode(self, vector: Column) -> Column:
        """Encode a vector as ``compress`` would, for rows that arrive after training.

        The code is null unless the vector has the trained dimension and only finite components. A component too
        large for exact distance computation fails the job.
        """
        parts, _, subvector_dim = self.entries.shape
        if not self.entries.size:
            return F.lit(None).cast("binary")

        @F.arrow_udf("binary")
        def encode_vectors(vectors: pa.Array) -> pa.Array:
            components = vectors.flatten().to_numpy()
            is_valid = vectors.is_valid()
            _check_overflow(
                np.abs(components).max(initial=0), parts * subvector_dim, self.scale
            )
            points = _to_fixed_point(components, self.scale).reshape(
                -1, parts, subvector_dim
            )
            codes = np.zeros((len(points), parts), np.uint8)
            for start, part in product(
                range(0, len(points), _ROWS_AT_ONCE), range(parts)
            ):
                block = slice(start, start + _ROWS_AT_ONCE), part
                codes[block] = distance_bounds.find_nearest_entries(
                    points[block], self.entries[part]
                )
            lengths = is_valid.to_numpy(zero_copy_only=False) * parts
            return pc.if_else(
                is_valid,
                Ragged(codes.ravel(), lengths_to_offsets(lengths)).to_bytes(),
                None,
            )

        vector = vector.cast("array<double>")
        return encode_vectors(
            F.when(
                _is_finite(vector) & (F.size(vector) == parts * subvector_dim), vector
            )
        )

    def decode(self, code: Column) -> Column:
        """Reconstruct the approximate vector from a code, or return null for a null code."""
        parts, _, subvector_dim = self.entries.shape

        @F.arrow_udf("array<double>")
        def reconstruct_vectors(codes: pa.Array) -> pa.Array:
            indexes, offsets = Ragged.from_bytes(codes)
            values = (
                self.entries[np.arange(len(indexes)) % parts, indexes].ravel()
                / self.scale
            )
            return pa.ListArray.from_arrays(
                (offsets * subvector_dim).astype(np.int32), values, mask=codes.is_null()
            )

        return reconstruct_vectors(code)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the codebooks to a new Parquet table, with one row per codebook."""
        rows = [
            (part, codebook.tolist(), self.scale)
            for part, codebook in enumerate(self.entries)
        ]
        spark.createDataFrame(
            rows, "part int, entries array<array<bigint>>, scale bigint"
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Codebooks":
        rows = sorted(spark.read.parquet(path).collect())
        entries = np.array([row.entries for row in rows], np.int64)
        return cls(
            entries if entries.size else entries.reshape(len(rows), 0, 0), rows[0].scale
        )


def compress(
    embeddings: DataFrame,
    settings: QuantizationSettings = QuantizationSettings(),
    carry: Sequence[str] = (),
) -> tuple[DataFrame, Codebooks]:
    """Train on every ``embedding`` and return checkpointed ``vec_id``, ``code`` and ``error`` rows and the codebooks.

    A code has one byte per subvector, and the error is the squared reconstruction error of the fixed-point vector.
    Columns named in ``carry`` are passed through, and all others are ignored. Codebooks are seeded from the vectors
    with the smallest ids, or from all vectors if there are too few; null ids sort last, and ties are ordered by vector.
    Each iteration assigns every subvector to its nearest centroid, choosing the lower index on a tie, and updates the
    centroid of each non-empty cluster to the floor of the cluster mean.

    Rows whose vector is null or has a null or non-finite component are dropped. The dimension is inferred as the most
    common length divisible by the number of subvectors; a vector that is empty or has another length gets a null code
    and error. Rows are not deduplicated, and empty input returns no rows. Components so large that an error could
    overflow 64 bits raise ``ValueError``.
    """
    vector = F.col("embedding").cast("array<double>")
    passthrough = F.struct(*map(column_named, dict.fromkeys(["vec_id", *carry]))).alias(
        "own"
    )
    finite_df = embeddings.filter(_is_finite(vector)).select(
        passthrough, vector.alias("vector")
    )
    profile_df = _profile_vectors(finite_df, settings)
    dimension = _infer_dimension(profile_df, settings)
    has_valid_dim = (F.size("vector") == dimension) & F.lit(dimension > 0)

    candidates_df = finite_df.filter(
        has_valid_dim
        & _may_start(profile_df.filter(F.col("length") == dimension), settings)
    )
    seeds = (
        candidates_df.orderBy(F.asc_nulls_last("own.vec_id"), "vector")
        .select("vector")
        .take(settings.entries)
    )
    shape = len(seeds), settings.parts, dimension // settings.parts
    entries = (
        _to_fixed_point(np.array([row.vector for row in seeds]), settings.scale)
        .reshape(shape)
        .swapaxes(0, 1)
    )
    schema = StructType([finite_df.schema["own"], *StructType.fromDDL(_STATE_COLUMNS)])
    max_bounds = min(settings.max_bounds, len(seeds))
    checkpoint = IterationCheckpoint()
    n_bounds = min(settings.bounds, max_bounds)
    assigned_df = finite_df.filter(has_valid_dim).mapInArrow(
        partial(_assign_initial, entries, n_bounds, settings.scale), schema
    )
    for _ in range(settings.rounds if seeds else 0):
        state_df = checkpoint.advance(assigned_df)
        previous_entries, (entries, checked_counts) = entries, _update_centroids(
            state_df, entries, n_bounds
        )
        n_bounds = distance_bounds.adapt_bound_count(
            checked_counts, settings.min_bounds, max_bounds
        )
        assigned_df = state_df.mapInArrow(
            partial(_reassign, previous_entries, entries, n_bounds), schema
        )

    invalid_dim_df = finite_df.filter(~has_valid_dim).select("own")
    encoded_df = checkpoint.advance(
        assigned_df.select("own", "code", "error").unionByName(
            invalid_dim_df, allowMissingColumns=True
        )
    )
    passthrough_names = [
        name
        for name in finite_df.schema["own"].dataType.names
        if name.lower() not in ("code", "error")
    ]
    passthrough_cols = [F.col("own")[name].alias(name) for name in passthrough_names]
    return encoded_df.select(*passthrough_cols, "code", "error"), Codebooks(
        entries, settings.scale
    )


def _is_finite(vector: Column) -> Column:
    return F.forall(vector, lambda component: F.abs(component) < float("inf"))


def _profile_vectors(kept: DataFrame, settings: QuantizationSettings) -> DataFrame:
    """Aggregate ``rows``, ``largest`` magnitude and ``first_id`` per id bucket and ``length`` divisible by ``parts``."""
    length = F.size("vector")
    max_abs = F.greatest(F.array_max("vector"), -F.array_min("vector"))
    bucket = F.pmod(F.xxhash64("own.vec_id"), F.lit(_ID_BUCKETS)).alias("bucket")
    by_bucket = kept.filter((length > 0) & (length % settings.parts == 0)).groupBy(
        length.alias("length"), bucket
    )
    aggregates = (
        F.count("*").alias("rows"),
        F.max(max_abs).alias("largest"),
        F.min("own.vec_id").alias("first_id"),
    )
    return materialize(by_bucket.agg(*aggregates))


def _infer_dimension(census: DataFrame, settings: QuantizationSettings) -> int:
    """Return the most common vector length, choosing the smaller on a tie, or 0 if there is none."""
    length_stats = census.groupBy("length").agg(
        F.sum("rows").alias("rows"), F.max("largest").alias("largest")
    )
    most_common = length_stats.orderBy(F.desc("rows"), "length").first()
    if most_common:
        _check_overflow(most_common.largest, most_common.length, settings.scale)
    return most_common.length if most_common else 0


def _may_start(census: DataFrame, settings: QuantizationSettings) -> Column:
    """Build a Parquet pushdown predicate for seed candidates: the vectors with the smallest ids, and few others.

    Without it, every scan task would send a full codebook's worth of its own lowest-id vectors to the driver.
    """
    min_ids = (
        census.select("first_id").dropna().orderBy("first_id").take(settings.entries)
    )
    return (
        F.col("own.vec_id") <= min_ids[-1].first_id
        if len(min_ids) == settings.entries
        else F.lit(True)
    )


def _check_overflow(max_abs: float, dimension: int, scale: int) -> None:
    if max_abs >= (limit := ((2**61 / dimension) ** 0.5 - 2) / scale):
        raise ValueError(
            f"A component of size {max_abs:g} is beyond {limit:g}; choose a smaller scale."
        )


def _update_centroids(
    state_df: DataFrame, entries: np.ndarray, b: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the new centroids (floored cluster means) and a histogram of centroids checked per subvector."""
    partial_sums = state_df.select("points", "code", "checked").mapInArrow(
        partial(_accumulate_totals, entries.shape, b), "cell bigint, total bigint"
    )
    cell_totals = (
        partial_sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    )
    totals, (sums, cluster_sizes, checked_counts) = _allocate_totals(entries.shape, b)
    totals[cell_totals["cell"].to_numpy()] = cell_totals["total"].to_numpy()
    return (
        np.where(cluster_sizes > 0, sums // np.maximum(cluster_sizes, 1), entries),
        checked_counts,
    )


def _allocate_totals(
    shape: tuple[int, int, int], b: int
) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
    """Return a flat zeroed buffer and its views: cluster sums, cluster sizes and the histogram of centroids checked."""
    parts, n_centroids, subvector_dim = shape
    totals = np.zeros(parts * n_centroids * (subvector_dim + 1) + b + 1, np.int64)
    sums, cluster_sizes, checked_counts = np.split(
        totals, [parts * n_centroids * subvector_dim, -(b + 1)]
    )
    return totals, (
        sums.reshape(shape),
        cluster_sizes.reshape(parts, n_centroids, 1),
        checked_counts,
    )


def _accumulate_totals(
    shape: tuple[int, int, int], b: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals, (sums, cluster_sizes, checked_counts) = _allocate_totals(shape, b)
    for batch in split_batches_by_size(batches, "points"):
        assignments = (
            np.arange(shape[0]),
            _unpack_parts(batch["code"], np.uint8, shape[0])[:, :, 0],
        )
        np.add.at(
            sums,
            assignments,
            _unpack_parts(batch["points"], np.int32, shape[0]).astype(np.int64),
        )
        np.add.at(cluster_sizes, assignments, 1)
        checked_counts += np.bincount(
            Ragged.from_bytes(batch["checked"]).values, minlength=b + 1
        )
    cells = np.flatnonzero(totals)
    yield pa.record_batch({"cell": cells, "total": totals[cells]})


def _assign_initial(
    entries: np.ndarray, b: int, scale: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _slice_batches(batches):
        points = _to_fixed_point(batch["vector"].flatten().to_numpy(), scale).reshape(
            len(batch), len(entries), -1
        )
        part_bounds = [
            distance_bounds.search(points[:, part], codebook, b)
            for part, codebook in enumerate(entries)
        ]
        yield _build_state_batch(batch["own"], points, entries, part_bounds)


def _reassign(
    before: np.ndarray, entries: np.ndarray, b: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _slice_batches(batches):
        points = _unpack_parts(batch["points"], np.int32, len(entries)).astype(np.int64)
        state = [
            _unpack_parts(batch[name], dtype, len(entries))
            for name, dtype in _STATE_TYPES.items()
        ]
        part_bounds = [
            distance_bounds.update(
                points[:, part],
                DistanceBounds(*(field[:, part] for field in state)),
                *codebooks,
                b,
            )
            for part, codebooks in enumerate(zip(before, entries))
        ]
        yield _build_state_batch(batch["own"], points, entries, part_bounds)


def _build_state_batch(
    own: pa.Array, points: np.ndarray, entries: np.ndarray, found: list[DistanceBounds]
) -> pa.RecordBatch:
    bounds = DistanceBounds(*(np.stack(field, axis=1) for field in zip(*found)))
    codes = bounds.entries[:, :, 0]
    errors = distance_bounds.squared_distances(
        points, entries[np.arange(len(entries)), codes]
    ).sum(axis=1)
    packed_bounds = {
        name: _pack_rows(getattr(bounds, name), dtype)
        for name, dtype in _STATE_TYPES.items()
    }
    points = _pack_rows(points, np.int32)
    codes = _pack_rows(codes, np.uint8)
    return pa.record_batch(
        {"own": own, "points": points, **packed_bounds, "code": codes, "error": errors}
    )


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, _ROWS_AT_ONCE)
        for batch in batches
        for start in range(0, len(batch), _ROWS_AT_ONCE)
    )


def _to_fixed_point(components: np.ndarray, scale: int) -> np.ndarray:
    return np.floor(components * scale).astype(np.int64)


def _unpack_parts(column: pa.Array, kind: type, parts: int) -> np.ndarray:
    return Ragged.from_bytes(column, kind).values.reshape(len(column), parts, -1)


def _pack_rows(rows: np.ndarray, kind: type) -> pa.Array:
    return Ragged(
        rows.astype(kind).ravel(), np.arange(len(rows) + 1) * rows[0].size
    ).to_bytes()
