import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallymill.llm import distance_bounds, jobs, vector_codes
from tallymill.llm.vector_codes import Codebooks, QuantizationSettings, compress
from tests.llm.support import sort_nulls_first
from tests.support import get_query_plan, read_rows, collect_sorted

COLUMNS = "vec_id bigint, embedding array<double>, label int, code string, own string"


def find_nearest_centroids(
    points: np.ndarray, codebook: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distances = ((points[:, None] - codebook) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def reference_report(rows: list[tuple], n_centroids: int = 256) -> list[tuple]:
    """Build the expected report with brute-force k-means, comparing every subvector with every centroid."""
    rows = [
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    vectors = np.array([[math.floor(1024 * x) for x in row[1]] for row in rows])
    components, assignments = [], []
    for points in np.split(vectors, 4, axis=1):
        codebook = points[:n_centroids].copy()
        for _ in range(4):
            cluster_ids, _ = find_nearest_centroids(points, codebook)
            for cluster_id in set(cluster_ids):
                codebook[cluster_id] = (
                    points[cluster_ids == cluster_id].sum(axis=0)
                    // (cluster_ids == cluster_id).sum()
                )
        components += codebook.ravel().tolist()
        assignments.append(find_nearest_centroids(points, codebook))
    codes, errors = (np.array(values).T.tolist() for values in zip(*assignments))
    error_by_label = Counter()
    digest = hashlib.sha256(",".join(map(str, components)).encode()).hexdigest()
    for row, error in zip(rows, errors):
        error_by_label[row[2]] += sum(error)
    results = zip(rows, map(bytes, codes), map(sum, errors))
    return sort_nulls_first(
        (row[0], code.hex(), error, error_by_label[row[2]], digest)
        for row, code, error in results
    )


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(
        [(*row, "theirs", "theirs") for row in rows], COLUMNS
    ).coalesce(3)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.integers(0, 2**32),
    st.sampled_from([2, 50, 10**8]),
    st.lists(st.integers(1, 9), min_size=2, max_size=8),
)
def test_bounds_find_nearest_centroid_with_ties_large_values_and_varying_bound_counts(
    seed, max_abs, bound_counts
):
    rng = np.random.default_rng(seed)
    points = rng.integers(-max_abs, max_abs, (40, 3))
    codebook = rng.integers(-max_abs, max_abs, (9, 3))
    points[:10] = (codebook[0] + codebook[1]) // 2 + rng.integers(-1, 2, (10, 3))
    bounds = distance_bounds.search(points, codebook, bound_counts[0])
    for bound_count in bound_counts[1:]:
        step = rng.choice([1, max_abs // 2])
        previous_codebook = codebook
        codebook = codebook + rng.integers(-step, step + 1, (9, 3)) * (
            rng.random((9, 1)) < 0.4
        )
        bounds = distance_bounds.update(
            points, bounds, previous_codebook, codebook, bound_count
        )
        assert (
            bounds.entries[:, 0].tolist()
            == find_nearest_centroids(points, codebook)[0].tolist()
        )
        distances = np.sqrt(((points[:, None] - codebook) ** 2).sum(axis=2))
        for rank in range(bound_count):
            distances[np.arange(len(points)), bounds.entries[:, rank]] = np.inf
            assert (bounds.lower[:, rank] <= distances.min(axis=1)).all()


def test_small_centroid_shifts_skip_full_search_and_reduce_bound_count():
    rng = np.random.default_rng(1)
    points = rng.integers(-500, 500, (2_000, 8))
    codebook = rng.integers(-500, 500, (256, 8))
    bounds = distance_bounds.search(points, codebook, 16)
    counts = {}
    for step in (10, 300):
        updated_bounds = distance_bounds.update(
            points,
            bounds,
            codebook,
            codebook + rng.integers(-step, step, codebook.shape),
            16,
        )
        counts[step] = np.bincount(updated_bounds.checked, minlength=17)
    assert counts[10][0] == 0 and counts[10][1] > 1_000
    assert (
        distance_bounds.adapt_bound_count(counts[10], 2, 64) < 8
        and distance_bounds.adapt_bound_count(counts[300], 2, 64) == 32
    )


def test_codes_match_reference_kmeans_with_invalid_rows_ties_and_label_skew(
    spark, tmp_path, as_at_scale
):
    rng = random.Random(1)
    rows = [
        (n, [rng.randint(-6, 6) / 2048 for _ in range(8)], rng.choice([None, 1, 1, 2]))
        for n in range(300)
    ]
    rows += [rows[3]] * 40 + [(None, rows[9][1], 3), (5, [0.5] * 8, 3), (-1, None, 1)]
    rows += [
        (-2, [0.0] * 7 + [invalid_value], 1)
        for invalid_value in (None, math.nan, math.inf, -math.inf)
    ]
    make_embeddings_df(spark, rng.sample(rows, len(rows))).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert collect_sorted(
        jobs.embedding_codes(spark, str(tmp_path), QuantizationSettings(entries=60))
    ) == reference_report(rows, 60)


def test_small_input_encodes_losslessly_and_mismatched_dimensions_get_null_codes(spark):
    vectors = [[0.25, -1.0, 0.0, 9_000.0] * 50, [0.5] * 200, [], [1.0] * 4, [1.0] * 3]
    encoded_df, codebooks = compress(
        make_embeddings_df(spark, [(n, vector, 0) for n, vector in enumerate(vectors)]),
        carry=["own"],
    )
    assert collect_sorted(
        encoded_df.withColumn("code", codebooks.decode(F.col("code")))
    ) == [
        (n, "theirs", *((vector, 0) if n < 2 else (None, None)))
        for n, vector in enumerate(vectors)
    ]


def test_empty_input_returns_no_rows_and_overflow_raises(spark):
    assert (
        compress(make_embeddings_df(spark, [(1, None, 1)]))[0].collect()
        == compress(make_embeddings_df(spark, []))[0].collect()
        == []
    )
    with pytest.raises(ValueError, match="smaller scale"):
        compress(make_embeddings_df(spark, [(1, [1e30] * 4, 1)]))


def test_centroid_initialization_pushes_down_id_filter(spark, output, monkeypatch):
    embedding_expr = "if(id % 3 = 0, NULL, array(id, -id, id % 7, 1d)) AS embedding"
    spark.range(20_000, numPartitions=8).selectExpr(
        "id * 5 - 99 AS vec_id", embedding_expr
    ).write.parquet(output)
    predicates = []
    original_may_start = vector_codes._may_start
    monkeypatch.setattr(
        vector_codes,
        "_may_start",
        lambda *args: predicates.append(original_may_start(*args)) or predicates[0],
    )
    embeddings_df = spark.read.parquet(output)
    _, codebooks = compress(embeddings_df, QuantizationSettings(rounds=0, scale=1))
    assert (
        codebooks.entries[0].ravel().tolist()
        == [n for n in range(20_000) if n % 3][:256]
    )
    candidates_df = embeddings_df.select(F.struct("vec_id").alias("own")).filter(
        predicates[0]
    )
    assert (
        "LessThanOrEqual(vec_id" in get_query_plan(candidates_df)
        and candidates_df.count() < 500
    )


def test_saved_codebooks_match_brute_force_search_on_new_vectors(spark, output):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-6, 7, (2_500, 8)) / 2048
    rows = [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    encoded_df, trained = compress(
        make_embeddings_df(spark, rows[:200]),
        QuantizationSettings(entries=20, rounds=1),
    )
    trained.save(spark, output)
    codebooks = Codebooks.load(spark, output)
    assert (codebooks.sha256(), codebooks.scale) == (trained.sha256(), trained.scale)

    subvectors = np.split(np.floor(vectors * 1024).astype(int), 4, axis=1)
    codes = np.array(
        [
            find_nearest_centroids(*pair)[0]
            for pair in zip(subvectors, codebooks.entries)
        ]
    ).T.tolist()
    invalid_rows = [
        (-1, vector, 0)
        for vector in (None, [], [1.0] * 4, [0.0] * 7 + [None], [math.nan] * 8)
    ]
    new_df = make_embeddings_df(spark, rows[:9] + invalid_rows + rows[9:]).coalesce(1)
    actual = collect_sorted(
        new_df.select("vec_id", codebooks.encode(F.col("embedding")).alias("code"))
    )
    assert actual == [(-1, None)] * len(invalid_rows) + list(
        enumerate(map(bytes, codes))
    )
    assert actual[len(invalid_rows) :][:200] == collect_sorted(
        encoded_df, "vec_id", "code"
    )
    assert (
        collect_sorted(
            make_embeddings_df(spark, invalid_rows).select(
                codebooks.encode(F.col("embedding")).alias("code")
            )
        )
        == [(None,)] * 5
    )
    with pytest.raises(Exception, match="smaller scale"):
        make_embeddings_df(spark, [(1, [1e30] * 8, 1)]).select(
            codebooks.encode(F.col("embedding"))
        ).collect()


def test_empty_codebooks_can_be_saved_and_return_null_codes(spark, output):
    compress(make_embeddings_df(spark, []))[1].save(spark, output)
    code = Codebooks.load(spark, output).encode(F.col("embedding")).alias("code")
    assert collect_sorted(
        make_embeddings_df(spark, [(1, [0.5] * 8, 1)]).select(code)
    ) == [(None,)]


def test_job_matches_reference_kmeans_on_sample_data(spark, data_dir):
    rows = [tuple(row.values()) for row in read_rows(data_dir / "sf0.1", "embeddings")]
    assert collect_sorted(
        jobs.embedding_codes(spark, str(data_dir / "sf0.1"))
    ) == reference_report(rows)
