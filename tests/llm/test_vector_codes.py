import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from deedstat.llm import grid_cells, queries
from deedstat.llm.grid_cells import CellCache
from deedstat.llm.queries_sql import VECTOR_CODES
from deedstat.llm.vector_codes import Codebooks, fit_codebooks
from tests.llm.corpus import CONFLICTING_COLUMNS, assert_matches_corpus_sql


def pairwise_squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def brute_force_quantization(
    vectors, num_subspaces=4, codebook_size=256, num_iterations=4, dtype=np.int64
):
    """Return the product quantization codebooks, codes and errors. Vectors must be sorted by ID."""
    codebooks, codes, errors = [], [], 0
    for points in np.split(np.array(vectors, dtype), num_subspaces, axis=1):
        centroids = points[:codebook_size].copy()
        for _ in range(num_iterations):
            assignments = pairwise_squared_distances(points, centroids).argmin(axis=1)
            for index in set(assignments):
                cluster_points = points[assignments == index]
                centroids[index] = cluster_points.sum(axis=0) // len(cluster_points)
        distances = pairwise_squared_distances(points, centroids)
        codebooks.append(centroids)
        codes.append(distances.argmin(axis=1).tolist())
        errors += distances.min(axis=1)
    return np.array(codebooks), list(map(bytes, zip(*codes))), errors.tolist()


def table(spark, rows):
    extra_columns = [
        f"'extra' AS {name}" for name in [*CONFLICTING_COLUMNS, "code", "found"]
    ]
    df = spark.createDataFrame(rows, "vec_id LONG, vector ARRAY<LONG>")
    return df.repartition(3).selectExpr("*", *extra_columns)


def assert_query_matches(spark, data_dir):
    rows = sorted(queries.read_corpus(spark, data_dir, "embeddings").collect())
    rows = [r for r in rows if r.embedding and all(x is not None for x in r.embedding)]
    rows = [row for row in rows if all(map(math.isfinite, row.embedding))]
    codebooks, codes, errors = brute_force_quantization(
        [[math.floor(1024 * x) for x in r[1]] for r in rows]
    )
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    error_by_label = Counter()
    for row, error in zip(rows, errors):
        error_by_label[row.label] += error
    expected = [
        (row.vec_id, code.hex(), error, error_by_label[row.label], digest)
        for row, code, error in zip(rows, codes, errors)
    ]
    assert sorted(queries.vector_codes(spark, data_dir).collect()) == expected


@pytest.mark.parametrize("width", [1, 3, 32, 1000])
@pytest.mark.parametrize(
    ("dimensions", "spread"), [(1, 4), (2, 6), (16, 400), (3, 10**8)]
)
def test_cell_cache_matches_brute_force_including_ties(
    monkeypatch, dimensions, spread, width
):
    monkeypatch.setattr(grid_cells, "MAX_CELLS", 300)
    rng = np.random.default_rng(0)
    points, centroids = (
        rng.integers(-spread, spread, (n, dimensions)) for n in (1000, 50)
    )
    indexes, distances = CellCache(centroids, width).nearest(points)
    assert (
        indexes == pairwise_squared_distances(points, centroids).argmin(axis=1)
    ).all()
    assert (
        distances == pairwise_squared_distances(points, centroids).min(axis=1)
    ).all()


@pytest.mark.parametrize("offset", [0, -(2**40), 2**61])
@pytest.mark.parametrize(("dimensions", "width"), [(1, 8), (2, 1), (4, 5), (16, 32)])
def test_cell_cache_prunes_dominated_centroids_at_any_offset(dimensions, width, offset):
    rng = np.random.default_rng(3)
    points, centroids = (
        rng.integers(-6 * width, 6 * width, (n, dimensions)) for n in (300, 40)
    )
    low = (points // width * width)[:, None] - centroids
    high = low + width - 1
    min_distances = (np.clip(0, low, high) ** 2).sum(axis=2)
    max_distances = np.maximum(low**2, high**2).sum(axis=2)

    shift = offset // width * width
    cache = CellCache(centroids + shift, width)
    assert (
        cache.nearest(points + shift)[0]
        == pairwise_squared_distances(points, centroids).argmin(axis=1)
    ).all()
    assert (
        cache.distances
        == (min_distances <= max_distances.min(axis=1, keepdims=True)).sum()
    )


def test_cell_cache_builds_each_cell_once_and_prunes_most_centroids():
    rng = np.random.default_rng(0)
    cache = CellCache(rng.integers(0, 512, (256, 2)), 16)
    cache.nearest(rng.integers(0, 512, (20_000, 2)))
    assert cache.cells_built <= 32 * 32 and cache.distances < 20_000 * 256 / 50


def test_reloaded_codebooks_encode_and_decode_edge_case_rows(spark, tmp_path):
    rng = np.random.default_rng(1)
    valid_rows = sorted(
        (n // 2 - 5, rng.integers(-4, 4, 4).tolist()) for n in range(60)
    )
    valid_rows += [valid_rows[-1], (None, [-9, 0, 0, 9])]
    invalid_rows = [
        (-99, None),
        (-98, [1, None, 3, 4]),
        (-97, []),
        (-96, [1, 2, 3]),
        (-95, [1, 2]),
    ]
    df = table(spark, invalid_rows + valid_rows)
    fit_codebooks(df, parts=2, size=7, rounds=3).save(spark, tmp_path)
    codebooks = Codebooks.load(spark, tmp_path)
    centroids, codes, errors = brute_force_quantization(
        [vector for _, vector in valid_rows], 2, 7, 3
    )
    assert (codebooks.entries == centroids).all()

    encoded_rows = (
        codebooks.encode(df)
        .withColumn("back", codebooks.decode(F.col("code")))
        .collect()
    )
    expected = [
        (vec_id, *result) for (vec_id, _), *result in zip(valid_rows, codes, errors)
    ]
    expected += [(vec_id, None, None) for vec_id, _ in invalid_rows]
    assert Counter(
        (row.vec_id, row.code, row.error) for row in encoded_rows
    ) == Counter(expected)
    for row in encoded_rows:
        assert row.error == (
            row.back and sum((x - y) ** 2 for x, y in zip(row.vector, row.back))
        )


def test_quantization_is_exact_near_int64_limits(spark):
    vectors = [[2**63 - 1], [-(2**63)], [2**63 - 4], [2**63 - 2], [-(2**62)]]
    df = table(spark, list(enumerate(vectors)))
    codebooks = fit_codebooks(df, parts=1, size=2, rounds=1)
    assert (
        codebooks.entries == brute_force_quantization(vectors, 1, 2, 1, object)[0]
    ).all()
    errors = [row.error for row in codebooks.encode(df).orderBy("vec_id").collect()]
    assert errors == [4, None, 1, 1, None]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, [])]])
def test_encode_returns_nulls_without_valid_vectors(spark, rows):
    encoded_df = fit_codebooks(table(spark, rows)).encode(table(spark, rows))
    assert [(row.code, row.error) for row in encoded_df.collect()] == [
        (None, None)
    ] * len(rows)


def test_vector_codes_match_reference_sql(spark, register):
    codes = queries.vector_codes(spark, register).toArrow()
    assert_matches_corpus_sql(codes, VECTOR_CODES, register)


def test_drops_non_finite_vectors_and_aggregates_null_labels(spark, tmp_path):
    rng = np.random.default_rng(2)
    rows = [(n, rng.normal(0, 0.1, 8).tolist(), n % 3 or None) for n in range(300)]
    rows += [
        (-1 - n, [invalid] + [0.0] * 7, 1)
        for n, invalid in enumerate([None, math.nan, -math.inf])
    ]
    schema = "vec_id LONG, embedding ARRAY<FLOAT>, label INT"
    embeddings_df = spark.createDataFrame([*rows, (-9, None, 1)], schema)
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert_query_matches(spark, str(tmp_path))
