"""Exact top-k inner-product search using the threshold algorithm (Fagin, Lotem and Naor 2003).

Candidates and queries are partitioned into blocks of bounded size. Each task sorts a candidate
block along every dimension and scans the sorted lists from the end that maximizes the query's
score, scoring each candidate when it first appears. The values at the current depth give an upper
bound on the scores of all unseen candidates, so a query terminates once that bound cannot beat or
tie its k-th result. The top k results of each block are then merged.

Queries in a block are processed in batches, so scoring becomes matrix multiplication. Early
termination is effective for low-dimensional or skewed vectors; with dense, high-dimensional vectors
nearly every candidate is scored. The result is exact either way.
"""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from deedstat.llm.arrays import flat
from deedstat.llm.frames import column, numbered

BLOCK_BYTES = 16 * 2**20
QUERIES_AT_ONCE = 64


def quantise(vector: Column, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``; null and non-finite components become null."""

    def quantise_component(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < math.inf, F.floor(value * scale))

    return F.transform(vector, quantise_component)


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    skip_own: bool = True,
) -> DataFrame:
    """Return up to ``k`` candidates with the highest integer inner product for each query.

    Both inputs need an integer id and an integer array. The output has ``query_id``, ``rank`` (from
    1), the candidate id and ``score``. Ties are broken by the smaller id. With ``skip_own``,
    candidates with the same id as the query are excluded.

    Rows with a null id, vector or component are dropped. Short or empty vectors are zero-padded.
    Duplicate candidates are kept, while queries are deduplicated by id, keeping the smallest
    vector. Scores are clamped to the signed 64-bit range. Other columns are ignored, and empty
    input returns no rows.
    """
    if k < 1:
        raise ValueError("k must be 1 or more.")
    distinct_queries = (
        _select_valid_vectors(queries, id_col, vector_col)
        .groupBy("id")
        .agg(F.min("vector"))
    )
    query_rows = numbered(distinct_queries.toDF("id", "vector"), "row")
    candidate_rows = numbered(
        _select_valid_vectors(candidates, id_col, vector_col), "row"
    )
    query_blocks, candidate_blocks = (
        1 + t.size_bytes // BLOCK_BYTES for t in (query_rows, candidate_rows)
    )
    cores = queries.sparkSession.sparkContext.defaultParallelism
    counts = {
        "queries": query_blocks,
        "candidates": max(candidate_blocks, cores // query_blocks),
    }
    query_tiles = _replicate_to_tiles(query_rows.frame, "queries", "candidates", counts)
    candidate_tiles = _replicate_to_tiles(
        candidate_rows.frame, "candidates", "queries", counts
    )

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_tile(query_block, candidate_block.sort_by("id"), k, skip_own)

    schema = "query_id LONG, id LONG, score LONG"
    tile_results = query_tiles.cogroup(candidate_tiles).applyInArrow(search, schema)
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    top_results = tile_results.withColumn("rank", rank).filter(F.col("rank") <= k)
    return top_results.select("query_id", "rank", F.col("id").alias(id_col), "score")


class SortedLists:
    """A candidate matrix with a sorted index for each dimension."""

    def __init__(self, candidates: np.ndarray):
        self.candidates = candidates
        self.ascending = np.argsort(candidates, axis=0)
        self.scored = 0

    def top_k(self, queries: np.ndarray, k: int, skip_ranges: np.ndarray) -> np.ndarray:
        """Return the ``k`` largest ranking keys for each query, padded with -inf.

        A ranking key is ``score * n + (n - 1 - row)`` for ``n`` candidates, so keys never tie.
        ``skip_ranges`` holds a half-open range of candidate rows to exclude for each query.
        """
        count, dimensions = self.candidates.shape
        top_keys = np.full((len(queries), k), -np.inf, queries.dtype)
        active = np.arange(len(queries))
        unseen = np.ones(count, bool)
        depth = 0
        while len(active) and unseen.any():
            weights = queries[active]
            next_depth = min(count, 2 * depth + k)
            low = self.ascending[depth:next_depth]
            high = self.ascending[::-1][depth:next_depth]
            visited = np.zeros(count, bool)
            visited[low[:, (weights < 0).any(axis=0)]] = True
            visited[high[:, (weights >= 0).any(axis=0)]] = True
            new_rows = np.flatnonzero(visited & unseen)
            unseen[new_rows], depth = False, next_depth

            rank_keys = weights @ self.candidates[new_rows].T * count + (
                count - 1 - new_rows
            )
            rank_keys[
                (new_rows >= skip_ranges[active, :1])
                & (new_rows < skip_ranges[active, 1:])
            ] = -np.inf
            top_keys[active] = np.partition(
                np.hstack([top_keys[active], rank_keys]), -k, axis=1
            )[:, -k:]
            self.scored += rank_keys.size

            lower_bounds, upper_bounds = self.candidates[
                [low[-1], high[-1]], np.arange(dimensions)
            ]
            threshold = (
                np.maximum(weights, 0) @ upper_bounds
                + np.minimum(weights, 0) @ lower_bounds
            )
            active = active[
                threshold * count + (count - 1) > top_keys[active].min(axis=1)
            ]
        return top_keys


def _select_valid_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vector = column(vector_col).cast("ARRAY<LONG>").alias("vector")
    vectors = rows.select(column(id_col).cast("long").alias("id"), vector)
    return vectors.filter("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


def _replicate_to_tiles(
    vectors: DataFrame, side: str, other_side: str, counts: Mapping[str, int]
) -> GroupedData:
    """Hash each row to a block of ``side`` and replicate it for every block of ``other_side``."""
    block_cols = {
        side: F.pmod(F.xxhash64("row"), counts[side]).cast("int"),
        other_side: F.explode(F.sequence(F.lit(0), F.lit(counts[other_side] - 1))),
    }
    shuffle_partitions = int(
        vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # Tiles are small but compute-heavy, so set a partition count to prevent AQE from coalescing.
    num_partitions = min(4 * math.prod(counts.values()), shuffle_partitions)
    return (
        vectors.withColumns(block_cols)
        .drop("row")
        .repartition(num_partitions, *counts)
        .groupBy(*counts)
    )


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, skip_own: bool
) -> pa.Table:
    query_ids = queries["id"].to_numpy()
    candidate_ids = candidates["id"].to_numpy()
    query_matrix, candidate_matrix = _to_exact_matrices(
        queries["vector"], candidates["vector"]
    )
    skip_ends = np.searchsorted(
        candidate_ids, query_ids, "right" if skip_own else "left"
    )
    skip_ranges = np.column_stack(
        [np.searchsorted(candidate_ids, query_ids), skip_ends]
    )
    index = SortedLists(candidate_matrix)
    rank_keys = np.empty((len(queries), k), query_matrix.dtype)
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        batch = slice(start, start + QUERIES_AT_ONCE)
        rank_keys[batch] = index.top_k(query_matrix[batch], k, skip_ranges[batch])
    query_indices, result_indices = np.nonzero(rank_keys > -np.inf)
    valid_keys = rank_keys[query_indices, result_indices]
    count = len(candidate_ids)
    scores = np.clip(valid_keys // count, -(2**63), 2**63 - 1).astype(np.int64)
    rows = count - 1 - (valid_keys % count).astype(np.int64)
    return pa.table(
        {
            "query_id": query_ids[query_indices],
            "id": candidate_ids[rows],
            "score": scores,
        }
    )


def _to_exact_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Build equal-width matrices, using floats if ranking keys stay exact, else Python integers."""
    sizes = [pc.list_value_length(vectors).to_numpy() for vectors in columns]
    width = int(max(lengths.max(initial=1) for lengths in sizes))
    matrices = [np.zeros((len(lengths), width), np.int64) for lengths in sizes]
    for matrix, lengths, vectors in zip(matrices, sizes, columns):
        matrix[np.arange(width) < lengths[:, None]] = flat(vectors)
    max_magnitudes = (
        np.abs(matrix.astype(float)).max(initial=1) for matrix in matrices
    )
    max_rank_key = (width * math.prod(max_magnitudes) + 1) * len(matrices[-1])
    return [
        matrix.astype(float if max_rank_key < 2**52 else object) for matrix in matrices
    ]
