import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from deedstat.llm import queries, queries_sql, threshold_search
from deedstat.llm.threshold_search import SortedLists, quantise, top_k_inner_products
from tests.llm.corpus import CONFLICTING_COLUMNS, assert_matches_corpus_sql


def table(spark, rows):
    extra_columns = [f"'extra' AS {name}" for name in CONFLICTING_COLUMNS]
    return spark.createDataFrame(rows, "vec_id LONG, vector ARRAY<LONG>").selectExpr(
        "*", *extra_columns
    )


def brute_force_top_k(rows, k, exclude_self):
    valid_rows = [row for row in rows if None not in row and None not in row[1]]
    for query_id, query in dict(sorted(valid_rows, reverse=True)).items():
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in valid_rows
            if vec_id != query_id or not exclude_self
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def test_search_terminates_early_with_exact_results():
    rng = np.random.default_rng(0)
    vectors, query_vectors = (
        np.floor(rng.normal(0, 100, (num_rows, 3))) for num_rows in (20_000, 50)
    )
    index = SortedLists(vectors)
    ranking_keys = index.top_k(query_vectors, 5, np.zeros((len(query_vectors), 2), int))
    expected = np.sort(
        query_vectors @ vectors.T * len(vectors) + np.arange(len(vectors))[::-1]
    )[:, -5:]
    assert (np.sort(ranking_keys) == expected).all()
    assert index.scored < len(vectors) * len(query_vectors) / 5


@pytest.mark.parametrize("k, skip_own", [(4, True), (500, False)])
def test_edge_case_vectors_and_ties_match_brute_force_across_blocks(
    spark, monkeypatch, k, skip_own
):
    monkeypatch.setattr(threshold_search, "BLOCK_BYTES", 6000)
    rows = list(enumerate(np.random.default_rng(1).integers(-2, 3, (150, 3)).tolist()))
    rows += [(vec_id, [2, 2, -2]) for vec_id in range(200, 280)]
    rows += [(300, None), (301, [1, None, 1]), (None, [9, 9, 9]), (302, []), (303, [1])]
    rows += [(304, [5, 1, 1]), (304, [5, 1, 1]), (304, [1, 5, 1]), (-4, [0] * 5)]
    rows += [(305, [2**30 + 1, 1, 0]), (306, [2**30 + 1, 2, 0])]
    vectors_df = table(spark, rows)
    actual = top_k_inner_products(
        vectors_df, vectors_df, k, skip_own=skip_own
    ).collect()
    assert sorted(actual) == sorted(brute_force_top_k(rows, k, skip_own))


def test_quantise_floors_values_and_maps_non_finite_to_null(spark):
    rows = [([0.5, -0.001, 0.999, math.nan, math.inf, -math.inf, None],)]
    result_df = spark.createDataFrame(rows, "v ARRAY<FLOAT>").select(
        quantise(F.col("v"), 64)
    )
    assert result_df.first()[0] == [32, -1, 63, None, None, None, None]


def test_returns_no_rows_for_empty_input_or_self_match(spark):
    empty_df = table(spark, [])
    single_row_df = table(spark, [(1, [1])])
    for query_df, candidate_df in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert top_k_inner_products(query_df, candidate_df, 3).collect() == []


def test_corpus_search_matches_sql(spark, register):
    actual = queries.nearest_embeddings(spark, register).toArrow()
    assert_matches_corpus_sql(actual, queries_sql.NEAREST_EMBEDDINGS, register)
