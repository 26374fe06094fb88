"""Tests that pivot search returns exactly the same results as brute-force search."""

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import lit

from floorpulse.llm import pivot_search, queries
from floorpulse.sources.tables import table_path

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def collect_search_results(spark, rows, k, **options):
    embeddings_df = spark.createDataFrame(rows, EMBEDDING_SCHEMA).withColumn(
        "score", lit("clash")
    )
    vectors_df = pivot_search.quantize_embeddings(embeddings_df, scale=1)
    results_df = pivot_search.search(
        pivot_search.build_index(vectors_df), vectors_df, k, **options
    )
    return sorted(map(tuple, results_df.collect()))


@pytest.mark.parametrize("dimensions, spread", [(2, 3), (3, 10**8), (20, 50)])
def test_search_matches_brute_force_with_multiple_blocks_and_ties(
    spark, dimensions, spread
):
    vectors = np.random.default_rng(1).integers(-spread, spread, (400, dimensions))
    expected = []
    for query_id, scores in enumerate((vectors @ vectors.T).tolist()):
        top_k_ids = sorted(
            set(range(400)) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:5]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k_ids, 1)
        ]
    rows = list(enumerate(vectors.astype(float).tolist()))
    assert collect_search_results(spark, rows, 5, block_rows=200) == expected


def test_bounds_prune_most_candidates_in_low_dimensions():
    vectors = np.random.default_rng(2).integers(-1000, 1000, (5000, 3))
    distances = pivot_search.pivot_distances(vectors, vectors[-32:])
    squared_norms = np.square(vectors).sum(axis=1)
    candidates = pivot_search.PivotArrays(
        np.arange(5000), vectors, squared_norms, distances
    )
    query = pivot_search.PivotArrays(0, vectors[0], squared_norms[0], distances[:, 0])
    _, scores, n_scored = pivot_search.search_top_k(query, candidates, 5)
    assert scores.tolist() == sorted(vectors[1:] @ vectors[0], reverse=True)[:5]
    assert n_scored < 500


def test_search_handles_edge_case_vectors(spark):
    invalid_vectors = [None, [None, 1.0], [float("nan")], [float("-inf")], [1e300]]
    rows = [(1, [2.9, -0.5]), (2, [3.0]), (2, [3.0]), (3, []), (None, [9.0])]
    assert collect_search_results(
        spark, rows + list(enumerate(invalid_vectors, 10)), 3
    ) == [
        *[(1, 1, 2, 6), (1, 2, 2, 6), (1, 3, 3, 0)],
        *[(2, 1, 1, 6), (2, 2, 3, 0)],
        *[(3, 1, 1, 0), (3, 2, 2, 0), (3, 3, 2, 0)],
    ]
    assert (
        collect_search_results(spark, [(1, [0.0])], 5)
        == collect_search_results(spark, [], 5)
        == []
    )


def test_sample_results_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(table_path(sample_dir, "embeddings")).create_view(
            "embeddings"
        )
        expected = conn.sql(queries.NEAREST_EMBEDDINGS_SQL).fetchall()
    actual = queries.nearest_embeddings(spark, sample_dir).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)
