"""Tests that exact top-k search matches brute force and that its bounds prune the search space."""

import math

import numpy as np
import pyarrow as pa
import pytest

from patronlens.llm import queries, vector_search
from patronlens.llm.vector_search import (
    BLOCK_QUERIES,
    SHARD_VECTORS,
    build_index,
    quantize,
    search_top_k,
)
from tests.support import assert_matches_sql, collect_rows, settings

RNG = np.random.default_rng(9)


def create_vector_df(spark, rows, column: str = "vector", element_type=pa.int64()):
    ids = pa.array([row[0] for row in rows], pa.int64())
    vectors = pa.array([row[1] for row in rows], pa.list_(element_type))
    return spark.createDataFrame(
        pa.table({"vec_id": ids, column: vectors, "pivot": ids, "score": ids})
    ).coalesce(2)


def brute_force_knn(
    vectors: list[tuple], query_rows: list[tuple], k: int
) -> list[tuple]:
    neighbors = []
    for query_id, query in query_rows:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        neighbors += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1)
        ]
    return sorted(neighbors)


def generate_clustered_vectors(n: int) -> list[list[int]]:
    points = RNG.normal(size=(6, 4))[RNG.integers(6, size=n)] + 0.1 * RNG.normal(
        size=(n, 4)
    )
    return (
        np.floor(100 * points / np.linalg.norm(points, axis=1, keepdims=True))
        .astype(int)
        .tolist()
    )


@pytest.mark.parametrize(
    "vectors",
    [
        generate_clustered_vectors(1200) + [[50, -50, 50, -50]] * 600,
        [
            *RNG.integers(-3, 4, size=(300, 3)).tolist(),
            [],
            [2**30, 1],
            [2**30, 2],
            [0, 0, 0, 0, 7],
        ],
        [[1, 2], [-3, 1], [1, 2]],
    ],
    ids=["clusters and a hot vector", "ties, lengths and huge norms", "fewer than k"],
)
def test_results_match_brute_force(spark, vectors, monkeypatch):
    monkeypatch.setattr(vector_search, "_ANNULUS_VECTORS", 8)
    rows = list(zip(RNG.permutation(len(vectors)).tolist(), vectors))
    query_rows = list(dict(rows[::29] + rows[-4:]).items())
    with settings(spark, {SHARD_VECTORS.key: 150, BLOCK_QUERIES.key: 20}):
        result_df = search_top_k(
            build_index(create_vector_df(spark, rows), n_pivots=8, sample_size=200),
            create_vector_df(spark, query_rows),
        )
        assert sorted(collect_rows(result_df)) == brute_force_knn(rows, query_rows, 10)


def test_search_prunes_most_rings_for_clustered_vectors(spark, monkeypatch):
    visit_counts = []
    original_search_rings = vector_search._search_rings

    def search_rings_spy(index, visits_df, *args):
        visit_counts.append(visits_df.count())
        return original_search_rings(index, visits_df, *args)

    monkeypatch.setattr(vector_search, "_search_rings", search_rings_spy)
    rows = list(enumerate(generate_clustered_vectors(3000)))
    with settings(spark, {SHARD_VECTORS.key: 50}):
        index = build_index(create_vector_df(spark, rows), n_pivots=12)
        assert sorted(
            collect_rows(search_top_k(index, create_vector_df(spark, rows[:20])))
        ) == brute_force_knn(rows, rows[:20], 10)
    assert len(index.rings) > 50 and sum(visit_counts) < 0.25 * 20 * len(index.rings)


def test_shard_search_terminates_early(monkeypatch):
    angles = RNG.uniform(0, math.pi, 20_000)
    vectors = np.rint(1e6 * np.column_stack([np.cos(angles), np.sin(angles)])).astype(
        np.int64
    )
    distances = np.linalg.norm(vectors - [1e6, 0], axis=1)
    shard = pa.table(
        {"vec_id": np.arange(20_000), "vector": vectors.tolist(), "distance": distances}
    )
    query_block = (
        shard[:5]
        .rename_columns({"vec_id": "query_id"})
        .append_column("floor", pa.array([-(2**62)] * 5))
    )
    comparison_counts = []
    original_inner_products = vector_search._inner_products

    def inner_products_spy(query_vectors, annulus, upper_bound):
        comparison_counts.append(len(query_vectors) * len(annulus))
        return original_inner_products(query_vectors, annulus, upper_bound)

    monkeypatch.setattr(vector_search, "_inner_products", inner_products_spy)
    actual = collect_rows(vector_search._search_shard(shard, query_block, 2, 10, True))
    rows = list(enumerate(vectors.tolist()))
    assert sorted(actual) == sorted(
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_knn(rows, rows[:5], 10)
    )
    assert sum(comparison_counts) < 0.02 * 5 * 20_000


def test_quantize_drops_invalid_embeddings(spark):
    rows = [
        (1, [0.5, -0.0001]),
        (1, [0.75, 0.0]),
        (2, None),
        (3, [None, 1.0]),
        (4, [math.nan]),
        (5, [math.inf]),
    ]
    rows += [(6, [3e38]), (None, [1.0]), (7, [])]
    assert sorted(
        collect_rows(quantize(create_vector_df(spark, rows, "embedding", pa.float32())))
    ) == [(1, [512, -1]), (7, [])]


def test_empty_index_returns_no_rows(spark):
    assert (
        search_top_k(
            build_index(create_vector_df(spark, [])),
            create_vector_df(spark, [(1, [1, 2])]),
        ).count()
        == 0
    )


def test_nearest_vectors_match_reference_sql(spark, medium_data):
    assert_matches_sql(
        queries.nearest_vectors(spark, medium_data),
        medium_data,
        queries.NEAREST_VECTORS_SQL,
    )
