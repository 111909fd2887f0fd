import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from finloom.llm import queries
from finloom.llm.cover_tree import CoverTree, DualTreeSearch
from finloom.llm.search import block_pairs, quantize, top_inner_products
from tests.support import assert_matches_sql, assert_rows_equal, evaluate, make_df

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>, score string, block string"


def brute_force_knn(query_rows, candidate_rows, k):
    neighbors = []
    for query_id, query in query_rows:
        scores = sorted(
            (-sum(a * b for a, b in zip(query, v)), vec_id)
            for vec_id, v in candidate_rows
            if vec_id != query_id
        )
        neighbors += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return neighbors


def generate_clustered_vectors(count, seed):
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(30, 8))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    return (
        centroids[rng.integers(30, size=count)] + rng.normal(0, 15, (count, 8))
    ).astype(np.int64)


@pytest.mark.parametrize("spread", [1, 50, 2**29])
def test_dual_tree_search_is_exact_with_ties_and_large_values(spread):
    points = np.random.default_rng(1).integers(-spread, spread + 1, (5_000, 4))
    ids = np.random.default_rng(2).permutation(len(points))
    query_tree = CoverTree.build(ids[:60], points[:60], 4)
    candidate_tree = CoverTree.build(ids, points, 8)
    neighbors = DualTreeSearch(
        query_tree, CoverTree.from_bytes(candidate_tree.to_bytes()), 5
    ).run()
    records = list(zip(ids.tolist(), points.tolist()))
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_knn(records[:60], records, 5)
    ]
    assert sorted(
        zip(query_tree.ids[neighbors[:, 0]], neighbors[:, 1], neighbors[:, 2])
    ) == sorted(expected)


def test_nodes_cover_their_points_and_most_node_pairs_are_pruned():
    points = generate_clustered_vectors(40_000, 3)
    ids = np.arange(len(points))
    query_tree = CoverTree.build(ids[:2_000], points[:2_000], 32)
    candidate_tree = CoverTree.build(ids, points)
    for start, size, radius in zip(
        candidate_tree.start, candidate_tree.size, candidate_tree.radius
    ):
        node_points = candidate_tree.points[start : start + size].astype(float)
        assert np.linalg.norm(
            node_points - node_points[0], axis=1
        ).max() == pytest.approx(radius)
    search = DualTreeSearch(query_tree, candidate_tree, 1)
    neighbors = search.run()
    assert search.products < 0.2 * 2_000 * 40_000
    for query_index, _, score in neighbors[::50]:
        assert (
            score
            == np.delete(
                points @ points[query_tree.ids[query_index]],
                query_tree.ids[query_index],
            ).max()
        )


def test_block_search_matches_brute_force_on_edge_case_rows(spark):
    valid_rows = list(
        enumerate(
            generate_clustered_vectors(150, 4).tolist()
            + [[9] * 8] * 80
            + [[0] * 8, [], [5]]
        )
    )
    valid_rows += [valid_rows[0], (7, [1] * 8)]
    invalid_rows = [(None, [1] * 8), (700, None), (707, [None] * 8), (714, [2**40] * 8)]
    vectors_df = make_df(spark, VECTOR_SCHEMA, valid_rows + invalid_rows)
    neighbors_df = top_inner_products(
        vectors_df.where("vec_id % 7 = 0"), vectors_df, k=3, block_rows=25
    )
    assert_rows_equal(
        neighbors_df,
        brute_force_knn([row for row in valid_rows if row[0] % 7 == 0], valid_rows, 3),
    )


def test_most_block_pairs_are_pruned_for_clustered_vectors(spark):
    vectors_df = make_df(
        spark,
        VECTOR_SCHEMA,
        list(enumerate(generate_clustered_vectors(20_000, 5).tolist())),
    )
    assert (
        block_pairs(vectors_df, vectors_df, k=3, block_rows=500).count() < 0.5 * 40 * 40
    )


def test_finds_outliers_missed_by_sampling(spark):
    points = generate_clustered_vectors(6_000, 6)
    points[1::997] = np.random.default_rng(7).integers(
        -1_500, 1_500, points[1::997].shape
    )
    records = list(enumerate(points.tolist()))
    vectors_df = make_df(spark, VECTOR_SCHEMA, records)
    neighbors_df = top_inner_products(
        vectors_df.where("vec_id % 50 = 0"), vectors_df, k=2, block_rows=100
    )
    assert_rows_equal(neighbors_df, brute_force_knn(records[::50], records, 2))


def test_handles_fewer_than_k_or_no_candidates(spark):
    vectors_df = make_df(spark, VECTOR_SCHEMA, [(0, [2]), (1, [-3])])
    assert_rows_equal(
        top_inner_products(vectors_df, vectors_df, k=5), [(0, 1, 1, -6), (1, 1, 0, -6)]
    )
    assert top_inner_products(vectors_df, vectors_df.limit(0), k=5).isEmpty()


def test_quantize_rounds_down_and_nulls_non_finite_or_out_of_range_values(spark):
    values = [[0.5, -0.001, math.nan, math.inf, None, 1e30], None]
    assert evaluate(spark, "array<float>", values, quantize(col("x"), 256)) == [
        [128, -1, *[None] * 4],
        None,
    ]


def test_query_matches_reference_sql(spark, data_dir):
    statement = queries.reference_sql("top_similar_vectors")
    assert_matches_sql(
        queries.top_similar_vectors(spark, data_dir), statement, data_dir
    )
