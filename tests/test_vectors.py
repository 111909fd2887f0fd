import math
from collections import defaultdict

import numpy as np
import pytest

from finloom.jobs.vector_index import write_bucket_index, write_cell_index
from finloom.operators import neighbors, vector_cells
from finloom.operators.vector_cells import assign_cells, filter_valid_vectors
from tests.support import make_df, rows

INVALID_VECTORS = [
    None,
    [],
    [1.0] * 63,
    [0.0] * 64,
    [math.nan] + [1.0] * 63,
    [None] + [1.0] * 63,
    [math.inf] * 64,
]
NUM_DISTINCT_VECTORS = 400


@pytest.fixture(scope="module")
def matrix():
    """Return unclustered vectors (worst case for indexing), one scaled copy, then duplicates (a third of all rows)."""
    distinct_vectors = (
        np.random.default_rng(5)
        .standard_normal((NUM_DISTINCT_VECTORS, 64))
        .astype(np.float32)
    )
    return np.vstack(
        [distinct_vectors, distinct_vectors[1] * 4, *[distinct_vectors[0]] * 199]
    )


@pytest.fixture(scope="module")
def units(matrix):
    return matrix.astype(float) / np.linalg.norm(
        matrix.astype(float), axis=1, keepdims=True
    )


@pytest.fixture(scope="module")
def vectors(spark, matrix):
    return filter_valid_vectors(
        make_df(spark, "embeddings", enumerate(matrix.tolist() + INVALID_VECTORS))
    )


def pairwise_cosine_similarities(unit_vectors):
    scores = unit_vectors @ unit_vectors.T
    np.fill_diagonal(scores, -2)
    return scores


def squared_distances(unit_vectors, centroids):
    return ((unit_vectors[:, None] - centroids[None]) ** 2).sum(axis=2)


def test_signature_hamming_distance_approximates_angular_distance(
    spark, folder, vectors, units
):
    ids, signatures, buckets = zip(
        *sorted(
            rows(write_bucket_index(vectors, folder), "vec_id", "signature", "bucket")
        )
    )
    assert ids == tuple(range(len(units)))
    assert buckets == tuple(signature & 255 for signature in signatures)
    assert signatures[1] == signatures[NUM_DISTINCT_VECTORS]
    scores = pairwise_cosine_similarities(units[:NUM_DISTINCT_VECTORS])
    hamming_distances = [
        ((signatures[a] ^ signatures[b]) % 2**64).bit_count() / 64
        for a, b in enumerate(scores.argmax(axis=1))
    ]
    assert np.mean(hamming_distances) == pytest.approx(
        np.arccos(scores.max(axis=1)).mean() / math.pi, abs=0.02
    )
    assert spark.read.parquet(f"{folder}/bucket={buckets[0]}").count() == buckets.count(
        buckets[0]
    )


def test_cell_assignments_converge_and_are_independent_of_partitioning(
    spark, folder, vectors, units
):
    _, cells, distances = map(
        np.array, zip(*sorted(rows(write_cell_index(vectors, folder))))
    )
    nonempty_cells = np.unique(cells)
    assert set(nonempty_cells) <= set(range(25))
    centroids = np.array([units[cells == cell].mean(axis=0) for cell in nonempty_cells])
    centroid_distances = squared_distances(units, centroids)
    assert distances == pytest.approx(
        centroid_distances[range(len(units)), np.searchsorted(nonempty_cells, cells)]
    )
    assert np.mean(distances <= centroid_distances.min(axis=1) + 1e-9) >= 0.95
    assert len(set(cells[NUM_DISTINCT_VECTORS + 1 :])) == 1
    assert np.allclose(
        [
            centroid
            for _, centroid, _ in sorted(rows(spark.read.parquet(f"{folder}/centres")))
        ],
        centroids,
    )

    baseline_centroids = units[
        np.random.default_rng(6).choice(NUM_DISTINCT_VECTORS, 25, replace=False)
    ]
    for _ in range(50):
        assignments = squared_distances(units, baseline_centroids).argmin(axis=1)
        baseline_centroids = np.array(
            [units[assignments == cell].mean(axis=0) for cell in np.unique(assignments)]
        )
    assert (
        distances.sum()
        <= 1.05 * squared_distances(units, baseline_centroids).min(axis=1).sum()
    )
    assert sorted(
        rows(assign_cells(vectors.repartition(3)), "vec_id", "index_cell")
    ) == list(enumerate(cells))


def test_nearest_neighbors_approximate_brute_force(vectors, units, monkeypatch):
    neighbor_rows = sorted(rows(neighbors.nearest_vectors(vectors)))
    scores = pairwise_cosine_similarities(units)
    hits = defaultdict(list)
    for vec_id, rank, neighbor_id, score in neighbor_rows:
        hits[vec_id].append((-score, neighbor_id))
        assert rank == len(hits[vec_id])
        assert score == pytest.approx(scores[vec_id, neighbor_id])
    assert all(
        len(set(hits[i])) == 5 and hits[i] == sorted(hits[i]) for i in range(len(units))
    )
    total_score = sum(
        score for vec_id, *_, score in neighbor_rows if vec_id < NUM_DISTINCT_VECTORS
    )
    assert total_score >= 0.9 * np.sort(scores[:NUM_DISTINCT_VECTORS])[:, -5:].sum()
    assert [neighbor for _, neighbor in hits[599]] == [0, 401, 402, 403, 404]

    monkeypatch.setattr(vector_cells, "TILE_ROWS", 10)
    assert (
        sorted(rows(neighbors.nearest_vectors(vectors.repartition(3)))) == neighbor_rows
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_handles_empty_and_small_inputs(folder, vectors, count):
    subset_df = vectors.where(vectors.vec_id < count)
    assert neighbors.nearest_vectors(subset_df).count() == count * (count - 1)
    assert write_cell_index(subset_df, folder).count() == count


def test_handles_all_duplicate_vectors(folder, vectors):
    duplicates_df = vectors.where(vectors.vec_id >= 590)
    assert neighbors.nearest_vectors(duplicates_df).count() == 50
    assert (
        rows(write_cell_index(duplicates_df, folder), "index_cell", "distance")
        == [(0, pytest.approx(0))] * 10
    )
