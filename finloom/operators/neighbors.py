"""Approximate nearest neighbour search by cosine similarity, without an all-pairs comparison.

Vectors are assigned to k-means cells, and each query probes only its nearest cells (an IVF index;
Jégou, Douze and Schmid, 2011). The probe count is tuned by auditing a sample against exact search:
all queries use the smallest count at which the lower confidence bound on the ratio of approximate to
exact scores meets the quality target. If that requires every cell, the search is exact.
"""

import logging
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    desc,
    explode,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from finloom.functions.columns import value_hash
from finloom.functions.vectors import best_columns, to_matrix, unit_rows
from finloom.operators.audits import AUDIT_GROWTH, FIRST_AUDIT, attained_share
from finloom.operators.joins import lookup_join
from finloom.operators.ordering import top_per_key
from finloom.operators.vector_cells import (
    VECTOR_SIZE,
    fit_centres,
    nearest_cells,
    rank_cells,
    search_cells,
)
from finloom.session import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

NEIGHBORS = 5
TARGET_QUALITY = 0.94
# The audit sample grows until the confidence bound is within this margin of the estimate.
AUDIT_MARGIN = 0.01
# A loose tolerance is enough, since the audit compensates for poor clustering with more probes.
KMEANS_TOLERANCE = 0.05
AUDITED_NEIGHBORS = 128

PAIR_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "neighbor_id": pa.int64(), "score": pa.float64()}
)
AUDIT_CANDIDATE_SCHEMA = pa.schema(
    {
        "audited": pa.int64(),
        "neighbor_id": pa.int64(),
        "score": pa.float64(),
        "cell": pa.int32(),
    }
)


def _to_unit_vectors(
    table: pa.Table | pa.RecordBatch, dim: int
) -> tuple[np.ndarray, np.ndarray]:
    return np.asarray(table["vec_id"]), unit_rows(to_matrix(table["embedding"], dim))


def _find_audit_candidates(
    ids: np.ndarray,
    audited: np.ndarray,
    centres: Broadcast,
    depth: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each audited vector's nearest neighbours within each batch, with their assigned cells."""
    for batch in batches:
        batch_ids, batch_vectors = _to_unit_vectors(batch, audited.shape[1])
        scores = audited @ batch_vectors.T
        top_indices = best_columns(scores, depth)
        rows = np.repeat(np.arange(len(ids)), top_indices.shape[1])
        columns = top_indices.ravel()
        cells = rank_cells(batch_vectors, centres.value, 1)[:, 0]
        candidates = pa.record_batch(
            [rows, batch_ids[columns], scores[rows, columns], cells[columns]],
            AUDIT_CANDIDATE_SCHEMA,
        )
        yield candidates.filter(ids[rows] != batch_ids[columns])


def _estimate_probe_count(
    vectors: DataFrame,
    distinct_count: int,
    centres: Broadcast,
    limit: int,
    quality: float,
) -> int:
    """Estimate the minimum probe count at which the ratio of approximate to exact scores reaches ``quality``."""
    sample_size = FIRST_AUDIT
    while True:
        num_probes, margin = _audit_probe_count(
            vectors, sample_size, distinct_count, centres, limit, quality
        )
        if margin <= AUDIT_MARGIN or sample_size >= distinct_count:
            return num_probes
        sample_size *= AUDIT_GROWTH


def _audit_probe_count(
    vectors: DataFrame,
    sample_size: int,
    distinct_count: int,
    centres: Broadcast,
    limit: int,
    quality: float,
) -> tuple[int, float]:
    """Return the probe count a sample needs, and the margin between its quality estimate and lower bound."""
    num_cells, dim = centres.value.shape
    depth = max(AUDITED_NEIGHBORS, limit + 1)
    sample = (
        vectors.where(col("copy_no") == 1)
        .orderBy(xxhash64("vec_id"))
        .limit(sample_size)
    )
    ids, audited = _to_unit_vectors(sample.select("vec_id", "embedding").toArrow(), dim)
    find_candidates = partial(_find_audit_candidates, ids, audited, centres, depth)
    candidates = vectors.select("vec_id", "embedding").mapInArrow(
        find_candidates, from_arrow_schema(AUDIT_CANDIDATE_SCHEMA)
    )
    exact_neighbors = top_per_key(
        candidates, ["audited"], [desc("score"), "neighbor_id"], depth, "place"
    )
    exact_neighbors = (
        exact_neighbors.toArrow().to_pandas().sort_values(["audited", "place"])
    )

    cell_ranks = np.argsort(rank_cells(audited, centres.value, num_cells), axis=1)
    probes_needed = cell_ranks[exact_neighbors["audited"], exact_neighbors["cell"]] + 1

    def simulate_search(num_probes: int) -> tuple[int, np.ndarray]:
        hits = (
            exact_neighbors[probes_needed <= num_probes].groupby("audited").head(limit)
        )
        return len(hits), np.bincount(hits["audited"], hits["score"], len(ids))

    exact_hit_count, exact_scores = simulate_search(num_cells)
    for num_probes in np.unique(probes_needed):
        hit_count, approx_scores = simulate_search(num_probes)
        score_ratio, lower_bound = attained_share(
            approx_scores, exact_scores, distinct_count
        )
        if hit_count >= quality * exact_hit_count and lower_bound >= quality:
            return int(num_probes), score_ratio - lower_bound
    return num_cells, 0.0


def _search_cells(indexed: DataFrame, dim: int, limit: int) -> DataFrame:
    """Return each distinct vector's top ``limit`` candidates in every probed cell. Large cells are tiled."""

    def search_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        (query_ids, query_vectors), (candidate_ids, candidate_vectors) = (
            _to_unit_vectors(table.sort_by("vec_id"), dim)
            for table in (queries, candidates)
        )
        top_indices = best_columns(query_vectors @ candidate_vectors.T, limit)
        # Recompute scores pairwise so floating-point rounding does not depend on position in the tile.
        scores = (
            (query_vectors[:, None, :] * candidate_vectors[top_indices])
            .sum(axis=2)
            .clip(-1.0, 1.0)
        )
        return pa.table(
            [
                np.repeat(query_ids, top_indices.shape[1]),
                candidate_ids[top_indices].ravel(),
                scores.ravel(),
            ],
            schema=PAIR_SCHEMA,
        )

    queries = indexed.where(col("copy_no") == 1).select(
        "vec_id", "embedding", explode("cells").alias("cell")
    )
    candidates = indexed.select("vec_id", "embedding", col("cells")[0].alias("cell"))
    return search_cells(queries, candidates, search_tile, PAIR_SCHEMA)


def nearest_vectors(
    vectors: DataFrame,
    dim: int = VECTOR_SIZE,
    limit: int = NEIGHBORS,
    quality: float = TARGET_QUALITY,
) -> DataFrame:
    """Return up to ``limit`` neighbours per vector, excluding itself, ranked by exact cosine similarity.

    Expects the output of ``filter_valid_vectors``. Duplicate vectors are queried once and share the result.
    Ties go to the lower id, so only their lowest ``limit + 1`` ids can be returned as neighbours, and
    further duplicates add no search cost.
    """
    hashed = vectors.withColumn("value_hash", value_hash("embedding"))
    candidates = top_per_key(hashed, ["value_hash"], ["vec_id"], limit + 1, "copy_no")
    candidates, distinct_count = materialize_with_metrics(
        candidates, count_if(col("copy_no") == 1)
    )
    distinct = candidates.where(col("copy_no") == 1)
    centres = fit_centres(distinct, dim, KMEANS_TOLERANCE)
    num_probes = (
        _estimate_probe_count(candidates, distinct_count, centres, limit, quality)
        if len(centres.value) > 1
        else 1
    )
    log.info("Each vector searches %d of %d cells", num_probes, len(centres.value))

    indexed = materialize(
        candidates.withColumn(
            "cells", nearest_cells(col("embedding"), centres, num_probes)
        )
    )
    pairs = _search_cells(indexed, dim, limit + 1)
    top_pairs = top_per_key(
        pairs, ["vec_id"], [desc("score"), "neighbor_id"], limit + 1, "place"
    )
    neighbors = top_pairs.groupBy("vec_id").agg(
        sort_array(collect_list(struct("place", "neighbor_id", "score"))).alias("found")
    )
    neighbors_by_hash = (
        distinct.select("vec_id", "value_hash").join(neighbors, "vec_id").drop("vec_id")
    )
    non_self_hits = F.slice(
        F.filter("found", lambda hit: hit["neighbor_id"] != col("vec_id")), 1, limit
    )
    return (
        lookup_join(
            hashed.select("vec_id", "value_hash"),
            neighbors_by_hash,
            ["value_hash"],
            "inner",
        )
        .select("vec_id", posexplode(non_self_hits).alias("index", "hit"))
        .select(
            "vec_id",
            (col("index") + 1).alias("hit_rank"),
            "hit.neighbor_id",
            "hit.score",
        )
    )
