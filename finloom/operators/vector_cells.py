"""Partition vectors by similarity, using locality-sensitive hashing (LSH) buckets or k-means cells."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_if,
    floor,
    lit,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from finloom.functions.vectors import (
    best_columns,
    from_matrix,
    hyperplane_signature,
    is_usable,
    lowest_bits,
    sum_of_squares,
    to_matrix,
    unit_rows,
    unit_vector,
)
from finloom.operators.joins import TILE_KEY, lookup_join, add_tile_columns
from finloom.operators.versions import dedup_by_key
from finloom.session import materialize, get_shuffle_partitions

VECTOR_SIZE = 64
BUCKET_BITS = 8
# Training converges once no centroid moves further than this; iterations are effectively unlimited.
KMEANS_TOLERANCE = 1e-4
MAX_ITERATIONS = 2**31 - 1
TILE_ROWS = 2_048
TRAINING_SEED = 11
# Centroids are broadcast to every executor. This fits sqrt(n) centroids for a trillion 64-dimensional vectors.
MAX_CENTRE_BYTES = 512 * 2**20
# Number of distances a task holds in memory per batch.
DISTANCES_PER_STEP = 4_000_000


def filter_valid_vectors(embeddings: DataFrame, size: int = VECTOR_SIZE) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for vectors that can be normalized to unit length."""
    return embeddings.select("vec_id", "embedding").where(
        is_usable(col("embedding"), size)
    )


def bucket_vectors(
    vectors: DataFrame, size: int = VECTOR_SIZE, num_bits: int = BUCKET_BITS
) -> DataFrame:
    """Add a 64-bit LSH ``signature`` and a ``bucket`` from its lowest bits. Neither depends on other rows."""
    hashed = vectors.withColumn(
        "signature", hyperplane_signature(col("embedding"), size)
    )
    return hashed.withColumn("bucket", lowest_bits(col("signature"), num_bits))


def fit_centres(
    vectors: DataFrame, size: int, tolerance: float, num_cells: int | None = None
) -> Broadcast:
    """Fit k-means on the normalized vectors and broadcast the centroids. Defaults to sqrt(n) cells for n vectors.

    Identical unit vectors are deduplicated into one weighted point, so duplicates cannot dominate the
    initial centroids. The number of centroids is capped at the number of distinct unit vectors.
    """
    unit_vectors = vectors.select(
        "vec_id", unit_vector(col("embedding"), size).alias("unit")
    )
    deduped = dedup_by_key(
        unit_vectors.withColumn("direction", xxhash64("unit")),
        ["direction"],
        ["vec_id"],
        "copies",
    )
    deduped = materialize(deduped)
    distinct_count, total_count = deduped.agg(F.count("*"), F.sum("copies")).first()
    num_cells = min(distinct_count, num_cells or math.ceil(math.sqrt(total_count or 0)))
    if num_cells * size * 8 > MAX_CENTRE_BYTES:
        raise ValueError(
            f"{num_cells} centres of {size} values are too large to broadcast; ask for fewer cells"
        )
    sc = vectors.sparkSession.sparkContext
    if num_cells < 2:
        return sc.broadcast(np.zeros((1, size)))
    # Initial centroids are sampled by row position, so partitioning and ordering must depend only on the data.
    num_partitions = max(min(distinct_count // 1_000, 16), distinct_count // 100_000, 1)
    points = deduped.repartition(num_partitions, "vec_id").sortWithinPartitions(
        "vec_id"
    )
    kmeans = KMeans(
        k=num_cells,
        initMode="random",
        seed=TRAINING_SEED,
        weightCol="copies",
        solver="block",
    )
    kmeans.setParams(maxIter=MAX_ITERATIONS, tol=tolerance)
    model = kmeans.fit(
        points.select(array_to_vector(col("unit")).alias("features"), "copies")
    )
    return sc.broadcast(np.array(model.clusterCenters()))


def rank_cells(
    unit_vectors: np.ndarray, centroids: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of each unit vector's ``count`` nearest centroids, nearest first."""
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    num_batches = max(
        1, math.ceil(len(unit_vectors) * len(centroids) / DISTANCES_PER_STEP)
    )
    ranked = [
        best_columns(batch @ centroids.T - half_squared_norms, count)
        for batch in np.array_split(unit_vectors, num_batches)
    ]
    return np.concatenate(ranked).astype(np.int32)


def nearest_cells(vector: Column, centroids: Broadcast, count: int) -> Column:
    """Apply ``rank_cells`` to a vector column using an Arrow UDF."""

    @arrow_udf("array<int>")
    def rank(vectors: pa.Array) -> pa.Array:
        return from_matrix(
            rank_cells(
                unit_rows(to_matrix(vectors, centroids.value.shape[1])),
                centroids.value,
                count,
            )
        )

    return rank(vector)


def search_cells(
    queries: DataFrame,
    candidates: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    output_schema: pa.Schema,
) -> DataFrame:
    """Apply ``search_fn`` to the queries and candidates in each ``cell``, splitting large cells into bounded tiles."""
    sides = queries.select("cell", lit(True).alias("visits")).union(
        candidates.select("cell", lit(False))
    )
    shard_counts = sides.groupBy("cell").agg(
        (floor(count_if("visits") / TILE_ROWS) + 1).alias("_left_shards"),
        (floor(count_if(~col("visits")) / TILE_ROWS) + 1).alias("_right_shards"),
    )
    shard_counts, num_partitions = materialize(shard_counts), get_shuffle_partitions(
        queries.sparkSession
    )
    # toDF assigns new column IDs, which Spark needs to cogroup DataFrames that share lineage.
    query_tiles, candidate_tiles = (
        side.toDF(*side.columns)
        .repartition(num_partitions, "cell", *TILE_KEY)
        .groupBy("cell", *TILE_KEY)
        for side in add_tile_columns(
            *(
                lookup_join(df, shard_counts, ["cell"], "inner")
                for df in (queries, candidates)
            )
        )
    )

    def search_tile(query_tile: pa.Table, candidate_tile: pa.Table) -> pa.Table:
        return (
            search_fn(query_tile, candidate_tile)
            if query_tile.num_rows and candidate_tile.num_rows
            else output_schema.empty_table()
        )

    return query_tiles.cogroup(candidate_tiles).applyInArrow(
        search_tile, from_arrow_schema(output_schema)
    )


def assign_cells(
    vectors: DataFrame, size: int = VECTOR_SIZE, num_cells: int | None = None
) -> DataFrame:
    """Fit centroids on all vectors and return each ``unit`` vector with its nearest centroid as ``index_cell``."""
    vector = col("embedding")
    centroids = fit_centres(vectors, size, KMEANS_TOLERANCE, num_cells)
    cell = nearest_cells(vector, centroids, 1)[0]
    return vectors.select(
        "vec_id", unit_vector(vector, size).alias("unit"), cell.alias("index_cell")
    )


def cell_centres(assignments: DataFrame) -> DataFrame:
    """Compute each cell's ``centre`` (the mean of its unit vectors) and its vector count, ``vectors``."""
    mean = Summarizer.mean(array_to_vector(col("unit")))
    return assignments.groupBy("index_cell").agg(
        vector_to_array(mean).alias("centre"), F.count("*").alias("vectors")
    )


def centre_distances(assignments: DataFrame, centroids: DataFrame) -> DataFrame:
    """Compute the squared Euclidean ``distance`` from each unit vector to its cell's centroid."""
    residual = zip_with("unit", "centre", lambda x, y: x - y)
    joined = lookup_join(assignments, centroids, ["index_cell"])
    return joined.select(
        "vec_id", "index_cell", sum_of_squares(residual).alias("distance")
    )
