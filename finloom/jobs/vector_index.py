"""Write vector indexes partitioned by similarity, so that a search reads only a few partitions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from finloom.operators.vector_cells import (
    VECTOR_SIZE,
    assign_cells,
    bucket_vectors,
    cell_centres,
    centre_distances,
)
from finloom.session import run_concurrently, materialize, get_shuffle_partitions
from finloom.sources.location import Location


def _write_partitioned(
    vectors: DataFrame, partition_col: str, folder: Location
) -> None:
    """Write partitioned Parquet. Range partitioning with ``vec_id`` gives small keys one file and splits hot keys."""
    repartitioned = vectors.repartitionByRange(
        get_shuffle_partitions(folder.spark), partition_col, "vec_id"
    )
    repartitioned.write.partitionBy(partition_col).parquet(folder.path)


def write_bucket_index(
    vectors: DataFrame, folder: Location, vector_size: int = VECTOR_SIZE
) -> DataFrame:
    """Write the vectors and their signatures to a new ``folder``, partitioned by ``bucket``, and return them."""
    bucketed = materialize(bucket_vectors(vectors, vector_size))
    _write_partitioned(bucketed, "bucket", folder)
    return bucketed


def write_cell_index(
    vectors: DataFrame,
    folder: Location,
    vector_size: int = VECTOR_SIZE,
    num_cells: int | None = None,
) -> DataFrame:
    """Cluster the vectors into cells, then write ``centres`` and ``vectors/index_cell=<n>`` to a new ``folder``.

    Returns each vector's cell and its distance to the cell's centroid.
    """
    assigned = materialize(assign_cells(vectors, vector_size, num_cells))
    centroids = materialize(cell_centres(assigned))
    index_vectors = assigned.withColumn("unit", col("unit").cast("array<float>"))
    run_concurrently(
        folder.spark,
        [
            lambda: centroids.write.parquet((folder / "centres").path),
            lambda: _write_partitioned(index_vectors, "index_cell", folder / "vectors"),
        ],
    )
    return centre_distances(assigned, centroids)
