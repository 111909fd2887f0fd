"""DataFrame helpers shared by several operators."""

import math
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
)

from finloom.operators.ordering import POSITION_BITS
from finloom.session import materialize
from finloom.sources.location import Location

VECTORS_PER_SUM = 32
SAMPLE_BUCKETS = 2**40
BANDS_PER_DOUBLING = 8


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a wide DataFrame as Parquet in shared storage. Unlike a checkpoint, this allows column pruning."""
    location = Location.scratch(df.sparkSession, purpose, temporary=True) / "rows"
    # Small row groups keep the writers' buffers small and let the readers split a file.
    df.write.options(
        compression="zstd", **{"parquet.block.size": str(8 * 2**20)}
    ).parquet(location.path)
    return df.sparkSession.read.schema(df.schema).parquet(location.pattern)


def running_offsets(
    df: DataFrame, order_by: Sequence[str], size_col: str, output_col: str
) -> tuple[DataFrame, int]:
    """Return ``df`` with the exclusive prefix sum of ``size_col`` in ``order_by`` order, and the grand total.

    Sums are computed within each range partition; only the partition totals are collected to the driver.
    """
    indexed = materialize(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())
    )
    partition = shiftright(output_col, POSITION_BITS).cast("int")
    totals = dict(indexed.groupBy(partition).agg(F.sum(size_col)).collect())
    offsets = list(
        accumulate(
            (totals.get(index, 0) for index in range(max(totals, default=0) + 1)),
            initial=0,
        )
    )
    base_offset = expr(f"array({', '.join(f'{value}L' for value in offsets)})")[
        partition
    ]
    window = (
        Window.partitionBy(partition)
        .orderBy(output_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        indexed.withColumn(
            output_col, base_offset + F.sum(size_col).over(window) - col(size_col)
        ),
        offsets[-1],
    )


def in_hash_sample(num_rows: int, sample_size: int) -> Column:
    """Build a filter that samples about ``sample_size`` of ``num_rows`` rows by ``doc_id`` hash, or all if fewer."""
    return pmod(
        xxhash64("doc_id"), lit(SAMPLE_BUCKETS)
    ) < SAMPLE_BUCKETS * sample_size / max(num_rows, 1)


def collect_sample(sample: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` rows of a sample (see ``in_hash_sample``), in an order independent of partitioning."""
    return sample.orderBy(xxhash64(*sample.columns)).limit(limit).toArrow()


def collect_most_frequent(counts: DataFrame, count_col: str, limit: int) -> pa.Table:
    """Collect up to ``limit`` rows with the highest positive ``count_col``. A histogram cutoff avoids a sort."""
    band = floor(BANDS_PER_DOUBLING * log2(count_col))
    total_rows = 0
    cutoff_band = -1
    for band_id, num_rows in sorted(
        counts.groupBy(band).count().collect(), reverse=True
    ):
        total_rows += num_rows
        if total_rows > limit:
            cutoff_band = band_id
            break
    return counts.where(band > cutoff_band).toArrow().combine_chunks()


def sum_vectors(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """Sum the ``vector`` column by tree aggregation. Each value holds ``dimensions`` doubles as bytes."""

    def sum_buffers(buffers: Sequence[bytes]) -> np.ndarray:
        return sum(map(np.frombuffer, sorted(buffers)), np.zeros(dimensions))

    def sum_group(group: pa.Table) -> pa.Table:
        return pa.table(
            {"vector": [sum_buffers(group["vector"].to_pylist()).tobytes()]}
        )

    vectors = materialize(vectors)
    count = vectors.count()
    while count > VECTORS_PER_SUM:
        count = math.ceil(count / VECTORS_PER_SUM)
        grouped = vectors.withColumn(
            "group", pmod(xxhash64("vector"), lit(count))
        ).groupBy("group")
        vectors = grouped.applyInArrow(sum_group, "vector binary")
    return sum_buffers(vectors.toArrow()["vector"].to_pylist())
