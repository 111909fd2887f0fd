"""Cluster rows into files to enable data skipping with Parquet min/max statistics."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, rand, when, xxhash64

from finloom.functions.columns import quoted

MAX_RANK_BITS = 10
SAMPLE_PER_RANK = 32


def table_checksum(rows: DataFrame) -> Row:
    """Compute an order-independent checksum: the row count and the sum of row hashes."""
    # xxhash64 skips nulls, so hash each column's null indicator too.
    values = [col(quoted(name)) for name in rows.columns]
    row_hash = xxhash64(*values, *(value.isNull() for value in values))
    return rows.agg(
        count("*").alias("rows"), F.sum(row_hash.cast("decimal(28,0)")).alias("hashes")
    ).first()


def cluster_by_range(rows: DataFrame, columns: Sequence[str], files: int) -> DataFrame:
    """Range-partition and sort by ``columns`` into ``files`` partitions of roughly equal size.

    End ``columns`` with a unique column to split hot keys across partitions.
    """
    return rows.repartitionByRange(files, *columns).sortWithinPartitions(*columns)


def cluster_by_z_order(
    rows: DataFrame, columns: Sequence[str], files: int
) -> DataFrame:
    """Z-order rows into ``files`` partitions of roughly equal size, each covering a narrow range of all ``columns``.

    Each value is mapped to its quantile rank, which reduces skew and works for any sortable type.
    Rows are then sorted by the interleaved bits of their ranks. Quantiles are estimated from a
    fixed-size sample, which affects only the layout, not which rows are returned.
    """
    bits = min(
        math.ceil(math.log2(files) / len(columns)) + 2,
        MAX_RANK_BITS,
        62 // len(columns),
    )
    sample = (
        rows.select(*columns)
        .orderBy(rand(seed=0))
        .limit(SAMPLE_PER_RANK * 2**bits)
        .collect()
    )
    keyed = rows.withColumn("_z", lit(0).cast("bigint"))
    for axis, column in enumerate(columns):
        values = sorted(row[axis] for row in sample if row[axis] is not None)
        if not values:
            continue
        lower_bounds = lit(
            [values[rank * len(values) // 2**bits] for rank in range(2**bits)]
        )
        # Binary search the quantile boundaries to build the rank, most significant bit first.
        keyed = keyed.withColumn("_rank", lit(0))
        for bit in reversed(range(bits)):
            bit_value = when(
                col(column) >= lower_bounds[col("_rank") + 2**bit], 1
            ).otherwise(0)
            keyed = keyed.withColumns(
                {
                    "_rank": col("_rank") + bit_value * 2**bit,
                    "_z": col("_z")
                    + bit_value.cast("bigint") * 2 ** (bit * len(columns) + axis),
                }
            )
    return cluster_by_range(keyed.drop("_rank"), ["_z", *columns], files).drop("_z")
