"""Equi-joins that keep partitions balanced when join keys are skewed.

Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle, and
detects skew by input size. It therefore misses lookups against an aggregate and joins whose output is far larger
than their input. ``lookup_join`` and ``salted_join`` cover those cases; other joins in the library rely on Spark.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sqrt,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from finloom.functions.columns import quoted
from finloom.session import (
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
)

BROADCAST_BYTES = 32 * 2**20
WORD_BYTES = 8
# Tiles are hash-partitioned, so the load is only balanced if each task gets several.
TILES_PER_TASK = 4
TILE_KEY = ["_left_shard", "_right_shard"]


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping one copy of each key column."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = reduce(
        operator.and_,
        (col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()),
    )
    joined = left.join(right.withColumnsRenamed(key_aliases), join_condition, how)
    if how in ("full", "right"):
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in key_aliases.items()}
        )
    return joined.drop(*key_aliases.values())


def total_bytes(rows: DataFrame) -> Column:
    """Return an aggregate estimating the bytes in ``rows``: one word per row and field, plus variable-length data."""

    def estimate_variable_bytes(field: StructField) -> Column:
        column = quoted(field.name)
        if isinstance(field.dataType, StringType | BinaryType):
            return coalesce(octet_length(column), lit(0))
        return (
            lit(0)
            if isinstance(field.dataType, AtomicType)
            else octet_length(to_json(struct(column)))
        )

    fixed_bytes = lit(WORD_BYTES * (len(rows.columns) + 1)).cast("bigint")
    return coalesce(
        F.sum(sum(map(estimate_variable_bytes, rows.schema), fixed_bytes)), lit(0)
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Left- or inner-join a large DataFrame to a ``lookup`` table that is usually, but not always, small.

    The lookup is materialized once and broadcast if its estimated size is within ``broadcast_bytes``, which
    avoids shuffling ``rows``. Larger lookups fall back to a salted join.
    """
    lookup, lookup_bytes = materialize_with_metrics(lookup, total_bytes(lookup))
    if lookup_bytes <= broadcast_bytes:
        return rows.join(broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how)


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left join, salting hot keys to balance output rows across tasks.

    Both inputs are read twice, so pass table scans or materialized DataFrames.
    """
    left_tiles, right_tiles = tile_hot_keys(
        left, right, keys, keep_unmatched=how == "left"
    )
    return join_tiles(left_tiles, right_tiles, keys, how)


def tile_hot_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], keep_unmatched: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split each key whose join output exceeds the target tile size into a grid, mostly sharding its larger side.

    Only a few keys per task can exceed that size, which bounds the broadcast table of hot keys.
    """
    keys = list(keys)
    target_tile_count = get_shuffle_partitions(left.sparkSession) * TILES_PER_TASK
    # Materialize so that both sides see the same shard counts for every key.
    hot_keys = broadcast(
        materialize(
            _find_hot_keys(left, right, keys, target_tile_count, keep_unmatched)
        )
    )
    return add_tile_columns(
        null_safe_join(left, hot_keys, keys, "left"),
        null_safe_join(right, hot_keys, keys, "left"),
    )


def join_tiles(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tiled DataFrames, since a broadcast join would not redistribute hot keys."""
    join_keys = [*keys, *TILE_KEY]
    if how == "inner":
        left, right = (
            df.repartition(get_shuffle_partitions(df.sparkSession), *join_keys)
            for df in (left, right)
        )
    return left.join(right.hint("merge"), join_keys, how).drop(*TILE_KEY)


def add_tile_columns(left: DataFrame, right: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add the ``TILE_KEY`` salt columns so that each left/right row pair with the same key matches exactly once.

    Both inputs must have per-key shard counts in ``_left_shards`` and ``_right_shards``; null means one shard.
    Shards are assigned by hashing row values, so tile assignment is deterministic across task retries.
    """

    def get_shard_count(side: str) -> Column:
        return coalesce(col(f"_{side}_shards").cast("int"), lit(1))

    def assign_tiles(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        hash_columns = [
            quoted(field.name)
            for field in rows.schema
            if isinstance(field.dataType, AtomicType)
        ]
        return (
            rows.withColumn(
                f"_{side}_shard",
                pmod(xxhash64(*hash_columns), get_shard_count(side)).cast("int"),
            )
            .withColumn(
                f"_{other_side}_shard",
                explode(sequence(lit(0), get_shard_count(other_side) - 1)),
            )
            .drop("_left_shards", "_right_shards")
        )

    return assign_tiles(left, "left", "right"), assign_tiles(right, "right", "left")


def _find_hot_keys(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    target_tile_count: int,
    keep_unmatched: bool,
) -> DataFrame:
    tagged_keys = left.select(*keys, lit(True).alias("_is_left")).union(
        right.select(*keys, lit(False))
    )
    # Count at least one row per side: unmatched rows, such as those with a null key, are still shuffled.
    key_counts = tagged_keys.groupBy(*keys).agg(
        greatest(count_if("_is_left"), lit(1)).cast("double").alias("_lefts"),
        greatest(count_if(~col("_is_left")), lit(1)).alias("_rights"),
    )
    output_row_count = col("_lefts") * col("_rights")
    tile_count = ceil(
        output_row_count
        * target_tile_count
        / key_counts.agg(F.sum(output_row_count)).scalar()
    )
    hot_keys = key_counts.withColumn("_tiles", tile_count).where(col("_tiles") > 1)
    # To preserve unmatched rows correctly, a left row and all of its matches must be in a single tile.
    balanced_left_shards = ceil(sqrt(col("_tiles") * col("_lefts") / col("_rights")))
    left_shards = (
        col("_tiles") if keep_unmatched else least("_tiles", balanced_left_shards)
    )
    return hot_keys.select(
        *keys,
        left_shards.alias("_left_shards"),
        ceil(col("_tiles") / left_shards).alias("_right_shards"),
    )
