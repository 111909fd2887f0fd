"""Row numbering, ranking and top-N operators that avoid moving a whole table or hot key into one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
)

from finloom.operators.joins import lookup_join
from finloom.session import materialize, get_shuffle_partitions

# monotonically_increasing_id stores the row offset in this many low bits and the partition id above them.
POSITION_BITS = 33
# Up to this limit, Spark pushes the per-key top-N filter below the shuffle.
MAX_PUSHDOWN_LIMIT = 999


def number_rows(
    rows: DataFrame, order: Sequence[Column | str], name: str = "row_no"
) -> DataFrame:
    """Sort ``rows`` by a total ``order`` and add 1-based row numbers. Output partitions remain sorted.

    Each range partition is numbered locally, then offset by the row count of the preceding partitions.
    The sort is checkpointed first, because recomputing it could change the partition boundaries and
    invalidate those counts.
    """
    sorted_rows = materialize(
        rows.orderBy(*order).withColumn(name, monotonically_increasing_id())
    )
    partition_id = shiftright(name, POSITION_BITS).cast("int")
    partition_sizes = dict(sorted_rows.groupBy(partition_id).count().collect())
    partition_starts = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    first_row_no = expr(
        f"array({', '.join(f'{start}L' for start in partition_starts)})"
    )[partition_id]
    return sorted_rows.withColumn(
        name, first_row_no + col(name).bitwiseAND(2**POSITION_BITS - 1)
    )


def rank_descending(
    rows: DataFrame, value_col: str, key_col: str, name: str
) -> DataFrame:
    """Rank rows by descending ``value_col``, with gaps after ties. Null values get a null rank."""
    numbered = number_rows(rows, [desc_nulls_last(value_col), key_col], "_position")
    ranks = numbered.groupBy(value_col).agg(F.min("_position").alias(name))
    return lookup_join(numbered, ranks, [value_col]).select(*rows.columns, name)


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    name: str,
) -> DataFrame:
    """Add ``value_col`` from the previous row with the same non-null ``keys``.

    This is a skew-tolerant ``lag``: one key's rows can span many tasks.
    """
    numbered = number_rows(rows, [*keys, *order], "_position")
    lagged = numbered.select(
        *keys, (col("_position") + 1).alias("_position"), col(value_col).alias(name)
    )
    return numbered.join(lagged, [*keys, "_position"], "left").drop("_position")


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    name: str,
) -> DataFrame:
    """Return the top ``limit`` rows per key by a total ``order``, with 1-based row numbers in ``name``."""

    def limit_per_group(candidates: DataFrame, *group_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order)
        )
        return candidates.withColumn(name, row_number).where(col(name) <= limit)

    if limit > MAX_PUSHDOWN_LIMIT:
        rows = limit_per_group(
            rows,
            *keys,
            pmod(
                xxhash64(*rows.columns), lit(get_shuffle_partitions(rows.sparkSession))
            ),
        )
    return limit_per_group(rows, *keys)


def preview(rows: DataFrame, limit: int, order: Sequence[Column | str]) -> DataFrame:
    """Return the first ``limit`` rows by ``order``, with ``row_no``. Each task emits at most ``limit`` rows."""
    top_rows = rows.orderBy(*order).limit(limit)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order)).alias("row_no"), "*"
    )
