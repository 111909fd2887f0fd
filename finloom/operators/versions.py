"""Row versioning: deduplication, upserts and change data capture."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from finloom.operators.joins import null_safe_join


def dedup_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_col: str | None = None,
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``order_by`` values (nulls sort lowest).

    Ties are broken by the remaining columns, so the result is independent of input order. If set,
    ``count_col`` names an added column with the input row count per key. Partial aggregation reduces
    a hot key to one row per task before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    count_exprs = [count("*").alias(count_col)] if count_col else []
    deduped_df = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_cols)).alias("_winner"), *count_exprs
    )
    return deduped_df.select("*", "_winner.*").select(
        *df.columns, *([count_col] if count_col else [])
    )


def dedup_by_content(
    df: DataFrame, content_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``content_cols``, keeping the first row by ``order_by`` (nulls last) with a ``copies`` count.

    A hash speeds up the sort. The values are also compared, so hash collisions never merge distinct rows.
    """
    other_cols = [name for name in df.columns if name not in (*content_cols, *order_by)]
    nulls_last_order = [
        expr for name in order_by for expr in (isnull(name).alias(f"_no_{name}"), name)
    ]
    deduped_df = df.groupBy(xxhash64(*content_cols), *content_cols).agg(
        F.min(struct(*nulls_last_order, *other_cols)).alias("_kept"),
        count("*").alias("copies"),
    )
    return deduped_df.select("*", "_kept.*").select(*df.columns, "copies")


def upsert(
    target: DataFrame, updates: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` into ``target``, keeping the row with the highest ``version`` per key.

    Updates take precedence on ties and stale updates are ignored. The operation is idempotent.
    """
    combined_df = target.withColumn("_is_update", lit(False)).unionByName(
        updates.withColumn("_is_update", lit(True))
    )
    return dedup_by_key(combined_df, keys, [*version, "_is_update"]).drop("_is_update")


def replace_rows(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop the ``target`` rows whose key appears in ``updates``, then append all of ``updates``."""
    return null_safe_join(target, updates.select(*keys), keys, "left_anti").unionByName(
        updates
    )


def add_totals(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum each non-key column by key across both inputs, preserving the target's column types."""
    sum_exprs = [
        F.sum(f.name).cast(f.dataType).alias(f.name)
        for f in target.schema
        if f.name not in keys
    ]
    return target.unionByName(updates).groupBy(*keys).agg(*sum_exprs)


def table_changes(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the change feed between two snapshots of a keyed table, labelled by ``change_type``.

    An ``insert`` has the new values and a ``delete`` the old. An updated row emits both, as
    ``update_before`` and ``update_after``.
    """
    value_struct = struct(*(name for name in after.columns if name not in keys))
    old, new = col("_old"), col("_new")
    joined_df = null_safe_join(
        before.select(*keys, value_struct.alias("_old")),
        after.select(*keys, value_struct.alias("_new")),
        keys,
        "full",
    )

    def build_change(change_type: str, values: Column) -> Column:
        return struct(lit(change_type).alias("change_type"), values.alias("_values"))

    changes = (
        when(old.isNull(), array(build_change("insert", new)))
        .when(new.isNull(), array(build_change("delete", old)))
        .when(
            old != new,
            array(
                build_change("update_before", old), build_change("update_after", new)
            ),
        )
    )
    return joined_df.select(*keys, inline(changes)).select(
        *keys, "change_type", "_values.*"
    )
