"""Table compaction and clustering that leave the data unchanged."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import regexp_extract

from finloom.operators.file_layout import (
    cluster_by_range,
    cluster_by_z_order,
    table_checksum,
)
from finloom.session import run_concurrently
from finloom.sources.location import Location
from finloom.sources.warehouse import Warehouse

TARGET_FILE_BYTES = 256 * 2**20


def file_number() -> Column:
    """Return the zero-based index of each row's part file when scanning a rewritten table."""
    return regexp_extract("_metadata.file_name", r"part-([0-9]+)", 1).cast("int")


def replace_if_unchanged(
    warehouse: Warehouse, table: str, original_df: DataFrame, rewritten_df: DataFrame
) -> DataFrame:
    """Stage ``rewritten_df`` and publish it as ``table`` only if the staged data's checksum matches ``original_df``."""
    spark = warehouse.spark
    staging_dir, expected_checksum = run_concurrently(
        spark,
        [
            lambda: warehouse.stage(table, rewritten_df),
            lambda: table_checksum(original_df),
        ],
    )
    if (
        table_checksum(
            spark.read.schema(original_df.schema).parquet(staging_dir.pattern)
        )
        != expected_checksum
    ):
        raise RuntimeError(
            f"The rewrite of {table} in {staging_dir} changed its rows; the table was not switched"
        )
    warehouse.publish(table, staging_dir, original_df.schema)
    return warehouse.table(table)


def rewrite_clustered(
    source: Location,
    warehouse: Warehouse,
    table: str,
    columns: Sequence[str],
    *,
    z_order: bool = False,
    min_files: int = 4,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact the Parquet files at ``source`` into ``table``, with a target file size of ``file_bytes``.

    Rows are sorted by ``columns``, which favours filters on the leading column. With ``z_order``, filters on any
    one of the columns skip most files. To rewrite a table in place, pass ``warehouse.table_folder(table)``.
    """
    df = warehouse.spark.read.parquet(source.pattern)
    num_files = max(min_files, math.ceil(source.size_bytes() / file_bytes))
    cluster_func = cluster_by_z_order if z_order else cluster_by_range
    return replace_if_unchanged(
        warehouse, table, df, cluster_func(df, columns, num_files)
    )
