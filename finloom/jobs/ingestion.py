"""Jobs that ingest files from the landing zone into tables.

The landing zone contains CSV datasets as ``csv/<name>/*.csv`` or ``csv/<name>.csv``, text files under
``text/`` and documents under ``docs/<type>/``.
"""

import re
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, substring_index, when
from pyspark.sql.types import StructType

from finloom.functions.columns import quoted
from finloom.functions.text import folder_name
from finloom.operators.expectations import add_lineage_columns
from finloom.operators.uploads import (
    column_profile,
    infer_types,
    classify_record_length,
    text_stats,
)
from finloom.session import run_concurrently, materialize
from finloom.sources.csv_files import (
    RECORD_METADATA_COLUMN,
    CsvFiles,
    field_names,
    read_raw_csv,
    record_text,
)
from finloom.sources.incremental import empty_table
from finloom.sources.landing import Landing
from finloom.sources.warehouse import Warehouse

# Source datasets and their usual CSV headers.
DATA_SETS = {
    "pnl_raw": (
        "Line_Id",
        "Period",
        "Business_Segment",
        "Region",
        "Customer",
        "Product",
        "Revenue",
        "COGS",
        "Remark",
    ),
    "budget_vs_actual_raw": (
        "Cost_Center",
        "Account",
        "Period",
        "Budget",
        "Actual",
        "Remark",
    ),
    "treasury_loans_raw": (
        "Loan_Id",
        "Lender",
        "Currency",
        "Principal",
        "Rate_Pct",
        "Maturity",
        "Secured",
    ),
    "customer_product_dim_raw": (
        "Customer",
        "Customer_Name",
        "Industry",
        "Product",
        "Product_Family",
    ),
}
MAX_DATA_SETS = 1_000
QUARANTINE_SCHEMA = "path string, shape string, raw_text string"
MAX_TEXT_BYTES = 1_000_000


def ingest_csv_tables(
    landing: Landing,
    warehouse: Warehouse,
    data_sets: Mapping[str, Sequence[str]] = DATA_SETS,
) -> dict[str, DataFrame]:
    """Overwrite one all-string table per dataset. Data is kept raw so downstream rules can be reapplied."""

    def ingest(name: str) -> DataFrame:
        return warehouse.replace(
            name, read_raw_csv(landing, landing.data_set(name), data_sets[name])
        )

    return dict(
        zip(
            data_sets,
            run_concurrently(
                landing.spark, [partial(ingest, name) for name in data_sets]
            ),
        )
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run ``column_profile`` on each all-string table and union the results."""
    profile_dfs = [
        column_profile(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, profile_dfs)


def ingest_pdf_files(landing: Landing, warehouse: Warehouse) -> DataFrame:
    """Overwrite ``pdf_files`` with the binary content and metadata of every PDF. Corrupt files are loaded as is."""
    return warehouse.replace("pdf_files", landing.binary_files(["docs"], "*.pdf"))


def ingest_text_files(
    landing: Landing, warehouse: Warehouse, max_bytes: int | None = MAX_TEXT_BYTES
) -> DataFrame:
    """Overwrite ``unstructured_docs_raw`` with the text files, flagging those over ``max_bytes`` as ``truncated``."""
    return warehouse.replace(
        "unstructured_docs_raw",
        text_stats(landing.text_files("text", max_bytes=max_bytes)),
    )


def sync_csv_folder(
    landing: Landing,
    warehouse: Warehouse,
    data_set: str = "budget_vs_actual_raw",
    table: str = "budget_live",
) -> DataFrame:
    """Fully refresh ``table`` from a CSV directory, picking up file edits and deletions that a file stream would miss."""
    records_df = CsvFiles(landing, landing.data_set(data_set)).by_name(
        DATA_SETS.get(data_set, ())
    )
    return warehouse.replace(
        table,
        add_lineage_columns(
            records_df, col(RECORD_METADATA_COLUMN)["path"], f"sync_{table}"
        ).drop(RECORD_METADATA_COLUMN),
    )


def run_ingestion(landing: Landing, warehouse: Warehouse) -> DataFrame:
    """Ingest everything in the landing zone and return the row count of every table in the schema."""
    jobs = (ingest_csv_tables, ingest_pdf_files, sync_csv_folder, ingest_text_files)
    run_concurrently(landing.spark, [partial(job, landing, warehouse) for job in jobs])
    return warehouse.inventory()


def infer_csv_types(landing: Landing, folder: str = "") -> DataFrame:
    """Infer column types for every directory of CSV files at or under ``folder``."""
    files = CsvFiles(landing, folder)
    files.headers = materialize(files.headers)
    return infer_types(
        files.by_position(), files.headers, folder_name(col("path")).alias("folder")
    )


def quarantine_records(landing: Landing, warehouse: Warehouse) -> DataFrame:
    """Load every dataset under ``csv/``, quarantining records whose field count does not match the header.

    Valid records go to ``<dataset>_good``, and malformed ones to ``csv_quarantine`` with their raw text and
    source path. Return the counts of good, short and long records per file.
    """
    headers_df = materialize(CsvFiles(landing, "csv").headers)
    dataset_path = substring_index("path", "/", 2)
    folders = [
        row[0]
        for row in headers_df.select(dataset_path)
        .distinct()
        .limit(MAX_DATA_SETS + 1)
        .collect()
    ]
    tables = {
        re.sub(r"[^a-z0-9]", "_", folder.removeprefix("csv/").lower()) + "_good": folder
        for folder in folders
    }
    if not len(tables) == len(folders) <= MAX_DATA_SETS:
        raise ValueError(
            f"Expected at most {MAX_DATA_SETS} data sets with distinct names under {landing.root}/csv"
        )

    def classify_and_publish(table: str, folder: str) -> DataFrame:
        records_df = CsvFiles(
            landing, folder, headers_df.where(dataset_path == folder)
        ).by_name()
        is_valid = classify_record_length() == "good"
        classified_df = records_df.select(
            *map(quoted, field_names(records_df)),
            col(RECORD_METADATA_COLUMN)["path"].alias("_path"),
            when(~is_valid, record_text(records_df)).alias("_raw_text"),
            classify_record_length().alias("record_shape"),
        )
        # Write once, partitioned by record_shape, then publish the "good" partition as the table.
        staging_dir = warehouse.stage(table, classified_df, ["record_shape"])
        warehouse.publish(
            table,
            staging_dir / "record_shape=good",
            classified_df.drop("_raw_text", "record_shape").schema,
        )
        staged_df = landing.spark.read.schema(classified_df.schema).parquet(
            staging_dir.pattern
        )
        return staged_df.select("_path", "record_shape", "_raw_text")

    classified_dfs = run_concurrently(
        landing.spark,
        [partial(classify_and_publish, *entry) for entry in tables.items()],
    )
    records_df = reduce(
        DataFrame.union,
        classified_dfs,
        empty_table(landing.spark, StructType.fromDDL(QUARANTINE_SCHEMA)),
    )
    shape = col("shape")
    warehouse.replace("csv_quarantine", records_df.where(shape != "good"))
    all_files_df = records_df.unionByName(
        headers_df.select("path"), allowMissingColumns=True
    )
    return all_files_df.groupBy("path").agg(
        *(
            count_if(shape == name).alias(f"{name}_records")
            for name in ("good", "short", "long")
        )
    )
