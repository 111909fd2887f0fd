"""Upload checks: file inventory, data profiling, malformed record detection and type inference."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    every,
    inline,
    length,
    lit,
    posexplode,
    regexp_count,
    rint,
    struct,
    when,
)

from finloom.functions.columns import quoted
from finloom.functions.dates import parse_date
from finloom.functions.numbers import DECIMAL_NUMBER, finite_or_null
from finloom.functions.text import file_name, folder_name, full_match
from finloom.operators.joins import lookup_join
from finloom.sources.csv_files import RECORD_METADATA_COLUMN, field_names

# Candidate types for a string column, in order of preference. Each parser returns null for invalid input.
TYPE_PARSERS: dict[str, Callable[[Column], Column]] = {
    "bigint": lambda text: when(
        full_match(text, "[+-]?[0-9]+"), text.try_cast("bigint")
    ),
    "double": lambda text: when(
        full_match(text, DECIMAL_NUMBER), finite_or_null(text.try_cast("double"))
    ),
    "date": parse_date,
    "boolean": lambda text: when(
        full_match(text, "(?i)true|false"), text.try_cast("boolean")
    ),
    "string": lambda text: text,
}


def file_inventory(files: DataFrame) -> DataFrame:
    """Return each file with its size in KB and the number of files in its folder, excluding subfolders."""
    path, size = col("path"), col("size_bytes")
    inventory = files.select(
        "path",
        folder_name(path).alias("folder"),
        file_name(path).alias("file_name"),
        "size_bytes",
        (rint(size * 10 / 1024) / 10).alias("size_kb"),
    )
    folder_counts = inventory.groupBy("folder").agg(count("*").alias("folder_files"))
    return lookup_join(inventory, folder_counts, ["folder"]).select(
        *inventory.columns, "folder_files"
    )


def text_stats(documents: DataFrame) -> DataFrame:
    """Add ``word_count``, ``char_count`` and ``ingested_at``. Leading and trailing whitespace each count as a word."""
    return documents.withColumns(
        {
            "word_count": regexp_count("content", lit(r"\s+")) + 1,
            "char_count": length("content"),
            "ingested_at": current_timestamp(),
        }
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Compute row, null and character counts for each column of an all-string DataFrame in a single scan."""

    def profile_column(name: str) -> Column:
        text = col(quoted(name))
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(text.isNull()).alias("null_count"),
            coalesce(F.sum(length(text)), lit(0)).alias("char_count"),
        )

    return df.agg(array(*map(profile_column, df.columns)).alias("columns")).select(
        inline("columns")
    )


def classify_record_length() -> Column:
    """Classify a CSV record as ``good``, ``short`` or ``long`` by comparing its field count with the header's."""
    actual = col(RECORD_METADATA_COLUMN)["field_count"]
    expected = col(RECORD_METADATA_COLUMN)["header_count"]
    return (
        when(actual < expected, "short")
        .when(actual > expected, "long")
        .otherwise("good")
    )


def infer_types(records: DataFrame, headers: DataFrame, data_set: Column) -> DataFrame:
    """Infer each column's type per ``data_set`` as the first in ``TYPE_PARSERS`` that parses all its values.

    ``records`` has positional fields and ``data_set`` is an aliased expression over ``path``. Every value is
    checked, without sampling. Results are aggregated by file and position before joining to the headers, so
    files with different schemas share one scan.
    """
    fields = array(*map(quoted, field_names(records)))
    values = records.select(
        f"{RECORD_METADATA_COLUMN}.path", posexplode(fields).alias("position", "text")
    ).dropna()
    per_file = values.groupBy("path", "position").agg(
        count("*").alias("values"),
        *(
            every(parser(col("text")).isNotNull()).alias(name)
            for name, parser in TYPE_PARSERS.items()
        ),
    )
    columns = headers.select(
        "path", posexplode("header").alias("position", "column_name")
    )
    inferred_type = coalesce(
        *(when(every(name), name) for name in TYPE_PARSERS), lit("string")
    )
    return (
        columns.join(per_file, ["path", "position"], "left")
        .groupBy(data_set, "column_name")
        .agg(
            inferred_type.alias("inferred_type"),
            coalesce(F.sum("values"), lit(0)).alias("value_count"),
        )
    )


def apply_types(records: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the named string columns to the given types. Values that cannot be parsed become null."""
    return records.withColumns(
        {name: TYPE_PARSERS[dtype](col(quoted(name))) for name, dtype in types.items()}
    )
