"""Test helpers for building small inputs and comparing results with expected rows or reference SQL."""

import math
import os
import re
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from finloom.session import build_session
from finloom.sources.tables import SCHEMAS


def create_local_session(temp_dir: Path) -> SparkSession:
    """Create a small local SparkSession with a time zone far from UTC to expose time zone dependencies."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
    }
    return build_session("local[4]", spark_conf)


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def make_arrow_table(schema: str, records: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table using a DDL schema or a source table name. Omitted columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in records
    ]
    assert all(row.keys() <= set(arrow_schema.names) for row in row_dicts)
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, records: Iterable[tuple | dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, records))


def append_parquet_file(
    data_dir: Path, table: str, records: Iterable[tuple | dict]
) -> None:
    """Append records to a source table as a new Parquet part file."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, records),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def land(
    root: Path, files: Mapping[str, str | bytes], modified_at: datetime | None = None
) -> None:
    """Write files to a landing directory, optionally setting their modification time."""
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
        if modified_at:
            os.utime(root / name, (modified_at.timestamp(),) * 2)


def read_records(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def count_terms(text: str | None) -> Counter:
    return Counter(token.lower() for token in re.findall(r"[^\W_]+", text or ""))


def cosine_similarity(left: Counter, right: Counter) -> float:
    dot_product = sum(
        count * right[term] for term, count in left.items() if term in right
    )
    return dot_product and dot_product / math.hypot(*left.values()) / math.hypot(
        *right.values()
    )


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as tuples, preserving row order and returning timestamps in UTC."""
    return _to_tuples((df.select(*columns) if columns else df).toArrow())


def evaluate(
    spark: SparkSession, data_type: str, values: list, expression: Column
) -> list:
    """Evaluate ``expression`` against a column ``x`` containing ``values``."""
    return [
        row[0]
        for row in rows(
            make_df(spark, f"x {data_type}", [(x,) for x in values]).select(expression)
        )
    ]


class Shuffle(NamedTuple):
    """The input column names and partition keys of a shuffle exchange."""

    columns: set[str]
    keys: set[str]


def get_planned_shuffles(df: DataFrame) -> list[Shuffle]:
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    exchanges = re.findall(r"\) Exchange\nInput (.*)\nArguments: (.*)", plan)
    return [
        Shuffle(*(set(re.findall(r"(\w+)#\d+", part)) for part in exchange))
        for exchange in exchanges
    ]


def _approx_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, tuple | list) and isinstance(right, tuple | list):
        return len(left) == len(right) and all(map(_approx_equal, left, right))
    return left == right


def assert_rows_equal(
    result: DataFrame | list[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match, ignoring order and allowing a small floating-point tolerance."""
    actual, expected = (
        rows(result) if isinstance(result, DataFrame) else list(result)
    ), list(expected)
    float_indices = {
        i
        for row in actual + expected
        for i, value in enumerate(row)
        if isinstance(value, float)
    }

    def sort_key(row: tuple) -> list:
        exact_key = [
            (value is not None, value)
            for i, value in enumerate(row)
            if i not in float_indices
        ]
        return exact_key + [
            (True, f"{row[i] + 0.0:.7e}") if row[i] is not None else (False, "")
            for i in sorted(float_indices)
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert _approx_equal(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row} (of {len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match DuckDB's result for ``sql`` on the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(files)).create_view(table_path.stem)
        expected = pa.table(connection.sql(sql))
    actual = result.toArrow()
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        type_id_only = pa.types.is_nested(actual_field.type) or pa.types.is_timestamp(
            actual_field.type
        )
        assert (
            actual_field.type.id == expected_field.type.id
            if type_id_only
            else actual_field.type == expected_field.type
        ), (actual_field, expected_field)
    assert_rows_equal(_to_tuples(actual), _to_tuples(expected))
