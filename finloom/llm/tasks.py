"""Helpers for running NumPy code over documents in slices of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from finloom.llm.columns import hidden, passthrough_names
from finloom.llm.ragged import Ragged, lengths_to_offsets

T = TypeVar("T")

SLICE_BYTES = 4 * 2**20
SLICE_ROWS = 4096


def iter_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[list[pa.Array], Ragged]]:
    """Split batches whose last column is binary into ``(other columns, content)`` slices.

    Each slice has at most ``SLICE_BYTES`` of content, except that a larger row gets its own slice.
    """
    for batch in batches:
        offsets = lengths_to_offsets(np.asarray(pc.binary_length(batch.columns[-1])))
        start = 0
        while start < len(batch):
            max_rows = (
                int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right"))
                - 1
                - start
            )
            *other_cols, content = batch.slice(
                start, min(max(max_rows, 1), SLICE_ROWS)
            ).columns
            yield other_cols, Ragged.from_binary(content)
            start += len(content)


def batch_builder(schema: str | StructType) -> Callable[..., pa.RecordBatch]:
    """Return a function that builds a ``schema`` record batch from one list, NumPy array or Arrow array per column."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def build(*columns: Any) -> pa.RecordBatch:
        arrays = [
            (
                column.cast(field.type)
                if isinstance(column, pa.Array)
                else pa.array(column, field.type)
            )
            for column, field in zip(columns, arrow_schema, strict=True)
        ]
        return pa.record_batch(arrays, schema=arrow_schema)

    return build


def map_slices(
    rows: DataFrame, schema: str | StructType, func: Callable[..., Sequence]
) -> DataFrame:
    """Apply ``func`` to the columns of each slice of ``rows``. Its output columns may have any number of rows."""
    build = batch_builder(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for other_cols, content in iter_slices(batches):
            yield build(*func(*other_cols, content))

    return rows.mapInArrow(process_batches, schema)


def derive_columns(
    rows: DataFrame,
    content: Column,
    keep: Sequence[str],
    schema: str,
    func: Callable[[Ragged], Sequence],
) -> DataFrame:
    """Return each row's ``keep`` columns plus the ``schema`` columns that ``func`` derives from its ``content``."""
    derived_schema = StructType.fromDDL(schema)
    keep = passthrough_names(keep, derived_schema.names)
    selected = rows.select(*hidden(keep), content.alias("content"))
    passthrough_fields = [
        StructField(field.name, field.dataType) for field in selected.schema.fields[:-1]
    ]
    derived = map_slices(
        selected,
        StructType(passthrough_fields + derived_schema.fields),
        lambda *cols: [*cols[:-1], *func(cols[-1])],
    )
    return derived.toDF(*keep, *derived_schema.names)


def cache_per_worker(
    spark: SparkSession, data: Any, build: Callable[[Any], T]
) -> Callable[[], T]:
    """Broadcast ``data`` and return a function that tasks call to get ``build(data)``, computed once per worker."""
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["data"])
        return cache["built"]

    return get_or_build
