"""Column helpers for document text and passthrough columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from finloom.functions.columns import quoted


def text_bytes() -> Column:
    """Return the ``text`` column as valid UTF-8 bytes, treating null as an empty string."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).cast("binary")


def passthrough_names(keep: Sequence[str], output_names: Sequence[str]) -> list[str]:
    """Return the names in ``keep`` that are not replaced by an output column."""
    return [name for name in keep if name.lower() not in output_names]


def hidden(names: Sequence[str]) -> list[Column]:
    """Alias columns to temporary names that cannot collide with an operator's intermediate columns."""
    return [col(quoted(name)).alias(f"_kept_{i}") for i, name in enumerate(names)]


def restore_columns(names: Sequence[str]) -> list[Column]:
    """Restore the original names of columns aliased by ``hidden``."""
    return [col(f"_kept_{i}").alias(name) for i, name in enumerate(names)]
