"""Helpers for identifiers, literals, arrays, and evaluating expensive expressions only once."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    explode,
    expr,
    get,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)


def quoted(name: str) -> str:
    """Quote ``name`` as an SQL identifier, allowing dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(value: object) -> str:
    """Return ``value`` as an escaped SQL string literal."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_array(values: Iterable[str]) -> Column:
    """Build a literal array of strings."""
    return expr(f"array({', '.join(map(sql_text, values))})")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if lambdas in ``func`` reuse it."""
    return transform(array(value), lambda x: func(x))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator expression for use with ``withColumn``.

    Spark inlines a regular column's expression into every downstream filter on it. A generator blocks
    predicate pushdown, so a parse expression that is both filtered on and selected runs once.
    """
    return explode(array(value))


def non_null_array(*values: Column) -> Column:
    """Build an array of the non-null ``values``, preserving order."""
    return array_compact(array(*values))


def value_counts(values: Column) -> Column:
    """Map each non-null element of ``values`` to its count by run-length encoding the sorted array."""

    def find_run_ends(sorted_values: Column) -> Column:
        indices = transform(
            sorted_values,
            lambda value, i: when(~value.eqNullSafe(get(sorted_values, i + 1)), i),
        )
        return array_compact(indices)

    def build_count_map(sorted_values: Column, ends: Column) -> Column:
        return map_from_arrays(
            transform(ends, lambda end: sorted_values[end]),
            transform(ends, lambda end, i: end - coalesce(get(ends, i - 1), lit(-1))),
        )

    return bind_once(
        sort_array(values),
        lambda arr: bind_once(
            find_run_ends(arr), lambda ends: build_count_map(arr, ends)
        ),
    )


def value_hash(value: Column | str) -> Column:
    """Hash a large value to a compact 128-bit key. Collision risk is negligible even for trillions of values."""
    return struct(xxhash64(value).alias("low"), xxhash64(lit(1), value).alias("high"))
