"""Strict JSON object parsing, where a type mismatch in one field does not affect the others."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    try_variant_get,
    when,
    xxhash64,
)

from finloom.functions.columns import bind_once, quoted

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
END_SENTINEL = "_end_of_text"


def parse_object(text: Column, field_names: Iterable[str]) -> Column:
    """Parse the named top-level fields as variants, returning null unless ``text`` is exactly one JSON object.

    ``from_json`` ignores trailing content after the first value, so the text is parsed as the first element
    of an array and must be followed directly by a sentinel holding its hash. ``from_json`` also skips over
    malformed fields, which can only be detected through the corrupt record column.
    """
    sentinel = xxhash64(text)
    wrapped = concat(
        lit('{"items":['),
        text,
        lit(f',{{"{END_SENTINEL}":'),
        sentinel.cast("string"),
        lit("}]}"),
    )
    fields_ddl = "".join(f"{quoted(name)} variant, " for name in field_names)

    def extract_single_object(parsed: Column) -> Column:
        first = get(parsed["items"], 0)
        second = get(parsed["items"], 1)
        return when(
            parsed["damage"].isNull() & (second[END_SENTINEL] == sentinel), first
        )

    schema = f"items array<struct<{fields_ddl}{END_SENTINEL} bigint>>, damage string"
    return bind_once(
        from_json(wrapped, schema, STRICT_JSON_OPTIONS), extract_single_object
    )


def typed_member(field: Column, data_type: str) -> Column:
    """Extract a variant field as ``data_type``, returning null on overflow or a JSON type mismatch.

    Types are not coerced: ``"5"`` is not a number, ``5`` is not a string and ``5.0`` is not an integer.
    """
    type_pattern = {
        "string": "STRING",
        "boolean": "BOOLEAN",
        "int": "BIGINT",
        "bigint": "BIGINT",
        "array<string>": "ARRAY<(?:STRING|VOID)>",
    }.get(data_type, "BIGINT|DECIMAL|DOUBLE")
    type_matches = schema_of_variant(field).rlike(f"^(?:{type_pattern})")
    return when(type_matches, try_variant_get(field, "$", data_type))
