"""Typed field extraction from filings: schema inference, labelled line parsing and JSON flattening."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    inline,
    least,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring_index,
    to_json,
    transform,
    when,
)

from finloom.functions.columns import bind_once, evaluate_once
from finloom.functions.json_objects import parse_object, typed_member
from finloom.functions.money import MONEY_PATTERN, stated_millions
from finloom.functions.numbers import GROUPED_DIGITS
from finloom.functions.text import find_all, full_match, strip, remove_chars
from finloom.operators.joins import lookup_join

LINE_SPACE = r"[ \t\x0B\f\r]*+"


class FieldType(NamedTuple):
    """A field's Spark data type and the function that parses it from text."""

    data_type: str
    read: Callable[[Column], Column]


FIELD_TYPES = {
    "string": FieldType("string", lambda text: when(text != "", text)),
    "year": FieldType(
        "int", lambda text: when(full_match(text, "[0-9]{4}"), text.try_cast("int"))
    ),
    "integer": FieldType(
        "bigint",
        lambda text: when(
            full_match(text, GROUPED_DIGITS), remove_chars(text, ",").try_cast("bigint")
        ),
    ),
    "money": FieldType("decimal(18,2)", stated_millions),
}


@dataclass(frozen=True)
class Field:
    """An extraction schema field. ``synonyms`` are alternative labels in prose; ``opposites`` negate the value."""

    name: str
    label: str
    kind: str
    synonyms: tuple[str, ...] = ()
    opposites: tuple[str, ...] = ()


# The main fields of an annual filing, with their labels as they appear in the text.
FILING_FIELDS = (
    Field(
        "stock_symbol",
        "Trading symbol",
        "string",
        ("under the symbol", "ticker symbol"),
    ),
    Field("fiscal_year", "Fiscal year", "year"),
    Field("total_revenue", "Total revenue", "money", ("total revenues", "net sales")),
    Field(
        "net_income",
        "Net income",
        "money",
        ("net earnings", "net profit"),
        ("net loss",),
    ),
    Field("total_assets", "Total assets", "money"),
    Field(
        "long_term_debt",
        "Long-term debt",
        "money",
        ("long term debt", "long-term borrowings"),
    ),
    Field(
        "cash_and_cash_equivalents",
        "Cash and cash equivalents",
        "money",
        ("cash and equivalents",),
    ),
    Field(
        "r_and_d_expense",
        "Research and development",
        "money",
        ("research and development expense", "R&D"),
    ),
    Field("total_employees", "Employees", "integer", ("headcount", "employed")),
)


def literally(text: str) -> str:
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"


def extract_fields(
    documents: DataFrame, fields: Sequence[Field] = FILING_FIELDS
) -> DataFrame:
    """Replace ``text`` with one typed column per field, parsed from its first ``label: value`` line.

    Missing values and values in an unrecognized format become null.
    """

    def extract_raw_value(field: Field) -> Column:
        pattern = rf"(?imd)^{LINE_SPACE}{literally(field.label)}{LINE_SPACE}:(.*)"
        return strip(regexp_extract("text", pattern, 1)).alias(field.name)

    passthrough_cols = [name for name in documents.columns if name != "text"]
    raw_values = documents.select(*passthrough_cols, *map(extract_raw_value, fields))
    return raw_values.withColumns(
        {field.name: FIELD_TYPES[field.kind].read(col(field.name)) for field in fields}
    )


def to_json_responses(
    extracted: DataFrame, fields: Sequence[Field] = FILING_FIELDS
) -> DataFrame:
    """Replace the field columns with a single JSON ``response`` column in the model output format."""
    names = [field.name for field in fields]
    return extracted.withColumn(
        "response", to_json(struct(*names), {"ignoreNullFields": "false"})
    ).drop(*names)


def responses_to_wide(
    responses: DataFrame, fields: Sequence[Field] = FILING_FIELDS
) -> DataFrame:
    """Replace the JSON ``response`` with a ``parsed`` flag and one typed column per field."""
    members = col("_members")
    parsed = parse_object(col("response"), [field.name for field in fields])
    return responses.withColumn("_members", evaluate_once(parsed)).select(
        *(name for name in responses.columns if name != "response"),
        members.isNotNull().alias("parsed"),
        *(
            typed_member(members[field.name], FIELD_TYPES[field.kind].data_type).alias(
                field.name
            )
            for field in fields
        ),
    )


def _first_field_lines(text: Column) -> Column:
    """Return ``(field_name, position, label, value)`` for the first occurrence of each field in ``text``."""

    def parse_line(line: Column, position: Column) -> Column:
        label = strip(substring_index(line, ":", 1))
        return struct(
            regexp_replace(lower(label), "[ -]+", "_").alias("field_name"),
            position.alias("position"),
            label.alias("label"),
            strip(split(line, ":", 2)[1]).alias("value"),
        )

    def dedup_fields(sorted_lines: Column) -> Column:
        return F.filter(
            sorted_lines,
            lambda line, i: ~line["field_name"].eqNullSafe(
                get(sorted_lines, i - 1)["field_name"]
            ),
        )

    field_lines = find_all(
        text, rf"(?md)^{LINE_SPACE}[A-Za-z][A-Za-z -]*+{LINE_SPACE}:{LINE_SPACE}\S.*"
    )
    return bind_once(sort_array(transform(field_lines, parse_line)), dedup_fields)


def propose_fields(documents: DataFrame, min_share: float = 0.2) -> DataFrame:
    """Infer a schema per document type from labelled fields found in at least ``min_share`` of its documents.

    Each field gets the type most often inferred from its values. ``label`` is one of its observed spellings.
    """
    value = col("value")
    inferred_type = when(full_match(value, GROUPED_DIGITS), "integer").when(
        full_match(value, MONEY_PATTERN), "money"
    )
    field_lines = documents.select("doc_type", inline(_first_field_lines(col("text"))))
    type_counts = [
        struct(
            (-count_if(col("vote") == kind)).alias("most_first"),
            lit(kind).alias("kind"),
        )
        for kind in ("integer", "money", "string")
    ]
    field_stats = (
        field_lines.withColumn("vote", inferred_type.otherwise("string"))
        .groupBy("doc_type", "field_name")
        .agg(
            least(*type_counts)["kind"].alias("field_type"),
            count("*").alias("doc_count"),
            F.max("label").alias("label"),
        )
    )
    share = (col("doc_count") / col("count")).alias("doc_share")
    with_totals = lookup_join(
        field_stats, documents.groupBy("doc_type").count(), ["doc_type"]
    )
    candidates = with_totals.select(
        "doc_type", "field_name", "field_type", "doc_count", share, "label"
    )
    return candidates.where(col("doc_share") >= min_share)
