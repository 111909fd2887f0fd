"""Extract financial figures from narrative text and non-standard layouts in filings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    get,
    inline,
    instr,
    isnotnull,
    lit,
    lower,
    posexplode,
    regexp_extract,
    row_number,
    split,
    split_part,
    struct,
    when,
)

from finloom.functions.columns import evaluate_once
from finloom.functions.models import TextModel
from finloom.functions.money import PROSE_MONEY, PROSE_NUMBER, parse_prose_millions
from finloom.functions.text import find_all, strip
from finloom.operators.documents import chunk_documents
from finloom.operators.extraction import FILING_FIELDS, FIELD_TYPES, Field, literally
from finloom.operators.prompting import extract_columns_with_model

MODEL_PASSAGE_WORDS = 1_000
# Fields that usually appear only in a filing's narrative text.
NARRATIVE_FIELDS = (
    Field("backlog", "Backlog", "money"),
    Field("capex", "Capex", "money", ("capital expenditures",)),
    Field("buybacks", "Buybacks", "money", ("share repurchases",)),
    Field("debt_repaid", "Debt repaid", "money", ("repaid",)),
)
# Regex for each kind of value as it appears in a sentence.
PROSE_VALUE_PATTERNS = {
    "string": r"(?-i:[A-Z]++(?:\.[A-Z])?)\b",
    "year": r"[0-9]{4}\b",
    "integer": PROSE_NUMBER + "(?!%)",
    "money": PROSE_MONEY,
}
# Phrases allowed between a field name and its value.
CONNECTOR_PHRASES = (
    "was",
    "were",
    "is",
    "of",
    "totaled",
    "reached",
    "stood at",
    "came to",
    "rose to",
    "fell to",
)
CONNECTOR_PATTERN = rf"(?: (?:{'|'.join(CONNECTOR_PHRASES)}))?(?:[\s:|]|\.\.+)++(?:about |approximately |a loss of |FY ?)?"
SCOPE_QUALIFIER = r" for(?: \p{L}++){1,4}?"
PER_SHARE = r"(?i)\A\)?(?: per| a|/) ?(?:\w+ )?share\b"
# A newline does not end a sentence if the next line starts with a value.
SENTENCE_END = r"(?<=[^.][.!?])\s++(?![$(0-9])|\n(?!\s*+[$(0-9])"
TABLE_ROW = r"[|\t\n]|\.\.|\A[A-Za-z &-]++:\s*+[-($0-9]"


def _alternation_pattern(names: Sequence[str]) -> str:
    return rf"\b(?:{'|'.join(map(literally, names))})(?!\w)"


def _field_name_pattern(field: Field) -> str:
    return _alternation_pattern([field.label, *field.synonyms, *field.opposites])


def _table_scale() -> Column:
    """Extract the document's declared table scale, defaulting to millions as for labelled lines."""
    declared_scale = regexp_extract(
        "text", r"(?i)\bin (thousand|million|billion)s(?=[),]| of dollars)", 1
    )
    return when(declared_scale == "", "million").otherwise(lower(declared_scale))


def _extract_with_regex(documents: DataFrame, fields: Sequence[Field]) -> DataFrame:
    sentence = col("sentence")

    def match_field(field: Field) -> Column:
        name_pattern = _field_name_pattern(field)
        value_pattern = PROSE_VALUE_PATTERNS[field.kind]
        matches = find_all(
            sentence,
            rf"(?i){name_pattern}(?:{SCOPE_QUALIFIER})??{CONNECTOR_PATTERN}({value_pattern})",
            1,
        )
        if field.kind == "money":
            matches = concat(
                matches,
                find_all(
                    sentence,
                    rf"(?i)(?=\$)({value_pattern}) (?:of|in) {name_pattern}",
                    1,
                ),
            )
        return struct(lit(field.name).alias("field"), matches.alias("found"))

    return (
        documents.select(
            "doc_id",
            "table_scale",
            posexplode(split("text", SENTENCE_END)).alias("place", "sentence"),
        )
        .where(sentence.rlike(f"(?i){'|'.join(map(_field_name_pattern, fields))}"))
        .select("*", inline(array(*map(match_field, fields))))
        .withColumn("stated", explode("found"))
    )


def _extract_with_model(
    documents: DataFrame, fields: Sequence[Field], model: TextModel
) -> DataFrame:
    field_descriptions = ", ".join(f"{field.name} ({field.label})" for field in fields)
    instruction = (
        f"Reply with one JSON object with these members: {field_descriptions}. Give each value as a string, copied "
        "exactly from the passage with its sign and scale word, or null if the passage does not state it.\n\n"
    )
    chunk_text = col("chunk_text")
    raw_value = col("stated")
    field_names = [field.name for field in fields]
    chunks = chunk_documents(documents, ["doc_id", "table_scale"], MODEL_PASSAGE_WORDS)
    extracted = extract_columns_with_model(
        chunks,
        concat(lit(instruction), chunk_text),
        model,
        dict.fromkeys(field_names, "string"),
    )
    # A value at the end of a full chunk may be missing its scale word; the next chunk has the complete value.
    is_truncated = (col("word_count") == MODEL_PASSAGE_WORDS) & chunk_text.endswith(
        raw_value
    )
    values = extracted.unpivot(
        ["doc_id", "table_scale", "chunk_no", "word_count", "chunk_text"],
        field_names,
        "field",
        "stated",
    )
    sentence = get(
        F.filter(
            split(chunk_text, SENTENCE_END),
            lambda candidate: candidate.contains(raw_value),
        ),
        0,
    )
    with_sentences = values.where(~is_truncated).withColumns(
        {"place": col("chunk_no"), "sentence": sentence}
    )
    return with_sentences.dropna(subset="sentence")


def _parse_figure(fields: Sequence[Field]) -> Column:
    """Parse ``stated`` as a number using ``sentence`` for context. Unparseable or per-share values become null."""
    raw_value = col("stated")
    sentence = col("sentence")
    before, after = (split_part(sentence, raw_value, lit(part)) for part in (1, 2))

    def has_kind(kind: str) -> Column:
        return col("field").isin([field.name for field in fields if field.kind == kind])

    loss_pattern = _alternation_pattern(
        ["a loss", *(name for field in fields for name in field.opposites)]
    )
    amount = parse_prose_millions(
        raw_value, when(sentence.rlike(TABLE_ROW), col("table_scale"))
    )
    signed_amount = when(
        before.rlike(rf"(?i){loss_pattern}(?:{SCOPE_QUALIFIER})?{CONNECTOR_PATTERN}\z"),
        -F.abs(amount),
    ).otherwise(amount)
    integer_values = (
        when(has_kind(kind), FIELD_TYPES[kind].read(raw_value))
        for kind in ("year", "integer")
    )
    return coalesce(
        when(has_kind("money") & ~after.rlike(PER_SHARE), signed_amount),
        *integer_values,
    )


def extract_from_prose(
    documents: DataFrame,
    fields: Sequence[Field] = FILING_FIELDS + NARRATIVE_FIELDS,
    model: TextModel | None = None,
) -> DataFrame:
    """Extract the distinct values per document and field, each with the first ``sentence`` containing it.

    With a ``model``, the full text is processed in chunks, and values not found in the source chunk are
    discarded. Otherwise, regexes match phrases such as "net sales were $4.1 billion", with lower recall.

    ``stated`` is the raw text and ``figure`` is the parsed number, with monetary amounts in USD millions.
    Amounts without a scale word are read as dollars in sentences and use the document's declared scale in
    tables. Per-share amounts are excluded. ``is_primary`` marks the first value per field, preferring
    values without a "for ..." scope qualifier such as a segment.
    """
    with_scale = documents.select(
        "doc_id", "text", evaluate_once(_table_scale()).alias("table_scale")
    )
    extracted = (
        _extract_with_regex(with_scale, fields)
        if model is None
        else _extract_with_model(with_scale, fields, model)
    )
    is_text = col("field").isin(
        [field.name for field in fields if field.kind == "string"]
    ) & (col("stated") != "")
    has_scope_qualifier = col("sentence").rlike(
        rf"(?i)(?:{'|'.join(map(_field_name_pattern, fields))}) for (?!the (?:\w+ )?year|fiscal)"
    )
    first_mention = F.min(
        struct(has_scope_qualifier, "place", strip(col("sentence")).alias("sentence"))
    ).alias("first")
    values = extracted.withColumn("figure", _parse_figure(fields)).where(
        isnotnull("figure") | is_text
    )
    rank = row_number().over(
        Window.partitionBy("doc_id", "field").orderBy(
            "first", instr("first.sentence", col("stated"))
        )
    )
    return (
        values.groupBy("doc_id", "field", "stated", "figure")
        .agg(first_mention)
        .select("*", "first.sentence", (rank == 1).alias("is_primary"))
        .withColumn("method", lit("pattern" if model is None else "model"))
        .drop("first")
    )
