"""Extract remarks, themes and guidance from earnings call transcripts, each with its citation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    greatest,
    instr,
    least,
    lower,
    posexplode,
    regexp_extract,
    substr,
    when,
)

from finloom.functions.columns import non_null_array
from finloom.functions.numbers import GROUPED_DECIMAL
from finloom.functions.text import (
    CITATION,
    find_all,
    contains_any,
    lines,
    strip,
    terms,
    remove_chars,
)

# Keywords used to tag a remark with each theme.
THEMES = {
    "growth": ("growth",),
    "headwinds": ("demand", "competition", "pricing", "supply", "regulation"),
    "cost_capex": ("cost", "opex", "capex"),
    "capital_allocation": ("buyback", "buybacks", "dividend", "dividends", "debt"),
}
RANGE_END = rf"\$({GROUPED_DECIMAL})( million| billion|)"
GUIDANCE_RANGE = rf"(?i)expect (revenue|capex|eps) of {RANGE_END} to {RANGE_END}"


def extract_remarks(transcripts: DataFrame) -> DataFrame:
    """Parse lines that start with a citation into ``doc_id``, ``line_no``, ``citation`` and ``remark``."""
    line = col("line")
    return (
        transcripts.select(
            "doc_id", posexplode(lines(col("text"))).alias("index", "line")
        )
        .where(line.startswith("[") & line.rlike(rf"\A{CITATION}"))
        .select(
            "doc_id",
            (col("index") + 1).alias("line_no"),
            regexp_extract(line, CITATION, 0).alias("citation"),
            strip(substr(line, instr(line, "]") + 1)).alias("remark"),
        )
    )


def transcript_themes(
    transcripts: DataFrame, themes: Mapping[str, tuple[str, ...]] = THEMES
) -> DataFrame:
    """Return one row per remark and matching theme."""
    matched_themes = non_null_array(
        *(
            when(contains_any(col("terms"), keywords), theme)
            for theme, keywords in themes.items()
        )
    )
    remarks = extract_remarks(transcripts).withColumn("terms", terms(col("remark")))
    return remarks.select(
        "doc_id",
        "line_no",
        explode(matched_themes).alias("theme"),
        "citation",
        "remark",
    )


def guidance_ranges(transcripts: DataFrame) -> DataFrame:
    """Extract the bounds and midpoint of each "expect METRIC of $A to $B" phrase, in USD millions or per share."""

    def extract_group(group: int) -> Column:
        return lower(regexp_extract("phrase", GUIDANCE_RANGE, group))

    def parse_bound(number: Column, unit: Column, fallback_unit: Column) -> Column:
        in_billions = when(unit != "", unit).otherwise(fallback_unit) == " billion"
        return concat(
            remove_chars(number, ","), when(in_billions, "E3").otherwise("")
        ).cast("double")

    first = parse_bound(extract_group(2), extract_group(3), extract_group(5))
    second = parse_bound(extract_group(4), extract_group(5), extract_group(3))
    phrases = posexplode(find_all(col("remark"), GUIDANCE_RANGE)).alias(
        "index", "phrase"
    )
    return (
        extract_remarks(transcripts)
        .select("*", phrases)
        .select(
            "doc_id",
            "line_no",
            (col("index") + 1).alias("range_no"),
            "citation",
            extract_group(1).alias("metric"),
            least(first, second).alias("range_low"),
            greatest(first, second).alias("range_high"),
            ((first + second) / 2).alias("midpoint"),
        )
    )
