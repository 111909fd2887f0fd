"""Build memo lines from quarterly financial facts. Missing values are rendered as ``null``, never inferred."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    format_string,
    initcap,
    inline,
    lit,
    map_from_arrays,
    struct,
    when,
)

from finloom.functions.columns import string_array
from finloom.functions.formatting import (
    fill,
    format_decimal,
    percent,
    plain_decimal,
    format_signed,
)
from finloom.functions.text import null_to_empty, words
from finloom.operators import earnings
from finloom.operators.earnings import GUIDED_METRICS, SCORED_METRICS
from finloom.operators.facts import QUARTER, current_facts, shift_quarter
from finloom.operators.guidance import guidance_issues, guidance_math, latest_revisions
from finloom.operators.joins import lookup_join
from finloom.session import run_concurrently, materialize_all

METRIC_LABELS = {
    "revenue": "Revenue",
    "eps_diluted": "Diluted EPS",
    "gross_margin": "Gross margin",
    "operating_margin": "Operating margin",
    "free_cash_flow": "Free cash flow",
}
LINE_ITEMS = {metric: METRIC_LABELS[metric] for metric in SCORED_METRICS} | {
    f"guidance_{metric}": f"{METRIC_LABELS[metric]} guidance"
    for metric in GUIDED_METRICS
}
# Regex for the citation that identifies the source quarter of a detailed line.
FACT_SOURCE = r"\[facts -?[0-9]+ Q[1-4]\]"
LINE_SCHEMA = "struct<rank: double, name: string, text: string, mark: string, amount: decimal(28,4), headline: string>"


def format_with_nulls(template: str, *values: Column) -> Column:
    """Format ``template`` like ``fill``, but render missing values as the string "null"."""
    return format_string(template.replace("%", "%%").replace("{}", "%s"), *values)


def collapse_whitespace(text: Column) -> Column:
    """Collapse whitespace to single spaces so that ``text`` cannot break a memo's structure."""
    return array_join(words(text), " ")


def _display_label(name: Column, labels: dict[str, str]) -> Column:
    return coalesce(
        map_from_arrays(string_array(labels), string_array(labels.values()))[name],
        collapse_whitespace(name),
    )


def _build_lines(
    df: DataFrame,
    section: str,
    rank: Column,
    name: Column,
    text: Column,
    **optional_fields: Column,
) -> DataFrame:
    line = struct(
        rank,
        name,
        text,
        *(
            optional_fields.get(key, lit(None))
            for key in ("mark", "amount", "headline")
        ),
    )
    source = fill("[facts {} Q{}]", col("fiscal_year"), col("fiscal_quarter")).alias(
        "source"
    )
    return df.select(
        *QUARTER,
        lit(section).alias("section"),
        source,
        inline(array(line.cast(LINE_SCHEMA))),
    )


def _scorecard_lines(latest_facts: DataFrame) -> DataFrame:
    line_item = col("line_item")
    verdict = col("verdict")
    label = _display_label(line_item, LINE_ITEMS)
    actual = plain_decimal(col("reported"))
    yoy = percent(col("yoy_pct"))
    consensus = coalesce(plain_decimal(col("consensus")), lit("NA"))
    table_row = format_with_nulls(
        "| {} | {} | {} | {} | {} | {} |",
        label,
        actual,
        consensus,
        verdict,
        yoy,
        percent(col("qoq_pct")),
    )
    rank = array_position(string_array(LINE_ITEMS), line_item)
    headline = format_with_nulls("{}, {} YoY", actual, yoy)
    return _build_lines(
        earnings.earnings_scorecard(latest_facts),
        "scorecard",
        rank,
        label,
        table_row,
        mark=verdict,
        headline=headline,
    )


def _segment_lines(latest_facts: DataFrame, detailed: bool) -> DataFrame:
    segments = earnings.segment_mix(latest_facts)
    name = collapse_whitespace(col("segment"))
    revenue = col("revenue")
    bullet = format_with_nulls(
        "- {}: revenue {}, {} YoY, {} QoQ; share {}, shifted {} points YoY, {} QoQ",
        name,
        plain_decimal(revenue),
        percent(100 * col("yoy")),
        percent(100 * col("qoq")),
        format_decimal(col("revenue_share"), "0.0%"),
        format_signed(col("shift_yoy")),
        format_signed(col("shift_qoq")),
    )
    if detailed:
        segments = segments.join(
            earnings.price_volume_fx(latest_facts), [*QUARTER, "segment"], "left"
        )
        effects = (
            format_signed(col(f"{factor}_effect"))
            for factor in ("volume", "price", "fx")
        )
        bullet = concat(
            bullet, null_to_empty(fill("; volume {}, price {}, FX {}", *effects))
        )
    return _build_lines(segments, "segments", -revenue, name, bullet, amount=revenue)


def _economics_lines(latest_facts: DataFrame) -> DataFrame:
    metrics = (format_decimal(col(name), "0.##") for name in earnings.UNIT_ECONOMICS)
    bullet = format_with_nulls(
        "- Unit economics: USD {} per user, utilization {}, bookings to backlog {}, inventory days {}",
        *metrics,
    )
    return _build_lines(
        earnings.unit_economics(latest_facts, QUARTER),
        "economics",
        lit(0),
        lit("Unit economics"),
        bullet,
    )


def _guidance_lines(latest_facts: DataFrame, latest_guidance: DataFrame) -> DataFrame:
    """Build guidance lines keyed by the quarter of the call, which is one quarter before the guided period."""
    metric = col("metric")
    label = _display_label(col("metric"), METRIC_LABELS)
    margin_suffix = format_with_nulls(
        "; margin effect {} points", plain_decimal(col("margin_effect"))
    )
    bullet = format_with_nulls(
        "- {}: midpoint {}, implying {} YoY, {} QoQ; against prior guidance {}, against consensus {}{}",
        label,
        plain_decimal(col("midpoint")),
        percent(100 * col("implied_yoy")),
        percent(100 * col("implied_qoq")),
        plain_decimal(col("change_vs_prior")),
        plain_decimal(col("gap_to_consensus")),
        when(metric == "operating_margin", margin_suffix).otherwise(""),
    )
    rank = -array_position(string_array(reversed(METRIC_LABELS)), metric)
    # Guidance is only compared with facts for the same metric, so filter out the rest before the shuffle.
    guided_facts = lookup_join(
        latest_facts, latest_guidance.select("metric").distinct(), ["metric"], "inner"
    )
    return shift_quarter(
        _build_lines(
            guidance_math(latest_guidance, guided_facts),
            "guidance",
            rank,
            label,
            bullet,
        ),
        -1,
    )


def _flag_lines(latest_facts: DataFrame, latest_guidance: DataFrame) -> DataFrame:
    color, flag = col("color"), col("flag")
    previous_value = plain_decimal(col("value_before"))
    current_value = plain_decimal(col("value_now"))
    bullet = format_with_nulls(
        "- {}: {}, from {} to {}", initcap(color), flag, previous_value, current_value
    )
    return _build_lines(
        earnings.signal_flags(latest_facts, latest_guidance),
        "flags",
        color == "red",
        flag,
        bullet,
        mark=color,
    )


def memo_lines(facts: DataFrame, *, detailed: bool = False) -> DataFrame:
    """Return one row per quarter, ``section`` and line, with its ``text``, ``rank`` in the section and ``source``.

    ``detailed`` adds each segment's volume, price and currency effects, and the quarter's unit economics.
    """
    # Segment metrics other than revenue are only needed for detailed lines.
    required_facts = (
        facts
        if detailed
        else facts.where(col("segment").isNull() | (col("metric") == "revenue"))
    )
    latest_facts, latest_guidance = materialize_all(
        current_facts(required_facts), latest_revisions(guidance_issues(facts))
    )
    builders = [
        lambda: _scorecard_lines(latest_facts),
        lambda: _segment_lines(latest_facts, detailed),
        lambda: _guidance_lines(latest_facts, latest_guidance),
        lambda: _flag_lines(latest_facts, latest_guidance),
        *[lambda: _economics_lines(latest_facts)] * detailed,
    ]
    return reduce(DataFrame.union, run_concurrently(facts.sparkSession, builders))
