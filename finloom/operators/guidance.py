"""Compare management guidance with prior guidance, consensus and reported results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    greatest,
    least,
    lit,
    min_by,
    when,
)

from finloom.functions.numbers import growth_rate
from finloom.operators.facts import (
    ISSUE_ORDER,
    MIDPOINT_TYPE,
    QUARTER,
    filter_company_level,
    midpoint,
    agg_fact_value,
    filter_reported,
    normalize_facts,
    shift_quarter,
    with_offset_quarters,
)
from finloom.operators.joins import lookup_join
from finloom.operators.ordering import top_per_key, with_previous
from finloom.operators.transcripts import guidance_ranges

GUIDANCE_KEY = [*QUARTER, "metric"]


def guidance_issues(facts: DataFrame) -> DataFrame:
    """Return the deduplicated history of company-level guidance, with the ``midpoint`` of each range."""
    guidance = filter_company_level(normalize_facts(facts)).where(
        col("kind") == "guidance"
    )
    return (
        guidance.select(*GUIDANCE_KEY, *ISSUE_ORDER, midpoint().alias("midpoint"))
        .dropna(subset="midpoint")
        .distinct()
    )


def all_revisions(history: DataFrame) -> DataFrame:
    """Return every guidance revision with the ``prior_midpoint`` it replaced."""
    return with_previous(
        history, GUIDANCE_KEY, ISSUE_ORDER, "midpoint", "prior_midpoint"
    )


def latest_revisions(history: DataFrame) -> DataFrame:
    """Return the latest guidance revision per quarter and metric, with the ``prior_midpoint`` it replaced."""
    latest_two = top_per_key(
        history, GUIDANCE_KEY, [desc_nulls_last(name) for name in ISSUE_ORDER], 2, "age"
    )
    return latest_two.groupBy(*GUIDANCE_KEY).agg(
        min_by("fact_id", "age").alias("fact_id"),
        min_by("midpoint", "age").alias("midpoint"),
        F.max(when(col("age") == 2, col("midpoint"))).alias("prior_midpoint"),
    )


def guidance_math(revisions: DataFrame, latest_facts: DataFrame) -> DataFrame:
    """Compute each midpoint's implied growth, margin effect and differences from prior guidance and consensus."""
    quarters = (
        filter_company_level(latest_facts)
        .groupBy(*GUIDANCE_KEY)
        .agg(
            agg_fact_value("reported").alias("reported"),
            agg_fact_value("consensus").alias("consensus"),
            agg_fact_value("guidance", value=lit(True)).alias("is_guided"),
        )
    )
    benchmarks = with_offset_quarters(
        quarters, ["ticker", "metric"], last_quarter=-1, last_year=-4
    ).where("is_guided")
    midpoint_col = col("midpoint")
    margin_effect = when(
        col("metric") == "operating_margin", midpoint_col - col("last_year.reported")
    )
    return lookup_join(revisions, benchmarks, GUIDANCE_KEY).select(
        "fact_id",
        *GUIDANCE_KEY,
        "midpoint",
        (midpoint_col - col("prior_midpoint"))
        .cast(MIDPOINT_TYPE)
        .alias("change_vs_prior"),
        (midpoint_col - col("consensus")).cast(MIDPOINT_TYPE).alias("gap_to_consensus"),
        growth_rate(midpoint_col, col("last_quarter.reported")).alias("implied_qoq"),
        growth_rate(midpoint_col, col("last_year.reported")).alias("implied_yoy"),
        margin_effect.cast(MIDPOINT_TYPE).alias("margin_effect"),
    )


def guidance_vs_actual(latest_facts: DataFrame) -> DataFrame:
    """Classify quarterly results as below, within or above the latest guidance, with the gap to its midpoint."""
    comparison = (
        filter_company_level(latest_facts)
        .groupBy(*GUIDANCE_KEY)
        .agg(
            agg_fact_value("guidance", value=least("low_amount", "high_amount")).alias(
                "range_low"
            ),
            agg_fact_value(
                "guidance", value=greatest("low_amount", "high_amount")
            ).alias("range_high"),
            agg_fact_value("guidance", value=midpoint()).alias("midpoint"),
            agg_fact_value("reported").alias("reported"),
        )
    )
    gap = (col("reported") - col("midpoint")).cast(MIDPOINT_TYPE)
    return comparison.dropna(subset="midpoint").withColumns(
        {"outcome": _guidance_outcome(), "gap": gap}
    )


def spoken_guidance_vs_actual(calls: DataFrame, latest_facts: DataFrame) -> DataFrame:
    """Compare guidance ranges from earnings calls with the next quarter's results, including citations."""
    call_guidance = guidance_ranges(calls).join(
        shift_quarter(calls.select("doc_id", *QUARTER), 1), "doc_id"
    )
    actuals = filter_reported(filter_company_level(latest_facts)).select(
        *GUIDANCE_KEY, col("amount").cast("double").alias("reported")
    )
    comparison = lookup_join(
        call_guidance.replace("eps", "eps_diluted", "metric"), actuals, GUIDANCE_KEY
    )
    gap = F.round(col("reported") - col("midpoint"), 5)
    guidance_cols = ["citation", "range_low", "range_high", "midpoint"]
    return comparison.select(
        "doc_id", "line_no", "range_no", *GUIDANCE_KEY, *guidance_cols, "reported"
    ).withColumns({"outcome": _guidance_outcome(), "gap": gap})


def _guidance_outcome() -> Column:
    actual = col("reported")
    return (
        when(actual.isNull(), "unreported")
        .when(actual < col("range_low"), "below")
        .when(actual > col("range_high"), "above")
        .otherwise("within")
    )
