"""Queries over quarterly results, consensus and guidance."""

from pyspark.sql import DataFrame, SparkSession

from finloom.operators import earnings, facts, guidance
from finloom.sources.tables import read_table


def _load_issued_guidance(spark: SparkSession, data_dir: str) -> DataFrame:
    return guidance.guidance_issues(read_table(spark, data_dir, "earnings_facts"))


def current_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each fact, with monetary values in USD millions."""
    return facts.current_facts(read_table(spark, data_dir, "earnings_facts"))


def period_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quarter-over-quarter and year-over-year change for each reported metric."""
    return earnings.period_growth(current_facts(spark, data_dir))


def earnings_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each quarter's results and guidance against consensus."""
    return earnings.earnings_scorecard(current_facts(spark, data_dir))


def guidance_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest guidance for each quarter with reported actuals."""
    return guidance.guidance_vs_actual(current_facts(spark, data_dir))


def guidance_math(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the metrics implied by each guidance range, including superseded ranges."""
    revisions_df = guidance.all_revisions(_load_issued_guidance(spark, data_dir))
    return guidance.guidance_math(revisions_df, current_facts(spark, data_dir))


def segment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's growth, revenue share and mix shift."""
    return earnings.segment_mix(current_facts(spark, data_dir))


def price_volume_fx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each segment's revenue change into volume, price and currency effects."""
    return earnings.price_volume_fx(current_facts(spark, data_dir))


def unit_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per user, utilization, bookings-to-backlog ratio and inventory days by company and year."""
    return earnings.unit_economics(current_facts(spark, data_dir))


def signal_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive green and red flags from quarter-over-quarter changes in metrics."""
    latest_guidance_df = guidance.latest_revisions(
        _load_issued_guidance(spark, data_dir)
    )
    return earnings.signal_flags(current_facts(spark, data_dir), latest_guidance_df)
