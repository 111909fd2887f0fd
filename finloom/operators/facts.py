"""Quarterly facts in long format: normalization, deduplication and period-over-period comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    first,
    floor,
    lower,
    pmod,
    struct,
    trim,
    when,
)

from finloom.functions.money import normalized_unit, to_millions
from finloom.operators.versions import dedup_by_key

QUARTER = ["ticker", "fiscal_year", "fiscal_quarter"]
FACT_KEY = [*QUARTER, "kind", "segment", "metric"]
ISSUE_ORDER = ["issued_on", "fact_id"]
AMOUNTS = ["amount", "low_amount", "high_amount"]
# One more decimal place than the amount columns, so range midpoints are exact.
MIDPOINT_TYPE = "decimal(24,5)"


def normalize_facts(facts: DataFrame) -> DataFrame:
    """Drop facts with missing or invalid keys and convert money to USD millions. Unknown units yield null amounts."""
    unit = col("unit")
    keyed_facts = facts.dropna(subset=["ticker", "fiscal_year", "kind", "metric"])
    cleaned = keyed_facts.where(col("fiscal_quarter").between(1, 4)).withColumn(
        "unit", lower(trim(unit))
    )
    return cleaned.withColumns(
        {name: to_millions(col(name), unit) for name in AMOUNTS}
        | {"unit": normalized_unit(unit)}
    )


def current_facts(facts: DataFrame) -> DataFrame:
    """Return the latest version of each reported, consensus and guidance fact."""
    latest = dedup_by_key(normalize_facts(facts), FACT_KEY, ISSUE_ORDER)
    return latest.select(*FACT_KEY, "fact_id", *AMOUNTS, "unit")


def filter_company_level(facts: DataFrame) -> DataFrame:
    """Return company-level facts (those with no segment)."""
    return facts.where(col("segment").isNull())


def filter_reported(facts: DataFrame) -> DataFrame:
    """Return reported facts, excluding estimates and guidance."""
    return facts.where(col("kind") == "reported")


def shift_quarter(df: DataFrame, offset: int) -> DataFrame:
    """Shift the fiscal year and quarter by ``offset`` quarters. Both become null if the quarter is not 1-4."""
    index = when(
        col("fiscal_quarter").between(1, 4),
        expr("fiscal_year * 4L + fiscal_quarter - 1") + offset,
    )
    return df.withColumns(
        {
            "fiscal_year": floor(index / 4).try_cast("int"),
            "fiscal_quarter": (pmod(index, 4) + 1).cast("int"),
        }
    )


def midpoint() -> Column:
    """Return the midpoint of a fact's guidance range."""
    return ((col("low_amount") + col("high_amount")) / 2).cast(MIDPOINT_TYPE)


def agg_fact_value(
    kind: str, metric: str | None = None, value: Column | None = None
) -> Column:
    """Build an aggregate that picks the amount (or ``value``) of a group's single current fact by kind and metric."""
    condition = col("kind") == kind
    if metric is not None:
        condition &= col("metric") == metric
    return F.max(when(condition, col("amount") if value is None else value))


def pivot_reported_metrics(
    latest_facts: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Pivot ``metrics`` into columns, with one row per key that has any reported fact."""
    return (
        filter_reported(latest_facts)
        .groupBy(*keys)
        .agg(*(agg_fact_value("reported", metric).alias(metric) for metric in metrics))
    )


def with_offset_quarters(
    df: DataFrame, partition_cols: Sequence[str], **offsets: int
) -> DataFrame:
    """Add a struct column per named offset with the values that many quarters ahead, or null if that quarter is missing.

    Each window partition has one row per quarter, so its size is bounded by the number of quarters.
    """
    values = first(
        struct(
            *(name for name in df.columns if name not in (*QUARTER, *partition_cols))
        )
    )
    window = Window.partitionBy(*partition_cols).orderBy(
        expr("fiscal_year * 4L + fiscal_quarter")
    )
    return df.withColumns(
        {
            name: values.over(window.rangeBetween(offset, offset))
            for name, offset in offsets.items()
        }
    )
