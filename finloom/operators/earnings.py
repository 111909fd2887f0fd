"""Quarterly earnings analytics. ``latest_facts`` is always the output of ``current_facts``."""

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, inline, isnotnull, lit, struct, when

from finloom.functions.columns import non_null_array
from finloom.functions.numbers import comparable_ratio, growth_rate, ratio
from finloom.operators.facts import (
    MIDPOINT_TYPE,
    QUARTER,
    filter_company_level,
    midpoint,
    agg_fact_value,
    filter_reported,
    pivot_reported_metrics,
    with_offset_quarters,
)
from finloom.operators.joins import lookup_join

SCORED_METRICS = (
    "revenue",
    "eps_diluted",
    "gross_margin",
    "operating_margin",
    "free_cash_flow",
)
GUIDED_METRICS = ("revenue", "eps_diluted")
SCORECARD_LINE = (
    f"struct<line_item string, reported {MIDPOINT_TYPE}, consensus {MIDPOINT_TYPE}, "
    f"last_year {MIDPOINT_TYPE}, last_quarter {MIDPOINT_TYPE}>"
)
SEGMENT = ["ticker", "segment"]
DAYS_PER_QUARTER = 91
MILLION = 1_000_000

# Measure name -> (scale factor, numerator metric, denominator metric).
UNIT_ECONOMICS = {
    "arpu": (MILLION, "revenue", "users"),
    "utilization": (1, "capacity_used", "capacity_total"),
    "bookings_to_backlog": (1, "bookings", "backlog"),
    "inventory_days": (DAYS_PER_QUARTER, "inventory", "cogs"),
}

# Flag name -> (color, metric, operator comparing the current quarter with the prior quarter).
SIGNALS = {
    "fcf_conversion_up": ("green", "fcf_conversion", operator.gt),
    "backlog_durable": ("green", "backlog", operator.ge),
    "pricing_power": ("green", "gross_margin", operator.gt),
    "incremental_margin_down": ("red", "incremental_margin", operator.lt),
    "dso_up": ("red", "days_sales_outstanding", operator.gt),
    "inventory_build": ("red", "inventory_days", operator.gt),
}


def _growth_columns(value_col: str) -> list[Column]:
    return [
        growth_rate(F.col(value_col), F.col(f"last_quarter.{value_col}")).alias("qoq"),
        growth_rate(F.col(value_col), F.col(f"last_year.{value_col}")).alias("yoy"),
    ]


def period_growth(latest_facts: DataFrame) -> DataFrame:
    """Compute quarter-over-quarter and year-over-year growth for every reported metric."""
    amounts = filter_reported(latest_facts).select(
        *QUARTER, "segment", "metric", "amount"
    )
    with_offsets = with_offset_quarters(
        amounts, [*SEGMENT, "metric"], last_quarter=-1, last_year=-4
    )
    return with_offsets.select(*amounts.columns, *_growth_columns("amount"))


def earnings_scorecard(latest_facts: DataFrame) -> DataFrame:
    """Compare five results and two guidance midpoints with consensus, giving seven rows per reported quarter.

    Guidance issued with a quarter's results applies to the next quarter, so it is compared with
    that quarter's consensus and prior periods.
    """
    quarters = (
        filter_company_level(latest_facts)
        .groupBy(*QUARTER)
        .agg(
            agg_fact_value("reported", value=lit(True)).alias("has_report"),
            *(
                agg_fact_value("reported", metric).alias(f"reported_{metric}")
                for metric in SCORED_METRICS
            ),
            *(
                agg_fact_value("consensus", metric).alias(f"consensus_{metric}")
                for metric in SCORED_METRICS
            ),
            *(
                agg_fact_value("guidance", metric, midpoint()).alias(
                    f"guidance_{metric}"
                )
                for metric in GUIDED_METRICS
            ),
        )
    )

    def build_line(
        item: str, value: str, consensus: str, last_year: str, last_quarter: str
    ) -> Column:
        return struct(lit(item), value, consensus, last_year, last_quarter).cast(
            SCORECARD_LINE
        )

    result_lines = [
        build_line(
            m,
            f"reported_{m}",
            f"consensus_{m}",
            f"back4.reported_{m}",
            f"back1.reported_{m}",
        )
        for m in SCORED_METRICS
    ]
    guidance_lines = [
        build_line(
            f"guidance_{m}",
            f"next.guidance_{m}",
            f"next.consensus_{m}",
            f"back3.reported_{m}",
            f"reported_{m}",
        )
        for m in GUIDED_METRICS
    ]
    with_offsets = with_offset_quarters(
        quarters, ["ticker"], next=1, back1=-1, back3=-3, back4=-4
    ).where("has_report")
    actual = F.col("reported")
    expected = F.col("consensus")
    verdict = (
        when(actual > expected, "Beat")
        .when(actual < expected, "Miss")
        .when(actual == expected, "Inline")
    )
    return with_offsets.select(
        *QUARTER, inline(array(*result_lines, *guidance_lines))
    ).select(
        *QUARTER,
        "line_item",
        "reported",
        "consensus",
        verdict.otherwise("NA").alias("verdict"),
        (100 * growth_rate(actual, F.col("last_year"))).alias("yoy_pct"),
        (100 * growth_rate(actual, F.col("last_quarter"))).alias("qoq_pct"),
    )


def segment_mix(latest_facts: DataFrame) -> DataFrame:
    """Compute each segment's revenue growth, share of total segment revenue and mix shift in percentage points."""
    revenue = (
        filter_reported(latest_facts)
        .where(
            (F.col("metric") == "revenue")
            & F.col("segment").isNotNull()
            & F.col("amount").isNotNull()
        )
        .select(*QUARTER, "segment", F.col("amount").alias("revenue"))
    )
    totals = revenue.groupBy(*QUARTER).agg(F.sum("revenue").alias("total"))
    shares = lookup_join(revenue, totals, QUARTER).select(
        *revenue.columns, ratio(F.col("revenue"), F.col("total")).alias("revenue_share")
    )
    return with_offset_quarters(shares, SEGMENT, last_quarter=-1, last_year=-4).select(
        *shares.columns,
        *_growth_columns("revenue"),
        expr("100 * (revenue_share - last_quarter.revenue_share)").alias("shift_qoq"),
        expr("100 * (revenue_share - last_year.revenue_share)").alias("shift_yoy"),
    )


def price_volume_fx(latest_facts: DataFrame) -> DataFrame:
    """Decompose each segment's QoQ revenue change into volume, price and FX effects, in millions.

    The factors are substituted sequentially, so the effects sum to the total change.
    """
    factors = ["units_sold", "unit_price", "fx_rate"]
    facts = latest_facts.where(
        F.col("segment").isNotNull() & F.col("metric").isin(factors)
    )
    complete_quarters = pivot_reported_metrics(
        facts, [*QUARTER, "segment"], factors
    ).dropna()
    with_prior = with_offset_quarters(complete_quarters, SEGMENT, before=-1).where(
        isnotnull("before")
    )

    def product_in_millions(*cols: Column) -> Column:
        return reduce(operator.mul, (col.cast("double") for col in cols)) / MILLION

    units, price, rate = map(F.col, factors)
    prior_units, prior_price, prior_rate = (
        F.col(f"before.{factor}") for factor in factors
    )
    return with_prior.select(
        *QUARTER,
        "segment",
        product_in_millions(units - prior_units, prior_price, prior_rate).alias(
            "volume_effect"
        ),
        product_in_millions(units, price - prior_price, prior_rate).alias(
            "price_effect"
        ),
        product_in_millions(units, price, rate - prior_rate).alias("fx_effect"),
        (
            product_in_millions(units, price, rate)
            - product_in_millions(prior_units, prior_price, prior_rate)
        ).alias("total_change"),
    )


def unit_economics(
    latest_facts: DataFrame, group_cols: Sequence[str] = ("ticker", "fiscal_year")
) -> DataFrame:
    """Compute ``UNIT_ECONOMICS`` per company and period as ratios of sums, skipping quarters missing either input."""

    def agg_ratio(factor: int, numerator: str, denominator: str) -> Column:
        is_complete = F.col(numerator).isNotNull() & F.col(denominator).isNotNull()
        return factor * ratio(
            *(
                F.sum(when(is_complete, F.col(metric)))
                for metric in (numerator, denominator)
            )
        )

    metrics = [
        metric for _, *operands in UNIT_ECONOMICS.values() for metric in operands
    ]
    quarters = pivot_reported_metrics(
        filter_company_level(latest_facts), QUARTER, metrics
    )
    return quarters.groupBy(*group_cols).agg(
        *(
            agg_ratio(*definition).alias(name)
            for name, definition in UNIT_ECONOMICS.items()
        )
    )


def _signal_metrics(latest_facts: DataFrame) -> DataFrame:
    metrics = [
        "revenue",
        "operating_income",
        "net_income",
        "free_cash_flow",
        "receivables",
        "inventory",
        "cogs",
    ]
    quarters = pivot_reported_metrics(
        filter_company_level(latest_facts),
        QUARTER,
        [*metrics, "backlog", "gross_margin"],
    )
    revenue, operating_income, net_income, cash_flow, receivables, inventory, cogs = (
        map(F.col, metrics)
    )
    income_change = operating_income - F.col("before.operating_income")
    revenue_change = revenue - F.col("before.revenue")
    return with_offset_quarters(quarters, ["ticker"], before=-1).select(
        *QUARTER,
        "backlog",
        "gross_margin",
        when(net_income > 0, comparable_ratio(cash_flow, net_income)).alias(
            "fcf_conversion"
        ),
        comparable_ratio(income_change, revenue_change).alias("incremental_margin"),
        comparable_ratio(DAYS_PER_QUARTER * receivables, revenue).alias(
            "days_sales_outstanding"
        ),
        comparable_ratio(DAYS_PER_QUARTER * inventory, cogs).alias("inventory_days"),
    )


def signal_flags(latest_facts: DataFrame, latest_guidance: DataFrame) -> DataFrame:
    """Derive green and red flags from quarter-over-quarter metric changes and revenue guidance cuts.

    ``latest_guidance`` is the output of ``guidance.latest_revisions``. A flag is skipped if an input is null.
    """

    def build_flag(name: str, color: str, current: Column, prior: Column) -> Column:
        return struct(
            lit(name).alias("flag"),
            lit(color).alias("color"),
            current.cast("double").alias("value_now"),
            prior.cast("double").alias("value_before"),
        )

    def evaluate_signal(
        name: str, color: str, metric: str, compare: Callable[[Column, Column], Column]
    ) -> Column:
        current = F.col(metric)
        prior = F.col(f"before.{metric}")
        return when(compare(current, prior), build_flag(name, color, current, prior))

    flags = non_null_array(
        *(evaluate_signal(name, *signal) for name, signal in SIGNALS.items())
    )
    metrics = with_offset_quarters(_signal_metrics(latest_facts), ["ticker"], before=-1)
    metric_flags = metrics.select(*QUARTER, inline(flags))
    current = F.col("midpoint")
    prior = F.col("prior_midpoint")
    cuts = latest_guidance.where((F.col("metric") == "revenue") & (current < prior))
    return metric_flags.union(
        cuts.select(
            *QUARTER, inline(array(build_flag("guidance_cut", "red", current, prior)))
        )
    )
