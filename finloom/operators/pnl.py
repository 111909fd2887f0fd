"""Clean and aggregate profit-and-loss line items.

There are two pipelines. The basic one, ``silver`` and ``gold``, parses only dollar amounts and does not
deduplicate rows or standardize segment names. The full one, ``clean_lines`` and ``aggregate_gold_revenue``,
does both and supports multiple currencies.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    lit,
    percentile_approx,
    trunc,
    when,
    xxhash64,
)

from finloom.functions.columns import evaluate_once
from finloom.functions.dates import utc_date
from finloom.functions.money import dollar_amount, money_amount, money_currency
from finloom.functions.text import full_match, normalize_spelling
from finloom.operators.expectations import Rules, expect_or_drop, first_failed_rule
from finloom.operators.joins import lookup_join
from finloom.operators.versions import dedup_by_content, dedup_by_key

CONTENT_COLUMNS = [
    "period",
    "business_segment",
    "region",
    "customer",
    "product",
    "revenue",
    "cogs",
    "remark",
]
GOLD_KEY = ["business_segment", "period"]
SILVER_RULES = {"valid_revenue": "revenue_amount IS NOT NULL"}
CLEAN_RULES = {
    "has_line_id": "line_id IS NOT NULL",
    "readable_money": "amount IS NOT NULL",
}

# The four canonical business segment names and their known aliases.
SEGMENT_VARIANTS = {
    "Professional Services": ("Prof-Svcs", "Prof. Services", "PROF_SVC", "PS"),
    "Software & Services": ("SW & Svcs", "software and services", "SWS"),
    "Compute Hardware": ("Compute HW", "CHW"),
    "Cloud Platform": ("CP", "CLOUD_PLAT"),
}

# Sketch sizes for load metrics: about 0.6% distinct count error and 0.05% quantile rank error.
CUSTOMER_SKETCH_BITS = 15
QUANTILE_ACCURACY = 2_000


def silver(bronze: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Parse ``revenue_amount`` and drop rows where parsing fails. ``observation`` records the dropped count."""
    parsed = bronze.withColumn(
        "revenue_amount", evaluate_once(dollar_amount(col("revenue")))
    )
    return expect_or_drop(parsed, SILVER_RULES, observation)


def gold(silver_rows: DataFrame) -> DataFrame:
    """Sum revenue by raw segment and period values, without currency conversion."""
    return silver_rows.groupBy(*GOLD_KEY).agg(
        F.sum("revenue_amount").alias("total_revenue_usd")
    )


def clean_money(rows: DataFrame, column: str = "revenue") -> DataFrame:
    """Parse text such as ``SGD $5`` or ``€1.2M`` into ``currency`` and ``amount``; both are null on failure."""
    text = col(column)
    currency = when(col("amount").isNotNull(), money_currency(text))
    return rows.withColumn("amount", money_amount(text)).select(
        *rows.columns, currency.alias("currency"), "amount"
    )


def _standard_name(raw_name: Column, variants: Mapping[str, Sequence[str]]) -> Column:
    # The normalized literals are constant-folded during query planning.
    alias_pairs = [
        (variant, name)
        for name, aliases in variants.items()
        for variant in (name, *aliases)
    ]
    normalized_aliases = array(
        *(normalize_spelling(lit(variant)) for variant, _ in alias_pairs)
    )
    match_position = array_position(
        normalized_aliases, normalize_spelling(raw_name)
    ).cast("int")
    return get(lit([name for _, name in alias_pairs]), match_position - 1)


def standardize_segments(
    rows: DataFrame, variants: Mapping[str, Sequence[str]] = SEGMENT_VARIANTS
) -> DataFrame:
    """Add the canonical ``segment`` name. Unknown names pass through with ``recognized`` set to false."""
    standardized = rows.withColumn(
        "_standard", _standard_name(col("business_segment"), variants)
    )
    return standardized.withColumns(
        {
            "segment": coalesce("_standard", "business_segment"),
            "recognized": isnotnull("_standard"),
        }
    ).drop("_standard")


def quality_rules() -> Rules:
    """Return the data quality rules for raw rows."""
    return {
        "valid_revenue": dollar_amount(col("revenue")).isNotNull(),
        "readable_money": money_amount(col("revenue")).isNotNull(),
        "known_segment": _standard_name(
            col("business_segment"), SEGMENT_VARIANTS
        ).isNotNull(),
        "valid_period": full_match(col("period"), "[0-9]{4}-Q[1-4]"),
        "has_line_id": col("line_id").isNotNull(),
    }


def latest_lines(raw: DataFrame) -> DataFrame:
    """Return the latest ingested record per non-null ``line_id``, with its record count in ``copies``."""
    return dedup_by_key(
        raw.where(col("line_id").isNotNull()),
        ["line_id"],
        ["ingested_at", *CONTENT_COLUMNS],
        "copies",
    )


def dedup_lines_by_content(raw: DataFrame) -> DataFrame:
    """Deduplicate rows by content, including rows re-ingested under a different ``line_id``."""
    return dedup_by_content(raw, CONTENT_COLUMNS, ["line_id", "ingested_at"])


def clean_lines(raw: DataFrame) -> DataFrame:
    """Parse amounts and standardize segments for the latest version of each line and rows with no ``line_id``.

    ``rejected_by`` names the failed rule, if any, that excludes a row from the totals. If the latest
    version of a line is rejected, there is no fallback to an older one.
    """
    null_id_rows = raw.where(col("line_id").isNull()).withColumn("copies", lit(1))
    lines = standardize_segments(
        clean_money(latest_lines(raw).unionByName(null_id_rows))
    )
    return lines.withColumn("rejected_by", first_failed_rule(CLEAN_RULES))


def aggregate_gold_revenue(valid_lines: DataFrame) -> DataFrame:
    """Sum exact revenue by canonical segment, period and currency. Totals never mix currencies."""
    return valid_lines.groupBy("segment", "period", "currency").agg(
        count("*").alias("line_count"), F.sum("amount").alias("total_revenue")
    )


def with_customer_master(rows: DataFrame, master: DataFrame) -> DataFrame:
    """Enrich rows with customer name, industry and product family.

    The master table contains duplicate customers and products, so it is first aggregated to one row per
    join key to preserve the input row count. Conflicts are resolved by taking the maximum value.
    """
    customers = master.groupBy("customer").agg(
        F.max("customer_name").alias("customer_name"),
        F.max("industry").alias("industry"),
        lit(True).alias("known_customer"),
    )
    products = master.groupBy("product").agg(
        F.max("product_family").alias("product_family")
    )
    enriched = lookup_join(
        lookup_join(rows, customers, ["customer"]), products, ["product"]
    )
    added_cols = ["customer_name", "industry", "product_family", "known_customer"]
    return enriched.fillna({"known_customer": False}).select(*rows.columns, *added_cols)


def monthly_load_metrics(raw: DataFrame) -> DataFrame:
    """Compute exact row counts and approximate customer counts and revenue quantiles per ingestion month.

    Sketches are fixed-size and mergeable, so each task shuffles only a few kilobytes per month,
    regardless of data volume.
    """
    loads = raw.select(
        trunc(utc_date(col("ingested_at")), "month").alias("load_month"),
        # Hash the name because the HLL sketch ignores empty strings.
        when(col("customer").isNotNull(), xxhash64("customer")).alias("customer"),
        dollar_amount(col("revenue")).alias("amount"),
    )
    quantiles = percentile_approx("amount", [0.5, 0.99], QUANTILE_ACCURACY)
    return loads.groupBy("load_month").agg(
        count("*").alias("row_count"),
        count_if(col("amount").isNull()).alias("dropped_rows"),
        hll_sketch_estimate(hll_sketch_agg("customer", CUSTOMER_SKETCH_BITS)).alias(
            "customers"
        ),
        quantiles[0].alias("median_revenue"),
        quantiles[1].alias("p99_revenue"),
    )
