"""Queries over profit-and-loss lines and budgets."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from finloom.jobs.ledger import BudgetStore, build_clean_gold, build_silver
from finloom.operators import pnl
from finloom.operators.budget import merge_outcomes
from finloom.operators.expectations import expectation_report
from finloom.operators.spellings import cluster_spellings
from finloom.sources.location import Location
from finloom.sources.tables import read_table, read_text_table
from finloom.sources.warehouse import Warehouse

# Revisions received before this timestamp form the initial budget table; the rest are merged into it.
BUDGET_CUTOFF = datetime(2024, 7, 1, tzinfo=UTC)


def pnl_silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the rows with parseable revenue, and report how many were dropped."""
    raw_df = read_text_table(spark, data_dir, "pnl_raw").select(
        "line_id", "period", "business_segment", "revenue"
    )
    silver_df, _ = build_silver(raw_df, Warehouse.scratch(spark))
    return silver_df


def clean_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each revenue string into a currency and an amount."""
    return pnl.clean_money(
        read_text_table(spark, data_dir, "pnl_raw").select("line_id", "revenue")
    )


def standardize_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each row's segment to its canonical name, and flag unknown spellings."""
    return pnl.standardize_segments(
        read_table(spark, data_dir, "pnl_raw").select("line_id", "business_segment")
    )


def cluster_segment_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster segment spellings by edit distance, without a predefined list of variants."""
    return cluster_spellings(read_table(spark, data_dir, "pnl_raw"), "business_segment")


def pnl_expectation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that pass and fail each data quality rule."""
    return expectation_report(
        read_text_table(spark, data_dir, "pnl_raw"), pnl.quality_rules()
    )


def pnl_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor monthly loads for drift in volume, dropped rows, customers and typical revenue."""
    return pnl.monthly_load_metrics(read_table(spark, data_dir, "pnl_raw"))


def dedup_pnl_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest version of each line."""
    return pnl.latest_lines(read_table(spark, data_dir, "pnl_raw"))


def dedup_pnl_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate rows by content, regardless of line ID."""
    return pnl.dedup_lines_by_content(read_table(spark, data_dir, "pnl_raw"))


def pnl_clean_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest cleaned lines by canonical segment, period and currency, and quarantine invalid lines."""
    return build_clean_gold(
        read_table(spark, data_dir, "pnl_raw"), Warehouse.scratch(spark)
    )


def _load_budget_at_cutoff(
    spark: SparkSession, data_dir: str
) -> tuple[BudgetStore, DataFrame]:
    """Build the budget store as of the cutoff, and return it with the revisions received since."""
    revisions_df = read_table(spark, data_dir, "budget_revisions")
    is_before_cutoff = col("received_at") < BUDGET_CUTOFF
    store = BudgetStore(Location.scratch(spark, "budget"))
    store.merge(revisions_df.where(is_before_cutoff))
    return store, revisions_df.where(~is_before_cutoff)


def budget_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the revisions since mid-2024 into the budget table, and return each line's merge outcome."""
    store, updates_df = _load_budget_at_cutoff(spark, data_dir)
    before_df = store.lines.read()
    return merge_outcomes(before_df, store.merge(updates_df))


def budget_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the budget revisions since mid-2024, and publish the resulting inserts, deletes and updates."""
    store, updates_df = _load_budget_at_cutoff(spark, data_dir)
    return store.merge_and_publish(updates_df, batch_id=0)
