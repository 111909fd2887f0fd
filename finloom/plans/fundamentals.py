"""Queries over annual filing financials: company comparisons and joins with prices."""

from pyspark.sql import DataFrame, SparkSession

from finloom.operators import filings
from finloom.operators.prices import scan_prices
from finloom.sources.tables import read_tables


def resolve_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the name or share class on each filing to one company's ticker."""
    filings_df, companies_df = read_tables(spark, data_dir, "filings_wide", "companies")
    return filings.resolve_tickers(
        filings_df.select("filing_id", "stock_symbol"), companies_df
    )


def financial_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's latest revenue, debt and cash, and the mean net income across companies."""
    return filings.financial_overview(
        *read_tables(spark, data_dir, "filings_wide", "companies")
    )


def compare_research_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank companies by research and development expense in their latest filings."""
    return filings.research_spend(
        *read_tables(spark, data_dir, "filings_wide", "companies")
    )


def prices_with_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each daily close to every filing with the same ticker."""
    prices_df, filings_df = read_tables(
        spark, data_dir, "ticker_prices", "filings_wide"
    )
    filing_cols = ["fiscal_year", "total_revenue", "net_income"]
    closes_df = scan_prices(prices_df).select("company_name", "date", "price_close")
    joined_df = filings.join_prices_filings(
        closes_df, filings_df.select("stock_symbol", "filing_id", *filing_cols)
    )
    return joined_df.select(
        "company_name", "date", "filing_id", "price_close", *filing_cols
    )


def max_close_with_filing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest close for each ticker that has a filing."""
    prices_df, filings_df = read_tables(
        spark, data_dir, "ticker_prices", "filings_wide"
    )
    return filings.max_close_with_filing(scan_prices(prices_df), filings_df)


def growth_vs_appreciation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each company's annual revenue growth with its share price appreciation."""
    prices_df, filings_df, companies_df = read_tables(
        spark, data_dir, "ticker_prices", "filings_wide", "companies"
    )
    return filings.growth_vs_appreciation(
        scan_prices(prices_df), filings_df, companies_df
    )
