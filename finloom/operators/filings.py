"""Resolve annual filings to companies and join their financial metrics with stock prices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    first,
    lit,
    lower,
    trim,
    when,
    year,
)

from finloom.functions.numbers import growth_rate, ratio
from finloom.operators.joins import lookup_join, salted_join
from finloom.operators.ordering import rank_descending
from finloom.operators.price_history import period_closes
from finloom.operators.versions import dedup_by_key
from finloom.session import materialize

AMENDMENT_ORDER = ["filed_on", "filing_id"]


def company_names(companies: DataFrame) -> DataFrame:
    """Return a ``(ticker, name)`` row for each of a company's names: its ticker, display name and aliases."""
    names = concat(array("ticker", "display_name"), coalesce("aliases", array()))
    return companies.select("ticker", explode(names).alias("name"))


def resolve_tickers(
    df: DataFrame, companies: DataFrame, name_col: str = "stock_symbol"
) -> DataFrame:
    """Add the ``ticker`` of the unique company matching ``name_col``, ignoring case and surrounding spaces.

    ``status`` is ``resolved``, ``ambiguous`` or ``unknown``. The ticker is null unless resolved.
    """

    def normalize_name(column: str) -> Column:
        return lower(trim(column)).alias("_name")

    is_unique = F.min("ticker") == F.max("ticker")
    ticker_lookup = (
        company_names(companies)
        .groupBy(normalize_name("name"))
        .agg(
            when(is_unique, F.min("ticker")).alias("ticker"),
            when(is_unique, "resolved").otherwise("ambiguous").alias("status"),
        )
        .where(col("_name") != "")
    )
    joined = lookup_join(
        df.select("*", normalize_name(name_col)), ticker_lookup, ["_name"]
    )
    return joined.drop("_name").fillna({"status": "unknown"})


def company_filings(
    filings: DataFrame, companies: DataFrame, *metrics: str
) -> DataFrame:
    """Select ``metrics`` from the filings that resolve to exactly one company."""
    selected = filings.select(
        "stock_symbol", "filing_id", "fiscal_year", "filed_on", *metrics
    )
    return (
        resolve_tickers(selected, companies)
        .dropna(subset="ticker")
        .drop("stock_symbol", "status")
    )


def latest_filings(
    filings: DataFrame, companies: DataFrame, *metrics: str
) -> DataFrame:
    """Select ``metrics`` from each company's latest filing. Nulls are not filled from older filings."""
    resolved = company_filings(filings, companies, *metrics)
    latest = dedup_by_key(resolved, ["ticker"], ["fiscal_year", *AMENDMENT_ORDER])
    return latest.select("ticker", "filing_id", "fiscal_year", *metrics)


def financial_overview(filings: DataFrame, companies: DataFrame) -> DataFrame:
    """Return each company's latest revenue, income, debt and cash, with the mean net income across companies."""
    metrics = (
        "total_revenue",
        "net_income",
        "long_term_debt",
        "cash_and_cash_equivalents",
    )
    latest = materialize(latest_filings(filings, companies, *metrics))
    debt = col("long_term_debt")
    cash = col("cash_and_cash_equivalents")
    mean_income = latest.agg(ratio(F.sum("net_income"), count("net_income"))).scalar()
    return latest.withColumns(
        {
            "net_debt": debt - cash,
            "debt_to_cash": ratio(debt, cash),
            "avg_net_income": mean_income,
        }
    )


def research_spend(filings: DataFrame, companies: DataFrame) -> DataFrame:
    """Rank companies by their latest R&D expense and include its share of revenue."""
    latest = latest_filings(filings, companies, "r_and_d_expense", "total_revenue")
    shares = latest.withColumn(
        "share_of_revenue", ratio(col("r_and_d_expense"), col("total_revenue"))
    )
    return rank_descending(
        shares.drop("total_revenue"), "r_and_d_expense", "ticker", "spend_rank"
    )


def join_prices_filings(prices: DataFrame, filings: DataFrame) -> DataFrame:
    """Join prices to filings on an exact ticker match.

    This many-to-many join repeats each price once per filing, so compute any sums before joining.
    """
    return salted_join(
        prices,
        filings.withColumnRenamed("stock_symbol", "company_name"),
        ["company_name"],
    )


def max_close_with_filing(prices: DataFrame, filings: DataFrame) -> DataFrame:
    """Return each ticker's maximum close, or null if it has no filing. Both sides are aggregated before the join."""
    max_closes = prices.groupBy("company_name").agg(F.max("price_close").alias("peak"))
    filers = filings.select(
        col("stock_symbol").alias("company_name"), lit(True).alias("files")
    ).distinct()
    return max_closes.join(filers, "company_name", "left").select(
        "company_name", when(col("files"), col("peak")).alias("max_close_price")
    )


def growth_vs_appreciation(
    prices: DataFrame, filings: DataFrame, companies: DataFrame
) -> DataFrame:
    """Compare revenue growth with the change in year-end closing price, per company and year."""
    keys = ["ticker", "fiscal_year"]
    prior_year_window = (
        Window.partitionBy("ticker")
        .orderBy(col("fiscal_year").cast("bigint"))
        .rangeBetween(-1, -1)
    )

    def with_growth(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        return df.select(
            *keys,
            value_col,
            growth_rate(col(value_col), first(value_col).over(prior_year_window)).alias(
                output_col
            ),
        )

    latest_per_year = dedup_by_key(
        company_filings(filings, companies, "total_revenue"), keys, AMENDMENT_ORDER
    )
    revenue = with_growth(
        latest_per_year.dropna(subset="total_revenue"),
        "total_revenue",
        "revenue_growth",
    )
    closes = period_closes(prices, year("date")).toDF(*keys, "year_end_close")
    return revenue.join(
        with_growth(closes, "year_end_close", "price_appreciation"), keys
    ).select(
        *keys,
        "total_revenue",
        "year_end_close",
        "revenue_growth",
        "price_appreciation",
        (col("price_appreciation") - col("revenue_growth")).alias("growth_gap"),
    )
