"""Queries for the price dashboard: filters, KPI tiles, charts and the formatted table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc_nulls_last,
    lit,
    max_by,
    raise_error,
    struct,
    when,
)

from finloom.functions.formatting import format_dollars, fill, format_fixed_point
from finloom.operators.ordering import number_rows

# The columns that the data table can be sorted by.
SORT_COLUMNS = ("date", "company_name", "price_close", "volume", "market_cap")


def filter_prices(
    prices: DataFrame,
    tickers: Sequence[str] | None = None,
    date_range: Sequence[date | None] = (),
) -> DataFrame:
    """Filter prices by ticker and inclusive date range, dropping rows with a null date.

    ``tickers=None`` selects all tickers, while an empty sequence selects none. An incomplete range, such
    as when the user has picked only a start date, selects all dates.
    """
    has_both_bounds = len(date_range) == 2 and all(date_range)
    filtered = prices.where(
        col("date").between(*date_range) if has_both_bounds else col("date").isNotNull()
    )
    return (
        filtered
        if tickers is None
        else filtered.where(col("company_name").isin(list(tickers)))
    )


def sort_prices(
    prices: DataFrame, column: str = "date", ascending: bool = True
) -> DataFrame:
    """Sort rows for display and add ``row_no``. Nulls always sort last; ties are broken by date and ticker."""
    if column not in SORT_COLUMNS:
        raise ValueError(
            f"Cannot sort by {column!r}; choose one of {', '.join(SORT_COLUMNS)}"
        )
    sort_key = asc_nulls_last(column) if ascending else desc_nulls_last(column)
    tiebreakers = [name for name in ("date", "company_name") if name != column]
    return number_rows(prices, [sort_key, *tiebreakers]).select(
        "row_no", *prices.columns
    )


def latest_kpis(prices: DataFrame) -> DataFrame:
    """Return each ticker's latest close and its change since the open, as numbers and as tile labels.

    Open and close each use the latest non-null value, so they may come from different days if data is missing.
    """

    def latest_non_null(column: str) -> Column:
        return max_by(column, when(col(column).isNotNull(), col("date"))).alias(column)

    change = col("price_close") - col("price_open")
    kpis = prices.groupBy("company_name").agg(
        F.max("date").alias("latest_date"),
        latest_non_null("price_close"),
        latest_non_null("price_open"),
    )
    return kpis.withColumns(
        {
            "day_change": change,
            "close_label": format_dollars(
                format_fixed_point(col("price_close"), 2, grouped=True)
            ),
            "change_label": fill("{} (day)", format_fixed_point(change, 2, plus="+")),
        }
    )


def price_matrix(
    prices: DataFrame, tickers: Sequence[str], value_column: str
) -> DataFrame:
    """Pivot ``value_column`` to one row per date and one lowercase column per ticker.

    Missing values stay null. Duplicate rows for a ticker and date fail the job.
    """

    def pivot_ticker(ticker: str) -> Column:
        is_ticker = col("company_name") == ticker
        duplicate_error = raise_error(
            fill("{} has several rows for {}", lit(ticker), col("date"))
        )
        return when(count_if(is_ticker) > 1, duplicate_error).otherwise(
            F.max(when(is_ticker, col(value_column)))
        )

    pivot_columns = [
        pivot_ticker(ticker).alias(ticker.lower()) for ticker in dict.fromkeys(tickers)
    ]
    filtered = filter_prices(prices, tickers)
    return (
        filtered.groupBy("date").agg(*pivot_columns)
        if pivot_columns
        else filtered.select("date")
    )


def format_report(prices: DataFrame) -> DataFrame:
    """Format each value as a display string for the data table."""
    return prices.select(
        col("company_name").alias("ticker"),
        col("date").cast("string").alias("date_text"),
        format_dollars(format_fixed_point(col("price_open"), 2)).alias("open_text"),
        format_dollars(format_fixed_point(col("price_close"), 2)).alias("close_text"),
        col("volume").cast("string").alias("volume_text"),
        format_fixed_point(col("pe_trailing"), 2).alias("pe_trailing_text"),
        format_fixed_point(col("pe_forward"), 2).alias("pe_forward_text"),
        format_fixed_point(col("ev_ebitda"), 2).alias("ev_ebitda_text"),
        format_dollars(col("market_cap").cast("string")).alias("market_cap_text"),
        format_fixed_point(col("beta"), 3).alias("beta_text"),
    )


def table_profile(prices: DataFrame) -> DataFrame:
    """Return the sorted tickers, each with table-level counts and date bounds, computed in a single scan."""
    per_ticker = prices.groupBy("company_name").agg(
        count("*").alias("rows"),
        F.min("date").alias("first"),
        F.max("date").alias("last"),
    )
    tickers = number_rows(per_ticker, ["company_name"])
    table_stats = tickers.agg(
        struct(
            F.sum("rows").alias("row_count"),
            lit(len(prices.columns)).alias("column_count"),
            count("*").alias("ticker_count"),
            F.min("first").alias("min_date"),
            F.max("last").alias("max_date"),
        )
    )
    return tickers.withColumn("table", table_stats.scalar()).select(
        "company_name", "row_no", "table.*"
    )
