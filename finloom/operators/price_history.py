"""Price history queries over ``scan_prices`` output, which has at most one row per ticker and date.

At this grain, per-ticker windows are bounded by the number of days, regardless of trading activity.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    stddev_samp,
    struct,
    trunc,
    when,
)

from finloom.functions.numbers import decimal_mean, ratio
from finloom.operators.ordering import number_rows, top_per_key


def resolve_as_of_date(prices: DataFrame, as_of: date | None) -> Column:
    """Return ``as_of``, defaulting to the table's latest date, as a literal to allow predicate pushdown."""
    return lit(as_of or prices.agg(F.max("date").cast("string")).first()[0]).cast(
        "date"
    )


def in_past_months(as_of: Column, months: int) -> Column:
    return (col("date") > add_months(as_of, -months)) & (col("date") <= as_of)


def _in_year(year: int) -> Column:
    return col("date").between(date(year, 1, 1), date(year, 12, 31))


def dated_closes(prices: DataFrame, ticker: str | None = None) -> DataFrame:
    """Return rows with a non-null ticker, date and close, optionally filtered to one ``ticker``."""
    closes = prices.select("company_name", "date", "price_close").dropna()
    return closes if ticker is None else closes.where(col("company_name") == ticker)


def period_closes(prices: DataFrame, period: Column) -> DataFrame:
    """Return each ticker's last close per ``period``, an aliased expression over ``date``."""
    return (
        dated_closes(prices)
        .groupBy("company_name", period)
        .agg(max_by("price_close", "date").alias("close"))
    )


def price_summary(prices: DataFrame) -> DataFrame:
    """Return each ticker's date range, row count and min, max and mean close (to the cent), sorted by ticker."""
    summary = prices.groupBy("company_name").agg(
        F.min("date").alias("earliest_date"),
        F.max("date").alias("latest_date"),
        count("*").alias("trading_days"),
        F.round(F.min("price_close"), 2).alias("min_close"),
        F.round(F.max("price_close"), 2).alias("max_close"),
        F.round(decimal_mean(col("price_close")), 2).alias("avg_close"),
    )
    return number_rows(summary, ["company_name"])


def recent_closes(prices: DataFrame, days: int = 5) -> DataFrame:
    """Return the latest ``days`` rows per ticker, where ``recency`` 1 is the most recent."""
    closes = prices.select("company_name", "date", "price_close")
    latest = top_per_key(
        closes, ["company_name"], [desc_nulls_last("date")], days, "recency"
    )
    return latest.select("company_name", "recency", "date", "price_close")


def price_trend(
    prices: DataFrame, months: int = 12, as_of: date | None = None
) -> DataFrame:
    """Return each ticker's closes over the trailing ``months``, numbered by date in ``day_no``."""
    day_no = row_number().over(Window.partitionBy("company_name").orderBy("date"))
    recent = dated_closes(prices).where(
        in_past_months(resolve_as_of_date(prices, as_of), months)
    )
    return recent.select("company_name", "date", day_no.alias("day_no"), "price_close")


def peak_closes(
    prices: DataFrame, year: int, months: int = 12, as_of: date | None = None
) -> DataFrame:
    """Return each ticker's peak close and its earliest date for all time, ``year`` and the trailing ``months``."""
    span_filters = {
        "all_time": lit(True),
        f"year_{year}": _in_year(year),
        f"past_{months}_months": in_past_months(
            resolve_as_of_date(prices, as_of), months
        ),
    }
    candidate = struct(
        (-col("price_close")).alias("highest_first"), "date", "price_close"
    )
    peaks = (
        dated_closes(prices)
        .groupBy("company_name")
        .agg(
            *(
                F.min(when(condition, candidate)).alias(span)
                for span, condition in span_filters.items()
            )
        )
    )
    return (
        peaks.unpivot("company_name", list(span_filters), "span", "peak")
        .where(col("peak").isNotNull())
        .select(
            "company_name",
            "span",
            col("peak.price_close").alias("peak_close"),
            col("peak.date").alias("peak_date"),
        )
    )


def top_average_close(prices: DataFrame, year: int, limit: int = 1) -> DataFrame:
    """Return the top ``limit`` tickers by average close in ``year``."""
    avg_closes = (
        dated_closes(prices)
        .where(_in_year(year))
        .groupBy("company_name")
        .agg(
            decimal_mean(col("price_close")).alias("avg_close"),
            count("*").alias("close_days"),
        )
    )
    return avg_closes.orderBy(desc("avg_close"), "company_name").limit(limit)


def top_volume(
    prices: DataFrame, as_of: date | None = None, limit: int = 1
) -> DataFrame:
    """Return the top ``limit`` tickers by trading volume in the calendar month before ``as_of``."""
    this_month = trunc(resolve_as_of_date(prices, as_of), "month")
    last_month = add_months(this_month, -1)
    last_month_prices = prices.where(
        (col("date") >= last_month) & (col("date") < this_month)
    ).dropna(subset="volume")
    totals = last_month_prices.groupBy("company_name").agg(
        last_month.alias("month_start"), F.sum("volume").alias("total_volume")
    )
    return totals.orderBy(desc("total_volume"), "company_name").limit(limit)


def monthly_returns(prices: DataFrame) -> DataFrame:
    """Compute month-over-month simple returns from month-end closes, omitting months that follow a gap."""
    window = Window.partitionBy("company_name").orderBy("month")
    is_consecutive = add_months(lag("month").over(window), 1) == col("month")
    monthly_return = when(
        is_consecutive, ratio(col("close"), lag("close").over(window)) - 1
    )
    closes = period_closes(prices, trunc("date", "month").alias("month"))
    return closes.select(
        "company_name", "month", monthly_return.alias("monthly_return")
    ).dropna()


def growth_consistency(prices: DataFrame) -> DataFrame:
    """Rank tickers by share of positive months, then by lowest volatility, and report each one's best month."""
    monthly_return = col("monthly_return")
    return_stats = (
        monthly_returns(prices)
        .groupBy("company_name")
        .agg(
            count("*").cast("int").alias("return_months"),
            (count_if(monthly_return > 0) / count("*")).alias("positive_share"),
            stddev_samp(monthly_return).alias("return_stddev"),
            min_by("month", struct(-monthly_return, "month")).alias("best_month"),
            F.max(monthly_return).alias("best_return"),
        )
    )
    order = [desc("positive_share"), asc_nulls_last("return_stddev"), "company_name"]
    return number_rows(return_stats, order, "consistency_rank")
