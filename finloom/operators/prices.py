"""Daily price table schema and ingestion of vendor bars and text exports."""

import logging
from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    pmod,
    raise_error,
    substring,
    when,
    xxhash64,
)

from finloom.functions.dates import parse_date
from finloom.functions.numbers import (
    finite_or_null,
    parse_double,
    parse_whole,
    round_scaled,
    whole_number,
)
from finloom.operators.expectations import conform_schema
from finloom.operators.joins import lookup_join
from finloom.operators.versions import dedup_by_key

log = logging.getLogger(__name__)

# Price table schema. company_name holds the ticker.
PRICE_COLUMNS = {
    "date": "date",
    "company_name": "string",
    "price_open": "double",
    "price_close": "double",
    "volume": "bigint",
    "pe_trailing": "double",
    "pe_forward": "double",
    "ev_ebitda": "double",
    "market_cap": "bigint",
    "beta": "double",
}
PRICE_KEY = ["company_name", "date"]
PRICE_PLACES = 4
# Default date range to load; the end date is exclusive.
HISTORY = (date(2022, 1, 1), date(2025, 12, 31))
# Caps a download's date span table at a few megabytes, regardless of ticker count.
TICKER_BUCKETS = 2**17

# Maps company snapshot columns to price table columns.
FUNDAMENTALS = {
    "ticker": "company_name",
    "trailing_pe": "pe_trailing",
    "forward_pe": "pe_forward",
    "enterprise_to_ebitda": "ev_ebitda",
    "market_cap": "market_cap",
    "beta": "beta",
}


def scan_prices(table: DataFrame) -> DataFrame:
    """Select the price columns, replacing NaN and infinities with null so they cannot distort ``max``."""
    return table.select(
        *(
            finite_or_null(col(name)).alias(name) if data_type == "double" else name
            for name, data_type in PRICE_COLUMNS.items()
        )
    )


def union_feeds(feeds: Mapping[str, DataFrame | None]) -> DataFrame:
    """Union the feeds, logging and skipping failed (None) or empty ones. Raise ``ValueError`` if none remain."""
    non_empty_feeds = {
        name: feed
        for name, feed in feeds.items()
        if feed is not None and not feed.isEmpty()
    }
    for name in feeds.keys() - non_empty_feeds.keys():
        log.warning("Download %s holds no bars", name)
    if not non_empty_feeds:
        raise ValueError("No download holds any bars")
    return reduce(DataFrame.unionByName, non_empty_feeds.values())


def _trading_day() -> Column:
    """Parse the date from ``bar_time``, ignoring the UTC offset to keep the exchange-local trading day."""
    return parse_date(substring("bar_time", 1, len("yyyy-MM-dd")))


def _in_date_range(day: Column, date_range: tuple[date, date]) -> Column:
    return (day >= date_range[0]) & (day < date_range[1])


def normalize_bars(
    bars: DataFrame, date_range: tuple[date, date] = HISTORY
) -> DataFrame:
    """Map bars within ``date_range`` to price table columns, keeping ``bar_time`` and ``fetched_at``."""
    return bars.where(_in_date_range(_trading_day(), date_range)).select(
        _trading_day().alias("date"),
        col("ticker").alias("company_name"),
        round_scaled(col("open_px"), PRICE_PLACES).alias("price_open"),
        round_scaled(col("close_px"), PRICE_PLACES).alias("price_close"),
        whole_number(col("volume")).alias("volume"),
        "bar_time",
        "fetched_at",
    )


def latest_bars(normalized: DataFrame) -> DataFrame:
    """Deduplicate bars by ticker and date, keeping the most recently fetched."""
    return dedup_by_key(normalized, PRICE_KEY, ["fetched_at", "bar_time"])


def _ticker_bucket() -> Column:
    return pmod(xxhash64("company_name"), lit(TICKER_BUCKETS))


def date_spans(prices: DataFrame) -> DataFrame:
    """Return the min and max date per ticker hash bucket. Tickers in the same bucket share one span."""
    by_bucket = prices.groupBy(_ticker_bucket().alias("bucket"))
    return by_bucket.agg(
        F.min("date").alias("first_day"), F.max("date").alias("last_day")
    )


def filter_by_spans(
    prices: DataFrame, spans: DataFrame, *, inside: bool = True
) -> DataFrame:
    """Keep rows within their ticker's span from ``date_spans``, or all other rows if ``inside`` is false.

    The spans are broadcast to avoid shuffling ``prices``.
    """
    in_span = (_ticker_bucket() == col("bucket")) & col("date").between(
        col("first_day"), col("last_day")
    )
    return prices.join(
        broadcast(spans), in_span, "left_semi" if inside else "left_anti"
    )


def attach_fundamentals(normalized: DataFrame, companies: DataFrame) -> DataFrame:
    """Build price rows by joining bars to each company's fundamentals snapshot. A null ticker fails the job.

    The current snapshot is applied to every date, so these columns are not point-in-time data. Using them
    for historical analysis introduces look-ahead bias.
    """
    snapshot = companies.select(*FUNDAMENTALS).withColumnsRenamed(FUNDAMENTALS)
    enriched = scan_prices(lookup_join(normalized, snapshot, ["company_name"]))
    return conform_schema(enriched, PRICE_COLUMNS, required=["company_name"])


def download_report(
    bars: DataFrame, date_range: tuple[date, date] = HISTORY
) -> DataFrame:
    """Report bar counts and status per download.

    The status is ``failed`` if no bar has a valid date, ``empty`` if none is in ``date_range``, else ``ok``.
    """
    bar_counts = (
        bars.withColumn("date", _trading_day())
        .groupBy("ticker", "fetched_at")
        .agg(
            count("*").alias("bars"),
            count("date").alias("dated_bars"),
            count_if(_in_date_range(col("date"), date_range)).alias("loaded_bars"),
        )
    )
    status = (
        when(col("dated_bars") == 0, "failed")
        .when(col("loaded_bars") == 0, "empty")
        .otherwise("ok")
    )
    return bar_counts.withColumn("status", status)


def coerce_types(text_rows: DataFrame) -> DataFrame:
    """Parse string columns into the price schema. Invalid numbers become null; invalid dates fail the job."""

    def parse_date_strict(text: Column) -> Column:
        parse_error = raise_error(concat(lit("Unreadable date in a price row: "), text))
        return when(text.isNotNull(), coalesce(parse_date(text), parse_error))

    parsers = {
        "date": parse_date_strict,
        "double": parse_double,
        "bigint": parse_whole,
        "string": lambda text: text,
    }
    return text_rows.select(
        *(
            parsers[data_type](col(name)).alias(name)
            for name, data_type in PRICE_COLUMNS.items()
        )
    )
