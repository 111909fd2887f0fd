"""Queries over daily prices: ingestion, dashboard views and historical analysis."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_first

from finloom.jobs.maintenance import file_number, rewrite_clustered
from finloom.jobs.prices import export_prices, load_prices, merge_download, price_store
from finloom.operators import dashboard, price_history
from finloom.operators.ordering import preview
from finloom.operators.prices import PRICE_KEY, download_report, scan_prices
from finloom.sources.location import Location
from finloom.sources.tables import read_table, get_table_location
from finloom.sources.warehouse import Warehouse

# The dashboard's default ticker selection.
FOCUS_TICKERS = ("AVQORA", "BRUXEN", "CYLVEX", "DRAVOQ", "ELZUMI", "FYNTOQ", "GORVYX")


def _read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_prices(read_table(spark, data_dir, "ticker_prices"))


def load_price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the price table from downloaded bars and each company's snapshot of fundamentals."""
    bars_df = read_table(spark, data_dir, "feed_bars")
    companies_df = read_table(spark, data_dir, "companies")
    return load_prices(bars_df, companies_df, Warehouse.scratch(spark))


def price_download_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each download returned bars, was empty or failed."""
    return download_report(read_table(spark, data_dir, "feed_bars"))


def merge_price_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the price table and upsert the new downloads into it."""
    store = price_store(Location.scratch(spark, "prices"))
    store.replace(_read_prices(spark, data_dir))
    return merge_download(
        store,
        read_table(spark, data_dir, "feed_bars"),
        read_table(spark, data_dir, "companies"),
    )


def cluster_prices_two_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-order the price table so each ticker and date spans few files, and return rows with their file numbers."""
    source = get_table_location(spark, data_dir, "ticker_prices")
    warehouse = Warehouse.scratch(spark)
    clustered_df = rewrite_clustered(
        source, warehouse, "ticker_prices", PRICE_KEY, z_order=True, min_files=32
    )
    return clustered_df.select(
        *PRICE_KEY, "price_close", "volume", file_number().alias("file_no")
    )


def price_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each ticker's date range, trading days and min, max and mean close to validate a load."""
    return price_history.price_summary(_read_prices(spark, data_dir))


def preview_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten price rows ordered by date and ticker."""
    return preview(
        _read_prices(spark, data_dir), 10, [asc_nulls_first("date"), "company_name"]
    )


def dashboard_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price rows with a non-null date in the dashboard's default sort order: date, then ticker."""
    return dashboard.sort_prices(dashboard.filter_prices(_read_prices(spark, data_dir)))


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard KPIs: each ticker's latest close and daily change."""
    return dashboard.latest_kpis(dashboard.filter_prices(_read_prices(spark, data_dir)))


def dashboard_export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the prices from 2023 to mid-2025 as CSV, sorted by descending volume."""
    output_dir = Location.scratch(spark, "export").path
    date_range = (date(2023, 1, 3), date(2025, 6, 30))
    return export_prices(
        _read_prices(spark, data_dir),
        output_dir,
        date_range=date_range,
        sort_by="volume",
        ascending=False,
    )


def dashboard_filtered_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the focus tickers' 2024 rows, formatted for display."""
    date_range = (date(2024, 1, 2), date(2024, 12, 31))
    return dashboard.format_report(
        dashboard.filter_prices(
            _read_prices(spark, data_dir), FOCUS_TICKERS, date_range
        )
    )


def dashboard_close_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the focus tickers' closes to one row per date, for a line chart."""
    return dashboard.price_matrix(
        _read_prices(spark, data_dir), FOCUS_TICKERS, "price_close"
    )


def dashboard_volume_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the focus tickers' volumes to one row per date, for a bar chart."""
    return dashboard.price_matrix(
        _read_prices(spark, data_dir), FOCUS_TICKERS, "volume"
    )


def dashboard_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticker list, table size and date bounds used to populate the dashboard controls."""
    return dashboard.table_profile(_read_prices(spark, data_dir))


def recent_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's five latest closes."""
    return price_history.recent_closes(_read_prices(spark, data_dir))


def price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's closes over the last twelve months of data."""
    return price_history.price_trend(_read_prices(spark, data_dir))


def peak_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's highest close: all-time, in 2024 and in the last twelve months of data."""
    return price_history.peak_closes(_read_prices(spark, data_dir), year=2024)


def top_average_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ticker with the highest mean close in 2025."""
    return price_history.top_average_close(_read_prices(spark, data_dir), year=2025)


def top_volume_last_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ticker with the highest total volume in the month before the table's latest month."""
    return price_history.top_volume(_read_prices(spark, data_dir))


def growth_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tickers by the consistency of their month-over-month price growth."""
    return price_history.growth_consistency(_read_prices(spark, data_dir))
