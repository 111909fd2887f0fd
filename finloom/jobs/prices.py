"""Load, update and export the daily price table."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from finloom.operators.dashboard import filter_prices, sort_prices
from finloom.operators.prices import (
    HISTORY,
    PRICE_COLUMNS,
    PRICE_KEY,
    attach_fundamentals,
    coerce_types,
    date_spans,
    download_report,
    filter_by_spans,
    latest_bars,
    normalize_bars,
    union_feeds,
)
from finloom.operators.versions import replace_rows
from finloom.session import materialize
from finloom.sources.csv_files import export_csv, read_raw_csv
from finloom.sources.incremental import MergeTable
from finloom.sources.landing import Landing
from finloom.sources.location import Location
from finloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def load_prices(
    bars: DataFrame | Mapping[str, DataFrame | None],
    companies: DataFrame,
    warehouse: Warehouse,
    table: str = "ticker_prices",
    date_range: tuple[date, date] = HISTORY,
) -> DataFrame:
    """Overwrite the price table from downloaded bars and record each download's status in ``<table>_downloads``.

    ``bars`` is a single DataFrame or a mapping of feed name to DataFrame. Empty and failed downloads are
    reported and skipped. If no bars remain, the job fails and the existing price table is left unchanged.
    """
    bars = union_feeds(bars) if isinstance(bars, Mapping) else bars
    downloads = warehouse.replace(
        f"{table}_downloads", download_report(bars, date_range)
    )
    status_counts = dict(downloads.groupBy("status").count().collect())
    for status in status_counts.keys() - {"ok"}:
        log.warning(
            "%d downloads are %s; see table %s_downloads",
            status_counts[status],
            status,
            table,
        )
    if "ok" not in status_counts:
        raise ValueError(
            f"No download holds a bar from {date_range[0]} up to {date_range[1]}"
        )
    prices = warehouse.replace(
        table, attach_fundamentals(normalize_bars(bars, date_range), companies)
    )
    log.info("Table %s holds %d rows", table, prices.count())
    return prices


def read_price_exports(landing: Landing, folder: str) -> DataFrame:
    """Read a folder of CSV price exports and cast the columns to their expected types."""
    return coerce_types(read_raw_csv(landing, folder, list(PRICE_COLUMNS)))


def price_store(folder: Location) -> MergeTable:
    """Return a price table that supports upserts on ``PRICE_KEY``."""
    return MergeTable(folder, PRICE_KEY)


def merge_download(
    store: MergeTable,
    bars: DataFrame,
    companies: DataFrame,
    date_range: tuple[date, date] = HISTORY,
) -> DataFrame:
    """Upsert new bars and return the table with each row labeled ``inserted``, ``replaced`` or ``kept``.

    Existing rows outside their ticker's downloaded date range cannot change, so they are never shuffled.
    """
    updates = materialize(
        latest_bars(normalize_bars(bars, date_range)).drop("bar_time", "fetched_at")
    )
    spans = materialize(date_spans(updates))
    merge_scope = partial(filter_by_spans, spans=spans)
    out_of_scope = filter_by_spans(store.read(), spans, inside=False)
    existing_keys = store.read(scope=merge_scope).select(
        *PRICE_KEY, lit("replaced").alias("outcome")
    )
    store.merge(
        attach_fundamentals(updates, companies),
        partial(replace_rows, keys=PRICE_KEY),
        scope=merge_scope,
    )
    outcomes = (
        updates.select(*PRICE_KEY)
        .join(existing_keys, PRICE_KEY, "left")
        .fillna({"outcome": "inserted"})
    )
    labeled = store.read(scope=merge_scope).join(outcomes, PRICE_KEY, "left")
    return out_of_scope.unionByName(labeled, allowMissingColumns=True).fillna(
        {"outcome": "kept"}
    )


def export_prices(
    prices: DataFrame,
    folder: str,
    tickers: Sequence[str] | None = None,
    date_range: Sequence[date | None] = (),
    sort_by: str = "date",
    ascending: bool = True,
) -> DataFrame:
    """Export filtered prices as CSV, sorted across files in filename order, and return them with ``row_no``."""
    sorted_prices = sort_prices(
        filter_prices(prices, tickers, date_range), sort_by, ascending
    )
    export_csv(sorted_prices.drop("row_no"), folder)
    return sorted_prices
