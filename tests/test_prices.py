import math
from collections import Counter
from datetime import date, timedelta

import pandas as pd
import pytest

from finloom.jobs import prices as jobs
from finloom.operators import dashboard, price_history, prices
from finloom.plans import market
from tests.support import assert_rows_equal, make_df, land, rows, utc

MON, TUE, WED = (date(2024, 3, day) for day in (4, 5, 6))


def table(spark, *records):
    return prices.scan_prices(make_df(spark, "ticker_prices", records))


def make_bar_row(ticker, bar_time, close=1.0, fetched=1, volume=None):
    return (ticker, bar_time, None, None, None, close, volume, utc(2026, 1, fetched))


def test_load_preserves_exchange_local_date_and_reports_download_status(
    spark, warehouse
):
    bars = [
        make_bar_row("A", "2024-03-05 00:00:00+09:00", 1.00005, volume=7.0),
        make_bar_row("B", "2022-01-01", math.nan, volume=1.5),
    ]
    bars += [
        make_bar_row("C", "NaT"),
        make_bar_row("C", None),
        make_bar_row("D", "2025-12-31 00:00:00-05:00"),
        make_bar_row("E", "2023-02-30"),
    ]
    companies_df = make_df(
        spark, "companies", [{"ticker": "A", "trailing_pe": math.inf, "beta": 1.2}]
    )
    loaded_df = jobs.load_prices(
        make_df(spark, "feed_bars", bars), companies_df, warehouse
    )
    assert loaded_df.dtypes == list(prices.PRICE_COLUMNS.items())
    expected = [
        (TUE, "A", 1.0001, 7, None, 1.2),
        (date(2022, 1, 1), "B", None, None, None, None),
    ]
    assert_rows_equal(
        loaded_df.select(
            "date", "company_name", "price_close", "volume", "pe_trailing", "beta"
        ),
        expected,
    )
    statuses = dict(
        rows(warehouse.table("ticker_prices_downloads"), "ticker", "status")
    )
    assert statuses == {
        "A": "ok",
        "B": "ok",
        "C": "failed",
        "D": "empty",
        "E": "failed",
    }


@pytest.mark.parametrize(
    ("record", "refusal"),
    [
        (make_bar_row("A", "NaT"), "No download"),
        (make_bar_row(None, "2024-03-05"), "not be null"),
    ],
)
def test_load_fails_on_no_valid_bars_or_null_ticker(spark, warehouse, record, refusal):
    with pytest.raises(Exception, match=refusal):
        jobs.load_prices(
            make_df(spark, "feed_bars", [record]),
            make_df(spark, "companies", []),
            warehouse,
        )
    assert "ticker_prices" not in warehouse.table_names()


def test_union_feeds_appends_rows_and_skips_failed_feeds(spark):
    feed_df = make_df(spark, "feed_bars", [make_bar_row("A", "2024-03-05")])
    assert (
        prices.union_feeds(
            {"a": feed_df, "again": feed_df, "failed": None, "empty": feed_df.limit(0)}
        ).count()
        == 2
    )
    with pytest.raises(ValueError, match="No download"):
        prices.union_feeds({"failed": None})


def test_merge_download_is_idempotent(spark, folder):
    store = jobs.price_store(folder)
    store.replace(
        table(spark, (MON, "A", 9.0, 9.0), (None, "A", 8.0, 8.0), (MON, "B", 7.0, 7.0))
    )
    bars = [
        make_bar_row("A", "2024-03-04", 1.0),
        make_bar_row("A", "2024-03-04", 2.0, fetched=2),
        *[make_bar_row("A", "2024-03-05", 3.0)] * 2,
    ]
    download = make_df(spark, "feed_bars", bars), make_df(spark, "companies", [])
    merged_df = jobs.merge_download(store, *download).select(
        "date", "company_name", "price_open", "price_close", "outcome"
    )
    expected = [(MON, "A", None, 2.0, "replaced"), (TUE, "A", None, 3.0, "inserted")]
    assert_rows_equal(
        merged_df,
        [*expected, (None, "A", 8.0, 8.0, "kept"), (MON, "B", 7.0, 7.0, "kept")],
    )
    rows_after_first_merge = rows(store.read())
    jobs.merge_download(store, *download)
    assert_rows_equal(store.read(), rows_after_first_merge)


def get_shuffle_row_counts(plan):
    """Return the number of rows written by each shuffle in an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return get_shuffle_row_counts(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return get_shuffle_row_counts(plan.plan())
    node_row_counts = (
        [plan.metrics().apply("shuffleRecordsWritten").value()]
        if plan.nodeName() == "Exchange"
        else []
    )
    return sum(
        (
            get_shuffle_row_counts(plan.children().apply(i))
            for i in range(plan.children().size())
        ),
        node_row_counts,
    )


@pytest.mark.usefixtures("shuffles")
def test_merge_does_not_shuffle_unaffected_history(spark, folder):
    store = jobs.price_store(folder)
    store.replace(
        table(
            spark,
            *(
                (MON - timedelta(days_ago), ticker)
                for days_ago in range(300)
                for ticker in "AB"
            ),
        )
    )
    bars_df = make_df(
        spark,
        "feed_bars",
        [make_bar_row("A", "2024-03-04"), make_bar_row("A", "2024-03-05")],
    )
    merged_df = jobs.merge_download(store, bars_df, make_df(spark, "companies", []))
    assert Counter(row.outcome for row in merged_df.collect()) == {
        "kept": 599,
        "replaced": 1,
        "inserted": 1,
    }
    assert (
        max(get_shuffle_row_counts(merged_df._jdf.queryExecution().executedPlan())) == 2
    )


@pytest.mark.parametrize("buckets", [1, 1_000])
def test_merge_handles_gaps_null_keys_duplicates_and_empty_input(
    spark, folder, monkeypatch, buckets
):
    monkeypatch.setattr(prices, "TICKER_BUCKETS", buckets)
    unchanged_rows = [
        (TUE, "A", 7.0),
        (None, "A", 7.0),
        (MON, None, 7.0),
        (WED, "B", 7.0),
        *[(MON, "C", 7.0)] * 2,
    ]
    existing_rows = [*unchanged_rows, (MON, "A", 1.0), *[(MON, "B", 7.0)] * 2]
    store = jobs.price_store(folder)
    store.replace(
        table(
            spark, *((day, ticker, None, close) for day, ticker, close in existing_rows)
        )
    )

    def merge_bars(*bars):
        merged_df = jobs.merge_download(
            store, make_df(spark, "feed_bars", bars), make_df(spark, "companies", [])
        )
        return merged_df.select("date", "company_name", "price_close", "outcome")

    bars = [
        make_bar_row("A", "2024-03-04"),
        *[make_bar_row("A", "2024-03-06")] * 2,
        make_bar_row("A", None),
        make_bar_row("B", "2024-03-04"),
    ]
    expected = [(*row, "kept") for row in unchanged_rows] + [
        (MON, "A", 1.0, "replaced")
    ]
    # A duplicate key in the target is reported once per (old, new) row pair; a second merge deduplicates it.
    assert_rows_equal(
        merge_bars(*bars),
        [*expected, (WED, "A", 1.0, "inserted"), *[(MON, "B", 1.0, "replaced")] * 4],
    )
    assert_rows_equal(
        merge_bars(*bars),
        [*expected, (WED, "A", 1.0, "replaced"), *[(MON, "B", 1.0, "replaced")] * 2],
    )
    assert_rows_equal(
        merge_bars(),
        [
            (*row, "kept")
            for row in [
                *unchanged_rows,
                (MON, "A", 1.0),
                (WED, "A", 1.0),
                (MON, "B", 1.0),
            ]
        ],
    )


def test_load_fails_on_unparseable_date(landing, uploads):
    land(uploads, {"p/a.csv": ",".join(prices.PRICE_COLUMNS) + "\n03/05/2024,A\n"})
    with pytest.raises(Exception, match="Unreadable date.*03/05/2024"):
        jobs.read_price_exports(landing, "p").collect()


def test_price_summary_rounds_half_up_and_counts_all_rows(spark):
    history_df = table(
        spark,
        (MON, "b", None, 1.005),
        (None, "b", None, math.nan),
        (MON, "Z", None, math.inf),
    )
    expected = [
        ("Z", MON, MON, 1, None, None, None, 1),
        ("b", MON, MON, 2, 1.01, 1.01, 1.01, 2),
    ]
    assert rows(price_history.price_summary(history_df)) == expected


def test_filters_prices_by_ticker_and_date_range(spark):
    history_df = table(
        spark, (MON, "A"), (TUE, "A"), (WED, "A"), (None, "A"), (MON, "B")
    )
    assert_rows_equal(
        dashboard.filter_prices(history_df, ["A"], (MON, TUE)).select("date"),
        [(MON,), (TUE,)],
    )
    assert dashboard.filter_prices(history_df, ["A"], (WED,)).count() == 3
    assert dashboard.filter_prices(history_df, None, (WED, None)).count() == 4
    assert dashboard.filter_prices(history_df, []).count() == 0


def test_kpis_use_latest_valid_value_per_column(spark):
    history_df = table(
        spark,
        (MON, "A", 1.0, 1234.5),
        (TUE, "A", 1234.501, math.nan),
        (MON, "B", 2.0, 2.0),
        (MON, "C"),
    )
    kpis_df = dashboard.latest_kpis(history_df).select(
        "company_name", "latest_date", "close_label", "change_label"
    )
    assert_rows_equal(
        kpis_df,
        [
            ("A", TUE, "$1,234.50", "-0.00 (day)"),
            ("B", MON, "$2.00", "+0.00 (day)"),
            ("C", MON, None, None),
        ],
    )


def test_price_matrix_preserves_gaps_and_rejects_duplicate_dates(spark):
    history_df = table(
        spark, (MON, "A.B", None, 1.0), (TUE, "C"), (WED, "other", None, 3.0)
    )
    matrix_df = dashboard.price_matrix(history_df, ["A.B", "C"], "price_close")
    assert matrix_df.columns == ["date", "a.b", "c"]
    assert_rows_equal(matrix_df, [(MON, 1.0, None), (TUE, None, None)])
    with pytest.raises(Exception, match="C has several rows for 2024-03-05"):
        dashboard.price_matrix(history_df.union(history_df), ["C"], "volume").collect()


@pytest.mark.parametrize(
    ("ascending", "tickers"),
    [(True, ['q"', "a,b", " c", "none"]), (False, ["a,b", " c", 'q"', "none"])],
)
def test_csv_export_round_trips_in_sort_order(spark, tmp_path, ascending, tickers):
    records = [
        (TUE, " c", 0.1, 1e-7, 2),
        (MON, "none"),
        (MON, "a,b", 1 / 3, None, 2),
        (WED, 'q"', None, 1e21, 1),
    ]
    sorted_df = jobs.export_prices(
        table(spark, *records),
        str(tmp_path / "out"),
        sort_by="volume",
        ascending=ascending,
    )
    exported_df = pd.concat(
        pd.read_csv(file, float_precision="round_trip")
        for file in sorted(tmp_path.glob("out/*.csv"))
    )
    assert list(exported_df.columns) == list(prices.PRICE_COLUMNS)
    assert list(exported_df.company_name) == tickers
    assert set(exported_df.price_open.dropna()) | set(
        exported_df.price_close.dropna()
    ) == {0.1, 1 / 3, 1e-7, 1e21}
    assert rows(sorted_df, "row_no", "company_name") == list(
        enumerate(tickers, start=1)
    )


def test_sort_prices_rejects_non_dashboard_columns(spark):
    with pytest.raises(ValueError, match="Cannot sort by 'beta'"):
        dashboard.sort_prices(table(spark), "beta")


def test_peak_closes_break_ties_by_earliest_date_and_exclude_period_start(spark):
    year_ago = date(2023, 3, 6)
    history_df = table(
        spark,
        (year_ago, "A", None, 9.0),
        (TUE, "A", None, 5.0),
        (MON, "A", None, 5.0),
        (WED, "B"),
    )
    expected = [
        ("A", "all_time", 9.0, year_ago),
        ("A", "year_2024", 5.0, MON),
        ("A", "past_12_months", 5.0, MON),
    ]
    assert_rows_equal(price_history.peak_closes(history_df, 2024), expected)
    assert_rows_equal(
        price_history.price_trend(history_df), [("A", MON, 1, 5.0), ("A", TUE, 2, 5.0)]
    )
    assert price_history.dated_closes(history_df, "A").count() == 3


def test_equal_averages_tie_regardless_of_day_count(spark):
    history_df = table(
        spark,
        (MON, "A", None, 0.1),
        *((day, "B", None, 0.1) for day in (MON, TUE, WED)),
    )
    assert rows(price_history.top_average_close(history_df, 2024)) == [("A", 0.1, 1)]


def test_monthly_returns_skip_missing_months_and_zero_closes(spark):
    closes = {1: 10.0, 2: 11.0, 4: 0.0, 5: 8.0, 6: 4.0}
    history_df = table(
        spark,
        *((date(2024, month, 9), "A", None, close) for month, close in closes.items()),
    )
    assert_rows_equal(
        price_history.monthly_returns(history_df),
        [("A", date(2024, 2, 1), 0.1), ("A", date(2024, 6, 1), -0.5)],
    )


def test_relative_date_filter_is_pushed_down_to_scan(spark, data_dir, capsys):
    market.top_volume_last_month(spark, data_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(date," in plan
    assert "ReadSchema: struct<date:date,company_name:string,volume:bigint>" in plan
