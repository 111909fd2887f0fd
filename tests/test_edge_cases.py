"""Hand-computed edge cases (ties, nulls and gaps) for queries otherwise only tested against their SQL definitions."""

import math
from datetime import date

from finloom.plans import fundamentals, market, quarterly, research
from tests.support import append_parquet_file, assert_rows_equal, rows, utc


def write_source_tables(data_dir, **tables):
    for name, records in tables.items():
        append_parquet_file(data_dir, name, records)
    return str(data_dir)


def make_price_row(ticker, day, close=None, volume=None):
    return (day and date.fromisoformat(day), ticker, None, close, volume)


def make_filing_row(filing_id, symbol, year, revenue=None, **metrics):
    return {
        "filing_id": filing_id,
        "stock_symbol": symbol,
        "fiscal_year": year,
        "total_revenue": revenue,
        **metrics,
    }


def make_company_rows(*tickers):
    return [(ticker, f"{ticker} Works") for ticker in tickers]


def test_segment_mix_excludes_company_totals_and_skips_qoq_across_gaps(spark, tmp_path):
    revenues = [
        (1, "x", 30),
        (1, "y", 10),
        (1, None, 999),
        (2, "x", 60),
        (2, "y", None),
        (4, "x", 0),
    ]
    facts = [
        (
            fact_id,
            "A",
            2024,
            quarter,
            "reported",
            segment,
            "revenue",
            amount,
            None,
            None,
            "usd_millions",
        )
        for fact_id, (quarter, segment, amount) in enumerate(revenues)
    ]
    mix = quarterly.segment_mix(
        spark, write_source_tables(tmp_path, earnings_facts=facts)
    )
    expected = [
        (1, "x", 0.75, None, None),
        (1, "y", 0.25, None, None),
        (2, "x", 1.0, 1.0, 25.0),
        (4, "x", *[None] * 3),
    ]
    assert_rows_equal(
        mix.select("fiscal_quarter", "segment", "revenue_share", "qoq", "shift_qoq"),
        expected,
    )


def test_growth_uses_amended_filings_and_last_valid_close(spark, tmp_path):
    closes = {
        "2022-12-30": 10.0,
        "2023-12-28": 15.0,
        "2023-12-29": math.nan,
        "2025-06-02": 30.0,
    }
    filings = [
        make_filing_row(1, "A", 2022, 100),
        make_filing_row(2, "A", 2023, 500),
        make_filing_row(3, " a ", 2023, 120),
        make_filing_row(4, "A", 2025, 9),
    ]
    prices = [make_price_row("A", *item) for item in closes.items()]
    data_dir = write_source_tables(
        tmp_path,
        ticker_prices=prices,
        filings_wide=filings,
        companies=make_company_rows("A"),
    )
    result = fundamentals.growth_vs_appreciation(spark, data_dir).drop(
        "ticker", "total_revenue", "year_end_close"
    )
    assert_rows_equal(
        result,
        [(2022, None, None, None), (2023, 0.2, 0.5, 0.3), (2025, None, None, None)],
    )


def test_evidence_pack_includes_only_sources_for_its_route(spark, tmp_path):
    questions = ["AB price", "AB risks", "AB price risks", "CD price", "price"]
    data_dir = write_source_tables(
        tmp_path,
        questions=[(i, None, text) for i, text in enumerate(questions)],
        companies=make_company_rows("AB", "CD"),
        ticker_prices=[
            make_price_row("AB", "2024-01-02", 5.0),
            make_price_row("AB", None, 7.0),
        ],
        filings_wide=[
            make_filing_row(1, "AB", 2023, 80),
            make_filing_row(2, "AB", 2024),
        ],
        parsed_docs=[(9, "10k", "AB", 2024, None, utc(2025, 1, 1), "price risks")],
    )
    packs = research.question_evidence_packs(spark, data_dir).orderBy("question_id")
    assert rows(
        packs, "ticker", "max_close", "total_revenue", "citations", "sources"
    ) == [
        ("AB", 7.0, None, [], ["prices"]),
        ("AB", None, None, ["9:0"], ["documents"]),
        ("AB", 7.0, None, ["9:0"], ["prices", "documents"]),
        ("CD", None, None, [], []),
        (None, None, None, [], []),
    ]


def test_recent_closes_keep_missing_closes_and_sort_null_dates_last(spark, tmp_path):
    prices = [make_price_row("A", f"2024-01-0{day}", float(day)) for day in range(1, 8)]
    prices += [
        make_price_row("A", None, 0.0),
        make_price_row("B", None, 1.0),
        make_price_row("B", "2020-01-01", math.nan),
    ]
    recent = market.recent_closes(
        spark, write_source_tables(tmp_path, ticker_prices=prices)
    ).drop("date")
    assert_rows_equal(
        recent,
        [
            *(("A", 8 - day, float(day)) for day in range(3, 8)),
            ("B", 1, None),
            ("B", 2, 1.0),
        ],
    )


def test_report_uses_inclusive_date_range_and_rounds_half_to_even(spark, tmp_path):
    start, end = date(2024, 1, 2), date(2024, 12, 31)
    days = [
        date.fromordinal(start.toordinal() - 1),
        start,
        end,
        date.fromordinal(end.toordinal() + 1),
        None,
    ]
    prices = [
        (day, ticker, math.nan, 0.125)
        for day in days
        for ticker in (market.FOCUS_TICKERS[0], "OTHER")
    ]
    report = market.dashboard_filtered_report(
        spark, write_source_tables(tmp_path, ticker_prices=prices)
    )
    assert_rows_equal(
        report.select("date_text", "open_text", "close_text"),
        [(str(day), None, "$0.12") for day in (start, end)],
    )


def test_table_profile_counts_null_date_rows_and_sorts_by_code_point(spark, tmp_path):
    prices = [
        make_price_row("b", None),
        make_price_row("Z", "2024-01-02"),
        make_price_row("Z", "2023-01-02"),
    ]
    profile = market.dashboard_table_profile(
        spark, write_source_tables(tmp_path, ticker_prices=prices)
    )
    table_stats = (3, 10, 2, date(2023, 1, 2), date(2024, 1, 2))
    assert_rows_equal(profile, [("Z", 1, *table_stats), ("b", 2, *table_stats)])


def test_filings_join_prices_on_exact_ticker(spark, tmp_path):
    prices = [
        make_price_row("A", "2024-01-02", 3.0),
        make_price_row("A", None, math.inf),
        make_price_row("B", "2024-01-02", 9.0),
    ]
    filings = [
        make_filing_row(1, "A", 2023),
        make_filing_row(2, "A", 2024),
        make_filing_row(3, "b", 2024),
        make_filing_row(4, None, 2024),
    ]
    data_dir = write_source_tables(tmp_path, ticker_prices=prices, filings_wide=filings)
    assert_rows_equal(
        fundamentals.max_close_with_filing(spark, data_dir), [("A", 3.0), ("B", None)]
    )
    joined = fundamentals.prices_with_filings(spark, data_dir).select(
        "company_name", "price_close", "filing_id"
    )
    assert_rows_equal(
        joined,
        [("A", close, filing_id) for close in (3.0, None) for filing_id in (1, 2)],
    )


def test_preview_returns_first_ten_rows_by_date_and_ticker(spark, tmp_path):
    prices = [
        make_price_row(ticker, f"2024-01-0{day}")
        for ticker in "BA"
        for day in range(7, 0, -1)
    ] + [make_price_row("A", None)]
    preview = market.preview_prices(
        spark, write_source_tables(tmp_path, ticker_prices=prices)
    )
    expected = [
        (1, None, "A"),
        *((i + 2, date(2024, 1, i // 2 + 1), "AB"[i % 2]) for i in range(9)),
    ]
    assert_rows_equal(preview.select("row_no", "date", "company_name"), expected)


def test_growth_consistency_ranks_by_positive_month_share_then_volatility(
    spark, tmp_path
):
    closes = {
        "WILD": [1, 2, 8],
        "CALM": [1, 2, 4],
        "ONCE": [1, 3],
        "FLAT": [1, 1, 2],
        "GAP": [1, None, 5],
    }
    prices = [
        make_price_row(ticker, f"2024-0{month}-15", close)
        for ticker in closes
        for month, close in enumerate(closes[ticker], 1)
    ]
    ranked = market.growth_consistency(
        spark, write_source_tables(tmp_path, ticker_prices=prices)
    ).orderBy("consistency_rank")
    actual = [
        (ticker, share, month.month)
        for ticker, share, month in rows(
            ranked, "company_name", "positive_share", "best_month"
        )
    ]
    assert actual == [
        ("CALM", 1.0, 2),
        ("WILD", 1.0, 3),
        ("ONCE", 1.0, 2),
        ("FLAT", 0.5, 3),
    ]


def test_research_spend_ties_share_rank_and_nulls_are_not_forward_filled(
    spark, tmp_path
):
    expenses = [
        ("A", 2024, 100, 10),
        ("B", 2024, 0, 10),
        ("C", 2024, 50, 5),
        ("D", 2023, 1, 99),
        ("D", 2024, 1, None),
    ]
    filings = [
        make_filing_row(i, *fields, r_and_d_expense=amount)
        for i, (*fields, amount) in enumerate(expenses)
    ]
    ranked = fundamentals.compare_research_spend(
        spark,
        write_source_tables(
            tmp_path, filings_wide=filings, companies=make_company_rows(*"ABCDE")
        ),
    )
    expected = [("A", 0.1, 1), ("B", None, 1), ("C", 0.1, 3), ("D", None, None)]
    assert_rows_equal(
        ranked.select("ticker", "share_of_revenue", "spend_rank"), expected
    )


def test_top_volume_last_month_handles_year_boundary_and_breaks_ties_by_ticker(
    spark, tmp_path
):
    volumes = [
        ("B", "2023-12-01", 9),
        ("A", "2023-12-01", 4),
        ("A", "2023-12-31", 5),
        ("C", "2023-11-30", 99),
    ]
    prices = [
        make_price_row(ticker, day, volume=volume)
        for ticker, day, volume in [*volumes, ("C", "2024-01-01", 99)]
    ]
    assert rows(
        market.top_volume_last_month(
            spark, write_source_tables(tmp_path, ticker_prices=prices)
        )
    ) == [("A", date(2023, 12, 1), 9)]
