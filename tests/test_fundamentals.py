from datetime import date
from decimal import Decimal

from finloom.operators import earnings, filings, guidance
from finloom.operators.facts import current_facts
from tests.support import assert_rows_equal, make_df, rows

COMPANIES = [
    ("A", "Acmé", ["a", "A.B", "Shared", None, " "]),
    ("B", "Bolt", ["shared"]),
    ("C", "Crate", None),
]


def test_symbols_resolve_to_exactly_one_company(spark):
    expected = {
        " a.b ": ("A", "resolved"),
        "ACMÉ": ("A", "resolved"),
        "A": ("A", "resolved"),
        "crate": ("C", "resolved"),
    }
    expected |= {"Shared": (None, "ambiguous")} | dict.fromkeys(
        ["Acme", "", None], (None, "unknown")
    )
    symbols = make_df(spark, "stock_symbol string", [(symbol,) for symbol in expected])
    resolved = filings.resolve_tickers(symbols, make_df(spark, "companies", COMPANIES))
    assert_rows_equal(
        resolved, [(symbol, *resolution) for symbol, resolution in expected.items()]
    )


def test_overview_takes_all_fields_from_latest_filing(spark):
    records = [
        (1, "A", 2024, date(2025, 2, 1), 100, 10),
        (2, "A.B", 2024, date(2025, 2, 1), None, 30),
    ]
    records += [
        (3, "A", 2023, date(2026, 1, 1), 5, 5),
        (4, "B", None, None, 7, 10, None, 4, 0),
        (5, "Shared", 2030),
    ]
    overview = filings.financial_overview(
        make_df(spark, "filings_wide", records), make_df(spark, "companies", COMPANIES)
    )
    actual = overview.select(
        "ticker",
        "filing_id",
        "total_revenue",
        "net_debt",
        "debt_to_cash",
        "avg_net_income",
    )
    assert_rows_equal(
        actual, [("A", 2, None, None, None, 20.0), ("B", 4, 7, 4, None, 20.0)]
    )


def make_fact_row(quarter, metric, amount=None, kind="reported", **overrides):
    """Build a fact row for company A. ``quarter`` is a running index where 1 is 2024 Q1."""
    period = {
        "fiscal_year": 2024 + (quarter - 1) // 4,
        "fiscal_quarter": (quarter - 1) % 4 + 1,
    }
    return (
        {
            "ticker": "A",
            "kind": kind,
            "metric": metric,
            "amount": amount,
            "unit": "usd_millions",
        }
        | period
        | overrides
    )


def make_guidance_row(quarter, low, high, **overrides):
    return make_fact_row(
        quarter,
        "revenue",
        kind="guidance",
        low_amount=low,
        high_amount=high,
        **overrides,
    )


def make_facts_df(spark, *records):
    return make_df(
        spark,
        "earnings_facts",
        [{"fact_id": i} | record for i, record in enumerate(records)] * 2,
    )


def test_current_facts_normalizes_units_and_keeps_latest_version(spark):
    records = [
        make_fact_row(1, "a", 150, unit=" USD "),
        make_fact_row(1, "b", 2, unit="usd_billions"),
        make_fact_row(1, "c", 3, unit="Percent"),
    ]
    records += [
        make_fact_row(1, "d", 4, unit="pounds", issued_on=date(2024, 1, 1)),
        make_fact_row(1, "d", 5),
        make_fact_row(1, "e", 6, fiscal_quarter=0),
    ]
    expected = [
        ("a", Decimal("0.0002"), "usd_millions"),
        ("b", 2000, "usd_millions"),
        ("c", 3, "percent"),
        ("d", None, None),
    ]
    assert_rows_equal(
        current_facts(make_facts_df(spark, *records)).select(
            "metric", "amount", "unit"
        ),
        expected,
    )


def test_growth_is_null_when_base_period_is_missing_or_zero(spark):
    current = current_facts(
        make_facts_df(
            spark,
            *(
                make_fact_row(q, "x", amount)
                for q, amount in {1: -10, 2: -5, 4: 0, 5: 10}.items()
            ),
        )
    )
    expected = [(-10, None, None), (-5, 0.5, None), (0, None, None), (10, None, 2.0)]
    assert_rows_equal(
        earnings.period_growth(current).select("amount", "qoq", "yoy"), expected
    )


def test_scorecard_uses_next_quarter_guidance(spark):
    records = [
        make_fact_row(1, "revenue", 80),
        make_fact_row(4, "revenue", 100),
        make_fact_row(4, "revenue", 100, "consensus"),
    ]
    records += [
        make_guidance_row(5, 130, 110),
        make_fact_row(5, "revenue", 125, "consensus"),
    ]
    scorecard = earnings.earnings_scorecard(
        current_facts(make_facts_df(spark, *records))
    )
    assert scorecard.count() == 14
    rows_by_metric = {
        row[3]: row[4:] for row in rows(scorecard.where("fiscal_quarter = 4"))
    }
    assert rows_by_metric["revenue"] == (100, 100, "Inline", None, None)
    assert rows_by_metric["guidance_revenue"] == (120, 125, "Miss", 50.0, 20.0)
    assert rows_by_metric["eps_diluted"] == (None, None, "NA", None, None)


def test_guidance_revisions(spark):
    facts = make_facts_df(
        spark,
        make_guidance_row(2, 10, 20),
        make_guidance_row(2, 30, None),
        make_guidance_row(2, 14, 10),
        make_fact_row(1, "revenue", 10),
        make_fact_row(2, "revenue", 14),
    )
    current = current_facts(facts)
    issued_guidance = guidance.guidance_issues(facts)
    revision_metrics = guidance.guidance_math(
        guidance.all_revisions(issued_guidance), current
    )
    assert_rows_equal(
        revision_metrics.select(
            "fact_id", "midpoint", "change_vs_prior", "implied_qoq"
        ),
        [(0, 15, None, 0.5), (2, 12, -3, 0.2)],
    )
    assert rows(
        guidance.guidance_vs_actual(current),
        "range_low",
        "range_high",
        "outcome",
        "gap",
    ) == [(10, 14, "within", 2)]
    flags = earnings.signal_flags(current, guidance.latest_revisions(issued_guidance))
    assert rows(flags) == [("A", 2024, 2, "guidance_cut", "red", 12.0, 15.0)]


def test_unchanged_ratio_is_not_flagged(spark):
    amounts = {
        "receivables": ("0.1", "0.7"),
        "revenue": ("0.3", "2.1"),
        "backlog": ("5", "5"),
    }
    amounts |= {"free_cash_flow": ("1", "9"), "net_income": ("-1", "1")}
    facts = make_facts_df(
        spark,
        *(
            make_fact_row(i + 1, metric, Decimal(x))
            for metric, pair in amounts.items()
            for i, x in enumerate(pair)
        ),
    )
    flags = earnings.signal_flags(
        current_facts(facts), guidance.latest_revisions(guidance.guidance_issues(facts))
    )
    assert rows(flags, "flag") == [("backlog_durable",)]


def test_price_volume_fx_effects_sum_to_revenue_change(spark):
    amounts = {
        "units_sold": (1_000_000, 2_000_000),
        "unit_price": (3, 5),
        "fx_rate": (2, 1),
    }
    records = [
        make_fact_row(i + 1, metric, x, segment="S")
        for metric, pair in amounts.items()
        for i, x in enumerate(pair)
    ]
    assert rows(
        earnings.price_volume_fx(current_facts(make_facts_df(spark, *records)))
    ) == [("A", 2024, 2, "S", 6.0, 8.0, -10.0, 4.0)]


def test_unit_economics_are_ratios_of_sums_over_complete_quarters(spark):
    records = [
        make_fact_row(1, "bookings", 1),
        make_fact_row(1, "backlog", 1),
        make_fact_row(2, "bookings", 1),
        make_fact_row(2, "backlog", 7),
        make_fact_row(3, "bookings", 9),
    ]
    metrics = earnings.unit_economics(current_facts(make_facts_df(spark, *records)))
    assert rows(metrics) == [("A", 2024, None, None, 0.25, None)]
