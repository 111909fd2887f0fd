import math
from datetime import date
from decimal import Decimal

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, concat, lit

from finloom.functions import dates, formatting, money, numbers, text
from finloom.functions.columns import value_counts
from finloom.functions.json_objects import parse_object, typed_member
from tests.support import count_terms, evaluate, make_df, rows, utc

few_examples = settings(max_examples=6, deadline=None, database=None, derandomize=True)


def assert_column_function(spark, function, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate(spark, data_type, list(cases), function(col("x")))))
        == cases
    )


def test_parse_double_accepts_only_finite_decimal_numbers(spark):
    invalid = dict.fromkeys(
        [None, "", "n/a", "NaN", "inf", "12D", "1,204.5", "0x10", "1e999", ".", "1 2"]
    )
    assert_column_function(
        spark,
        numbers.parse_double,
        {" 1.5 ": 1.5, "-.5": -0.5, "+2.": 2.0, "1E3": 1000.0} | invalid,
    )


def test_parse_whole_is_exact_at_boundary_values(spark):
    max_long = 2**63 - 1
    valid = {
        "7.0": 7,
        "1e3": 1000,
        " -120e-1 ": -12,
        "0.0e-999999999": 0,
        f"{max_long}.00": max_long,
        "1.25E2": 125,
    }
    invalid = [
        "1.5",
        str(max_long + 1),
        "1.000000000000000000000000001",
        "1e-999999999",
        "1e999999999",
        "x",
        None,
    ]
    assert_column_function(spark, numbers.parse_whole, valid | dict.fromkeys(invalid))


def test_whole_number_accepts_only_integral_doubles_in_long_range(spark):
    cases = {
        3.0: 3,
        -(2.0**63): -(2**63),
        2.0**63: None,
        1.5: None,
        math.inf: None,
        math.nan: None,
    }
    assert_column_function(spark, numbers.whole_number, cases, "double")


def test_round_scaled_matches_numpy(spark):
    values = [0.03125, 1.00005, 0.00015, -2.00025, 737.0289306640625]
    assert evaluate(spark, "double", values, numbers.round_scaled(col("x"), 4)) == list(
        np.round(values, 4)
    )


def test_equivalent_fractions_produce_equal_ratios(spark):
    pairs = [(Decimal("0.1") * n, Decimal("0.3") * n) for n in range(1, 30)]
    fractions = make_df(spark, "a decimal(22,4), b decimal(22,4)", pairs)
    assert (
        len(set(rows(fractions.select(numbers.comparable_ratio(col("a"), col("b"))))))
        == 1
    )


def test_decimal_mean_is_exact_and_handles_decimal_overflow(spark):
    values = make_df(
        spark, "k int, x double", [(1, 1.005)] * 997 + [(2, 1e300), (2, 1.0), (3, None)]
    )
    assert dict(rows(values.groupBy("k").agg(numbers.decimal_mean(col("x"))))) == {
        1: 1.005,
        2: 5e299,
        3: None,
    }


def test_dollar_amount(spark):
    valid = {
        "$1,347.50": 1347.5,
        "3.5M": 3.5e6,
        "0.0M": 0.0,
        "-$12": -12.0,
        " 7 ": 7.0,
        "1.2E+3": 1200.0,
    }
    assert_column_function(
        spark,
        money.dollar_amount,
        valid | dict.fromkeys([None, "", "3.5m", "USD 1,200", "€5", "NaN", "M"]),
    )


def test_money_amount_rounds_once_half_away_from_zero(spark):
    valid = {
        "€1.2345M": "1234500",
        "eur -0.005": "-0.01",
        "3.5m": "3500000",
        "0.0000000049999M": "0",
    }
    invalid = dict.fromkeys(["GBP 7", "1E+3", "+5", "5.", "9" * 19, "9" * 60, None])
    assert_column_function(
        spark,
        money.money_amount,
        {raw: Decimal(amount) for raw, amount in valid.items()} | invalid,
    )


def test_currency_code_takes_precedence_over_symbol(spark):
    assert_column_function(
        spark,
        money.money_currency,
        {"SGD $5": "SGD", "¥9 eur usd": "EUR", "€$1": "EUR", "¥900": "JPY", "5": None},
    )


def test_stated_millions(spark):
    valid = {
        "$1,525,535 thousand": "1525.54",
        "-$2.1 Billion": "-2100",
        "1,130.165": "1130.17",
    }
    invalid = dict.fromkeys(
        ["$-5", "5  million", "5 trillion", "see note 4", "9" * 14 + " billion", ""]
    )
    assert_column_function(
        spark,
        money.stated_millions,
        {raw: Decimal(amount) for raw, amount in valid.items()} | invalid,
    )


@few_examples
@given(st.lists(st.integers(-(10**9), 10**9).map(lambda n: n / 2000), min_size=50))
def test_fixed_point_formatting_matches_python(spark, values):
    values = [*values, 0.125, 0.005, 0.0005, -0.0005, -0.001, 1.005, 2.675]
    formatted = array(
        formatting.format_fixed_point(col("x"), 2, grouped=True),
        formatting.format_fixed_point(col("x"), 3, plus="+"),
    )
    assert evaluate(spark, "double", values, formatted) == [
        [f"{value:,.2f}", f"{value:+.3f}"] for value in values
    ]


def test_plain_decimal_strips_only_trailing_fractional_zeros(spark):
    cases = {
        Decimal("100.0000"): "100",
        Decimal("0.0500"): "0.05",
        Decimal("0"): "0",
        Decimal("-1.2345"): "-1.2345",
    }
    assert_column_function(spark, formatting.plain_decimal, cases, "decimal(22,4)")


def test_date_functions_parse_strictly_and_use_utc(spark):
    assert_column_function(
        spark,
        dates.parse_date,
        {"2024-02-29": date(2024, 2, 29), "2023-02-29": None, "2024-2-9": None},
    )
    instants = {
        "2025-12-15T01:02:03Z": utc(2025, 12, 15, 1, 2, 3),
        "2025-12-15T25:00:00Z": None,
        "2025-12-15": None,
    }
    assert_column_function(spark, dates.parse_instant, instants)
    utc_dates = {
        utc(2025, 1, 1, 0, 30): date(2025, 1, 1),
        utc(1969, 12, 31, 23): date(1969, 12, 31),
    }
    assert_column_function(spark, dates.utc_date, utc_dates, "timestamp")


def test_parse_object_accepts_only_a_single_valid_json_object(spark):
    valid = dict.fromkeys(
        ["{}", ' {"a": 1}\n', '{"a": 1, "a": 2}', '{"b": {"c": [1, {}]}}'], True
    )
    # Synthetic examples of malformed model output.
    invalid = [
        None,
        "",
        "null",
        "5",
        '[{"a": 1}]',
        '{"a": 1',
        '{"a": 1} thanks',
        '{"a": 1},{"a": 2}',
        '{"a": 1}]',
    ]
    invalid += [
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        r'{"a": "\x"}',
        '{"a": "x\t"}',
    ]
    assert_column_function(
        spark,
        lambda x: parse_object(x, ["a"]).isNotNull(),
        valid | dict.fromkeys(invalid, False),
    )


def test_json_member_types_are_not_coerced(spark):
    def extract_as_each_type(x):
        member = parse_object(concat(lit('{"a":'), x, lit("}")), ["a"])["a"]
        return array(
            *(
                typed_member(member, dtype).cast("string")
                for dtype in ("string", "int", "decimal(18,2)")
            )
        )

    cases = {
        '"5"': ["5", None, None],
        "5": [None, "5", "5.00"],
        "5.0": [None, None, "5.00"],
    }
    cases |= {
        "-1.005": [None, None, "-1.01"],
        "3000000000": [None, None, "3000000000.00"],
        "1e2": [None, None, "100.00"],
    }
    assert_column_function(
        spark,
        extract_as_each_type,
        cases | dict.fromkeys(["null", "true", "[5]", '{"a":5}', "1e30"], [None] * 3),
    )


@few_examples
@given(st.lists(st.none() | st.text("abÉé北1 ,_\n", max_size=40), min_size=20))
def test_term_counts_match_python_counter(spark, texts):
    term_counts = evaluate(spark, "string", texts, value_counts(text.terms(col("x"))))
    assert list(map(dict, term_counts)) == list(map(count_terms, texts))


def test_figure_extraction_ignores_citations_and_strips_commas(spark):
    assert_column_function(
        spark,
        text.figures,
        {
            "$1,204.50, up 3%. [CFO, 00:01:02] in 2024.": ["1204.50", "3", "2024"],
            "none": [],
        },
    )
