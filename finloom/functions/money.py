"""Parsing and normalization of monetary amounts from ledgers, filings and data vendors."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
    substring_index,
    upper,
    when,
)

from finloom.functions.numbers import GROUPED_DECIMAL, parse_double
from finloom.functions.text import full_match, remove_chars

# Ledger currency codes and the symbol-to-code mapping.
CURRENCY_CODES = ("USD", "JPY", "SGD", "EUR")
CURRENCY_SYMBOLS = {"$": "USD", "¥": "JPY", "€": "EUR"}
CURRENCY_CODE_PATTERN = "(?i)" + "|".join(CURRENCY_CODES)

# Conversion factors from vendor units to USD millions, and the units that are not converted.
MILLIONS_PER_UNIT = {
    "usd": Decimal("0.000001"),
    "usd_thousands": Decimal("0.001"),
    "usd_millions": Decimal("1"),
    "usd_billions": Decimal("1000"),
}
OTHER_UNITS = ("per_share", "percent", "count", "local", "rate")

# The amount format used in filings, and the base-10 exponent that converts each scale word to millions.
MONEY_PATTERN = rf"(?i)-?\$?{GROUPED_DECIMAL}(?: (?:thousand|million|billion))?"
SCALE_EXPONENTS = {"thousand": -3, "million": 0, "billion": 3}
# Scale words and suffixes used in free text, with exponents also relative to millions.
PROSE_EXPONENTS = SCALE_EXPONENTS | {
    "trillion": 6,
    "k": -3,
    "m": 0,
    "mm": 0,
    "mn": 0,
    "b": 3,
    "bn": 3,
    "t": 6,
}
PROSE_NUMBER = r"[0-9]++(?:,[0-9]{3})*+(?:\.[0-9]++)?+"
PROSE_SCALE = rf"\s?(?:{'|'.join(PROSE_EXPONENTS)})\b"
PROSE_AMOUNT = (
    rf"(?:(?:US)?\$-?{PROSE_NUMBER}(?:{PROSE_SCALE})?+|{PROSE_NUMBER}{PROSE_SCALE})"
)
PROSE_MONEY = (
    rf"\({PROSE_AMOUNT}\)|\$\({PROSE_NUMBER}\)(?:{PROSE_SCALE})?+|-?{PROSE_AMOUNT}"
)
DOLLAR_EXPONENT = -6


def _map_lookup(key: Column, mapping: dict) -> Column:
    return create_map(*(lit(item) for entry in mapping.items() for item in entry))[key]


def dollar_amount(text: Column) -> Column:
    """Parse ``$1,347.50`` or ``3.5M`` as a double. Return null for other currencies or a lowercase ``m``."""
    return parse_double(remove_chars(text, "$,M")) * when(
        text.contains("M"), 1e6
    ).otherwise(1.0)


def money_currency(text: Column) -> Column:
    """Extract the first currency code in ``text``, falling back to the code for its first currency symbol."""
    code = regexp_substr(text, lit(CURRENCY_CODE_PATTERN))
    symbol = regexp_extract(text, f"[{''.join(CURRENCY_SYMBOLS)}]", 0)
    return coalesce(upper(code), _map_lookup(symbol, CURRENCY_SYMBOLS))


def money_amount(text: Column) -> Column:
    """Parse an amount to two decimal places, ignoring its currency. Return null on invalid input or overflow.

    The M suffix becomes an exponent, so the digits are scaled exactly and rounded once.
    """
    cleaned = remove_chars(
        regexp_replace(text, CURRENCY_CODE_PATTERN, ""),
        "".join(CURRENCY_SYMBOLS) + ", ",
    )
    amount = replace(upper(cleaned), lit("M"), lit("E6")).try_cast("decimal(20,2)")
    return when(full_match(cleaned, r"-?[0-9]+(?:\.[0-9]+)?[Mm]?"), amount)


def stated_millions(text: Column) -> Column:
    """Parse ``$1,525 thousand`` or ``-2.1 billion`` as millions to two decimal places. The default scale is million."""
    exponent = coalesce(
        _map_lookup(lower(substring_index(text, " ", -1)), SCALE_EXPONENTS), lit(0)
    )
    number = remove_chars(substring_index(text, " ", 1), "$,")
    amount = concat(number, lit("E"), exponent.cast("string")).try_cast("decimal(18,2)")
    return when(full_match(text, MONEY_PATTERN), amount)


def parse_prose_millions(text: Column, default_scale: Column) -> Column:
    """Parse ``$4.1B``, ``$5,000,000`` or the negative ``($3 million)`` as millions to two decimal places.

    Amounts without a scale word use ``default_scale``, or are treated as dollars if that is null.
    """
    scale = coalesce(regexp_substr(lower(text), lit(r"[a-z]+(?=\)?\z)")), default_scale)
    exponent = coalesce(_map_lookup(scale, PROSE_EXPONENTS), lit(DOLLAR_EXPONENT)).cast(
        "string"
    )
    sign = when(text.rlike("[-(]"), "-").otherwise("")
    number = remove_chars(regexp_extract(text, PROSE_NUMBER, 0), ",")
    return when(
        full_match(text, f"(?i){PROSE_MONEY}"),
        concat(sign, number, lit("E"), exponent).try_cast("decimal(18,2)"),
    )


def to_millions(amount: Column, unit: Column) -> Column:
    """Convert USD amounts to millions to four decimal places. Other known units are unscaled; unknown ones give null."""
    factor = _map_lookup(
        unit, MILLIONS_PER_UNIT | dict.fromkeys(OTHER_UNITS, Decimal("1"))
    )
    return (amount * factor).cast("decimal(22,4)")


def normalized_unit(unit: Column) -> Column:
    """Return the unit of an amount after ``to_millions``."""
    return when(unit.isin(*MILLIONS_PER_UNIT), "usd_millions").when(
        unit.isin(*OTHER_UNITS), unit
    )
