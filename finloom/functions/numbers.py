"""Lenient number parsing and arithmetic that returns null instead of failing."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    length,
    lit,
    nanvl,
    regexp_extract,
    rint,
    rtrim,
    try_avg,
    try_divide,
    when,
)

from finloom.functions.text import full_match, remove_chars

# Spark's cast also accepts NaN, inf, 12D and hexadecimal floats, so strings are validated first.
DECIMAL_NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
GROUPED_DIGITS = r"[0-9][0-9,]*"
GROUPED_DECIMAL = GROUPED_DIGITS + r"(?:\.[0-9]+)?"
BIGINT_DIGITS = 19


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, value)


def _is_number(text: Column) -> Column:
    """Check whether ``text`` is a decimal number, with optional sign, exponent and surrounding whitespace."""
    return full_match(text, rf"\s*{DECIMAL_NUMBER}\s*")


def parse_double(text: Column) -> Column:
    """Parse ``text`` as a finite double, returning null if invalid."""
    # Modulo infinity preserves finite values and turns infinities into NaN; ``finite_or_null`` would parse twice.
    return when(_is_number(text), nanvl(text.try_cast("double") % math.inf, lit(None)))


def parse_whole(text: Column) -> Column:
    """Parse an integer-valued string, such as ``7.0`` or ``1e3``, as a bigint, returning null if invalid.

    The integer check uses the string's digits, since a double cannot distinguish large adjacent values.
    """
    digits = remove_chars(regexp_extract(text, r"[0-9.]+", 0), ".")
    significand = rtrim(digits, lit("0"))
    scale = length(regexp_extract(text, r"\.([0-9]*)", 1))
    exponent = regexp_extract(text, r"[eE]([+-]?[0-9]+)", 1)
    trailing_zeros = length(digits) - length(significand)
    effective_exponent = (
        when(exponent == "", 0).otherwise(exponent.try_cast("double"))
        + trailing_zeros
        - scale
    )
    value = when(significand == "", 0).when(
        effective_exponent.between(0, BIGINT_DIGITS),
        text.try_cast("decimal(38,0)").try_cast("bigint"),
    )
    return when(_is_number(text), value)


def whole_number(value: Column) -> Column:
    """Cast a double to bigint, returning null if it is fractional or out of range."""
    in_range = (value >= -(2.0**63)) & (value < 2.0**63)
    return when(in_range & (value == rint(value)), value.try_cast("bigint"))


def round_scaled(value: Column, places: int) -> Column:
    """Scale by ``10 ** places``, round half to even and scale back, matching NumPy and pandas."""
    scale = 10.0**places
    return rint(value * scale) / scale


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def comparable_ratio(numerator: Column, denominator: Column, places: int = 4) -> Column:
    """Compute the ``ratio`` of two decimals so that equal fractions produce identical doubles.

    0.1 / 0.3 and 0.3 / 0.9 differ in floating point. Scaling to integers makes both operands exact and leaves
    a single rounding step, so an unchanged metric never appears to increase or decrease.
    """
    return ratio(numerator * 10**places, denominator * 10**places)


def growth_rate(current: Column, previous: Column) -> Column:
    """Return the change relative to the absolute value of ``previous``, so a shrinking loss counts as growth."""
    return ratio(current - previous, F.abs(previous))


def decimal_mean(value: Column) -> Column:
    """Aggregate doubles to their mean, summing as decimals so that row order cannot affect ties.

    Each value is split exactly into a multiple of 2**32, summed as a double, and a remainder that fits a decimal.
    """
    remainder = value % 2.0**32
    return avg(value - remainder) + try_avg(remainder.cast("decimal(30,18)")).cast(
        "double"
    )
