"""Number formatting for display, using half-even rounding on the exact binary value."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, concat, lit, when


def format_decimal(value: Column, pattern: str) -> Column:
    """Format ``value`` with a Java ``DecimalFormat`` pattern, such as ``#,##0.00``."""
    return call_function("format_number", value, lit(pattern))


def format_fixed_point(
    value: Column, places: int, *, grouped: bool = False, plus: str = ""
) -> Column:
    """Format a double to ``places`` decimal places. Negative values keep their sign even if they round to zero."""
    pattern = ("#,##0." if grouped else "0.") + "0" * places
    # Java rounds half a unit, such as 0.0005, down even when its double representation is just above the tie.
    half_unit = float(f"5e-{places + 1}")
    if round(half_unit, places):
        value = when(F.abs(value) == half_unit, value * 2).otherwise(value)
    # Adding zero normalizes -0.0 to 0.0, so it is not formatted as negative.
    return format_decimal(value + 0.0, f"{plus}{pattern};-{pattern}")


def format_dollars(text: Column) -> Column:
    """Prefix ``text`` with a dollar sign."""
    return concat(lit("$"), text)


def plain_decimal(value: Column) -> Column:
    """Format a number with up to five decimal places and no trailing zeros."""
    return format_decimal(value, "0.#####")


def format_signed(value: Column) -> Column:
    """Format a number with an explicit sign and one decimal place."""
    return format_decimal(value, "+0.0;-0.0")


def percent(value: Column) -> Column:
    """Format a value already in percent with an explicit sign, one decimal place and a ``%`` suffix."""
    return format_decimal(value, "+0.0'%';-0.0'%'")


def fill(template: str, *values: Column) -> Column:
    """Substitute ``values`` for the ``{}`` placeholders in ``template``, returning null if any value is null."""
    first, *rest = template.split("{}")
    parts = [lit(first)]
    for value, text in zip(values, rest, strict=True):
        parts += [value, lit(text)]
    return concat(*parts)
