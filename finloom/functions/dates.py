"""Strict date parsing and date arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, unix_seconds, when

from finloom.functions.text import full_match

ISO_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
SECONDS_PER_DAY = 86_400


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` string as a date, returning null if invalid."""
    return when(full_match(text, ISO_DATE), text.try_cast("date"))


def parse_instant(text: Column) -> Column:
    """Parse a ``yyyy-MM-ddTHH:mm:ssZ`` string as a timestamp, returning null if invalid."""
    return when(
        full_match(text, ISO_DATE + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}Z"),
        text.try_cast("timestamp"),
    )


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )
