"""Column expressions that parse and format text: times, dates and numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fluxcast.functions.flux import _col

# ISO-8601 UTC reading time: date, 'T' or a space, time, optional fraction and
# an optional trailing 'Z'. Anything else (trailing junk included) is rejected.
ISO_UTC_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?Z?\z"
# A requested day: four-digit year, then month and day of one or two digits.
REQUEST_DATE_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2}\z"
# A finite decimal number: optional sign, digits with optional fraction, optional
# exponent. Words (bad, n/a, NaN, inf) and type suffixes (1d) do not match.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def parse_iso_utc(c: Column | str) -> Column:
    """Parse ISO-8601 UTC text to a timestamp; text that does not match gives NULL.

    The pattern check comes first so that junk never reaches the cast, and the
    cast is a ``try_cast`` so an impossible date (month 13) also gives NULL.
    """
    c = _col(c)
    norm = F.regexp_replace(F.regexp_replace(c, "T", " "), "Z$", "")
    return F.when(c.rlike(ISO_UTC_PATTERN), norm.try_cast("timestamp"))


def floor_minute(ts: Column | str) -> Column:
    """Floor a timestamp to the whole minute."""
    return F.date_trunc("minute", _col(ts))


def floor_hour(ts: Column | str) -> Column:
    return F.date_trunc("hour", _col(ts))


def format_time(ts: Column | str) -> Column:
    """File text of a time: ``YYYY-MM-DD HH:MM:SS``, zero padded, 24-hour."""
    return F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss")


def day_label(ts: Column | str) -> Column:
    """Date label used in file names: ``YYYY_MM_DD``."""
    return F.date_format(_col(ts), "yyyy_MM_dd")


def parse_request_date(c: Column | str) -> Column:
    """A requested day as a date, or NULL unless the text is exactly Y-M-D and a real date."""
    c = _col(c)
    return F.when(c.rlike(REQUEST_DATE_PATTERN), F.try_to_date(c, "yyyy-M-d"))


def parse_decimal(c: Column | str) -> Column:
    """Parse flux text to a finite double; anything else gives NULL and never fails."""
    c = _col(c)
    v = F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))
    return F.when(F.abs(v) != F.lit(float("inf")), v)


def hour_label(hour: Column | str) -> Column:
    """Clock label of an hour of day: 12AM, 1AM .. 11AM, 12PM, 1PM .. 11PM."""
    h = _col(hour)
    twelve = F.when(h % 12 == 0, F.lit(12)).otherwise(h % 12)
    return F.concat(twelve.cast("string"), F.when(h < 12, F.lit("AM")).otherwise(F.lit("PM")))
