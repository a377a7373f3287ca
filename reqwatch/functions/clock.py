"""UTC time arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
DAY = 86400
MICROS_PER_SECOND = 1_000_000


def time_bucket(time: Column | str, seconds: int) -> Column:
    """Return the index, counted from the epoch, of the ``seconds``-long bucket containing ``time``."""
    return F.floor(F.unix_seconds(time) / seconds)


def time_bucket_start(number: Column, seconds: int) -> Column:
    return F.timestamp_seconds(number * seconds)


def floor_time(time: Column | str, seconds: int) -> Column:
    """Round ``time`` down to the start of its epoch-aligned, ``seconds``-long bucket."""
    return time_bucket_start(time_bucket(time, seconds), seconds)


def shift_time(time: Column | str, seconds: int = 0, micros: int = 0) -> Column:
    return F.timestamp_micros(
        F.unix_micros(time) + (seconds * MICROS_PER_SECOND + micros)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def utc_date(time: Column | str) -> Column:
    return F.date_from_unix_date(time_bucket(time, DAY).cast("int"))


def utc_hour(time: Column | str) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return F.pmod(time_bucket(time, HOUR), F.lit(24)).cast("int")


def day_label(time: Column | str) -> Column:
    """Format ``time`` as a ``YYYY-MM-DD`` partition value."""
    return utc_date(time).cast("string")


def period_label(time: Column | str, seconds: int) -> Column:
    """Return the ``YYYY-MM-DD-HHMMSS`` partition value of the ``seconds``-long bucket containing ``time``."""
    start = floor_time(time, seconds)
    return F.concat_ws("-", day_label(start), F.replace(clock_label(start), F.lit(":")))


def clock_label(time: Column | str) -> Column:
    """Format ``time`` as 24-hour ``HH:MM:SS``."""
    minute, second = (
        F.pmod(time_bucket(time, seconds), F.lit(60)) for seconds in (MINUTE, 1)
    )
    return F.concat_ws(":", *map(_pad_two_digits, (utc_hour(time), minute, second)))


def _pad_two_digits(number: Column) -> Column:
    return F.lpad(number.cast("string"), 2, "0")
