"""Scalar column functions: timestamps, defaults for NULLs, rounding.

Every function maps Columns to a Column built from Spark's own expressions, so
it stays inside whole-stage code generation.  Day, hour and month values
assume the session time zone is UTC (see :func:`runlens.session.use_utc`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch() -> Column:
    """The Unix epoch, the default for a missing timestamp."""
    return F.timestamp_seconds(F.lit(0))


EPOCH_DAY = dt.date(1970, 1, 1)


def whole_seconds(ts: Column) -> Column:
    """Drop the fraction of a second (truncation, never rounding)."""
    return F.date_trunc("second", ts)


def format_timestamp(ts: Column) -> Column:
    """Render a timestamp as ``YYYY-MM-DD HH:MM:SS``, without fraction or offset."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def parse_epoch_seconds(text: Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` text as UTC and return epoch seconds."""
    return F.unix_seconds(F.to_timestamp(text, "yyyy-MM-dd HH:mm:ss"))


def epoch_to_timestamp(seconds: Column) -> Column:
    """Turn epoch seconds into a timestamp."""
    return F.timestamp_seconds(seconds)


def to_day(ts: Column) -> Column:
    """Calendar day of a timestamp."""
    return F.to_date(ts)


def day_or_epoch(ts: Column) -> Column:
    """Calendar day of a timestamp, with a missing timestamp counted as 1970-01-01."""
    return F.coalesce(F.to_date(ts), F.lit(EPOCH_DAY))


def month_key(ts: Column) -> Column:
    """``year * 100 + month``, for example 202212."""
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def iso_weekday(ts: Column) -> Column:
    """ISO day of week, 1 for Monday to 7 for Sunday."""
    return ((F.dayofweek(ts) + 5) % 7 + 1).cast("int")


def round_half_even_2(x: Column) -> Column:
    """Scale by 100, round half to even, scale back.

    Differs from ``round``/``bround`` with two places, which round the decimal
    value: 0.125 gives 0.12 and 1.015 gives 1.01 here.
    """
    return F.rint(x * 100) / 100


def fill_null_string(c: Column) -> Column:
    """A missing string becomes the empty string."""
    return F.coalesce(c, F.lit(""))


def fill_null_double(c: Column) -> Column:
    """A missing double becomes 0.0; NaN passes through unchanged."""
    return F.coalesce(c, F.lit(0.0))


def fill_null_timestamp(c: Column) -> Column:
    """A missing timestamp becomes the Unix epoch."""
    return F.coalesce(c, epoch())


def seconds_between(end: Column, start: Column) -> Column:
    """``end - start`` in seconds with microsecond precision, as a double."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)
