"""Column expressions shared by the jobs: time handling, defaults, rounding, text."""

from runlens.functions.columns import (
    day_or_epoch,
    epoch,
    epoch_to_timestamp,
    fill_null_double,
    fill_null_string,
    fill_null_timestamp,
    format_timestamp,
    iso_weekday,
    month_key,
    parse_epoch_seconds,
    round_half_even_2,
    seconds_between,
    to_day,
    whole_seconds,
)

__all__ = [
    "day_or_epoch",
    "epoch",
    "epoch_to_timestamp",
    "fill_null_double",
    "fill_null_string",
    "fill_null_timestamp",
    "format_timestamp",
    "iso_weekday",
    "month_key",
    "parse_epoch_seconds",
    "round_half_even_2",
    "seconds_between",
    "to_day",
    "whole_seconds",
]
