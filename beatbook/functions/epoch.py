"""Conversions between epoch milliseconds and timestamps, dates and times.

Epoch milliseconds are interpreted as UTC and timestamps are ``TIMESTAMP_NTZ``. All conversions use arithmetic on a
timezone-naive epoch, so they are independent of the session time zone and daylight saving transitions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1_000
MS_PER_MINUTE = 60 * MS_PER_SECOND
MS_PER_HOUR = 60 * MS_PER_MINUTE
MS_PER_DAY = 24 * MS_PER_HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Inclusive bounds of the years 1 to 9999, in epoch seconds.
_MIN_EPOCH_SECOND = -62_135_596_800
_MAX_EPOCH_SECOND = 253_402_300_799


def _null_if_out_of_range(millis_col: str, value_sql: str) -> Column:
    seconds_sql = f"`{millis_col}` DIV {MS_PER_SECOND}"
    return F.expr(
        f"CASE WHEN {seconds_sql} BETWEEN {_MIN_EPOCH_SECOND} AND {_MAX_EPOCH_SECOND} THEN {value_sql} END"
    )


def millis_to_timestamp_seconds(millis_col: str) -> Column:
    """Convert epoch milliseconds to a timestamp, truncated toward zero to seconds. Null outside the years 1 to 9999."""
    return _null_if_out_of_range(
        millis_col,
        f"timestampadd(SECOND, `{millis_col}` DIV {MS_PER_SECOND}, {_EPOCH})",
    )


def millis_to_timestamp(millis_col: str) -> Column:
    """Convert epoch milliseconds to a timestamp with millisecond precision. Null outside the years 1 to 9999."""
    return _null_if_out_of_range(
        millis_col, f"timestampadd(MILLISECOND, `{millis_col}`, {_EPOCH})"
    )


def millis_to_date(millis_col: str) -> Column:
    """Convert epoch milliseconds to a UTC date. Null outside the years 1 to 9999."""
    days_sql = f"(`{millis_col}` - pmod(`{millis_col}`, {MS_PER_DAY})) DIV {MS_PER_DAY}"
    return _null_if_out_of_range(millis_col, f"date_from_unix_date(int({days_sql}))")


def format_time_of_day(millis_col: str) -> Column:
    """Format milliseconds since midnight as 'HH:mm'. Null for values outside one day."""
    hours_sql = f"lpad(string(`{millis_col}` DIV {MS_PER_HOUR}), 2, '0')"
    minutes_sql = f"lpad(string(`{millis_col}` DIV {MS_PER_MINUTE} % 60), 2, '0')"
    return F.expr(
        f"CASE WHEN `{millis_col}` BETWEEN 0 AND {MS_PER_DAY - 1} THEN {hours_sql} || ':' || {minutes_sql} END"
    )


def timestamp_to_millis(timestamp_col: str) -> Column:
    """Convert a timestamp to epoch milliseconds, dropping sub-millisecond precision."""
    # Avoid timestampdiff: it converts through the session time zone and shifts times in a daylight saving gap.
    micros_sql = f"(`{timestamp_col}` - {_EPOCH}) DIV INTERVAL '0.000001' SECOND"
    return F.expr(f"({micros_sql} - pmod({micros_sql}, 1000)) DIV 1000")


def date_to_millis(date_col: str) -> Column:
    """Convert a date to epoch milliseconds at midnight UTC."""
    return F.expr(f"unix_date(`{date_col}`) * {MS_PER_DAY}L")


def time_to_millis(time_col: str) -> Column:
    """Parse a 24-hour 'HH:mm:ss' string into milliseconds since midnight. Null for any other string."""
    return F.expr(
        rf"""CASE WHEN `{time_col}` RLIKE r'\A(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z'
                  THEN bigint(substr(`{time_col}`, 1, 2)) * {MS_PER_HOUR}
                     + bigint(substr(`{time_col}`, 4, 2)) * {MS_PER_MINUTE}
                     + bigint(substr(`{time_col}`, 7, 2)) * {MS_PER_SECOND} END"""
    )
