"""Shared metric definitions that keep figures consistent across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The placeholder for a missing district, neighborhood or class, and the resolution value of an open case.
UNKNOWN = "Unknown"
OPEN_RESOLUTION = "Open or Active"

# Weekday names as they appear in the source data.
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def fill_unknown(column: str | Column) -> Column:
    """Replace nulls with 'Unknown'."""
    return F.coalesce(column, F.lit(UNKNOWN))


def is_resolved(resolution_col: str = "resolution") -> Column:
    """Return whether a case is closed. A null resolution counts as open."""
    return F.expr(f"coalesce(`{resolution_col}` != '{OPEN_RESOLUTION}', false)")


def percent(count_col: str, total_col: str) -> Column:
    """Return ``100 * count_col / total_col`` for two count columns, rounded half up to two decimals.

    Rounding uses integer arithmetic because a floating-point ratio can fall just below an exact half.
    """
    basis_points_sql = f"(CAST(`{count_col}` AS DECIMAL(19, 0)) * 20000 + `{total_col}`) DIV (2 * `{total_col}`)"
    return F.expr(f"({basis_points_sql}) / 100D")


def ratio_or_zero(numerator: str | Column, denominator: str | Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either value is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sum_or_zero(column: str | Column) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(column), F.lit(0))


def period_label(year: str | Column, month: str | Column) -> Column:
    """Format a year and month as 'yyyy-MM', such as '2021-03'."""
    return F.format_string("%04d-%02d", year, month)


def class_name(names: str | Column, index: str | Column) -> Column:
    """Look up a 0-based class index in the ``names`` array, defaulting to 'Unknown'."""
    return fill_unknown(F.get(names, index))
