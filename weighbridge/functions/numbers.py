"""Arithmetic with explicit handling of nulls and division by zero.

Missing values are always null: these functions never return NaN. None of them raises in ANSI mode.
"""

from collections.abc import Iterable
from math import inf

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    greatest,
    least,
    lit,
    nanvl,
    replace,
    when,
)

_DECIMAL_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and +/-infinity with null. Spark orders NaN above infinity, so one comparison covers all three."""
    return when(F.abs(value) < inf, value)


def null_if_nan(value: Column) -> Column:
    """Replace NaN, such as the result of infinity minus infinity, with null."""
    return nanvl(value, lit(None))


def null_if_zero(value: Column) -> Column:
    """Replace zero with null, so that maps show "no data" for a facility that filled its form with zeros."""
    return when(value != 0, value)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with zero."""
    return coalesce(value, lit(0.0))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a non-null value to the range ``[low, high]``."""
    return least(greatest(value, lit(low)), lit(high))


def row_total(columns: Iterable[str]) -> Column:
    """Sum the columns row-wise, from left to right, treating nulls as zero."""
    return expr(" + ".join(f"coalesce(`{column}`, 0D)" for column in columns) or "0D")


def non_null_count(columns: Iterable[str]) -> Column:
    """Count the non-null values across the given columns in each row."""
    return expr(" + ".join(f"int(`{column}` IS NOT NULL)" for column in columns) or "0")


def total(value: Column | str) -> Column:
    """Compute an aggregate sum, returning zero instead of null for empty or all-null input."""
    return zero_if_null(F.sum(value))


def divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns. x/0 returns infinity with the sign of x; 0/0 and other undefined results return null."""
    return null_if_nan(
        when(denominator == 0, numerator * inf).otherwise(numerator / denominator)
    )


def decimal_number(text: Column) -> Column:
    """Parse user-entered text as a finite double, or null. Allows surrounding spaces; rejects ``40,7`` and ``NaN``."""
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def amount(text: Column) -> Column:
    """Parse a number like :func:`decimal_number`, allowing commas as thousands separators."""
    return decimal_number(replace(text, lit(",")))
