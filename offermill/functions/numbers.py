"""Numeric helpers for handling null, NaN and infinite values."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, log, nanvl, when


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null; Spark would otherwise count it and sort it above every number."""
    return nanvl(value, lit(None))


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities, and null for null.

    Uses plain comparisons so that the predicate can be pushed down to a Parquet scan.
    """
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return when(is_finite(value), value)


def log_of_positive(value: Column) -> Column:
    """Return the natural logarithm of a finite positive value, otherwise null."""
    return when(is_finite(value) & (value > 0), log(value))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, avoiding floating-point rounding."""
    return call_function("div", dividend, lit(divisor))
