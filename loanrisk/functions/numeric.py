"""Arithmetic with explicit null and division-by-zero handling, independent of ANSI mode."""

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, from_json, lit, try_divide, when
from pyspark.sql.types import DataType

RATE_PLACES = 4


def clip(value: Column, low: float = 0.0, high: float = 1.0) -> Column:
    """Clip the value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def or_zero(value: Column | str) -> Column:
    """Return the value as a double, or 0 if it is null."""
    return coalesce(value, lit(0.0))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the ratio if the denominator is positive, otherwise 0."""
    return when(denominator > 0, try_divide(numerator, denominator)).otherwise(0.0)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(part * 100.0, total)


def quoted_rate(rate: Column, places: int = RATE_PLACES) -> Column:
    """Round a rate for reporting, half away from zero, to four decimal places by default.

    Floating-point error in a mean depends on summation order. Rounding to 13 places first
    prevents that error from deciding the direction of a tie.
    """
    return F.round(F.round(rate, 13), places)


def bucket(value: Column, start: int, width: int, num_buckets: int) -> Column:
    """Return the 1-based index of the value's equal-width bucket.

    Values below ``start`` map to 0; values at or above the upper bound map to ``num_buckets + 1``.
    """
    clipped = clip(value, start - width, start + num_buckets * width)
    return (floor((clipped - start) / width) + 1).cast("int")


def polynomial(coefficients: Sequence[float | Column], x: Column) -> Column:
    """Evaluate a polynomial by Horner's method, with coefficients ordered highest degree first."""
    return reduce(lambda acc, coefficient: x * acc + coefficient, coefficients)


def nested_literal(value: list | dict, data_type: DataType | str) -> Column:
    """Build a nested literal in one call rather than one per element. Spark constant-folds it."""
    return from_json(lit(json.dumps(value)), data_type)
