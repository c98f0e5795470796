"""Floating-point helpers that behave the same with ANSI mode on or off."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import covar_pop, stddev_pop, try_divide, when


def ieee_divide(dividend: Column, divisor: Column) -> Column:
    """Divide with IEEE 754 semantics: x/0 is infinity with the sign of x, and 0/0 is NaN."""
    return when(divisor == 0, dividend * math.inf).otherwise(
        try_divide(dividend, divisor)
    )


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Spark orders NaN above Infinity, so one comparison rules out both.
    return when(F.abs(value) < math.inf, value)


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate `value` into a mean weighted by `weight`, ignoring nulls."""
    return try_divide(
        F.sum(value.cast("double") * weight), F.sum(when(value.isNotNull(), weight))
    )


def correlation(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation of two non-null columns, or null if either is constant."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    stddev_product = stddev_pop(x) * stddev_pop(y)
    return when(both_vary, try_divide(covar_pop(x, y), stddev_product))
