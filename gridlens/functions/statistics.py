"""Statistical expressions that return null for degenerate groups instead of errors or floating-point noise."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, covar_pop, sqrt, tanh, try_divide, var_pop, when

# Means of equal values can differ by rounding error. Treat a standard deviation up to this fraction of the mean as zero.
_ROUNDING_TOLERANCE = 1e-13


def stddev_or_null(variance: Column, mean: Column) -> Column:
    """Return the standard deviation, or null when the values are constant."""
    stddev = sqrt(variance)
    return when(stddev > F.abs(mean) * _ROUNDING_TOLERANCE, stddev)


def correlation(x: Column, y: Column) -> Column:
    """Return the Pearson correlation of two non-null columns, or null for a single row or a constant column.

    Spark's `corr` raises on a constant column in ANSI mode.
    """
    stddev_product = stddev_or_null(var_pop(x), avg(x)) * stddev_or_null(
        var_pop(y), avg(y)
    )
    return try_divide(covar_pop(x, y), stddev_product)


def weighted_mean(value: Column, weight: Column) -> Column:
    return try_divide(F.sum(value * weight), F.sum(weight))


def mean_absolute_error(predicted: Column, actual: Column) -> Column:
    return avg(F.abs(predicted - actual))


def clip_at_zero(value: Column) -> Column:
    """Clip negative values to zero. Unlike `greatest`, this preserves nulls."""
    return when(value < 0, 0.0).otherwise(value)


def logistic(value: Column) -> Column:
    return (1 + tanh(value / 2)) / 2
