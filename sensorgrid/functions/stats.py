"""Aggregate expressions that return null for undefined statistics instead of floating-point noise or an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    covar_pop,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from sensorgrid.functions.values import ColumnOrName, as_column


def varies(column: ColumnOrName) -> Column:
    """Check whether a group has at least two distinct values.

    Compares min and max because the computed variance of a constant column is not always exactly 0.
    """
    return F.min(column) < F.max(column)


def correlation(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Pearson correlation over rows that have both values, or null if either column is constant."""
    stddev_product = stddev_pop(left) * stddev_pop(right)
    return when(
        varies(left) & varies(right), try_divide(covar_pop(left, right), stddev_product)
    )


def mean_squared_error(error: ColumnOrName) -> Column:
    """Return the mean squared error (MSE) of an error column."""
    return avg(as_column(error) * as_column(error))


def root_mean_squared_error(error: ColumnOrName) -> Column:
    """Return the root mean squared error (RMSE) of an error column."""
    return sqrt(mean_squared_error(error))


def mean_absolute_error(error: ColumnOrName) -> Column:
    """Return the mean absolute error (MAE) of an error column."""
    return avg(F.abs(error))


def r_squared(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Return the coefficient of determination. Unlike ``regr_r2``, it counts bias as error and can be negative."""
    error = as_column(actual) - as_column(predicted)
    return when(
        varies(actual), 1 - try_divide(mean_squared_error(error), var_pop(actual))
    )
