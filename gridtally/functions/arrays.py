"""Arithmetic on short arrays of doubles, such as a day's 24 hourly values."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_median(sorted_values: str) -> Column:
    """Return the median of a sorted, non-empty array, averaging the middle two values if its length is even."""
    size = F.size(sorted_values)
    return (
        F.get(sorted_values, F.shiftright(size - 1, 1))
        + F.get(sorted_values, F.shiftright(size, 1))
    ) / 2


def array_sum(values: Column | str) -> Column:
    """Return the sum of the elements, or null if any element is null."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def array_sum_of_squares(values: Column | str) -> Column:
    """Return the sum of the squared elements, or null if any element is null."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x * x)


def transform_with_scalar(
    values: Column | str, scalar: Column | str, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(element, scalar)`` to each array element.

    Referencing the scalar directly in a lambda could make Spark re-evaluate it for every element.
    """
    return F.zip_with(values, F.array_repeat(scalar, F.size(values)), func)
