"""Array expression helpers that stay fast on very long texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    get,
    lit,
    log2,
    reverse,
    sequence,
    size,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once instead of per element that uses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def index_range(count: Column, step: int = 1) -> Column:
    """Return ``range(0, count, step)`` as an array, which is empty if ``count`` is not positive."""
    indices = sequence(lit(0), count - 1, lit(step))
    return when(count > 0, indices).otherwise(array().cast("array<int>"))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array in O(log n) passes."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    return let(
        values, lambda items: aggregate(_doubling_exponents(items), items, scan_step)
    )


def sorted_contains(items: Column, value: Column) -> Column:
    """Test membership in an ascending array by binary search. Bind the array with `let` first."""

    def search_step(lower_bound: Column, exponent: Column) -> Column:
        candidate = lower_bound + F.pow(2, exponent).cast("int")
        return when(get(items, candidate - 1) < value, candidate).otherwise(lower_bound)

    index = aggregate(reverse(_doubling_exponents(items)), lit(0), search_step)
    return get(items, index).eqNullSafe(value)


def _doubling_exponents(items: Column) -> Column:
    """Return the exponents of the powers of two up to the array's size."""
    return index_range(ceil(log2(size(items) + 1)).cast("int"))
