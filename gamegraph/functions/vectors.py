"""Vector operations on array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, expr, lit, zip_with


def total(vector: Column | str) -> Column:
    """Return the sum of a vector's elements."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x)


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two vectors of equal length."""
    return total(zip_with(left, right, lambda a, b: a * b))


def vector_sum(vector_col: str, size: int, weight: str | None = None) -> Column:
    """Sum a vector column element-wise across rows, optionally scaled by a ``weight`` column.

    Uses one built-in sum per element, so Spark can partially aggregate before the shuffle. It is
    written as SQL because passing Spark a single expression is much faster than one per element.
    """
    weight_sql = f" * {weight}" if weight else ""
    sums_sql = ", ".join(f"sum({vector_col}[{i}]{weight_sql})" for i in range(size))
    return expr(f"array({sums_sql})")
