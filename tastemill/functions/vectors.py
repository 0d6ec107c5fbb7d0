"""Double-precision vector arithmetic on array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_repeat,
    array_size,
    lit,
    sqrt,
    zip_with,
)


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product, or null if either vector is null."""
    products = zip_with(left, right, lambda x, y: x.cast("double") * y)
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)


def squared_norm(vector: Column | str) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def l2_normalize(vector: Column | str) -> Column:
    """Scale a non-zero vector to unit length."""
    norms = array_repeat(sqrt(squared_norm(vector)), array_size(vector))
    return zip_with(vector, norms, lambda x, norm: x / norm)


def is_zero(vector: Column | str) -> Column:
    return (array_min(vector) == 0) & (array_max(vector) == 0)


def blend(left: Column | str, right: Column | str, left_weight: Column) -> Column:
    """Return the weighted mean of two vectors."""
    return zip_with(left, right, lambda x, y: left_weight * x + (1 - left_weight) * y)
