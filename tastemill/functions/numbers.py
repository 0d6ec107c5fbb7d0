"""Column expressions for parsing, validating, aggregating and formatting numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    format_string,
    lit,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)

SEED = 42

_LARGE_VALUE_THRESHOLD = 1e6
_DECIMAL = r"\A *[+-]?(\d++\.?\d*|\.\d+)([eE][+-]?\d+)? *\z"
_INTEGER = r"\A *[+-]?\d+ *\z"


def is_finite(number: Column) -> Column:
    """Return true for finite numbers and false for null, NaN and positive or negative infinity."""
    # Spark orders NaN above infinity.
    return number.isNotNull() & (F.abs(number) < float("inf"))


def parse_float(text: Column) -> Column:
    """Parse a finite decimal number, returning null if invalid. A plain cast would accept ``NaN`` and ``4f``."""
    number = text.try_cast("float")
    return when(text.rlike(_DECIMAL) & is_finite(number), number)


def parse_long(text: Column) -> Column:
    """Parse a 64-bit integer, returning null if invalid."""
    return when(text.rlike(_INTEGER), text.try_cast("bigint"))


def deterministic_uniform(salt: str, *keys: Column | str, seed: int = SEED) -> Column:
    """Return a pseudorandom number in [0, 1) by hashing the salt, keys and seed.

    Unlike ``rand``, the result is stable across repartitioning and task retries.
    """
    return shiftrightunsigned(xxhash64(lit(seed), lit(salt), *keys), 11) / float(2**53)


def root_mean_square(value: Column) -> Column:
    """Aggregate function: return the root mean square of the non-null values."""
    return sqrt(avg(value * value))


def sum_or_zero(value: Column | str) -> Column:
    """Aggregate function: return the sum, or 0 instead of null for empty input."""
    return coalesce(F.sum(value), lit(0))


def split_by_magnitude(number: Column, name: str) -> dict[str, Column]:
    """Route large magnitudes to column ``huge_<name>`` and the rest to ``name``, with 0 in the other column.

    In a running sum whose terms are later subtracted, one very large term would cause catastrophic cancellation.
    """
    value = number.cast("double")
    is_large = F.abs(number) > _LARGE_VALUE_THRESHOLD
    return {
        name: when(~is_large, value).otherwise(0.0),
        f"huge_{name}": when(is_large, value).otherwise(0.0),
    }


def format_two_decimals(number: Column, null_text: str = "N/A") -> Column:
    """Format a number with exactly two decimals and no thousands separator, rounding half away from zero."""
    return when(number.isNull(), null_text).otherwise(
        format_string("%.2f", F.round(number, 2))
    )
