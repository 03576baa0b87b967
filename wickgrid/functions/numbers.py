"""Numeric expressions that handle NaN, negative and very large values where the naive Spark expression does not."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Final sums this close to zero are treated as floating-point cancellation error and produce no cell.
NEAR_ZERO = 1e-9


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinities, null for null. Spark orders NaN above infinity, so one check covers both."""
    return F.abs(value) < float("inf")


def is_significant(value: Column | str, eps: float = NEAR_ZERO) -> Column:
    """Check whether the absolute value exceeds ``eps``. Unlike Spark's ``>``, this returns false for NaN."""
    return (F.abs(value) > eps) & ~F.isnan(value)


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact over the full 64-bit range."""
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def bucket_index(boundaries: Sequence[int], value: Column) -> Column:
    """Return the zero-based index of the bucket that a value falls into, given the bucket boundaries."""
    return F.size(
        F.filter(
            F.lit(list(boundaries)).cast("array<bigint>"),
            lambda boundary: boundary < value,
        )
    )


def to_tenths(price: Column | str) -> Column:
    """Convert a price to whole tenths, rounding half away from zero, so that differences compare exactly."""
    return F.round((F.col(price) if isinstance(price, str) else price) * 10)


def hashed_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a pseudo-random number in [-1, 1]. The result is deterministic across task retries."""
    return F.xxhash64(*keys) / float(2**63)
