"""Parsing, exact comparison, binning and rounding of prices and returns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    concat,
    count,
    count_if,
    covar_pop,
    exp,
    floor,
    least,
    lit,
    log,
    log2,
    lpad,
    rint,
    shiftleft,
    signum,
    stddev_pop,
    try_divide,
    when,
)

DECIMAL_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"

_FIXED_POINT_SCALE = 1e10


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, value)


def parse_numeric(text: Column, kind: str = "double") -> Column:
    """Parse the entire string as a number of type ``kind``. Input like ``0.5x`` returns null."""
    number = when(
        text.rlike(rf"^\s*{DECIMAL_PATTERN}\s*\z"),
        finite_or_null(text.try_cast("double")),
    )
    if kind == "double":
        return number
    return coalesce(
        text.try_cast(kind), when(number == rint(number), number.try_cast(kind))
    )


def to_fixed_point(price: Column) -> Column:
    """Convert a price to whole units of 1e-10 to avoid rounding error in sums and differences.

    The result stays a double, which is exact for realistic prices, does not raise on overflow for
    extreme ones, and is much faster than a decimal in window functions.
    """
    return rint(price * _FIXED_POINT_SCALE)


def from_fixed_point(units: Column) -> Column:
    return units / _FIXED_POINT_SCALE


def sortable_integer(value: Column) -> Column:
    """Encode a 64-bit integer as an order-preserving string, with nulls last."""
    unsigned = value.cast("bigint").bitwiseXOR(shiftleft(lit(1).cast("bigint"), 63))
    return coalesce(lpad(F.hex(unsigned), 16, "0"), lit("Z"))


def sortable_double(value: Column) -> Column:
    """Encode a finite double as an order-preserving string (sign, exponent, mantissa), nulls last."""
    exponent = least(coalesce(floor(log2(F.abs(value))), lit(0)), lit(1023))
    prefix = (signum(value) * (exponent + 2000) + 5000).cast("int").cast("string")
    mantissa = sortable_integer(value / F.pow(2.0, exponent) * 2.0**54)
    return coalesce(concat(prefix, mantissa), lit("Z"))


def is_probability(price: Column) -> Column:
    return price.between(0.0, 1.0)


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to [low, high]. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def clipped_return(start: Column, end: Column, limit: float) -> Column:
    """Clip ``end / start - 1`` to [-limit, limit]. A move from 0 hits the limit; 0 to 0 is null."""
    clipped = clip(try_divide(end, start) - 1, -limit, limit)
    return when(start != 0, clipped).when(
        (start == 0) & (end != 0), signum(end) * limit
    )


def floor_bucket(price: Column) -> Column:
    """Round a price down to a multiple of 0.1, so 0.5 stays 0.5."""
    return floor(price * 10) / 10


def probability_bin(price: Column) -> Column:
    """Assign a right-closed 10-point bin, so 0.5 is in ``40-50%``. Return null outside [0, 1]."""
    bin_label = when(price < 0, None)
    for upper in range(10, 101, 10):
        bin_label = bin_label.when(price <= upper / 100, f"{upper - 10}-{upper}%")
    return bin_label


def round_scaled(value: Column, digits: int, half_even: bool = False) -> Column:
    """Round half away from zero, or half to even after removing floating-point summation error."""
    return bround(F.round(value, 10), digits) if half_even else F.round(value, digits)


def conditional_percent(condition: Column) -> Column:
    """Aggregate to the percentage of rows matching a condition, or null if there are no rows."""
    return try_divide(100.0 * count_if(condition), count("*"))


def correlation(left: Column, right: Column) -> Column:
    """Aggregate non-null pairs to a Pearson correlation, or null if either column is constant."""
    x = when(right.isNotNull(), left)
    y = when(left.isNotNull(), right)
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(
        has_variance, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    )


def logit(probability: Column) -> Column:
    return log(probability / (1 - probability))


def sigmoid(score: Column) -> Column:
    return 1 / (1 + exp(-score))
