"""Exact arithmetic for reports. Avoids floating-point sums so that results do not depend on partitioning."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"

# Holds any bigint; the product of two such decimals cannot overflow.
WIDE_INTEGER = "decimal(19,0)"


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def to_hundredths(value: Column) -> Column:
    """Convert a scale-2 decimal to bigint hundredths, which Spark sums and divides much faster than decimals."""
    return (value * 100).cast("bigint")


def from_hundredths(hundredths: Column) -> Column:
    return (hundredths * F.lit(Decimal("0.01"))).cast(MONEY)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round down to the nearest multiple of ``step``."""
    return value - F.pmod(value, F.lit(step))


def ceil_to_multiple(value: Column, step: int) -> Column:
    """Round up to the nearest multiple of ``step``."""
    return value + F.pmod(-value, F.lit(step))


def ratio(
    numerator: Column, denominator: Column, scale: int = 2, factor: int = 1
) -> Column:
    """Compute ``factor * numerator / denominator``, rounded half away from zero, or null for a zero denominator.

    The quotient is truncated to ``scale + 1`` decimal places and then rounded, which avoids the double
    rounding that decimal division would introduce. Returns a decimal, or a bigint if ``scale`` is 0.
    """
    multiplier = factor * 10 ** (scale + 1)
    native_quotient = integer_divide(
        F.try_multiply(numerator, F.lit(multiplier)), denominator
    )
    scaled_decimal = numerator * F.lit(Decimal(multiplier))
    overflow_fallback = (
        (scaled_decimal - scaled_decimal % denominator) / denominator
    ).cast("bigint")
    truncated = F.when(denominator != 0, F.coalesce(native_quotient, overflow_fallback))
    rounded = (truncated * F.lit(Decimal(1).scaleb(-scale - 1))).cast(
        f"decimal(18,{scale})"
    )
    return rounded if scale else rounded.cast("bigint")


def percent(part: Column, total: Column, scale: int = 2) -> Column:
    return ratio(part, total, scale, factor=100)


def mean(value: Column | str, scale: int = 2) -> Column:
    """Aggregate function: return the rounded mean of non-null values, or null if there are none."""
    return ratio(F.sum(value), F.count(value), scale)


def sample_stddev(value: Column) -> Column:
    """Aggregate function: return the sample standard deviation of scale-2 decimals, rounded to two places.

    Returns null for fewer than two values. The sums are exact integers, so only the final square root is approximate.
    """
    hundredths = to_hundredths(value)
    count = F.count(hundredths).cast(WIDE_INTEGER)
    total = F.sum(hundredths).cast(WIDE_INTEGER)
    variance_numerator = (
        count * F.sum((hundredths * hundredths).cast(WIDE_INTEGER)) - total * total
    )
    variance = F.try_divide(
        variance_numerator.cast("double"), (count * (count - 1)).cast("double")
    )
    return from_hundredths(F.round(F.sqrt(variance)).cast("bigint"))


def points(amount: Column, rate: int, bonuses: Sequence[tuple[Column, int]]) -> Column:
    """Compute points at ``rate`` per unit, using the highest applicable multiplier. Bonuses do not stack."""
    multiplier = F.lit(1)
    for condition, bonus_multiplier in bonuses:
        multiplier = F.greatest(multiplier, F.when(condition, bonus_multiplier))
    return amount * (multiplier * rate)
