"""Exact integer arithmetic that avoids overflow and floating-point rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_DECIMAL_TYPE = "decimal(38,0)"

_LIMB_BITS = 16
_LOW_DIGITS = 20


def to_exact_decimal(number: Column | int) -> Column:
    """Cast an integer to ``decimal(38,0)``."""
    return F.lit(number).cast(EXACT_DECIMAL_TYPE)


def quotient(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, discarding the remainder."""
    return F.call_function("div", dividend, F.lit(divisor))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide by a positive integer, rounding toward negative infinity."""
    return quotient(dividend, divisor) - (dividend % divisor < 0).cast("long")


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide by a positive integer, rounding toward positive infinity."""
    return quotient(dividend, divisor) + (dividend % divisor > 0).cast("long")


def sum_exactly(value: Column, bits: int = 64) -> Column:
    """Compute the exact sum of integers of up to ``bits`` bits, or 0 if there are no values.

    Each 16-bit limb is summed as a ``bigint``, which supports 2**47 rows per group, and only the
    limb totals are cast to decimal. This is over twice as fast as summing the rows as decimals.
    """
    *low_shifts, top_shift = range(0, bits, _LIMB_BITS)
    value = value.cast("long")
    total = to_exact_decimal(F.sum(F.shiftright(value, top_shift))) * (1 << top_shift)
    for shift in low_shifts:
        limb = F.shiftright(value, shift).bitwiseAND((1 << _LIMB_BITS) - 1)
        total += to_exact_decimal(F.sum(limb)) * (1 << shift)
    return F.coalesce(total, to_exact_decimal(0))


def sum_arrays(col_name: str, size: int) -> Column:
    """Compute the element-wise sum of count arrays of length ``size``."""
    return F.array(*(F.sum(F.col(col_name)[i]) for i in range(size))).alias(col_name)


def split_digits(number: Column) -> tuple[Column, Column]:
    """Split a 38-digit decimal into high and low digits, which can be summed without overflow."""
    base = _digit_base()
    return to_exact_decimal(quotient(number, base)), to_exact_decimal(number % base)


def join_digits(high: Column, low: Column) -> Column:
    """Combine summed :func:`split_digits` parts into a string, which may exceed 38 digits."""
    base = _digit_base()
    sign = F.when(high < 0, -1).otherwise(1)
    low_digits = to_exact_decimal(F.pmod(low * sign, base))
    high_digits = high + quotient(low - low_digits * sign, base)
    return F.when(F.abs(high) < 10**17, (high * base + low).cast("string")).otherwise(
        F.concat(
            high_digits.cast("string"),
            F.lpad(low_digits.cast("string"), _LOW_DIGITS, "0"),
        )
    )


def _digit_base() -> Column:
    return F.lit(str(10**_LOW_DIGITS)).cast(EXACT_DECIMAL_TYPE)


def covariance(count: Column, sum_x: Column, sum_y: Column, sum_xy: Column) -> Column:
    """Return the population covariance of non-negative integers from their exact sums.

    The naive formula suffers catastrophic cancellation on large values with a small spread. To
    avoid this, the sums are first centered on the rounded means using exact arithmetic, and only
    the small residuals are cast to double.
    """
    center_x, resid_x = _rounded_mean_and_residual(count, sum_x)
    center_y, resid_y = _rounded_mean_and_residual(count, sum_y)
    centered = (sum_xy - sum_y * center_x - to_exact_decimal(resid_x) * center_y).cast(
        "double"
    )
    return centered / count - (resid_x / count) * (resid_y / count)


def _rounded_mean_and_residual(count: Column, total: Column) -> tuple[Column, Column]:
    """Return the mean rounded to the nearest integer, and ``total - count * rounded_mean``."""
    rounded_mean = quotient(total * 2 + count, count * 2)
    return rounded_mean, (total - to_exact_decimal(count) * rounded_mean).cast("long")
