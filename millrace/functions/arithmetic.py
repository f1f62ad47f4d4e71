"""Ratios and means that are computed exactly and rounded once.

Floating-point division can round a tie such as 1.005 the wrong way, and decimal division rounds
twice. Either makes results depend on partitioning, so these helpers use integer division instead.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    floor,
    greatest,
    least,
    lit,
    log10,
    nullifzero,
    split_part,
    substring_index,
    try_divide,
    try_mod,
    when,
    zeroifnull,
)

from millrace.functions import ColumnOrName, as_column, let

# Wide enough to hold any non-integer double to 18 decimal places.
MEASUREMENT = "decimal(36,18)"


def _integer_divide(numerator: Column, denominator: Column) -> Column:
    return call_function("div", numerator, when(denominator != 0, denominator))


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int
) -> Column:
    """Divide integers or decimals, rounding half away from zero. Division by zero returns null.

    The result is a decimal whose unscaled value must be below 4.6e18.
    """
    half_unit = lit(Decimal(5).scaleb(-scale - 1))
    half_unit_count = _integer_divide(
        as_column(numerator), as_column(denominator) * half_unit
    )
    return F.round(half_unit_count * half_unit, scale)


def ratio_half_even(numerator: Column, denominator: Column) -> Column:
    """Divide non-negative integers, rounding half to even. Division by zero returns null."""
    quotient = _integer_divide(numerator, denominator)
    twice_remainder = try_mod(numerator, denominator).cast("bigint") * 2
    return quotient + (twice_remainder + quotient % 2 > denominator).cast("int")


def percent(part: ColumnOrName, total: ColumnOrName, scale: int = 2) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half up; null if ``total`` is zero."""
    return rounded_ratio(as_column(part) * 100, total, scale).cast("double")


def rounded_mean(amount: ColumnOrName, scale: int) -> Column:
    """Aggregate an integer or decimal column to its mean, rounded half away from zero."""
    return rounded_ratio(F.sum(amount), F.count(amount), scale)


def unrounded_mean(amount: ColumnOrName) -> Column:
    """Aggregate a decimal column to its mean as a double; ``avg`` would keep only six places."""
    return try_divide(F.sum(amount).cast("double"), F.count(amount))


def double_to_decimal(value: Column, data_type: str, shift: Column) -> Column:
    """Cast a double to decimal via string, scaled by ``10 ** shift``; null if it does not fit."""

    def cast_if_lossless(scaled: Column) -> Column:
        decimal_value = scaled.try_cast(data_type)
        return when(
            decimal_value.cast("double") == scaled.try_cast("double"), decimal_value
        )

    text = value.cast("string")
    exponent = zeroifnull(split_part(text, lit("E"), lit(2)).try_cast("int")) + shift
    return let(
        concat(substring_index(text, "E", 1), lit("E"), exponent), cast_if_lossless
    )


def rounded_decimal_mean(value: ColumnOrName, scale: int) -> Column:
    """Aggregate doubles to their rounded mean, using each value's decimal representation.

    Integer and fractional parts are summed separately to avoid overflow for up to 10^10 rows.
    Values of 10^18 or more have no fractional digits to lose and are summed as doubles.
    """
    value = as_column(value)
    decimal_value = value.try_cast(MEASUREMENT)
    count = nullifzero(F.count(value))
    integer_sum = zeroifnull(F.sum(decimal_value.cast("bigint").cast("decimal(18,0)")))
    fraction_sum = zeroifnull(F.sum((decimal_value % 1).cast("decimal(19,18)")))
    overflow_sum = zeroifnull(F.sum(when(decimal_value.isNull(), value)))
    # Subtract an offset that clamps the mean's integer part to [-2, 2]. The residual keeps the
    # mean's sign, so it rounds in the same direction.
    quotient = _integer_divide(integer_sum, count)
    offset = quotient - greatest(least(quotient, lit(2)), lit(-2))
    residual = (integer_sum - offset.cast("decimal(19,0)") * count).cast(
        "decimal(15,0)"
    ) + fraction_sum
    exact_mean = offset + rounded_ratio(residual, count, scale)
    return exact_mean.cast("double") + overflow_sum / count


def body_mass_index(weight: ColumnOrName, height: ColumnOrName) -> Column:
    """Compute weight / height^2 to 2 decimal places; null if either is null or height is zero.

    Both inputs are rescaled by powers of ten, so precision does not depend on their units. Falls
    back to doubles only if the height has more than 13 digits or the index exceeds 10^8, as these
    do not fit the decimal types.
    """
    weight = as_column(weight)
    height = as_column(height)
    shift = -floor(log10(F.abs(height))).try_cast("smallint").cast("int")
    height_squared = let(
        double_to_decimal(height, "decimal(13,12)", shift), lambda x: x * x
    )
    exact_bmi = rounded_ratio(
        double_to_decimal(weight, "decimal(28,18)", 2 * shift), height_squared, 2
    )
    return coalesce(
        exact_bmi.cast("double"), F.round(try_divide(weight, height * height), 2)
    )
