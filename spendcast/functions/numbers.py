"""Numeric column expressions for monetary amounts, flags, ratios, probabilities and string parsing."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(28,4)"

# An optional sign, ASCII digits with at most one decimal point, and an optional exponent.
NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def net_sum(amount: Column | str) -> Column:
    """Return the exact sum of a group's monetary amounts, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TYPE)


def decimal_lit(number: float | Decimal) -> Column:
    """Create a decimal literal so that monetary arithmetic and comparisons avoid floating point."""
    return F.lit(Decimal(str(number)))


def threshold_flag(value: Column, threshold: Column | float) -> Column:
    """Return 1 if the value is strictly above the threshold, otherwise 0. Nulls are preserved."""
    return (value > threshold).cast("int")


def clipped_ratio(value: Column, scale: float) -> Column:
    """Divide the value by `scale` and clip the result to [0, 1]. Nulls become 0."""
    if scale <= 0:
        raise ValueError(f"scale must be above 0, got {scale}")
    return F.least(
        F.greatest(value.cast("double") / float(scale), F.lit(0.0)), F.lit(1.0)
    )


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < float("inf"), value)


def probability_or_null(value: Column) -> Column:
    """Return the value if it is in [0, 1], otherwise null."""
    return F.when(value.between(0.0, 1.0), value)


def parse_number(text: Column) -> Column:
    """Parse a string as a finite double, ignoring surrounding spaces. Invalid input becomes null.

    This is stricter than a cast, which also accepts 'NaN', '5d' and hexadecimal notation.
    """
    trimmed = F.trim(text)
    return F.when(
        trimmed.rlike(NUMBER_PATTERN), finite_or_null(trimmed.try_cast("double"))
    )


def signed_log(value: Column) -> Column:
    """Compute sign(x) * log(1 + |x|), an increasing transform that compresses heavy tails on both sides of 0."""
    return F.signum(value) * F.log1p(F.abs(value))


def signed_exp(value: Column) -> Column:
    """Compute the inverse of `signed_log`."""
    return F.signum(value) * F.expm1(F.abs(value))
