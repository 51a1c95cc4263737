"""Exact and safe division helpers that work in every SQL mode."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(
    numerator: Column | str, denominator: Column | str, default: float = 0.0
) -> Column:
    """Return the quotient, or `default` if the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(default))


def integer_divide(numerator: Column, denominator: Column | int) -> Column:
    """Divide integers, truncating towards zero, without casting to double."""
    return F.call_function("div", numerator, F.lit(denominator))


def to_exact_fraction(proportion: float | Fraction) -> Fraction:
    """Convert a proportion such as 0.001 to the exact fraction it represents."""
    if not 0 <= proportion <= 1:
        raise ValueError(f"a share must lie between 0 and 1, not {proportion}")
    return Fraction(proportion).limit_denominator(10**9)


def floor_fraction_of(count: Column, proportion: float | Fraction) -> Column:
    """Return `count * proportion` rounded down, using exact integer arithmetic."""
    fraction = to_exact_fraction(proportion)
    return integer_divide(count * fraction.numerator, fraction.denominator)
