"""Ratios and monetary totals with consistent rounding across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, try_multiply


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded ratio, or null if the denominator is null or zero."""
    return try_divide(numerator, denominator)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio of two counts as a percentage, rounded half up to two decimals.

    Scaling before dividing avoids floating-point error at rounding ties: 23 of 160 is 14.38, not 14.37.
    """
    return F.round(ratio(try_multiply(numerator, lit(100.0)), denominator), 2)


def round_to_cents(total: Column | str) -> Column:
    """Round a monetary total to cents, treating null as zero."""
    return F.round(coalesce(total, lit(0.0)), 2)


def sum_money(amount: Column | str = "amount") -> Column:
    """Sum amounts and round the result to cents, treating null as zero."""
    return round_to_cents(F.sum(amount))


def is_true(condition: Column) -> Column:
    """Return the condition with null coalesced to false."""
    return coalesce(condition, lit(False))
