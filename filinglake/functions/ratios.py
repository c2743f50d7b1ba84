"""Ratios and tolerance checks. Checks use exact decimal arithmetic; doubles are for display."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from filinglake.functions.columns import ColumnOrExpr, to_column


def ratio(numerator: ColumnOrExpr, denominator: ColumnOrExpr) -> Column:
    """Return ``numerator / denominator`` as a double, or null unless the denominator is positive."""
    divisor = to_column(denominator).cast("double")
    return F.when(divisor > 0, to_column(numerator).cast("double") / divisor)


def change_pct(difference: ColumnOrExpr, base: ColumnOrExpr) -> Column:
    """Return the signed difference as a percentage of ``abs(base)``, or null if ``base`` is zero."""
    return F.try_divide(
        (to_column(difference) * 100).cast("double"),
        F.abs(to_column(base)).cast("double"),
    )


def deviation_pct(difference: ColumnOrExpr, base: ColumnOrExpr) -> Column:
    """Return the absolute difference as a percentage of ``abs(base)``, or null if ``base`` is zero."""
    return F.abs(change_pct(difference, base))


def exceeds_tolerance(
    difference: ColumnOrExpr, base: ColumnOrExpr, tolerance_pct: float
) -> Column:
    """Check whether the deviation is strictly above the tolerance. Cross-multiplies to avoid division and rounding."""
    tolerance = Fraction(str(tolerance_pct))
    return (
        F.abs(to_column(difference)) * (100 * tolerance.denominator)
        > F.abs(to_column(base)) * tolerance.numerator
    )


def clip(value: ColumnOrExpr, low: float | Column, high: float | Column) -> Column:
    """Clamp ``value`` to the range ``[low, high]``, preserving nulls."""
    value = to_column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)
