"""Exact half-up rounding of ratios.

Reports round means and percentages "half up" (away from zero).  Rounding a
floating-point or fixed-scale intermediate can round twice and land on the
wrong side of a half for very large groups, so ratios are formed from exact
integers (cents, hundredths, counts) and divided once, in decimal(38,0).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _int_div(a: Column, b: Column) -> Column:
    """Floor division of non-negative integral decimals, exact (b > 0)."""
    return ((a - F.pmod(a, b)) / b).cast(_WIDE)


def half_up_div(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away from zero to a whole number.

    Both arguments are integral columns.  NULL when ``den`` is 0 or either side
    is NULL.  Result is ``decimal(38,0)``.
    """
    n = num.cast(_WIDE)
    d = den.cast(_WIDE)
    mag = _int_div(F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    signed = F.when((n < 0) != (d < 0), -mag).otherwise(mag)
    return F.when(d != 0, signed)


def cents(money: Column) -> Column:
    """A 2-decimal money value as an exact integer number of cents."""
    return (money * 100).cast(_WIDE)


def mean(col: Column) -> Column:
    """Aggregate: mean of the non-NULL values as double; NULL when there are none.

    The sum is exact (decimal or long) and divided once, so the result is the
    double nearest to the true mean.
    """
    return F.try_divide(F.sum(col).cast("double"), F.count(col).cast("double"))


def round_mean_2dp(total_cents: Column, count: Column) -> Column:
    """Mean of money rounded half up to cents, as double (NULL when count is 0)."""
    return (half_up_div(total_cents, count) / 100).cast("double")


def round_mean_1dp(total_hundredths: Column, count: Column) -> Column:
    """Mean of a 2-decimal value rounded half up to 1 place, as double."""
    return (half_up_div(total_hundredths, count * 10) / 10).cast("double")


def ratio_pct_1dp(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded half up to 1 place, NULL when whole is 0."""
    return (half_up_div(part.cast(_WIDE) * 1000, whole) / 10).cast("double")
