"""The two revenue definitions used by the reports.

``revenue_strict`` is the plain sum of the stay amount and both fees and is
NULL when any part is missing; ``revenue_null_safe`` counts a missing part as
zero.  Most reports use the strict form; city performance and superhost
conversion use the null-safe one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def revenue_strict(amount="booking_amount", cleaning="cleaning_fee",
                   service="service_fee") -> Column:
    """amount + cleaning + service, exact decimal(20,2); NULL if any part is NULL."""
    return (_c(amount) + _c(cleaning) + _c(service)).cast("decimal(20,2)")


def revenue_null_safe(amount="booking_amount", cleaning="cleaning_fee",
                      service="service_fee") -> Column:
    """The same sum with each missing part counted as 0; never NULL."""
    zero = F.lit(0).cast("decimal(18,2)")
    return (F.coalesce(_c(amount), zero) + F.coalesce(_c(cleaning), zero)
            + F.coalesce(_c(service), zero)).cast("decimal(20,2)")


def revenue_per_night(revenue: Column | None = None, nights="nights_booked") -> Column:
    """Strict revenue / nights rounded half up to cents; NULL for 0 or NULL nights.

    Decimal division keeps 13 places here, so a single half-up rounding to 2
    places is exact for any int divisor.
    """
    rev = revenue if revenue is not None else revenue_strict()
    n = _c(nights)
    return F.when(n != 0, F.round(rev / n, 2)).cast("decimal(20,2)")
