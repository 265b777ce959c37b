"""Business rules as column expressions: status flags, price tier, row key, labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staysight.functions.rounding import cents, half_up_div

# Price tiers in report order with their exclusive upper bounds on the nightly
# list price; anything at or above the last bound, or an unknown price, is Luxury.
PRICE_TIERS = [("Budget", 50), ("Mid-range", 150), ("Premium", 300), ("Luxury", None)]


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def status_flag(status: str, col="booking_status") -> Column:
    """1 when the status equals ``status`` exactly (case and spaces matter), else 0."""
    return F.when(_c(col) == status, 1).otherwise(0).cast("int")


def price_tier(price="price_per_night") -> Column:
    """Tier of a list price; a NULL price falls through to 'Luxury'."""
    p = _c(price)
    expr = None
    for name, bound in PRICE_TIERS:
        if bound is None:
            return expr.otherwise(name)
        expr = F.when(p < bound, name) if expr is None else expr.when(p < bound, name)
    return expr


def surrogate_key(year_month="year_month", city="city", room_type="room_type",
                  status="booking_status") -> Column:
    """Lowercase hex MD5 of 'year_month|city|room_type|status'.

    A missing city, room type or status reads 'UNKNOWN'; the key is NULL when
    the month is NULL.  Country is not part of the key.
    """
    unknown = F.lit("UNKNOWN")
    text = F.concat(_c(year_month), F.lit("|"), F.coalesce(_c(city), unknown),
                    F.lit("|"), F.coalesce(_c(room_type), unknown),
                    F.lit("|"), F.coalesce(_c(status), unknown))
    return F.md5(text)


def amount_label(amount: Column | str) -> Column:
    """'$' and the amount rounded half up to a whole number, comma-grouped ('$58,214')."""
    whole = half_up_div(cents(_c(amount)), F.lit(100))
    return F.when(whole.isNotNull(), F.concat(F.lit("$"), F.format_number(whole, 0)))


def short_label(amount: Column | str) -> Column:
    """'$58K' (thousands, rounded half up) from 1000 up, else the full label."""
    a = _c(amount)
    thousands = half_up_div(cents(a), F.lit(100000))
    return F.when(a >= 1000, F.concat(F.lit("$"), thousands.cast("string"), F.lit("K"))
                  ).otherwise(amount_label(a))
