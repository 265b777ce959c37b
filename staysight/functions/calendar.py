"""Calendar parts of a booking date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_name(d="booking_date") -> Column:
    """Three-letter English month name ('Jan' .. 'Dec')."""
    return F.date_format(_c(d), "MMM")


def day_name(d="booking_date") -> Column:
    """Three-letter English day name ('Mon' .. 'Sun')."""
    return F.date_format(_c(d), "EEE")


def year_month(d="booking_date") -> Column:
    """'YYYY-MM' label with a zero-padded month."""
    return F.date_format(_c(d), "yyyy-MM")


def month_start(d="booking_date") -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_c(d), "month")


def season(d="booking_date") -> Column:
    """Meteorological season of the month, the same in every country; NULL for NULL.

    Dec-Feb Winter, Mar-May Spring, Jun-Aug Summer, Sep-Nov Fall.
    """
    m = F.month(_c(d))
    return (F.when(m.isin(12, 1, 2), "Winter")
            .when(m.isin(3, 4, 5), "Spring")
            .when(m.isin(6, 7, 8), "Summer")
            .when(m.isin(9, 10, 11), "Fall"))


def calendar_columns(d="booking_date") -> list[Column]:
    """booking_year, booking_month, month_name, day_name, year_month, month_start_date."""
    c = _c(d)
    return [
        F.year(c).alias("booking_year"),
        F.month(c).alias("booking_month"),
        month_name(c).alias("month_name"),
        day_name(c).alias("day_name"),
        year_month(c).alias("year_month"),
        month_start(c).alias("month_start_date"),
    ]


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"),
                      F.floor(ts.cast("long") / 86400).cast("int"))
