"""Confirmed stays with nights on which their listing was closed to guests.

Stays and closures are cut at month borders, and the days of a month become the bits of one number.
Closures of a listing and month then combine with a bitwise or, however much they overlap or repeat,
and stays meet them by an ordinary join on listing and month instead of a join on ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def by_month(rows: DataFrame, first: Column, last: Column) -> DataFrame:
    """``rows`` once for each month from ``first`` to ``last``, with ``month`` and its days in the range as bits of ``days``."""
    months = F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("interval 1 month"))
    low = F.dayofmonth(F.greatest("month", "first"))
    high = F.dayofmonth(F.least(F.last_day("month"), "last"))
    bit = lambda day: F.call_function("shiftleft", F.lit(1).cast("long"), day)
    return rows.withColumns({"first": first, "last": last}).withColumn("month", F.explode(months)) \
        .withColumn("days", bit(high) - bit(low - 1)).drop("first", "last")


def stays_during_closures(bookings: DataFrame, closures: DataFrame) -> DataFrame:
    """Confirmed stays of ``bookings`` (one row per id) with at least one night on a closed day.

    A stay's nights are the ``nights_booked`` days from ``booking_date`` on.  Closed are the days
    from ``first_day`` to ``last_day``, or without end if that is NULL.  Stays without a listing,
    date or night are left out, and so are closures without a listing or first day.
    """
    stays = bookings.where("booking_status = 'confirmed' AND listing_id IS NOT NULL AND booking_date IS NOT NULL AND nights_booked > 0") \
        .select("booking_id", "listing_id", "booking_date", "nights_booked").checkpoint()
    last_night = F.date_add("booking_date", F.col("nights_booked") - 1)
    # closures are cut to the time of the stays, which bounds the months of those without end
    begin, end = stays.agg(F.min("booking_date"), F.max(last_night)).first()
    first = F.greatest("first_day", F.lit(begin))
    last = F.least(F.coalesce("last_day", F.lit(end)), F.lit(end))
    valid = F.col("listing_id").isNotNull() & F.col("first_day").isNotNull() \
        & (F.col("last_day").isNull() | (F.col("first_day") <= F.col("last_day"))) & (first <= last)
    closed = by_month(closures.where(valid).select("listing_id", "first_day", "last_day"), first, last) \
        .groupBy("listing_id", "month").agg(F.bit_or("days").alias("closed"))
    met = by_month(stays, F.col("booking_date"), last_night).join(closed, ["listing_id", "month"]) \
        .withColumn("closed", F.col("closed").bitwiseAND(F.col("days"))).where("closed != 0")
    before_lowest = F.bit_count(F.col("closed").bitwiseAND(-F.col("closed")) - 1).cast("int")
    return met.groupBy("booking_id", "listing_id", "booking_date", "nights_booked") \
        .agg(F.sum(F.bit_count("closed")).cast("int").alias("closed_nights"),
             F.min(F.date_add("month", before_lowest)).alias("first_closed_night"))
