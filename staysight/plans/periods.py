"""Booked listings of any period, answered from stored daily summaries.

A summary holds, per day, city and country, the number of bookings and a sketch of the listings
booked.  Sketches merge, so a listing booked on several days still counts once, and any period is
answered without reading the bookings again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staysight.operators.joins import confirmed_bookings
from staysight.plans.storage import materialize_table

SKETCH_BITS = 13  # about 1.2 % relative error; below some hundred listings the sketch is all but exact


def store_daily_listings(enriched: DataFrame, path: str) -> None:
    """Store one summary per day, city and country of the confirmed bookings with a date, sorted by day."""
    daily = confirmed_bookings(enriched).where("booking_date IS NOT NULL") \
        .groupBy(F.col("booking_date").alias("day"), "city", "country") \
        .agg(F.count("booking_id").alias("bookings"), F.hll_sketch_agg("listing_id", SKETCH_BITS).alias("listings"))
    # sorted, so that a period opens only the files and row groups of its days
    materialize_table(daily.repartitionByRange("day").sortWithinPartitions("day"), path)


def booked_listings(daily: DataFrame, periods: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Bookings (exact) and different listings (estimated) per period, city and country.

    A period names its first and last day, both included.  Periods may overlap; one given twice counts once.
    """
    wanted = sorted({period for period in periods if period[0] <= period[1]})
    if not wanted:
        daily, wanted = daily.limit(0), [(dt.date.max, dt.date.max)]
    each = F.array(*(F.struct(F.lit(first).alias("first_day"), F.lit(last).alias("last_day")) for first, last in wanted))
    within = F.filter(each, lambda period: F.col("day").between(period["first_day"], period["last_day"]))
    return daily.where(F.col("day").between(wanted[0][0], max(last for _, last in wanted))) \
        .select(F.explode(within).alias("period"), "city", "country", "bookings", "listings") \
        .groupBy("period", "city", "country") \
        .agg(F.sum("bookings").alias("bookings"), F.hll_sketch_estimate(F.hll_union_agg("listings")).alias("approx_listings")) \
        .select("period.*", "city", "country", "bookings", "approx_listings")
