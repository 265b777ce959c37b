"""Confirmed revenue with totals at every level, from all rows down to a month of a room type in a city."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staysight.functions.calendar import month_start
from staysight.functions.revenue import revenue_null_safe
from staysight.operators.joins import confirmed_bookings

LEVELS = ["country", "city", "room_type", "booking_month"]


def revenue_subtotals(enriched: DataFrame) -> DataFrame:
    """Bookings, listings and revenue of the confirmed rows, per group of each level.

    ``level`` counts the columns that a row is split by, from 0 (everything) to 4; the others are
    NULL.  A NULL in the data is a group of its own, told from a total by the level.
    ``parent_share`` is the part of the group one level up.

    Bookings are first reduced to a row per finest group and listing.  The finest groups are summed
    from these as they are; the totals above come from a row per listing, without its months.
    """
    sums = [F.sum("bookings").alias("bookings"), F.sum("revenue").alias("revenue")]
    listings = confirmed_bookings(enriched).withColumn("booking_month", month_start()) \
        .groupBy(*LEVELS, "listing_id").agg(F.count("booking_id").alias("bookings"), F.sum(revenue_null_safe()).alias("revenue"))
    finest = listings.groupBy(*LEVELS).agg(F.count("listing_id").alias("booked_listings"), *sums).withColumn("level", F.lit(len(LEVELS)))
    above = LEVELS[:-1]
    level = len(above) - sum((F.grouping(c).cast("int") for c in above), F.lit(0))
    upper = listings.groupBy(*above, "listing_id").agg(*sums).rollup(*above) \
        .agg(level.cast("int").alias("level"), F.count_distinct("listing_id").alias("booked_listings"), *sums)
    totals = finest.unionByName(upper, allowMissingColumns=True).select(
        "level", *LEVELS, F.col("bookings").alias("total_bookings"), "booked_listings", F.col("revenue").cast("decimal(38,2)").alias("total_revenue"))
    # the groups of one parent add up to it
    parent = Window.partitionBy("level", *(F.when(F.col("level") > k, F.col(c)) for k, c in enumerate(LEVELS[:-1], 1)))
    share = F.try_divide(F.col("total_revenue").cast("double"), F.sum("total_revenue").over(parent).cast("double"))
    return totals.where("total_revenue IS NOT NULL") \
        .select("level", *LEVELS, "total_bookings", "booked_listings", "total_revenue",
                F.when(F.col("level") > 0, share).alias("parent_share"))
