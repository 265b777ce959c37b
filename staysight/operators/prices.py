"""Reports on list prices and closed nights: what a night was offered for, and what it earned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staysight.functions.calendar import month_start
from staysight.functions.revenue import revenue_strict
from staysight.operators.joins import confirmed_bookings

PLACE = ["city", "country"]


def listing_price_history(prices: DataFrame) -> DataFrame:
    """Each list price of a listing with the days it held and the change on the price before.

    A day with several prices counts with the highest, and exports that repeat the price add
    no row.  Rows with a NULL are ignored.  A listing has at most one price a day, which bounds
    its window.
    """
    by_day = Window.partitionBy("listing_id").orderBy("exported_on")
    by_run = Window.partitionBy("listing_id").orderBy("valid_from")
    daily = prices.dropna(subset=["listing_id", "exported_on", "price_per_night"]) \
        .groupBy("listing_id", "exported_on").agg(F.max("price_per_night").alias("price_per_night"))
    runs = daily.withColumn("before", F.lag("price_per_night").over(by_day)) \
        .where("before IS NULL OR before != price_per_night") \
        .select("listing_id", F.col("exported_on").alias("valid_from"), "price_per_night",
                F.col("before").alias("previous_price"))
    change = (F.col("price_per_night") - F.col("previous_price")).cast("double") * 100
    return runs.select("listing_id", "valid_from",
                       F.date_sub(F.lead("valid_from").over(by_run), 1).alias("valid_to"),
                       "price_per_night", "previous_price",
                       F.try_divide(change, F.col("previous_price").cast("double")).alias("change_pct"))


def price_on(history: str, day: Column) -> Column:
    """Price on ``day`` from a sorted array of (valid_from, price); before the first, the first one's."""
    begun = F.filter(history, lambda run: run["valid_from"] <= day)
    return F.coalesce(F.try_element_at(begun, F.lit(-1)), F.get(history, F.lit(0)))["price_per_night"]


def price_mix_split(enriched: DataFrame, prices: DataFrame) -> DataFrame:
    """Monthly change of the mean list price per city, split into new prices and other listings booked.

    ``price_index`` compares the booked listings with their own prices a month earlier;
    ``mix_index`` is the rest of the change from last month's mean.  Bookings are counted per
    listing and day before they meet the prices, so a much booked listing is a few rows.
    """
    history = listing_price_history(prices).groupBy("listing_id") \
        .agg(F.sort_array(F.collect_list(F.struct("valid_from", "price_per_night"))).alias("history"))
    day = F.col("booking_date")
    priced = confirmed_bookings(enriched).where(day.isNotNull()) \
        .groupBy("listing_id", *PLACE, "booking_date").agg(F.count("*").alias("n")).join(history, "listing_id") \
        .select(*PLACE, month_start().alias("booking_month"), "n",
                (price_on("history", day) * F.col("n")).alias("now"),
                (price_on("history", F.add_months(day, -1)) * F.col("n")).alias("earlier"))
    mean = lambda total: F.sum(total).cast("double") / F.sum("n")
    monthly = priced.groupBy(*PLACE, "booking_month").agg(
        F.sum("n").alias("bookings"), mean("now").alias("avg_price"), mean("earlier").alias("avg_price_before"))
    by_month = Window.partitionBy(*PLACE).orderBy("booking_month")
    last = F.when(F.lag("booking_month").over(by_month) == F.add_months("booking_month", -1),
                  F.lag("avg_price").over(by_month))
    return monthly.select("*", F.try_divide("avg_price", "avg_price_before").alias("price_index"),
                          F.try_divide("avg_price_before", last).alias("mix_index"))


def closed_days(closures: DataFrame, first: Column, last: Column) -> DataFrame:
    """Closed days per ``listing_id`` and month (``booking_month``) from ``first`` to ``last``.

    Each closure counts from the day after all earlier ones of its listing have ended, so no day
    counts twice.  Closures without a listing or first day, or that end before they begin, are
    ignored; a NULL last day means closed without end.
    """
    earlier = Window.partitionBy("listing_id").orderBy("first_day").rowsBetween(Window.unboundedPreceding, -1)
    clipped = closures.where("listing_id IS NOT NULL AND first_day IS NOT NULL") \
        .where("last_day IS NULL OR last_day >= first_day") \
        .select("listing_id", F.greatest("first_day", first).alias("first_day"),
                F.least("last_day", last).alias("last_day")).where("first_day <= last_day") \
        .groupBy("listing_id", "first_day").agg(F.max("last_day").alias("last_day"))
    apart = clipped.withColumn("first_day", F.greatest(
        "first_day", F.date_add(F.max("last_day").over(earlier), 1))).where("first_day <= last_day")
    months = F.sequence(F.trunc("first_day", "month"), F.trunc("last_day", "month"), F.expr("INTERVAL 1 MONTH"))
    within = F.datediff(F.least("last_day", F.last_day("booking_month")),
                        F.greatest("first_day", "booking_month")) + 1
    return apart.withColumn("booking_month", F.explode(months)) \
        .groupBy("listing_id", "booking_month").agg(F.sum(within).alias("days"))


def revenue_per_available_night(enriched: DataFrame, listings_hosts: DataFrame, closures: DataFrame) -> DataFrame:
    """Occupancy and revenue per city, country and month over the nights on which listings were open."""
    booked = confirmed_bookings(enriched).where("booking_date IS NOT NULL") \
        .groupBy(*PLACE, month_start().alias("booking_month")) \
        .agg(F.sum("nights_booked").alias("nights_booked"),
             F.sum(revenue_strict()).cast("decimal(38,2)").alias("total_revenue")).checkpoint()
    # two dates reach the driver
    first, last = booked.agg(F.min("booking_month"), F.last_day(F.max("booking_month"))).first()
    offered = listings_hosts.where("listing_id IS NOT NULL").select("listing_id", *PLACE).distinct()
    closed = closed_days(closures, F.lit(first).cast("date"), F.lit(last).cast("date")).join(offered, "listing_id") \
        .groupBy(*PLACE, "booking_month").agg(F.sum("days").alias("closed_nights"))
    listings = offered.groupBy(*PLACE).agg(F.count("*").alias("listings"))
    joined = booked.alias("b") \
        .join(listings.alias("l"), F.expr("b.city <=> l.city AND b.country <=> l.country"), "left") \
        .join(closed.alias("c"), F.expr("b.city <=> c.city AND b.country <=> c.country "
                                        "AND b.booking_month = c.booking_month"), "left") \
        .select("b.*", F.coalesce("listings", F.lit(0)).alias("listings"),
                F.coalesce("closed_nights", F.lit(0)).alias("closed_nights"))
    nights, revenue, available = (F.col(c).cast("double") for c in ("nights_booked", "total_revenue", "available_nights"))
    return joined.withColumn("available_nights", F.col("listings") * F.dayofmonth(F.last_day("booking_month"))
                             - F.col("closed_nights")) \
        .select(*PLACE, "booking_month", "nights_booked", "listings", "closed_nights", "available_nights", "total_revenue",
                F.try_divide(nights, available).alias("occupancy_rate"),
                F.try_divide(revenue, nights).alias("revenue_per_night"),
                F.try_divide(revenue, available).alias("revenue_per_available_night"))
