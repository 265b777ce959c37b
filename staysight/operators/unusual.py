"""Months in which a city's booked nights were far from what its trend and season suggest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staysight.functions.calendar import month_start
from staysight.operators.joins import confirmed_bookings

CITY = ["city", "country"]
REACH = 6  # months before and after that a trend takes in
TINY = 1e-9  # what is left of equal numbers after taking logarithms counts as nothing


def _settled(value: Column) -> Column:
    return F.when(F.abs(value) >= TINY, value).otherwise(F.when(value.isNotNull(), 0.0))


def monthly_nights(enriched: DataFrame, first_month: dt.date, last_month: dt.date) -> DataFrame:
    """Confirmed nights of every city in every month from ``first_month`` to ``last_month``, 0 where there were none."""
    booked = confirmed_bookings(enriched).groupBy(*CITY, month_start().alias("month")).agg(F.sum("nights_booked").alias("nights"))
    months = F.sequence(F.lit(first_month), F.lit(last_month), F.expr("interval 1 month"))
    every = booked.select(*CITY).distinct().select(*CITY, F.explode(months).alias("month"), F.lit(0).cast("bigint").alias("nights"))
    return booked.where(F.col("month").between(first_month, last_month)).unionByName(every) \
        .groupBy(*CITY, "month").agg(F.greatest(F.sum("nights"), F.lit(0)).alias("nights"))


def unusual_months(enriched: DataFrame, first_month: dt.date, last_month: dt.date, limit: float) -> DataFrame:
    """Every city and month from ``first_month`` to ``last_month`` with its nights, expected nights and score.

    Works on logarithms, with medians throughout, so that the unusual months themselves hardly move
    what is expected.  The trend is the median of the months around; the season is the median of
    what the trend leaves over, in the same month of all years.  The score compares the rest with
    the city's usual rest (NULL if that is 0), and beyond ``limit`` a month is unusual.  Months
    without bookings count as 0 nights.  A window holds the months of one city only.
    """
    monthly = monthly_nights(enriched, first_month, last_month)
    around = Window.partitionBy(*CITY).orderBy("month").rowsBetween(-REACH, REACH)
    same_month = Window.partitionBy(*CITY, F.month("month"))
    median = lambda value, window: F.percentile(value, F.lit(0.5)).over(window)
    parts = monthly.withColumn("x", F.log1p("nights")) \
        .withColumn("trend", median("x", around)) \
        .withColumn("season", median(F.col("x") - F.col("trend"), same_month)) \
        .withColumn("rest", _settled(F.col("x") - F.col("trend") - F.col("season")))
    usual = _settled(median(F.abs("rest"), Window.partitionBy(*CITY)))
    score = F.try_divide(F.col("rest"), usual)
    return parts.withColumn("score", score) \
        .select(*CITY, "month", "nights", _settled(F.expm1(F.col("trend") + F.col("season"))).alias("expected_nights"), "score",
                F.coalesce(F.abs("score") > limit, F.lit(False)).alias("unusual"))
