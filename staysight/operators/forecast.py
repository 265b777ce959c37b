"""Forecast of the nights booked per city."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staysight.functions.calendar import month_start

PLACE = ["city", "country"]
HORIZON = 6  # months forecast
RECENT = 12  # months that make up a city's level


def demand_forecast(enriched: DataFrame, last_month: str = "2024-12") -> DataFrame:
    """Nights booked per city and country in the six months after ``last_month`` ('YYYY-MM').

    A forecast is the city's monthly mean over the last twelve months, times the month's share in
    the year (``season``) and the growth since, both taken from all cities together because
    single cities are too small to show them.  It stands beside the nights that came and those
    of a year before.
    """
    last = F.lit(f"{last_month}-01").cast("date")
    nights = F.coalesce(F.sum("nights_booked"), F.lit(0))
    monthly = enriched.where("booking_date IS NOT NULL") \
        .groupBy(*PLACE, month_start().alias("month")).agg(nights.alias("nights")).checkpoint()
    age = F.months_between(last, "month").cast("int")  # 0 for the last known month
    known = monthly.where(F.col("month") <= last).withColumn("age", age)

    # all cities: level of each of the last three years, and how each month compares with its year
    year = F.floor(F.col("age") / RECENT)
    totals = known.where(F.col("age") < 3 * RECENT).groupBy("month", year.alias("year")).agg(F.sum("nights").alias("nights"))
    in_year = Window.partitionBy("year")
    season = totals.select("year", F.month("month").alias("month_of_year"),
                           F.try_divide("nights", F.avg("nights").over(in_year)).alias("season")) \
        .groupBy("month_of_year").agg(F.avg("season").alias("season"))
    levels = totals.groupBy().pivot("year", [0, 1]).agg(F.sum("nights"))
    growth = F.coalesce(F.try_divide(F.col("0"), F.col("1")), F.lit(1.0))

    ahead = F.explode(F.sequence(F.lit(1), F.lit(HORIZON)))
    months = levels.select(F.least(F.greatest(growth, F.lit(0.5)), F.lit(2.0)).alias("growth"), ahead.alias("ahead")) \
        .withColumn("month", F.add_months(last, F.col("ahead")))
    # six rows: the middle of the last year lies half a year before its end
    outlook = months.join(season, F.month("month") == F.col("month_of_year"), "left").select(
        "month", (F.coalesce("season", F.lit(1.0))
                  * F.pow("growth", (F.col("ahead") + (RECENT - 1) / 2) / RECENT)).alias("factor"))
    cities = known.groupBy(*PLACE).agg(
        (F.coalesce(F.sum(F.when(F.col("age") < RECENT, F.col("nights"))), F.lit(0)) / RECENT).alias("level"))
    came = monthly.where(F.col("month") > F.add_months(last, -RECENT))
    by_month = came.groupBy(*PLACE).agg(F.map_from_entries(F.collect_list(F.struct("month", "nights"))).alias("came"))
    outlooks = outlook.agg(F.sort_array(F.collect_list(F.struct("month", "factor"))).alias("outlook")).scalar()
    same = cities["city"].eqNullSafe(by_month["city"]) & cities["country"].eqNullSafe(by_month["country"])
    in_month = lambda month: F.coalesce(F.try_element_at("came", month), F.lit(0)).cast("long")
    return cities.join(by_month, same, "left") \
        .select(*(cities[c] for c in PLACE), "level", "came", F.inline(outlooks)) \
        .select(*PLACE, "month", F.greatest(F.col("level") * F.col("factor"), F.lit(0.0)).alias("forecast_nights"),
                in_month(F.col("month")).alias("actual_nights"),
                in_month(F.add_months("month", -12)).alias("prior_year_nights"))
