"""The nine reporting tables, each a pure function of the enriched bookings E.

All aggregations are hash aggregations with a map-side partial step, so a
hot group (a popular city, a busy month) is collapsed inside each task before
the shuffle.  Distinct counts shuffle on (group, value) first, which spreads a
hot group over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staysight.functions.calendar import day_name, month_name, month_start, season, year_month
from staysight.functions.revenue import revenue_null_safe, revenue_per_night, revenue_strict
from staysight.functions.rounding import (cents, mean, ratio_pct_1dp, round_mean_1dp,
                                          round_mean_2dp, half_up_div)
from staysight.functions.rules import price_tier, status_flag, surrogate_key
from staysight.operators.joins import confirmed_bookings

SUM_MONEY = "decimal(28,2)"


def _sum_money(col) -> F.Column:
    return F.sum(col).cast(SUM_MONEY)


def bookings_overview(enriched: DataFrame) -> DataFrame:
    """One wide row per enriched booking of any status (repeats kept)."""
    rev = revenue_strict()
    return enriched.select(
        "booking_id", "listing_id", "booking_date",
        F.year("booking_date").alias("booking_year"),
        F.month("booking_date").alias("booking_month"),
        month_name().alias("booking_month_name"),
        day_name().alias("booking_day_of_week"),
        "nights_booked", "city", "country", "property_type", "room_type", "host_name",
        "is_superhost", "response_rate",
        F.col("price_per_night").alias("listed_price_per_night"),
        "booking_amount", "cleaning_fee", "service_fee",
        rev.alias("total_revenue"),
        revenue_per_night(rev).alias("revenue_per_night"),
        "booking_status",
        status_flag("confirmed").alias("is_confirmed"),
        status_flag("cancelled").alias("is_cancelled"),
        status_flag("pending").alias("is_pending"),
        price_tier().alias("price_tier"),
    )


def booking_summary(enriched: DataFrame) -> DataFrame:
    """Confirmed bookings per city and country: count, strict revenue, means."""
    return (confirmed_bookings(enriched)
            .groupBy("city", "country")
            .agg(F.count("booking_id").alias("total_bookings"),
                 _sum_money(revenue_strict()).alias("total_revenue"),
                 mean(F.col("booking_amount")).alias("avg_booking_amount"),
                 mean(F.col("nights_booked")).alias("avg_nights")))


def city_performance(enriched: DataFrame) -> DataFrame:
    """Confirmed bookings per city and country: mean list price, null-safe revenue."""
    return (confirmed_bookings(enriched)
            .groupBy("city", "country")
            .agg(mean(F.col("price_per_night")).alias("avg_price_per_night"),
                 F.count("booking_id").alias("total_bookings"),
                 _sum_money(revenue_null_safe()).alias("total_revenue"),
                 mean(F.col("nights_booked")).alias("avg_nights_booked")))


def superhost_performance(enriched: DataFrame) -> DataFrame:
    """Confirmed bookings per superhost flag: strict revenue, mean response rate."""
    return (confirmed_bookings(enriched)
            .groupBy("is_superhost")
            .agg(F.count("booking_id").alias("total_bookings"),
                 _sum_money(revenue_strict()).alias("total_revenue"),
                 mean(F.col("response_rate")).alias("avg_response_rate")))


def superhost_conversion(enriched: DataFrame) -> DataFrame:
    """Confirmed bookings per superhost flag: null-safe revenue and means."""
    return (confirmed_bookings(enriched)
            .groupBy("is_superhost")
            .agg(F.count("booking_id").alias("total_bookings"),
                 _sum_money(revenue_null_safe()).alias("total_revenue"),
                 mean(F.col("response_rate")).alias("avg_response_rate"),
                 mean(F.col("nights_booked")).alias("avg_nights_booked")))


HOST_GROUP = ["host_name", "is_superhost", "city", "country"]


def revenue_by_host(enriched: DataFrame, ordered: bool = True) -> DataFrame:
    """Per host name, flag, city and country over all statuses.

    Namesake hosts merge and a host active in two cities splits: that is the
    grain of this table (see ``revenue_by_host_id`` for the true host grain).
    """
    rev = revenue_strict()
    out = (enriched
           .groupBy(*HOST_GROUP)
           .agg(F.count("booking_id").alias("total_bookings"),
                F.count_distinct("listing_id").alias("total_listings"),
                F.sum("nights_booked").cast("bigint").alias("total_nights_booked"),
                _sum_money(F.when(F.col("booking_status") == "confirmed", rev)
                           .otherwise(F.lit(0))).alias("confirmed_revenue"),
                F.sum(status_flag("cancelled")).alias("_cancelled"),
                F.sum(cents(rev)).alias("_rev_cents"),
                F.count(rev).alias("_rev_n"),
                F.sum(cents(F.col("response_rate"))).alias("_rr"),
                F.count("response_rate").alias("_rr_n"))
           .select(*HOST_GROUP, "total_bookings", "total_listings", "total_nights_booked",
                   "confirmed_revenue",
                   ratio_pct_1dp(F.col("_cancelled"), F.col("total_bookings"))
                   .alias("cancellation_rate_pct"),
                   round_mean_2dp(F.col("_rev_cents"), F.col("_rev_n")).alias("avg_booking_value"),
                   round_mean_1dp(F.col("_rr"), F.col("_rr_n")).alias("avg_response_rate")))
    if ordered:
        out = out.orderBy(F.desc_nulls_last("confirmed_revenue"),
                          *[F.asc_nulls_last(c) for c in HOST_GROUP])
    return out


def seasonal_pricing(enriched: DataFrame, ordered: bool = True) -> DataFrame:
    """Confirmed bookings per city, country, month and season: mean price and amount."""
    out = (confirmed_bookings(enriched)
           .groupBy("city", "country", month_start().alias("booking_month"),
                    season().alias("season"))
           .agg(mean(F.col("price_per_night")).alias("avg_price_per_night"),
                mean(F.col("booking_amount")).alias("avg_booking_amount")))
    if ordered:
        out = out.orderBy(F.asc_nulls_last("booking_month"), F.asc_nulls_last("city"),
                          F.asc_nulls_last("country"))
    return out


def seasonal_occupancy(enriched: DataFrame, ordered: bool = True) -> DataFrame:
    """Confirmed nights per city, country and month with a trailing 3-row forecast.

    The forecast is the mean of ``total_nights_booked`` over this row and up
    to two earlier rows of the same city and season (ordered by month, then
    country).  The window runs over the monthly aggregate, never over
    bookings, so each window partition is at most months x countries rows.
    """
    monthly = (confirmed_bookings(enriched)
               .groupBy("city", "country", month_start().alias("booking_month"),
                        season().alias("season"))
               .agg(F.sum("nights_booked").cast("bigint").alias("total_nights_booked"),
                    F.count_distinct("booking_id").alias("total_bookings"),
                    mean(F.col("nights_booked")).alias("avg_nights_per_booking")))
    trailing = (Window.partitionBy("city", "season")
                .orderBy(F.asc_nulls_last("booking_month"), F.asc_nulls_last("country"))
                .rowsBetween(-2, Window.currentRow))
    out = monthly.select("city", "country", "season", "booking_month", "total_nights_booked",
                         "total_bookings", "avg_nights_per_booking",
                         F.avg("total_nights_booked").over(trailing)
                         .alias("forecasted_occupancy"))
    if ordered:
        out = out.orderBy(F.asc_nulls_last("booking_month"), F.asc_nulls_last("city"),
                          F.asc_nulls_last("country"))
    return out


MONTHLY_GROUP = ["city", "country", "room_type", "booking_status"]
MONTHLY_TRENDS_COLUMNS = [
    "month_city_roomtype_status_sk", "booking_year", "booking_month", "year_month",
    "month_start_date", "city", "country", "room_type", "booking_status", "total_bookings",
    "total_nights_booked", "total_booking_amount", "total_cleaning_fees", "total_service_fees",
    "total_revenue", "avg_booking_value", "avg_revenue_per_night", "avg_response_rate",
    "superhost_bookings", "superhost_booking_pct", "last_booking_date", "updated_at",
]


def monthly_trends(enriched: DataFrame) -> DataFrame:
    """Monthly metrics per city, country, room type and status, all statuses.

    Grouping is by the month's first day; year, month and the 'YYYY-MM' label
    are derived from it after the aggregation.  ``updated_at`` is the run time.
    """
    rev = revenue_strict()
    agg = (enriched
           .groupBy(month_start().alias("month_start_date"), *MONTHLY_GROUP)
           .agg(F.count("booking_id").alias("total_bookings"),
                F.sum("nights_booked").cast("bigint").alias("total_nights_booked"),
                _sum_money(F.col("booking_amount")).alias("total_booking_amount"),
                _sum_money(F.col("cleaning_fee")).alias("total_cleaning_fees"),
                _sum_money(F.col("service_fee")).alias("total_service_fees"),
                _sum_money(rev).alias("total_revenue"),
                F.sum(cents(rev)).alias("_rev_cents"),
                F.count(rev).alias("_rev_n"),
                F.sum(cents(F.col("response_rate"))).alias("_rr"),
                F.count("response_rate").alias("_rr_n"),
                F.sum(F.when(F.col("is_superhost"), 1).otherwise(0)).cast("bigint")
                .alias("superhost_bookings"),
                F.max("booking_date").alias("last_booking_date")))
    ym = year_month(F.col("month_start_date"))
    return agg.select(
        surrogate_key(ym).alias("month_city_roomtype_status_sk"),
        F.year("month_start_date").alias("booking_year"),
        F.month("month_start_date").alias("booking_month"),
        ym.alias("year_month"),
        "month_start_date", *MONTHLY_GROUP,
        "total_bookings", "total_nights_booked", "total_booking_amount", "total_cleaning_fees",
        "total_service_fees", "total_revenue",
        round_mean_2dp(F.col("_rev_cents"), F.col("_rev_n")).alias("avg_booking_value"),
        (half_up_div(cents(F.col("total_revenue")), F.col("total_nights_booked")) / 100)
        .cast("double").alias("avg_revenue_per_night"),
        round_mean_1dp(F.col("_rr"), F.col("_rr_n")).alias("avg_response_rate"),
        "superhost_bookings",
        ratio_pct_1dp(F.col("superhost_bookings"), F.col("total_bookings"))
        .alias("superhost_booking_pct"),
        "last_booking_date",
        F.current_timestamp().alias("updated_at"),
    )


# Reporting tables of a full build, in build order.
REPORTING_TABLES = {
    "bookings_overview": bookings_overview,
    "booking_summary": booking_summary,
    "city_performance": city_performance,
    "superhost_performance": superhost_performance,
    "superhost_conversion": superhost_conversion,
    "revenue_by_host": revenue_by_host,
    "seasonal_pricing": seasonal_pricing,
    "seasonal_occupancy": seasonal_occupancy,
    "monthly_trends": monthly_trends,
}
