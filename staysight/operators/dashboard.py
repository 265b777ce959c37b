"""Dashboard panels, each a query over a stored reporting table.

The dashboard slices the monthly trends table by a year prefix and a status
('all' turns a filter off) for its headline figures, revenue trend and top
cities; room types and price tiers read the overview table and the host
table reads the host report, unsliced.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staysight.functions.rounding import cents, half_up_div
from staysight.functions.rules import PRICE_TIERS, amount_label, short_label
from staysight.operators.marts import HOST_GROUP

SLICE_COLUMNS = ["month_city_roomtype_status_sk", "year_month", "city", "country", "room_type",
                 "booking_status", "total_bookings", "total_nights_booked", "total_revenue",
                 "superhost_bookings"]

# Estimated value of one cancelled booking in the revenue trend panel.
DEFAULT_CANCEL_VALUE = 800


def dashboard_slice(monthly: DataFrame, year: str = "2024", status: str = "all") -> DataFrame:
    """Rows of the monthly table whose 'YYYY-MM' starts with ``year`` and whose status
    equals ``status``; 'all' disables either filter.

    A four-digit year is also applied to ``booking_year`` so that a table stored
    by year and month reads only that year's folders.
    """
    out = monthly
    if year != "all":
        if re.fullmatch(r"\d{4}", year) and "booking_year" in monthly.columns:
            out = out.filter(F.col("booking_year") == int(year))
        out = out.filter(F.col("year_month").startswith(year))
    if status != "all":
        out = out.filter(F.col("booking_status") == status)
    return out.select(*SLICE_COLUMNS)


def dashboard_kpis(sliced: DataFrame) -> DataFrame:
    """One row over the slice's confirmed rows; every figure is 0 on an empty slice."""
    conf = sliced.filter(F.col("booking_status") == "confirmed")
    zero_money = F.lit(0).cast("decimal(38,2)")
    agg = conf.agg(
        F.sum(F.coalesce(F.col("total_revenue"), zero_money)).alias("rev"),
        F.sum("total_bookings").alias("bk"),
        F.sum(F.coalesce(F.col("total_nights_booked"), F.lit(0))).alias("nights"),
        F.sum("superhost_bookings").alias("sh"))
    bk = F.coalesce(F.col("bk"), F.lit(0))
    return agg.select(
        F.coalesce(F.col("rev"), zero_money).cast("decimal(38,2)").alias("confirmed_revenue"),
        bk.cast("bigint").alias("total_bookings"),
        F.coalesce(F.col("nights"), F.lit(0)).cast("bigint").alias("nights_booked"),
        F.coalesce(half_up_div(F.coalesce(F.col("sh"), F.lit(0)) * 100, bk), F.lit(0))
        .cast("bigint").alias("superhost_share_pct"))


def revenue_trend(sliced: DataFrame, cancel_value: float = DEFAULT_CANCEL_VALUE) -> DataFrame:
    """Per month of the slice: confirmed revenue and cancelled bookings x cancel_value,
    both rounded half up to whole units; ascending by month."""
    zero = F.lit(0).cast("decimal(28,2)")
    agg = (sliced.groupBy("year_month")
           .agg(F.sum(F.when(F.col("booking_status") == "confirmed",
                             F.coalesce(F.col("total_revenue"), zero)).otherwise(zero))
                .alias("conf"),
                F.sum(F.when(F.col("booking_status") == "cancelled", F.col("total_bookings"))
                      .otherwise(0)).alias("canc")))
    value = F.lit(str(cancel_value)).cast("decimal(18,2)") * F.col("canc")
    return (agg.select("year_month",
                       half_up_div(cents(F.col("conf")), F.lit(100)).cast("bigint")
                       .alias("confirmed_revenue"),
                       half_up_div(cents(value), F.lit(100)).cast("bigint")
                       .alias("cancelled_value"))
            .orderBy(F.asc_nulls_last("year_month")))


def bookings_by_room_type(overview: DataFrame) -> DataFrame:
    """Booking rows per room type, all statuses, no slice."""
    return overview.groupBy("room_type").agg(F.count(F.lit(1)).alias("bookings"))


def revenue_by_price_tier(overview: DataFrame, status: str | None = None) -> DataFrame:
    """Strict revenue (NULL as 0) for the four tiers in fixed order, 0 for an empty tier."""
    rows = overview if status is None else overview.filter(F.col("booking_status") == status)
    zero = F.lit(0).cast("decimal(20,2)")
    per_tier = (rows.groupBy("price_tier")
                .agg(F.sum(F.coalesce(F.col("total_revenue"), zero)).alias("rev")))
    spark = overview.sparkSession
    tiers = spark.createDataFrame([(i + 1, name) for i, (name, _) in enumerate(PRICE_TIERS)],
                                  "tier_order int, price_tier string")
    # At most four rows on each side.
    return (tiers.join(F.broadcast(per_tier), "price_tier", "left")
            .select("tier_order", "price_tier",
                    F.coalesce(half_up_div(cents(F.col("rev")), F.lit(100)), F.lit(0))
                    .cast("bigint").alias("total_revenue"))
            .orderBy("tier_order"))


def host_leaderboard(by_host: DataFrame) -> DataFrame:
    """Host rows with revenue as a whole percent of the top host, a cancellation alert
    (rate strictly above 8) and a Superhost/Regular label.

    The top revenue is a one-row scalar subquery, so no window over all rows is needed.
    """
    top = by_host.agg(F.max("confirmed_revenue")).scalar()
    return by_host.select(
        *HOST_GROUP, "total_bookings", "confirmed_revenue", "cancellation_rate_pct",
        "avg_response_rate",
        half_up_div(cents(F.col("confirmed_revenue")) * 100, cents(top)).cast("bigint")
        .alias("revenue_bar_pct"),
        F.coalesce(F.col("cancellation_rate_pct") > 8, F.lit(False)).alias("cancellation_alert"),
        F.when(F.col("is_superhost"), "Superhost").otherwise("Regular").alias("host_label"))


def _ranked(df: DataFrame, order: list, k: int) -> DataFrame:
    """First k rows by ``order`` with rank 1..k (top-k, then a window over k rows)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_cities(sliced: DataFrame, k: int = 6) -> DataFrame:
    """The k cities (by name alone) with the most confirmed bookings in the slice."""
    per_city = (sliced.filter(F.col("booking_status") == "confirmed")
                .groupBy("city").agg(F.sum("total_bookings").cast("bigint")
                                     .alias("total_bookings")))
    order = [F.desc_nulls_last("total_bookings"), F.asc_nulls_last("city")]
    return _ranked(per_city, order, k).select("rank", "city", "total_bookings")


def top_hosts(by_host: DataFrame, k: int = 10) -> DataFrame:
    """The k host rows with the highest confirmed revenue (ties by the group columns)."""
    order = [F.desc_nulls_last("confirmed_revenue")] + [F.asc_nulls_last(c) for c in HOST_GROUP]
    return _ranked(by_host, order, k).select("rank", *HOST_GROUP, "total_bookings",
                                             "confirmed_revenue", "cancellation_rate_pct")


def money_labels(by_host: DataFrame) -> DataFrame:
    """Full ('$58,214') and short ('$58K') labels of each host row's confirmed revenue."""
    return by_host.select(*HOST_GROUP,
                          amount_label("confirmed_revenue").alias("amount_label"),
                          short_label("confirmed_revenue").alias("short_label"))
