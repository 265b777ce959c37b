"""Reports beyond the nine reporting tables: occupancy, growth, per-host figures,
approximate counts and quantiles, and record lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staysight.functions.calendar import month_start, utc_date, year_month
from staysight.functions.revenue import revenue_strict
from staysight.functions.rounding import cents, half_up_div, ratio_pct_1dp
from staysight.operators.joins import confirmed_bookings


def _growth_pct(this, prev) -> F.Column:
    """100 x (this - prev) / prev rounded half up to 1 place; NULL for a missing or 0 prev."""
    return (half_up_div((this - prev) * 1000, prev) / 10).cast("double")


def occupancy_rate(enriched: DataFrame, listings_hosts: DataFrame) -> DataFrame:
    """Confirmed nights / (listings x days in month) per city, country and month.

    Listings are counted per city and country regardless of dates; the two
    aggregates are joined with NULL-safe equality.  Not capped at 1.
    """
    booked = (confirmed_bookings(enriched).filter(F.col("booking_date").isNotNull())
              .groupBy("city", "country", month_start().alias("booking_month"))
              .agg(F.sum("nights_booked").cast("bigint").alias("nights_booked")))
    supply = (listings_hosts.groupBy("city", "country")
              .agg(F.count_distinct("listing_id").alias("listings"))
              .withColumnRenamed("city", "l_city").withColumnRenamed("country", "l_country"))
    joined = booked.join(supply, booked.city.eqNullSafe(supply.l_city)
                         & booked.country.eqNullSafe(supply.l_country), "left")
    listings = F.coalesce(F.col("listings"), F.lit(0)).cast("bigint")
    available = (listings * F.dayofmonth(F.last_day("booking_month"))).cast("bigint")
    return joined.select(
        "city", "country", "booking_month", "nights_booked", listings.alias("listings"),
        available.alias("available_nights"),
        F.try_divide(F.col("nights_booked").cast("double"), available.cast("double"))
        .alias("occupancy_rate"))


def monthly_growth(monthly: DataFrame) -> DataFrame:
    """Month-on-month change of confirmed revenue and bookings.

    Months are compared only if they follow each other in the calendar; a gap gives NULL.
    The window runs over one row per month.
    """
    zero = F.lit(0).cast("decimal(28,2)")
    totals = (monthly.filter((F.col("booking_status") == "confirmed")
                             & F.col("month_start_date").isNotNull())
              .groupBy("month_start_date")
              .agg(F.sum(F.coalesce(F.col("total_revenue"), zero)).cast("decimal(38,2)")
                   .alias("confirmed_revenue"),
                   F.sum("total_bookings").cast("bigint").alias("confirmed_bookings")))
    in_order = Window.orderBy("month_start_date")
    follows = F.add_months(F.lag("month_start_date").over(in_order), 1) == F.col("month_start_date")
    return (totals.withColumns({
                "prev_rev": F.when(follows, F.lag("confirmed_revenue").over(in_order)),
                "prev_bk": F.when(follows, F.lag("confirmed_bookings").over(in_order))})
            .select("month_start_date", "confirmed_revenue", "confirmed_bookings",
                    _growth_pct(cents(F.col("confirmed_revenue")), cents(F.col("prev_rev")))
                    .alias("revenue_growth_pct"),
                    _growth_pct(F.col("confirmed_bookings"), F.col("prev_bk"))
                    .alias("bookings_growth_pct")))


def kpi_year_over_year(monthly: DataFrame) -> DataFrame:
    """Yearly confirmed revenue, bookings and nights with percent change on the prior year."""
    zero = F.lit(0).cast("decimal(28,2)")
    yearly = (monthly.filter((F.col("booking_status") == "confirmed")
                             & F.col("booking_year").isNotNull())
              .groupBy("booking_year")
              .agg(F.sum(F.coalesce(F.col("total_revenue"), zero)).cast("decimal(38,2)")
                   .alias("revenue"),
                   F.sum("total_bookings").cast("bigint").alias("bookings"),
                   F.sum("total_nights_booked").cast("bigint").alias("nights")))
    in_order = Window.orderBy("booking_year")
    follows = F.lag("booking_year").over(in_order) + 1 == F.col("booking_year")
    before = {"p_rev": "revenue", "p_bk": "bookings", "p_n": "nights"}
    return (yearly.withColumns({name: F.when(follows, F.lag(column).over(in_order))
                                for name, column in before.items()})
            .select(F.col("booking_year").cast("int").alias("booking_year"),
                    "revenue", "bookings", "nights",
                    _growth_pct(cents(F.col("revenue")), cents(F.col("p_rev")))
                    .alias("revenue_yoy_pct"),
                    _growth_pct(F.col("bookings"), F.col("p_bk")).alias("bookings_yoy_pct"),
                    _growth_pct(F.col("nights"), F.col("p_n")).alias("nights_yoy_pct")))


def bookings_per_host(enriched: DataFrame, listings_hosts: DataFrame) -> DataFrame:
    """Confirmed bookings per distinct host, superhosts against regular hosts."""
    hosts = (listings_hosts.groupBy("is_superhost")
             .agg(F.count_distinct("host_id").alias("hosts")))
    booked = (confirmed_bookings(enriched).groupBy("is_superhost")
              .agg(F.count("booking_id").alias("confirmed_bookings"))
              .withColumnRenamed("is_superhost", "flag"))
    joined = hosts.join(booked, hosts.is_superhost.eqNullSafe(booked.flag), "left")
    conf = F.coalesce(F.col("confirmed_bookings"), F.lit(0)).cast("bigint")
    return joined.select("is_superhost", F.col("hosts").cast("bigint").alias("hosts"),
                         conf.alias("confirmed_bookings"),
                         F.try_divide(conf.cast("double"), F.col("hosts").cast("double"))
                         .alias("bookings_per_host"))


def revenue_by_host_id(enriched_with_host: DataFrame) -> DataFrame:
    """Host performance by host id (namesakes apart, all cities of a host together).

    Bookings are first reduced to one row per (host, listing, city); the two
    distinct counts then run over that much smaller set.
    """
    rev = revenue_strict()
    per_listing = (enriched_with_host
                   .groupBy("host_id", "listing_id", "city")
                   .agg(F.count("booking_id").alias("bk"),
                        F.sum(F.when(F.col("booking_status") == "confirmed", rev))
                        .alias("conf_rev"),
                        F.sum(F.when(F.col("booking_status") == "cancelled", 1).otherwise(0))
                        .alias("canc")))
    agg = (per_listing.groupBy("host_id")
           .agg(F.sum("bk").cast("bigint").alias("total_bookings"),
                F.count_distinct("listing_id").alias("total_listings"),
                F.count_distinct("city").alias("cities"),
                F.sum("conf_rev").alias("conf_rev"),
                F.sum("canc").alias("canc")))
    return agg.select(
        "host_id", "total_bookings", "total_listings", "cities",
        F.coalesce(F.col("conf_rev"), F.lit(0)).cast("decimal(28,2)").alias("confirmed_revenue"),
        ratio_pct_1dp(F.col("canc"), F.col("total_bookings")).alias("cancellation_rate_pct"))


# Relative standard deviation of the distinct-count sketches (HyperLogLog++).
APPROX_RSD = 0.015


def approx_listing_counts(enriched: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Exact bookings and sketched distinct listings and booking ids per city, country
    and month.  Sketches merge map-side, so no group's values meet in one task."""
    return (enriched.groupBy("city", "country", month_start().alias("booking_month"))
            .agg(F.count("booking_id").alias("bookings"),
                 F.approx_count_distinct("listing_id", rsd).alias("approx_listings"),
                 F.approx_count_distinct("booking_id", rsd).alias("approx_booking_ids")))


# Rank accuracy parameter of the quantile sketches: rank error at most 1/accuracy.
QUANTILE_ACCURACY = 1000


def price_quantiles_by_city(enriched: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Sketched quartiles of the list price paid per city, country and room type,
    weighted by confirmed booking.  Small groups are answered exactly."""
    q = F.percentile_approx("price_per_night", [0.25, 0.5, 0.75], accuracy)
    return (confirmed_bookings(enriched).filter(F.col("price_per_night").isNotNull())
            .groupBy("city", "country", "room_type")
            .agg(F.count(F.lit(1)).alias("bookings"), q.alias("q"))
            .select("city", "country", "room_type", "bookings",
                    F.col("q")[0].cast("decimal(18,2)").alias("p25"),
                    F.col("q")[1].cast("decimal(18,2)").alias("p50"),
                    F.col("q")[2].cast("decimal(18,2)").alias("p75")))


def late_arrival_report(staged_bookings: DataFrame) -> DataFrame:
    """How many days after the booking date records were created, per booking month."""
    lag = F.datediff(F.to_date(F.col("created_at")), F.col("booking_date"))
    return (staged_bookings
            .filter(F.col("booking_date").isNotNull() & F.col("created_at").isNotNull())
            .groupBy(year_month().alias("year_month"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum(F.when(lag > 0, 1).otherwise(0)).cast("bigint").alias("late_rows"),
                 F.sum(F.when(lag > 31, 1).otherwise(0)).cast("bigint").alias("after_1_month"),
                 F.sum(F.when(lag > 92, 1).otherwise(0)).cast("bigint").alias("after_3_months"),
                 F.max(lag).cast("int").alias("max_lag_days")))


def cancellation_lead_time(valid_lines: DataFrame, listings: DataFrame) -> DataFrame:
    """How many days after the booking date cancellations land, per booking month and city.

    A booking counts once, with its first cancelled line.  A listing exported with several
    places counts under each; a missing listing has no place.  ``after_lookback`` are the
    cancellations that a refresh of the last three months can miss.  Places and lines are
    reduced before they meet, and percentiles hold one count per distinct lead.
    """
    first = valid_lines.where("booking_status = 'cancelled' AND booking_date IS NOT NULL") \
        .groupBy("booking_id").agg(F.min(F.struct("landed_at", "source_file", "line_no", "booking_date",
                                                  "listing_id")).alias("first")).select("first.*")
    places = listings.where("listing_id IS NOT NULL").select("listing_id", "city", "country").distinct()
    landed = utc_date(F.col("landed_at"))
    lead = F.datediff(landed, "booking_date")
    late = landed > F.add_months("booking_date", 3)
    return first.join(places, "listing_id", "left") \
        .select(month_start().alias("booking_month"), "city", "country", lead.alias("lead"), late.alias("late")) \
        .groupBy("booking_month", "city", "country").agg(
            F.count("*").alias("cancellations"), F.avg("lead").alias("avg_lead_days"),
            F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY lead)").cast("int").alias("p90_lead_days"),
            F.max("lead").alias("max_lead_days"), F.count_if("late").alias("after_lookback"))
