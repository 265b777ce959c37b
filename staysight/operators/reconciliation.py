"""Explaining reported figures: what the joins drop or repeat, and what landed lines restate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staysight.functions.calendar import month_start, utc_date
from staysight.functions.revenue import revenue_null_safe
from staysight.operators.joins import confirmed_bookings, salted_join
from staysight.operators.landing import latest_versions, versions_from_bookings, versions_from_landing

MONEY = "decimal(38,2)"


def revenue_reconciliation(staged_bookings: DataFrame, listings: DataFrame, hosts: DataFrame) -> DataFrame:
    """Confirmed bookings and revenue per month, from the source table to the reports.

    source - no_listing - no_host + extra = reported, for rows and for revenue.  ``extra`` are
    the copies that repeated listings and hosts make.  Bookings are added up per month and
    listing before the join, so no listing's rows meet in one task.
    """
    host_rows = hosts.where("host_id IS NOT NULL").groupBy("host_id").agg(F.count("*").alias("host_rows"))
    copies = listings.where("listing_id IS NOT NULL").groupBy("listing_id", "host_id") \
        .agg(F.count("*").alias("listing_rows")).join(host_rows, "host_id", "left") \
        .groupBy("listing_id").agg(F.sum(F.col("listing_rows") * F.coalesce("host_rows", F.lit(0))).alias("copies"))
    source = confirmed_bookings(staged_bookings).groupBy(month_start().alias("booking_month"), "listing_id") \
        .agg(F.count("*").alias("rows"), F.sum(revenue_null_safe()).alias("revenue")).join(copies, "listing_id", "left")
    known = F.col("copies")
    times = {"source": F.lit(1), "no_listing": known.isNull().cast("int"), "no_host": (known == 0).cast("int"),
             "extra": F.greatest(known - 1, F.lit(0)), "reported": known}
    sums = []
    for part, factor in times.items():
        factor = F.coalesce(factor, F.lit(0))
        sums += [F.sum(F.col("rows") * factor).alias(f"{part}_rows"),
                 F.sum(F.col("revenue") * factor.cast("decimal(12,0)")).cast(MONEY).alias(f"{part}_revenue")]
    return source.groupBy("booking_month").agg(*sums)


def revenue_restatement(staged_bookings: DataFrame, valid_lines: DataFrame) -> DataFrame:
    """How every landing day changed the confirmed bookings and revenue of each booking month.

    A booking's state after a day is its latest version of that day.  Every change takes the
    old state out of its month and puts the new one in; the bookings table itself comes first,
    as the change from nothing, so the running total of a month is its revenue.
    """
    landed = versions_from_landing(valid_lines.where("landed_at IS NOT NULL")).withColumn("landed_day", utc_date(F.col("landed_at")))
    start = versions_from_bookings(staged_bookings).withColumn("landed_day", F.lit(None).cast("date"))
    by_day = Window.partitionBy("booking_id").orderBy(F.asc_nulls_first("landed_day"))
    counted = F.when(F.col("booking_status") == "confirmed",
                     F.struct(month_start().alias("booking_month"), revenue_null_safe().alias("revenue")))
    states = latest_versions(start.unionByName(landed), "landed_day") \
        .select("booking_id", "landed_day", counted.alias("now")) \
        .withColumn("before", F.lag("now").over(by_day)).where("NOT now <=> before")
    moves = states.select("booking_id", "landed_day", F.inline(F.array(
        F.struct(F.col("now").alias("state"), F.lit(1).alias("sign")),
        F.struct(F.col("before").alias("state"), F.lit(-1).alias("sign"))))).where("state IS NOT NULL")
    # a booking that stays in its month with another revenue is neither added nor removed
    per_booking = moves.groupBy("landed_day", "state.booking_month", "booking_id") \
        .agg(F.sum("sign").alias("count"), F.sum(F.col("state.revenue") * F.col("sign")).alias("change"))
    per_day = per_booking.groupBy("landed_day", "booking_month").agg(
        F.count_if(F.col("count") > 0).alias("added_bookings"), F.count_if(F.col("count") < 0).alias("removed_bookings"),
        F.sum("change").cast(MONEY).alias("revenue_change"))
    so_far = Window.partitionBy("booking_month").orderBy(F.asc_nulls_first("landed_day")) \
        .rowsBetween(Window.unboundedPreceding, 0)
    return per_day.withColumn("confirmed_revenue", F.sum("revenue_change").over(so_far).cast(MONEY)) \
        .where("landed_day IS NOT NULL")


def namesakes(named: DataFrame) -> DataFrame:
    """``host_id`` and ``namesake_hosts`` (other hosts with any of its names) from distinct (host_id, host_name).

    Only for hosts with several names.  Hosts with one name are counted per name; those with
    several are compared by their sets of names, which are few.
    """
    sets = named.groupBy("host_id").agg(F.sort_array(F.collect_set("host_name")).alias("names"))
    alike = sets.groupBy("names").agg(F.count("*").alias("hosts"))
    single = alike.where(F.size("names") == 1).select(F.col("names")[0].alias("name"), "hosts")
    several = alike.where(F.size("names") > 1)
    ours = alike.select("names", F.explode("names").alias("name"))
    others = several.select(F.col("names").alias("other"), "hosts", F.explode("names").alias("name"))
    with_single = ours.join(single, "name").select("names", "hosts")
    with_several = ours.join(others, "name").select("names", "other", "hosts").distinct().select("names", "hosts")
    total = with_single.union(with_several).groupBy("names").agg((F.sum("hosts") - 1).alias("namesake_hosts"))
    return sets.join(total, "names").select("host_id", "namesake_hosts")


def host_duplicate_report(staged_hosts: DataFrame, listings: DataFrame, bookings: DataFrame) -> DataFrame:
    """Host ids with several names or superhost flags, and the listings and bookings they touch.

    ``reported_bookings`` are the rows that the reports count for the host: every booking once
    for each row of its listing and of the host.
    """
    rows = staged_hosts.where("host_id IS NOT NULL").groupBy("host_id", "host_name", "is_superhost") \
        .agg(F.count("*").alias("rows"))
    repeated = rows.groupBy("host_id").agg(
        F.sum("rows").alias("host_rows"), F.count("*").alias("versions"),
        F.sort_array(F.collect_set("host_name")).alias("host_names")).where("versions > 1").checkpoint()
    # names that no repeated host has cannot make a namesake
    names = repeated.select(F.explode("host_names").alias("host_name")).distinct()
    named = rows.join(names, "host_name", "left_semi").select("host_id", "host_name").distinct()
    own = listings.where("listing_id IS NOT NULL").join(repeated.select("host_id"), "host_id", "left_semi") \
        .groupBy("host_id", "listing_id").agg(F.count("*").alias("listing_rows")).checkpoint()
    booked = salted_join(bookings.select("booking_id", "listing_id"), own, "listing_id", ["booking_id"]) \
        .groupBy("host_id").agg(F.count_distinct("booking_id").alias("bookings"), F.sum("listing_rows").alias("copies"))
    count = lambda column: F.coalesce(column, F.lit(0)).cast("long")
    return repeated.join(namesakes(named), "host_id", "left") \
        .join(own.groupBy("host_id").agg(F.count("*").alias("listings")), "host_id", "left") \
        .join(booked, "host_id", "left") \
        .select("host_id", "host_rows", "versions", "host_names", count("namesake_hosts").alias("namesake_hosts"),
                count("listings").alias("listings"), count("bookings").alias("bookings"),
                count(F.col("copies") * F.col("host_rows")).alias("reported_bookings"))
