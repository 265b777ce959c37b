"""How a listing's booked nights react when it changes its own price."""

from __future__ import annotations

from collections.abc import Iterator
import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staysight.functions.calendar import month_start
from staysight.operators.joins import confirmed_bookings
from staysight.operators.prices import PLACE, listing_price_history

TINY = 1e-9  # sizes under this are left-overs of rounding
SAME_PLACE = "l.city <=> r.city AND l.country <=> r.country"


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _settled(value: Column) -> Column:
    return F.when(F.abs(value) >= TINY, value).otherwise(F.when(value.isNotNull(), 0.0))


def observed_months(enriched: DataFrame, listings_hosts: DataFrame, prices: DataFrame, first_month: dt.date,
                    last_month: dt.date) -> DataFrame:
    """Per listing and place the months that began with a known price: arrays ``month`` (from 0), ``x`` and ``y``.

    ``x`` is the price's logarithm, ``y`` the confirmed nights.  Bookings are summed per listing
    and month before the shuffle, so a much booked listing is a few rows.  A listing stays one row:
    its months are arrays from the start, not rows that are gathered again.
    """
    number = lambda day: (F.year(day) - first_month.year) * 12 + F.month(day) - first_month.month
    begun = F.greatest(number(F.col("valid_from")) + F.when(F.dayofmonth("valid_from") > 1, 1).otherwise(0), F.lit(0))
    ended = F.least(number(F.coalesce("valid_to", F.lit(last_month))), number(F.lit(last_month)))
    runs = listing_price_history(prices).where("price_per_night > 0") \
        .select("listing_id", begun.alias("begun"), ended.alias("ended"), F.ln(F.col("price_per_night").cast("double")).alias("x")) \
        .where("begun <= ended").groupBy("listing_id").agg(F.collect_list(F.struct("begun", "ended", "x")).alias("runs"))
    nights = confirmed_bookings(enriched).select("listing_id", *PLACE, month_start().alias("start"), "nights_booked") \
        .where(F.col("start").between(first_month, last_month)) \
        .groupBy("listing_id", *PLACE, number(F.col("start")).alias("month")).agg(F.sum("nights_booked").alias("nights")) \
        .groupBy("listing_id", *PLACE).agg(F.map_from_entries(F.collect_list(F.struct("month", "nights"))).alias("nights"))
    offered = listings_hosts.select("listing_id", *PLACE).distinct().join(runs, "listing_id")
    months = F.flatten(F.transform("runs", lambda run: F.sequence(run["begun"], run["ended"])))
    x = F.flatten(F.transform("runs", lambda run: F.array_repeat(run["x"], run["ended"] - run["begun"] + 1)))
    booked = lambda month: F.coalesce(F.try_element_at("r.nights", month), F.lit(0)).cast("double")
    return offered.alias("l").join(nights.alias("r"), F.expr(f"l.listing_id = r.listing_id AND {SAME_PLACE}"), "left") \
        .select("l.listing_id", "l.city", "l.country", months.alias("month"), x.alias("x"), F.col("r.nights").alias("nights")).alias("r") \
        .select("listing_id", *PLACE, "month", "x", F.transform("month", booked).alias("y"))


def month_levels(observed: DataFrame, months: int) -> DataFrame:
    """Least-squares month levels of ``x`` and ``y`` per place beside a level per listing: arrays ``x_levels``, ``y_levels``.

    Taking out the listings' levels leaves one small linear system per place, months by months,
    whose cells are sums over listings.  Tasks add up their own listings, Spark adds up the tasks'
    sums, so a place may hold any number of listings.
    """
    width = months + 2

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (city, country), own in batch.groupby(PLACE, dropna=False, sort=False):
                seen, x, y = np.zeros((3, len(own), months))
                for row, (month, xs, ys) in enumerate(zip(own["month"], own["x"], own["y"])):
                    seen[row, month], x[row, month], y[row, month] = 1, xs - xs.mean(), ys - ys.mean()
                cells = np.empty((months, width))
                cells[:, :months] = np.diag(seen.sum(axis=0)) - seen.T @ (seen / seen.sum(axis=1, keepdims=True))
                cells[:, months], cells[:, months + 1] = x.sum(axis=0), y.sum(axis=0)
                place = [None if pd.isna(name) else name for name in (city, country)]
                yield pd.DataFrame({"city": place[:1], "country": place[1:], "cells": [cells.ravel()]})

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            levels = []
            for cells in batch["cells"]:
                system = cells.reshape(months, width)
                levels.append(np.linalg.pinv(system[:, :months], rcond=1e-11, hermitian=True) @ system[:, months:])
            yield batch[PLACE].assign(x_levels=[both[:, 0] for both in levels], y_levels=[both[:, 1] for both in levels])

    # listings of one place lie together, and a place with very many is spread over several tasks
    partial = observed.repartitionByRange(*PLACE, "listing_id").sortWithinPartitions(*PLACE) \
        .mapInPandas(sums, "city string, country string, cells array<double>")
    total = partial.select(*PLACE, F.posexplode("cells").alias("at", "cell")).groupBy(*PLACE, "at").agg(F.sum("cell").alias("cell")) \
        .groupBy(*PLACE).agg(F.sort_array(F.collect_list(F.struct("at", "cell"))).alias("cells")).select(*PLACE, "cells.cell") \
        .withColumnRenamed("cell", "cells")
    return total.mapInPandas(solve, "city string, country string, x_levels array<double>, y_levels array<double>")


def price_response(enriched: DataFrame, listings_hosts: DataFrame, prices: DataFrame, first_month: dt.date, last_month: dt.date) -> DataFrame:
    """Per city and country the change in monthly nights that goes with a listing's own price changes.

    Fits nights = effect x ln(price) + a level per listing + a level per month, so that neither
    dear listings nor dear months count as an effect.  The standard error allows for months of a
    listing that resemble each other.  Effect, error and elasticity are NULL where no
    price moved apart from the others.  Months without a price on their first day are left out.
    """
    months = (last_month.year - first_month.year) * 12 + last_month.month - first_month.month + 1
    observed = observed_months(enriched, listings_hosts, prices, first_month, last_month).checkpoint()
    rest = lambda name: F.zip_with("month", name, lambda month, value: value - F.get(f"{name}_levels", month))
    # the mean is a column of its own, so that it is worked out once a row and not once an element
    listings = observed.alias("l").join(month_levels(observed, months).alias("r"), F.expr(SAME_PLACE)) \
        .select("l.city", "l.country", F.size("month").alias("n"), _total(F.col("y")).alias("nights"), rest("x").alias("u"), rest("y").alias("v")) \
        .withColumn("mean", _total(F.col("u")) / F.col("n")) \
        .select(*PLACE, "n", "nights", _total(F.transform("u", lambda u: (u - F.col("mean")) ** 2)).alias("uu"),
                _total(F.zip_with("u", "v", lambda u, v: (u - F.col("mean")) * v)).alias("uv")).checkpoint()
    fits = listings.groupBy(*PLACE).agg(F.count("*").alias("listings"), F.sum("n").alias("observations"),
                                        (F.sum("nights") / F.sum("n")).alias("mean_nights"), F.sum("uu").alias("moved"),
                                        F.sum("uv").alias("together")) \
        .withColumn("price_effect", F.when(F.col("moved") >= TINY, _settled(F.col("together") / F.col("moved"))))
    left_over = listings.alias("l").join(fits.alias("r"), F.expr(SAME_PLACE)) \
        .groupBy("r.city", "r.country", "listings", "observations", "mean_nights", "moved", "price_effect") \
        .agg(F.sum((F.col("uv") - F.col("price_effect") * F.col("uu")) ** 2).alias("squares"))
    return left_over.select(*PLACE, "listings", "observations", "mean_nights", "price_effect",
                            F.when(F.col("price_effect").isNotNull(), _settled(F.sqrt("squares") / F.col("moved"))).alias("std_error"),
                            _settled(F.try_divide("price_effect", "mean_nights")).alias("elasticity"))
