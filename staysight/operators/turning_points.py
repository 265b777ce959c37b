"""Months in which a city's booked nights shifted for good."""

from __future__ import annotations

from collections.abc import Iterator
import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staysight.operators.unusual import CITY, monthly_nights

LEAST_MONTHS = 6  # shorter stretches are a season or an event, not a new level
TINY = 1e-9  # costs that differ by less are equal
YEAR = 12


def without_season(nights: np.ndarray) -> np.ndarray:
    """Logarithms of ``nights`` (one series a row) less their mean over the same month of all years."""
    x = np.log1p(nights.astype(float))
    for month in range(min(YEAR, x.shape[1])):
        x[:, month::YEAR] -= x[:, month::YEAR].mean(axis=1, keepdims=True)
    return x


def cut_series(x: np.ndarray) -> list[list[int]]:
    """Where each row of ``x`` is best cut into level stretches: the places at which a new stretch starts.

    Exact: works from the end, and for every start keeps the cheapest way to divide what follows.
    A cut must save more than it costs; that price grows with the series' usual change from month
    to month.  Of equally cheap ways the one with fewer cuts wins, then the earlier first cut.
    """
    series, n = x.shape
    if n < 2 * LEAST_MONTHS:
        return [[] for _ in range(series)]
    price = 3 * np.log(n) * (np.diff(x) ** 2).mean(axis=1, keepdims=True) / 2
    sums, squares = (np.pad(np.cumsum(part, axis=1), ((0, 0), (1, 0))) for part in (x, x * x))
    cost, cuts = np.full((series, n + 1), np.inf), np.zeros((series, n + 1), int)
    following = np.full((series, n + 1), n)
    rows = np.arange(series)
    for start in range(n - LEAST_MONTHS, -1, -1):
        ends = np.append(np.arange(start + LEAST_MONTHS, n - LEAST_MONTHS + 1), n)
        spent = squares[:, ends] - squares[:, [start]] - (sums[:, ends] - sums[:, [start]]) ** 2 / (ends - start)
        last = ends == n
        total = spent + np.where(last, 0, price + cost[:, ends])
        needed = np.where(last, 0, 1 + cuts[:, ends])
        needed = np.where(total < total.min(axis=1, keepdims=True) + TINY, needed, n)
        best = needed.argmin(axis=1)  # the first of equals, which is the earliest
        cost[:, start], cuts[:, start], following[:, start] = total[rows, best], needed[rows, best], ends[best]
    found = []
    for row in following:
        at, places = row[0], []
        while at < n:
            places.append(int(at))
            at = row[at]
        found.append(places)
    return found


def _points(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for cities in batches:
        if cities.empty:
            continue
        nights, found = np.stack(cities["nights"]), []
        for city, country, months, own, places in zip(cities["city"], cities["country"], cities["months"], nights,
                                                      cut_series(without_season(nights))):
            levels = [part.mean() for part in np.split(own, places)]
            found += [(city, country, months[at], *levels[k:k + 2]) for k, at in enumerate(places)]
        yield pd.DataFrame(found, columns=[*CITY, "month", "nights_before", "nights_after"])


def demand_turning_points(enriched: DataFrame, first_month: dt.date, last_month: dt.date) -> DataFrame:
    """One row for every month in which a city's level of confirmed nights shifted, with the levels around it.

    Levels are compared on logarithms without the season, so that a summer is no shift; the levels
    returned are mean nights a month.  Bookings are summed per city and month first: a task works on
    whole cities, each of which is one short series.  Cities with less than a year of months have no shift.
    """
    series = monthly_nights(enriched, first_month, last_month).groupBy(*CITY) \
        .agg(F.sort_array(F.collect_list(F.struct("month", "nights"))).alias("series")) \
        .select(*CITY, "series.month", "series.nights").withColumnRenamed("month", "months")
    return series.mapInPandas(_points, "city string, country string, month date, nights_before double, nights_after double")
