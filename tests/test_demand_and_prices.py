"""Turning points, price response, linked hosts and the overview's layout against plain calculations."""

import datetime as dt
from itertools import combinations

import numpy as np
import pytest

from staysight import jobs
from staysight.operators.host_links import linked_hosts
from staysight.operators.price_response import price_response
from staysight.operators.turning_points import cut_series, demand_turning_points
from staysight.session import scratch_path
from tests.conftest import data_dir

MONTHS = [dt.date(2022 + k // 12, k % 12 + 1, 1) for k in range(36)]
BOOKED = "listing_id long, city string, country string, booking_date date, nights_booked int, booking_status string"


def test_cuts_are_the_cheapest_of_all():
    rng = np.random.default_rng(3)
    series = np.concatenate([rng.normal(size=(40, 27)).cumsum(axis=1), np.zeros((1, 27)), np.repeat([[0.0] * 9 + [5.0] * 18], 2, axis=0)])
    for x, found in zip(series, cut_series(series.copy())):
        price = 3 * np.log(27) * np.mean(np.diff(x) ** 2) / 2
        ways = [cuts for k in range(4) for cuts in combinations(range(6, 22), k) if np.diff([0, *cuts, 27]).min() >= 6]
        cost = {cuts: sum(((part - part.mean()) ** 2).sum() for part in np.split(x, cuts)) + price * len(cuts) for cuts in ways}
        least = min(cost.values())
        assert tuple(found) == min((cuts for cuts in ways if cost[cuts] < least + 1e-9), key=lambda cuts: (len(cuts), cuts))
    assert cut_series(np.ones((2, 11))) == [[], []]


def test_a_lasting_shift_is_found_and_a_season_is_not(spark):
    rows = [(1, None, "FR", day, 10 if k < 20 else 200, "confirmed") for k, day in enumerate(MONTHS)]
    rows += [(2, "Nice", "FR", day, 100 if day.month in (7, 8) else 10, "confirmed") for day in MONTHS]
    rows += [(2, "Nice", "FR", None, 5000, "confirmed"), (2, "Nice", "FR", MONTHS[20], 5000, "pending"), (3, "Lyon", "FR", MONTHS[0], None, "confirmed")]
    booked = spark.createDataFrame(rows, BOOKED)
    found = [tuple(r) for r in demand_turning_points(booked, MONTHS[0], MONTHS[-1]).collect()]
    assert found == [(None, "FR", MONTHS[20], 10.0, 200.0)]
    assert demand_turning_points(booked.limit(0), MONTHS[0], MONTHS[-1]).count() == 0


def test_price_effect_equals_least_squares_with_a_column_per_level(spark):
    rng = np.random.default_rng(5)
    price, seen = {}, []
    for listing in range(12):
        for k in range(rng.integers(0, 9), 36):
            price[listing, k] = float(rng.integers(50, 90)) if rng.random() < 0.3 or (listing, k - 1) not in price else price[listing, k - 1]
            seen.append((listing, MONTHS[k], price[listing, k]))
    nights = {key: int(rng.integers(0, 20)) for key in price if rng.random() < 0.8}
    place = lambda listing: (None if listing < 8 else "Nice", "FR")
    booked = [(listing, *place(listing), MONTHS[k] + dt.timedelta(3), n, "confirmed") for (listing, k), n in nights.items()]
    offered = spark.createDataFrame([(i, *place(i)) for i in range(12)] * 2 + [(50, "Lyon", "FR"), (51, "Brest", "FR")],
                                    "listing_id long, city string, country string")
    prices = spark.createDataFrame(seen + [(50, MONTHS[0], 70.0), (None, MONTHS[0], 70.0), (51, MONTHS[0], 0.0)],
                                   "listing_id long, exported_on date, price double").selectExpr(
        "listing_id", "exported_on", "cast(price AS decimal(18,2)) AS price_per_night")
    found = {r["city"]: r for r in price_response(spark.createDataFrame(booked, BOOKED), offered, prices, MONTHS[0], MONTHS[-1]).collect()}
    assert set(found) == {None, "Nice", "Lyon"}
    for city, members in ((None, range(8)), ("Nice", range(8, 12))):
        keys = [key for key in price if key[0] in members]
        levels = np.array([[listing == own for own in members] + [k == month for month in range(36)] for listing, k in keys], float)
        x, y = np.log([price[key] for key in keys]), np.array([nights.get(key, 0) for key in keys], float)
        u = x - levels @ np.linalg.lstsq(levels, x)[0]
        v = y - levels @ np.linalg.lstsq(levels, y)[0]
        effect = u @ v / (u @ u)
        scores = [sum(u[i] * (v[i] - effect * u[i]) for i, key in enumerate(keys) if key[0] == own) for own in members]
        error = np.sqrt(np.square(scores).sum()) / (u @ u)
        assert tuple(found[city])[2:] == pytest.approx((len(members), len(keys), y.mean(), effect, error, effect / y.mean()), rel=1e-6)
    assert tuple(found["Lyon"])[2:] == (1, 36, 0.0, None, None, None)


def test_only_alike_hosts_are_linked(spark):
    # made-up hosts: 1 and 900 are one person, as are 2, 20 and 901; the others share a name or a day only
    hosts = [(i + 1000, f"Host {i * 7919 % 9973}", f"2020-01-{i % 28 + 1:02d}", "t" if i % 4 == 0 else "f", i % 90 + 5) for i in range(200)]
    hosts += [(1, "Marianne K.", "2019-05-01", "f", 81), (900, "Marinne K.", "2019-05-02", "f", 81), (3, "Marianne K.", "2021-05-01", "f", 81),
              (2, "Olaf B.", "2018-02-28", "t", 77), (20, "Olav B.", "2018-02-28", "t", 77), (901, "Olav B.", "2018-03-01", "t", 77),
              (4, "Olaf B.", "2018-02-28", "f", 12), (5, None, "2018-02-28", "f", 12), (6, None, None, None, None), (None, "Olaf B.", None, "t", 1),
              (1, "Marianne K.", "2019-05-01", "f", 81), (7, "", "2018-02-28", "f", 12)]
    listings = [(i, host[0], f"Town {i % 40}", "FR") for i, host in enumerate(hosts[:200])]
    listings += [(500, 1, "Nice", "FR"), (501, 900, "Nice", "FR"), (502, 2, "Lyon", "FR"), (503, 20, "Lyon", "FR"), (504, 901, "Lyon", "FR"), (505, 4, "Nice", "FR")]
    people = spark.createDataFrame(hosts, "host_id long, host_name string, host_since string, is_superhost string, response_rate int") \
        .selectExpr("*", "'2022-01-01 00:00:00' AS created_at")
    places = spark.createDataFrame(listings, "listing_id long, host_id long, city string, country string")
    found = [tuple(r) for r in linked_hosts(people, places).collect()]
    assert len(found) == len(dict(found)) == len({host[0] for host in hosts if host[0] is not None})
    assert {host: person for host, person in found if host != person} == {900: 1, 20: 2, 901: 2}
    assert linked_hosts(people.limit(0), places).count() == 0
    assert all(host == person for host, person in linked_hosts(people.where("host_id > 1000"), places.limit(0)).collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_filters_skip_files_and_no_row_is_lost(spark, scale):
    base, path = data_dir(scale), scratch_path(spark, "t-layout")
    files = jobs.overview_layout_job(spark, base, target=path).collect()
    stored, overview = spark.read.parquet(path), jobs.bookings_overview_job(spark, base)
    assert stored.schema.names == overview.schema.names
    assert stored.exceptAll(overview).isEmpty() and overview.exceptAll(stored).isEmpty()
    rows = sum(f["row_count"] for f in files)
    assert len(files) <= 64 and rows == overview.count() and max(f["row_count"] for f in files) <= max(rows / 10, 1)
    month = lambda day: day and (day.year, day.month)
    for column, name, part in (("booking_date", "date", month), ("city", "city", str), ("listing_id", "listing_id", int)):
        values = {part(r[0]) for r in stored.select(column).distinct().collect() if r[0] is not None}
        ranges = [(part(f[f"first_{name}"]), part(f[f"last_{name}"])) for f in files if f[f"first_{name}"] is not None]
        opened = sum(first <= value <= last for value in values for first, last in ranges)
        assert opened / len(values) / len(files) <= 0.6
