"""Approximate distinct counts and quantiles against exact brute-force values."""

import math

import pytest
from pyspark.sql import functions as F

from staysight import jobs
from staysight.operators.joins import confirmed_bookings, int_bookings_enriched
from staysight.operators.insights import approx_listing_counts, price_quantiles_by_city
from staysight.sources.tables import read_bookings, read_hosts, read_listings
from tests.conftest import data_dir


def enriched(spark, scale):
    base = data_dir(scale)
    return int_bookings_enriched(read_bookings(spark, base), read_listings(spark, base),
                                 read_hosts(spark, base))


def within(est, exact):
    if exact < 100:
        return abs(est - exact) <= 3, True
    rel = abs(est - exact) / exact
    return rel <= 0.05, rel <= 0.15


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approx_listing_counts_error(spark, scale):
    e = enriched(spark, scale)
    keys = ["city", "country", "booking_month"]
    exact = (e.groupBy("city", "country", F.trunc("booking_date", "month").alias("booking_month"))
             .agg(F.count("booking_id").alias("x_bookings"),
                  F.count_distinct("listing_id").alias("x_listings"),
                  F.count_distinct("booking_id").alias("x_ids")))
    approx = approx_listing_counts(e)
    cond = [approx[k].eqNullSafe(exact[k]) for k in keys]
    got = approx.join(exact, cond, "full_outer")
    rows = got.collect()
    assert all(r.bookings == r.x_bookings for r in rows)
    for est, ex in (("approx_listings", "x_listings"), ("approx_booking_ids", "x_ids")):
        checks = [within(r[est], r[ex]) for r in rows]
        assert all(hard for _, hard in checks)
        assert sum(soft for soft, _ in checks) >= 0.95 * len(checks)


def nearest_rank(values, p):
    return values[max(1, math.ceil(p * len(values))) - 1]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_price_quantiles_error(spark, scale):
    e = enriched(spark, scale)
    groups = {}
    for r in (confirmed_bookings(e).filter(F.col("price_per_night").isNotNull())
              .select("city", "country", "room_type", "price_per_night").collect()):
        groups.setdefault((r.city, r.country, r.room_type), []).append(r.price_per_night)
    out = price_quantiles_by_city(e).collect()
    assert len(out) == len(groups)
    for r in out:
        vals = sorted(groups[(r.city, r.country, r.room_type)])
        assert r.bookings == len(vals)
        assert r.p25 <= r.p50 <= r.p75
        for p, est in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            if len(vals) < 100:
                assert est == nearest_rank(vals, p)
            else:
                assert est in vals
                rank = sum(v <= est for v in vals) / len(vals)
                assert abs(rank - p) <= 0.01 or nearest_rank(vals, p) == est


def test_registered_jobs_read_whole_tables(spark):
    base = data_dir("sf0.01")
    assert jobs.approx_listing_counts_job(spark, base).agg(F.sum("bookings")).first()[0] == \
        enriched(spark, "sf0.01").filter(F.col("booking_id").isNotNull()).count()
