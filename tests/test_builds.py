"""Full build, daily refresh and dashboard refresh."""

import os

import pytest
from pyspark.errors import PySparkException

from staysight.plans.build import dashboard_panels_long, dashboard_refresh, daily_refresh, full_build
from staysight.session import scratch_path
from staysight.sources.tables import read_bookings, read_hosts, read_landing, read_listings
from tests.conftest import data_dir
from tests.fixtures import HOSTS, raw_tables


def inputs(spark, scale="odd"):
    base = data_dir(scale)
    return (read_hosts(spark, base), read_listings(spark, base), read_bookings(spark, base),
            read_landing(spark, base))


def test_daily_refresh_is_repeatable(spark):
    h, l, b, landing = inputs(spark)
    target = scratch_path(spark, "t-daily")
    first = sorted(map(tuple, daily_refresh(spark, h, l, b, landing, target, "2025-06-15")
                       .collect()))
    snapshot = sorted(map(tuple, spark.read.parquet(f"{target}/monthly_trends")
                          .drop("updated_at").collect()), key=str)
    second = sorted(map(tuple, daily_refresh(spark, h, l, b, landing, target, "2025-06-15")
                        .collect()))
    assert first == second
    assert len(first) == 10
    again = sorted(map(tuple, spark.read.parquet(f"{target}/monthly_trends")
                       .drop("updated_at").collect()), key=str)
    assert again == snapshot
    assert spark.read.parquet(f"{target}/quality_report").count() == 21


def test_daily_refresh_later_day_equals_fresh_run(spark):
    h, l, b, landing = inputs(spark)
    rolled, fresh = scratch_path(spark, "t-roll"), scratch_path(spark, "t-fresh")
    daily_refresh(spark, h, l, b, landing, rolled, "2025-06-10")
    daily_refresh(spark, h, l, b, landing, rolled, "2025-07-10")
    daily_refresh(spark, h, l, b, landing, fresh, "2025-07-10")
    cols = lambda p: sorted(map(tuple, spark.read.parquet(f"{p}/monthly_trends")
                                .drop("updated_at").collect()), key=str)
    assert cols(rolled) == cols(fresh)


def test_full_build_fails_without_output_on_bad_date(spark):
    bad = [HOSTS[0][:5] + ("2015-03-01 25:00:00",)] + HOSTS[1:]
    h, l, b = raw_tables(spark, hosts=bad)
    target = scratch_path(spark, "t-bad-build")
    with pytest.raises(PySparkException):
        full_build(spark, h, l, b, target)
    assert not os.path.exists(target.replace("file:", ""))


def test_full_build_and_dashboard(spark):
    h, l, b = raw_tables(spark)
    target = scratch_path(spark, "t-build")
    counts = {r.table_name: r.row_count for r in full_build(spark, h, l, b, target).collect()}
    assert counts["monthly_trends"] == 6 and counts["bookings_overview"] == 7
    panels = dashboard_refresh(spark, target, "2024", "all")
    assert set(panels) == {"kpis", "revenue_trend", "bookings_by_room_type",
                           "revenue_by_price_tier", "top_cities", "host_leaderboard",
                           "top_hosts", "money_labels"}
    assert panels["kpis"].first().total_bookings == 3
    long = dashboard_panels_long(panels)
    assert long.filter("panel = 'revenue_by_price_tier'").count() == 4


def test_daily_refresh_earlier_day_rebuilds(spark):
    h, l, b, landing = inputs(spark)
    back, fresh = scratch_path(spark, "t-back"), scratch_path(spark, "t-back-fresh")
    daily_refresh(spark, h, l, b, landing, back, "2025-07-10")
    daily_refresh(spark, h, l, b, landing, back, "2025-06-05")
    daily_refresh(spark, h, l, b, landing, fresh, "2025-06-05")
    table = lambda p, t: sorted(map(tuple, spark.read.parquet(f"{p}/{t}")
                                    .drop("updated_at").collect()), key=str)
    assert table(back, "monthly_trends") == table(fresh, "monthly_trends")
    assert table(back, "bookings_current") == table(fresh, "bookings_current")
