"""Hand-computed results of the reporting tables and dashboard panels."""

from decimal import Decimal as D

import pytest

from staysight.operators import dashboard, marts
from staysight.operators.joins import int_bookings_enriched
from tests.fixtures import raw_tables


@pytest.fixture(scope="module")
def enriched(spark):
    hosts, listings, bookings = raw_tables(spark)
    return int_bookings_enriched(bookings, listings, hosts).cache()


def by(rows, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in rows}


def test_enriched_drops_orphans(enriched):
    ids = sorted(r.booking_id for r in enriched.collect())
    assert ids == [100, 101, 102, 103, 104, 107, 108]


def test_booking_summary_strict_revenue(enriched):
    lyon = by(marts.booking_summary(enriched).collect(), "city")["Lyon"]
    assert lyon.total_bookings == 5
    assert lyon.total_revenue == D("630.00")
    assert lyon.avg_booking_amount == pytest.approx(146.0)
    assert lyon.avg_nights == pytest.approx(2.6)


def test_city_performance_null_safe_revenue(enriched):
    lyon = by(marts.city_performance(enriched).collect(), "city")["Lyon"]
    assert lyon.total_revenue == D("785.00")
    assert lyon.avg_price_per_night == pytest.approx(50.0)


def test_superhost_tables(enriched):
    perf = by(marts.superhost_performance(enriched).collect(), "is_superhost")
    conv = by(marts.superhost_conversion(enriched).collect(), "is_superhost")
    assert perf[True].total_bookings == 4 and perf[True].total_revenue == D("530.00")
    assert conv[True].total_revenue == D("685.00")
    assert perf[False].total_bookings == 1 and perf[False].total_revenue == D("100.00")
    assert perf[False].avg_response_rate == 0.0


def test_revenue_by_host_merges_namesakes(enriched):
    rows = marts.revenue_by_host(enriched).collect()
    ann = by(rows, "host_name")["Ann"]
    assert len([r for r in rows if r.host_name == "Ann"]) == 1
    assert (ann.total_bookings, ann.total_listings, ann.total_nights_booked) == (6, 2, 18)
    assert ann.confirmed_revenue == D("530.00")
    assert ann.cancellation_rate_pct == 16.7
    assert ann.avg_booking_value == 254.0
    assert ann.avg_response_rate == 86.7
    assert rows[0].confirmed_revenue >= rows[-1].confirmed_revenue


def test_bookings_overview_rules(enriched):
    rows = by(marts.bookings_overview(enriched).collect(), "booking_id")
    assert rows[101].total_revenue is None
    assert rows[102].revenue_per_night is None and rows[102].price_tier == "Luxury"
    assert rows[103].revenue_per_night == D("110.01")
    assert rows[100].booking_month_name == "Jan" and rows[100].booking_day_of_week == "Fri"
    assert (rows[103].is_confirmed, rows[103].is_cancelled, rows[103].is_pending) == (0, 1, 0)
    assert rows[100].price_tier == "Mid-range"


def test_seasonal_occupancy_forecast(enriched):
    winter = sorted((r for r in marts.seasonal_occupancy(enriched).collect()
                     if r.season == "Winter"), key=lambda r: r.booking_month)
    assert [r.total_nights_booked for r in winter] == [1, 7, 5, 0]
    assert [r.forecasted_occupancy for r in winter] == pytest.approx([1, 4, 13 / 3, 4])


def test_monthly_trends(enriched):
    rows = marts.monthly_trends(enriched).collect()
    assert len(rows) == 6
    jan = [r for r in rows if r.year_month == "2024-01"]
    assert len(jan) == 1 and jan[0].total_bookings == 2 and jan[0].total_revenue == D("115.00")
    assert jan[0].avg_revenue_per_night == 23.0
    assert jan[0].superhost_booking_pct == 100.0


def test_dashboard_panels(enriched):
    monthly = marts.monthly_trends(enriched)
    sliced = dashboard.dashboard_slice(monthly, "2024", "all")
    kpi = dashboard.dashboard_kpis(sliced).first()
    assert (kpi.confirmed_revenue, kpi.total_bookings, kpi.nights_booked,
            kpi.superhost_share_pct) == (D("215.00"), 3, 5, 67)
    trend = [(r.year_month, r.confirmed_revenue, r.cancelled_value)
             for r in dashboard.revenue_trend(sliced).collect()]
    assert trend == [("2024-01", 115, 0), ("2024-02", 100, 0), ("2024-04", 0, 800)]
    overview = marts.bookings_overview(enriched)
    rooms = {r.room_type: r.bookings for r in dashboard.bookings_by_room_type(overview).collect()}
    assert rooms == {"Private room": 6, "Entire home/apt": 1}
    tiers = [(r.tier_order, r.price_tier, r.total_revenue)
             for r in dashboard.revenue_by_price_tier(overview).collect()]
    assert tiers == [(1, "Budget", 0), (2, "Mid-range", 530), (3, "Premium", 0),
                     (4, "Luxury", 840)]


def test_empty_slice_gives_zero_kpis(enriched):
    sliced = dashboard.dashboard_slice(marts.monthly_trends(enriched), "1999", "all")
    kpi = dashboard.dashboard_kpis(sliced).first()
    assert (kpi.confirmed_revenue, kpi.total_bookings, kpi.nights_booked,
            kpi.superhost_share_pct) == (D("0.00"), 0, 0, 0)
    assert dashboard.revenue_trend(sliced).count() == 0
    assert dashboard.top_cities(sliced).count() == 0


def test_host_panels(enriched):
    by_host = marts.revenue_by_host(enriched, ordered=False)
    board = by(dashboard.host_leaderboard(by_host).collect(), "host_name")
    assert board["Ann"].revenue_bar_pct == 100 and board["Ann"].cancellation_alert
    assert board["Ann"].host_label == "Superhost" and board["Bo"].host_label == "Regular"
    assert board["Bo"].revenue_bar_pct == 19
    top = dashboard.top_hosts(by_host, 1).collect()
    assert [(r.rank, r.host_name) for r in top] == [(1, "Ann")]
    labels = by(dashboard.money_labels(by_host).collect(), "host_name")
    assert (labels["Ann"].amount_label, labels["Ann"].short_label) == ("$530", "$530")


def test_dashboard_slice_filters(spark):
    from tests.fixtures import BOOKINGS
    # an undated booking and one with no status, both made up for the test
    extra = [(120, 10, None, 2, D("10"), D("1"), D("1"), "confirmed", None),
             (121, 10, "2024-01-09", 1, D("10"), D("1"), D("1"), None, None)]
    hosts, listings, bookings = raw_tables(spark, bookings=BOOKINGS + extra)
    monthly = marts.monthly_trends(int_bookings_enriched(bookings, listings, hosts))
    everything = dashboard.dashboard_slice(monthly, "all", "all").collect()
    assert any(r.year_month is None for r in everything)
    assert any(r.booking_status is None for r in everything)
    confirmed = dashboard.dashboard_slice(monthly, "all", "confirmed").collect()
    assert confirmed and all(r.booking_status == "confirmed" for r in confirmed)
    assert any(r.year_month is None for r in confirmed)
    y2024 = dashboard.dashboard_slice(monthly, "2024", "all").collect()
    assert y2024 and all(r.year_month.startswith("2024") for r in y2024)
    prefix = dashboard.dashboard_slice(monthly, "202", "all").collect()
    assert {r.year_month[:4] for r in prefix} == {"2023", "2024"}
    trend = dashboard.revenue_trend(dashboard.dashboard_slice(monthly, "all", "all")).collect()
    assert trend[-1].year_month is None
