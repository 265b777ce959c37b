"""Closures, subtotals, periods, waits and undone confirmations on hand-made rows."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from staysight import jobs, streaming
from staysight.operators.closures import stays_during_closures
from staysight.operators.staging import stg_bookings
from staysight.operators.subtotals import revenue_subtotals
from staysight.operators.unusual import unusual_months
from staysight.plans.periods import booked_listings, store_daily_listings
from staysight.session import scratch_path
from staysight.sources.schemas import BOOKINGS_RAW, LANDING_RAW
from tests.compare import duck
from tests.conftest import data_dir

DAY = dt.date.fromisoformat


def test_closed_nights_count_once(spark):
    stays = [(1, 7, DAY("2024-01-30"), 5, "confirmed"), (2, 7, DAY("2024-01-30"), 5, "pending"), (3, 8, DAY("2024-12-31"), 2, "confirmed"),
             (4, 9, DAY("2024-03-01"), 1, "confirmed"), (5, None, DAY("2024-03-01"), 1, "confirmed"), (6, 7, None, 1, "confirmed"),
             (7, 7, DAY("2024-02-01"), 0, "confirmed"), (8, 10, DAY("2023-12-30"), 70, "confirmed")]
    closures = [(7, DAY("2024-02-01"), DAY("2024-02-02")), (7, DAY("2024-02-02"), DAY("2024-02-02")), (7, DAY("2024-02-02"), DAY("2024-02-02")),
                (8, DAY("2025-01-01"), None), (8, DAY("2020-01-01"), DAY("2024-12-30")), (9, DAY("2024-03-02"), DAY("2024-02-01")),
                (None, DAY("2024-03-01"), None), (9, None, None), (10, DAY("0001-01-01"), DAY("9999-12-31"))]
    bookings = spark.createDataFrame(stays, "booking_id long, listing_id long, booking_date date, nights_booked int, booking_status string")
    closed = spark.createDataFrame(closures, "listing_id long, first_day date, last_day date")
    found = {r["booking_id"]: (r["closed_nights"], str(r["first_closed_night"])) for r in stays_during_closures(bookings, closed).collect()}
    assert found == {1: (2, "2024-02-01"), 3: (1, "2025-01-01"), 8: (70, "2023-12-30")}
    assert stays_during_closures(bookings.limit(0), closed).count() == stays_during_closures(bookings, closed.limit(0)).count() == 0


def enriched(spark, rows):
    """Rows (booking_id, listing_id, booking_date, amount, status, country, city, room_type)."""
    return spark.createDataFrame([(*row, None, None) for row in rows],
                                 "booking_id long, listing_id long, booking_date date, booking_amount decimal(18,2), booking_status string, "
                                 "country string, city string, room_type string, cleaning_fee decimal(18,2), service_fee decimal(18,2)")


def test_subtotals_tell_null_groups_from_totals(spark):
    rows = enriched(spark, [
        (1, 7, DAY("2024-01-05"), D(100), "confirmed", "FR", "Nice", "a"), (None, 7, DAY("2024-01-09"), D(50), "confirmed", "FR", "Nice", "a"),
        (3, 7, DAY("2024-03-01"), D(50), "confirmed", "FR", None, "a"), (4, 8, None, D(0), "confirmed", None, None, None),
        (5, 9, DAY("2024-01-05"), D(999), "pending", "FR", "Nice", "a")])
    found = {tuple(r)[:5]: tuple(r)[5:] for r in revenue_subtotals(rows).collect()}
    january = DAY("2024-01-01")
    assert found[0, None, None, None, None] == (3, 2, D(200), None)
    assert found[1, "FR", None, None, None] == (2, 1, D(200), 1.0) and found[1, None, None, None, None] == (1, 1, D(0), 0.0)
    assert found[2, "FR", "Nice", None, None] == (1, 1, D(150), 0.75) and found[2, "FR", None, None, None] == (1, 1, D(50), 0.25)
    assert found[4, "FR", "Nice", "a", january] == (1, 1, D(150), 1.0) and found[4, None, None, None, None] == (1, 1, D(0), None)
    assert len(found) == 12 and revenue_subtotals(rows.limit(0)).count() == 0


def test_periods_are_answered_from_the_summaries(spark):
    rows = enriched(spark, [(i, i % 40, DAY("2024-01-01") + dt.timedelta(i % 90), D(1), "confirmed", "FR", "Nice", "a") for i in range(400)])
    path = scratch_path(spark, "t-periods")
    store_daily_listings(rows, path)
    year, one_day = (DAY("2024-01-01"), DAY("2024-12-31")), (DAY("2024-01-03"), DAY("2024-01-03"))
    found = {r["first_day"]: (r["last_day"], r["bookings"], r["approx_listings"])
             for r in booked_listings(spark.read.parquet(path), [year, one_day, year, (DAY("2025-01-01"), DAY("2024-01-01"))]).collect()}
    assert found == {year[0]: (year[1], 400, 40), one_day[0]: (one_day[1], 5, 4)}
    assert booked_listings(spark.read.parquet(path), []).count() == 0


def test_listing_estimates_are_close(spark):
    base = data_dir("sf0.01")
    con = duck(base)
    exact = {(str(first), str(last), city, country): n for first, last, city, country, n in con.execute("""
        WITH p AS (SELECT make_date(y, 1, 1) AS first, make_date(y, 12, 31) AS last FROM range(2019, 2026) t(y)
                   UNION ALL SELECT DATE '2019-01-01', DATE '2025-12-31')
        SELECT first, last, city, country, count(DISTINCT b.listing_id)
        FROM bookings b JOIN listings l USING (listing_id) JOIN hosts h USING (host_id)
        JOIN p ON CAST(b.booking_date AS DATE) BETWEEN first AND last
        WHERE booking_status = 'confirmed' GROUP BY ALL""").fetchall()}
    found = {(str(r["first_day"]), str(r["last_day"]), r["city"], r["country"]): r["approx_listings"]
             for r in jobs.booked_listings_any_period_job(spark, base).collect()}
    assert set(found) == set(exact)
    off = [abs(found[key] - n) / n for key, n in exact.items() if n >= 100]
    assert all(abs(found[key] - n) <= 3 for key, n in exact.items() if n < 100)
    assert not off or max(off) < 0.15 and sum(x < 0.05 for x in off) >= 0.95 * len(off)


def test_a_month_without_guests_stands_out(spark):
    months = [dt.date(year, month, 1) for year in (2021, 2022, 2023) for month in range(1, 13)]
    nights = {m: 100 + 30 * (m.month % 3) + (m.year * 7 + m.month * 5) % 11 for m in months}
    rows = [(m, n, city) for m, n in nights.items() for city in ("Nice", None) if (m, city) != (dt.date(2022, 5, 1), "Nice")]
    e = spark.createDataFrame([(*row, "FR", "confirmed") for row in rows],
                              "booking_date date, nights_booked int, city string, country string, booking_status string")
    found = unusual_months(e, months[0], months[-1], 6.0).collect()
    lowest = min((r for r in found if r["score"] is not None), key=lambda r: r["score"])
    assert len(found) == 72 and (lowest["city"], lowest["month"], lowest["nights"], lowest["unusual"]) == ("Nice", dt.date(2022, 5, 1), 0, True)
    assert all(r["unusual"] == (r["score"] is not None and abs(r["score"]) > 6) for r in found)
    assert unusual_months(e.limit(0), months[0], months[-1], 6.0).count() == 0


T0 = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def landed(rows):
    """Made-up landed lines from (booking_id, status, days after the first landing)."""
    return [(f"f{day:03}", k, T0 + dt.timedelta(days=day), str(booking), "10", "2024-04-01", "1", "100.00", "1", "", status, "2024-04-01 00:00:00")
            for k, (booking, status, day) in enumerate(rows)]


@pytest.mark.parametrize("files", [1, 4])
def test_waits_and_undone_confirmations(spark, files):
    stored = [(booking, 10, "2024-04-01", 1, D(7), None, None, status, "2024-04-01 00:00:00")
              for booking, status in ((1, "pending"), (2, "pending"), (3, "confirmed"), (4, "cancelled"), (5, "pending"))]
    bookings = stg_bookings(spark.createDataFrame(stored, BOOKINGS_RAW))
    lines = landed([(9, "confirmed", 0), (2, "confirmed", 3), (2, "pending", 4), (2, "pending", 9), (2, "cancelled", 11), (3, "pending", 5),
                    (3, "cancelled", 6), (3, "cancelled", 7), (4, "cancelled", 1), (5, "", 7), (6, "pending", 13), (6, "confirmed", 14),
                    (6, "confirmed", 15), (6, "cancelled", 16), (6, "confirmed", 17), (6, "cancelled", 18), (7, "no_show", 20)])
    root = scratch_path(spark, "t-versions")
    for part in reversed(range(files)):  # later lines arrive first
        spark.createDataFrame(lines[part::files], LANDING_RAW).coalesce(1).write.mode("append").parquet(f"{root}/feed")
        streaming.landed_versions_stream(spark, f"{root}/feed", f"{root}/versions", f"{root}/checkpoint", 1).awaitTermination()
    kept = streaming.read_versions(spark, f"{root}/versions")
    assert kept.count() == len(lines)
    days = lambda column: F.date_diff(column, F.lit(T0.date()))
    waits = streaming.expired_waits(bookings, kept, 7).select("booking_id", days("pending_since"), days("expired_at"))
    assert sorted(map(tuple, waits.collect())) == [(1, 0, 7), (2, 4, 11), (5, 0, 7)]
    undone = streaming.cancelled_confirmations(bookings, kept).select("booking_id", days("cancelled_at"), days("confirmed_at"), "lost_revenue")
    assert sorted(map(tuple, undone.collect())) == [(2, 11, 3, D(101)), (3, 6, None, D(7)), (6, 16, 14, D(101)), (6, 18, 17, D(101))]
    nothing = kept.limit(0)
    assert streaming.expired_waits(bookings, nothing, 7).count() == streaming.cancelled_confirmations(bookings, nothing).count() == 0
