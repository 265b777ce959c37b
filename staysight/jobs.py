"""Runnable jobs: each reads the raw tables under ``base_dir`` and returns a DataFrame.

Every function here has the signature ``(spark, base_dir) -> DataFrame``.  The
raw tables are ``hosts``, ``listings``, ``bookings`` and ``booking_landing``,
one Parquet dataset each under ``base_dir``.  Jobs that store tables write
them to a fresh folder in the shared work area (``spark.checkpoint.dir``) and
return the stored rows read back.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staysight import streaming
from staysight.functions.calendar import calendar_columns, season
from staysight.functions.revenue import revenue_null_safe, revenue_per_night, revenue_strict
from staysight.functions.rules import price_tier, status_flag
from staysight.operators import dashboard, insights, marts, prices, quality, reconciliation
from staysight.operators.closures import stays_during_closures
from staysight.operators.forecast import demand_forecast
from staysight.operators.host_links import linked_hosts
from staysight.operators.joins import (confirmed_bookings, int_bookings_enriched,
                                       int_listings_hosts)
from staysight.operators.landing import (LANDING_KEY, booking_landing_ingest, booking_upsert,
                                         landing_quarantine, validate_landing)
from staysight.operators.price_response import price_response
from staysight.operators.staging import stg_bookings, stg_hosts, stg_listings
from staysight.operators.subtotals import revenue_subtotals
from staysight.operators.turning_points import demand_turning_points
from staysight.operators.unusual import unusual_months
from staysight.plans.build import (dashboard_panels_long, dashboard_refresh, daily_refresh,
                                   full_build, quality_relations)
from staysight.plans.checked import checked_build
from staysight.plans.history import add_landed, read_history, start_history
from staysight.plans import incremental
from staysight.plans.incremental import read_monthly
from staysight.plans.lake import lake_report, load_lake
from staysight.plans.layout import FILTERED, store_along_curve, stored_ranges
from staysight.plans.periods import booked_listings, store_daily_listings
from staysight.plans.scheduled import scheduled_refresh
from staysight.plans.storage import (clustered_write, materialize_table, read_table, remove_own,
                                     stage, table_exists)
from staysight.session import scratch_path
from staysight.sources.schemas import BOOKING_FIELDS
from staysight.sources.tables import (read_bookings, read_hosts, read_landing, read_listings,
                                      read_raw, table_path)


def _enriched(spark: SparkSession, base_dir: str, **kw) -> DataFrame:
    return int_bookings_enriched(read_bookings(spark, base_dir), read_listings(spark, base_dir),
                                 read_hosts(spark, base_dir), **kw)


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(spark, name)
    materialize_table(df, path)
    return read_table(spark, path)


# -- staging and joins -----------------------------------------------------------------------

def stg_hosts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hosts typed and tidied, every row kept."""
    return stg_hosts(read_hosts(spark, base_dir))


def stg_listings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings typed, missing capacity 0, every row kept."""
    return stg_listings(read_listings(spark, base_dir))


def stg_bookings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bookings typed, every row kept."""
    return stg_bookings(read_bookings(spark, base_dir))


def int_listings_hosts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings joined to their hosts."""
    return int_listings_hosts(read_listings(spark, base_dir), read_hosts(spark, base_dir))


def int_bookings_enriched_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """E: bookings enriched with listing and host attributes."""
    return _enriched(spark, base_dir)


def confirmed_bookings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """C: the confirmed subset of E."""
    return confirmed_bookings(_enriched(spark, base_dir))


# -- reporting tables (each stored, then read back) --------------------------------------------

def bookings_overview_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide per-booking table (calendar parts, revenue, flags, price tier), stored and read back."""
    return _stored(spark, marts.bookings_overview(_enriched(spark, base_dir)), "bookings_overview")


def booking_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confirmed bookings per city and country with strict revenue and means, stored."""
    return _stored(spark, marts.booking_summary(_enriched(spark, base_dir)), "booking_summary")


def city_performance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confirmed bookings per city and country with mean list price and null-safe revenue, stored."""
    return _stored(spark, marts.city_performance(_enriched(spark, base_dir)), "city_performance")


def superhost_performance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confirmed bookings per superhost flag with strict revenue and mean response rate, stored."""
    return _stored(spark, marts.superhost_performance(_enriched(spark, base_dir)),
                   "superhost_performance")


def superhost_conversion_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confirmed bookings per superhost flag with null-safe revenue and means, stored."""
    return _stored(spark, marts.superhost_conversion(_enriched(spark, base_dir)),
                   "superhost_conversion")


def revenue_by_host_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per host name, flag, city and country: volumes, confirmed revenue, cancellation rate; stored by revenue."""
    return _stored(spark, marts.revenue_by_host(_enriched(spark, base_dir)), "revenue_by_host")


def seasonal_pricing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean list price and amount per city, country, month and season, stored by month."""
    return _stored(spark, marts.seasonal_pricing(_enriched(spark, base_dir)), "seasonal_pricing")


def seasonal_occupancy_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confirmed nights per city, country and month with a trailing 3-row forecast, stored."""
    return _stored(spark, marts.seasonal_occupancy(_enriched(spark, base_dir)),
                   "seasonal_occupancy")


def monthly_trends_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly trends built in full, stored by booking year and month, read back."""
    path = scratch_path(spark, "monthly_trends")
    clustered_write(marts.monthly_trends(_enriched(spark, base_dir)), path)
    return read_monthly(spark, path)


# -- column rules over E ----------------------------------------------------------------------

def revenue_strict_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strict revenue per enriched booking (NULL when a part is missing)."""
    return _enriched(spark, base_dir).select("booking_id", revenue_strict().alias("total_revenue"))


def revenue_null_safe_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null-safe revenue per enriched booking (missing parts count as 0)."""
    return _enriched(spark, base_dir).select("booking_id",
                                             revenue_null_safe().alias("total_revenue"))


def revenue_per_night_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strict revenue per night per enriched booking, rounded half up to cents."""
    return _enriched(spark, base_dir).select("booking_id",
                                             revenue_per_night().alias("revenue_per_night"))


def calendar_parts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar columns of each enriched booking's date."""
    return _enriched(spark, base_dir).select("booking_id", "booking_date", *calendar_columns())


def status_flags_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three 0/1 status indicators per enriched booking."""
    return _enriched(spark, base_dir).select(
        "booking_id", "booking_status", status_flag("confirmed").alias("is_confirmed"),
        status_flag("cancelled").alias("is_cancelled"), status_flag("pending").alias("is_pending"))


def price_tier_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price tier of each enriched booking's listing."""
    return _enriched(spark, base_dir).select("booking_id", "price_per_night",
                                             price_tier().alias("price_tier"))


def season_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Meteorological season of each enriched booking's month."""
    return _enriched(spark, base_dir).select("booking_id", "booking_date",
                                             season().alias("season"))


def surrogate_key_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly row key with the number of monthly rows sharing it.

    Country is not part of the key, so same-named cities of two countries share
    one; ``key_rows`` makes such collisions visible.
    """
    monthly = marts.monthly_trends(_enriched(spark, base_dir)).select(
        "year_month", "city", "country", "room_type", "booking_status",
        F.col("month_city_roomtype_status_sk").alias("sk"))
    return monthly.withColumn("key_rows", F.count(F.lit(1)).over(Window.partitionBy("sk")))


# -- dashboard --------------------------------------------------------------------------------

def _monthly(spark: SparkSession, base_dir: str, year: str = "all") -> DataFrame:
    """Monthly trends; with a four-digit year other bookings are dropped before the joins."""
    enriched = _enriched(spark, base_dir)
    if re.fullmatch(r"\d{4}", year):
        enriched = enriched.where(F.year("booking_date") == int(year))
    return marts.monthly_trends(enriched)


def _by_host(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.revenue_by_host(_enriched(spark, base_dir), ordered=False)


def _overview(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.bookings_overview(_enriched(spark, base_dir))


def dashboard_slice_job(spark: SparkSession, base_dir: str, year: str = "2024",
                        status: str = "all") -> DataFrame:
    """Monthly trends rows of one year prefix and status ('all' disables a filter)."""
    return dashboard.dashboard_slice(_monthly(spark, base_dir, year), year, status)


def dashboard_kpis_job(spark: SparkSession, base_dir: str, year: str = "2024",
                       status: str = "all") -> DataFrame:
    """Headline revenue, bookings, nights and superhost share over the slice."""
    return dashboard.dashboard_kpis(dashboard_slice_job(spark, base_dir, year, status))


def revenue_trend_job(spark: SparkSession, base_dir: str, year: str = "2024",
                      status: str = "all",
                      cancel_value: float = dashboard.DEFAULT_CANCEL_VALUE) -> DataFrame:
    """Per month of the slice: confirmed revenue and estimated cancelled value."""
    return dashboard.revenue_trend(dashboard_slice_job(spark, base_dir, year, status), cancel_value)


def top_cities_job(spark: SparkSession, base_dir: str, year: str = "2024", status: str = "all",
                   k: int = 6) -> DataFrame:
    """The k cities with the most confirmed bookings in the slice."""
    return dashboard.top_cities(dashboard_slice_job(spark, base_dir, year, status), k)


def bookings_by_room_type_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Booking rows per room type, all statuses."""
    return dashboard.bookings_by_room_type(_overview(spark, base_dir))


def revenue_by_price_tier_job(spark: SparkSession, base_dir: str, status: str | None = None) -> DataFrame:
    """Revenue of the four price tiers in fixed order."""
    return dashboard.revenue_by_price_tier(_overview(spark, base_dir), status)


def host_leaderboard_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host rows with revenue bar, cancellation alert and superhost label."""
    # stored first, because the table is read twice: for its rows and for the top revenue
    return dashboard.host_leaderboard(_stored(spark, _by_host(spark, base_dir), "revenue_by_host"))


def top_hosts_job(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k host rows with the highest confirmed revenue."""
    return dashboard.top_hosts(_by_host(spark, base_dir), k)


def money_labels_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full and short dollar labels of each host row's confirmed revenue."""
    return dashboard.money_labels(_by_host(spark, base_dir))


# -- further reports --------------------------------------------------------------------------

def _listings_hosts(spark: SparkSession, base_dir: str) -> DataFrame:
    return int_listings_hosts(read_listings(spark, base_dir), read_hosts(spark, base_dir))


def occupancy_rate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confirmed nights over available listing nights per city, country and month."""
    return insights.occupancy_rate(_enriched(spark, base_dir), _listings_hosts(spark, base_dir))


def monthly_growth_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-on-month change of confirmed revenue and bookings."""
    return insights.monthly_growth(_monthly(spark, base_dir))


def kpi_year_over_year_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly confirmed revenue, bookings and nights with change on the prior year."""
    return insights.kpi_year_over_year(_monthly(spark, base_dir))


def bookings_per_host_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confirmed bookings per distinct host, superhosts against regular hosts."""
    return insights.bookings_per_host(_enriched(spark, base_dir),
                                      _listings_hosts(spark, base_dir))


def revenue_by_host_id_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host performance at the true host grain (host id)."""
    return insights.revenue_by_host_id(_enriched(spark, base_dir, with_host_id=True))


def approx_listing_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketched distinct listings and booking ids per city, country and month."""
    return insights.approx_listing_counts(_enriched(spark, base_dir))


def price_quantiles_by_city_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketched quartiles of list price paid per city, country and room type."""
    return insights.price_quantiles_by_city(_enriched(spark, base_dir))


def late_arrival_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many days after the booking date records arrive, per booking month."""
    return insights.late_arrival_report(stg_bookings(read_bookings(spark, base_dir)))


def cancellation_lead_time_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from booking date to landed cancellation, per booking month and city."""
    return insights.cancellation_lead_time(booking_landing_ingest(read_landing(spark, base_dir)),
                                           read_listings(spark, base_dir))


def listing_price_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every list price of a listing with the days it held."""
    return prices.listing_price_history(read_raw(spark, base_dir, "listing_prices"))


def price_mix_split_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly change of a city's mean list price, split into new prices and other listings booked."""
    return prices.price_mix_split(_enriched(spark, base_dir), read_raw(spark, base_dir, "listing_prices"))


def revenue_per_available_night_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occupancy and revenue per city and month over the nights on which listings were open."""
    return prices.revenue_per_available_night(_enriched(spark, base_dir), _listings_hosts(spark, base_dir),
                                              read_raw(spark, base_dir, "listing_closures"))


def stays_during_closures_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confirmed stays with nights on which their listing was closed."""
    current = booking_upsert(stg_bookings(read_bookings(spark, base_dir)), booking_landing_ingest(read_landing(spark, base_dir)))
    return stays_during_closures(current, read_raw(spark, base_dir, "listing_closures"))


def revenue_subtotals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confirmed revenue by country, city, room type and month, with totals at every level."""
    return revenue_subtotals(_enriched(spark, base_dir))


def _month(text: str) -> dt.date:
    return dt.date.fromisoformat(f"{text}-01")


def unusual_months_job(spark: SparkSession, base_dir: str, first_month: str = "2019-01", last_month: str = "2025-06",
                       limit: float = 6.0) -> DataFrame:
    """Months in which a city's booked nights were far from its trend and season."""
    return unusual_months(_enriched(spark, base_dir), _month(first_month), _month(last_month), limit)


def demand_turning_points_job(spark: SparkSession, base_dir: str, first_month: str = "2019-01", last_month: str = "2025-06") -> DataFrame:
    """Months in which a city's level of booked nights shifted for good, with the levels around them."""
    return demand_turning_points(_enriched(spark, base_dir), _month(first_month), _month(last_month))


def price_response_job(spark: SparkSession, base_dir: str, first_month: str = "2019-01", last_month: str = "2025-06") -> DataFrame:
    """How a listing's booked nights react to changes of its own price, per city."""
    return price_response(_enriched(spark, base_dir), _listings_hosts(spark, base_dir), read_raw(spark, base_dir, "listing_prices"),
                          _month(first_month), _month(last_month))


def linked_hosts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every host id with the least id of the same host."""
    return linked_hosts(read_hosts(spark, base_dir), read_listings(spark, base_dir))


# Each calendar year of the bookings, and all of them.
PERIODS = [(dt.date(year, 1, 1), dt.date(year, 12, 31)) for year in range(2019, 2026)] + [(dt.date(2019, 1, 1), dt.date(2025, 12, 31))]


def booked_listings_any_period_job(spark: SparkSession, base_dir: str, periods: list[tuple[dt.date, dt.date]] = PERIODS,
                                   target_dir: str | None = None) -> DataFrame:
    """Different listings booked per period and city, from daily summaries stored under ``target_dir``.

    Summaries that are already there are used as they are, without reading the bookings.
    """
    path = f"{target_dir or scratch_path(spark, 'daily-listings')}/daily"
    if not table_exists(spark, path):
        store_daily_listings(_enriched(spark, base_dir), path)
    return booked_listings(read_table(spark, path), periods)


def demand_forecast_job(spark: SparkSession, base_dir: str, last_month: str = "2024-12") -> DataFrame:
    """Nights booked per city forecast for the six months after ``last_month``, beside what came."""
    return demand_forecast(_enriched(spark, base_dir), last_month)


def revenue_reconciliation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confirmed revenue per month from the source table to the reports, with every difference."""
    return reconciliation.revenue_reconciliation(stg_bookings(read_bookings(spark, base_dir)),
                                                 read_listings(spark, base_dir), read_hosts(spark, base_dir))


def revenue_restatement_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each landing day changed the confirmed bookings and revenue of past months."""
    return reconciliation.revenue_restatement(stg_bookings(read_bookings(spark, base_dir)),
                                              booking_landing_ingest(read_landing(spark, base_dir)))


def host_duplicate_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host ids with several names or flags, and the listings and bookings they touch."""
    return reconciliation.host_duplicate_report(stg_hosts(read_hosts(spark, base_dir)),
                                                read_listings(spark, base_dir), read_bookings(spark, base_dir))


# -- data checks ------------------------------------------------------------------------------

def _relations(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return quality_relations(read_hosts(spark, base_dir), read_listings(spark, base_dir),
                             read_bookings(spark, base_dir))


def check_unique_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids repeated in the six relations declared unique."""
    return quality.check_unique(_relations(spark, base_dir))


def check_not_null_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL counts of the fourteen columns declared not null."""
    return quality.check_not_null(_relations(spark, base_dir))


def check_accepted_values_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Booking statuses outside confirmed, cancelled and pending."""
    return quality.check_accepted_values(read_bookings(spark, base_dir))


def check_relationships_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Foreign keys without a parent (listing -> host, booking -> listing)."""
    return quality.check_relationships(read_hosts(spark, base_dir),
                                       read_listings(spark, base_dir),
                                       read_bookings(spark, base_dir))


def quality_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All 21 declared data checks, one row each with failures and a pass flag."""
    return quality.quality_report(_relations(spark, base_dir))


# -- storage and builds -----------------------------------------------------------------------

def materialize_table_job(spark: SparkSession, base_dir: str, table: str = "booking_summary",
                          target: str | None = None) -> DataFrame:
    """Rebuild one reporting table in full at ``target`` and return the stored rows."""
    target = target or scratch_path(spark, table)
    build = marts.REPORTING_TABLES[table]
    materialize_table(build(_enriched(spark, base_dir)), target)
    return read_table(spark, target)


def clustered_write_job(spark: SparkSession, base_dir: str,
                        target: str | None = None) -> DataFrame:
    """Monthly trends stored by booking year and month; the stored rows read back."""
    target = target or scratch_path(spark, "monthly_trends_clustered")
    clustered_write(marts.monthly_trends(_enriched(spark, base_dir)), target)
    return read_monthly(spark, target).select(
        "month_city_roomtype_status_sk", "booking_year", "booking_month", "year_month",
        "month_start_date", "city", "country", "room_type", "booking_status", "total_bookings",
        "total_revenue")


def overview_layout_job(spark: SparkSession, base_dir: str, files: int = 64, target: str | None = None) -> DataFrame:
    """The bookings overview stored so that month, city and listing filters skip files; the ranges of each file."""
    target = target or scratch_path(spark, "overview-layout")
    # kept first, because it is read for its quantiles, for the bounds of the files and for its rows
    overview, kept = stage(_overview(spark, base_dir), "overview")
    store_along_curve(overview, target, FILTERED, files)
    remove_own(spark, kept)
    return stored_ranges(read_table(spark, target))


def full_build_job(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """All nine reporting tables stored under ``target_dir``; row count per table."""
    target_dir = target_dir or scratch_path(spark, "reports")
    return full_build(spark, read_hosts(spark, base_dir), read_listings(spark, base_dir),
                      read_bookings(spark, base_dir), target_dir)


def dashboard_refresh_job(spark: SparkSession, base_dir: str, year: str = "2024",
                          status: str = "all") -> DataFrame:
    """Build the reporting tables, then every dashboard panel from the stored tables.

    Returns all panels as one long table of (panel, row_json).
    """
    reports = scratch_path(spark, "reports")
    full_build_job(spark, base_dir, reports)
    return dashboard_panels_long(dashboard_refresh(spark, reports, year, status))


def daily_refresh_job(spark: SparkSession, base_dir: str, through_day: str = "2025-07-10",
                      target_dir: str | None = None) -> DataFrame:
    """The daily run: ingest landed lines, upsert bookings, refresh reports, run checks."""
    target_dir = target_dir or scratch_path(spark, "daily")
    return daily_refresh(spark, read_hosts(spark, base_dir), read_listings(spark, base_dir),
                         read_bookings(spark, base_dir), read_landing(spark, base_dir),
                         target_dir, through_day)


def _enriched_since(spark: SparkSession, base_dir: str) -> incremental.EnrichedSince:
    return lambda day: _enriched(spark, base_dir, dated_from=day)


def monthly_trends_refresh_job(spark: SparkSession, base_dir: str, target: str | None = None,
                               months: int = 3) -> DataFrame:
    """Keep the monthly trends at ``target`` current by replacing its latest months whole."""
    target = target or scratch_path(spark, "monthly_trends")
    incremental.refresh_months(spark, _enriched_since(spark, base_dir), target, months)
    return read_monthly(spark, target)


def monthly_trends_incremental_job(spark: SparkSession, base_dir: str, target: str | None = None,
                                   months: int = 3) -> DataFrame:
    """Keep the monthly trends at ``target`` current by merging recent rows by key."""
    target = target or scratch_path(spark, "monthly_trends")
    incremental.monthly_trends_incremental(spark, _enriched_since(spark, base_dir), target, months)
    return read_monthly(spark, target)


def monthly_trends_backfill_job(spark: SparkSession, base_dir: str, target: str, from_month: str,
                                to_month: str) -> DataFrame:
    """Restate the months ``from_month`` to ``to_month`` ('YYYY-MM') of the monthly trends at ``target``."""
    incremental.monthly_trends_backfill(spark, _enriched_since(spark, base_dir), target, from_month, to_month)
    return read_monthly(spark, target)


def scheduled_refresh_job(spark: SparkSession, base_dir: str, target_dir: str | None = None,
                          run_times: tuple[str, ...] = ("2025-07-09 04:30", "2025-07-10 04:30",
                                                        "2025-07-11 04:30")) -> DataFrame:
    """Bring the tables kept in ``target_dir`` up to date, once for each run time (UTC); returns the log."""
    times = [dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc) for text in run_times]
    return scheduled_refresh(spark, stg_bookings(read_bookings(spark, base_dir)), _listings_hosts(spark, base_dir),
                             read_landing(spark, base_dir), target_dir or scratch_path(spark, "scheduled"), times)


def checked_build_job(spark: SparkSession, base_dir: str, target_dir: str | None = None, max_share: float = 0.1) -> DataFrame:
    """Build all reporting tables aside and publish them in ``target_dir`` only if the load is sound."""
    return checked_build(spark, read_hosts(spark, base_dir), read_listings(spark, base_dir), read_bookings(spark, base_dir),
                         target_dir or scratch_path(spark, "checked"), max_share)


def booking_history_job(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Every state of each booking with the time it held; new landed lines are added to the history in ``target_dir``."""
    target_dir = target_dir or scratch_path(spark, "history")
    start_history(spark, stg_bookings(read_bookings(spark, base_dir)), target_dir)
    add_landed(spark, read_landing(spark, base_dir), target_dir)
    return read_history(spark, target_dir)


def lake_ingest_job(spark: SparkSession, lake_dir: str, fmt: str = "csv", target_dir: str | None = None) -> DataFrame:
    """Load the exported files in ``lake_dir`` into the raw tables of ``target_dir``; reports every column."""
    target_dir = target_dir or scratch_path(spark, "raw")
    load_lake(spark, lake_dir, fmt, target_dir)
    return lake_report(spark, target_dir)


# -- landing feed -----------------------------------------------------------------------------

def booking_landing_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid landed lines, typed and stored (the rejects are stored apart)."""
    root = scratch_path(spark, "landing")
    checked, checked_path = stage(validate_landing(read_landing(spark, base_dir)), "landing")
    materialize_table(checked.filter(F.col("bad_column").isNotNull())
                      .select(*LANDING_KEY, "bad_column", "raw_value"), f"{root}/quarantine")
    materialize_table(checked.filter(F.col("bad_column").isNull())
                      .select(*LANDING_KEY, *BOOKING_FIELDS), f"{root}/ingested")
    remove_own(spark, checked_path)
    return read_table(spark, f"{root}/ingested")


def landing_quarantine_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected landed lines with the first failing column, stored apart from the data."""
    path = scratch_path(spark, "landing_quarantine")
    materialize_table(landing_quarantine(read_landing(spark, base_dir)), path)
    return read_table(spark, path)


def booking_upsert_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current bookings: the bookings table upserted with every valid landed line."""
    path = scratch_path(spark, "bookings_current")
    valid = booking_landing_ingest(read_landing(spark, base_dir))
    materialize_table(booking_upsert(stg_bookings(read_bookings(spark, base_dir)), valid), path)
    return read_table(spark, path)


def booking_upsert_stream_job(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None,
                              target_dir: str | None = None) -> DataFrame:
    """The landing feed streamed into the current-bookings table until caught up.

    Called again with the same ``target_dir``, a stream job goes on where it stopped.
    """
    root = target_dir or scratch_path(spark, "upsert-stream")
    query = streaming.booking_upsert_stream(
        spark, stg_bookings(read_bookings(spark, base_dir)), table_path(base_dir, "booking_landing"),
        f"{root}/state", f"{root}/quarantine", f"{root}/checkpoint", max_files_per_trigger)
    query.awaitTermination()
    return streaming.read_current_bookings(spark, f"{root}/state")


def monthly_trends_stream_job(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None,
                              target_dir: str | None = None) -> DataFrame:
    """Catch-up of the monthly trends table from the landing feed."""
    root = target_dir or scratch_path(spark, "monthly-stream")
    query = streaming.monthly_trends_stream(
        spark, stg_bookings(read_bookings(spark, base_dir)), _listings_hosts(spark, base_dir),
        table_path(base_dir, "booking_landing"), f"{root}/state", f"{root}/monthly",
        f"{root}/quarantine", f"{root}/checkpoint", max_files_per_trigger)
    query.awaitTermination()
    return read_monthly(spark, f"{root}/monthly").select(
        "year_month", "city", "country", "room_type", "booking_status", "total_bookings",
        "total_nights_booked", "total_revenue", "superhost_bookings", "last_booking_date")


def _landed_versions(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None, root: str) -> DataFrame:
    streaming.landed_versions_stream(spark, table_path(base_dir, "booking_landing"), f"{root}/versions", f"{root}/checkpoint",
                                     max_files_per_trigger).awaitTermination()
    return streaming.read_versions(spark, f"{root}/versions")


def pending_expiry_stream_job(spark: SparkSession, base_dir: str, days: int = 7, max_files_per_trigger: int | None = None,
                              target_dir: str | None = None) -> DataFrame:
    """Bookings that stayed pending for ``days`` days or more, from the landing feed read as a stream."""
    lines = _landed_versions(spark, base_dir, max_files_per_trigger, target_dir or scratch_path(spark, "pending-stream"))
    return streaming.expired_waits(stg_bookings(read_bookings(spark, base_dir)), lines, days)


def cancelled_confirmations_stream_job(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None,
                                       target_dir: str | None = None) -> DataFrame:
    """Landed cancellations with the confirmation each undoes, from the landing feed read as a stream."""
    lines = _landed_versions(spark, base_dir, max_files_per_trigger, target_dir or scratch_path(spark, "cancelled-stream"))
    return streaming.cancelled_confirmations(stg_bookings(read_bookings(spark, base_dir)), lines)


def landing_file_quality_stream_job(spark: SparkSession, base_dir: str,
                                    max_files_per_trigger: int | None = None,
                                    target_dir: str | None = None) -> DataFrame:
    """Per landed file: lines, valid and rejected counts, first and last landing time."""
    root = target_dir or scratch_path(spark, "file-quality")
    query = streaming.landing_file_quality_stream(
        spark, table_path(base_dir, "booking_landing"), f"{root}/per_file", f"{root}/checkpoint",
        max_files_per_trigger)
    query.awaitTermination()
    return read_table(spark, f"{root}/per_file")


def host_conflicts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host ids re-exported with another name or flag."""
    return quality.host_conflicts(read_hosts(spark, base_dir))


def city_spelling_variants_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """City spellings that differ only by case or surrounding spaces."""
    return quality.city_spelling_variants(read_listings(spark, base_dir))
