"""Whole builds: the full build of the reporting tables, the daily run and the
dashboard refresh."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysight.functions.calendar import utc_date
from staysight.operators import dashboard, quality
from staysight.operators.joins import ENRICHED_COLUMNS, enrich, listings_hosts
from staysight.operators.landing import booking_upsert, validate_landing
from staysight.operators.marts import REPORTING_TABLES
from staysight.operators.staging import (assert_parsable, stg_bookings, stg_hosts,
                                         stg_listings)
from staysight.plans.incremental import read_monthly
from staysight.plans.storage import (clustered_write, materialize_table, publish_view,
                                     read_table, remove_own, stage)
from staysight.sources.schemas import BOOKING_FIELDS

CLUSTERED_TABLES = {"monthly_trends"}
# Reporting tables written at the same time by one build.
CONCURRENT_WRITES = 4


def _count_rows(spark: SparkSession, stored: dict[str, str]) -> DataFrame:
    """One row per stored table with its row count, read from the stored files.

    No column is read; naming one spares Spark the search for a schema, which a
    partitioned table without rows does not have.
    """
    return reduce(lambda a, b: a.unionByName(b), [
        spark.read.schema("row_count bigint").parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name, path in stored.items()])


def enriched_from_overview(overview: DataFrame) -> DataFrame:
    """E recovered from the stored overview table, which carries all of its columns."""
    return overview.select(*[F.col("listed_price_per_night").alias(c)
                             if c == "price_per_night" else F.col(c) for c in ENRICHED_COLUMNS])


def _store_reports(spark: SparkSession, enriched: DataFrame, target_dir: str) -> dict[str, str]:
    """Store the reporting tables; the overview goes first and feeds the others.

    The overview is E plus derived columns, so once it is stored the other
    tables read E back from it: E is computed and written exactly once.
    """
    stored = {}
    overview_path = f"{target_dir}/bookings_overview"
    materialize_table(REPORTING_TABLES["bookings_overview"](enriched), overview_path)
    stored["bookings_overview"] = overview_path
    source = enriched_from_overview(read_table(spark, overview_path))

    def write(name: str) -> None:
        table = REPORTING_TABLES[name](source)
        if name in CLUSTERED_TABLES:
            clustered_write(table, f"{target_dir}/{name}")
        else:
            materialize_table(table, f"{target_dir}/{name}")

    names = [n for n in REPORTING_TABLES if n != "bookings_overview"]
    stored.update({n: f"{target_dir}/{n}" for n in names})
    # The eight tables are independent jobs over the same input; submitting them
    # together keeps executors busy while each job's small final stages run.
    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        for done in [pool.submit(write, n) for n in names]:
            done.result()
    return stored


def full_build(spark: SparkSession, hosts: DataFrame, listings: DataFrame, bookings: DataFrame,
               target_dir: str) -> DataFrame:
    """Stage, enrich and store all nine reporting tables under ``target_dir``.

    Every text date and timestamp is typed before anything is written, so a
    malformed value fails the build with no partial output.  Staged and joined
    frames are published as temporary views.  E is computed once: the overview
    table is written first and the other eight tables read E back from it.
    Returns the stored row count of each table.
    """
    for raw, name in ((hosts, "hosts"), (listings, "listings"), (bookings, "bookings")):
        assert_parsable(raw, name)
    sh = publish_view(stg_hosts(hosts), "stg_hosts")
    sl = publish_view(stg_listings(listings), "stg_listings")
    sb = publish_view(stg_bookings(bookings), "stg_bookings")
    lh = publish_view(listings_hosts(sl, sh), "int_listings_hosts")
    e = publish_view(enrich(sb, lh), "int_bookings_enriched")
    stored = _store_reports(spark, e, target_dir)
    result = _count_rows(spark, stored)
    return spark.createDataFrame(result.collect(), result.schema)


def quality_relations(hosts: DataFrame, listings: DataFrame, bookings: DataFrame, enriched: DataFrame | None = None) -> dict:
    """The eight relations the declared checks run on; ``enriched`` is E if it is stored already."""
    sh, sl, sb = stg_hosts(hosts), stg_listings(listings), stg_bookings(bookings)
    lh = listings_hosts(sl, sh)
    return {"hosts": hosts, "listings": listings, "bookings": bookings,
            "stg_hosts": sh, "stg_listings": sl, "stg_bookings": sb,
            "int_listings_hosts": lh, "int_bookings_enriched": enrich(sb, lh) if enriched is None else enriched}


def daily_refresh(spark: SparkSession, hosts: DataFrame, listings: DataFrame,
                  bookings: DataFrame, landing: DataFrame, target_dir: str,
                  through_day: str = "2025-07-10") -> DataFrame:
    """The scheduled daily run, safe to repeat for the same day.

    1. Lines landed (UTC date) on or before ``through_day`` are validated;
       typed lines and rejected lines are stored apart.
    2. The current bookings table ``bookings_current`` is built from the
       bookings table and all valid lines, in one aggregation.
    3. The nine reporting tables are built from E over the current bookings.
    4. The 21 declared checks run and are stored as ``quality_report``.

    Every table follows from this run's inputs alone.  So lines that land after
    an earlier run of the same day, and changes to hosts, listings or bookings,
    reach all tables.  ``monthly_trends_stream`` is the job that touches only
    changed months.  Returns one row per stored reporting table plus
    ``bookings_current``.
    """
    for raw, name in ((hosts, "hosts"), (listings, "listings"), (bookings, "bookings")):
        assert_parsable(raw, name)
    day = dt.date.fromisoformat(through_day)
    lines = landing.filter(utc_date(F.col("landed_at")) <= F.lit(day))
    checked, checked_path = stage(validate_landing(lines), "landing-checked")
    valid = checked.filter(F.col("bad_column").isNull()).select(
        "source_file", "line_no", "landed_at", *BOOKING_FIELDS)
    materialize_table(valid, f"{target_dir}/landing_ingested")
    materialize_table(checked.filter(F.col("bad_column").isNotNull())
                      .select("source_file", "line_no", "landed_at", "bad_column", "raw_value"),
                      f"{target_dir}/landing_quarantine")
    current_path = f"{target_dir}/bookings_current"
    materialize_table(booking_upsert(stg_bookings(bookings), valid), current_path)
    remove_own(spark, checked_path)

    current = read_table(spark, current_path, BOOKING_FIELDS)
    lh = listings_hosts(stg_listings(listings), stg_hosts(hosts))
    stored = _store_reports(spark, enrich(current, lh), target_dir)
    materialize_table(quality.quality_report(quality_relations(hosts, listings, bookings)),
                      f"{target_dir}/quality_report")
    result = _count_rows(spark, stored | {"bookings_current": current_path})
    return spark.createDataFrame(result.collect(), result.schema)


def dashboard_refresh(spark: SparkSession, reports_dir: str, year: str = "2024",
                      status: str = "all", k_cities: int = 6, k_hosts: int = 10) -> dict:
    """Every dashboard panel recomputed from the stored reporting tables.

    Returns a dict of panel name -> DataFrame.  The monthly table is read with
    the year filter on its partition column, so only that year's folders load.
    """
    monthly = read_monthly(spark, f"{reports_dir}/monthly_trends")
    overview = read_table(spark, f"{reports_dir}/bookings_overview")
    by_host = read_table(spark, f"{reports_dir}/revenue_by_host")
    sliced = dashboard.dashboard_slice(monthly, year, status)
    return {
        "kpis": dashboard.dashboard_kpis(sliced),
        "revenue_trend": dashboard.revenue_trend(sliced),
        "bookings_by_room_type": dashboard.bookings_by_room_type(overview),
        "revenue_by_price_tier": dashboard.revenue_by_price_tier(overview),
        "top_cities": dashboard.top_cities(sliced, k_cities),
        "host_leaderboard": dashboard.host_leaderboard(by_host),
        "top_hosts": dashboard.top_hosts(by_host, k_hosts),
        "money_labels": dashboard.money_labels(by_host),
    }


def dashboard_panels_long(panels: dict) -> DataFrame:
    """All panels as one long table: (panel, row_json) for export to a BI tool."""
    return reduce(lambda a, b: a.unionByName(b), [
        df.select(F.lit(name).alias("panel"), F.to_json(F.struct(*df.columns)).alias("row_json"))
        for name, df in panels.items()])
