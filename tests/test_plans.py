"""The physical plans have the shape a large cluster needs."""

import datetime as dt

from pyspark.sql import functions as F

from staysight import jobs, streaming
from staysight.operators import marts
from staysight.operators.dashboard import dashboard_slice
from staysight.operators.joins import int_bookings_enriched
from staysight.operators.price_response import observed_months
from staysight.operators.staging import stg_bookings
from staysight.plans.incremental import read_monthly
from staysight.plans.layout import stored_ranges
from staysight.plans.storage import clustered_write
from staysight.streaming.landing import init_state, read_state
from staysight.session import scratch_path
from staysight.sources.tables import read_bookings, read_hosts, read_listings, read_raw
from tests.conftest import data_dir


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_hot_paths(spark):
    base = data_dir("sf0.01")
    for name in ("booking_summary", "monthly_trends", "revenue_by_host", "quality_report",
                 "booking_upsert", "booking_landing_ingest", "price_quantiles_by_city"):
        text = plan(getattr(jobs, f"{name}_job")(spark, base))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name
        assert "PythonUDF" not in text, name


def test_scans_are_pruned_and_filtered(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    base = data_dir("sf0.01")
    e = int_bookings_enriched(read_bookings(spark, base), read_listings(spark, base),
                              read_hosts(spark, base))
    text = plan(marts.booking_summary(e))
    bookings_scan = [ln for ln in text.splitlines() if "bookings.parquet" in ln][0]
    assert "EqualTo(booking_status,confirmed)" in bookings_scan
    assert "IsNotNull(listing_id)" in bookings_scan
    assert "created_at" not in bookings_scan and "booking_date" not in bookings_scan
    hosts_scan = [ln for ln in text.splitlines() if "hosts.parquet" in ln][0]
    assert "ReadSchema: struct<host_id:bigint>" in hosts_scan
    summary = marts.booking_summary(e)
    summary.collect()
    final = plan(summary)
    assert "isFinalPlan=true" in final and "*(" in final


def test_year_filter_prunes_stored_months(spark):
    base = data_dir("sf0.01")
    e = int_bookings_enriched(read_bookings(spark, base), read_listings(spark, base),
                              read_hosts(spark, base))
    path = scratch_path(spark, "t-prune")
    clustered_write(marts.monthly_trends(e), path)
    sliced = dashboard_slice(read_monthly(spark, path), "2024", "all")
    text = sliced._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(booking_year" in text
    assert "(booking_year" in text and "= 2024)" in text
    assert sliced.count() > 0


def test_a_small_batch_reads_only_its_part_of_the_state(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    path = scratch_path(spark, "t-state")
    init_state(spark, stg_bookings(read_bookings(spark, data_dir("sf0.01"))), path)
    everything = read_state(spark, path)
    booking = everything.agg(F.min("booking_id")).first()[0]
    one = spark.createDataFrame([(booking,)], "booking_id long")
    of_ids, of_months = read_state(spark, path, of=one), read_state(spark, path, months=[(2024, 3)])
    scan = lambda df, layout: [line for line in plan(df).splitlines() if f"{layout}=-1" in line][0]
    assert "PartitionFilters: [isnotnull(bucket" in scan(of_ids, "ids")
    assert "(booking_year" in scan(of_months, "base") and "= 2024)" in scan(of_months, "base")
    assert [row["booking_id"] for row in of_ids.collect()] == [booking]
    assert of_months.count() == everything.where("year(booking_date) = 2024 AND month(booking_date) = 3").count() > 0


def test_listings_stay_one_row_when_their_months_are_observed(spark):
    base = data_dir("sf0.001")
    listings_hosts = jobs.int_listings_hosts_job(spark, base)
    observed = observed_months(jobs.int_bookings_enriched_job(spark, base), listings_hosts, read_raw(spark, base, "listing_prices"),
                               dt.date(2019, 1, 1), dt.date(2025, 6, 1))
    assert "Generate" not in plan(observed)
    assert observed.count() == observed.select("listing_id", "city", "country").distinct().count() > 0


def test_subtotals_do_not_multiply_the_monthly_rows(spark):
    expanded = [line for line in plan(jobs.revenue_subtotals_job(spark, data_dir("sf0.001"))).splitlines() if "Expand" in line]
    assert expanded and not any("booking_month" in line for line in expanded)


def test_only_cancelled_bookings_are_put_in_order(spark):
    bookings = stg_bookings(read_bookings(spark, data_dir("sf0.001")))
    report = streaming.cancelled_confirmations(bookings, spark.createDataFrame([], streaming.versions.KEPT))
    assert "Join LeftSemi" in report._jdf.queryExecution().analyzed().toString()


def test_file_ranges_do_not_sort_the_stored_rows(spark):
    path = scratch_path(spark, "t-ranges")
    marts.bookings_overview(jobs.int_bookings_enriched_job(spark, data_dir("sf0.001"))).write.parquet(path)
    first = [line for line in plan(stored_ranges(spark.read.parquet(path))).splitlines() if "Aggregate" in line][-1]
    assert "HashAggregate" in first


def test_a_snapshot_stores_the_state_in_its_two_layouts_only(spark, monkeypatch):
    monkeypatch.setattr(streaming.landing, "stage", None)
    path = scratch_path(spark, "t-snapshot")
    init_state(spark, stg_bookings(read_bookings(spark, data_dir("sf0.001"))), path)
    by_month, by_id = (spark.read.parquet(f"{path}/{name}=-1").drop("booking_year", "booking_month", "bucket") for name in ("base", "ids"))
    assert by_month.count() == by_id.count() > 0 and by_month.exceptAll(by_id.select(by_month.columns)).isEmpty()


def test_the_first_snapshot_moves_the_bookings_once(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(streaming.landing, "write_snapshot", lambda state, path, number: stored.append(state))
    init_state(spark, stg_bookings(read_bookings(spark, data_dir("sf0.001"))), scratch_path(spark, "t-first"))
    text = plan(stored[0])
    assert "bucket" in stored[0].columns and text.count("Exchange") == 1, text
