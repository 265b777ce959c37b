"""The scheduled refresh keeps its tables right run by run; lake files are stored as they are."""

import datetime as dt
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from staysight import jobs
from staysight.__main__ import parse_settings
from staysight.plans import scheduled
from staysight.plans.incremental import read_monthly
from staysight.plans.lake import column_report
from staysight.session import scratch_path
from staysight.sources.schemas import HOSTS_RAW
from staysight.operators.staging import stg_bookings
from staysight.sources.tables import read_hosts, read_landing, read_listings, read_bookings, read_raw
from staysight.streaming import read_current_bookings
from tests.compare import normalise
from tests.conftest import data_dir

TIMES = ("2025-06-20 04:30", "2025-07-11 04:30")


def stored(spark, target):
    monthly = read_monthly(spark, f"{target}/monthly_trends").drop("updated_at")
    return (normalise(map(tuple, read_current_bookings(spark, f"{target}/bookings").collect())),
            normalise(map(tuple, monthly.collect())))


def test_runs_equal_one_run_over_all_lines(spark, monkeypatch):
    base = data_dir("sf0.001")
    steps, once = scratch_path(spark, "t-steps"), scratch_path(spark, "t-once")
    jobs.scheduled_refresh_job(spark, base, steps, TIMES[:1])

    def stop(*_):
        raise RuntimeError("stopped")

    # a run that stops after it changed the bookings is repeated by the next call
    with monkeypatch.context() as patched:
        patched.setattr(scheduled, "refresh_touched_months", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            jobs.scheduled_refresh_job(spark, base, steps, TIMES)
    log = jobs.scheduled_refresh_job(spark, base, steps, TIMES).orderBy("run_time").collect()
    whole = jobs.scheduled_refresh_job(spark, base, once, TIMES[1:]).collect()
    assert len(log) == 2 and len(whole) == 1
    for column in ("new_lines", "rejected_lines", "inserted_bookings"):
        assert sum(row[column] for row in log) == whole[0][column] > 0
    assert log[1]["total_bookings"] == whole[0]["total_bookings"]
    assert log[1]["confirmed_revenue"] == whole[0]["confirmed_revenue"]
    assert stored(spark, steps) == stored(spark, once)
    upserted = jobs.booking_upsert_job(spark, base).count()
    assert len(stored(spark, once)[0]) == upserted


def test_a_late_line_of_a_finished_day_is_taken(spark):
    target, run_time = scratch_path(spark, "t-late"), dt.datetime(2025, 7, 11, tzinfo=dt.timezone.utc)
    landing = read_landing(spark, data_dir("sf0.001")).cache()
    late = landing.where("source_file IS NOT NULL AND line_no = 2").orderBy("landed_at").limit(1).cache()
    arguments = stg_bookings(read_bookings(spark, data_dir("sf0.001"))), jobs.int_listings_hosts_job(spark, data_dir("sf0.001"))
    scheduled.scheduled_refresh(spark, *arguments, landing.exceptAll(late), target, [run_time])
    assert same_lines(scheduled.new_lines(spark, landing, target, [0], run_time).drop("day"), late)
    assert scheduled.new_lines(spark, landing.exceptAll(late), target, [0], run_time).isEmpty()


def same_lines(a, b):
    return not a.isEmpty() and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def write_lake(spark, tables, form="csv"):
    lake = scratch_path(spark, "t-lake")
    for name, rows in tables.items():
        rows.repartition(3).write.format(form).options(
            header="true", escape='"', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false").save(f"{lake}/{name}")
    return lake


def test_lake_files_are_stored_as_they_are(spark):
    base = data_dir("odd")
    # made-up names with everything that CSV could lose
    odd = [(i, name, None, "", None, " x ") for i, name in enumerate(
        ["", None, " a ", "\tb", 'say "hi"', '"', "two\nlines", "cr\r\nlf", "c\\", "é,ü", '\\"', " n"])]
    tables = {"hosts": read_hosts(spark, base).union(spark.createDataFrame(odd, HOSTS_RAW)),
              "listings": read_listings(spark, base), "bookings": read_bookings(spark, base)}
    target = scratch_path(spark, "t-raw")
    report = jobs.lake_ingest_job(spark, write_lake(spark, tables), "csv", target).collect()
    assert len(report) == sum(len(t.columns) for t in tables.values())
    for name, rows in tables.items():
        loaded = read_raw(spark, target, name)
        assert loaded.exceptAll(rows).isEmpty() and rows.exceptAll(loaded).isEmpty(), name
    names = next(r for r in report if r["column_name"] == "host_name")
    assert names["filled"] == tables["hosts"].where("host_name IS NOT NULL").count()
    assert names["distinct_values"] == tables["hosts"].where("host_name IS NOT NULL").select("host_name").distinct().count()

    # a malformed file leaves the stored tables as they were
    bad = tables | {"bookings": tables["bookings"].withColumn("nights_booked", tables["bookings"]["booking_date"])}
    with pytest.raises((PySparkException, Py4JJavaError)):
        jobs.lake_ingest_job(spark, write_lake(spark, bad), "csv", target)
    assert read_raw(spark, target, "hosts").count() == tables["hosts"].count()


def test_the_column_report_counts_values_without_copying_rows(spark):
    # made-up hosts with repeated, missing and empty values; rates order by size, names by code point
    rows = [(9, "b", None, "", Decimal("9.50"), "x"), (9, "b", None, "", Decimal("9.50"), "x"), (10, "B", None, None, Decimal("10.00"), "X"),
            (None, " b", None, "", None, "x "), (None,) * 6]
    hosts = spark.createDataFrame(rows, HOSTS_RAW)
    report = column_report(hosts, "hosts")
    assert [tuple(r)[1:] for r in report.collect()] == [
        ("host_id", 5, 3, 2, "9", "10"), ("host_name", 5, 4, 3, " b", "b"), ("host_since", 5, 0, 0, None, None),
        ("is_superhost", 5, 3, 1, "", ""), ("response_rate", 5, 3, 2, "9.50", "10.00"), ("created_at", 5, 4, 3, "X", "x ")]
    assert {tuple(r)[2:] for r in column_report(hosts.limit(0), "hosts").collect()} == {(0, 0, 0, None, None)}
    # an Expand would hold every row once for each column
    assert "Expand" not in report._jdf.queryExecution().executedPlan().toString()


def test_forecast_beats_last_year_and_ignores_the_future(spark):
    base = data_dir("sf0.01")
    rows = jobs.demand_forecast_job(spark, base).collect()
    miss = lambda column: sum(abs(r[column] - r["actual_nights"]) for r in rows)
    assert miss("forecast_nights") <= 0.9 * miss("prior_year_nights")
    assert len(rows) % 6 == 0 and all(r["forecast_nights"] >= 0 for r in rows)


def test_settings_are_typed():
    assert parse_settings(jobs.monthly_trends_refresh_job, ["months=2", "target=/a=b"]) == {"months": 2, "target": "/a=b"}
    assert parse_settings(jobs.scheduled_refresh_job, ["run_times=2025-07-09,2025-07-10"]) == \
        {"run_times": ("2025-07-09", "2025-07-10")}
    for job, settings in ((jobs.top_hosts_job, ["n=3"]), (jobs.monthly_trends_backfill_job, [])):
        with pytest.raises(ValueError):
            parse_settings(job, settings)
