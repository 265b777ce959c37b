"""The bookings' history taken in parts, and builds that are published only if sound."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from staysight import jobs
from staysight.operators.joins import ENRICHED_SCHEMA
from staysight.operators.quality import failed_rows, quality_report
from staysight.operators.staging import stg_bookings
from staysight.plans.build import quality_relations
from staysight.plans.checked import checked_build, published_tables
from staysight.plans.history import add_landed, read_history, start_history
from staysight.session import scratch_path
from staysight.sources.tables import read_bookings, read_hosts, read_landing, read_listings
from tests.conftest import data_dir


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_history_taken_in_parts_is_the_same(spark, scale):
    base, path = data_dir(scale), scratch_path(spark, "t-history")
    landing = read_landing(spark, base)
    start_history(spark, stg_bookings(read_bookings(spark, base)), path)
    middle = F.lit(dt.datetime(2025, 6, 15, tzinfo=dt.timezone.utc))
    early = landing.where((F.col("landed_at") < middle) | F.col("landed_at").isNull())
    for part in (early, early, landing, landing):
        add_landed(spark, part, path)
    whole = jobs.booking_history_job(spark, base)
    assert same_rows(read_history(spark, path), whole)
    present = whole.where("valid_to IS NULL").groupBy("booking_id").agg(F.max_by(F.struct(*whole.columns[4:]), "version").alias("r"))
    assert same_rows(present.select("booking_id", "r.*"), jobs.booking_upsert_job(spark, base).drop("origin"))


def test_a_state_that_returns_is_a_new_version(spark):
    path, landed = scratch_path(spark, "t-returns"), [dt.datetime(2025, 6, day, tzinfo=dt.timezone.utc) for day in range(1, 8)]
    lines = [("f", 2 + k, at, "1", "7", "2025-01-01", "2", "10.00", None, None, status, None)
             for k, (at, status) in enumerate(zip(landed, ["pending", "pending", "confirmed", "pending", "refunded", "pending", "cancelled"]))]
    landing = spark.createDataFrame(lines, read_landing(spark, data_dir("sf0.001")).schema)
    start_history(spark, stg_bookings(read_bookings(spark, data_dir("sf0.001"))).limit(0), path)
    for line in range(7):
        add_landed(spark, landing.where(F.col("line_no") == line + 2), path)
    found = read_history(spark, path).orderBy("version").select("version", "booking_status", F.day("valid_from"), F.day("valid_to")).collect()
    assert [tuple(r) for r in found] == [(1, "pending", 1, 3), (2, "confirmed", 3, 4), (3, "pending", 4, 7), (4, "cancelled", 7, None)]
    assert spark.read.parquet(f"{path}/quarantine/*").count() == 1


def test_an_unsound_load_is_not_published(spark):
    base, target = data_dir("sf0.001"), scratch_path(spark, "t-checked")
    hosts, listings, bookings = (read(spark, base) for read in (read_hosts, read_listings, read_bookings))
    spoilt = bookings.withColumn("booking_status", F.lit("CONFIRMED"))
    refused = checked_build(spark, hosts, listings, spoilt, target, 0.1).collect()
    assert {(r["load"], r["broken_checks"], r["published"], r["row_count"]) for r in refused} == {(1, 1, False, 0)} and len(refused) == 9
    assert published_tables(spark, target) == {}
    sound = {r["table_name"]: r["row_count"] for r in checked_build(spark, hosts, listings, bookings, target, 0.1).collect() if r["published"]}
    again = {r["table_name"]: r["row_count"] for r in checked_build(spark, hosts, listings, spoilt, target, 0.1).collect() if not r["published"]}
    paths = published_tables(spark, target)
    assert sound == again == {name: spark.read.parquet(path).count() for name, path in paths.items()} and len(paths) == 9
    assert all("load=2/" in path for path in paths.values())
    empty = checked_build(spark, hosts.limit(0), listings.limit(0), bookings.limit(0), target, 0.1).collect()
    assert all(r["published"] and not r["broken_checks"] for r in empty)


def test_raw_and_staged_bookings_are_counted_in_one_pass(spark):
    tables = (read(spark, data_dir("sf0.001")) for read in (read_hosts, read_listings, read_bookings))
    found = failed_rows(quality_relations(*tables, spark.createDataFrame([], ENRICHED_SCHEMA)))
    assert len(found.collect()) == 21
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert sum("FileScan" in line and "bookings.parquet" in line for line in plan.splitlines()) == 1


def test_failed_rows_are_those_of_the_report(spark):
    relations = quality_relations(*(read(spark, data_dir("odd")) for read in (read_hosts, read_listings, read_bookings)))
    found = {tuple(r)[:1] + tuple(r)[2:4]: (r["failed_rows"], r["rows"]) for r in failed_rows(relations).select("relation", "rows", "column_name", "check_name", "failed_rows").collect()}
    report = quality_report(relations).collect()
    assert len(found) == len(report) == 21
    for check in report:
        failed, rows = found[check["relation"], check["column_name"], check["check_name"]]
        assert rows == relations[check["relation"]].count()
        ids = relations[check["relation"]].groupBy(check["column_name"]).count().where(f"{check['column_name']} IS NOT NULL AND count > 1")
        due = {"not_null": lambda: check["failures"], "unique": lambda: ids.agg(F.sum("count")).first()[0] or 0,
               "accepted_values": lambda: relations["bookings"].where("booking_status NOT IN ('confirmed', 'cancelled', 'pending')").count()}
        assert failed == due[check["check_name"]]()
