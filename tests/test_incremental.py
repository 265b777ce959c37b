"""Incremental refreshes of the monthly table on the hand fixture."""

import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from staysight.operators.joins import int_bookings_enriched
from staysight.operators.marts import monthly_trends
from staysight.plans import incremental as inc
from staysight.plans.storage import clustered_write, replace_months
from staysight.session import scratch_path
from tests.fixtures import BOOKINGS, raw_tables

GROUP = ["year_month", "city", "country", "room_type", "booking_status"]


def since_fn(spark, bookings=None):
    h, l, b = raw_tables(spark, bookings=bookings)

    def enriched_since(day):
        return int_bookings_enriched(b, l, h, dated_from=day)
    return enriched_since


def rows(spark, path, cols=GROUP + ["total_bookings", "total_revenue"]):
    return sorted(tuple(r) for r in inc.read_monthly(spark, path).select(*cols).collect())


def full(spark, since, cols=GROUP + ["total_bookings", "total_revenue"], dated=True):
    e = since(None)
    if dated:
        e = e.filter(F.col("booking_date").isNotNull())
    return sorted(tuple(r) for r in monthly_trends(e).select(*cols).collect())


def test_keyed_merge_loses_part_of_oldest_month(spark):
    since = since_fn(spark)
    path = scratch_path(spark, "t-incr")
    inc.monthly_trends_incremental(spark, since, path)
    assert len(rows(spark, path)) == 6
    stored = inc.read_monthly(spark, path)
    assert str(inc.lookback_start(stored)) == "2024-01-15"
    inc.monthly_trends_incremental(spark, since, path)
    jan = [r for r in rows(spark, path) if r[0] == "2024-01"]
    assert jan == [("2024-01", "Lyon", "FR", "Private room", "confirmed", 1, None)]


def test_refresh_keeps_whole_months(spark):
    since = since_fn(spark)
    path = scratch_path(spark, "t-refresh")
    inc.refresh_months(spark, since, path)
    inc.refresh_months(spark, since, path)
    assert rows(spark, path) == full(spark, since)


def test_status_change_leaves_stale_row_only_in_keyed_merge(spark):
    confirmed_104 = [b if b[0] != 104 else b[:7] + ("confirmed",) + b[8:] for b in BOOKINGS]
    before, after = since_fn(spark), since_fn(spark, confirmed_104)
    keyed, whole = scratch_path(spark, "t-keyed"), scratch_path(spark, "t-whole")
    inc.monthly_trends_incremental(spark, before, keyed)
    inc.monthly_trends_incremental(spark, after, keyed)
    assert len(rows(spark, keyed)) == 7
    inc.refresh_months(spark, before, whole)
    inc.refresh_months(spark, after, whole)
    assert len(rows(spark, whole)) == 6
    assert rows(spark, whole) == full(spark, after)


def test_refresh_equals_rebuild_after_late_rows(spark):
    early = since_fn(spark, [b for b in BOOKINGS if b[2] <= "2024-03-01"])
    late = since_fn(spark)
    path = scratch_path(spark, "t-late")
    inc.refresh_months(spark, early, path)
    inc.refresh_months(spark, late, path)
    assert rows(spark, path) == full(spark, late)


def test_empty_target(spark):
    since = since_fn(spark)
    path = scratch_path(spark, "t-empty")
    clustered_write(monthly_trends(since(None)).limit(0), path)
    inc.monthly_trends_incremental(spark, since, path)
    assert rows(spark, path) == []
    inc.refresh_months(spark, since, path)
    assert rows(spark, path) == full(spark, since)


def test_duplicate_incoming_keys_refused(spark):
    # a second Lyon, in another country, with a pending April booking
    h, l, b = raw_tables(spark)
    extra_l = spark.createDataFrame(
        [(14, 1, "Loft", "Private room", "Lyon", "US", 2, 1, None, None, "2018-01-01 09:00:00")],
        l.schema)
    extra_b = spark.createDataFrame(
        [(109, 14, "2024-04-20", 2, D(10), D(1), D(1), "pending", "2024-04-20 08:00:00")], b.schema)
    e = int_bookings_enriched(b.unionByName(extra_b), l.unionByName(extra_l), h)
    path = scratch_path(spark, "t-dup")
    clustered_write(monthly_trends(e.filter(F.col("booking_date") < "2024-04-01")), path)
    before = rows(spark, path)
    with pytest.raises(inc.DuplicateKeyError):
        inc.merge_upsert(spark, monthly_trends(e), path)
    assert rows(spark, path) == before
    inc.delete_insert(spark, monthly_trends(e), path)
    assert len([r for r in rows(spark, path) if r[0] == "2024-04"]) == 3


def test_schema_guard_and_policies(spark):
    since = since_fn(spark)
    path = scratch_path(spark, "t-schema")
    inc.refresh_months(spark, since, path)
    stored = inc.read_monthly(spark, path)
    start = inc.lookback_start(stored, 3, whole_months=True)
    changed = (monthly_trends(since(start.isoformat())).drop("avg_response_rate")
               .withColumn("month_end_date", F.last_day("month_start_date")))
    assert inc.schema_diff(stored.columns, changed.columns) == (["month_end_date"],
                                                                ["avg_response_rate"])
    with pytest.raises(inc.SchemaChangeError):
        inc.refresh_with_schema_policy(spark, changed, path, start, "fail")
    assert rows(spark, path) == full(spark, since)
    inc.refresh_with_schema_policy(spark, changed, path, start, "append_new_columns")
    widened = inc.read_monthly(spark, path)
    assert {"avg_response_rate", "month_end_date"} <= set(widened.columns)
    recent = widened.filter(F.col("month_start_date") >= F.lit(start)).collect()
    old = widened.filter(F.col("month_start_date") < F.lit(start)).collect()
    assert all(r.avg_response_rate is None and r.month_end_date is not None for r in recent)
    assert all(r.avg_response_rate is not None and r.month_end_date is None for r in old)
    inc.refresh_with_schema_policy(spark, changed.drop("avg_response_rate"), path, start,
                                   "sync_all_columns")
    assert "avg_response_rate" not in inc.read_monthly(spark, path).columns


def test_replace_months_removes_emptied_month(spark):
    since = since_fn(spark)
    path = scratch_path(spark, "t-clear")
    clustered_write(monthly_trends(since(None)), path)
    feb = monthly_trends(since(None)).filter(F.col("year_month") == "2024-02")
    replace_months(spark, feb.limit(0), path, [(2024, 2)])
    assert [r for r in rows(spark, path) if r[0] == "2024-02"] == []
    assert len(rows(spark, path)) == 5
    assert not os.path.exists(os.path.join(path.replace("file:", ""),
                                           "booking_year=2024", "booking_month=2"))


def test_backfill_range(spark):
    early = since_fn(spark, [b for b in BOOKINGS if b[2] <= "2024-01-10"])
    path = scratch_path(spark, "t-backfill")
    inc.refresh_months(spark, early, path)
    inc.monthly_trends_backfill(spark, since_fn(spark), path, "2024-01", "2024-02")
    got = {r[0] for r in rows(spark, path)}
    assert got == {"2023-02", "2023-12", "2024-01", "2024-02"}
    jan = [r for r in rows(spark, path) if r[0] == "2024-01"][0]
    assert jan[5] == 2


def test_lookback_filter(spark):
    since = since_fn(spark)
    stored = monthly_trends(since(None))
    kept = inc.lookback_filter(since(None), stored).select("booking_id").collect()
    assert sorted(r.booking_id for r in kept) == [101, 102, 103, 104]
    assert inc.lookback_filter(since(None), stored.limit(0)).count() == 0


def test_full_rewrite_drops_old_months_in_dynamic_sessions(spark):
    since = since_fn(spark)
    path = scratch_path(spark, "t-rewrite")
    clustered_write(monthly_trends(since(None)), path)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        clustered_write(monthly_trends(since(None)).filter(F.col("year_month") == "2024-01"), path)
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert {r[0] for r in rows(spark, path)} == {"2024-01"}
