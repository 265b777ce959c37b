"""Late lines, changed snapshots, undated bookings, interrupted writes and malformed text."""

import datetime as dt
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from staysight.operators.landing import booking_upsert, landing_quarantine
from staysight.operators.marts import monthly_trends
from staysight.operators.joins import enrich, listings_hosts
from staysight.operators.staging import stg_bookings, stg_hosts, stg_listings
from staysight.plans.build import daily_refresh, full_build
from staysight.plans.incremental import read_monthly, refresh_with_schema_policy
from staysight.plans.storage import clustered_write, table_exists
from staysight.session import scratch_path
from staysight.streaming import monthly_trends_stream, read_current_bookings
from staysight.streaming import landing as state
from tests.fixtures import raw_tables
from tests.test_landing_and_streams import F1, F2, landing_df, line


def stored(spark, target, table):
    return sorted(map(tuple, spark.read.parquet(f"{target}/{table}").drop("updated_at").collect()), key=str)


def test_daily_refresh_sees_late_lines_and_changed_tables(spark):
    h, l, b = raw_tables(spark)
    early = line(F1, 2, 0, "104", "12", "2024-04-01", "1", "300.00", "0", "0", "pending", "2024-05-01 05:00:00")
    late = line(F2, 2, 480, "104", "12", "2024-04-01", "1", "300.00", "0", "0", "confirmed", "2024-05-01 13:00:00")
    moved = l.withColumn("city", F.when(F.col("listing_id") == 12, "Elsewhere").otherwise(F.col("city")))
    swapped = b.select(*[F.col({"cleaning_fee": "service_fee", "service_fee": "cleaning_fee"}.get(c, c)).alias(c)
                         for c in b.columns])
    rolled, fresh = scratch_path(spark, "t-late"), scratch_path(spark, "t-late-fresh")
    daily_refresh(spark, h, l, b, landing_df(spark, [early]), rolled, "2024-05-01")
    inputs = (h, moved, swapped, landing_df(spark, [early, late]))
    daily_refresh(spark, *inputs, rolled, "2024-05-01")
    daily_refresh(spark, *inputs, fresh, "2024-05-01")
    for table in ("bookings_current", "monthly_trends", "bookings_overview"):
        assert stored(spark, rolled, table) == stored(spark, fresh, table)
    assert "confirmed" in {r[7] for r in stored(spark, rolled, "bookings_current") if r[0] == 104}


def test_undated_booking_gains_a_date(spark):
    h, l, b = raw_tables(spark)
    b = b.where("booking_date IS NOT NULL").withColumn(
        "booking_date", F.when(F.col("booking_id") != 108, F.col("booking_date")))
    lh = listings_hosts(stg_listings(l), stg_hosts(h))
    lines = landing_df(spark, [line(F1, 2, 0, "108", "10", "2024-03-03", "1", "50", "0", "0", "confirmed",
                                    "2024-05-01 05:00:00")])
    root = scratch_path(spark, "t-undated")
    lines.coalesce(1).write.parquet(f"{root}/landing")
    monthly_trends_stream(spark, stg_bookings(b), lh, f"{root}/landing", f"{root}/state", f"{root}/monthly",
                          f"{root}/quarantine", f"{root}/ck").awaitTermination()
    valid = lines.select("source_file", "line_no", "landed_at", *[F.col(c).cast(t).alias(c) for c, t in stg_bookings(b).dtypes])
    current = booking_upsert(stg_bookings(b), valid)
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    assert rows(read_current_bookings(spark, f"{root}/state")) == rows(current)
    expected = monthly_trends(enrich(current.drop("origin"), lh)).drop("updated_at")
    assert rows(read_monthly(spark, f"{root}/monthly").select(expected.columns)) == rows(expected)


def test_interrupted_writes_are_not_read(spark, monkeypatch):
    _, _, b = raw_tables(spark)
    root = scratch_path(spark, "t-stop")
    state_path = f"{root}/state"
    # a first snapshot that stopped before its commit marker, made up for the test
    stg_bookings(b).limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false") \
        .parquet(f"{state_path}/base=-1")
    assert not table_exists(spark, f"{state_path}/base=-1")
    monkeypatch.setattr(state, "MERGE_AFTER", 2)
    state.init_state(spark, stg_bookings(b), state_path)
    size = state.read_state(spark, state_path).count()
    assert size > 1
    for batch in range(7):
        lines = landing_df(spark, [line(F1, batch + 2, batch, str(900 + batch), "10", "2024-03-03", "1", "50", "0", "0",
                                        "confirmed", "2024-05-01 05:00:00")])
        state.apply_lines(spark, lines, state_path, f"{root}/q", batch)
        state.apply_lines(spark, lines, state_path, f"{root}/q", batch)
        assert state.read_state(spark, state_path).count() == size + batch + 1
    folder = state_path.replace("file:", "")
    assert {"base=-1", "base=2", "base=5"} <= set(os.listdir(folder))  # the batch after a snapshot is due writes it
    changed = [f for f in os.listdir(f"{folder}/changes/batch=5") if f.endswith(".parquet")]
    assert len(changed) <= 2  # a small batch writes a few files, whatever months it touches


@pytest.mark.parametrize("text", ["06/14/2025", "2024-1-1 x", " 2024-1-1 ", "12024-01-1", "2024-01-01\n", ""])
@pytest.mark.parametrize("dated_from", [None, "2024-04-01"])
def test_malformed_dates_always_fail(spark, text, dated_from):
    _, _, b = raw_tables(spark)
    with pytest.raises(PySparkException):
        stg_bookings(b.withColumn("booking_date", F.lit(text)), dated_from).collect()


@pytest.mark.parametrize("text", ["2024", "2024-01-01", "2024-01-01 10:00:00+05:00", "2024-01-01 10:00", "2024-01-01 25:00:00"])
def test_malformed_timestamps_fail(spark, text):
    _, l, _ = raw_tables(spark)
    with pytest.raises(PySparkException):
        stg_listings(l.withColumn("created_at", F.lit(text))).collect()


def test_windows_line_ends_are_quarantined(spark):
    # values with a carriage return or newline at the end, made up for the test
    rows = [line(F1, 2, 0, "104\n", "12", "2024-04-01", "1", "3.00", "0", "0", "confirmed", None),
            line(F1, 3, 0, "104", "12", "2024-04-01", "1", "3.00\r", "0", "0", "confirmed", None),
            line(F1, 4, 0, "104", "12", "2024-04-01", "1", "3.00", "0", "0", "confirmed", "2024-05-01 05:00:00\n")]
    assert {r.line_no: r.bad_column for r in landing_quarantine(landing_df(spark, rows)).collect()} == \
        {2: "booking_id", 3: "booking_amount", 4: "created_at"}


@pytest.mark.parametrize("policy", ["ignore", "append_new_columns", "sync_all_columns"])
def test_schema_change_keeps_the_undated_group(spark, policy):
    h, l, b = raw_tables(spark)
    b = b.withColumn("booking_date", F.when(F.col("booking_id") != 101, F.col("booking_date")))
    trends = monthly_trends(enrich(stg_bookings(b), listings_hosts(stg_listings(l), stg_hosts(h))))
    path = scratch_path(spark, "t-policy")
    clustered_write(trends, path)
    undated = spark.read.parquet(path).where("booking_year IS NULL").count()
    start = dt.date(2024, 1, 1)
    incoming = trends.where(F.col("month_start_date") >= F.lit(start)).withColumn("extra", F.lit(1))
    refresh_with_schema_policy(spark, incoming, path, start, policy)
    assert undated > 0 and spark.read.parquet(path).where("booking_year IS NULL").count() == undated


def test_full_build_without_joined_bookings(spark):
    h, l, b = raw_tables(spark, bookings=[])
    rows = full_build(spark, h, l, b, scratch_path(spark, "t-none")).collect()
    assert len(rows) == 9 and {r.table_name: r.row_count for r in rows}["bookings_overview"] == 0
