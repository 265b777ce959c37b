"""Landing validation, the booking upsert and the streaming jobs."""

import datetime as dt
import os
from decimal import Decimal as D

from pyspark.sql import functions as F

from staysight.operators.joins import enrich, listings_hosts
from staysight.operators.landing import (booking_landing_ingest, booking_upsert,
                                         landing_quarantine)
from staysight.operators.marts import monthly_trends
from staysight.operators.staging import stg_bookings, stg_hosts, stg_listings
from staysight.plans.incremental import read_monthly
from staysight.session import scratch_path
from staysight.sources.schemas import LANDING_RAW
from staysight.streaming import (booking_upsert_stream, landing_file_quality_stream,
                                 monthly_trends_stream, read_current_bookings)
from tests.fixtures import BOOKINGS, raw_tables

T0 = dt.datetime(2024, 5, 1, 6, 0, tzinfo=dt.timezone.utc)


def line(file, no, minutes, *fields):
    return (file, no, T0 + dt.timedelta(minutes=minutes)) + tuple(fields)


# Landed lines, made up for the tests: restatements, a new booking, re-sent and bad lines.
F1, F2, F3 = ("landing/bookings/dt=2024-05-01/export-001-01.csv",
              "landing/bookings/dt=2024-05-02/export-002-01.csv",
              "landing/bookings/dt=2024-05-03/export-003-01.csv")
LINES = [
    line(F1, 2, 0, "104", "12", "2024-04-01", "1", "300.00", "0", "0", "confirmed",
         "2024-05-01 05:00:00"),
    line(F1, 3, 1, " 110 ", "10", "2024-04-28", "2", "120.5", "10", "5", " pending ",
         "2024-04-28 09:00:00"),
    line(F1, 4, 2, "111", "10", "2025-02-30", "2", "1", "1", "1", "confirmed", None),
    line(F1, 5, 3, "112", "10", "2024-04-02", "three", "1", "1", "1", "confirmed", None),
    line(F1, 6, 4, "N/A", "10", "2024-04-02", "1", "1", "1", "1", "confirmed", None),
    line(F1, 7, 5, "113", "10", "2024-04-02", "1", "1.234,50", "1", "1", "confirmed", None),
    line(F1, 8, 6, "114", "10", "2024-04-02", "1", "1", "1", "1", "CONFIRMED", None),
    line(F2, 2, 1440, "110", "10", "2024-04-28", "2", "120.5", "10", "5", "confirmed",
         "2024-05-02 09:00:00"),
    line(F2, 3, 1441, "104", "12", "2024-04-01", "1", "300.00", "0", "0", "cancelled",
         "2024-05-02 05:00:00"),
    line(F2, 4, 1442, "115", "12", "06/14/2024", "1", "1", "1", "1", "pending", None),
    line(F3, 2, 2880, "110", "10", "2024-04-28", "2", "120.5", "10", "5", "confirmed",
         "2024-05-02 09:00:00"),
    line(F3, 3, 2881, "103", "12", "2024-05-15", "4", "400", "20", "20.02", "confirmed",
         "2024-05-03 05:00:00"),
]


def landing_df(spark, rows=LINES):
    return spark.createDataFrame(rows, LANDING_RAW)


def test_validation_partitions_lines(spark):
    df = landing_df(spark)
    ok = {(r.source_file, r.line_no) for r in booking_landing_ingest(df).collect()}
    bad = {(r.line_no, r.source_file): (r.bad_column, r.raw_value)
           for r in landing_quarantine(df).collect()}
    assert len(ok) + len(bad) == len(LINES) and not ok & {(f, n) for n, f in bad}
    assert bad[(4, F1)] == ("booking_date", "2025-02-30")
    assert bad[(5, F1)] == ("nights_booked", "three")
    assert bad[(6, F1)] == ("booking_id", "N/A")
    assert bad[(7, F1)] == ("booking_amount", "1.234,50")
    assert bad[(8, F1)] == ("booking_status", "CONFIRMED")
    assert bad[(4, F2)] == ("booking_date", "06/14/2024")
    padded = [r for r in booking_landing_ingest(df).collect() if r.line_no == 3
              and r.source_file == F1][0]
    assert (padded.booking_id, padded.booking_status, padded.booking_amount) == \
        (110, "pending", D("120.50"))


def expected_current(spark):
    h, l, b = raw_tables(spark)
    return booking_upsert(stg_bookings(b), booking_landing_ingest(landing_df(spark)))


def test_upsert_latest_version_wins(spark):
    cur = {r.booking_id: r for r in expected_current(spark).collect()}
    assert len(cur) == 10
    assert cur[104].booking_status == "cancelled" and cur[104].origin == F2
    assert cur[110].booking_status == "confirmed" and cur[110].origin == F3
    assert cur[103].booking_date == dt.date(2024, 5, 15)
    assert cur[100].origin == "bookings"


def test_upsert_is_idempotent(spark):
    h, l, b = raw_tables(spark)
    once = booking_landing_ingest(landing_df(spark))
    twice = once.unionByName(once)
    a = sorted(map(tuple, booking_upsert(stg_bookings(b), once).collect()))
    c = sorted(map(tuple, booking_upsert(stg_bookings(b), twice).collect()))
    assert a == c


def write_landing_files(spark, folder):
    """One Parquet file per landed file, written in landing order."""
    df = landing_df(spark)
    for i, f in enumerate([F1, F2, F3]):
        df.filter(F.col("source_file") == f).coalesce(1).write.parquet(f"{folder}/part{i}")
    return folder


def test_stream_matches_batch_and_resumes(spark):
    h, l, b = raw_tables(spark)
    root = scratch_path(spark, "t-stream")
    landing_dir = f"{root}/landing"
    os.makedirs(landing_dir.replace("file:", ""), exist_ok=True)
    df = landing_df(spark)
    # first file only, then stop
    df.filter(F.col("source_file") == F1).coalesce(1).write.parquet(f"{landing_dir}/a")
    q = booking_upsert_stream(spark, stg_bookings(b), f"{landing_dir}/*", f"{root}/state",
                              f"{root}/quarantine", f"{root}/ck", max_files_per_trigger=1)
    q.awaitTermination()
    mid = {r.booking_id: r.booking_status for r in read_current_bookings(spark, f"{root}/state")
           .collect()}
    assert mid[104] == "confirmed"
    # the rest lands later; a restarted query picks up only the new files
    df.filter(F.col("source_file") == F3).coalesce(1).write.parquet(f"{landing_dir}/b")
    df.filter(F.col("source_file") == F2).coalesce(1).write.parquet(f"{landing_dir}/c")
    q = booking_upsert_stream(spark, stg_bookings(b), f"{landing_dir}/*", f"{root}/state",
                              f"{root}/quarantine", f"{root}/ck", max_files_per_trigger=1)
    q.awaitTermination()
    got = sorted(map(tuple, read_current_bookings(spark, f"{root}/state").collect()))
    want = sorted(map(tuple, expected_current(spark).collect()))
    assert got == want
    rejected = spark.read.parquet(f"{root}/quarantine").count()
    assert rejected == 6


def test_monthly_stream_matches_rebuild(spark):
    h, l, b = raw_tables(spark)
    root = scratch_path(spark, "t-mstream")
    folder = write_landing_files(spark, f"{root}/landing")
    lh = listings_hosts(stg_listings(l), stg_hosts(h))
    q = monthly_trends_stream(spark, stg_bookings(b), lh, f"{folder}/*", f"{root}/state",
                              f"{root}/monthly", f"{root}/quarantine", f"{root}/ck",
                              max_files_per_trigger=1)
    q.awaitTermination()
    cols = ["year_month", "city", "country", "room_type", "booking_status", "total_bookings",
            "total_revenue", "last_booking_date"]
    got = sorted(map(tuple, read_monthly(spark, f"{root}/monthly").select(*cols).collect()),
                 key=str)
    current = expected_current(spark).drop("origin")
    want = sorted(map(tuple, monthly_trends(enrich(current, lh)).select(*cols).collect()),
                  key=str)
    assert got == want


def test_file_quality_stream(spark):
    root = scratch_path(spark, "t-fq")
    folder = write_landing_files(spark, f"{root}/landing")
    q = landing_file_quality_stream(spark, f"{folder}/*", f"{root}/per_file", f"{root}/ck",
                                    max_files_per_trigger=1)
    q.awaitTermination()
    rows = {r.source_file: r for r in spark.read.parquet(f"{root}/per_file").collect()}
    assert (rows[F1].lines, rows[F1].valid_lines, rows[F1].rejected_lines) == (7, 2, 5)
    assert (rows[F2].lines, rows[F2].valid_lines, rows[F2].rejected_lines) == (3, 2, 1)
    assert rows[F3].first_landed_at < rows[F3].last_landed_at


def test_replayed_batch_recomputes_months_left_behind(spark):
    """A batch applied to the state twice (as after a crash) still clears the old month."""
    from staysight.streaming.landing import apply_lines, init_state, touched_months
    h, l, b = raw_tables(spark)
    root = scratch_path(spark, "t-replay")
    init_state(spark, stg_bookings(b), f"{root}/state")
    # booking 108 moves from 2023-02 to 2024-03
    moved = [line(F1, 2, 0, "108", "10", "2024-03-03", "1", "50", "0", "0", "confirmed",
                  "2024-05-01 05:00:00")]
    batch = landing_df(spark, moved)
    first, again = (touched_months(
        spark, apply_lines(spark, batch, f"{root}/state", f"{root}/q", 7), f"{root}/state", 7)
        for _ in range(2))
    assert (2023, 2) in first and (2023, 2) in again


def test_months_left_behind_are_known_without_the_snapshot(spark, monkeypatch):
    from staysight.streaming import landing as state
    undated = (109, 10, None, 1, D(50), None, None, "pending", None)
    h, l, b = raw_tables(spark, bookings=[*BOOKINGS, undated])
    root = scratch_path(spark, "t-left")
    state.init_state(spark, stg_bookings(b), f"{root}/state")
    # booking 108 moves on from 2023-02, 120 is new and 109 gets its date
    lines = [line(F1, n, 0, key, "10", day, "1", "50", "0", "0", "confirmed", "2024-05-01 05:00:00")
             for n, (key, day) in enumerate([("108", "2024-03-03"), ("120", "2024-05-05"), ("109", "2024-06-06")])]
    changes = [state.apply_lines(spark, landing_df(spark, some), f"{root}/state", f"{root}/q", batch) for batch, some in ((1, lines[:2]), (2, lines[2:]))]
    monkeypatch.setattr(state, "read_state", None)
    assert state.touched_months(spark, changes[0], f"{root}/state", 1) == [(2023, 2), (2024, 3), (2024, 5)]
    assert set(state.touched_months(spark, changes[1], f"{root}/state", 2)) == {(None, None), (2024, 6)}


def test_stream_from_empty_bookings_table(spark):
    h, l, b = raw_tables(spark, bookings=[])
    root = scratch_path(spark, "t-empty-stream")
    folder = write_landing_files(spark, f"{root}/landing")
    q = booking_upsert_stream(spark, stg_bookings(b), f"{folder}/*", f"{root}/state",
                              f"{root}/quarantine", f"{root}/ck")
    q.awaitTermination()
    got = {r.booking_id: r.booking_status for r in
           read_current_bookings(spark, f"{root}/state").collect()}
    assert got == {104: "cancelled", 110: "confirmed", 103: "confirmed"}
