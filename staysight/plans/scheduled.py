"""The scheduled refresh: one kept set of tables, brought up to date run by run.

The target folder holds the current bookings (``bookings``), the monthly trends
(``monthly_trends``), the rejected lines (``quarantine``), the lines that each run took
(``lines``, by landing day, with a digest of each day in ``days``) and one log row per run (``log``).  A run counts as done once its log row is
written.  A stopped run is repeated whole by the next one, which takes the same lines and
all that landed since, so nothing is lost and nothing applied twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from staysight.functions.calendar import utc_date
from staysight.operators.landing import LANDING_KEY
from staysight.plans.incremental import read_monthly
from staysight.plans.storage import complete_tables
from staysight.sources.schemas import BOOKING_FIELDS, LANDING_RAW
from staysight.streaming.landing import (apply_lines, init_monthly, init_state, read_changes,
                                         refresh_touched_months)

LOG_SCHEMA = ("run_time timestamp, new_lines bigint, rejected_lines bigint, inserted_bookings bigint, "
              "changed_bookings bigint, total_bookings bigint, confirmed_revenue decimal(38,2)")
TAKEN = StructType(LANDING_RAW.fields + [StructField("day", DateType())])


def day_digests(lines: DataFrame) -> DataFrame:
    """Number and checksum of the lines of each landing day (UTC): equal for equal lines."""
    return lines.groupBy(utc_date(F.col("landed_at")).alias("day")) \
        .agg(F.count("*").alias("lines"), F.sum(F.xxhash64(*LANDING_KEY).cast("decimal(20,0)")).cast("decimal(38,0)").alias("checksum"))


def new_lines(spark: SparkSession, landing: DataFrame, target: str, done: list[int],
              run_time: dt.datetime) -> DataFrame:
    """Lines landed before ``run_time`` that none of the ``done`` runs took, with their landing ``day``.

    Days whose lines were all taken, as their digests tell, are not compared line by line.
    """
    landed = landing.where(F.col("landed_at") < F.lit(run_time)).withColumn("day", utc_date(F.col("landed_at")))
    if not done:
        return landed
    known = spark.read.parquet(*(f"{target}/days/run={n}" for n in done)) \
        .groupBy("day").agg(F.sum("lines").alias("lines"), F.sum("checksum").cast("decimal(38,0)").alias("checksum"))
    open_days = [row["day"] for row in day_digests(landed).join(known, known.columns, "left_anti").select("day").collect()]
    if not open_days:
        return landed.limit(0)
    first = dt.datetime.combine(min(open_days), dt.time(), dt.timezone.utc)
    taken = spark.read.schema(TAKEN).option("basePath", f"{target}/lines").parquet(*(f"{target}/lines/run={n}" for n in done)) \
        .where(F.col("day").isin(open_days)).select(*(F.col(c).alias(f"taken_{c}") for c in LANDING_KEY))
    same = [F.col(c).eqNullSafe(F.col(f"taken_{c}")) for c in LANDING_KEY]
    return landed.where((F.col("landed_at") >= F.lit(first)) & F.col("day").isin(open_days)).join(taken, same, "left_anti")


def changed_bookings(spark: SparkSession, state: str, number: int) -> tuple[int, int]:
    """How many bookings a run inserted, and how many it changed in any column but their origin."""
    before, after = F.col("old"), F.struct(*BOOKING_FIELDS)
    return tuple(read_changes(spark, state, number).agg(
        F.count_if(before.isNull()), F.count_if(before.isNotNull() & (after != before))).first())


def run_once(spark: SparkSession, listings_hosts: DataFrame, landing: DataFrame, target: str,
             run_time: dt.datetime) -> None:
    """Apply all new lines landed before ``run_time`` to the stored tables and log the run."""
    state, monthly = f"{target}/bookings", f"{target}/monthly_trends"
    done = sorted(complete_tables(spark, f"{target}/log", "run"))
    number = max(done, default=-1) + 1
    taken = f"{target}/lines/run={number}"
    new_lines(spark, landing, target, done, run_time).write.mode("overwrite") \
        .option("partitionOverwriteMode", "static").partitionBy("day").parquet(taken)
    lines = spark.read.schema(TAKEN).parquet(taken).select(*LANDING_RAW.names)
    day_digests(lines).coalesce(1).write.mode("overwrite").parquet(f"{target}/days/run={number}")
    changes = apply_lines(spark, lines, state, f"{target}/quarantine", number, keep_old=BOOKING_FIELDS)
    refresh_touched_months(spark, changes, listings_hosts, state, monthly, number)
    rejected = spark.read.schema("line_no bigint").parquet(f"{target}/quarantine/batch={number}").count()
    revenue = F.sum(F.when(F.col("booking_status") == "confirmed", F.col("total_revenue")))
    totals = read_monthly(spark, monthly).agg(F.coalesce(F.sum("total_bookings"), F.lit(0)),
                                              F.coalesce(revenue, F.lit(0)).cast("decimal(38,2)")).first()
    entry = (run_time, lines.count(), rejected, *changed_bookings(spark, state, number), *totals)
    spark.createDataFrame([entry], LOG_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{target}/log/run={number}")


def read_log(spark: SparkSession, target: str) -> DataFrame:
    """One row per finished run."""
    runs = complete_tables(spark, f"{target}/log", "run")
    return spark.read.schema(LOG_SCHEMA).parquet(*runs.values()) if runs else spark.createDataFrame([], LOG_SCHEMA)


def scheduled_refresh(spark: SparkSession, staged_bookings: DataFrame, listings_hosts: DataFrame, landing: DataFrame,
                      target: str, run_times: list[dt.datetime]) -> DataFrame:
    """Do the runs of ``run_times`` (with time zone) that are later than the last finished one; returns the log.

    A missing target starts from the bookings table alone.
    """
    init_state(spark, staged_bookings, f"{target}/bookings")
    init_monthly(spark, listings_hosts, f"{target}/bookings", f"{target}/monthly_trends")
    last = read_log(spark, target).agg(F.max(F.col("run_time").cast("long"))).first()[0]
    for run_time in sorted(run_times):
        if last is None or run_time.timestamp() > last:
            run_once(spark, listings_hosts, landing, target, run_time)
    return read_log(spark, target)
