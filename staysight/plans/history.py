"""Every state a booking was in, with the time it held.

The history is only ever added to: ``versions/batch=0`` holds the bookings table, and each run adds the
states that its landed lines started (``versions/batch=<n>``).  When a state ended follows
from the next one, so nothing stored has to change.  A stopped run leaves an incomplete batch, which
nobody reads and the next run writes anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staysight.operators.landing import LANDING_KEY, latest_versions, validate_landing, versions_from_bookings
from staysight.plans.storage import complete_tables, remove_own, stage
from staysight.sources.schemas import BOOKING_FIELDS

ORDER = ["landed_at", "source_file", "line_no"]
FIELDS = [name for name in BOOKING_FIELDS if name != "booking_id"]
STORED = ["booking_id", "version", *ORDER, *FIELDS]


def _stored(spark: SparkSession, target: str) -> DataFrame:
    first, *others = complete_tables(spark, f"{target}/versions", "batch").values()
    return spark.read.schema(spark.read.parquet(first).schema).parquet(first, *others)


def start_history(spark: SparkSession, staged_bookings: DataFrame, target: str) -> None:
    """Begin with the latest row of each booking in the bookings table, unless there is a history."""
    if not complete_tables(spark, f"{target}/versions", "batch"):
        latest_versions(versions_from_bookings(staged_bookings)).withColumn("version", F.lit(1)).select(*STORED) \
            .write.mode("overwrite").parquet(f"{target}/versions/batch=0")


def add_landed(spark: SparkSession, landing: DataFrame, target: str) -> None:
    """Add the states that landed lines started; rejected lines go to ``quarantine/batch=<n>``.

    A line that repeats its booking's state, or that is no later than the last stored state, adds
    nothing, so lines may be taken again.  Runs must take lines in the order of landing.
    """
    number = max(complete_tables(spark, f"{target}/versions", "batch")) + 1
    checked, checked_path = stage(validate_landing(landing), "history-lines")
    checked.where("bad_column IS NOT NULL").select(*LANDING_KEY, "bad_column", "raw_value") \
        .write.mode("overwrite").parquet(f"{target}/quarantine/batch={number}")
    state, place = F.struct(*FIELDS), F.struct(*ORDER)
    lines = checked.where("bad_column IS NULL").groupBy("booking_id", *ORDER).agg(F.max(state).alias("state"))
    # the last stored state of the bookings at hand stands before their lines
    last = _stored(spark, target).join(lines.select("booking_id"), "booking_id", "left_semi") \
        .groupBy("booking_id").agg(F.max_by(F.struct("version", *ORDER, state.alias("state")), "version").alias("last")) \
        .select("booking_id", "last.*")
    of_booking = Window.partitionBy("booking_id")
    in_order = of_booking.orderBy(F.col("version").isNull(), *ORDER)
    last_place = F.max(F.when(F.col("version").isNotNull(), place)).over(of_booking)
    started = last.unionByName(lines, allowMissingColumns=True) \
        .withColumn("last_place", last_place).where(F.col("version").isNotNull() | F.col("last_place").isNull() | (place > F.col("last_place"))) \
        .withColumn("new", F.col("version").isNull() & ~F.col("state").eqNullSafe(F.lag("state").over(in_order))) \
        .withColumn("number", F.coalesce(F.max("version").over(of_booking), F.lit(0)) + F.sum(F.col("new").cast("int")).over(in_order))
    started.where("new").select("booking_id", F.col("number").cast("int").alias("version"), *ORDER, "state.*") \
        .write.mode("overwrite").parquet(f"{target}/versions/batch={number}")
    remove_own(spark, checked_path)


def read_history(spark: SparkSession, target: str) -> DataFrame:
    """One row per state of a booking: its number and when it held.

    ``valid_from`` is NULL for the state in the bookings table, ``valid_to`` for the present one.
    """
    following = F.lead("landed_at").over(Window.partitionBy("booking_id").orderBy("version"))
    return _stored(spark, target).select("booking_id", "version", F.col("landed_at").alias("valid_from"), following.alias("valid_to"), *FIELDS)
