"""What landed lines tell about the life of a booking: waits that grow too long, and confirmations undone.

The stream checks each line once and keeps what the reports need of it, one folder for each batch,
which a replayed batch writes anew.  The reports order a booking's lines by when they landed,
whatever batch brought them, so batching, stops and files that come late do not change them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staysight.functions.revenue import revenue_null_safe
from staysight.operators.landing import latest_versions, validate_landing, versions_from_bookings
from staysight.plans.storage import complete_tables
from staysight.sources.tables import read_landing_stream
from staysight.streaming.landing import start_batches

KEPT = ("landed_at timestamp, source_file string, line_no bigint, booking_id bigint, booking_status string, "
        "revenue decimal(20,2)")
ORDER = ["landed_at", "source_file", "line_no"]  # of a booking's versions; its row in the bookings table has NULLs, which come first


def landed_versions_stream(spark: SparkSession, landing_path: str, versions_path: str, checkpoint_path: str,
                           max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep id, status and revenue of every landed line; rejected lines keep only when and where they landed."""
    def keep(batch: DataFrame, batch_id: int) -> None:
        valid = F.col("bad_column").isNull()
        validate_landing(batch).select(
            *ORDER, F.when(valid, F.col("booking_id")).alias("booking_id"), F.when(valid, F.col("booking_status")).alias("booking_status"),
            F.when(valid, revenue_null_safe()).alias("revenue")).write.mode("overwrite").parquet(f"{versions_path}/batch={batch_id}")

    return start_batches(read_landing_stream(spark, landing_path, max_files_per_trigger), keep, checkpoint_path, available_now)


def read_versions(spark: SparkSession, versions_path: str) -> DataFrame:
    """All lines kept by completed batches."""
    paths = complete_tables(spark, versions_path, "batch").values()
    return spark.read.schema(KEPT).parquet(*paths) if paths else spark.createDataFrame([], KEPT)


def stored_versions(staged_bookings: DataFrame) -> DataFrame:
    """The bookings table as first versions, one for each id, in the columns of ``KEPT``."""
    first = latest_versions(versions_from_bookings(staged_bookings))
    return first.select(*ORDER, "booking_id", "booking_status", revenue_null_safe().alias("revenue"))


def expired_waits(staged_bookings: DataFrame, lines: DataFrame, days: int) -> DataFrame:
    """Times that a booking stayed pending for ``days`` days of 24 hours or more.

    Bookings pending in the bookings table wait from the feed's first landing on.  A pending line
    starts a wait unless there is one, any other status ends it, and the feed's last landing is
    the present for those that still wait.
    """
    begin, now = (lines.agg(each("landed_at")).scalar() for each in (F.min, F.max))
    waiting = stored_versions(staged_bookings).where("booking_status = 'pending'")
    in_order = Window.partitionBy("booking_id").orderBy(*ORDER)
    pending = F.col("booking_status").eqNullSafe("pending")
    changes = waiting.union(lines.where("booking_id IS NOT NULL")) \
        .select("booking_id", *ORDER, pending.alias("pending")) \
        .withColumn("before", F.lag("pending", 1, False).over(in_order)).where("pending != before")
    length = F.make_dt_interval(F.lit(days))
    waits = changes.withColumn("until", F.lead("landed_at").over(in_order)).where("pending") \
        .select("booking_id", F.coalesce("landed_at", begin).alias("pending_since"), F.coalesce("until", now).alias("until"))
    return waits.withColumn("expired_at", F.col("pending_since") + length).where("expired_at <= until") \
        .select("booking_id", "pending_since", "expired_at")


def cancelled_confirmations(staged_bookings: DataFrame, lines: DataFrame) -> DataFrame:
    """Landed cancellations with the confirmation that each undoes.

    A cancellation undoes the confirmed versions since the cancellation before it.  The first of
    them tells since when the booking held (NULL if it is the row in the bookings table), the last
    one the revenue lost.  Only bookings with a landed cancellation are put in order.
    """
    earlier = Window.partitionBy("booking_id").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, -1)
    cancelled, confirmed = (F.col("booking_status").eqNullSafe(status) for status in ("cancelled", "confirmed"))
    place = F.struct(*ORDER)
    ended = lines.where(cancelled).select("booking_id").distinct()
    return stored_versions(staged_bookings.join(ended, "booking_id", "left_semi")).union(lines.join(ended, "booking_id", "left_semi").select(*lines.columns)) \
        .withColumn("life", F.coalesce(F.sum(cancelled.cast("int")).over(earlier), F.lit(0))) \
        .groupBy("booking_id", "life") \
        .agg(F.max(F.when(cancelled, place)).alias("end"), F.min(F.when(confirmed, place)).alias("first"),
             F.max(F.when(confirmed, F.struct(*ORDER, "revenue"))).alias("last")) \
        .where("end.source_file IS NOT NULL AND last IS NOT NULL") \
        .select("booking_id", "end.source_file", "end.line_no", F.col("end.landed_at").alias("cancelled_at"),
                F.col("first.landed_at").alias("confirmed_at"), F.col("last.revenue").alias("lost_revenue"))
