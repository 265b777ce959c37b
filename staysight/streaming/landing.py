"""Continuous jobs over the landing feed.

The landing folder is read with Structured Streaming; each micro-batch is
applied with ``foreachBatch`` and every step is idempotent, so a batch that
is replayed after a failure (at-least-once delivery) leaves the same tables.
Progress (which files were consumed) lives in the query's checkpoint folder,
so a stopped job resumes where it left off.

The current-bookings state is a snapshot of all batches up to n and the changes of each later
batch (``changes/batch=<n>``), which are put over it when it is read.  The snapshot is stored twice:
by month of the booking date (``base=<n>``) and in buckets of booking ids (``ids=<n>``), so that a
batch reads only the months and the buckets it touches.
A batch writes its own changes only, and only versions that are later than those it finds; it never
touches what others wrote: a stop at any point leaves the state whole, and a replayed batch writes
its changes anew.  After ``MERGE_AFTER`` batches the next one first writes a new snapshot of them;
the older ones are not read any more and can be removed by a retention rule.  The monthly trends job
recomputes the months that hold an old or a new date of a booking that a batch changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from staysight.operators.joins import enrich
from staysight.operators.landing import (CURRENT_COLUMNS, VERSION_ORDER, latest_versions,
                                         validate_landing, versions_from_bookings,
                                         versions_from_landing)
from staysight.operators.marts import monthly_trends
from staysight.plans.incremental import in_months
from staysight.plans.storage import (CLUSTER_COLUMNS, clustered_write, complete_tables,
                                     remove_own, replace_months, stage, table_exists)
from staysight.operators.staging import stg_bookings
from staysight.sources.schemas import BOOKING_FIELDS, BOOKINGS_RAW
from staysight.sources.tables import read_landing_stream

STATE_COLUMNS = BOOKING_FIELDS + ["origin"] + [c for c in VERSION_ORDER if c != "created_at"]
# Batches of changes that are merged on reading before a new snapshot is written.
MERGE_AFTER = 50
# Parts of the snapshot by booking id.
BUCKETS = 64
# Tasks that share a bucket when the first snapshot is written.
PARTS_OF_BUCKET = 2


def _with_month(df: DataFrame) -> DataFrame:
    return (df.withColumn("booking_year", F.year("booking_date"))
            .withColumn("booking_month", F.month("booking_date")))


def _bucket() -> Column:
    return F.pmod(F.xxhash64("booking_id"), F.lit(BUCKETS)).cast("int")


def write_snapshot(state: DataFrame, state_path: str, number: int) -> None:
    """Store the state in both layouts.  It counts once ``base=<number>``, written last, is complete.

    A state that has a ``bucket`` already lies together by it.
    """
    by_id = f"{state_path}/ids={number}"
    if "bucket" not in state.columns:
        state = state.withColumn("bucket", _bucket()).hint("rebalance", "bucket")
    state = state.select(*STATE_COLUMNS, "bucket")
    state.write.mode("overwrite").option("partitionOverwriteMode", "static").option("compression", "zstd") \
        .partitionBy("bucket").parquet(by_id)
    # the second layout is read from the first, so the state is worked out and stored once
    clustered_write(_with_month(state.sparkSession.read.schema(state.schema).parquet(by_id).select(*STATE_COLUMNS)), f"{state_path}/base={number}")


def first_state(staged_bookings: DataFrame) -> DataFrame:
    """The state from the bookings table alone, with its ``bucket``.

    The bookings are moved once: they are brought together by bucket, and versions are compared there.
    """
    part = F.pmod(F.hash("booking_id"), F.lit(PARTS_OF_BUCKET))
    versions = versions_from_bookings(staged_bookings).withColumns({"bucket": _bucket(), "part": part})
    return latest_versions(versions.repartition("bucket", "part"), "bucket", "part").select(*STATE_COLUMNS, "bucket")


def init_state(spark: SparkSession, staged_bookings: DataFrame, state_path: str) -> None:
    """Write the first snapshot from the bookings table, unless there is a complete one."""
    if not complete_tables(spark, state_path, "base"):
        write_snapshot(first_state(staged_bookings), state_path, -1)


def state_schema(spark: SparkSession) -> StructType:
    """Schema of the stored snapshots and changes."""
    empty = spark.createDataFrame([], BOOKINGS_RAW)
    return latest_versions(versions_from_bookings(stg_bookings(empty))).select(*STATE_COLUMNS).schema


def _later_changes(spark: SparkSession, state_path: str, base: int,
                   before: int | None) -> dict[int, str]:
    return {n: path for n, path in complete_tables(spark, f"{state_path}/changes", "batch").items()
            if n > base and (before is None or n < before)}


def read_state(spark: SparkSession, state_path: str, before: int | None = None,
               months: list[tuple[int | None, int | None]] | None = None, of: DataFrame | None = None) -> DataFrame:
    """Latest version of every booking, after all batches or those ``before`` a number.

    With either ``months`` or ``of`` (a few rows with ``booking_id``) only the bookings dated in these
    (year, month) pairs or with these ids are returned, and only their parts of the snapshot read.
    """
    schema, base_columns = state_schema(spark), CLUSTER_COLUMNS if of is None else ["bucket"]
    newest = max(n for n in complete_tables(spark, state_path, "base") if before is None or n < before)
    stored = StructType(schema.fields + [StructField(c, IntegerType()) for c in base_columns])
    base = spark.read.schema(stored).parquet(f"{state_path}/{'base' if of is None else 'ids'}={newest}")
    if of is not None:
        buckets = [row[0] for row in of.select(_bucket()).distinct().collect()]  # ``BUCKETS`` at most
        base = base.where(F.col("bucket").isin(buckets)).join(of.select("booking_id"), "booking_id", "left_semi")
    if months is not None:
        base = base.where(in_months(months))
    base = base.select(*STATE_COLUMNS)
    later = _later_changes(spark, state_path, newest, before)
    if not later:
        return base
    changes = spark.read.schema(schema).parquet(*later.values())
    if of is not None:
        changes = changes.join(of.select("booking_id"), "booking_id", "left_semi")
    latest = latest_versions(changes).select(*STATE_COLUMNS)
    if months is not None:
        latest = _with_month(latest).where(in_months(months)).select(*STATE_COLUMNS)
    return base.join(changes.select("booking_id"), "booking_id", "left_anti").unionByName(latest)


def read_changes(spark: SparkSession, state_path: str, batch_id: int) -> DataFrame:
    """The versions that a batch stored, each with what was kept of the version before as ``old`` (NULL for a new booking)."""
    schema = state_schema(spark)
    old = StructType([schema[c] for c in BOOKING_FIELDS])
    return spark.read.schema(StructType(schema.fields + [StructField("old", old)])).parquet(f"{state_path}/changes/batch={batch_id}")


def apply_lines(spark: SparkSession, lines: DataFrame, state_path: str, quarantine_path: str, batch_id: int,
                keep_old: Sequence[str] = ("booking_date",)) -> DataFrame:
    """Add one batch of landed lines to the state; the versions that it changes are returned.

    Each is stored with the fields ``keep_old`` of the version before the batch, which spares later
    steps another search in the snapshot (see ``read_changes``).
    Rejected lines go to ``quarantine_path/batch=<id>``.  Both are overwritten on replay.
    """
    newest = max(complete_tables(spark, state_path, "base"))
    if len(_later_changes(spark, state_path, newest, batch_id)) > MERGE_AFTER:
        write_snapshot(read_state(spark, state_path, before=batch_id), state_path, batch_id - 1)
    checked, checked_path = stage(validate_landing(lines), f"batch-{batch_id}")
    (checked.filter(F.col("bad_column").isNotNull())
     .select("source_file", "line_no", "landed_at", "bad_column", "raw_value")
     .write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}"))
    valid = checked.filter(F.col("bad_column").isNull())
    path = f"{state_path}/changes/batch={batch_id}"
    new, new_path = stage(latest_versions(versions_from_landing(valid)).select(*STATE_COLUMNS), f"batch-{batch_id}")
    old = read_state(spark, state_path, before=batch_id, of=new)
    order = lambda rows: F.struct(*(rows[c] for c in VERSION_ORDER))
    new.join(old, new["booking_id"] == old["booking_id"], "left") \
        .where(old["booking_id"].isNull() | (order(new) >= order(old))) \
        .select(*(new[c] for c in STATE_COLUMNS), F.when(old["booking_id"].isNotNull(), F.struct(*(old[c] for c in keep_old))).alias("old")) \
        .write.mode("overwrite").parquet(path)
    remove_own(spark, checked_path)
    remove_own(spark, new_path)
    return spark.read.schema(state_schema(spark)).parquet(path)


def touched_months(spark: SparkSession, changes: DataFrame, state_path: str,
                   batch_id: int) -> list[tuple[int | None, int | None]]:
    """(year, month) of every old and new date of the bookings that a batch changes.

    Old dates are those before the batch, so a replay finds the same months.
    """
    old = read_changes(spark, state_path, batch_id).where("old IS NOT NULL").select("old.booking_date")
    months = _with_month(old.unionByName(changes.select("booking_date"))) \
        .select(*CLUSTER_COLUMNS).distinct()
    return sorted(map(tuple, months.collect()), key=str)


def init_monthly(spark: SparkSession, listings_hosts: DataFrame, state_path: str, monthly_path: str) -> None:
    """Build the monthly table from E over the state, unless there is one."""
    if not table_exists(spark, monthly_path):
        state = read_state(spark, state_path).select(*BOOKING_FIELDS)
        clustered_write(monthly_trends(enrich(state, listings_hosts)), monthly_path)


def refresh_touched_months(spark: SparkSession, changes: DataFrame, listings_hosts: DataFrame,
                           state_path: str, monthly_path: str, batch_id: int) -> None:
    """Recompute, whole, the months of the monthly table that a batch's ``changes`` touch."""
    touched = touched_months(spark, changes, state_path, batch_id)
    if touched:
        current = read_state(spark, state_path, months=touched)
        rows = monthly_trends(enrich(current.select(*BOOKING_FIELDS), listings_hosts))
        replace_months(spark, rows, monthly_path, touched)


def booking_upsert_stream(spark: SparkSession, staged_bookings: DataFrame, landing_path: str,
                          state_path: str, quarantine_path: str, checkpoint_path: str,
                          max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Keep the current-bookings table up to date from the landing feed.

    With ``available_now`` the query consumes everything landed so far and
    stops; otherwise it keeps running on a processing-time trigger.
    """
    init_state(spark, staged_bookings, state_path)

    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_lines(spark, batch, state_path, quarantine_path, batch_id)

    return start_batches(read_landing_stream(spark, landing_path, max_files_per_trigger), apply,
                  checkpoint_path, available_now)


def monthly_trends_stream(spark: SparkSession, staged_bookings: DataFrame,
                          listings_hosts: DataFrame, landing_path: str, state_path: str,
                          monthly_path: str, quarantine_path: str, checkpoint_path: str,
                          max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Apply landed files and recompute, whole, every monthly-trends month they touch.

    Missing tables are built first: the state from the bookings table, the
    monthly table from E over that state.
    """
    init_state(spark, staged_bookings, state_path)
    init_monthly(spark, listings_hosts, state_path, monthly_path)

    def apply(batch: DataFrame, batch_id: int) -> None:
        changes = apply_lines(spark, batch, state_path, quarantine_path, batch_id)
        refresh_touched_months(spark, changes, listings_hosts, state_path, monthly_path, batch_id)

    return start_batches(read_landing_stream(spark, landing_path, max_files_per_trigger), apply,
                  checkpoint_path, available_now)


def landing_file_quality_stream(spark: SparkSession, landing_path: str, target_path: str,
                                checkpoint_path: str, max_files_per_trigger: int | None = None,
                                available_now: bool = True) -> StreamingQuery:
    """Running counts of valid and rejected lines per landed file.

    A streaming aggregation keyed by file keeps its totals in the state store
    (one small row per file); each batch rewrites the per-file table from the
    complete aggregate, so a replay or restart cannot double count.
    """
    lines = validate_landing(read_landing_stream(spark, landing_path, max_files_per_trigger))
    per_file = (lines.groupBy("source_file")
                .agg(F.count(F.lit(1)).alias("lines"),
                     F.sum(F.when(F.col("bad_column").isNull(), 1).otherwise(0)).cast("bigint")
                     .alias("valid_lines"),
                     F.sum(F.when(F.col("bad_column").isNotNull(), 1).otherwise(0))
                     .cast("bigint").alias("rejected_lines"),
                     F.min("landed_at").alias("first_landed_at"),
                     F.max("landed_at").alias("last_landed_at")))

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target_path)

    writer = (per_file.writeStream.outputMode("complete").foreachBatch(apply)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="1 minute")
    return writer.start()


def start_batches(stream: DataFrame, apply, checkpoint_path: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="1 minute")
    return writer.start()


def read_current_bookings(spark: SparkSession, state_path: str) -> DataFrame:
    """The stored current-bookings table in its published shape."""
    return read_state(spark, state_path).select(*CURRENT_COLUMNS)
