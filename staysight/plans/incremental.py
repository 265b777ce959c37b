"""Keeping the monthly trends table current without rebuilding it.

Two approaches are offered:

* ``monthly_trends_incremental`` aggregates bookings dated from the stored
  high-water mark minus three months and merges the rows by surrogate key
  (update or insert, never delete).  Such a merge has two flaws: the oldest month of the window is
  overwritten with partial totals, and a group emptied by a status change
  keeps its stale row.
* ``monthly_trends_refresh`` replaces whole months from the first day of the
  lookback month; months left without bookings disappear.  Re-running it is
  safe, and its result equals a full rebuild whenever all changes fall inside
  the lookback.  This is the recommended job.

Stored tables are partitioned by booking year and month, so a refresh
rewrites only the months it recomputes.  Bookings are read through
``enriched_since(day)``, which lets the caller push the date bound down to the
bookings scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysight.operators.joins import ENRICHED_SCHEMA
from staysight.operators.marts import MONTHLY_TRENDS_COLUMNS, monthly_trends
from staysight.plans.storage import (CLUSTER_COLUMNS, clustered_write, read_clustered,
                                     replace_months, replace_table, stage, remove_own,
                                     table_exists)

SK = "month_city_roomtype_status_sk"
EnrichedSince = Callable[[str | None], DataFrame]


class SchemaChangeError(RuntimeError):
    """Incoming rows add or drop a column relative to the stored table."""


class DuplicateKeyError(RuntimeError):
    """Incoming rows hold the same merge key more than once."""


def monthly_schema(spark: SparkSession):
    """Schema of the monthly trends table (for reading a table stored without rows)."""
    return monthly_trends(spark.createDataFrame([], ENRICHED_SCHEMA)).schema


def _read(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    return read_clustered(spark, path, columns, empty_schema=monthly_schema(spark))


def lookback_start(stored: DataFrame, months: int = 3,
                   whole_months: bool = False) -> dt.date | None:
    """Latest stored ``last_booking_date`` minus ``months`` calendar months.

    The day is clamped to the end of a shorter month (31 May -> 28/29 Feb).
    With ``whole_months`` the result is floored to the first of its month.
    NULL (None) for an empty table.  One value reaches the driver.
    """
    start = F.add_months(F.max("last_booking_date"), -months)
    if whole_months:
        start = F.trunc(start, "month")
    return stored.agg(start.alias("start")).first()["start"]


def lookback_filter(enriched: DataFrame, stored: DataFrame, months: int = 3) -> DataFrame:
    """Rows of E an incremental run must reprocess: dated on or after the lookback start.

    An empty stored table gives no start and therefore no rows.
    """
    start = lookback_start(stored, months)
    if start is None:
        return enriched.limit(0)
    return enriched.filter(F.col("booking_date") >= F.lit(start))


def schema_diff(stored_columns: list[str], incoming_columns: list[str]) -> tuple[list, list]:
    """(added, removed) column names, compared case-insensitively, sorted."""
    stored = {c.lower(): c for c in stored_columns}
    incoming = {c.lower(): c for c in incoming_columns}
    added = sorted(incoming[k] for k in incoming.keys() - stored.keys())
    removed = sorted(stored[k] for k in stored.keys() - incoming.keys())
    return added, removed


def schema_guard(stored_columns: list[str], incoming_columns: list[str]) -> None:
    """Refuse incoming rows that add or drop a column (order and types not checked)."""
    added, removed = schema_diff(stored_columns, incoming_columns)
    if added or removed:
        raise SchemaChangeError(f"columns added {added}, removed {removed}")


def duplicate_keys(rows: DataFrame, key: str = SK) -> bool:
    """Whether a non-NULL key occurs more than once (stops at the first one found)."""
    dups = (rows.filter(F.col(key).isNotNull()).groupBy(key).count()
            .filter(F.col("count") > 1).limit(1))
    return len(dups.collect()) > 0


def _months_of(rows: DataFrame) -> list[tuple]:
    return [(r[0], r[1]) for r in rows.select(*CLUSTER_COLUMNS).distinct().collect()]


def in_months(months: list[tuple]) -> F.Column:
    """Partition filter selecting the given (year, month) pairs, NULL pair included."""
    cond = F.lit(False)
    for y, m in months:
        if y is None:
            cond = cond | (F.col("booking_year").isNull() & F.col("booking_month").isNull())
        else:
            cond = cond | ((F.col("booking_year") == y) & (F.col("booking_month") == m))
    return cond


def _merge_by_key(spark: SparkSession, incoming: DataFrame, path: str, key: str) -> None:
    """Replace stored rows whose key is incoming, insert the rest, within touched months."""
    staged, stage_path = stage(incoming, "merge-incoming")
    months = _months_of(staged)
    if months:
        stored = _read(spark, path, staged.columns).filter(in_months(months))
        incoming_keys = staged.select(key).filter(F.col(key).isNotNull()).distinct()
        kept = stored.join(incoming_keys, key, "left_anti")
        replace_months(spark, kept.unionByName(staged), path, months)
    remove_own(spark, stage_path)


def merge_upsert(spark: SparkSession, incoming: DataFrame, path: str, key: str = SK) -> None:
    """Keyed merge: matching stored rows are replaced, new keys inserted, nothing deleted.

    Raises ``DuplicateKeyError`` (the target untouched) when a key repeats in the
    incoming rows; stored rows with a NULL key never match.
    """
    if duplicate_keys(incoming, key):
        raise DuplicateKeyError(f"incoming rows repeat {key}")
    _merge_by_key(spark, incoming, path, key)


def delete_insert(spark: SparkSession, incoming: DataFrame, path: str, key: str = SK) -> None:
    """Remove every stored row of an incoming key, then insert all incoming rows.

    Repeated incoming keys are all kept.
    """
    _merge_by_key(spark, incoming, path, key)


def append_rows(incoming: DataFrame, path: str) -> None:
    """Append incoming rows as they are: no matching, no dedup."""
    clustered_write(incoming, path, mode="append")


def _full_monthly(enriched_since: EnrichedSince, dated_only: bool) -> DataFrame:
    e = enriched_since(None)
    if dated_only:
        e = e.filter(F.col("booking_date").isNotNull())
    return monthly_trends(e)


def monthly_trends_incremental(spark: SparkSession, enriched_since: EnrichedSince, path: str,
                               months: int = 3) -> None:
    """One run of the keyed-merge incremental table.

    Missing target: full build.  Otherwise rows dated from the lookback start
    are aggregated, checked (no column change, no repeated key) and merged by
    key.  An existing but empty target has no lookback start and loads nothing.
    """
    if not table_exists(spark, path):
        clustered_write(_full_monthly(enriched_since, dated_only=False), path)
        return
    stored = _read(spark, path)
    start = lookback_start(stored, months)
    if start is None:
        return
    incoming = monthly_trends(enriched_since(start.isoformat()))
    schema_guard([c for c in stored.columns], incoming.columns)
    merge_upsert(spark, incoming, path)


def _stored_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    if not table_exists(spark, path):
        return None
    stored = _read(spark, path)
    return stored if stored.limit(1).count() else None


def refresh_months(spark: SparkSession, enriched_since: EnrichedSince, path: str,
                   months: int = 3, include_undated: bool = False) -> None:
    """One run of the whole-month refresh.

    Missing target, or one without a dated month: full build.  Otherwise every stored month from the
    first day of the lookback month on is replaced by the months recomputed
    from bookings dated from that day; emptied months are removed.
    ``include_undated`` also recomputes the group of bookings without a date.
    """
    stored = _stored_or_none(spark, path)
    start = lookback_start(stored, months, whole_months=True) if stored else None
    if start is None:
        clustered_write(_full_monthly(enriched_since, dated_only=not include_undated), path)
        return
    recent = enriched_since(start.isoformat())
    new_rows = monthly_trends(recent)
    if include_undated:
        undated = enriched_since(None).filter(F.col("booking_date").isNull())
        new_rows = new_rows.unionByName(monthly_trends(undated))
    stale = _months_of(stored.filter(F.col("month_start_date") >= F.lit(start)))
    replace_months(spark, new_rows, path, stale)


def monthly_trends_backfill(spark: SparkSession, enriched_since: EnrichedSince, path: str,
                            from_month: str = "2025-01", to_month: str = "2025-06") -> None:
    """Restate the months ``from_month`` .. ``to_month`` ('YYYY-MM') from current data.

    Stored months in the range are replaced (or emptied); others are untouched.
    """
    first = dt.date.fromisoformat(f"{from_month}-01")
    last = dt.date.fromisoformat(f"{to_month}-01")
    in_range = (F.col("booking_date") >= F.lit(first)) & \
        (F.trunc(F.col("booking_date"), "month") <= F.lit(last))
    new_rows = monthly_trends(enriched_since(first.isoformat()).filter(in_range))
    months, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        months.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    replace_months(spark, new_rows, path, months)


SCHEMA_POLICIES = ("fail", "ignore", "append_new_columns", "sync_all_columns")


def _align(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Project ``df`` onto (name, type) columns, adding missing ones as NULL."""
    have = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(have[n.lower()]).cast(t).alias(n) if n.lower() in have
                       else F.lit(None).cast(t).alias(n) for n, t in columns])


def refresh_with_schema_policy(spark: SparkSession, incoming: DataFrame, path: str,
                               start: dt.date, policy: str = "fail") -> None:
    """Replace stored months from ``start`` with ``incoming`` rows whose columns changed.

    ``fail`` refuses any change; ``ignore`` keeps the stored columns (new ones
    dropped, missing ones NULL); ``append_new_columns`` widens the stored table;
    ``sync_all_columns`` makes it match the incoming columns exactly.  A schema
    change rewrites the table once; otherwise only the recent months move.
    """
    if policy not in SCHEMA_POLICIES:
        raise ValueError(f"unknown schema policy {policy!r}")
    stored = _read(spark, path)
    stored_types = [(f.name, f.dataType.simpleString()) for f in stored.schema.fields]
    incoming_types = [(f.name, f.dataType.simpleString()) for f in incoming.schema.fields]
    added, removed = schema_diff(stored.columns, incoming.columns)
    if policy == "fail" or not (added or removed):
        schema_guard(stored.columns, incoming.columns)
        stale = _months_of(stored.filter(F.col("month_start_date") >= F.lit(start)))
        replace_months(spark, incoming.select(*stored.columns), path, stale)
        return
    if policy == "ignore":
        stale = _months_of(stored.filter(F.col("month_start_date") >= F.lit(start)))
        replace_months(spark, _align(incoming, stored_types), path, stale)
        return
    if policy == "append_new_columns":
        extra = {a.lower() for a in added}
        target = stored_types + [(n, t) for n, t in incoming_types if n.lower() in extra]
    else:
        target = incoming_types
    # the group of undated bookings has no month and stays
    kept = stored.filter(F.coalesce(F.col("month_start_date") < F.lit(start), F.lit(True)))
    rows = _align(kept, target).unionByName(_align(incoming, target))
    replace_table(rows, path, clustered=True)


def read_monthly(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored monthly trends table with its columns in report order."""
    stored = _read(spark, path)
    ordered = [c for c in MONTHLY_TRENDS_COLUMNS if c in stored.columns]
    return stored.select(*ordered, *[c for c in stored.columns if c not in ordered])
