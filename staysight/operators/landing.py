"""Landed booking lines: validation, quarantine and the current-bookings upsert.

Lines arrive as text.  Each field is stripped of surrounding spaces (empty
text is NULL) and checked against the bookings schema; a line with any bad
field is set aside with the first bad column and its original text.  Valid
lines become booking versions, and the current state of each booking is its
latest version: landed lines beat the bookings table, a later landing beats
an earlier one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staysight.operators.quality import ACCEPTED_STATUSES
from staysight.sources.schemas import BOOKING_FIELDS

LANDING_KEY = ["source_file", "line_no", "landed_at"]
CURRENT_COLUMNS = BOOKING_FIELDS + ["origin"]
# Columns that order versions of one booking, most significant first.
VERSION_ORDER = ["_landed", "landed_at", "source_file", "line_no", "created_at"]

_DATE_RE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TS_RE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_ID_RE = r"\A[0-9]+\z"
_INT_RE = r"\A-?[0-9]+\z"
_MONEY_RE = r"\A-?[0-9]+(\.[0-9]{1,2})?\z"


def _clean(name: str) -> Column:
    t = F.trim(F.col(name))
    return F.when(t != "", t)


def typed_fields(clean: dict[str, Column]) -> dict[str, tuple[Column, Column]]:
    """Per booking field: (typed value, valid flag) from its stripped text."""
    out = {}
    for name in ("booking_id", "listing_id"):
        c = clean[name]
        v = F.when(c.rlike(_ID_RE), c.try_cast("bigint"))
        out[name] = (v, v.isNotNull())
    c = clean["booking_date"]
    v = F.when(c.rlike(_DATE_RE), F.try_to_date(c, "yyyy-MM-dd"))
    out["booking_date"] = (v, c.isNull() | v.isNotNull())
    c = clean["nights_booked"]
    v = F.when(c.rlike(_INT_RE), c.try_cast("int"))
    out["nights_booked"] = (v, c.isNull() | v.isNotNull())
    for name in ("booking_amount", "cleaning_fee", "service_fee"):
        c = clean[name]
        v = F.when(c.rlike(_MONEY_RE), c.try_cast("decimal(18,2)"))
        out[name] = (v, c.isNull() | v.isNotNull())
    c = clean["booking_status"]
    out["booking_status"] = (c, c.isNull() | c.isin(*ACCEPTED_STATUSES))
    c = clean["created_at"]
    v = F.when(c.rlike(_TS_RE), c.try_cast("timestamp_ntz"))
    out["created_at"] = (v, c.isNull() | v.isNotNull())
    return out


def validate_landing(landing: DataFrame) -> DataFrame:
    """Every landed line with its typed fields and ``bad_column`` (NULL when valid)."""
    clean = {name: _clean(name) for name in BOOKING_FIELDS}
    typed = typed_fields(clean)
    bad = F.coalesce(*[F.when(~ok, F.lit(name)) for name, (_, ok) in typed.items()])
    raw_value = None
    for name in typed:
        raw_value = (F.when(bad == name, F.col(name)) if raw_value is None
                     else raw_value.when(bad == name, F.col(name)))
    return landing.select(*LANDING_KEY,
                          *[v.alias(name) for name, (v, _) in typed.items()],
                          bad.alias("bad_column"), raw_value.alias("raw_value"))


def booking_landing_ingest(landing: DataFrame) -> DataFrame:
    """The valid landed lines, typed with the bookings schema."""
    return (validate_landing(landing).filter(F.col("bad_column").isNull())
            .select(*LANDING_KEY, *BOOKING_FIELDS))


def landing_quarantine(landing: DataFrame) -> DataFrame:
    """The rejected lines with the first failing column and its original text."""
    return (validate_landing(landing).filter(F.col("bad_column").isNotNull())
            .select(*LANDING_KEY, "bad_column", "raw_value"))


def versions_from_bookings(staged_bookings: DataFrame) -> DataFrame:
    """Booking versions from the (staged) bookings table: rows with an id."""
    return (staged_bookings.filter(F.col("booking_id").isNotNull())
            .select(*BOOKING_FIELDS, F.lit(0).alias("_landed"),
                    F.lit(None).cast("timestamp").alias("landed_at"),
                    F.lit(None).cast("string").alias("source_file"),
                    F.lit(None).cast("bigint").alias("line_no"),
                    F.lit("bookings").alias("origin")))


def versions_from_landing(valid_lines: DataFrame) -> DataFrame:
    """Booking versions from valid landed lines; ``origin`` is the file."""
    return valid_lines.select(*BOOKING_FIELDS, F.lit(1).alias("_landed"), "landed_at",
                              "source_file", "line_no", F.col("source_file").alias("origin"))


def latest_versions(versions: DataFrame, *within: str) -> DataFrame:
    """One row per booking_id (and ``within``): the version with the greatest ordering columns.

    ``max`` over a struct whose leading fields are the ordering columns is an
    ordinary hash aggregation with a map-side partial step, so even a booking
    id with very many versions is reduced inside each task.  NULL orders
    first, so a NULL ``created_at`` is the earliest.  Ties between differing
    rows resolve on the remaining fields, deterministically.
    """
    payload = [c for c in BOOKING_FIELDS if c not in ("booking_id", "created_at")] + ["origin"]
    order = [F.col(c).alias(f"o_{c}") for c in VERSION_ORDER]
    best = F.max(F.struct(*order, *[F.col(c) for c in payload]))
    fields = [F.col("v.o_created_at" if c == "created_at" else f"v.{c}").alias(c) for c in BOOKING_FIELDS[1:] + ["origin"]]
    kept_order = [F.col(f"v.o_{c}").alias(c) for c in VERSION_ORDER if c != "created_at"]
    return (versions.groupBy(*within, "booking_id").agg(best.alias("v"))
            .select("booking_id", *within, *fields, *kept_order))


def current_bookings(staged_bookings: DataFrame, valid_lines: DataFrame) -> DataFrame:
    """Current state of every booking (with the ordering columns kept for later merges)."""
    return latest_versions(versions_from_bookings(staged_bookings)
                           .unionByName(versions_from_landing(valid_lines)))


def booking_upsert(staged_bookings: DataFrame, valid_lines: DataFrame) -> DataFrame:
    """One row per booking id with its latest version and where it came from."""
    return current_bookings(staged_bookings, valid_lines).select(*CURRENT_COLUMNS)
