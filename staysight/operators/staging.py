"""Staging: type and tidy the raw tables, keeping every row.

Staging filters nothing and deduplicates nothing: repeated rows, NULL ids and
unknown statuses all reach the joins and the data checks.  Date and
timestamp text is typed strictly (a malformed value fails the job).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staysight.functions.parsing import DATE_TEXT, strict_date, strict_timestamp_ntz

STG_HOSTS_COLUMNS = ["host_id", "host_name", "host_since", "is_superhost", "response_rate",
                     "created_at"]
STG_LISTINGS_COLUMNS = ["listing_id", "host_id", "property_type", "room_type", "city", "country",
                        "accommodates", "bedrooms", "bathrooms", "price_per_night", "created_at"]
STG_BOOKINGS_COLUMNS = ["booking_id", "listing_id", "booking_date", "nights_booked",
                        "booking_amount", "cleaning_fee", "service_fee", "booking_status",
                        "created_at"]

# Text columns typed during staging, per raw table: (column, kind).
TYPED_TEXT_COLUMNS = {
    "hosts": [("host_since", "date"), ("created_at", "timestamp")],
    "listings": [("created_at", "timestamp")],
    "bookings": [("booking_date", "date"), ("created_at", "timestamp")],
}


def superhost_flag(text="is_superhost"):
    """'t' -> true, 'f' -> false, anything else (NULL included) -> NULL; case matters."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c == "t", F.lit(True)).when(c == "f", F.lit(False))


def stg_hosts(hosts: DataFrame) -> DataFrame:
    """Hosts typed: name trimmed of U+0020 spaces, flag as boolean, missing rate 0."""
    return hosts.select(
        F.col("host_id").cast("bigint").alias("host_id"),
        F.trim(F.col("host_name")).alias("host_name"),
        strict_date(F.col("host_since"), "hosts.host_since").alias("host_since"),
        superhost_flag().alias("is_superhost"),
        F.coalesce(F.col("response_rate"), F.lit(0).cast("decimal(5,2)"))
        .cast("decimal(5,2)").alias("response_rate"),
        strict_timestamp_ntz(F.col("created_at"), "hosts.created_at").alias("created_at"),
    )


def stg_listings(listings: DataFrame) -> DataFrame:
    """Listings typed: missing guest capacity 0; names and places kept verbatim."""
    return listings.select(
        F.col("listing_id").cast("bigint").alias("listing_id"),
        F.col("host_id").cast("bigint").alias("host_id"),
        "property_type", "room_type", "city", "country",
        F.coalesce(F.col("accommodates"), F.lit(0)).cast("int").alias("accommodates"),
        F.col("bedrooms").cast("int").alias("bedrooms"),
        F.col("bathrooms").cast("decimal(3,1)").alias("bathrooms"),
        F.col("price_per_night").cast("decimal(18,2)").alias("price_per_night"),
        strict_timestamp_ntz(F.col("created_at"), "listings.created_at").alias("created_at"),
    )


def stg_bookings(bookings: DataFrame, dated_from: str | None = None) -> DataFrame:
    """Bookings typed: the date and record time cast, everything else unchanged.

    ``dated_from`` ('YYYY-MM-DD') keeps only bookings dated on or after that
    day.  Well-formed text sorts like its date, so older rows are dropped before
    they are typed; malformed text always goes on to the typing, which refuses it.
    """
    if dated_from is not None:
        text = F.col("booking_date")
        bookings = bookings.filter((text >= F.lit(dated_from)) | ~text.rlike(DATE_TEXT))
    staged = bookings.select(
        F.col("booking_id").cast("bigint").alias("booking_id"),
        F.col("listing_id").cast("bigint").alias("listing_id"),
        strict_date(F.col("booking_date"), "bookings.booking_date").alias("booking_date"),
        F.col("nights_booked").cast("int").alias("nights_booked"),
        F.col("booking_amount").cast("decimal(18,2)").alias("booking_amount"),
        F.col("cleaning_fee").cast("decimal(18,2)").alias("cleaning_fee"),
        F.col("service_fee").cast("decimal(18,2)").alias("service_fee"),
        "booking_status",
        strict_timestamp_ntz(F.col("created_at"), "bookings.created_at").alias("created_at"),
    )
    if dated_from is not None:
        staged = staged.filter(F.col("booking_date") >= F.lit(dated_from).cast("date"))
    return staged


def assert_parsable(raw: DataFrame, table: str) -> None:
    """Force the strict typing of every text date/time column of ``raw``.

    Reports read only some columns, and Spark prunes the rest, so a malformed
    value in an unused column would go unnoticed.  A build calls this before
    writing anything, so a bad value fails it with no partial output.
    """
    checks = []
    for column, kind in TYPED_TEXT_COLUMNS[table]:
        what = f"{table}.{column}"
        typed = (strict_date(F.col(column), what) if kind == "date"
                 else strict_timestamp_ntz(F.col(column), what))
        checks.append(F.count(typed).alias(column))
    raw.agg(*checks).collect()
