"""Schemas of the raw inputs as the source systems export them.

Dates and timestamps arrive as text and are typed during staging; ids and
money arrive typed.  Every field is nullable so that bad rows reach the checks
instead of failing the read.
"""

from pyspark.sql.types import (DateType, DecimalType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

MONEY = DecimalType(18, 2)

HOSTS_RAW = StructType([
    StructField("host_id", LongType()),
    StructField("host_name", StringType()),
    StructField("host_since", StringType()),
    StructField("is_superhost", StringType()),
    StructField("response_rate", DecimalType(5, 2)),
    StructField("created_at", StringType()),
])

LISTINGS_RAW = StructType([
    StructField("listing_id", LongType()),
    StructField("host_id", LongType()),
    StructField("property_type", StringType()),
    StructField("room_type", StringType()),
    StructField("city", StringType()),
    StructField("country", StringType()),
    StructField("accommodates", IntegerType()),
    StructField("bedrooms", IntegerType()),
    StructField("bathrooms", DecimalType(3, 1)),
    StructField("price_per_night", MONEY),
    StructField("created_at", StringType()),
])

BOOKINGS_RAW = StructType([
    StructField("booking_id", LongType()),
    StructField("listing_id", LongType()),
    StructField("booking_date", StringType()),
    StructField("nights_booked", IntegerType()),
    StructField("booking_amount", MONEY),
    StructField("cleaning_fee", MONEY),
    StructField("service_fee", MONEY),
    StructField("booking_status", StringType()),
    StructField("created_at", StringType()),
])

# Booking columns in file order; the landing feed carries them as text.
BOOKING_FIELDS = [f.name for f in BOOKINGS_RAW.fields]

LANDING_RAW = StructType(
    [StructField("source_file", StringType()),
     StructField("line_no", LongType()),
     StructField("landed_at", TimestampType())]
    + [StructField(name, StringType()) for name in BOOKING_FIELDS]
)

LISTING_PRICES_RAW = StructType([
    StructField("listing_id", LongType()),
    StructField("exported_on", DateType()),
    StructField("price_per_night", MONEY),
])

LISTING_CLOSURES_RAW = StructType([
    StructField("listing_id", LongType()),
    StructField("first_day", DateType()),
    StructField("last_day", DateType()),
])

RAW_SCHEMAS = {
    "hosts": HOSTS_RAW,
    "listings": LISTINGS_RAW,
    "bookings": BOOKINGS_RAW,
    "booking_landing": LANDING_RAW,
    "listing_prices": LISTING_PRICES_RAW,
    "listing_closures": LISTING_CLOSURES_RAW,
}
