"""The two enrichment joins, with hot-key salting for skewed keys.

Bookings are far more numerous than listings, and a single listing (a large
serviced building) can hold a large share of all bookings; likewise one
property manager can own many listings.  A plain shuffle join sends every row
of such a key to one task.  ``salted_join`` finds the hot keys with one
partially aggregated pass over the key column, spreads each hot key's rows
over as many buckets as its size needs, and replicates only the matching
dimension rows into those buckets.  Keys below the threshold join as usual.
A dimension that is small, by estimate and then as measured, is
broadcast instead, and the bookings probe it without any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, DecimalType, IntegerType, LongType,
                               StringType, StructField, StructType)

from staysight.operators.staging import stg_bookings, stg_hosts, stg_listings

# Rows of one key handled by one join task before the key is split.
DEFAULT_ROWS_PER_TASK = 2_000_000
# Most dimension rows ever broadcast (the count is measured before broadcasting).
MAX_BROADCAST_ROWS = 5_000_000
# Most bytes of such a dimension: its texts and 16 bytes a column.
MAX_BROADCAST_BYTES = 512 << 20

LISTINGS_HOSTS_COLUMNS = ["listing_id", "property_type", "room_type", "city", "country",
                          "price_per_night", "host_id", "host_name", "is_superhost",
                          "response_rate"]
ENRICHED_SCHEMA = StructType([
    StructField("booking_id", LongType()), StructField("booking_date", DateType()),
    StructField("nights_booked", IntegerType()), StructField("booking_amount", DecimalType(18, 2)),
    StructField("cleaning_fee", DecimalType(18, 2)), StructField("service_fee", DecimalType(18, 2)),
    StructField("booking_status", StringType()), StructField("listing_id", LongType()),
    StructField("property_type", StringType()), StructField("room_type", StringType()),
    StructField("city", StringType()), StructField("country", StringType()),
    StructField("host_name", StringType()), StructField("is_superhost", BooleanType()),
    StructField("response_rate", DecimalType(5, 2)),
    StructField("price_per_night", DecimalType(18, 2)),
])
ENRICHED_COLUMNS = ["booking_id", "booking_date", "nights_booked", "booking_amount",
                    "cleaning_fee", "service_fee", "booking_status", "listing_id",
                    "property_type", "room_type", "city", "country", "host_name",
                    "is_superhost", "response_rate", "price_per_night"]


def hot_keys(fact: DataFrame, key: str, rows_per_task: int) -> DataFrame:
    """Keys of ``fact`` holding at least ``rows_per_task`` rows, with a bucket count.

    At most ``rows(fact) / rows_per_task`` keys qualify, which bounds the size
    of this table and makes it safe to broadcast.
    """
    return (fact.groupBy(key).count()
            .filter(F.col(key).isNotNull() & (F.col("count") >= rows_per_task))
            .select(key, F.ceil(F.col("count") / F.lit(rows_per_task)).cast("int")
                    .alias("_buckets")))


def plan_bytes(df: DataFrame) -> int:
    """Estimated bytes read by ``df``: the optimizer's sizes of its leaf scans.

    Scans are sized from file sizes and the projected columns.  Summing the
    leaves avoids the optimizer's join estimate, which multiplies its inputs.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves().iterator()
    total = 0
    while leaves.hasNext():
        size = leaves.next().stats().sizeInBytes()
        total += size if isinstance(size, int) else int(size.toString())
    return total


def size_setting(spark, key: str, default: str) -> int:
    """A size setting of the session in bytes."""
    text = str(spark.conf.get(key, None) or default).strip().lower()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20,
             "g": 1 << 30, "gb": 1 << 30}
    for suffix in sorted(units, key=len, reverse=True):
        if text.endswith(suffix) and text[:-len(suffix)].strip().lstrip("-").isdigit():
            return int(text[:-len(suffix)]) * units[suffix]
    return int(text)


def broadcast_threshold(spark) -> int:
    """Bytes below which adaptive execution turns a shuffle join into a broadcast join."""
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
    return size_setting(spark, "spark.sql.adaptive.autoBroadcastJoinThreshold", usual)


def measured_broadcast(dim: DataFrame, max_rows: int | None = None) -> DataFrame | None:
    """``dim`` marked for broadcast if it is measured within ``max_rows`` and ``MAX_BROADCAST_BYTES``.

    The optimizer's estimate only says the inputs are small; duplicate keys can
    multiply a join's output and texts can be long, so rows and text bytes are
    measured (one cheap job over the small inputs) before every executor is sent a copy.
    """
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in dim.schema.fields
             if isinstance(f.dataType, StringType)]
    row_bytes = sum(texts, F.lit(16 * len(dim.columns))).cast("long")
    rows, size = dim.agg(F.count(F.lit(1)), F.coalesce(F.sum(row_bytes), F.lit(0))).first()
    if rows > (MAX_BROADCAST_ROWS if max_rows is None else max_rows) or size > MAX_BROADCAST_BYTES:
        return None
    return F.broadcast(dim)


def spread(fact: DataFrame) -> DataFrame:
    """Spread a scan that would arrive in a single split over the cluster's cores.

    Only inputs estimated within one split are dealt out, so large ones stay where they lie.
    """
    spark = fact.sparkSession
    if plan_bytes(fact) <= size_setting(spark, "spark.sql.files.maxPartitionBytes", "128m"):
        return fact.repartition(spark.sparkContext.defaultParallelism)
    return fact


def salted_join(fact: DataFrame, dim: DataFrame, key: str, spread_by: list[str],
                rows_per_task: int | None = DEFAULT_ROWS_PER_TASK,
                dim_estimate: int | None = None) -> DataFrame:
    """Inner equi-join of ``fact`` and ``dim`` on ``key`` that splits hot keys.

    ``spread_by`` are fact columns hashed to pick a bucket within a hot key; the
    hash is deterministic, so a recomputed task lands rows in the same bucket.

    When the dimension's inputs are estimated (``dim_estimate`` bytes, or the
    optimizer's figure) within the broadcast threshold and an exact count
    confirms the dimension is small, it is broadcast and the fact side probes
    it where it lies: no shuffle of the fact table and no skewed partitions.
    Otherwise hot keys are salted as above.  With ``rows_per_task=None`` the
    join is left to the planner and adaptive execution.
    """
    if rows_per_task is None:
        return fact.join(dim, key, "inner")
    if dim_estimate is None:
        dim_estimate = plan_bytes(dim)
    if dim_estimate <= broadcast_threshold(fact.sparkSession):
        small = measured_broadcast(dim)
        if small is not None:
            return spread(fact).join(small, key, "inner")
    hot = F.broadcast(hot_keys(fact, key, rows_per_task))
    salted_fact = (fact.join(hot, key, "left")
                   .withColumn("_salt", F.when(F.col("_buckets").isNull(), F.lit(0))
                               .otherwise(F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]),
                                                 F.col("_buckets")).cast("int")))
                   .drop("_buckets"))
    salted_dim = (dim.join(hot, key, "left")
                  .withColumn("_salt", F.explode(F.sequence(
                      F.lit(0), F.coalesce(F.col("_buckets"), F.lit(1)) - 1)))
                  .drop("_buckets"))
    return salted_fact.join(salted_dim, [key, "_salt"], "inner").drop("_salt")


def listings_hosts(stg_l: DataFrame, stg_h: DataFrame,
                   rows_per_task: int | None = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """int_listings_hosts from staged frames: listings with their host attributes.

    Inner join on host_id; a listing without a (matching) host is dropped and
    repeated keys multiply, nothing is deduplicated.
    """
    listings = stg_l.select("listing_id", "host_id", "property_type", "room_type", "city",
                            "country", "price_per_night")
    hosts = stg_h.select("host_id", "host_name", "is_superhost", "response_rate")
    joined = salted_join(listings, hosts, "host_id", ["listing_id", "host_id"], rows_per_task)
    return joined.select(*LISTINGS_HOSTS_COLUMNS)


def int_listings_hosts(listings: DataFrame, hosts: DataFrame,
                       rows_per_task: int | None = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Attach each raw listing to its raw host (both staged first)."""
    return listings_hosts(stg_listings(listings), stg_hosts(hosts), rows_per_task)


def enrich(stg_b: DataFrame, lh: DataFrame, with_host_id: bool = False,
           rows_per_task: int | None = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """E: staged bookings joined to listing-host rows on listing_id (inner).

    Bookings with a NULL or unknown listing, or whose listing has no host, are
    dropped; repeats multiply.  ``with_host_id`` keeps the host key for
    reports at the true host grain.
    """
    bookings = stg_b.select("booking_id", "listing_id", "booking_date", "nights_booked",
                            "booking_amount", "cleaning_fee", "service_fee", "booking_status")
    joined = salted_join(bookings, lh, "listing_id",
                         ["booking_id", "booking_date", "booking_amount"], rows_per_task)
    columns = ENRICHED_COLUMNS + (["host_id"] if with_host_id else [])
    return joined.select(*columns)


def int_bookings_enriched(bookings: DataFrame, listings: DataFrame, hosts: DataFrame,
                          dated_from: str | None = None, with_host_id: bool = False,
                          rows_per_task: int | None = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """E from the three raw tables: the shared input of every reporting table."""
    lh = int_listings_hosts(listings, hosts, rows_per_task)
    return enrich(stg_bookings(bookings, dated_from), lh, with_host_id, rows_per_task)


def confirmed_bookings(enriched: DataFrame) -> DataFrame:
    """C: rows of E whose status is exactly 'confirmed' (NULL and other spellings drop)."""
    return enriched.filter(F.col("booking_status") == "confirmed")
