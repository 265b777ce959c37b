"""Typed loads of raw files dropped in a lake folder: exact round trips."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from staysight.operators.staging import stg_bookings
from staysight.session import scratch_path
from staysight.sources.schemas import BOOKINGS_RAW
from staysight.plans.lake import load_lake
from staysight.sources.tables import lake_ingest, read_raw
from tests.fixtures import raw_tables


@pytest.mark.parametrize("fmt", ["csv", "json", "parquet"])
def test_round_trip(spark, fmt):
    _, _, bookings = raw_tables(spark)
    path = scratch_path(spark, f"t-lake-{fmt}")
    writer = bookings.write.mode("overwrite")
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.format(fmt).save(path)
    loaded = lake_ingest(spark, path, fmt, BOOKINGS_RAW)
    assert loaded.schema == BOOKINGS_RAW
    assert sorted(map(tuple, loaded.collect())) == sorted(map(tuple, bookings.collect()))
    assert stg_bookings(loaded).count() == 9


def test_malformed_csv_fails(spark):
    path = scratch_path(spark, "t-lake-bad")
    # a made-up export line whose id is not a number
    spark.createDataFrame([("x1", "10", "2024-01-05", "2", "1.00", "1.00", "1.00", "pending",
                            "2024-01-05 08:00:00")],
                          [f.name for f in BOOKINGS_RAW.fields]) \
        .write.option("header", "true").csv(path)
    with pytest.raises((PySparkException, Py4JJavaError)):
        lake_ingest(spark, path, "csv", BOOKINGS_RAW).collect()


@pytest.mark.parametrize("fmt", ["csv", "json"])
@pytest.mark.parametrize("column, value", [("booking_amount", "12.345"), ("booking_amount", "7.999"), ("nights_booked", "2.5"),
                                           ("booking_amount", "99999999999999999"), ("booking_id", "1e30")])
def test_values_that_do_not_fit_fail(spark, fmt, column, value):
    _, _, bookings = raw_tables(spark)
    path = scratch_path(spark, "t-lake-fit")
    good = bookings.limit(1).withColumns({c: F.col(c).cast("string") for c in bookings.columns})
    bad = good.withColumn(column, F.lit(value))  # made up for the test
    good.withColumn("booking_amount", F.lit("12.500")).write.format(fmt).option("header", "true").save(f"{path}/good")
    bad.write.format(fmt).option("header", "true").save(f"{path}/bad")
    assert str(lake_ingest(spark, f"{path}/good", fmt, BOOKINGS_RAW).first()["booking_amount"]) == "12.50"
    with pytest.raises((PySparkException, Py4JJavaError)):
        lake_ingest(spark, f"{path}/bad", fmt, BOOKINGS_RAW).collect()


def test_a_refused_load_leaves_the_stored_tables_alone(spark):
    lake, target = scratch_path(spark, "t-lake"), scratch_path(spark, "t-stored")
    hosts, listings, bookings = raw_tables(spark)
    for name, rows in (("hosts", hosts), ("listings", listings), ("bookings", bookings)):
        rows.write.option("header", "true").csv(f"{lake}/{name}")
    load_lake(spark, lake, "csv", target)
    before = sorted(map(tuple, read_raw(spark, target, "hosts").collect()), key=str)
    hosts.limit(1).write.mode("overwrite").option("header", "true").csv(f"{lake}/hosts")
    bookings.withColumn("booking_amount", F.lit("12.345")).write.mode("overwrite").option("header", "true").csv(f"{lake}/bookings")
    with pytest.raises((PySparkException, Py4JJavaError)):
        load_lake(spark, lake, "csv", target)
    assert sorted(map(tuple, read_raw(spark, target, "hosts").collect()), key=str) == before
