"""A tiny hand-checked rental data set, built as raw (text-typed) tables.

All names and values are made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal as D

from staysight.sources.schemas import BOOKINGS_RAW, HOSTS_RAW, LANDING_RAW, LISTINGS_RAW

HOSTS = [
    (1, " Ann ", "2015-03-01", "t", D("90.00"), "2015-03-01 10:00:00"),
    (2, "Bo", "2016-04-02", "f", None, "2016-04-02 11:00:00"),
    (3, "Ann", "2017-05-03", "t", D("80.00"), "2017-05-03 12:00:00"),
]
LISTINGS = [
    (10, 1, "Apartment", "Private room", "Lyon", "FR", 2, 1, D("1.0"), D("50.00"),
     "2018-01-01 09:00:00"),
    (11, 2, "House", "Entire home/apt", "Lyon", "FR", None, 3, D("2.0"), None,
     "2018-01-02 09:00:00"),
    (12, 3, "Loft", "Private room", "Lyon", "FR", 2, 1, D("1.5"), D("300.00"),
     "2018-01-03 09:00:00"),
    (13, 99, "Villa", "Shared room", "Nice", "FR", 6, 3, D("2.5"), D("20.00"),
     "2018-01-04 09:00:00"),
]
BOOKINGS = [
    (100, 10, "2024-01-05", 2, D("100"), D("10"), D("5"), "confirmed", "2024-01-05 08:00:00"),
    (101, 10, "2024-01-20", 3, D("150"), None, D("5"), "confirmed", "2024-01-20 08:00:00"),
    (102, 11, "2024-02-10", 0, D("80"), D("10"), D("10"), "confirmed", "2024-02-10 08:00:00"),
    (103, 12, "2024-04-15", 4, D("400"), D("20"), D("20.02"), "cancelled",
     "2024-04-15T08:00:00"),
    (104, 12, "2024-04-01", 1, D("300"), D("0"), D("0"), "pending", "2024-04-01 08:00:00"),
    (105, 13, "2024-03-01", 1, D("20"), D("0"), D("0"), "confirmed", "2024-03-01 08:00:00"),
    (106, 99, "2024-03-02", 1, D("20"), D("0"), D("0"), "confirmed", "2024-03-02 08:00:00"),
    (107, 10, "2023-12-31", 7, D("350"), D("10"), D("5"), "confirmed", "2023-12-31 08:00:00"),
    (108, 10, "2023-02-01", 1, D("50"), D("0"), D("0"), "confirmed", "2023-02-01 08:00:00"),
]


def raw_tables(spark, hosts=None, listings=None, bookings=None):
    """(hosts, listings, bookings) raw frames; pass row lists to plant faults."""
    return (spark.createDataFrame(hosts if hosts is not None else HOSTS, HOSTS_RAW),
            spark.createDataFrame(listings if listings is not None else LISTINGS, LISTINGS_RAW),
            spark.createDataFrame(bookings if bookings is not None else BOOKINGS, BOOKINGS_RAW))


def landing(spark, rows):
    """A landing frame from (source_file, line_no, landed_at, *nine text fields) rows."""
    return spark.createDataFrame(rows, LANDING_RAW)
