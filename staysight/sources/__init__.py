"""Declared schemas and readers for the raw tables and the landing feed."""

from staysight.sources.schemas import (BOOKINGS_RAW, HOSTS_RAW, LANDING_RAW, LISTINGS_RAW,
                                       RAW_SCHEMAS)
from staysight.sources.tables import (lake_ingest, read_bookings, read_hosts, read_landing,
                                      read_listings, read_raw, table_path)

__all__ = [
    "BOOKINGS_RAW", "HOSTS_RAW", "LANDING_RAW", "LISTINGS_RAW", "RAW_SCHEMAS",
    "lake_ingest", "read_bookings", "read_hosts", "read_landing", "read_listings",
    "read_raw", "table_path",
]
