"""Continuous jobs over the landing feed (Structured Streaming)."""

from staysight.streaming.landing import (booking_upsert_stream, landing_file_quality_stream,
                                         monthly_trends_stream, read_current_bookings)
from staysight.streaming.versions import (cancelled_confirmations, expired_waits, landed_versions_stream,
                                          read_versions)

__all__ = ["booking_upsert_stream", "cancelled_confirmations", "expired_waits", "landed_versions_stream",
           "landing_file_quality_stream", "monthly_trends_stream", "read_current_bookings", "read_versions"]
