"""Strict typing of date and timestamp text.

A value that is present but is not a real calendar value stops the job with
an error naming the value, instead of turning into NULL.  Both checks are
ordinary expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Exactly these forms are dates and timestamps; fractions of a second may follow.
DATE_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def _strict(text: Column, form: str, kind: str, what: str) -> Column:
    parsed = F.when(text.rlike(form), text.try_cast(kind))
    return F.when(text.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"malformed {what}: "), text))
                  ).otherwise(parsed)


def strict_date(text: Column, what: str) -> Column:
    """``YYYY-MM-DD`` text as a date; NULL stays NULL; anything else fails.

    The form refuses short and padded values ('2024-1-5', ' 2024-1-5 ') and
    trailing text; the cast refuses impossible dates ('2025-02-30').
    """
    return _strict(text, DATE_TEXT, "date", what)


def strict_timestamp_ntz(text: Column, what: str) -> Column:
    """Zone-less timestamp text: date and time of day joined by a space or 'T'.

    NULL stays NULL.  A date or year alone, a zone or offset, and times that
    do not exist fail.
    """
    return _strict(text, TIMESTAMP_TEXT, "timestamp_ntz", what)
