"""UTC calendar helpers that do not depend on the session time zone.

``to_date`` of a timestamp uses the session time zone; the bookstore's days
and months are UTC, so they are computed from epoch seconds instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_day_of_epoch(seconds: Column) -> Column:
    """The UTC calendar day of an epoch-seconds value."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp."""
    return utc_day_of_epoch(F.unix_seconds(ts))


def utc_month_of_epoch(seconds: Column) -> Column:
    """The first day of the UTC month of an epoch-seconds value."""
    return F.trunc(utc_day_of_epoch(seconds), "month")


def utc_timestamp(text: str) -> Column:
    """A timestamp literal from ``yyyy-MM-dd HH:mm:ss`` text read as UTC."""
    return F.lit(text.replace(" ", "T") + "Z").cast("timestamp")


def parse_utc(text: Column, pattern: str) -> Column:
    """Parse text with a datetime pattern as a UTC time; NULL when it does not parse."""
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(pattern + "X"))
