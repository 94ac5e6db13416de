"""Publication times: ISO-8601 instants and UTC calendar days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 instant with a zone ("Z" or a "+hh:mm" offset), with or without seconds and fractions of them.
ISO_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm[:ss[.SSSSSS]]XXX"
_EPOCH = dt.date(1970, 1, 1)


def parse_instant(c: Column | str) -> Column:
    """Timestamp of an ISO-8601 instant text, or null if it is not one.

    Timestamps hold microseconds; further digits are cut off.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.try_to_timestamp(F.regexp_replace(c, r"(\.\d{6})\d+", "$1"), F.lit(ISO_INSTANT_FORMAT))


def day_number(day: dt.date) -> int:
    """Days since 1970-01-01 of a calendar date."""
    return (day - _EPOCH).days


def utc_midnight(day: dt.date) -> Column:
    """The instant 00:00 UTC of ``day``, independent of the session time zone."""
    return F.timestamp_seconds(F.lit(day_number(day) * 86400))


def utc_day_number(ts: Column | str) -> Column:
    """Days since 1970-01-01 of the UTC calendar date of a timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("bigint")
