"""Race-day clock at UTC+9.

Japan keeps no daylight saving time, so local race time is a fixed nine hours
ahead of UTC. The expressions work on epoch seconds and so do not depend on
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_OFFSET_SECONDS = 9 * 3600


def local_day(ts: Column) -> Column:
    """Calendar date of an instant at UTC+9."""
    days = F.floor((F.unix_seconds(ts) + LOCAL_OFFSET_SECONDS) / 86400).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def day_key(day: Column) -> Column:
    """A date as its ``yyyyMMdd`` listing key."""
    return F.date_format(day, "yyyyMMdd")


def local_start(day: Column, hhmm: Column) -> Column:
    """The instant of ``day`` at local clock time ``HH:MM``; NULL if not a time."""
    m = F.regexp_extract(hhmm, r"^\s*(\d{1,2}):(\d{2})\s*$", 0)
    hh = F.nullif(F.regexp_extract(hhmm, r"^\s*(\d{1,2}):(\d{2})\s*$", 1), F.lit("")).try_cast("int")
    mm = F.nullif(F.regexp_extract(hhmm, r"^\s*(\d{1,2}):(\d{2})\s*$", 2), F.lit("")).try_cast("int")
    valid = (m != "") & (hh < 24) & (mm < 60)
    secs = (F.datediff(day, F.lit("1970-01-01").cast("date")).cast("bigint") * 86400
            + hh * 3600 + mm * 60 - LOCAL_OFFSET_SECONDS)
    return F.when(valid, F.timestamp_seconds(secs))
