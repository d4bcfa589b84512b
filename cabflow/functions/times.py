"""Time expressions that do not depend on the session time zone.

Dates and hours are taken from microseconds since the epoch, so a trip is dated by its
UTC pickup whatever `spark.sql.session.timeZone` says. Time text is accepted in two
shapes only: 'yyyy-MM-dd HH:mm:ss' and ISO-8601 with a 'T' and an optional fraction
and 'Z'; both are read as UTC. Anything else gives null, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# Accepted time text: plain 'yyyy-MM-dd HH:mm:ss', or ISO-8601 with T, optional fraction and Z.
PLAIN_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
ISO_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC; null stays null."""
    days = F.floor(F.unix_micros(_c(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: Column | str) -> Column:
    """Hour of day (0-23) of a timestamp in UTC; null stays null."""
    hours = F.floor(F.unix_micros(_c(ts)) / F.lit(MICROS_PER_HOUR))
    return F.pmod(hours, F.lit(24)).cast("int")


def utc_month_text(ts: Column | str) -> Column:
    """'YYYY-MM' of a timestamp in UTC; null stays null."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def parse_time_text(text: Column | str) -> Column:
    """Timestamp from time text in one of the two accepted shapes, read as UTC.

    Other text, impossible dates and null give null.
    """
    t = _c(text)
    utc_text = (
        F.when(t.rlike(PLAIN_TIME_PATTERN), F.concat(F.regexp_replace(t, " ", "T"), F.lit("Z")))
        .when(t.rlike(ISO_TIME_PATTERN) & t.endswith("Z"), t)
        .when(t.rlike(ISO_TIME_PATTERN), F.concat(t, F.lit("Z")))
    )
    return utc_text.try_cast("timestamp")


def utc_midnight(day) -> Column:
    """Timestamp literal for 00:00 UTC of a date (an instant, whatever the session zone)."""
    from datetime import datetime, timezone

    return F.lit(datetime(day.year, day.month, day.day, tzinfo=timezone.utc))
