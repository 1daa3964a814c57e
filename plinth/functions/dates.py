"""Date text parsing and epoch-millisecond conversions, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch milliseconds of the years 1 to 9999.
CALENDAR_MILLIS = (-62_135_596_800_000, 253_402_300_799_999)
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_millis_to_timestamp(millis: Column) -> Column:
    """Epoch milliseconds to a timestamp instant; null outside the years 1 to 9999."""
    return F.timestamp_millis(_in_calendar(millis))


def _in_calendar(millis: Column) -> Column:
    return F.when(millis.between(*CALENDAR_MILLIS), millis)


def format_epoch_millis_utc(millis: Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Render epoch milliseconds as UTC wall-clock text followed by ``Z``.

    The wall clock is computed on a time-zone-free timestamp, so the output does not
    depend on ``spark.sql.session.timeZone``; milliseconds are dropped by the pattern.  Null
    outside the years 1 to 9999.
    """
    wall = F.timestamp_add("MILLISECOND", _in_calendar(millis), F.expr(_EPOCH_NTZ))
    return F.concat(F.date_format(wall, pattern), F.lit("Z"))


def hour_bucket_utc(ts: Column) -> Column:
    """Truncate a timestamp instant to the start of its UTC hour."""
    seconds = F.unix_seconds(ts)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def published_year(text: Column) -> Column:
    """Year of a date written ``M/d/yyyy`` (one or two digit month and day) or ``yyyy-MM-dd``.

    Null for null text, any other shape, or a day that does not exist in the calendar.
    The shape is checked with a regular expression first; the calendar check comes from
    ``make_date`` on the parsed parts, guarded so that impossible dates give null.
    """
    slash = text.rlike(r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z")
    iso = text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    month = F.when(slash, F.split_part(text, F.lit("/"), F.lit(1))) \
        .when(iso, F.substring(text, 6, 2)).cast("int")
    day = F.when(slash, F.split_part(text, F.lit("/"), F.lit(2))) \
        .when(iso, F.substring(text, 9, 2)).cast("int")
    year = F.when(slash, F.split_part(text, F.lit("/"), F.lit(3))) \
        .when(iso, F.substring(text, 1, 4)).cast("int")
    valid = _is_calendar_date(year, month, day)
    return F.when(valid, year)


def _is_calendar_date(year: Column, month: Column, day: Column) -> Column:
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    days_in_month = (
        F.when(month == 2, F.when(leap, 29).otherwise(28))
        .when(month.isin(4, 6, 9, 11), 30)
        .otherwise(31)
    )
    return (month >= 1) & (month <= 12) & (day >= 1) & (day <= days_in_month) & (year >= 1)
