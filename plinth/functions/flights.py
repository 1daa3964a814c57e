"""Expressions over the departure-delay file (date text ``MMddHHmm``, delays in minutes)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plinth.functions.numbers import strict_int

# Delay bands as (lower, upper, label); both ends are exclusive, as in the original
# report, so a delay of exactly 60, 120 or 360 minutes falls through to the default.
OPEN_DELAY_BANDS = (
    (360, None, "Very Long Delays"),
    (120, 360, "Long Delays"),
    (60, 120, "Short Delays"),
    (0, 60, "Tolerable Delays"),
)
EARLY_LABEL = "Early"
NO_DELAY_LABEL = "No Delays"


def delay_band(delay: Column, closed: bool = False) -> Column:
    """Label a delay with its band; null and negative delays are ``Early``.

    With ``closed=False`` both ends of each band are open; ``closed=True`` makes the lower
    end of each band inclusive (above zero), so no positive delay falls into ``Early``.
    """
    expr = None
    for low, high, label in OPEN_DELAY_BANDS:
        above = (delay >= low) if (closed and low > 0) else (delay > low)
        cond = above if high is None else above & (delay < high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.when(delay == 0, NO_DELAY_LABEL).otherwise(EARLY_LABEL)


def flight_status(delay: Column, on_time_limit: int = 10) -> Column:
    """``On-time`` for a delay of at most ``on_time_limit`` minutes, else ``Delayed`` (null too)."""
    return F.when(delay <= on_time_limit, "On-time").otherwise("Delayed")


def month_of(date_text: Column) -> Column:
    """Month from the first two characters of the date text; null unless two ASCII digits."""
    head = F.substring(date_text, 1, 2)
    return F.when(head.rlike(r"\A[0-9]{2}\z"), head.cast("int"))


def calendar_day(date_text: Column) -> tuple[Column, Column]:
    """Month and day of ``MMddHHmm``; both null unless eight digits that name a calendar day.

    There is no year, so 29 February counts as a day.
    """
    digits = F.when(date_text.rlike(r"\A[0-9]{8}\z"), date_text)
    month, day = F.substring(digits, 1, 2).cast("int"), F.substring(digits, 3, 2).cast("int")
    days = F.when(month == 2, 29).when(month.isin(4, 6, 9, 11), 30).otherwise(31)
    exists = month.between(1, 12) & (day >= 1) & (day <= days)
    return F.when(exists, month), F.when(exists, day)


def hour_of(date_text: Column) -> Column:
    """Scheduled hour (characters 5-6 of ``MMddHHmm``); null unless eight digits and hour <= 23."""
    hour = F.substring(date_text, 5, 2).try_cast("int")
    return F.when(date_text.rlike(r"\A[0-9]{8}\z") & (hour <= 23), hour)


def typed_flights(flights: DataFrame) -> DataFrame:
    """Flights with ``delay`` and ``distance`` parsed strictly into 32-bit integers."""
    return flights.select(
        "date",
        strict_int(F.col("delay")).alias("delay"),
        strict_int(F.col("distance")).alias("distance"),
        "origin",
        "destination",
    )
