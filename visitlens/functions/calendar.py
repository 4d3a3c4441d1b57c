"""Calendar fields of the local visit day and of the UTC visit start.

UTC fields come from epoch arithmetic, so they do not depend on the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def parse_compact_date(c: Column | str) -> Column:
    """``20250131`` (int or text) as a date; anything but eight digits that
    name a day gives NULL for that row only."""
    c = F.col(c) if isinstance(c, str) else c
    text = c.cast("string")
    return F.when(text.rlike("^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))


def epoch_to_timestamp(c: Column | str) -> Column:
    """Unix seconds as a timestamp (an instant; shown in the session time zone)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.timestamp_seconds(c)


def utc_day(c: Column | str) -> Column:
    """The UTC calendar day of Unix seconds."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(F.floor(c / F.lit(86400)).cast("int"))


def utc_hour(c: Column | str) -> Column:
    """The UTC hour 0 to 23 of Unix seconds."""
    c = F.col(c) if isinstance(c, str) else c
    return F.floor(F.pmod(c, F.lit(86400)) / F.lit(3600)).cast("int")


def weekday0(day: Column) -> Column:
    """Weekday with Monday = 0 and Sunday = 6."""
    return F.weekday(day)


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")


def date_parts(day: Column, prefix: str = "") -> list[Column]:
    """year, month, day and weekday of a date, as int columns."""
    return [
        F.year(day).alias(f"{prefix}year"),
        F.month(day).alias(f"{prefix}month"),
        F.dayofmonth(day).alias(f"{prefix}day"),
        weekday0(day).alias(f"{prefix}weekday"),
    ]
