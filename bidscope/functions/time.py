"""Event time. ``requestdate`` is text; it holds a time only when it reads exactly
``yyyy-MM-dd HH:mm:ss`` and names a real calendar time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits in the yyyy-MM-dd HH:mm:ss layout, with hours 00-23 and minutes and seconds
# 00-59; impossible dates are caught when the timestamp is built.
EVENT_TIME_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def event_time(text: Column | str = "requestdate") -> Column:
    """The event time as a timestamp without zone, or null when the text does not
    read ``yyyy-MM-dd HH:mm:ss``. Built from its parts, so the session time zone
    cannot shift it."""
    t = F.col(text) if isinstance(text, str) else text

    def part(start: int, length: int) -> Column:
        return F.substring(t, start, length).cast("int")

    ts = F.try_make_timestamp_ntz(years=part(1, 4), months=part(6, 2), days=part(9, 2),
                                  hours=part(12, 2), mins=part(15, 2),
                                  secs=F.substring(t, 18, 2).cast("decimal(8,6)"))
    return F.when(t.rlike(EVENT_TIME_TEXT), ts)


def event_instant(text: Column | str = "requestdate") -> Column:
    """The event time as an instant (a zoned timestamp) that reads the wall-clock time
    as UTC, for operators that need an instant, such as stream watermarks."""
    t = F.col(text) if isinstance(text, str) else text

    def part(start: int, length: int) -> Column:
        return F.substring(t, start, length).cast("int")

    ts = F.try_make_timestamp(years=part(1, 4), months=part(6, 2), days=part(9, 2),
                              hours=part(12, 2), mins=part(15, 2),
                              secs=F.substring(t, 18, 2).cast("decimal(8,6)"),
                              timezone=F.lit("UTC"))
    return F.when(t.rlike(EVENT_TIME_TEXT), ts)


def event_day(text: Column | str = "requestdate") -> Column:
    return F.to_date(event_time(text))


def event_hour(text: Column | str = "requestdate") -> Column:
    """The event time cut to its hour, built from the text so that no time zone's clock
    changes can move it."""
    t = F.col(text) if isinstance(text, str) else text
    hour = event_time(F.concat(F.substring(t, 1, 13), F.lit(":00:00")))
    return F.when(event_time(t).isNotNull(), hour)
