"""Date parsing for the event log, and the warehouse's valid date range."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive bounds of the project calendar. Dates outside this range are treated as invalid.
CALENDAR_START_DATE = date(2013, 1, 1)
CALENDAR_END_DATE = date(2016, 12, 31)

# Spark's casts also accept partial dates such as '2014' and '2014-07', so validate the format first.
_EVENT_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_STAY_DATE_PATTERN = r"^ *(?!0000)\d{4}-\d\d?-\d\d?(?: \d\d:\d\d:\d\d)? *\z"


def parse_event_time(text: Column) -> Column:
    """Parse a timestamp in strict `yyyy-MM-dd HH:mm:ss` format; null if invalid."""
    return F.when(text.rlike(_EVENT_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_stay_date(text: Column) -> Column:
    """Parse a `yyyy-M-d` date, ignoring surrounding spaces and a trailing time; null if invalid."""
    return F.when(text.rlike(_STAY_DATE_PATTERN), text.try_cast("date"))


def in_calendar(date_col: str) -> Column:
    """Return whether the date is within the project calendar; null for a null date."""
    return F.expr(
        f"{date_col} BETWEEN DATE '{CALENDAR_START_DATE}' AND DATE '{CALENDAR_END_DATE}'"
    )


def date_key(date_col: str) -> Column:
    """Convert a date or timestamp to an integer yyyyMMdd key."""
    return F.expr(
        f"year({date_col}) * 10000L + month({date_col}) * 100 + day({date_col})"
    )


def date_from_key(key_col: str) -> Column:
    return F.expr(
        f"make_date({key_col} div 10000, {key_col} div 100 % 100, {key_col} % 100)"
    )


def year_month(date_col: str) -> Column:
    """Format a date or timestamp as `yyyy-MM`."""
    return F.date_format(F.col(date_col).cast("date"), "yyyy-MM")


def days_between(start: str | Column, end: str | Column) -> Column:
    return F.datediff(end, start).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds between two `timestamp_ntz` values, regardless of the session time zone."""
    return (end - start).cast("bigint")


def epoch_seconds(timestamp_col: str) -> Column:
    return seconds_between(
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), F.col(timestamp_col)
    )
