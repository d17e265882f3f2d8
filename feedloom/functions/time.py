"""UTC calendar arithmetic on epoch seconds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedloom.functions.columns import as_column

HOUR = 3_600
DAY = 24 * HOUR
WEEK = 7 * DAY


def epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a timestamp to epoch seconds, dropping fractional seconds."""
    return F.unix_seconds(timestamp)


def epoch_to_utc(ts: Column | str) -> Column:
    """Convert epoch seconds to UTC wall-clock time as a ``TIMESTAMP_NTZ``."""
    return F.timestamp_add(
        "SECOND", as_column(ts), F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )


def period_number(ts: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods since the Unix epoch, which is negative for earlier timestamps."""
    return F.floor(as_column(ts) / period_seconds)


def utc_day(ts: Column | str) -> Column:
    return F.date_from_unix_date(period_number(ts, DAY).cast("int"))


def utc_week(ts: Column | str) -> Column:
    """Return the Monday of the UTC week."""
    return F.trunc(utc_day(ts), "week")


def utc_month(ts: Column | str) -> Column:
    """Return the first day of the UTC month."""
    return F.trunc(utc_day(ts), "month")


def utc_hour(ts: Column | str) -> Column:
    return F.pmod(period_number(ts, HOUR), F.lit(24)).cast("int")


def iso_weekday(day: Column | str) -> Column:
    """Return the ISO weekday of a date, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def window_bounds(as_of: int) -> tuple[int, int]:
    """Return the inclusive bounds of the rolling 24-hour window ending at ``as_of``."""
    return as_of - DAY, as_of


def in_last_24h(ts: Column | str, as_of: int) -> Column:
    return as_column(ts).between(*window_bounds(as_of))
