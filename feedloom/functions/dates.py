"""Parsing of publication date strings in feeds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedloom.functions.columns import as_column
from feedloom.functions.time import HOUR, epoch_seconds

# RFC 822 month and zone names. Each zone has a fixed offset in hours, regardless of daylight saving time.
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
ZONE_OFFSET_HOURS = {
    "GMT": 0,
    "UT": 0,
    "UTC": 0,
    "Z": 0,
    "EST": -5,
    "EDT": -4,
    "CST": -6,
    "CDT": -5,
    "MST": -7,
    "MDT": -6,
    "PST": -8,
    "PDT": -7,
}

_RFC_822 = (
    rf"\A(?:(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun), )?\d\d? (?:{'|'.join(MONTHS)}) (?!0000)\d{{4}} \d\d:\d\d(?::\d\d)? "
    rf"(?:[+-]\d\d[0-5]\d|{'|'.join(ZONE_OFFSET_HOURS)})\z"
)
_ISO_8601 = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:[+-]\d\d:[0-5]\d|Z)?\z"
)


def parse_pub_date(text: Column | str) -> Column:
    """Parse an RFC 822 or ISO 8601 date string to epoch seconds. Return null for other formats or invalid dates.

    The weekday is not validated against the date, and an ISO time without a zone is treated as UTC. Spark's datetime
    patterns are unsuitable here: they cannot parse weekdays, and they apply daylight saving time to zones like EST.
    """
    text = as_column(text)
    return F.when(text.rlike(_RFC_822), _parse_rfc_822(text)).when(
        text.rlike(_ISO_8601), _parse_iso_8601(text)
    )


def _parse_rfc_822(text: Column) -> Column:
    zone, time, year, month, day = (
        F.substring_index(F.substring_index(text, " ", -n), " ", 1) for n in range(1, 6)
    )
    date = F.concat_ws("-", year, F.find_in_set(month, F.lit(",".join(MONTHS))), day)
    offset_hours = F.map_from_arrays(
        F.lit(list(ZONE_OFFSET_HOURS)), F.lit(list(ZONE_OFFSET_HOURS.values()))
    )[zone]
    wall_clock = F.concat_ws("T", date, F.rpad(time, len("HH:MM:SS"), ":00"))
    return _wall_clock_to_epoch(
        wall_clock, F.coalesce(offset_hours * 100, zone.cast("int"))
    )


def _parse_iso_8601(text: Column) -> Column:
    suffix = F.substring(text, -len("+HH:MM"), len("+HH:MM"))
    offset_hhmm = F.when(
        F.substring(suffix, 1, 1).isin("+", "-"),
        F.replace(suffix, F.lit(":")).cast("int"),
    ).otherwise(0)
    return _wall_clock_to_epoch(
        F.substring(text, 1, len("YYYY-MM-DDTHH:MM:SS")), offset_hhmm
    )


def _wall_clock_to_epoch(wall_clock: Column, offset_hhmm: Column) -> Column:
    offset_seconds = (
        F.call_function("div", offset_hhmm, F.lit(100)) * HOUR + offset_hhmm % 100 * 60
    )
    return (
        epoch_seconds(F.concat(wall_clock, F.lit("Z")).try_cast("timestamp"))
        - offset_seconds
    )
