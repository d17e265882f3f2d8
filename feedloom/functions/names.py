"""Formatting and parsing of snapshot file names, which have the form ``YYYY-MM-DDTHH:MM:SS-source.xml``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedloom.functions.dates import parse_pub_date
from feedloom.functions.time import epoch_to_utc

_SNAPSHOT_NAME_PATTERN = r"(?s)\A(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)-(.*)\.xml\z"


def format_snapshot_name(request_ts: Column | str, source: Column | str) -> Column:
    iso_timestamp = F.replace(
        epoch_to_utc(request_ts).cast("string"), F.lit(" "), F.lit("T")
    )
    return F.concat(iso_timestamp, F.lit("-"), source, F.lit(".xml"))


def parse_snapshot_source(file_name: Column | str) -> Column:
    """Extract the source from a snapshot file name, or return '' if the name does not match the pattern."""
    return F.regexp_extract(file_name, _SNAPSHOT_NAME_PATTERN, 2)


def parse_snapshot_request_ts(file_name: Column | str) -> Column:
    """Extract the fetch time from a snapshot file name, or return null if the name does not match the pattern."""
    return parse_pub_date(F.regexp_extract(file_name, _SNAPSHOT_NAME_PATTERN, 1))
