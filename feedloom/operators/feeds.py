"""Parse fetched bodies as RSS or Atom, using explicit schemas.

Bodies are decoded as UTF-8 regardless of their declared encoding. Bad input never fails the job: a body that is
not a feed yields no items.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.documents import (
    ATTRIBUTE,
    TEXT,
    element_count,
    with_parsed_document,
)
from feedloom.functions.names import format_snapshot_name
from feedloom.functions.text import first_category

DIAGNOSIS_COLUMNS = ("status", "item_count")

_RSS_SCHEMA = {
    "channel": {
        "item": dict.fromkeys(
            ("category", "title", "link", "description", "pubDate"), TEXT
        )
    }
}
_RSS_MINIMAL_SCHEMA = {"channel": {"item": {"pubDate": TEXT}}}
_ATOM_SCHEMA = {
    "entry": {
        "category": {"_term": ATTRIBUTE},
        "link": {"_rel": ATTRIBUTE, "_href": ATTRIBUTE},
        **dict.fromkeys(("title", "summary", "published"), TEXT),
    }
}


def parse_feed_items(snapshots: DataFrame) -> DataFrame:
    """Return one row per item in each RSS body's first channel, with a zero-based ``pos`` in document order.

    Each field is the text of the item's first matching element: null when absent and '' when empty.
    """
    return (
        read_feeds(snapshots.select("file_name", "source", "content"))
        .dropna(subset="pos")
        .drop(*DIAGNOSIS_COLUMNS)
    )


def parse_atom_entries(snapshots: DataFrame) -> DataFrame:
    """Return the entries of the Atom bodies, with the same schema as ``parse_feed_items``."""
    return read_atom_feeds(snapshots.select("file_name", "source", "content"))


def read_atom_feeds(bodies: DataFrame) -> DataFrame:
    """Parse ``content`` into one row per Atom entry, dropping the raw column."""
    candidates = bodies.filter(F.col("content").cast("string").contains("<feed"))
    entries = F.posexplode("document.root.entry").alias("pos", "entry")
    alternate_links = F.filter(
        "entry.link", lambda link: link["_rel"].isNull() | (link["_rel"] == "alternate")
    )
    fields = {
        "raw_category": first_category("entry.category._term"),
        "title": F.get("entry.title", 0),
        "link": F.get(alternate_links, 0)["_href"],
        "description": F.get("entry.summary", 0),
        "pub_date": F.get("entry.published", 0),
    }
    documents = with_parsed_document(candidates, "feed", _ATOM_SCHEMA)
    return (
        documents.select("*", entries)
        .withColumns(fields)
        .drop("content", "document", "entry")
    )


def read_feeds(bodies: DataFrame) -> DataFrame:
    """Parse ``content`` into one row per RSS item, with the columns of ``diagnose_bodies``, dropping the raw column.

    A body without items yields a single row with a null ``pos``.
    """
    items = F.posexplode_outer(_first_channel()["item"]).alias("pos", "item")
    fields = {
        "raw_category": first_category("item.category"),
        "title": F.get("item.title", 0),
        "link": F.get("item.link", 0),
        "description": F.get("item.description", 0),
        "pub_date": F.get("item.pubDate", 0),
    }
    documents = _with_diagnosis(with_parsed_document(bodies, "rss", _RSS_SCHEMA))
    return (
        documents.select("*", items)
        .withColumns(fields)
        .drop("content", "document", "item")
    )


def diagnose_bodies(bodies: DataFrame) -> DataFrame:
    """Replace ``content`` with its parse ``status`` and ``item_count``, without extracting the items' text fields.

    The status is the first match among 'empty', 'blank', 'malformed', 'not_rss' and 'ok'.
    """
    return _with_diagnosis(
        with_parsed_document(bodies, "rss", _RSS_MINIMAL_SCHEMA)
    ).drop("content", "document")


def validate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return each snapshot's parse status and item count, and whether its encoding and file name are valid."""
    flags = {
        "valid_utf8": F.is_valid_utf8(F.col("content").cast("string")),
        "name_ok": F.col("file_name") == format_snapshot_name("request_ts", "source"),
    }
    return diagnose_bodies(snapshots.withColumns(flags)).select(
        "file_name", "source", "status", "item_count", *flags
    )


def _with_diagnosis(documents: DataFrame) -> DataFrame:
    item_count = F.when(
        F.col("status") == "ok", element_count(_first_channel()["item"]).cast("long")
    )
    return documents.withColumn("status", _parse_status()).withColumn(
        "item_count", item_count
    )


def _first_channel() -> Column:
    return F.get("document.root.channel", 0)


def _parse_status() -> Column:
    return (
        F.when(_first_channel().isNotNull(), "ok")
        .when(F.col("document.well_formed"), "not_rss")
        .when(F.length("content") == 0, "empty")
        .when(
            F.col("content").cast("string").rlike(r"\A\x{FEFF}?[ \t\r\n]*+\z"), "blank"
        )
        .otherwise("malformed")
    )
