"""Recover items from feeds that the XML parser rejects, e.g. due to truncated downloads or undeclared HTML entities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.dates import parse_pub_date
from feedloom.functions.documents import CDATA
from feedloom.functions.markup import element_text, html_to_text
from feedloom.functions.text import decode_utf8
from feedloom.operators.feeds import diagnose_bodies

# Markup inside a CDATA section or a comment is literal text. Either may be unterminated if the body is truncated.
_CDATA_OR_COMMENT_PATTERN = rf"{CDATA}|<!--.*?(?:-->|\z)"
_ITEM_PATTERN = rf"(?s){_CDATA_OR_COMMENT_PATTERN}|(<item(?:\s[^>]*)?>(?:[^<]++|{_CDATA_OR_COMMENT_PATTERN}|<(?!/?item[\s>]|/channel\s*>))*+(?:</item\s*>)?)"


def recover_malformed_feeds(snapshots: DataFrame) -> DataFrame:
    """Recover items with ``salvage_items``, convert their descriptions to plain text and parse their dates."""
    recovered_items = salvage_items(snapshots.select("file_name", "source", "content"))
    return recovered_items.withColumns(
        {
            "description": html_to_text("description"),
            "pub_ts": parse_pub_date("pub_date"),
        }
    )


def salvage_items(bodies: DataFrame) -> DataFrame:
    """Explode malformed ``content`` into one row per recoverable RSS item, with titles converted to plain text.

    Only closed elements are extracted, so a truncated field is null rather than partial. ``is_complete`` is
    false for an item without a closing tag. Items with neither a title nor a link are dropped, but still
    count towards ``pos``.
    """
    passthrough_columns = bodies.drop("content").columns
    malformed = diagnose_bodies(bodies.withColumn("body", F.col("content"))).filter(
        F.col("status") == "malformed"
    )
    items = malformed.select(
        *passthrough_columns,
        F.posexplode(
            _extract_outside_cdata_and_comments(decode_utf8("body"), _ITEM_PATTERN)
        ).alias("pos", "item"),
    )
    tags = ("category", "title", "link", "description", "pubDate")
    extracted = items.withColumns({tag: _extract_first_element(tag) for tag in tags})
    return extracted.filter(F.coalesce("title", "link").isNotNull()).select(
        *passthrough_columns,
        "pos",
        F.col("item").rlike(r"</item\s*>\z").alias("is_complete"),
        element_text("category").alias("raw_category"),
        html_to_text(element_text("title")).alias("title"),
        element_text("link").alias("link"),
        element_text("description").alias("description"),
        element_text("pubDate").alias("pub_date"),
    )


def _extract_outside_cdata_and_comments(text: Column | str, pattern: str) -> Column:
    """Extract group 1 of each match of ``pattern``, whose other alternatives only skip CDATA sections and comments."""
    return F.array_remove(F.regexp_extract_all(text, F.lit(pattern), 1), "")


def _extract_first_element(tag: str) -> Column:
    """Extract the inner markup of the item's first complete ``tag`` element."""
    content_pattern = rf"(?:[^<]++|{_CDATA_OR_COMMENT_PATTERN}|<(?!/?{tag}[\s>]))*+"
    element = F.get(
        _extract_outside_cdata_and_comments(
            "item",
            rf"(?s){_CDATA_OR_COMMENT_PATTERN}|(<{tag}(?:\s[^>]*?)?(?:/>|>{content_pattern}</{tag}\s*>))",
        ),
        0,
    )
    return F.regexp_replace(element, rf"\A<[^>]*>|</{tag}\s*>\z", "")
