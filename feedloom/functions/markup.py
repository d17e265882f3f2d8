"""Text extraction from loosely formed XML and HTML. Spark has no built-in entity decoding, so this uses Arrow UDFs."""

import html
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from feedloom.shipping import register_module_by_value

register_module_by_value(__name__)

# Require the trailing semicolon, or "&copy" in the query string "?a=1&copy=2" would be decoded as a copyright sign.
_CDATA_OR_ENTITY = re.compile(r"<!\[CDATA\[(.*?)\]\]>|&#?[0-9A-Za-z]{1,32};", re.DOTALL)
_HIDDEN_MARKUP = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)"
_INLINE_TAG = r"(?i)</?(?:a|b|i|u|em|strong|span|font|sub|sup)(?:\s[^<>]*)?>"
_OTHER_TAG = r"</?[A-Za-z][^<>]*>"


def element_text(markup: Column | str) -> Column:
    """Return an XML element's trimmed text, keeping CDATA content verbatim and resolving XML and HTML entities."""
    return F.btrim(_resolve_entities_column(markup), F.lit(" \t\r\n"))


def html_to_text(markup: Column | str) -> Column:
    """Extract the visible text from HTML and collapse whitespace to single spaces."""
    for pattern, replacement in (
        (_HIDDEN_MARKUP, " "),
        (_INLINE_TAG, ""),
        (_OTHER_TAG, " "),
    ):
        markup = F.regexp_replace(markup, pattern, replacement)
    return F.trim(F.regexp_replace(_resolve_entities_column(markup), r"[\s\xA0]+", " "))


def _resolve_entities_column(markup: Column | str) -> Column:
    return F.pandas_udf(_resolve_entities, "string")(markup)


def _resolve_entities(texts: pd.Series) -> pd.Series:
    def resolve(match: re.Match) -> str:
        return html.unescape(match[0]) if match[1] is None else match[1]

    return texts.map(
        lambda text: _CDATA_OR_ENTITY.sub(resolve, text), na_action="ignore"
    )
