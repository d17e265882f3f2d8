"""Decoding and normalizing feed text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedloom.functions.columns import as_column

# A term is a run of Unicode letters or decimal digits.
TERM_PATTERN = r"\p{javaLetterOrDigit}+"


def decode_utf8(content: Column | str) -> Column:
    """Decode bytes as UTF-8 regardless of the declared encoding, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(as_column(content).cast("string"))


def first_category(tags: Column | str) -> Column:
    """Return an item's first tag, which is used as its label, or null if it has no tags."""
    return F.get(tags, 0)


def terms(text: Column | str) -> Column:
    """Tokenize text into lowercase terms, preserving order and duplicates."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)


def normalize_text(text: Column | str) -> Column:
    """Normalize case, whitespace and punctuation by joining the text's terms with single spaces."""
    return F.array_join(terms(text), " ")


def story_terms() -> Column:
    """Tokenize the full ``title`` and ``description`` of a news row."""
    return terms(F.concat_ws(" ", "title", "description"))
