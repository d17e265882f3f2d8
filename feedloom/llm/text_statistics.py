"""Per-document text statistics, computed with built-in Spark SQL functions and no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm.documents import text_or_empty

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3


def text_statistics(documents: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Return ``passthrough_cols`` and the counts below for each row's ``text``. All are 0 for a null or empty text.

    ``n_words`` and ``word_chars`` count words and their code points. ``n_capitals`` and ``n_digits`` count uppercase
    letters and digits. ``n_signs`` counts non-whitespace characters that are neither letters nor digits, and
    ``n_symbols`` counts characters in ``SYMBOLS``. ``n_lines`` counts lines that contain a word, and ``n_dup_lines``
    those that duplicate an earlier line. ``n_repeat_words`` counts the words covered by any three-word window that
    occurs more than once.
    """
    text = F.col("text")
    tokenized = documents.select(
        F.struct(*passthrough_cols).alias("carried"), text_or_empty()
    ).withColumns(
        {
            "words": F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
            # Text is mostly lowercase letters and whitespace; strip them so the regex counts below scan less input.
            "marked": F.regexp_replace(text, r"[\p{Ll}\s]+", ""),
        }
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": sum(
            F.octet_length(text) - F.octet_length(F.replace(text, F.lit(symbol)))
            for symbol in SYMBOLS
        ),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_words_in_repeats(F.col("windows")),
        "n_lines": F.size("lines"),
        "n_capitals": F.regexp_count("marked", F.lit(r"\p{Lu}")),
        "n_digits": F.regexp_count("marked", F.lit(r"\p{N}")),
        "n_signs": F.regexp_count("marked", F.lit(r"[^\p{L}\p{M}\p{N}]")),
    }
    windowed = tokenized.withColumn("windows", _sorted_windows(F.col("words")))
    return windowed.select(
        "carried.*",
        *(count.cast("bigint").alias(name) for name, count in counts.items())
    )


def _sorted_windows(words: Column) -> Column:
    """Return all word windows with their ``start`` index, sorted so duplicates are adjacent. O(n log n) for any text."""
    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0))
    )

    def build_window(first_word: Column, start: Column) -> Column:
        ngram = F.concat_ws(
            " ",
            first_word,
            *(words[start + offset] for offset in range(1, REPEAT_WINDOW))
        )
        return F.struct(ngram.alias("words"), start.alias("start"))

    return F.sort_array(F.transform(first_words, build_window))


def _count_words_in_repeats(windows: Column) -> Column:
    def is_duplicate(window: Column, index: Column) -> Column:
        matches_prev, matches_next = (
            F.get(windows, index + offset)["words"] == window["words"]
            for offset in (-1, 1)
        )
        return matches_prev | matches_next

    starts = F.filter(windows, is_duplicate)["start"]
    word_indices = F.transform(
        starts,
        lambda start: F.array(*(start + offset for offset in range(REPEAT_WINDOW))),
    )
    return F.size(F.array_distinct(F.flatten(word_indices)))
