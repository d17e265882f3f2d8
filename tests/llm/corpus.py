"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparing import sample_folder
from tests.frames import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use themselves, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "key document _salt count label place size score spans token_ids decoded fingerprint component group point origin "
    "words kept token window block hash host part wrapper page lang_pred metadata n_words carried"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two\u00a0Words\x00and a\x1fZERO",
    "İstanbul ΟΔΟΣ Straße e\u0301 📰📰 漢字 \u2028 x\u0085y",
    "a a a a a a a a a a a a",
    "line\nline\n\n \nline \nline",
    "<|endoftext|> a  <|startoftext|>b <|ENDOFTEXT|>",
]


def generate_text(
    seed: int, num_words: int = 120, syllables: str = "ta ne ri so mu la ke do vi pa"
) -> str:
    """Generate deterministic text from random syllables, with a few sentences per line."""
    rng = random.Random(seed)
    sentences = []
    syllable_list = syllables.split()
    while num_words > 0:
        length = min(rng.randint(5, 14), num_words)
        sentence = " ".join(
            "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
            for _ in range(length)
        )
        sentences.append(sentence.capitalize() + rng.choice((". ", ". ", ".\n")))
        num_words -= length
    return "".join(sentences).strip()


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering edge-case and very long texts, a duplicate row, an id with two texts, and null ids."""
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, generate_text(1, 60_000), "x" * 200_000], start=9000
        )
    )
    return (
        rows
        + [(9100, generate_text(2))] * 2
        + [
            (9101, generate_text(3)),
            (9101, generate_text(4)),
            (None, generate_text(5)),
            (None, None),
        ]
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, lang[, source]])`` tuples and add the conflicting columns."""
    padded_rows = [
        (*row, None, None)[:4] + (None if row[1] is None else len(row[1]),)
        for row in rows
    ]
    return with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, padded_rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    return df.withColumns(
        extra_columns | {"odd.name": F.create_map(F.lit(1), F.lit(2))}
    )


def read_sample_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{sample_folder(scale)}/{table}.parquet").to_pylist()
