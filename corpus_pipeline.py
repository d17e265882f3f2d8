"""Convert raw documents to token ids: quality filtering, near-duplicate removal, decontamination, redaction, encoding.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except the
last preserve their input columns, including any extra ones. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.bpe import Tokenizer, round_trip
from feedloom.llm.decontamination import drop_contaminated
from feedloom.llm.pii.redaction import fit_span_model, redact_personal_data
from feedloom.llm.quality_rules import drop_low_quality
from feedloom.llm.queries import TOKENIZER_FILE, read_corpus_table
from feedloom.llm.simhash import drop_near_duplicates
from feedloom.operators.distribution import spread
from feedloom.scratch import scratch_path, stage, temporary_staging
from feedloom.session import build_session


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, as well as outliers within each language and source."""
    return drop_low_quality(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the row with the smallest id in each SimHash group, even if the input has duplicate rows."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a text window from a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pii_redaction(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped, and null texts stay null."""
    redacted = redact_personal_data(docs, fit_span_model())
    return redacted.withColumn("n_chars", F.length("text").cast("bigint"))


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids, token count and decoded text for each row. A null text produces no tokens."""
    encoded = round_trip(docs, Tokenizer.from_file(TOKENIZER_FILE))
    n_tokens = F.size("token_ids").cast("bigint").alias("n_tokens")
    return encoded.select("doc_id", "lang", "source", n_tokens, "token_ids", "decoded")


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("pii_redaction", pii_redaction),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, write the result to the new directory ``output`` and return it.

    Intermediate results are staged under ``spark.checkpoint.dir``, read back by the next stage and deleted at the
    end. ``output`` defaults to a path under the same directory.
    """
    *cleaning_stages, (_, encode) = STAGES
    docs = spread(read_corpus_table(spark, sf_dir, "documents"))
    output = output or scratch_path(spark, "corpus")
    with temporary_staging():
        for name, stage_fn in cleaning_stages:
            docs = stage(stage_fn(spark, docs, sf_dir), name)
        encode(spark, docs, sf_dir).write.parquet(output)
    return spark.read.parquet(output)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    options = parser.parse_args()
    run(build_session(), options.tables, options.output)
