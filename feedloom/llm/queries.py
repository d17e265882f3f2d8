"""Queries that run each corpus operator with its production settings over the full tables in a folder.

The folder contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html), each stored as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.bpe import Tokenizer, round_trip
from feedloom.llm.decontamination import find_contamination
from feedloom.llm.html.extraction import extract_main_text
from feedloom.llm.language import fit_language_model, identify_language
from feedloom.llm.pii.redaction import find_personal_data, fit_span_model
from feedloom.llm.quality_model import fit_quality_model, score_quality
from feedloom.llm.quality_rules import evaluate_quality
from feedloom.llm.shards import write_shards
from feedloom.llm.simhash import find_near_duplicate_groups
from feedloom.llm.toxicity import fit_toxicity_model, score_toxicity
from feedloom.scratch import scratch_path

# Resolved relative to TOKENIZER_DIR.
TOKENIZER_FILE = "word_bpe_49k.json"
DECISION_THRESHOLD = 0.3


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's total and contaminated word counts, and the count and hash of matched benchmark items."""
    documents, benchmark = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        _count("hit_words").alias("n_hit"),
        _count("item_ids").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text and its length in characters."""
    texts = extract_main_text(read_corpus_table(spark, folder, "pages"))
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic counts, ``base_failed`` and ``kept`` flags, and robust Mahalanobis distance."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = evaluate_quality(read_corpus_table(spark, folder, "documents"))
    return results.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score from a model trained without the ``held_out`` fold (one of five).

    The only metadata feature is the bucketed ``n_chars``, since quality should not depend on language or source.
    """
    documents = read_corpus_table(spark, folder, "documents")
    held_out = _in_fold(0, of=5)
    labels = _training_labels(
        read_corpus_table(spark, folder, "labels"), "quality", held_out
    )
    model = fit_quality_model(documents, labels, metadata=["floor(log2(n_chars))"])
    return _to_predictions(score_quality(documents, model), held_out)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score from a model trained without the ``held_out`` fold (one of four)."""
    documents = read_corpus_table(spark, folder, "documents")
    held_out = _in_fold(2, of=4)
    labels = _training_labels(
        read_corpus_table(spark, folder, "labels"), "toxic", held_out
    )
    return _to_predictions(
        score_toxicity(documents, fit_toxicity_model(documents, labels)), held_out
    )


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as shards below ``spark.checkpoint.dir``, and list every sequence's slot and checksum."""
    documents = read_corpus_table(spark, folder, "documents")
    tokenizer = Tokenizer.from_file(TOKENIZER_FILE)
    return write_shards(
        documents, tokenizer, scratch_path(spark, "shards"), key="epoch-0"
    ).sequence_index(spark)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the hashes of its token ids and decoded text."""
    tokenized = round_trip(
        read_corpus_table(spark, folder, "documents"),
        Tokenizer.from_file(TOKENIZER_FILE),
    )
    return tokenized.select(
        "doc_id",
        _count("token_ids").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return the counts and hash of each document's standard PII matches, and all of its spans as kind:start:end."""
    with_spans = find_personal_data(
        read_corpus_table(spark, folder, "documents"), fit_span_model()
    )
    standard_spans = F.filter("spans", lambda span: span["is_standard"])

    def count_spans(kind: str) -> Column:
        return _count(
            F.filter(standard_spans, lambda span: span["kind"] == kind)
        ).alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return with_spans.select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        F.sha2(format_spans(standard_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language from a model trained without the ``held_out`` fold (one of five)."""
    documents = read_corpus_table(spark, folder, "documents")
    held_out = _in_fold(0, of=5)
    model = fit_language_model(documents, _training_labels(documents, "lang", held_out))
    return identify_language(documents, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _count(values: Column | str) -> Column:
    return F.size(values).cast("bigint")


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _training_labels(table: DataFrame, label_col: str, held_out: Column) -> DataFrame:
    return table.filter(~held_out).select("doc_id", F.col(label_col).alias("label"))


def _to_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
