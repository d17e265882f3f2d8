"""Quality filtering by robust multivariate outlier detection on text statistics, per language and source.

Everything runs in Spark SQL. The texts are scanned once; all later steps use only a few statistics per document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm.documents import document_key, filter_documents_by_key
from feedloom.llm.robust_covariance import RobustCovariance, chi_square_quantile
from feedloom.llm.text_statistics import text_statistics
from feedloom.operators.distribution import join_lookup, join_materialized_lookup
from feedloom.scratch import materialize, stage, temporary_staging

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_GROUP_SIZE = 60
CONFIDENCE = 0.9999

# Maps each feature expression to the minimum standard deviation assumed within a group. Proportions use the arcsine
# square root transform to stabilize their variance. Good-quality prose varies most in digits and repetition: it may
# repeat a third of its lines and two fifths of its words, which lower minimums for those features would reject.
FEATURE_MIN_STDDEVS = {
    "ln(word_chars / n_words)": 0.1,
    "asin(sqrt(n_signs / word_chars))": 0.06,
    "asin(sqrt(n_digits / word_chars))": 0.15,
    "asin(sqrt(n_capitals / word_chars))": 0.06,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_dup_lines / n_lines))": 0.16,
    "asin(sqrt(n_repeat_words / n_words))": 0.18,
}

_ORIGIN_COLUMNS = ("lang", "source")
# Features are rounded to multiples of this value, so their sums are exact and independent of row order.
_RESOLUTION = 2.0**-8


def evaluate_quality(
    documents: DataFrame,
    confidence: float = CONFIDENCE,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``key``, the ``text_statistics`` columns and the quality result for each document.

    ``base_failed`` flags texts with fewer than 50 words, including null and empty ones, or with more than half of their
    words in repeated windows. Every other text gets a Mahalanobis ``distance`` from its group's robust estimate, and is
    ``kept`` unless that distance exceeds the ``confidence`` quantile for normally distributed data.

    A group consists of the texts with the same language and source that pass the base rules; null is a regular group
    value. Exact duplicates count once, so they cannot dominate the estimate. A source with fewer than
    ``min_group_size`` texts in a language falls back to the whole language, and a language below that size falls back
    to the corpus. Rows with a null or duplicate id each get their own result. Columns of ``documents`` other than
    doc_id, text, lang and source are ignored.
    """
    is_short = F.col("n_words") < MIN_WORDS
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    origin = F.struct(
        *(F.col(name).cast("string").alias(name) for name in _ORIGIN_COLUMNS)
    ).alias("origin")
    stats = text_statistics(documents, document_key(*_ORIGIN_COLUMNS), origin)
    stats = stage(stats, "text-statistics").withColumn(
        "base_failed", is_short | is_repetitive
    )
    point = F.array(
        *(
            F.rint(F.expr(feature) / _RESOLUTION) * _RESOLUTION
            for feature in FEATURE_MIN_STDDEVS
        )
    )
    features = stats.withColumn("point", F.when(~F.col("base_failed"), point))

    training_points = materialize(
        features.filter(~F.col("base_failed"))
        .select("origin", "key.content", "point")
        .distinct()
    )
    reference_groups = materialize(
        _select_reference_groups(training_points, min_group_size)
    )
    group_points = training_points.select(
        F.explode(_origin_group_hierarchy()).alias("group"), "point"
    )
    estimator = RobustCovariance(tuple(FEATURE_MIN_STDDEVS.values()))
    models = estimator.fit(
        join_lookup(
            group_points,
            reference_groups.select("group").distinct(),
            ["group"],
            "left_semi",
        )
    )

    with_models = join_lookup(
        features,
        join_materialized_lookup(reference_groups, models, ["group"]),
        ["origin"],
        "left",
    )
    scored = with_models.withColumn("distance", F.sqrt(estimator.squared_distance()))
    is_inlier = (
        F.col("distance")
        <= chi_square_quantile(confidence, len(FEATURE_MIN_STDDEVS)) ** 0.5
    )
    is_kept = (~F.col("base_failed") & is_inlier).alias("kept")
    return scored.select(
        "key.doc_id", *stats.drop("origin").columns, "distance", is_kept
    )


def drop_low_quality(
    documents: DataFrame,
    confidence: float = CONFIDENCE,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Return the documents that pass ``evaluate_quality``, preserving all columns."""
    with temporary_staging():
        rejected = evaluate_quality(documents, confidence, min_group_size).filter(
            ~F.col("kept")
        )
        return filter_documents_by_key(
            documents, document_key(*_ORIGIN_COLUMNS), rejected, "left_anti"
        )


def _origin_group_hierarchy() -> Column:
    """Return the groups an ``origin`` belongs to, from least to most specific, which is also their sort order."""
    lang = F.col("origin.lang")
    source = F.col("origin.source")
    wildcard = F.lit(None)
    levels = enumerate([(wildcard, wildcard), (lang, wildcard), (lang, source)])
    return F.array(
        *(
            F.struct(F.lit(depth).alias("depth"), a.alias("lang"), b.alias("source"))
            for depth, (a, b) in levels
        )
    )


def _select_reference_groups(points: DataFrame, min_group_size: int) -> DataFrame:
    """Select the most specific ``group`` that is large enough for each ``origin``, falling back to the corpus."""
    memberships = materialize(
        points.groupBy("origin")
        .count()
        .withColumn("group", F.explode(_origin_group_hierarchy()))
    )
    group_sizes = memberships.groupBy("group").agg(F.sum("count").alias("size"))
    eligible_groups = group_sizes.filter(
        (F.col("size") >= min_group_size) | (F.col("group.depth") == 0)
    )
    return (
        join_lookup(memberships, eligible_groups, ["group"], "left_semi")
        .groupBy("origin")
        .agg(F.max("group").alias("group"))
    )
