"""Category prediction from item text, using multinomial naive Bayes over hashed terms.

Training takes a single aggregation, and the model size is independent of the data. Prediction requires no shuffle.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.text import story_terms
from feedloom.operators.labels import LABEL

_TERM_BUCKETS = 2**18
# Most buckets are empty, so the usual add-one smoothing would dominate the term counts of small categories.
_SMOOTHING = 0.02
# Probabilities are summed as integer multiples of this step so that the result is independent of row order.
_PROBABILITY_STEP = 1e-6


def train_classifier(training_df: DataFrame) -> PipelineModel | None:
    """Train a model to predict ``category_id`` from ``title`` and ``description``. Return None for empty input."""
    if training_df.isEmpty():
        return None
    stages = [
        StringIndexer(
            inputCol="known_category", outputCol="label", stringOrderType="alphabetAsc"
        ),
        HashingTF(inputCol="terms", outputCol="features", numFeatures=_TERM_BUCKETS),
        NaiveBayes(smoothing=_SMOOTHING),
    ]
    known_category = F.col("category_id").cast("string").alias("known_category")
    return Pipeline(stages=stages).fit(
        training_df.select(known_category, story_terms().alias("terms"))
    )


def predict_categories(news: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``predicted_category_id`` and its probability as ``confidence``. Both are null if ``model`` is None."""
    max_probability = F.array_max("probabilities")
    predicted_id = F.element_at(
        _category_ids(model),
        F.array_position("probabilities", max_probability).cast("int"),
    )
    scored = _with_probabilities(news, model)
    return scored.select(
        *news.columns,
        predicted_id.alias("predicted_category_id"),
        max_probability.alias("confidence")
    )


def compute_accuracy(predictions: DataFrame) -> float | None:
    """Return the prediction accuracy over rows with a known ``category_id``, or None if there are none."""
    return predictions.agg(
        F.avg((F.col("predicted_category_id") == F.col("category_id")).cast("int"))
    ).first()[0]


def propose_label_categories(news: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Return the category with the highest mean probability over each label's news, and that mean as ``confidence``."""
    category_probability = F.explode(
        F.arrays_zip(_category_ids(model).alias("category"), "probabilities")
    ).alias("chance")
    category_scores = (
        _with_probabilities(news, model)
        .select(*LABEL, category_probability)
        .groupBy(*LABEL, "chance.category")
        .agg(
            F.count("*").alias("news_count"),
            F.sum(F.floor(F.col("chance.probabilities") / _PROBABILITY_STEP)).alias(
                "support"
            ),
        )
    )
    return category_scores.groupBy(*LABEL, "news_count").agg(
        F.min_by("category", F.struct(-F.col("support"), "category")).alias(
            "proposed_category_id"
        ),
        (F.max("support") / F.col("news_count") * _PROBABILITY_STEP).alias(
            "confidence"
        ),
    )


def _with_probabilities(news: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add a ``probabilities`` array aligned with ``_category_ids``."""
    if model is None:
        return news.withColumn("probabilities", F.array(F.lit(None).cast("double")))
    _, hashing_tf, naive_bayes = model.stages
    scorer = naive_bayes.copy().setPredictionCol("").setRawPredictionCol("")
    scored = scorer.transform(
        hashing_tf.transform(news.withColumn("terms", story_terms()))
    )
    return scored.select(
        *news.columns, vector_to_array(F.col("probability")).alias("probabilities")
    )


def _category_ids(model: PipelineModel | None) -> Column:
    return F.lit([None] if model is None else list(model.stages[0].labels)).cast(
        "array<bigint>"
    )
