"""A five-class sentence sentiment model: naive Bayes on unigrams and bigrams.

Bigrams capture negations and intensifiers that a lexicon would miss. Training takes one pass.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, isnotnull

from rentlens.functions.text import ascii_words
from rentlens.ml.training import ModelStore, is_held_out
from rentlens.operators.partitions import repartition_small_scan
from rentlens.plans.sentiment import MOST_NEGATIVE, MOST_POSITIVE, Scorer
from rentlens.workspace import materialize

DIMENSIONS = 1 << 16
SMOOTHING = 0.05


def filter_valid_examples(examples: DataFrame) -> DataFrame:
    """Keep rows with a non-null sentence and a label in the valid sentiment range."""
    is_valid_label = col("label").between(MOST_NEGATIVE, MOST_POSITIVE)
    return repartition_small_scan(
        examples.where(isnotnull("sentence") & is_valid_label), "id"
    )


def fit_sentiment_model(train_df: DataFrame) -> PipelineModel:
    """Fit a naive Bayes classifier that predicts `label` from `sentence`."""
    # Spark indexes only observed classes. One empty example each keeps indices equal to labels.
    labels = train_df.sparkSession.range(
        MOST_NEGATIVE, MOST_POSITIVE + 1, numPartitions=1
    )
    placeholders = labels.selectExpr("'' AS sentence", "int(id) AS label")
    stages = [
        HashingTF(
            inputCol="terms", outputCol="features", numFeatures=DIMENSIONS, binary=True
        ),
        NaiveBayes(smoothing=SMOOTHING, rawPredictionCol="", probabilityCol=""),
    ]
    return Pipeline(stages=stages).fit(
        _with_terms(train_df.select(*placeholders.columns).union(placeholders))
    )


def model_scorer(model: PipelineModel) -> Scorer:
    """Wrap a fitted sentiment model as a `Scorer` for computing the review score."""

    def score_sentences(sentences: DataFrame) -> DataFrame:
        predictions = model.transform(_with_terms(sentences))
        return predictions.selectExpr(
            *sentences.columns, "int(prediction) AS sentiment"
        )

    return score_sentences


def train_and_evaluate(examples: DataFrame, store: ModelStore) -> DataFrame:
    """Train and save a model with `confusion` and `accuracy` reports; score the held-out rows."""
    model = store.save(
        fit_sentiment_model(filter_valid_examples(examples.where(~is_held_out("id"))))
    )
    scored = model_scorer(model)(
        filter_valid_examples(examples.where(is_held_out("id")))
    )
    predictions = materialize(
        scored.selectExpr("id", "label", "sentiment AS predicted")
    )
    confusion_matrix = predictions.groupBy("label", "predicted").agg(
        count("*").alias("sentences")
    )
    store.report("accuracy").replace(
        store.report("confusion")
        .replace(confusion_matrix)
        .selectExpr(
            "sum(sentences) AS held_out",
            "sum(if(label = predicted, sentences, 0)) / sum(sentences) AS accuracy",
        )
    )
    return predictions


def _with_terms(sentences: DataFrame) -> DataFrame:
    bigrams_expr = "transform(slice(words, 2, size(words)), (word, i) -> concat(words[i], ' ', word))"
    tokenized = sentences.withColumn("words", ascii_words(col("sentence")))
    return tokenized.withColumn("terms", expr(f"concat(words, {bigrams_expr})"))
