"""Star rating prediction from review text, and adjustment for reviewer bias."""

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
)

from rentlens.functions.text import ascii_words
from rentlens.ml.training import (
    ModelStore,
    compute_holdout_error,
    is_held_out,
    build_vectorizer_stages,
)
from rentlens.operators.joins import LookupJoin
from rentlens.operators.partitions import repartition_small_scan
from rentlens.plans.review import HIGHEST_RATING, LOWEST_RATING, valid_rating
from rentlens.workspace import materialize

DIMENSIONS = 1 << 15
# Iterations in one plan reuse the ratings shuffles, but a deeper plan takes longer to optimise.
_ITERATIONS_PER_CHECKPOINT = 3


def fit_rating_model(train_df: DataFrame) -> PipelineModel:
    """Fit a sparse linear regression that predicts `rating` from the words in `content`."""
    regression = LinearRegression(
        labelCol="rating", maxIter=10, regParam=0.02, elasticNetParam=0.5
    )
    stages = build_vectorizer_stages(DIMENSIONS)
    vectors = (
        PipelineModel(stages)
        .transform(_with_terms(train_df))
        .select("features", "rating")
    )
    return PipelineModel([*stages, regression.fit(materialize(vectors))])


def predict_ratings(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """Add a `predicted` rating column, clamped to the valid rating range."""
    clamped = least(greatest("prediction", lit(LOWEST_RATING)), lit(HIGHEST_RATING))
    return model.transform(_with_terms(reviews)).select(
        *reviews.columns, clamped.alias("predicted")
    )


def impute_ratings(reviews: DataFrame, store: ModelStore) -> DataFrame:
    """Train and save a model with its `error` report, then score held-out and unrated reviews."""
    text_reviews = reviews.where(col("content").rlike("[A-Za-z]"))
    examples = text_reviews.select("id", "content", valid_rating().alias("rating"))
    is_train = isnotnull("rating") & ~is_held_out("id")
    train_df = repartition_small_scan(examples.where(is_train), "id")
    model = store.save(fit_rating_model(train_df))
    scored = predict_ratings(
        model, repartition_small_scan(examples.where(~is_train), "id")
    )
    predictions = materialize(
        scored.selectExpr("id AS review_id", "rating", "predicted")
    )
    mean_rating = train_df.agg(avg("rating")).scalar()
    store.report("error").replace(
        compute_holdout_error(predictions, "rating", mean_rating, avg)
    )
    return predictions


def compute_adjusted_ratings(
    reviews: DataFrame, num_iterations: int = 10, damping: float = 5
) -> DataFrame:
    """Compute each property's rating, adjusted for reviewer bias and low review counts.

    A rating is modelled as the global mean plus a property bias plus a reviewer bias. The two
    biases are fitted by alternating least squares. `damping` regularizes them by adding that many
    neutral ratings to every property and reviewer. Anonymous reviewers have no bias term.
    """
    rated = reviews.where(isnotnull("property") & valid_rating().isNotNull())
    pair_totals = materialize(
        rated.groupBy("property", "reviewer").agg(
            count("*").alias("reviews"), F.sum("rating").alias("stars")
        )
    )
    global_mean = lit(
        pair_totals.selectExpr("sum(stars) / sum(reviews)").first()[0]
    ).cast("double")
    residual = col("stars") - col("reviews") * (global_mean + coalesce("shift", lit(0)))
    bias = (F.sum(residual) / (F.sum("reviews") + damping)).alias("shift")
    non_anonymous = pair_totals.where(isnotnull("reviewer"))
    property_biases = (
        pair_totals.withColumn("shift", lit(0.0)).groupBy("property").agg(bias)
    )
    reviewer_biases = (
        non_anonymous.select("reviewer").distinct().withColumn("shift", lit(0.0))
    )
    property_join = LookupJoin(non_anonymous, property_biases, "property")
    reviewer_join = LookupJoin(pair_totals, reviewer_biases, "reviewer")
    for iteration in range(1, num_iterations):
        reviewer_biases = (
            property_join.to(property_biases).groupBy("reviewer").agg(bias)
        )
        property_biases = (
            reviewer_join.to(reviewer_biases, "left").groupBy("property").agg(bias)
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            property_biases = materialize(property_biases)
    raw = pair_totals.groupBy("property").agg(
        F.sum("reviews").alias("reviews"),
        (F.sum("stars") / F.sum("reviews")).alias("raw_rating"),
    )
    adjusted = property_biases.select(
        "property", (global_mean + col("shift")).alias("adjusted_rating")
    )
    return raw.join(adjusted, "property")


def _with_terms(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn("terms", ascii_words(coalesce("content", lit(""))))
