"""Review score: mean sentence sentiment plus mean star rating."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, posexplode, when

from rentlens.functions import text
from rentlens.operators.partitions import repartition_small_scan
from rentlens.plans.scope import Scope
from rentlens.plans.sentiment import InlineLexicon, Scorer, apply_scorer

Splitter = Callable[[Column], Column]

LOWEST_RATING, HIGHEST_RATING = 1, 5
LOW_RATINGS = (1, 2)
SUM_COLUMNS = ("sentences", "sentiment", "rated", "stars")


def valid_rating() -> Column:
    """Return the review's `rating` if it is within the valid star range, otherwise null."""
    return when(col("rating").between(LOWEST_RATING, HIGHEST_RATING), col("rating"))


def review_sentences(
    reviews: DataFrame, scope: Scope | None = None, splitter: Splitter = text.sentences
) -> DataFrame:
    """Split reviews into one row per sentence, filtering by `scope` first if it is given.

    The output columns are `review_id`, `position` (1-based), `property`, `rating` and `sentence`.
    """
    reviews = repartition_small_scan(
        reviews.select("id", "property", "rating", "content"), "id"
    )
    if scope:
        reviews = scope.keep_rows(reviews)
    exploded = posexplode(splitter(col("content"))).alias("index", "sentence")
    return reviews.select("id", "property", "rating", exploded).selectExpr(
        "id AS review_id", "index + 1 AS position", "property", "rating", "sentence"
    )


def score_reviews(
    reviews: DataFrame,
    scope: Scope,
    scorer: Scorer,
    splitter: Splitter = text.sentences,
) -> DataFrame:
    """Compute in-scope review scores from the `property`, `content` and `rating` columns.

    See `compute_review_scores` for the output columns.
    """
    return compute_scores_from_sums(
        compute_review_sums(reviews, scope, scorer, splitter)
    )


def compute_review_sums(
    reviews: DataFrame,
    scope: Scope,
    scorer: Scorer,
    splitter: Splitter = text.sentences,
) -> DataFrame:
    """Aggregate sentences into `SUM_COLUMNS` per in-scope property. Sums are additive across loads.

    An inline lexicon scores text in the scan stage, and a large scope is joined to the sums, so no
    text is shuffled. Shuffling text to filter by scope first only pays off for costlier scorers.
    """
    texts = repartition_small_scan(
        reviews.select("property", "rating", "content"), "property", "content"
    )

    def aggregate_reviews(df: DataFrame) -> DataFrame:
        sentence = explode(splitter(col("content"))).alias("sentence")
        return _sums(df.select("property", "rating", sentence), scorer)

    if isinstance(scorer, InlineLexicon):
        return scope.summarised(texts, aggregate_reviews).select(
            "property", *SUM_COLUMNS
        )
    return aggregate_reviews(scope.keep_rows(texts))


def compute_review_scores(sentences: DataFrame, scorer: Scorer) -> DataFrame:
    """Compute `sentences`, `avg_sentiment`, `avg_rating` and `review_score` per property.

    The score is the sum of the two means. Both are taken over sentences, so the rating of a long
    review has more weight than that of a short one. A property with no ratings has a null score.
    """
    return compute_scores_from_sums(_sums(sentences, scorer))


def compute_scores_from_sums(sums: DataFrame) -> DataFrame:
    """Compute review scores from the output of `compute_review_sums`."""
    mean_exprs = (
        "sentiment / sentences AS avg_sentiment",
        "try_divide(stars, rated) AS avg_rating",
    )
    averages = sums.selectExpr("property", "sentences", *mean_exprs)
    return averages.selectExpr("*", "avg_sentiment + avg_rating AS review_score")


def _sums(sentences: DataFrame, scorer: Scorer) -> DataFrame:
    agg_exprs = count("*"), F.sum("sentiment"), count("rating"), F.sum("rating")
    return (
        apply_scorer(sentences, scorer)
        .groupBy("property")
        .agg(*agg_exprs)
        .toDF("property", *SUM_COLUMNS)
    )
