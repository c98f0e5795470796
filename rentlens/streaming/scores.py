"""Streaming jobs that incrementally update scores and review statistics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, window

from rentlens.functions.text import sentences
from rentlens.plans import review
from rentlens.plans.amenity import amenity_counts, compute_amenity_scores
from rentlens.plans.review import LOW_RATINGS, valid_rating
from rentlens.plans.scope import Scope
from rentlens.plans.sentiment import Scorer
from rentlens.plans.topics import build_score_records
from rentlens.sinks.journal import Journal
from rentlens.sinks.tables import KeyedTable
from rentlens.sinks.topics import TopicSink
from rentlens.streaming.job import StreamJob


class AmenityScoreStream(StreamJob):
    """Computes amenity scores over all mentions processed so far.

    One new mention can change every score, so scores are not stored. Each batch only increments
    the counts per property and amenity, and the weights are applied at read time.
    """

    input_table = "property_amenity_map"

    def __init__(self, spark: SparkSession, folder: str, scope: Scope):
        super().__init__(spark, folder)
        self._scope = scope
        self._counts = KeyedTable(
            spark, f"{folder}/counts", ["property", "amenity"], _sums("tf")
        )

    def process(self, batch_df: DataFrame, load_id: str) -> None:
        """Add the batch's in-scope mentions to the running counts."""
        self._counts.upsert(amenity_counts(batch_df, self._scope), load_id)

    def read(self) -> DataFrame:
        """Return `mentions` and `amenity_score` for each property."""
        return compute_amenity_scores(self._counts.read(), self._scope)


class ReviewScoreStream(StreamJob):
    """Maintains review scores and republishes them for properties with new reviews.

    Each batch is scored independently and added to per-property running sums, so no review is
    scored twice and any scorer supported by the batch job also works here.
    """

    input_table = "review"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        scope: Scope,
        scorer: Scorer,
        sink: TopicSink,
        splitter: review.Splitter = sentences,
    ):
        super().__init__(spark, folder)
        self._scope = scope
        self._scorer = scorer
        self._splitter = splitter
        self._sums = KeyedTable(
            spark, f"{folder}/sums", ["property"], _sums(*review.SUM_COLUMNS)
        )
        self._journal = Journal(spark, f"{folder}/journal", sink)

    def process(self, batch_df: DataFrame, load_id: str) -> None:
        """Add a batch to the running sums and publish the updated scores."""
        batch_sums = review.compute_review_sums(
            batch_df, self._scope, self._scorer, self._splitter
        )
        self._sums.upsert(batch_sums, load_id)
        scores = review.compute_scores_from_sums(
            self._sums.look_up(self._sums.read_load(load_id))
        )
        self._journal.deliver(
            load_id, build_score_records(scores, "reviewscore", "review_score")
        )

    def read(self) -> DataFrame:
        """Return `sentences` and `review_score` for each in-scope property."""
        return review.compute_scores_from_sums(self._sums.read()).drop(
            "avg_sentiment", "avg_rating"
        )


class ReviewActivityStream(StreamJob):
    """Aggregates review counts and ratings per ZIP over `weeks`-week windows that slide weekly."""

    input_table = "review"
    _COUNTS = ("reviews", "low_ratings", "rated", "stars")

    def __init__(
        self, spark: SparkSession, folder: str, properties: DataFrame, weeks: int = 4
    ):
        super().__init__(spark, folder)
        self._zips = properties.selectExpr("id AS property", "zip").dropna()
        self._weeks = weeks
        key_cols = ["zip", "window_start"]
        self._windows = KeyedTable(
            spark, f"{folder}/windows", key_cols, _sums(*self._COUNTS)
        )

    def process(self, batch_df: DataFrame, load_id: str) -> None:
        """Add a batch to its windows, pre-aggregating by week to avoid hot keys in the join."""
        weekly = batch_df.groupBy("property", window("posted_at", "7 days")).agg(
            count("*").alias("reviews"),
            count_if(col("rating").isin(*LOW_RATINGS)).alias("low_ratings"),
            count(valid_rating()).alias("rated"),
            F.sum(valid_rating()).alias("stars"),
        )
        weekly_counts = weekly.selectExpr(
            "property", "window.start AS week", *self._COUNTS
        )
        window_counts = (
            weekly_counts.join(self._zips, "property")
            .groupBy("zip", window("week", f"{7 * self._weeks} days", "7 days"))
            .agg(*_sums(*self._COUNTS))
            .selectExpr("zip", "window.start AS window_start", *self._COUNTS)
        )
        self._windows.upsert(window_counts, load_id)

    def read(self) -> DataFrame:
        """Return `reviews`, `low_ratings` and `avg_rating` per ZIP and window."""
        windows = self._windows.read().withColumn(
            "avg_rating", try_divide("stars", "rated")
        )
        return windows.select(
            "zip", "window_start", "reviews", "low_ratings", "avg_rating"
        )


def _sums(*columns: str) -> list[Column]:
    return [F.sum(column).alias(column) for column in columns]
