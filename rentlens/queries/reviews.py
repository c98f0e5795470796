"""Review queries across all ZIPs."""

from pyspark.sql import DataFrame, SparkSession

from rentlens.analytics import reviews
from rentlens.analytics.sketches import AuthorSummaries, find_complaint_phrases
from rentlens.jobs.screening import screen_reviews
from rentlens.plans.review import review_sentences
from rentlens.plans.scope import Scope
from rentlens.plans.sentiment import apply_scorer, lexicon_scorer
from rentlens.sinks.tables import Table
from rentlens.sources.tables import FolderSources
from rentlens.workspace import resolve_output_folder


def sentence_sentiment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every review sentence with its sentiment score from 0 to 4."""
    tables = FolderSources(spark, data_dir)
    sentences = review_sentences(tables["review"]).drop("rating")
    scored_sentences = apply_scorer(sentences, lexicon_scorer(tables["sentiment_word"]))
    return Table(spark, resolve_output_folder(spark, output)).replace(scored_sentences)


def review_screening(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine duplicate reviews and bursts of extreme ratings before scoring."""
    return screen_reviews(
        FolderSources(spark, data_dir)["review"], resolve_output_folder(spark, output)
    )


def sampled_review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each property's mean sentiment from a sample of at most 200 sentences."""
    tables = FolderSources(spark, data_dir)
    return reviews.estimate_mean_sentiment(
        tables["review"], lexicon_scorer(tables["sentiment_word"])
    )


def rating_sentiment_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate star rating and text sentiment, the two components of the review score."""
    tables = FolderSources(spark, data_dir)
    return reviews.crosstab_rating_sentiment(
        tables["review"], lexicon_scorer(tables["sentiment_word"])
    )


def amenity_mention_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentiment per catalog amenity from the review sentences that mention it."""
    tables = FolderSources(spark, data_dir)
    scorer = lexicon_scorer(tables["sentiment_word"])
    return reviews.compute_amenity_sentiment(
        tables["review"], tables["amenity_catalog"], scorer
    )


def review_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the five most distinctive keywords from each property's reviews."""
    tables = FolderSources(spark, data_dir)
    return reviews.keywords(
        tables["review"], Scope.everywhere(tables["rental_property"])
    )


def review_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each property's monthly and trailing twelve-month rating."""
    tables = FolderSources(spark, data_dir)
    return reviews.compute_monthly_ratings(
        tables["review"], Scope.everywhere(tables["rental_property"])
    )


def approx_reviewer_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the number of distinct reviewers in each ZIP, per year and overall."""
    tables = FolderSources(spark, data_dir)
    sketches = AuthorSummaries(spark, resolve_output_folder(spark, output))
    sketches.add(tables["review"], tables["rental_property"], "backfill")
    return sketches.per_zip_and_period()


def approx_complaint_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent trigrams in negative reviews, using bounded memory."""
    return find_complaint_phrases(FolderSources(spark, data_dir)["review"])
