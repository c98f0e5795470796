"""Queries that fit a model, save it with its reports, and return its predictions."""

from pyspark.sql import DataFrame, SparkSession

from rentlens.ml import ratings, rents, segments, sentiment, themes
from rentlens.ml.training import ModelStore
from rentlens.plans.scope import Scope
from rentlens.sinks.tables import Table
from rentlens.sources.tables import FolderSources
from rentlens.workspace import resolve_output_folder


def sentence_sentiment_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a five-class sentence sentiment model and evaluate it on held-out sentences."""
    labelled_sentences = FolderSources(spark, data_dir)["labelled_sentence"]
    return sentiment.train_and_evaluate(labelled_sentences, _store(spark, output))


def rating_from_text(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a model on review text to impute missing or invalid star ratings."""
    return ratings.impute_ratings(
        FolderSources(spark, data_dir)["review"], _store(spark, output)
    )


def reviewer_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust property ratings for reviewer bias and low review counts."""
    return ratings.compute_adjusted_ratings(FolderSources(spark, data_dir)["review"])


def rent_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a model on ZIP and amenities to estimate rents for listings without a price."""
    tables = FolderSources(spark, data_dir)
    store = _store(spark, output)
    return rents.estimate_rents(
        tables["rental_property"], tables["property_amenity_map"], store
    )


def value_for_money(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Model price as a function of the scores to identify underpriced properties."""
    weights_table = Table(spark, resolve_output_folder(spark, output))
    return rents.estimate_fair_prices(
        FolderSources(spark, data_dir)["topic_log"], weights_table
    )


def property_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster the properties into eight market segments by their amenities."""
    tables = FolderSources(spark, data_dir)
    centroids_table = Table(spark, resolve_output_folder(spark, output))
    scope = Scope.everywhere(tables["rental_property"])
    return segments.segment_properties(
        tables["property_amenity_map"], scope, centroids_table
    )


def review_themes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a topic model to the reviews and return each property's theme distribution."""
    return themes.compute_theme_distributions(
        FolderSources(spark, data_dir)["review"], _store(spark, output)
    )


def _store(spark: SparkSession, output: str | None) -> ModelStore:
    return ModelStore(spark, resolve_output_folder(spark, output))
