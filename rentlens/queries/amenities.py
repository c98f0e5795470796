"""Amenity queries across all ZIPs."""

from pyspark.sql import DataFrame, SparkSession

from rentlens.analytics import amenities
from rentlens.analytics.sketches import AmenitySummaries
from rentlens.plans.scope import Scope
from rentlens.sources.tables import FolderSources
from rentlens.workspace import resolve_output_folder


def amenity_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every amenity with its name, document frequency and IDF weight."""
    mentions, scope = _load_all_mentions(spark, data_dir)
    catalog = FolderSources(spark, data_dir)["amenity_catalog"]
    return amenities.get_amenity_weights(mentions, catalog, scope)


def distinctive_amenities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the three amenities that contribute most to each property's amenity score."""
    return amenities.get_top_amenities(*_load_all_mentions(spark, data_dir))


def amenity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-occurring amenities, which the score effectively double-counts."""
    return amenities.compute_amenity_cooccurrence(*_load_all_mentions(spark, data_dir))


def amenity_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of two to five amenities."""
    return amenities.find_frequent_amenity_sets(*_load_all_mentions(spark, data_dir))


def amenity_rent_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rents with and without each amenity, relative to the rent level of the ZIP."""
    tables = FolderSources(spark, data_dir)
    return amenities.compute_rent_premiums(
        tables["property_amenity_map"], tables["rental_property"]
    )


def approx_similar_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of properties with near-identical amenities, to recommend as alternatives."""
    return amenities.find_similar_properties(*_load_all_mentions(spark, data_dir))


def approx_amenity_score(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate amenity scores from stored frequency sketches that support incremental loads."""
    mentions, scope = _load_all_mentions(spark, data_dir)
    sketches = AmenitySummaries(spark, resolve_output_folder(spark, output))
    sketches.add(mentions, scope, "backfill")
    return sketches.scores(mentions, scope)


def _load_all_mentions(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Scope]:
    tables = FolderSources(spark, data_dir)
    return tables["property_amenity_map"], Scope.everywhere(tables["rental_property"])
