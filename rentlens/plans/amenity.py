"""Amenity score: TF-IDF weighting that favors amenities that are rare in a listing's market."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, isnotnull, isnull, lit, ln

from rentlens.operators.joins import lookup_join
from rentlens.plans.rejects import build_rejects
from rentlens.plans.scope import Scope
from rentlens.workspace import materialize


def amenity_counts(mentions: DataFrame, scope: Scope) -> DataFrame:
    """Count mentions (`tf`) per in-scope property and amenity."""
    valid_mentions = mentions.where(isnotnull("amenity"))
    return scope.grouped(valid_mentions, "amenity", count("*").alias("tf"))


def get_distinct_amenities(mentions: DataFrame, scope: Scope) -> DataFrame:
    """Return the distinct in-scope (`property`, `amenity`) pairs."""
    return amenity_counts(mentions, scope).select("property", "amenity")


def idf(total_mentions: Column, property_count: Column) -> Column:
    """Compute the inverse document frequency of an amenity found in `property_count` properties.

    The numerator counts mentions rather than properties, and the ratio is floored before taking
    the logarithm. Both are part of the published score definition.
    """
    return ln(call_function("div", total_mentions, property_count))


def compute_amenity_idf(counts: DataFrame, scope: Scope) -> DataFrame:
    """Compute the `mentions` and `properties` counts and the `idf` per market and amenity."""
    frequencies = counts.groupBy(*scope.market, "amenity").agg(
        F.sum("tf").alias("mentions"), count("*").alias("properties")
    )
    with_totals = scope.with_market_figures(frequencies, all_mentions=F.sum("mentions"))
    weight = idf(col("all_mentions"), col("properties"))
    return with_totals.withColumn("idf", weight).drop("all_mentions")


def compute_amenity_weights(counts: DataFrame, scope: Scope) -> DataFrame:
    """Add each amenity's `idf` and TF-IDF `weight` to the output of `amenity_counts`."""
    counts = materialize(counts)
    keys = [*scope.market, "amenity"]
    with_idf = lookup_join(
        counts, compute_amenity_idf(counts, scope).select(*keys, "idf"), keys
    )
    return with_idf.selectExpr("property", "amenity", "tf", "idf", "tf * idf AS weight")


def compute_amenity_scores(counts: DataFrame, scope: Scope) -> DataFrame:
    """Sum `mentions` and TF-IDF weights (`amenity_score`) per property in `amenity_counts`."""
    return (
        compute_amenity_weights(counts, scope)
        .groupBy("property")
        .agg(F.sum("tf").alias("mentions"), F.sum("weight").alias("amenity_score"))
    )


def get_amenity_rejects(mentions: DataFrame, scope: Scope) -> DataFrame:
    """Return reject records for in-scope mentions with a null amenity."""
    invalid_mentions = scope.keep_rows(mentions.where(isnull("amenity")))
    return build_rejects(
        invalid_mentions, "property_amenity_map", "amenity", lit("missing")
    )
