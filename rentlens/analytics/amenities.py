"""Amenity analytics: TF-IDF weights, frequent itemsets, rent premiums and similar properties."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct, isnotnull, struct

from rentlens.operators.cooccurrence import find_frequent_pairs
from rentlens.operators.itemsets import find_frequent_itemsets
from rentlens.operators.similarity import find_similar_sets
from rentlens.operators.top import top_per_group
from rentlens.plans.amenity import (
    get_distinct_amenities,
    amenity_counts,
    compute_amenity_idf,
    compute_amenity_weights,
)
from rentlens.plans.expense import known_rents
from rentlens.plans.scope import Scope
from rentlens.workspace import materialize


def get_amenity_weights(
    mentions: DataFrame, catalog: DataFrame, scope: Scope
) -> DataFrame:
    """Return each amenity's catalog name, mention and property counts, and IDF weight."""
    idf = compute_amenity_idf(amenity_counts(mentions, scope), scope)
    with_names = idf.join(
        catalog.selectExpr("id AS amenity", "name"), "amenity", "left"
    )
    return with_names.select("amenity", "name", "mentions", "properties", "idf")


def get_top_amenities(mentions: DataFrame, scope: Scope, limit: int = 3) -> DataFrame:
    """Return each property's highest-weighted amenities and their `share` of its score."""
    weights = compute_amenity_weights(amenity_counts(mentions, scope), scope)
    top_n = top_per_group(
        weights, ["property"], [F.round("weight", 9).desc(), "amenity"], limit
    )
    scores = weights.groupBy("property").agg(F.sum("weight").alias("score"))
    return top_n.join(scores, "property").selectExpr(
        "property",
        "position",
        "amenity",
        "tf",
        "weight",
        "try_divide(weight, score) AS share",
    )


def compute_amenity_cooccurrence(
    mentions: DataFrame, scope: Scope, min_properties: int = 5
) -> DataFrame:
    """Compute `jaccard` and `lift` for amenity pairs in at least `min_properties` properties."""
    amenities = materialize(get_distinct_amenities(mentions, scope))
    pairs = find_frequent_pairs(amenities, "property", "amenity", min_properties)
    return pairs.withColumn(
        "everyone", amenities.agg(count_distinct("property")).scalar()
    ).selectExpr(
        "a AS amenity_a",
        "b AS amenity_b",
        "together",
        "together / (groups_a + groups_b - together) AS jaccard",
        "double(together) * everyone / (double(groups_a) * groups_b) AS lift",
    )


def find_frequent_amenity_sets(
    mentions: DataFrame,
    scope: Scope,
    min_properties: int = 20,
    min_support: Fraction = Fraction(1, 50),
    max_size: int = 5,
) -> DataFrame:
    """Find itemsets of two or more amenities that meet `min_properties` and `min_support`."""
    amenities = materialize(get_distinct_amenities(mentions, scope))
    num_properties = amenities.select("property").distinct().count()
    min_count = max(min_properties, math.ceil(num_properties * min_support))
    return find_frequent_itemsets(
        amenities, "property", "amenity", min_count, max_size
    ).selectExpr(
        "array_join(CAST(items AS array<string>), ',') AS bundle",
        "size(items) AS size",
        "baskets AS properties",
        f"baskets / {num_properties} AS support",
    )


def find_similar_properties(
    mentions: DataFrame,
    scope: Scope,
    min_amenities: int = 8,
    threshold: Fraction = Fraction(4, 5),
) -> DataFrame:
    """Find property pairs with similar amenity sets, each of at least `min_amenities` items."""
    amenities = materialize(get_distinct_amenities(mentions, scope).toDF("id", "item"))
    pairs = find_similar_sets(amenities, threshold, min_amenities)
    return pairs.withColumnsRenamed({"a": "property_a", "b": "property_b"})


def compute_rent_premiums(mentions: DataFrame, properties: DataFrame) -> DataFrame:
    """Compute mean rents with and without each amenity, relative to the ZIP's mean rent."""
    rents = known_rents(properties).dropna()
    relative_rents = (
        Scope(rents, ("zip",))
        .with_market_figures(rents, level=avg("rent"))
        .selectExpr("property", "rent / level AS relative")
    )
    amenities = (
        mentions.where(isnotnull("amenity")).distinct().join(relative_rents, "property")
    )
    agg_exprs = count("*").alias("properties"), F.sum("relative").alias("rents")
    totals = relative_rents.agg(struct(*agg_exprs)).scalar()
    return (
        amenities.groupBy("amenity")
        .agg(*agg_exprs)
        .withColumn("overall", totals)
        .selectExpr(
            "amenity",
            "properties",
            "rents / properties AS rent_with",
            "try_divide(overall.rents - rents, overall.properties - properties) AS rent_without",
        )
    )
