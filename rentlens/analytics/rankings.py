"""Variants of the weighted ranking: deduplication by building and weight sensitivity analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, min_by, posexplode, struct

from rentlens.operators.ordered import ordered
from rentlens.plans.ranking import (
    EQUAL_WEIGHTS,
    SCORES,
    descending_score_key,
    weighted_score,
)

_EQUAL_WEIGHTS = "even"


def rank_buildings(normalized_scores: DataFrame, groups: DataFrame) -> DataFrame:
    """Rank buildings by their best listing, so a building with duplicate listings appears once.

    `normalized_scores` comes from `normalize_scores`, and `groups` from `group_duplicate_listings`.
    """
    scored = normalized_scores.withColumn("total", weighted_score(EQUAL_WEIGHTS)).join(
        groups, "property"
    )
    output_cols = ("property", "name", "zip", "total")
    sort_struct = struct(
        descending_score_key(col("total")).alias("_behind"), *output_cols
    )
    buildings = (
        scored.groupBy("group_id")
        .agg(F.min(sort_struct).alias("best"), count("*").alias("listings"))
        .select("best.*", "listings")
    )
    ranked = (
        ordered(buildings, [], ["_behind", "property"]).with_position("position").rows
    )
    return ranked.select("position", *output_cols, "listings")


def compute_rank_sensitivity(
    normalized_scores: DataFrame, primary_weight: float = 0.55
) -> DataFrame:
    """Measure how sensitive each property's `position` is to the choice of weights.

    The output of `normalize_scores` is ranked with equal weights, then once per score with
    `primary_weight` on that score and the remainder split evenly among the others. `best_with`
    names the weighting scheme that gives the `best_position`; ties go to equal weights.
    """
    base_weights = dict.fromkeys(SCORES, (1 - primary_weight) / (len(SCORES) - 1))
    schemes = {_EQUAL_WEIGHTS: EQUAL_WEIGHTS} | {
        score: base_weights | {score: primary_weight} for score in SCORES
    }
    sort_keys = array(
        *(descending_score_key(weighted_score(weights)) for weights in schemes.values())
    )
    exploded = normalized_scores.select(
        "property", posexplode(sort_keys).alias("weighting", "behind")
    )
    ranked = (
        ordered(exploded, ["weighting"], ["behind", "property"])
        .with_position("place")
        .rows
    )
    best_scheme_index = min_by("weighting", struct("place", "weighting"))
    return ranked.groupBy("property").agg(
        min_by("place", "weighting").alias("position"),
        F.min("place").alias("best_position"),
        F.max("place").alias("worst_position"),
        lit(list(schemes))[best_scheme_index].alias("best_with"),
    )
