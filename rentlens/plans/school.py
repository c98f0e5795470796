"""School score: mean size and rating of a listing's schools, relative to the market minimums."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    max_by,
    try_divide,
    when,
)

from rentlens.functions.arithmetic import ieee_divide, weighted_mean
from rentlens.operators.copies import repeated
from rentlens.operators.joins import lookup_join
from rentlens.plans.scope import Scope
from rentlens.plans.topics import to_records


def school_links(links: DataFrame, schools: DataFrame, scope: Scope) -> DataFrame:
    """Return the `links` count, school size and rating per in-scope property and known school."""
    link_counts = scope.grouped(links, "school", count("*").alias("links"))
    school_attributes = schools.selectExpr("id AS school", "no_of_students", "rating")
    return lookup_join(link_counts, school_attributes, "school")


def summarize_schools(property_schools: DataFrame, scope: Scope) -> DataFrame:
    """Aggregate `school_links` into link-weighted means and top-rated school stats per property.

    `tied` is the number of schools with `best_rating`, `best_links` is their total link count,
    and `first_school` is the lowest id among them.
    """
    links = col("links")
    per_rating = property_schools.groupBy(*scope.market, "property", "rating").agg(
        F.sum(links).alias("links"),
        count("*").alias("schools"),
        F.min("school").alias("school"),
        F.sum(links * col("no_of_students").cast("double")).alias("students"),
        F.sum(when(isnotnull("no_of_students"), links)).alias("sized_links"),
    )
    return per_rating.groupBy(*scope.market, "property").agg(
        try_divide(F.sum("students"), F.sum("sized_links")).alias("avg_students"),
        weighted_mean(col("rating"), links).alias("avg_rating"),
        F.max("rating").alias("best_rating"),
        coalesce(max_by(links, "rating"), lit(0)).alias("best_links"),
        max_by("schools", "rating").alias("tied"),
        max_by("school", "rating").alias("first_school"),
    )


def compute_school_scores(property_schools: DataFrame, scope: Scope) -> DataFrame:
    """Return the `summarize_schools` output with each market's minimum means and `school_score`."""
    summary = scope.with_market_figures(
        summarize_schools(property_schools, scope),
        smallest_avg_students=F.min("avg_students"),
        smallest_avg_rating=F.min("avg_rating"),
    )
    size_ratio = ieee_divide(col("avg_students"), col("smallest_avg_students"))
    rating_ratio = ieee_divide(col("avg_rating"), col("smallest_avg_rating"))
    return summary.withColumn("school_score", size_ratio + rating_ratio)


def get_best_schools(
    property_schools: DataFrame, summary: DataFrame, schools: DataFrame
) -> DataFrame:
    """Return each property's top-rated schools, including ties. `summary` must be materialized.

    Joins on the highest rating instead of using a window, which would send all of a property's
    links to a single task.
    """
    best_ratings = summary.selectExpr(
        "property", "best_rating AS rating", "tied", "first_school"
    )
    best_schools = lookup_join(property_schools, best_ratings, ["property", "rating"])
    with_names = lookup_join(
        best_schools,
        schools.selectExpr("id AS school", "name AS school_name"),
        "school",
    )
    flagged = with_names.withColumn("is_first", col("school") == col("first_school"))
    return flagged.select(
        "property", "school", "school_name", "rating", "links", "tied", "is_first"
    )


def build_best_school_records(best_schools: DataFrame) -> DataFrame:
    """Build a `schoolname` and a `schoolrating` record for each link from `get_best_schools`."""
    topic_values = {"schoolname": col("school_name"), "schoolrating": col("rating")}
    return to_records(
        repeated(best_schools, ["property", "school"], "links"), topic_values
    )
