"""School analytics: catchment summaries and zones of connected schools."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, isnotnull, min_by, when

from rentlens.operators.components import connected_components
from rentlens.operators.joins import lookup_join
from rentlens.operators.ordered import compute_medians
from rentlens.plans.expense import known_rents
from rentlens.plans.school import school_links
from rentlens.plans.scope import Scope
from rentlens.workspace import materialize


def summarize_catchments(
    links: DataFrame, schools: DataFrame, properties: DataFrame
) -> DataFrame:
    """Return the property count, median rent and cheapest property for each school."""
    school_rents = lookup_join(
        links.distinct(), known_rents(properties).drop("zip"), "property"
    )
    rent_counts = materialize(
        school_rents.groupBy("school", "rent").agg(
            count("*").alias("count"), F.min("property").alias("property")
        )
    )
    has_rent = isnotnull("rent")
    school_stats = rent_counts.groupBy("school").agg(
        F.sum("count").alias("properties"),
        F.sum(when(has_rent, col("count"))).alias("priced"),
        min_by("property", "rent").alias("cheapest"),
    )
    median_rents = compute_medians(
        rent_counts.where(has_rent), ["school"], "rent", "count"
    )
    return (
        schools.selectExpr("id AS school", "rating")
        .join(school_stats, "school", "left")
        .join(median_rents.toDF("school", "median_rent"), "school", "left")
        .fillna(0, ["properties", "priced"])
        .select("school", "rating", "properties", "priced", "median_rent", "cheapest")
    )


def find_school_zones(links: DataFrame, schools: DataFrame, scope: Scope) -> DataFrame:
    """Assign each linked property to a zone: a connected component of properties and schools.

    Only schools are vertices of the graph. Each property adds edges between its schools, then
    inherits the zone of any one of them.
    """
    scoped_links = materialize(
        school_links(links, schools, scope).select("property", "school", "rating")
    )
    anchor_schools = materialize(
        scoped_links.groupBy("property").agg(F.min("school").alias("home"))
    )
    edges = lookup_join(scoped_links, anchor_schools, "property").selectExpr(
        "school AS a", "home AS b"
    )
    school_zones = connected_components(edges).toDF("school", "zone")

    def with_zone(df: DataFrame) -> DataFrame:
        joined = lookup_join(df, school_zones, "school", "left")
        return joined.withColumn("zone", coalesce("zone", "school"))

    property_schools = anchor_schools.toDF("property", "school")
    ratings = scoped_links.select("school", "rating").distinct()
    by_zone = with_zone(
        ratings.join(property_schools.groupBy("school").count(), "school", "left")
    ).groupBy("zone")
    zone_stats = by_zone.agg(
        F.sum("count").alias("zone_properties"),
        count("*").alias("zone_schools"),
        avg("rating").alias("zone_rating"),
    )
    property_zones = lookup_join(
        with_zone(property_schools), materialize(zone_stats), "zone"
    )
    return property_zones.select("property", *zone_stats.columns)
