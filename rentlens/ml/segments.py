"""Market segments: clusters of properties with similar amenities."""

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, sqrt

from rentlens.ml.training import collect_amenity_terms, build_vectorizer_stages
from rentlens.operators.joins import lookup_join
from rentlens.plans.amenity import get_distinct_amenities
from rentlens.plans.scope import Scope
from rentlens.sinks.tables import Table
from rentlens.workspace import materialize

DIMENSIONS = 1 << 14
SEED = 3


def segment_properties(
    mentions: DataFrame, scope: Scope, centroids_table: Table, num_segments: int = 8
) -> DataFrame:
    """Return each property's `segment` and its squared `distance` from the segment centroid.

    Each property is represented as a unit vector over its distinct amenities. K-means runs on
    fixed-width hashed vectors; centroids and distances are then computed exactly from the unhashed
    amenities. The centroids and segment sizes are written to `centroids_table`.
    """
    amenities = materialize(get_distinct_amenities(mentions, scope))
    amenity_counts = amenities.groupBy("property").agg(count("*").alias("size"))
    assignments = materialize(
        _assign_segments(collect_amenity_terms(amenities), num_segments).join(
            amenity_counts, "property"
        )
    )
    vector_entries = lookup_join(amenities, assignments, "property").withColumn(
        "entry", 1 / sqrt("size")
    )
    # Safe to broadcast: one row per segment.
    segment_sizes = broadcast(
        assignments.groupBy("segment").agg(count("*").alias("properties"))
    )
    entry_sums = vector_entries.groupBy("segment", "amenity").agg(
        F.sum("entry").alias("total")
    )
    centroids = centroids_table.replace(
        entry_sums.join(segment_sizes, "segment").selectExpr(
            "segment", "properties", "amenity", "total / properties AS mean"
        )
    )
    squared_norms = broadcast(
        centroids.groupBy("segment").agg(expr("sum(mean * mean) AS norm"))
    )
    dot_products = (
        lookup_join(
            vector_entries, centroids.drop("properties"), ["segment", "amenity"]
        )
        .groupBy("property", "size", "segment")
        .agg(expr("sum(entry * mean) AS product"))
    )
    distance_expr = "greatest(1 - 2 * product + norm, 0) AS distance"
    with_norms = dot_products.join(squared_norms, "segment")
    return with_norms.selectExpr(
        "property", "size AS amenities", "segment", distance_expr
    )


def _assign_segments(terms: DataFrame, num_segments: int) -> DataFrame:
    hashed = PipelineModel(build_vectorizer_stages(DIMENSIONS)).transform(terms)
    vectors = materialize(hashed.select("property", "features"))
    if vectors.isEmpty():
        return vectors.selectExpr("property", "0 AS segment")
    # Initial centroids are sampled by position, so partitioning and order must be deterministic.
    num_partitions = max(
        terms.sparkSession.sparkContext.defaultParallelism, len(vectors.inputFiles())
    )
    sorted_vectors = vectors.repartition(
        num_partitions, "property"
    ).sortWithinPartitions("property")
    model = KMeans(k=num_segments, seed=SEED, tol=1e-3, predictionCol="segment").fit(
        sorted_vectors
    )
    return model.transform(vectors).select("property", "segment")
