"""Sketch-based approximations of aggregates that would otherwise shuffle every value.

Distinct counts use theta sketches. These retain the smallest hashes seen, so they are exact for
small groups, mergeable, and unaffected by input order or duplicates.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    inline,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from rentlens.functions.text import ascii_words
from rentlens.functions.utc import utc_date
from rentlens.operators.joins import lookup_join
from rentlens.operators.partitions import get_shuffle_partitions
from rentlens.plans.amenity import idf
from rentlens.plans.review import LOW_RATINGS, review_sentences
from rentlens.plans.scope import Scope
from rentlens.plans.topic_log import get_current_values, unpivot_values
from rentlens.plans.topics import SCORE_TOPICS
from rentlens.sinks.tables import KeyedTable
from rentlens.workspace import materialize

# 2^13 hashes: at most 64 KiB per stored sketch, and a standard error of 1.1%.
SKETCH_BITS = 13
PERCENTS = (10, 25, 50, 75, 90, 99)


class AmenitySummaries:
    """An exact mention count and a distinct-property sketch for each amenity."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, ["amenity"], _merged("mentions"))

    def add(self, mentions: DataFrame, scope: Scope, load_id: str) -> None:
        """Merge in one load's in-scope mentions without deduplicating amenity-property pairs."""
        valid_mentions = mentions.dropna()
        property_ids = valid_mentions.select("property").distinct()
        out_of_scope_ids = materialize(
            property_ids.join(scope.listings, "property", "left_anti")
        )
        scoped_mentions = lookup_join(
            valid_mentions, out_of_scope_ids, "property", "left_anti"
        )
        sketch = theta_sketch_agg("property", SKETCH_BITS).alias("sketch")
        summaries = scoped_mentions.groupBy("amenity").agg(
            count("*").alias("mentions"), sketch
        )
        self._table.upsert(summaries, load_id)

    def scores(self, mentions: DataFrame, scope: Scope) -> DataFrame:
        """Compute in-scope amenity scores using IDF weights estimated across all loads."""
        summaries = self._table.read()
        doc_freq = least(theta_sketch_estimate("sketch"), "mentions")
        weight = idf(summaries.agg(F.sum("mentions")).scalar(), doc_freq)
        idf_weights = materialize(summaries.select("amenity", weight.alias("idf")))
        by_property = lookup_join(mentions, idf_weights, "amenity").groupBy("property")
        agg_exprs = count("*").alias("mentions"), F.sum("idf").alias("amenity_score")
        return scope.keep(by_property.agg(*agg_exprs))


class AuthorSummaries:
    """An exact review count and a distinct-reviewer sketch for each ZIP and year."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, ["zip", "year"], _merged("reviews"))

    def add(self, reviews: DataFrame, properties: DataFrame, load_id: str) -> None:
        """Merge in one load of reviews."""
        year = F.year(utc_date(col("posted_at"))).alias("year")
        valid_reviews = reviews.select("id", "property", "reviewer", year).dropna()
        zips = properties.selectExpr("id AS property", "zip").dropna()
        sketch = theta_sketch_agg("reviewer", SKETCH_BITS).alias("sketch")
        by_zip_year = lookup_join(valid_reviews, zips, "property").groupBy(
            "zip", "year"
        )
        self._table.upsert(
            by_zip_year.agg(count("*").alias("reviews"), sketch), load_id
        )

    def estimate(self, *group_cols: str) -> DataFrame:
        """Return review counts and estimated distinct reviewers by any of `zip` and `year`."""
        merged = self._table.read().groupBy(*group_cols).agg(*_merged("reviews"))
        return merged.select(
            *group_cols, "reviews", theta_sketch_estimate("sketch").alias("reviewers")
        )

    def per_zip_and_period(self) -> DataFrame:
        """Return yearly estimates per ZIP, plus an all-time rollup with `period` set to ``all``."""
        yearly = self.estimate("zip", "year").withColumn(
            "period", col("year").cast("string")
        )
        overall = self.estimate("zip").withColumn("period", lit("all"))
        periods = yearly.drop("year").unionByName(overall)
        return periods.select("zip", "period", "reviews", "reviewers")


def compute_approx_percentiles(
    log: DataFrame, percentiles: Sequence[int] = PERCENTS
) -> DataFrame:
    """Estimate price and score percentiles per ZIP, with a relative rank error of at most 0.1%."""
    topics = ("minprice", *SCORE_TOPICS)
    values = unpivot_values(get_current_values(log, "zip", *topics), topics, "value")
    estimates = percentile_approx("value", [p / 100 for p in percentiles], 1000)
    group_stats = (
        values.where("zip IS NOT NULL AND (topic != 'minprice' OR value > 0)")
        .groupBy("zip", "topic")
        .agg(count("*").alias("properties"), estimates.alias("estimates"))
    )
    percentile_entries = explode(map_from_arrays(lit(list(percentiles)), "estimates"))
    exploded = group_stats.select("*", percentile_entries.alias("percent", "estimate"))
    return exploded.select("zip", "topic", "percent", "properties", "estimate")


def find_complaint_phrases(reviews: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Find trigrams with a relative frequency of at least `min_support` in low-rated reviews.

    Each partition group gets a fixed-size frequent-items sketch whose count error is less than
    `min_support / 4` of that group's total. Filtering the summed counts at `0.75 * min_support`
    therefore gives no false negatives, and no false positives below `min_support / 2`.
    """
    sentences = review_sentences(reviews.where(col("rating").isin(*LOW_RATINGS)))
    phrases = (
        sentences.select(ascii_words(col("sentence")).alias("words"))
        .selectExpr("words", "posexplode_outer(words) AS (index, word)")
        .where("index >= 2")
        .selectExpr(
            "concat_ws(' ', words[index - 2], words[index - 1], word) AS phrase"
        )
    )
    sketch_size = math.ceil(16 / min_support)
    partition_group = spark_partition_id() % get_shuffle_partitions(
        reviews.sparkSession
    )
    top_k = expr(f"approx_top_k(phrase, {sketch_size}, {sketch_size}) AS top")
    sketches = materialize(
        phrases.groupBy(partition_group.alias("part")).agg(
            top_k, count("*").alias("total")
        )
    )
    partial_counts = sketches.select(inline("top").alias("phrase", "occurrences"))
    phrase_counts = partial_counts.groupBy("phrase").agg(
        F.sum("occurrences").alias("occurrences")
    )
    return phrase_counts.where(
        col("occurrences") >= 0.75 * min_support * sketches.agg(F.sum("total")).scalar()
    )


def _merged(count_col: str) -> list[Column]:
    return [
        F.sum(count_col).alias(count_col),
        theta_union_agg("sketch", SKETCH_BITS).alias("sketch"),
    ]
