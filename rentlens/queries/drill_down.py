"""Intermediate results behind each published value, for tracing a score back to its inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline

from rentlens.functions.ranges import range_defect, strict_range
from rentlens.operators.joins import lookup_join
from rentlens.plans import amenity, details, expense, review, school
from rentlens.plans.ranking import build_all_score_records, compute_all_scores
from rentlens.plans.scope import Scope
from rentlens.plans.sentiment import lexicon_scorer
from rentlens.queries import HOME_ZIPS
from rentlens.sources.tables import FolderSources
from rentlens.workspace import materialize

Zips = Sequence[int]


def listings_in_scope(
    spark: SparkSession, data_dir: str, zips: Zips = HOME_ZIPS
) -> DataFrame:
    """Return the listings covered by the publishing jobs."""
    return _load_inputs(spark, data_dir, zips)[1].listings


def mentions_in_scope(
    spark: SparkSession, data_dir: str, zips: Zips = HOME_ZIPS
) -> DataFrame:
    """List the amenity mentions of in-scope listings."""
    tables, scope = _load_inputs(spark, data_dir, zips)
    return scope.keep_rows(tables["property_amenity_map"])


def mention_total(
    spark: SparkSession, data_dir: str, zips: Zips = HOME_ZIPS
) -> DataFrame:
    """Count the in-scope mentions. This total is the numerator of every amenity weight."""
    return mention_counts(spark, data_dir, zips).selectExpr(
        "coalesce(sum(tf), 0) AS mentions"
    )


def mention_counts(
    spark: SparkSession, data_dir: str, zips: Zips = HOME_ZIPS
) -> DataFrame:
    """Count mentions per property and amenity."""
    tables, scope = _load_inputs(spark, data_dir, zips)
    return amenity.amenity_counts(tables["property_amenity_map"], scope)


def amenities_held(
    spark: SparkSession, data_dir: str, zips: Zips = HOME_ZIPS
) -> DataFrame:
    """List each property's distinct amenities."""
    tables, scope = _load_inputs(spark, data_dir, zips)
    return amenity.get_distinct_amenities(tables["property_amenity_map"], scope)


def amenity_weights(
    spark: SparkSession, data_dir: str, zips: Zips = HOME_ZIPS
) -> DataFrame:
    """Compute each amenity's contribution to each property's score."""
    tables, scope = _load_inputs(spark, data_dir, zips)
    counts = amenity.amenity_counts(tables["property_amenity_map"], scope)
    return amenity.compute_amenity_weights(counts, scope)


def rents_in_scope(
    spark: SparkSession, data_dir: str, zips: Zips = HOME_ZIPS
) -> DataFrame:
    """List the raw price strings of in-scope listings that have a price."""
    scope = expense.priced(_load_inputs(spark, data_dir, zips)[1])
    return scope.listings.select("property", "price_range")


def parsed_rents(
    spark: SparkSession, data_dir: str, zips: Zips = HOME_ZIPS
) -> DataFrame:
    """Return the strict parser's bounds or rejection reason for each price string."""
    price_range = col("price_range")
    bounds = inline(array(strict_range(price_range)))
    parse_error = range_defect(price_range).alias("defect")
    return rents_in_scope(spark, data_dir, zips).select("*", bounds, parse_error)


def fees_in_scope(
    spark: SparkSession, data_dir: str, zips: Zips = HOME_ZIPS
) -> DataFrame:
    """List the fees of in-scope listings that have a price."""
    tables, scope = _load_inputs(spark, data_dir, zips)
    return expense.priced(scope).keep_rows(tables["expenses"])


def cost_items(spark: SparkSession, data_dir: str, zips: Zips = HOME_ZIPS) -> DataFrame:
    """List the rent and the fees that make up each property's totals."""
    tables, scope = _load_inputs(spark, data_dir, zips)
    valid_rent_scope = expense.priced(scope).where(
        strict_range(col("price_range")).isNotNull()
    )
    return valid_rent_scope.keep_rows(
        expense.build_cost_rows(tables["expenses"], scope)
    )


def expense_totals(
    spark: SparkSession, data_dir: str, zips: Zips = HOME_ZIPS
) -> DataFrame:
    """Sum rent and fees per property, sorted by ascending property id."""
    tables, scope = _load_inputs(spark, data_dir, zips)
    return expense.expense_totals(tables["expenses"], scope).orderBy("property")


def expense_maxima(
    spark: SparkSession, data_dir: str, zips: Zips = HOME_ZIPS
) -> DataFrame:
    """Return the maximum totals used to normalize expense scores."""
    return expense_totals(spark, data_dir, zips).selectExpr(
        "max(min_total) AS largest_min_total", "max(max_total) AS largest_max_total"
    )


def cheapness_ratios(
    spark: SparkSession, data_dir: str, zips: Zips = HOME_ZIPS
) -> DataFrame:
    """Return the two ratios that make up each expense score; a zero total gives infinity."""
    tables, scope = _load_inputs(spark, data_dir, zips)
    totals = expense.expense_totals(tables["expenses"], scope)
    return expense.with_cost_ratios(totals, scope).select(
        "property", "min_ratio", "max_ratio"
    )


def reviews_in_scope(
    spark: SparkSession, data_dir: str, zips: Zips = HOME_ZIPS
) -> DataFrame:
    """List the reviews of in-scope listings."""
    tables, scope = _load_inputs(spark, data_dir, zips)
    return scope.keep_rows(
        tables["review"].select("property", "id", "content", "rating")
    )


def review_sentences(
    spark: SparkSession, data_dir: str, zips: Zips = HOME_ZIPS
) -> DataFrame:
    """Split in-scope reviews into sentences, each with the rating of its review."""
    tables, scope = _load_inputs(spark, data_dir, zips)
    return review.review_sentences(tables["review"], scope)


def review_averages(
    spark: SparkSession, data_dir: str, zips: Zips = HOME_ZIPS
) -> DataFrame:
    """Return the mean sentiment and mean rating that make up each review score."""
    tables, scope = _load_inputs(spark, data_dir, zips)
    scores = review.score_reviews(
        tables["review"], scope, lexicon_scorer(tables["sentiment_word"])
    )
    return scores.select("property", "avg_sentiment", "avg_rating")


def school_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all schools, with columns renamed to match the school reports."""
    schools = FolderSources(spark, data_dir)["school"]
    return schools.toDF("school", "school_name", "no_of_students", "rating")


def property_schools(
    spark: SparkSession, data_dir: str, zips: Zips = HOME_ZIPS
) -> DataFrame:
    """List the schools of each in-scope listing, with their link counts."""
    tables, scope = _load_inputs(spark, data_dir, zips)
    return school.school_links(tables["property_school"], tables["school"], scope)


def school_averages(
    spark: SparkSession, data_dir: str, zips: Zips = HOME_ZIPS
) -> DataFrame:
    """Compute the mean size and rating of each property's schools."""
    tables, scope = _load_inputs(spark, data_dir, zips)
    links = school.school_links(tables["property_school"], tables["school"], scope)
    return school.summarize_schools(links, scope).select(
        "property", "avg_students", "avg_rating"
    )


def school_minima(
    spark: SparkSession, data_dir: str, zips: Zips = HOME_ZIPS
) -> DataFrame:
    """Return the minimum means used to normalize school scores."""
    return school_averages(spark, data_dir, zips).selectExpr(
        "min(avg_students) AS smallest_avg_students",
        "min(avg_rating) AS smallest_avg_rating",
    )


def schools_against_best(
    spark: SparkSession, data_dir: str, zips: Zips = HOME_ZIPS
) -> DataFrame:
    """List each property's schools alongside the highest rating among them."""
    links, summary = _load_school_links_and_summary(
        *_load_inputs(spark, data_dir, zips)
    )
    ratings = links.select("property", "school", "rating")
    return lookup_join(ratings, summary.select("property", "best_rating"), "property")


def property_prices(
    spark: SparkSession, data_dir: str, zips: Zips = HOME_ZIPS
) -> DataFrame:
    """Return the price bounds published for each listing."""
    listings = details.with_prices(listings_in_scope(spark, data_dir, zips))
    return listings.select("property", "minprice", "maxprice")


def property_topic_records(
    spark: SparkSession, data_dir: str, zips: Zips = HOME_ZIPS
) -> DataFrame:
    """Preview the records for the five detail topics without publishing them."""
    return details.detail_records(listings_in_scope(spark, data_dir, zips))


def school_topic_records(
    spark: SparkSession, data_dir: str, zips: Zips = HOME_ZIPS
) -> DataFrame:
    """Preview the records for the two best-school topics without publishing them."""
    tables, scope = _load_inputs(spark, data_dir, zips)
    best_schools = school.get_best_schools(
        *_load_school_links_and_summary(tables, scope), tables["school"]
    )
    return school.build_best_school_records(best_schools)


def score_topic_records(
    spark: SparkSession, data_dir: str, zips: Zips = HOME_ZIPS
) -> DataFrame:
    """Preview the records for the four score topics without publishing them."""
    return build_all_score_records(
        compute_all_scores(*_load_inputs(spark, data_dir, zips))
    )


def _load_inputs(
    spark: SparkSession, data_dir: str, zips: Zips
) -> tuple[FolderSources, Scope]:
    tables = FolderSources(spark, data_dir)
    return tables, Scope.of_zips(tables["rental_property"], zips)


def _load_school_links_and_summary(
    tables: FolderSources, scope: Scope
) -> tuple[DataFrame, DataFrame]:
    links = materialize(
        school.school_links(tables["property_school"], tables["school"], scope)
    )
    return links, materialize(school.summarize_schools(links, scope))
