"""Rent analytics: cost breakdowns, fee summaries, outliers, and rent as of each review."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, min_by, struct, when

from rentlens.functions.ranges import known_rent
from rentlens.operators.joins import lookup_join
from rentlens.operators.ordered import compute_medians, ordered
from rentlens.plans.expense import known_rents, priced, parse_amount_ranges
from rentlens.plans.scope import Scope
from rentlens.workspace import materialize


def compute_cost_breakdown(expenses: DataFrame, scope: Scope) -> DataFrame:
    """Split each priced property's monthly cost into rent and fees, with its largest fee type."""
    fees_by_type = _aggregate_fees_by_type(expenses)
    fees = fees_by_type.groupBy("property").agg(
        F.sum("fees").alias("fees"),
        F.sum("low").alias("fees_min"),
        F.sum("high").alias("fees_max"),
        min_by("kind", struct(-col("high"), "kind")).alias("top_fee"),
    )
    rents = parse_amount_ranges(priced(scope).listings, "price_range")
    costs = rents.join(fees, "property", "left").fillna(
        0, ["fees", "fees_min", "fees_max"]
    )
    return costs.selectExpr(
        "property",
        "low AS rent_min",
        "high AS rent_max",
        "fees",
        "fees_min",
        "fees_max",
        "try_divide(fees_max, high + fees_max) AS fee_share",
        "top_fee",
    )


def summarize_fees_by_zip(expenses: DataFrame, properties: DataFrame) -> DataFrame:
    """Count the `properties` charging each fee type per ZIP, with their `share` and `median_fee`.

    A property's fee is the sum of the upper bounds of its parseable costs of that type.
    """
    zips = properties.selectExpr("id AS property", "zip").dropna()
    fees = _aggregate_fees_by_type(expenses).join(zips, "property")
    histogram = materialize(fees.groupBy("zip", "kind", "high").count())
    counts = histogram.groupBy("zip", "kind").agg(F.sum("count").alias("properties"))
    fee_stats = counts.join(
        compute_medians(histogram, ["zip", "kind"], "high", "count"), ["zip", "kind"]
    )
    listing_counts = materialize(zips.groupBy("zip").count())
    return lookup_join(fee_stats, listing_counts, "zip").selectExpr(
        "zip",
        "kind AS fee_type",
        "properties",
        "properties / count AS share",
        "median AS median_fee",
    )


def find_rent_outliers(properties: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Find rents more than `threshold` median absolute deviations (MAD) from their ZIP's median."""
    rents = materialize(known_rents(properties)).dropna()
    abs_deviation = F.abs(col("rent") - col("median_rent"))
    with_median = _with_zip_median(rents, col("rent"), "median_rent")
    with_mad = _with_zip_median(with_median, abs_deviation, "deviation")
    outliers = with_mad.where("deviation > 0").where(
        abs_deviation > threshold * col("deviation")
    )
    side = "if(rent > median_rent, 'high', 'low') AS side"
    return outliers.selectExpr(
        "property", "zip", "rent", "median_rent", "deviation", side
    )


def join_rents_as_of_review(reviews: DataFrame, crawl: DataFrame) -> DataFrame:
    """Join each review to its property's latest crawl visit and rent as of the posting time.

    This as-of join unions visits and reviews into one timeline and forward-fills the visits, so
    each review matches at most one visit.
    """
    rent = when(~col("removed"), known_rent(col("price_range"))).alias("rent")
    visits = crawl.select("property", "seen_at", "crawl_id", rent).distinct()
    timeline = visits.selectExpr(
        "property", "seen_at AS at", "false AS is_review", "crawl_id AS id", "rent"
    ).unionByName(
        reviews.selectExpr(
            "property", "posted_at AS at", "true AS is_review", "id", "rating"
        ),
        allowMissingColumns=True,
    )
    # Nulls sort first, so a review with a null timestamp precedes every visit.
    sorted_timeline = ordered(timeline, ["property"], ["at", "is_review", "id"])
    visit = when(~col("is_review"), struct("id", "rent"))
    reviews_with_visit = sorted_timeline.with_previous(visit, "visit").rows.where(
        "is_review"
    )
    return reviews_with_visit.selectExpr(
        "id AS review_id",
        "property",
        "rating",
        "visit.id AS crawl_id",
        "visit.rent AS rent",
    )


def _aggregate_fees_by_type(expenses: DataFrame) -> DataFrame:
    fee_type = expr("coalesce(nullif(lower(trim(fee_type)), ''), 'other') AS kind")
    return (
        parse_amount_ranges(expenses, "cost")
        .groupBy("property", fee_type)
        .agg(
            count("*").alias("fees"),
            F.sum("low").alias("low"),
            F.sum("high").alias("high"),
        )
    )


def _with_zip_median(rents: DataFrame, value: Column, output_col: str) -> DataFrame:
    histogram = rents.groupBy("zip", value.alias("value")).count()
    zip_medians = compute_medians(histogram, ["zip"], "value", "count").toDF(
        "zip", output_col
    )
    return lookup_join(rents, materialize(zip_medians), "zip")
