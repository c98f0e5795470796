"""Market trends per ZIP, derived from repeated crawls of the same listings."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    desc,
    exp,
    expm1,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
    month,
    product,
    struct,
    unix_micros,
    when,
    year,
)

from rentlens.functions.ranges import known_rent
from rentlens.functions.utc import micros, utc_date
from rentlens.operators.joins import lookup_join
from rentlens.operators.ordered import compute_medians
from rentlens.plans.crawl import VISIT_ORDER
from rentlens.workspace import materialize


def compute_repeat_rent_index(crawl: DataFrame) -> DataFrame:
    """Compute the median rent `change` and a base-100 `rent_index` per ZIP and month.

    Each listing is compared only with itself, so new luxury listings do not inflate the index.
    A change between two visits is spread evenly over the months between them, and `listings`
    counts the changes that cover a month. Outliers are not filtered; the median makes the index
    robust to occasional switches to or from a yearly or teaser price.
    """
    growth = expr("ln(factor) / (until - since) AS growth")
    intervals = (
        _compute_rent_ratios(crawl)
        .dropna()
        .groupBy("zip", "since", "until", growth)
        .count()
    )
    exploded = intervals.withColumn(
        "number", expr("explode(sequence(since + 1, until))")
    )
    month_keys = ["zip", "number"]
    listing_count = F.sum("count").alias("count")
    histogram = materialize(exploded.groupBy(*month_keys, "growth").agg(listing_count))
    counts = histogram.groupBy(*month_keys).agg(listing_count)
    medians = compute_medians(histogram, month_keys, "growth", "count")
    monthly = counts.join(medians, month_keys).toDF(*month_keys, "listings", "growth")
    cumulative_growth = F.sum("growth").over(
        Window.partitionBy("zip").orderBy("number")
    )
    return monthly.select(
        "zip",
        expr("make_date(number div 12, number % 12 + 1, 1) AS month"),
        "listings",
        expm1("growth").alias("change"),
        (100 * exp(cumulative_growth)).alias("rent_index"),
    )


def compute_listing_survival(crawl: DataFrame) -> DataFrame:
    """Estimate the share of listings `still_listed` per ZIP and week (Kaplan-Meier).

    Weeks count from a listing's first observation. Listings never observed as removed are
    right-censored: they stay `at_risk` until their last visit and do not count as delisted.
    Each ZIP has a row for every `week` from 0 to the last in which it had a listing at risk.
    """
    duration = unix_micros(coalesce("gone_at", "last_seen")) - unix_micros(
        "first.seen_at"
    )
    week = call_function("div", duration, lit(micros(timedelta(weeks=1)))).alias("week")
    weekly_counts = (
        _get_first_listing_periods(crawl)
        .groupBy("first.zip", week)
        .agg(count("*").alias("ended"), count("gone_at").alias("delisted"))
    )
    # Aggregation leaves one row per ZIP and week, so the window partitions stay small.
    zip_window = Window.partitionBy("zip")
    week_desc_window = zip_window.orderBy(desc("week"))
    risk_counts = weekly_counts.select(
        "*",
        F.sum("ended").over(week_desc_window).alias("at_risk"),
        lead("week", 1, -1).over(week_desc_window).alias("earlier"),
    )
    all_weeks = risk_counts.selectExpr(
        "*", "explode(sequence(earlier + 1, week)) AS step"
    ).selectExpr(
        "zip", "step AS week", "at_risk", "if(step = week, delisted, 0) AS delisted"
    )
    survival_prob = product(expr("1 - delisted / at_risk")).over(
        zip_window.orderBy("week")
    )
    return all_weeks.withColumn("still_listed", survival_prob)


def _compute_rent_ratios(crawl: DataFrame) -> DataFrame:
    """Compute `factor`, the ratio of a listing's last rents at month indexes `until` and `since`."""
    day = utc_date(col("seen_at"))
    rent = known_rent(col("price_range")).alias("rent")
    monthly = (
        crawl.where("NOT removed")
        .select("property", *VISIT_ORDER, "zip", rent)
        .dropna()
        .groupBy("property", (year(day) * 12 + month(day) - 1).alias("until"))
        .agg(F.max(struct(*VISIT_ORDER, "zip", "rent")).alias("last"))
    )
    # Aggregation leaves one row per listing and month, so the window partitions stay small.
    month_window = Window.partitionBy("property").orderBy("until")
    previous_month = lag("until").over(month_window).alias("since")
    rent_ratio = (col("last.rent") / lag("last.rent").over(month_window)).alias(
        "factor"
    )
    return monthly.select("last.zip", previous_month, "until", rent_ratio)


def _get_first_listing_periods(crawl: DataFrame) -> DataFrame:
    """Return the `first` active visit, `last_seen` and next removal `gone_at` per listing.

    Only listings with a ZIP are included.
    """
    active_visit = when(
        expr("NOT removed AND zip IS NOT NULL"), struct(*VISIT_ORDER, "zip")
    )
    agg_exprs = F.min(active_visit).alias("first"), F.max("seen_at").alias("last_seen")
    periods = materialize(
        crawl.groupBy("property").agg(*agg_exprs).where(isnotnull("first"))
    )
    removals = (
        lookup_join(
            crawl.where("removed").select("property", *VISIT_ORDER), periods, "property"
        )
        .where(struct(*VISIT_ORDER) > col("first").dropFields("zip"))
        .groupBy("property")
        .agg(F.min("seen_at").alias("gone_at"))
    )
    return periods.join(removals, "property", "left")
