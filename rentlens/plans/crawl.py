"""Latest listing state and price history from crawl visits, handling late and duplicate events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when

from rentlens.operators.ordered import ordered

# Order a property's visits by event time, with the crawl ID as a tiebreaker.
VISIT_ORDER = ("seen_at", "crawl_id")
PRICE_OBSERVATION_COLUMNS = ("property", *VISIT_ORDER, "removed", "price_range")


def latest_visit_aggregates() -> list[Column]:
    """Return aggregate expressions that select each column of a property's latest visit."""
    columns = (*VISIT_ORDER, "removed", "name", "address", "zip", "price_range")
    latest = F.max(struct(*columns))
    return [latest[column].alias(column) for column in columns]


def get_latest_visits(crawl: DataFrame) -> DataFrame:
    """Return each property's latest visit, which determines its details and removal status."""
    return crawl.groupBy("property").agg(*latest_visit_aggregates())


def build_price_versions(crawl: DataFrame) -> DataFrame:
    """Build the SCD Type 2 price history of each property.

    Consecutive visits with the same price text, or with the listing removed, form one `version`.
    A version is valid from its first visit until the first visit of the next version.
    """
    listed_price = when(~col("removed"), col("price_range"))
    visits = (
        crawl.withColumn("price_range", listed_price)
        .select(*PRICE_OBSERVATION_COLUMNS)
        .distinct()
    )
    is_version_end = expr(
        "_next IS NOT NULL AND NOT (_next.removed = removed AND _next.price_range <=> price_range)"
    )
    ordered_visits = (
        ordered(visits, ["property"], VISIT_ORDER)
        .with_next(struct("removed", "price_range", "seen_at"), "_next")
        .with_sums(is_version_end.cast("long"), before="_runs_ended")
    )
    version = (col("_runs_ended") + 1).alias("version")
    return ordered_visits.rows.groupBy(
        "property", version, "removed", "price_range"
    ).agg(
        F.min("seen_at").alias("valid_from"),
        F.max(when(is_version_end, col("_next.seen_at"))).alias("valid_to"),
        count("*").alias("sightings"),
    )
